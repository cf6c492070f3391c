"""The letters that stand for bytes in byte-level vocabularies: printable bytes for themselves, the others from 256 on."""

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]

BYTE_OF_LETTER = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(_OTHERS)}
LETTERS = str.maketrans({chr(b): c for c, b in BYTE_OF_LETTER.items()})  # for bytes decoded as Latin-1
