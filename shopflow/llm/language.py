"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit for each language, in words of 64, so one look-up a word returns all
languages whose n-gram set contains an n-gram. A text's language is the one that knows most of its n-grams, after each
language's share is corrected for the false positives that its filter's filling makes likely.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.sampling import last_drawn

GRAM = 4
SLOT_BITS = 21
HASHES = 2
WORD = 64  # languages that share a word of every slot
SAMPLE = 4000  # texts to learn from for each language, about; fewer are all taken
KNOWN_SHARE = 0.2  # a language contains an n-gram it uses at least this often, against the language that uses it most
CHANCE = 2  # an n-gram seen no more often than this may be chance: it never takes an n-gram from another language
CHANCE_SHARE = 1e-5  # of a language's characters: up to this share, and CHANCE at most, n-grams are not learned
UNDETERMINED = "und"
_MIX = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PIECE = 1 << 20


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's lower-cased words, piece by piece; nothing if it has no letter."""
    plain = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, plain)):  # signs such as ½ are neither digits nor letters
        return
    points = np.frombuffer(f"  {plain}  ".encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(points) - GRAM + 1, _PIECE):
        part = points[at : at + _PIECE + GRAM - 1].astype(np.uint64)
        size = len(part) - GRAM + 1
        h = part[:size] * _MIX[0]
        for k in range(1, GRAM):
            h ^= (h >> np.uint64(29)) + part[k : k + size]
            h *= _MIX[k]
        yield h


def _slots(h: np.ndarray, k: int) -> np.ndarray:
    """The k-th filter slot of each n-gram."""
    return (h * _MIX[k] ^ h >> np.uint64(31)) * _MIX[k + 1] >> np.uint64(64 - SLOT_BITS)


class LanguageFilter:
    """A fitted filter: ``languages`` by falling frequency, and for each 64 of them a row with a bitmask for each slot."""

    def __init__(self, languages: list[str], masks: np.ndarray, false_rate: np.ndarray | None = None):
        self.languages, self.masks = languages, masks
        if false_rate is not None:
            self.false_rate = false_rate
            return
        bits = [(masks[i // WORD], np.uint64(1 << i % WORD)) for i in range(len(languages))]
        self.false_rate = np.array([min((row & bit != 0).mean() ** HASHES, 0.99) for row, bit in bits])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the corrected share of its n-grams that the language contains."""
        total, hits = 0, np.zeros(len(self.languages))
        for h in _grams(text):
            total += len(h)
            slots = [_slots(h, k) for k in range(HASHES)]
            for word, row in enumerate(self.masks):
                found = row[slots[0]]
                for s in slots[1:]:
                    found = found & row[s]
                mine = hits[word * WORD : (word + 1) * WORD]
                mine += [np.count_nonzero(found >> np.uint64(i) & np.uint64(1)) for i in range(len(mine))]
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        share = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn the filter from ``labelled(doc_id, text, lang)``: all its languages, at 16 MB for each 64 of them.

    About ``sample`` whole texts of each language are read, chosen by a hash of doc_id, or of the text where that is null. Rows without text or
    language teach nothing. N-gram counts are summed in Spark; the driver gets the filter's slots, a fixed number.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("count"), F.avg(F.length("text")).alias("characters")).collect()
    counted = sorted(counts, key=lambda r: (-r["count"], r["lang"]))
    languages = [r["lang"] for r in counted]
    masks = np.zeros((-(-len(languages) // WORD), 1 << SLOT_BITS), np.uint64)
    if not languages:
        return LanguageFilter([], masks)
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(3))).otherwise(F.xxhash64("doc_id", F.lit(3)))
    language = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    most = F.get(F.lit([last_drawn(sample, r["count"]) for r in counted]), F.col("language"))
    rare = [min(CHANCE, int(CHANCE_SHARE * r["characters"] * min(sample, r["count"]))) for r in counted]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for h in _grams(text):
                    grams, n = np.unique(h.view(np.int64), return_counts=True)
                    counts.setdefault(language, Counter()).update(dict(zip(grams.tolist(), n.tolist())))
            for language, seen in counts.items():
                columns = [pa.array([language] * len(seen), pa.int32()), pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["language", "gram", "n"])

    grams = (
        labelled.select(language.alias("language"), draw.alias("draw"), "text").where(F.col("draw") <= most).select("language", "text")
        .mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    ).where(F.col("n") > F.get(F.lit(rare), F.col("language"))).persist()
    totals = {r["language"]: r["n"] for r in grams.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.get(F.lit([totals.get(k, 1) for k in range(len(languages))]), F.col("language"))
    known = (
        grams.withColumn("use", F.struct(rate.alias("rate"), "language")).withColumn("sure", F.when(F.col("n") > CHANCE, rate).otherwise(0.0))
        .groupBy("gram").agg(F.max("sure").alias("most"), F.collect_list("use").alias("uses"))  # one a language
        .select("gram", F.explode(F.filter("uses", lambda u: u["rate"] >= F.col("most") * KNOWN_SHARE)).alias("use"))
        .select("gram", "use.language")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            h, language = b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().astype(np.uint64)
            row, mask = language // np.uint64(WORD) << np.uint64(SLOT_BITS), np.uint64(1) << language % np.uint64(WORD)
            slots = np.concatenate([row + _slots(h, k) for k in range(HASHES)])
            yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), pa.array(np.tile(mask.view(np.int64), HASHES))], ["slot", "mask"])

    filled = known.mapInArrow(place, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    grams.unpersist()
    masks.reshape(-1)[filled.column("slot").to_numpy()] = filled.column("mask").to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks)


def language_of(text: Column, languages: LanguageFilter, spark) -> Column:
    """A struct ``lang, score`` for a text column: ``und`` and 0 where the text is null or has no letter."""
    # plain values: an object of this package would be looked up in a package that executors need not have
    shared = spark.sparkContext.broadcast((languages.languages, languages.masks, languages.false_rate))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted = LanguageFilter(*shared.value)
        return pd.DataFrame([fitted.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def identify_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``documents(text, ...)`` with the columns ``lang_pred`` and ``score`` (0 to 1); only the text is looked at."""
    found = documents.withColumn("_found", language_of(F.col("text"), languages, documents.sparkSession))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
