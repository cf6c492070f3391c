"""Samples of about a given size, drawn by a hash."""

from __future__ import annotations


def last_drawn(sample: int, rows: int) -> int:
    """The largest signed 64-bit hash to take, so that about ``sample`` of ``rows`` are drawn; all if there are no more."""
    return (1 << 63) - 1 if rows <= sample else (sample << 64) // rows - (1 << 63) - 1
