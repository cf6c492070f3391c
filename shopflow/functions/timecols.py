"""UTC labels of epoch-millisecond times, independent of the session time zone.

Labels are computed with integer arithmetic on the epoch value, so the result
is the same whatever ``spark.sql.session.timeZone`` says, and milliseconds are
cut off, never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def day_label(ts_ms: str | Column = "ts") -> Column:
    """``yyyy-MM-dd`` of the UTC day holding the instant."""
    days = F.floor(_col(ts_ms) / F.lit(_MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def _seconds_of_day(ts_ms: str | Column) -> Column:
    return F.pmod(F.floor(_col(ts_ms) / F.lit(1000)), F.lit(86_400))


def minute_label(ts_ms: str | Column = "ts") -> Column:
    """``HH:mm`` in UTC."""
    s = _seconds_of_day(ts_ms)
    return F.concat(_two(F.floor(s / 3600)), F.lit(":"), _two(F.pmod(F.floor(s / 60), F.lit(60))))


def second_label(ts_ms: str | Column = "ts") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, milliseconds cut off."""
    s = _seconds_of_day(ts_ms)
    return F.concat(
        day_label(ts_ms),
        F.lit(" "),
        _two(F.floor(s / 3600)),
        F.lit(":"),
        _two(F.pmod(F.floor(s / 60), F.lit(60))),
        F.lit(":"),
        _two(F.pmod(s, F.lit(60))),
    )


def event_timestamp(ts_ms: str | Column = "ts") -> Column:
    """The instant as a ``TIMESTAMP`` for event-time windows and watermarks."""
    return F.timestamp_millis(_col(ts_ms))


def minute_start(ts_ms: str | Column = "ts") -> Column:
    """Start of the UTC minute holding the instant, as a ``TIMESTAMP``."""
    return F.timestamp_seconds(F.floor(_col(ts_ms) / F.lit(60_000)) * F.lit(60))


def epoch_second(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC as seconds since 1970; null if it cannot be read."""
    c = _col(text)
    hours, minutes, seconds = (F.substring(c, at, 2).try_cast("long") for at in (12, 15, 18))
    days = F.unix_date(F.substring(c, 1, 10).try_cast("date")).cast("long")
    return days * 86_400 + hours * 3600 + minutes * 60 + seconds
