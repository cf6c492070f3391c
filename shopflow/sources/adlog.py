"""Ad-click records from the ``ads_log`` topic: record de-duplication and line parsing.

A record is identified by ``(kafka_partition, kafka_offset)``; rows repeating a
record are copies and count once. A line is ``ts,area,city,user_id,ad_id``
with ``ts`` in epoch milliseconds. Lines are split on commas after dropping
trailing empty fields, so ``1,N,A,101,5,`` has five fields and
``1,N,A,101,`` four.

Two parsers exist:

* lenient: at least five fields, fields kept exactly as written (blanks and
  leading zeros included), extra fields ignored;
* strict: exactly five fields, each trimmed of blanks.

Both reject a line whose time field is not a plain decimal integer. Rejected
lines are never dropped silently: :func:`rejected_lines` returns them with a
reason, so every record is either parsed or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import day_label

RECORD_KEY = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = ["ts", "area", "city", "user_id", "ad_id", "kafka_partition", "kafka_offset"]
REJECT_COLUMNS = ["value", "kafka_partition", "kafka_offset", "reason"]

# An accepted line, after trailing commas are dropped: a plain integer time, then four or more fields.
_LENIENT_LINE = r"^[0-9]+(,[^,]*){4,}$"
# Strict: the time may carry blanks around it, and there are exactly five fields.
_STRICT_LINE = r"^ *[0-9]+ *(,[^,]*){4}$"
# The last millisecond of year 9999, where Spark's timestamps end; later times, such as nanoseconds, are refused.
LAST_MS = 253_402_300_799_999


def unique_records(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(kafka_partition, kafka_offset)`` with ``value`` and the ``extra`` columns.

    Rows repeating a record are whole copies, so a hash ``distinct`` over the
    record's columns removes them; only the columns named here are read.
    """
    return log.select("value", *RECORD_KEY, *extra).distinct()


def _line(value: Column) -> Column:
    """The line with trailing commas dropped (Java's split drops trailing empty fields)."""
    return F.rtrim(F.coalesce(value, F.lit("")), F.lit(","))


def _accepts(line: Column, strict: bool) -> Column:
    first = F.trim(F.substring_index(line, ",", 1))
    pattern = _STRICT_LINE if strict else _LENIENT_LINE
    return line.rlike(pattern) & F.coalesce(first.try_cast("long") <= F.lit(LAST_MS), F.lit(False))


def _reason(line: Column, strict: bool) -> Column:
    """Why a parser refuses a line, or null when it accepts it."""
    n = F.size(F.split(line, ",", -1))
    out = F.when(line == F.lit(""), F.lit("empty")).when(n < 5, F.lit("too_few_fields"))
    if strict:
        out = out.when(n > 5, F.lit("too_many_fields"))
    return out.when(~_accepts(line, strict), F.lit("bad_ts"))


def parse_lines(records: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` into ``ts, area, city, user_id, ad_id`` plus the record key and ``keep`` columns.

    Acceptance is one anchored regular expression over the line, so the
    filter stays cheap; fields are then taken from one split. Works on a batch
    or a streaming DataFrame alike; refused lines are left out (see
    :func:`rejected_lines`).
    """
    lined = records.withColumn("_line", _line(F.col("value")))
    accepted = lined.where(_accepts(F.col("_line"), strict)).withColumn("_f", F.split(F.col("_line"), ",", -1))

    def field(i: int) -> Column:
        c = F.get(F.col("_f"), i)
        return F.trim(c) if strict else c

    return accepted.select(
        field(0).cast("long").alias("ts"),
        field(1).alias("area"),
        field(2).alias("city"),
        field(3).alias("user_id"),
        field(4).alias("ad_id"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        *keep,
    )


def rejected_lines(records: DataFrame, strict: bool = False) -> DataFrame:
    """``value, kafka_partition, kafka_offset, reason`` for every line the parser refuses."""
    reason = _reason(_line(F.col("value")), strict)
    return records.select("value", "kafka_partition", "kafka_offset", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def parse_ad_lines(log: DataFrame) -> DataFrame:
    """Lenient clicks of the de-duplicated records."""
    return parse_lines(unique_records(log))


def parse_ad_lines_strict(log: DataFrame) -> DataFrame:
    """Strict clicks of the de-duplicated records."""
    return parse_lines(unique_records(log), strict=True)


def ad_line_rejects(log: DataFrame) -> DataFrame:
    """Quarantine of the lenient parser."""
    return rejected_lines(unique_records(log))


def ad_line_rejects_strict(log: DataFrame) -> DataFrame:
    """Quarantine of the strict parser (reasons: empty, too_few_fields, too_many_fields, bad_ts)."""
    return rejected_lines(unique_records(log), strict=True)


def with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", day_label("ts"))


def encode_lines(clicks: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, line``: clicks written back as ``ts,area,city,user_id,ad_id``."""
    line = F.concat_ws(",", F.col("ts").cast("string"), "area", "city", "user_id", "ad_id")
    return clicks.select("kafka_partition", "kafka_offset", line.alias("line"))
