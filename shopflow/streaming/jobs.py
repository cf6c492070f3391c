"""Streaming jobs over parsed ad clicks.

Each job is one streaming query with its own checkpoint under ``root``. Two
kinds of state are used:

* Spark's own state store for running aggregates (daily counts, minute
  counts, first-seen times), emitted in update mode so each micro-batch
  carries only the keys it changed;
* versioned Parquet stores (:mod:`shopflow.sinks.stores`) written from
  ``foreachBatch``, one folder per batch id, for what the serving side reads
  and for the blacklist's feedback loop, which a streaming plan cannot hold.

Every ``foreachBatch`` function derives its output only from the batch and
from store content of earlier batches, and replaces its own batch folder, so
a batch that is replayed after a failure leaves the same content.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.jsoncols import pairs_json
from shopflow.functions.timecols import day_label, event_timestamp, minute_label, second_label
from shopflow.operators import ads as AD
from shopflow.sinks.stores import BatchLog, KeyValueStore, SetStore, VersionedStore
from shopflow.sources import adlog as L

AVAILABLE_NOW = {"availableNow": True}
PRODUCTION_TRIGGER = {"processingTime": "500 milliseconds"}

DAILY_HASH = "date:area:city:ads"
FIRST_SEEN_HASH = "DayUserActive"
BLACKLIST_SET = "blackList"

_S = T.StringType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CLICK_SCHEMA = _schema(
    ("ts", _L), ("area", _S), ("city", _S), ("user_id", _S), ("ad_id", _S), ("kafka_partition", T.IntegerType()),
    ("kafka_offset", _L),
)
INGESTED_SCHEMA = _schema(
    ("ts", _L), ("area", _S), ("city", _S), ("user_id", _S), ("ad_id", _S), ("day", _S),
    ("kafka_partition", T.IntegerType()), ("kafka_offset", _L),
)
REJECT_SCHEMA = _schema(("value", _S), ("kafka_partition", T.IntegerType()), ("kafka_offset", _L), ("reason", _S))
COUNT_SCHEMA = _schema(("day", _S), ("user_id", _S), ("ad_id", _S), ("clicks", _L))
DAILY_SCHEMA = _schema(("day", _S), ("area", _S), ("city", _S), ("ad_id", _S), ("click_count", _L))
TOP_SCHEMA = _schema(("day", _S), ("area", _S), ("top_ads_json", _S))
MINUTE_SCHEMA = _schema(("day", _S), ("ad_id", _S), ("minute_ms", _L), ("click_count", _L))
LAST_HOUR_SCHEMA = _schema(("ad_id", _S), ("minutes_json", _S), ("as_of_minute", _L))
FIRST_SEEN_SCHEMA = _schema(("day", _S), ("user_id", _S), ("first_seen", _S))
CAPPED_SCHEMA = _schema(
    ("day", _S), ("user_id", _S), ("ad_id", _S), ("field", _S), ("capped_count", _L), ("over_limit", T.BooleanType())
)
LANDED_SCHEMA = _schema(("value", _S), ("kafka_partition", T.IntegerType()), ("kafka_offset", _L), ("ingest_ts", T.TimestampType()))
BUCKET_SCHEMA = _schema(("ad_id", _S), ("bucket", _L), ("n", _L))
ACTIVE_SCHEMA = _schema(("day", _S), ("active_users", _L))


@dataclass(frozen=True)
class Stores:
    """Where one deployment keeps its checkpoints and stores.

    ``state_partitions`` is the number of state-store partitions of the
    stateful queries; a query keeps the number it first started with in its
    checkpoint. ``None`` takes the session's ``spark.sql.shuffle.partitions``.
    """

    root: str
    state_partitions: int | None = None

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    @property
    def clicks(self) -> BatchLog:
        return BatchLog(f"{self.root}/clicks", INGESTED_SCHEMA)

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(f"{self.root}/quarantine", REJECT_SCHEMA)

    @property
    def admitted(self) -> BatchLog:
        return BatchLog(f"{self.root}/admitted", CLICK_SCHEMA)

    @property
    def user_ad_counts(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/user_ad_counts", COUNT_SCHEMA, ["day", "user_id", "ad_id"], ["day"], forget=True)

    @property
    def blacklist(self) -> SetStore:
        return SetStore(f"{self.root}/{BLACKLIST_SET}", forget=True)

    @property
    def daily(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/daily_counts", DAILY_SCHEMA, ["day", "area", "city", "ad_id"], ["day"], forget=True)

    @property
    def daily_hash(self) -> KeyValueStore:
        return KeyValueStore(f"{self.root}/hash_daily_counts", forget=True)

    @property
    def top3(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/area_top3", TOP_SCHEMA, ["day", "area"], forget=True)

    @property
    def minutes(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/minute_counts", MINUTE_SCHEMA, ["day", "ad_id", "minute_ms"], ["day"], forget=True)

    @property
    def last_hour(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/last_hour", LAST_HOUR_SCHEMA, ["ad_id"], forget=True)

    @property
    def first_seen(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/first_seen", FIRST_SEEN_SCHEMA, ["day", "user_id"], ["day"], forget=True)

    @property
    def first_seen_hash(self) -> KeyValueStore:
        return KeyValueStore(f"{self.root}/hash_first_seen", forget=True)

    @property
    def active_users(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/active_users", ACTIVE_SCHEMA, ["day"], forget=True)

    @property
    def capped(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/capped_counts", CAPPED_SCHEMA, ["day", "user_id", "ad_id"], ["day"], forget=True)

    @property
    def buckets(self) -> VersionedStore:
        return VersionedStore(f"{self.root}/slide_buckets", BUCKET_SCHEMA, ["ad_id", "bucket"], forget=True)


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries with ``n`` state partitions, leaving the session's setting as it was.

    A query copies the session's settings when it starts, so the setting only
    needs to hold while ``start()`` runs.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(df: DataFrame, stores: Stores, job: str, batch_fn, trigger: dict, mode: str = "update") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(f"{job}_{abs(hash(stores.root)) % 10**8}")
        .outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", stores.checkpoint(job))
        .trigger(**trigger)
    )
    with state_partitions(df.sparkSession, stores.state_partitions):
        return writer.start()


def _days_of(batch: DataFrame) -> Column:
    """Whether a stored ``day`` lies within the days of a batch; as a plain filter it skips a store's other folders."""
    first, last = batch.agg(F.min("day"), F.max("day")).first()
    return F.lit(False) if first is None else F.col("day").between(first, last)


# --- ingest -------------------------------------------------------------------------------


def ingest_clicks(records: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Parse each batch of unique records; clicks to ``stores.clicks``, refused lines to ``stores.quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        stores.clicks.write(L.with_day(L.parse_lines(df)), batch_id)
        stores.quarantine.write(L.rejected_lines(df), batch_id)
        df.unpersist()

    return _start(records, stores, "ingest", batch, trigger, mode="append")


def quarantine_lines(records: DataFrame, stores: Stores, strict: bool = False, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Write each batch's refused lines, with their reason, partition and offset, to ``stores.quarantine``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        stores.quarantine.write(L.rejected_lines(df, strict=strict), batch_id)

    return _start(records, stores, "strict_quarantine" if strict else "quarantine", batch, trigger, mode="append")


# --- blacklist and admission --------------------------------------------------------------


def admit_clicks(
    clicks: DataFrame, stores: Stores, threshold: int = AD.DEFAULT_THRESHOLD, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Drop clicks of banned users, ban new offenders and keep the admitted clicks.

    Before each batch the stored blacklist is reloaded and its users' clicks
    are dropped. The remaining clicks continue each (day, user, ad) count from
    the stored counts; a user's first click that takes a count over
    ``threshold`` bans them: it is admitted, their later clicks are not, and
    they join the stored set. Counts are stored capped at ``threshold + 1``.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        dated = L.with_day(df).persist()
        banned = stores.blacklist.members(spark, before=batch_id).withColumnRenamed("member", "user_id")
        fresh = AD.join_users(dated, banned, "left_anti")
        group = ["day", "user_id", "ad_id"]
        before = F.coalesce("clicks", F.lit(0).cast("long"))
        prior = stores.user_ad_counts.latest(spark, before=batch_id, where=_days_of(dated))
        counts = (
            fresh.groupBy(*group).agg(F.count(F.lit(1)).alias("new")).join(prior, group, "left")
            .select(*group, before.alias("before"), (before + F.col("new")).alias("total"))
            .persist()
        )
        # only groups that pass the threshold are put in order, and no task passes on more than threshold + 1 of a group
        nth = F.row_number().over(Window.partitionBy(*group).orderBy(*AD.CLICK_ORDER))
        passing = fresh.join(counts.where(F.col("total") > threshold).select(*group, "before"), group)
        first = passing.withColumn("nth", nth).where(F.col("nth") <= threshold + 1)
        pos = F.struct(*AD.CLICK_ORDER)
        bans = (
            first.where(F.col("before") + F.col("nth") == threshold + 1).groupBy("user_id").agg(F.min(pos).alias("ban_pos")).persist()
        )
        admitted = AD.join_users(fresh, bans, "left").where(F.col("ban_pos").isNull() | (pos <= F.col("ban_pos")))
        stores.admitted.write(admitted.select(*L.CLICK_COLUMNS), batch_id)
        capped = F.least("total", F.lit(threshold + 1).cast("long"))
        stores.user_ad_counts.write(counts.select(*group, capped.alias("clicks")), batch_id)
        stores.blacklist.add(spark, bans.select("user_id"), batch_id)
        for held in (bans, counts, dated):
            held.unpersist()

    return _start(clicks, stores, "admission", batch, trigger, mode="append")


# --- daily counts and the daily top three ------------------------------------------------


def _daily_aggregate(clicks: DataFrame, lateness: str | None) -> DataFrame:
    events = clicks.withColumn("event_time", event_timestamp("ts"))
    if lateness:
        events = events.withWatermark("event_time", lateness)
    # day windows are aligned to UTC midnight; their start is turned back into a day label
    return events.groupBy(F.window("event_time", "1 day").alias("w"), "area", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def daily_counts(
    clicks: DataFrame,
    stores: Stores,
    lateness: str | None = None,
    top_k: int = 3,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Running clicks per day, area, city and ad, with the top ads of every touched day and area.

    Only keys changed by a batch reach ``foreachBatch`` (update mode). They are
    upserted into the daily store and the hash store; then the stored totals of
    the (day, area) pairs the batch touched are summed over cities, ranked and
    their JSON replaced. With ``lateness`` set, state is evicted behind the
    watermark and lines landing later than that are dropped.
    """

    def batch(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        rows = updated.select(
            day_label(F.unix_millis(F.col("w.start"))).alias("day"), "area", "city", "ad_id", "click_count"
        ).persist()
        stores.daily.write(rows, batch_id)
        stores.daily_hash.write(
            rows.select(
                F.lit(DAILY_HASH).alias("hash_key"),
                F.concat_ws(":", "day", "area", "city", "ad_id").alias("field"),
                F.col("click_count").cast("string").alias("value"),
            ),
            batch_id,
        )
        touched = rows.select("day", "area").distinct()
        current = stores.daily.latest(spark, before=batch_id + 1, where=_days_of(rows))
        current = current.join(touched, ["day", "area"], "left_semi")
        stores.top3.write(AD.area_ad_top(AD.ad_area_totals(current), top_k), batch_id)
        rows.unpersist()

    return _start(_daily_aggregate(clicks, lateness), stores, "daily_counts", batch, trigger)


# --- minute counts and the last hour -----------------------------------------------------


def minute_counts(clicks: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Clicks per ad and event-time minute, and after each batch the last hour per ad as JSON.

    The last hour is the 60 minutes ending with the latest event minute seen so
    far; each batch replaces the whole ad -> JSON mapping with a new snapshot,
    so ads that went quiet drop out.
    """
    events = clicks.withColumn("event_time", event_timestamp("ts"))
    agg = events.groupBy("ad_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("click_count")
    )

    def batch(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        rows = updated.select(
            "ad_id", F.unix_millis(F.col("w.start")).alias("minute_ms"), "click_count"
        ).withColumn("day", day_label("minute_ms")).persist()
        stores.minutes.write(rows, batch_id)
        prior = stores.last_hour.latest(spark, before=batch_id)
        candidates = rows.select(F.max("minute_ms").alias("m")).unionByName(
            prior.select(F.max("as_of_minute").alias("m"))
        )
        as_of = candidates.agg(F.max("m")).collect()[0][0]
        if as_of is None:
            rows.unpersist()
            return
        lo = as_of - 59 * 60_000
        hour = F.col("day").between(_utc_day(lo), _utc_day(as_of)) & F.col("minute_ms").between(lo, as_of)
        recent = stores.minutes.latest(spark, before=batch_id + 1, where=hour)
        clicks_like = recent.select("ad_id", F.col("minute_ms").alias("ts"), "click_count")
        snapshot = _minutes_json(clicks_like).withColumn("as_of_minute", F.lit(as_of).cast("long"))
        stores.last_hour.write(snapshot, batch_id)
        rows.unpersist()

    return _start(agg, stores, "minute_counts", batch, trigger)


def _utc_day(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d")


def _minutes_json(per_minute: DataFrame) -> DataFrame:
    """``ad_id, minutes_json`` from ``ad_id, ts (minute start), click_count``, oldest minute first."""
    grouped = per_minute.groupBy("ad_id").agg(F.array_sort(F.collect_list(F.struct("ts", "click_count"))).alias("_m"))
    labelled = F.transform("_m", lambda e: F.struct(minute_label(e["ts"]).alias("k"), e["click_count"].alias("v")))
    return grouped.select("ad_id", pairs_json(labelled, "k", "v").alias("minutes_json"))


def last_hour_snapshot(spark: SparkSession, stores: Stores) -> DataFrame:
    """``ad_id, minutes_json`` of the newest snapshot."""
    hist = stores.last_hour.history(spark)
    newest = hist.select(F.max("batch_id")).scalar()
    return hist.where(F.col("batch_id") == newest).select("ad_id", "minutes_json")


# --- first seen per day and user ---------------------------------------------------------


def first_seen(strict_clicks: DataFrame, stores: Stores, lateness: str | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Each user's earliest click per UTC day, upserted into the day:user keyed store.

    A click that lands later but happened earlier lowers the stored time: the
    running minimum is kept in Spark's state and re-emitted when it changes.
    """
    events = strict_clicks.withColumn("event_time", event_timestamp("ts"))
    if lateness:
        events = events.withWatermark("event_time", lateness)
    agg = events.groupBy(F.window("event_time", "1 day").alias("w"), "user_id").agg(F.min("ts").alias("first_ts"))

    def batch(updated: DataFrame, batch_id: int) -> None:
        rows = updated.select(
            day_label(F.unix_millis(F.col("w.start"))).alias("day"), "user_id", second_label("first_ts").alias("first_seen")
        ).persist()
        stores.first_seen.write(rows, batch_id)
        stores.first_seen_hash.write(
            rows.select(
                F.lit(FIRST_SEEN_HASH).alias("hash_key"),
                F.concat_ws(":", "day", "user_id").alias("field"),
                F.col("first_seen").alias("value"),
            ),
            batch_id,
        )
        rows.unpersist()

    return _start(agg, stores, "first_seen", batch, trigger)


def active_user_counts(
    strict_clicks: DataFrame, stores: Stores, lateness: str | None = None, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """The number of users who clicked on each UTC day, kept current in ``stores.active_users``.

    Two kinds of state follow one another in one query: the first click of each day and user passes, and those are
    counted by day. A day's number therefore never falls, and copies of records change nothing. Without ``lateness`` every
    day and user is remembered; with it, they are forgotten that long after the day's newest click, so a user may count again
    for clicks that land later still.
    """
    dated = L.with_day(strict_clicks).select("day", "user_id", "ts")
    if lateness is None:
        users = dated.dropDuplicates(["day", "user_id"])
    else:
        users = dated.withColumn("event_time", event_timestamp("ts")).withWatermark("event_time", lateness)
        users = users.dropDuplicatesWithinWatermark(["day", "user_id"])

    def batch(updated: DataFrame, batch_id: int) -> None:
        stores.active_users.write(updated, batch_id)

    counts = users.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    return _start(counts, stores, "active_user_counts", batch, trigger)


# --- smaller stateful jobs ---------------------------------------------------------------


def capped_counter(
    clicks: DataFrame, stores: Stores, limit: int = AD.DEFAULT_THRESHOLD, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Per day, user and ad: the click count stopped at ``limit`` and a flag once it is passed."""
    events = clicks.withColumn("event_time", event_timestamp("ts"))
    agg = events.groupBy(F.window("event_time", "1 day").alias("w"), "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )

    def batch(updated: DataFrame, batch_id: int) -> None:
        day = day_label(F.unix_millis(F.col("w.start")))
        rows = updated.select(
            day.alias("day"),
            "user_id",
            "ad_id",
            F.concat_ws(":", day, "user_id", "ad_id").alias("field"),
            F.least(F.col("clicks"), F.lit(limit).cast("long")).alias("capped_count"),
            (F.col("clicks") > F.lit(limit)).alias("over_limit"),
        )
        stores.capped.write(rows, batch_id)

    return _start(agg, stores, "capped_counter", batch, trigger)


def slide_buckets(clicks: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Running clicks per ad and five-second bucket; sixty-minute sliding windows are read from them.

    Keeping buckets instead of windows holds one state row per (ad, bucket)
    where a literal sliding window would copy every click into 720 windows.
    """
    bucket = F.floor(F.col("ts") / F.lit(AD.SLIDE_SECONDS * 1000)).cast("long")
    agg = clicks.groupBy("ad_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))

    def batch(updated: DataFrame, batch_id: int) -> None:
        stores.buckets.write(updated, batch_id)

    return _start(agg, stores, "slide_buckets", batch, trigger)


def first_click_per_day(
    strict_clicks: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    trigger: dict = AVAILABLE_NOW,
    partitions: int | None = None,
) -> StreamingQuery:
    """Emit the first click seen per (day, user) once, appended to Parquet with exactly-once file commits.

    Without ``lateness`` every (day, user) seen is remembered. With it, the
    keys expire a lateness after their day ends, bounding state.
    """
    dated = L.with_day(strict_clicks).select("day", "user_id", "ts")
    if lateness is None:
        firsts = dated.dropDuplicates(["day", "user_id"])
    else:
        events = dated.withColumn("event_time", event_timestamp("ts")).withWatermark("event_time", lateness)
        firsts = events.dropDuplicatesWithinWatermark(["day", "user_id"]).select("day", "user_id", "ts")
    writer = (
        firsts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
    )
    with state_partitions(strict_clicks.sparkSession, partitions):
        return writer.start()


def land_records(
    records: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, partitions: int | None = None
) -> StreamingQuery:
    """Append unique records to Parquet; offsets and file commits live in the checkpoint."""
    writer = (
        records.select("value", "kafka_partition", "kafka_offset", "ingest_ts")
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
    )
    with state_partitions(records.sparkSession, partitions):
        return writer.start()


def ad_jobs(records: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Quarantine, admission, daily counts and minute counts over one landed copy of unique ``records``.

    With a trigger that ends by itself, landing finishes before the jobs start; otherwise all of them run together.
    The landing query is the first of those returned: if it stops, the others get nothing new.
    """
    landing, clicks = landed_records(records, stores, trigger)
    parsed = L.parse_lines(clicks)
    return [
        landing,
        quarantine_lines(clicks, stores, trigger=trigger),
        admit_clicks(parsed, stores, trigger=trigger),
        daily_counts(parsed, stores, trigger=trigger),
        minute_counts(parsed, stores, trigger=trigger),
    ]


def active_user_jobs(records: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Strict quarantine and first-seen times over one landed copy of unique ``records``; starts like :func:`ad_jobs`."""
    landing, landed = landed_records(records, stores, trigger)
    return [
        landing,
        quarantine_lines(landed, stores, strict=True, trigger=trigger),
        first_seen(L.parse_lines(landed, strict=True), stores, trigger=trigger),
    ]


def landed_records(records: DataFrame, stores: Stores, trigger: dict = AVAILABLE_NOW) -> tuple[StreamingQuery, DataFrame]:
    """Land unique records once through the exactly-once file sink: the query that does it, and a stream over what has landed."""
    folder = f"{stores.root}/records"
    landing = land_records(records, folder, stores.checkpoint("records"), trigger, stores.state_partitions)
    if trigger.get("availableNow") or trigger.get("once"):
        landing.awaitTermination()
    return landing, records.sparkSession.readStream.schema(LANDED_SCHEMA).parquet(folder)
