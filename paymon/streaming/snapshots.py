"""Feature snapshots frozen when a minute is first scored, from two feeds that keep arriving.

Count lines and authorization-code lines are read as one stream, so a single
checkpoint covers both. Lines are stored by the day they arrived. A day is
closed once both feeds have gone past it; then the minutes later than every
written one are written with their features as known at the end of that day.
Written days are never touched again, so later lines and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.functions.numeric import round_half_even_exact
from paymon.functions.timecols import utc_date
from paymon.operators import features as feat
from paymon.operators.pivots import minute_pivot, start_of_last_minutes
from paymon.schemas import AUTH_CODE_COUNTS, TXN_COUNTS
from paymon.session import ensure_utc
from paymon.sources import store
from paymon.streaming.jobs import _run, read_lines

FEEDS = {"txn": (TXN_COUNTS, "status"), "auth": (AUTH_CODE_COUNTS, "auth_code")}
LINES = "timestamp timestamp, merchant_id long, label string, count int, ingested_at timestamp, feed string, arrived date"
VALUES = ("denial_rate", "failure_rate", "reversal_rate", "total_count", "rolling_denied_30m", "auth_51_rate")
SNAPSHOTS = "minute_ts timestamp, " + ", ".join(f"{v} double" for v in VALUES)


def _history(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(LINES + ", batch long").parquet(f"{work}/history")


def _lines(history: DataFrame, feed: str, until: dt.date) -> DataFrame:
    """The lines of one feed that had arrived by the end of a day."""
    return history.where((F.col("feed") == feed) & (F.col("arrived") <= F.lit(until))).withColumnRenamed(
        "label", FEEDS[feed][1])


def _freeze(spark: SparkSession, work: str, day: dt.date, written: list[dt.date]) -> None:
    """Write the new minutes of one closed day; only the minutes that their trailing windows span are read."""
    history = _history(spark, work)
    txn, auth = _lines(history, "txn", day), _lines(history, "auth", day)
    mark = None
    if written:
        mark = spark.read.schema(SNAPSHOTS).parquet(*[_day_folder(work, d) for d in written]).agg(
            F.max(F.unix_micros("minute_ts"))).first()[0]
    if mark is not None:
        txn = txn.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start_of_last_minutes(txn, 30, mark))))
        auth = auth.where(F.col("timestamp") >= F.timestamp_micros(F.lit(mark)))
    found = feat.ensemble_features(minute_pivot(txn), feat.auth_code_features(auth))
    if mark is not None:
        found = found.where(F.col("minute_ts") > F.timestamp_micros(F.lit(mark)))
    found.select("minute_ts", *[round_half_even_exact(F.col(v), 4).alias(v) for v in VALUES]).write.mode(
        "overwrite").parquet(_day_folder(work, day))


def _day_folder(work: str, day: dt.date) -> str:
    return f"{work}/snapshots/scored_on={day}"


def _advance(spark: SparkSession, work: str, complete_through: dt.date | None = None) -> None:
    """Freeze every closed day that is not written yet, oldest first."""
    days = _history(spark, work).groupBy("arrived", "feed").count().collect()
    latest = [max((r.arrived for r in days if r.feed == feed), default=dt.date.min) for feed in FEEDS]
    written = []
    for day in sorted({r.arrived for r in days}):
        if day >= min(latest) and (complete_through is None or day > complete_through):
            break
        if not store.table_exists(spark, _day_folder(work, day)):
            _freeze(spark, work, day, written)
        written.append(day)


def feature_snapshot_stream(spark: SparkSession, txn_source: str, auth_source: str, work: str,
                            complete_through: dt.date | None = None, files_per_trigger: int = 1,
                            available_now: bool = True):
    """Snapshots of every minute when first scored: minute_ts, scored_on and six features at 4 decimals.

    Both folders receive lines in the order of their arrival. A day is written
    when both have lines of a later day; ``complete_through`` names a day up to
    which everything has arrived, so that a feed that ended can be finished.
    Minutes that first appear behind the latest written one are left out.
    """
    ensure_utc(spark)
    feeds = []
    for (feed, (schema, label)), source in zip(FEEDS.items(), (txn_source, auth_source)):
        feeds.append(read_lines(spark, source, schema, files_per_trigger).select(
            "timestamp", "merchant_id", F.col(label).alias("label"), "count", "ingested_at",
            F.lit(feed).alias("feed"), utc_date(F.col("ingested_at")).alias("arrived")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own lines.
        batch.write.mode("overwrite").partitionBy("feed", "arrived").parquet(f"{work}/history/batch={batch_id}")
        _advance(spark, work)

    query = _run(feeds[0].unionAll(feeds[1]), handle, f"{work}/checkpoints/snapshots", available_now)
    if not available_now:
        return query
    if complete_through and store.table_exists_any(spark, f"{work}/history"):
        _advance(spark, work, complete_through)
    return snapshots(spark, work)


def snapshots(spark: SparkSession, work: str) -> DataFrame:
    """The snapshots written so far."""
    if not store.table_exists_any(spark, f"{work}/snapshots"):
        return spark.createDataFrame([], SNAPSHOTS).withColumn("scored_on", F.lit(None).cast("date")).select(
            "minute_ts", "scored_on", *VALUES)
    return spark.read.schema(SNAPSHOTS + ", scored_on date").parquet(f"{work}/snapshots").select(
        "minute_ts", "scored_on", *VALUES)
