"""Reshaping raw count lines into per-minute and per-timestamp status tables.

Two pivots exist on purpose. The minute pivot truncates to the minute and
*sums* counts into six fixed status columns; it feeds the rules, the windows,
the ensemble and the reports. The status matrix keeps the exact timestamp,
takes its statuses from the data and *averages* lines that share a timestamp
and status; it feeds the hybrid detector's features.

Both are single aggregations, so Spark combines map-side before the shuffle:
the shuffle carries at most one partial row per (task, group), however many
lines a hot merchant or minute holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.functions.numeric import ratio_zero_den_as_one
from paymon.functions.timecols import MINUTE_US, trunc_minute
from paymon.schemas import STATUSES
from paymon.session import cut_lineage

PIVOT_COLUMNS = STATUSES + ("total_count",)

# Largest status vocabulary of a wide matrix, where the distinct texts become columns.
MAX_MATRIX_STATUSES = 10_000


def minute_pivot(txn: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-minute sums of each status and of all counts.

    A status column sums the lines whose status is exactly that text (case and
    white space matter); ``total_count`` sums every non-null count of the
    minute, unknown and null statuses included. Minutes without lines are
    absent. ``keys`` (such as ``merchant_id``) give one row per key and minute.
    """
    sums = [F.coalesce(F.sum(F.when(F.col("status") == s, F.col("count"))), F.lit(0)).cast("bigint").alias(s)
            for s in STATUSES]
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_count")
    return (txn.where(F.col("timestamp").isNotNull())
            .groupBy(*keys, trunc_minute(F.col("timestamp")).alias("minute_ts"))
            .agg(*sums, total))


def start_of_last_minutes(txn: DataFrame, n: int, until_us: int | None = None) -> int:
    """Start (microseconds since the epoch) of the ``n``-th last minute with lines, up to a given minute.

    Reads a span before the end that grows until it holds enough minutes, so
    the filter on the timestamp lets the scan skip the older files.
    """
    us = F.unix_micros("timestamp")
    if until_us is None:
        until_us = txn.agg(F.max(us)).first()[0] or 0
    span = 2 * n * MINUTE_US
    while True:
        recent = txn.where((F.col("timestamp") >= F.timestamp_micros(F.lit(until_us - span)))
                           & (F.col("timestamp") < F.timestamp_micros(F.lit(until_us + MINUTE_US))))
        minutes = recent.select((us - F.pmod(us, F.lit(MINUTE_US))).alias("m")).distinct()
        found, start = minutes.orderBy(F.desc("m")).limit(n).agg(F.count("m"), F.min("m")).first()
        if found == n or span > until_us:
            return start if found else until_us
        span *= 16


# DuckDB statement of the minute pivot over the raw table, for tests.
MINUTE_PIVOT_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute_ts,
       COALESCE(SUM(CASE WHEN status = 'approved' THEN "count" END), 0)::BIGINT AS approved,
       COALESCE(SUM(CASE WHEN status = 'denied' THEN "count" END), 0)::BIGINT AS denied,
       COALESCE(SUM(CASE WHEN status = 'failed' THEN "count" END), 0)::BIGINT AS failed,
       COALESCE(SUM(CASE WHEN status = 'reversed' THEN "count" END), 0)::BIGINT AS reversed,
       COALESCE(SUM(CASE WHEN status = 'backend_reversed' THEN "count" END), 0)::BIGINT AS backend_reversed,
       COALESCE(SUM(CASE WHEN status = 'refunded' THEN "count" END), 0)::BIGINT AS refunded,
       COALESCE(SUM("count"), 0)::BIGINT AS total_count
FROM txn_counts WHERE "timestamp" IS NOT NULL
GROUP BY 1
"""

MERCHANT_MINUTE_PIVOT_SQL = MINUTE_PIVOT_SQL.replace(
    "SELECT time_bucket", "SELECT merchant_id, time_bucket").replace("GROUP BY 1", "GROUP BY 1, 2")


@dataclass(frozen=True)
class StatusMatrix:
    """Zero-filled matrix of mean counts per exact timestamp and status text.

    ``wide`` has ``timestamp`` and one column per status, named ``v0``, ``v1``…
    in the order of ``statuses`` (status texts can hold spaces and case
    variants, so they are not used as column names).
    """

    wide: DataFrame
    statuses: tuple[str, ...]

    def name(self, status: str) -> str:
        return f"v{self.statuses.index(status)}"

    def value(self, status: str) -> Column:
        return F.col(self.name(status))

    def has(self, status: str) -> bool:
        return status in self.statuses

    def total(self) -> Column:
        cols = [self.value(s) for s in self.statuses]
        out = cols[0]
        for c in cols[1:]:
            out = out + c
        return out

    def long(self, value_cols: dict[str, Column] | None = None, name: str = "value") -> DataFrame:
        """One row per (timestamp, status) with ``name`` = the given per-status column."""
        value_cols = value_cols or {s: self.value(s) for s in self.statuses}
        entries = F.array(*[F.struct(F.lit(s).alias("status"), c.cast("double").alias(name))
                            for s, c in value_cols.items()])
        return (self.wide.select("timestamp", F.inline(entries)))


def matrix_statuses(txn: DataFrame) -> tuple[str, ...]:
    """Distinct status texts of the lines, sorted; the matrix's columns.

    The vocabulary is small (outcomes plus dirty variants), so it is gathered
    like the values of ``pivot()``; its size is checked.
    """
    rows = (txn.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
            .select("status").distinct().limit(MAX_MATRIX_STATUSES + 1).collect())
    if len(rows) > MAX_MATRIX_STATUSES:
        raise ValueError(f"more than {MAX_MATRIX_STATUSES} distinct statuses")
    return tuple(sorted(r[0] for r in rows))


def status_matrix(txn: DataFrame, statuses: tuple[str, ...] | None = None) -> StatusMatrix:
    """Pivot lines on their exact timestamp; duplicates averaged, gaps 0.

    Lines with a null timestamp or status are ignored. ``statuses`` fixes the
    columns (a fitted detector passes its training list: a missing status
    becomes 0 and an extra one is dropped); by default they come from the data.
    """
    if statuses is None:
        statuses = matrix_statuses(txn)
    aggs = [F.coalesce(F.avg(F.when(F.col("status") == s, F.col("count").cast("double"))),
                       F.lit(0.0)).alias(f"v{i}") for i, s in enumerate(statuses)]
    wide = (txn.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
            .groupBy("timestamp").agg(*aggs))
    return StatusMatrix(wide, tuple(statuses))


def _status_lines(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())


def status_means(txn: DataFrame) -> DataFrame:
    """The zero-filled matrix as rows (timestamp, status, value), for any number of status texts.

    Every timestamp has a row for every status of the data, so the table of
    all pairs is the result itself; means are added to its zeros in one
    aggregation.
    """
    means = cut_lineage(_status_lines(txn).groupBy("timestamp", "status").agg(
        F.avg(F.col("count").cast("double")).alias("value")))
    pairs = means.select("timestamp").distinct().crossJoin(means.select("status").distinct())
    return (pairs.withColumn("value", F.lit(0.0)).unionByName(means)
            .groupBy("timestamp", "status").agg(F.sum("value").alias("value")))


def status_shares(means: DataFrame) -> DataFrame:
    """Each status's share of its timestamp's total; a zero total counts as 1."""
    total = F.sum("value").over(Window.partitionBy("timestamp"))
    return means.select("timestamp", "status", ratio_zero_den_as_one(F.col("value"), total).alias("share"))


def approval_rate(txn: DataFrame) -> DataFrame:
    """approved / (approved + denied) per timestamp, a zero denominator as 1.

    Empty when no line has one of the two statuses.
    """
    pair = ("approved", "denied")
    known = _status_lines(txn).where(F.col("status").isin(*pair)).select("status").distinct().count()
    matrix = status_matrix(txn, pair)
    a, d = matrix.value("approved"), matrix.value("denied")
    return matrix.wide.where(F.lit(known == len(pair))).select(
        "timestamp", ratio_zero_den_as_one(a, a + d).alias("approval_rate"))


STATUS_MATRIX_SQL = """
WITH lines AS (SELECT "timestamp", status, "count" FROM txn_counts
               WHERE "timestamp" IS NOT NULL AND status IS NOT NULL),
     t AS (SELECT DISTINCT "timestamp" FROM lines),
     s AS (SELECT DISTINCT status FROM lines),
     m AS (SELECT "timestamp", status, AVG("count"::DOUBLE) AS v FROM lines GROUP BY 1, 2)
SELECT t."timestamp", s.status, COALESCE(m.v, 0.0) AS value
FROM t CROSS JOIN s LEFT JOIN m ON m."timestamp" = t."timestamp" AND m.status = s.status
"""

STATUS_SHARES_SQL = f"""
WITH mx AS ({STATUS_MATRIX_SQL}),
     tot AS (SELECT "timestamp", SUM(value) AS total FROM mx GROUP BY 1)
SELECT mx."timestamp", mx.status,
       mx.value / CASE WHEN tot.total = 0 THEN 1.0 ELSE tot.total END AS share
FROM mx JOIN tot USING ("timestamp")
"""

APPROVAL_RATE_SQL = f"""
WITH mx AS ({STATUS_MATRIX_SQL}),
     w AS (SELECT "timestamp",
                  MAX(CASE WHEN status = 'approved' THEN value END) AS a,
                  MAX(CASE WHEN status = 'denied' THEN value END) AS d
           FROM mx GROUP BY 1)
SELECT "timestamp", a / CASE WHEN a + d = 0 THEN 1.0 ELSE a + d END AS approval_rate
FROM w WHERE a IS NOT NULL AND d IS NOT NULL
"""
