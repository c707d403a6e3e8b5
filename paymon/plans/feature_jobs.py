"""Jobs that build the per-minute tables and features from the stored count lines.

Each job takes the session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.operators import features as feat
from paymon.operators import pivots
from paymon.operators.rolling import trailing_mean_std
from paymon.plans.common import pivot_table
from paymon.schemas import ENSEMBLE_FEATURES, RISK_STATUSES
from paymon.session import cut_lineage, ensure_utc
from paymon.sources import tables


def minute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute sums of the six statuses and of all counts, all merchants together."""
    ensure_utc(spark)
    return pivots.minute_pivot(tables.txn_counts(spark, data_dir))


def merchant_minute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute pivot per merchant; summing over merchants gives the minute pivot."""
    ensure_utc(spark)
    return pivots.minute_pivot(tables.txn_counts(spark, data_dir), keys=("merchant_id",))


def _matrix(spark: SparkSession, data_dir: str) -> pivots.StatusMatrix:
    ensure_utc(spark)
    m = pivots.status_matrix(tables.txn_counts(spark, data_dir))
    return pivots.StatusMatrix(cut_lineage(m.wide), m.statuses)


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the zero-filled status matrix on exact timestamps."""
    ensure_utc(spark)
    return pivots.status_means(tables.txn_counts(spark, data_dir))


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's share of its timestamp's matrix total."""
    return pivots.status_shares(status_matrix(spark, data_dir))


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """approved / (approved + denied) per matrix timestamp."""
    ensure_utc(spark)
    return pivots.approval_rate(tables.txn_counts(spark, data_dir))


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute denial, failure, reversal and approval rates."""
    return feat.outcome_rates(minute_pivot(spark, data_dir))


def auth_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute distinct auth codes, totals and 51 / 59 shares."""
    ensure_utc(spark)
    return feat.auth_code_features(tables.auth_code_counts(spark, data_dir))


def cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day and day-of-week sine / cosine per minute."""
    return feat.cyclical_time(minute_pivot(spark, data_dir))


def rolling_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk counts with trailing 60-row means of denied, failed and reversed."""
    return feat.rolling_60(pivot_table(spark, data_dir))


def rolling_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row means and deviations of denied, failed and total."""
    return feat.rolling_30(pivot_table(spark, data_dir))


def rolling_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row mean and sample deviation of each risk status of the matrix."""
    m = _matrix(spark, data_dir)
    present = [s for s in RISK_STATUSES if m.has(s)]
    if not present:
        return spark.createDataFrame([], "timestamp timestamp, status string, rolling_mean double, "
                                         "rolling_std double")
    means = {f"mean_{i}": m.name(s) for i, s in enumerate(present)}
    stds = {f"std_{i}": m.name(s) for i, s in enumerate(present)}
    rolled = trailing_mean_std(m.wide, "timestamp", 30, means, stds)
    entries = F.array(*[F.struct(F.lit(s).alias("status"), F.col(f"mean_{i}").alias("rolling_mean"),
                                 F.col(f"std_{i}").alias("rolling_std")) for i, s in enumerate(present)])
    return rolled.select("timestamp", F.inline(entries))


def hybrid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid detector's feature map per status-matrix timestamp."""
    return feat.hybrid_feature_map(_matrix(spark, data_dir))


def ensemble_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 ensemble features per minute, materialised for the models."""
    ensure_utc(spark)
    pivot = pivot_table(spark, data_dir)
    auth = feat.auth_code_features(tables.auth_code_counts(spark, data_dir))
    return cut_lineage(feat.ensemble_features(pivot, auth))


def ensemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 ensemble features per minute."""
    ensure_utc(spark)
    pivot = pivot_table(spark, data_dir)
    auth = feat.auth_code_features(tables.auth_code_counts(spark, data_dir))
    return feat.ensemble_features(pivot, auth)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ensemble feature standardised with the moments of all minutes."""
    table = ensemble_feature_table(spark, data_dir)
    means, scales = feat.scaler_params(feat.standardize_moments(table).first())
    return feat.standardize(table, means, scales)


def status_trend_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of denied, failed and reversed per minute with their 60-row means."""
    r = rolling_60(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("count"),
                                 F.col(f"{s}_rolling_avg_60m").alias("avg_60m"))
                        for s in ("denied", "failed", "reversed")])
    return r.select(F.inline(entries), "minute_ts").select("status", "minute_ts", "count", "avg_60m")


def backend_reversed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute backend-reversed counts, zeros kept."""
    return minute_pivot(spark, data_dir).select(
        "minute_ts", F.col("backend_reversed").cast("double").alias("backend_reversed"))


def latest_minutes(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The newest ``n`` minutes of the 60-row rolling view, from the minutes that their windows span."""
    ensure_utc(spark)
    txn = tables.txn_counts(spark, data_dir)
    start = pivots.start_of_last_minutes(txn, n + 59)
    recent = cut_lineage(pivots.minute_pivot(txn.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start)))))
    return feat.rolling_60(recent).orderBy(F.col("minute_ts").desc()).limit(n)



# DuckDB statements of the jobs above, over the raw tables, for tests.
MINUTE_PIVOT_SQL = pivots.MINUTE_PIVOT_SQL
MERCHANT_MINUTE_PIVOT_SQL = pivots.MERCHANT_MINUTE_PIVOT_SQL
STATUS_MATRIX_SQL = pivots.STATUS_MATRIX_SQL
STATUS_SHARES_SQL = pivots.STATUS_SHARES_SQL
APPROVAL_RATE_SQL = pivots.APPROVAL_RATE_SQL
AUTH_CODE_FEATURES_SQL = feat.AUTH_CODE_FEATURES_SQL
ROLLING_60_SQL = feat.ROLLING_60_SQL
ROLLING_30_SQL = feat.ROLLING_30_SQL
ENSEMBLE_FEATURES_SQL = feat.ENSEMBLE_FEATURES_SQL

OUTCOME_RATES_SQL = f"""
SELECT minute_ts,
       COALESCE(denied::DOUBLE / NULLIF(total_count, 0), 0.0) AS denial_rate,
       COALESCE(failed::DOUBLE / NULLIF(total_count, 0), 0.0) AS failure_rate,
       COALESCE((reversed + backend_reversed)::DOUBLE / NULLIF(total_count, 0), 0.0) AS reversal_rate,
       COALESCE(approved::DOUBLE / NULLIF(total_count, 0), 0.0) AS approval_rate
FROM ({MINUTE_PIVOT_SQL})
"""

CYCLICAL_TIME_SQL = f"""
SELECT minute_ts,
       sin(2 * pi() * hour(minute_ts AT TIME ZONE 'UTC') / 24.0) AS hour_sin,
       cos(2 * pi() * hour(minute_ts AT TIME ZONE 'UTC') / 24.0) AS hour_cos,
       sin(2 * pi() * (isodow(minute_ts AT TIME ZONE 'UTC') - 1) / 7.0) AS dow_sin,
       cos(2 * pi() * (isodow(minute_ts AT TIME ZONE 'UTC') - 1) / 7.0) AS dow_cos
FROM ({MINUTE_PIVOT_SQL})
"""

ROLLING_RISK_STATS_SQL = f"""
WITH mx AS ({STATUS_MATRIX_SQL})
SELECT "timestamp", status,
       AVG(value) OVER w AS rolling_mean,
       COALESCE(STDDEV_SAMP(value) OVER w, 0.0) AS rolling_std
FROM mx WHERE status IN ('denied', 'failed', 'reversed', 'backend_reversed')
WINDOW w AS (PARTITION BY status ORDER BY "timestamp" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

STATUS_TREND_60_SQL = f"""
WITH r AS ({ROLLING_60_SQL})
SELECT 'denied' AS status, minute_ts, denied AS "count", denied_rolling_avg_60m AS avg_60m FROM r
UNION ALL SELECT 'failed', minute_ts, failed, failed_rolling_avg_60m FROM r
UNION ALL SELECT 'reversed', minute_ts, reversed, reversed_rolling_avg_60m FROM r
"""

BACKEND_REVERSED_TREND_SQL = f"""
SELECT minute_ts, backend_reversed::DOUBLE AS backend_reversed FROM ({MINUTE_PIVOT_SQL})
"""

LATEST_MINUTES_SQL = f"""
SELECT * FROM ({ROLLING_60_SQL}) ORDER BY minute_ts DESC LIMIT 60
"""

STANDARDIZE_FEATURES_SQL = "WITH f AS (" + ENSEMBLE_FEATURES_SQL + "), m AS (SELECT " + ", ".join(
    f"AVG({c}) AS m_{c}, CASE WHEN COALESCE(STDDEV_POP({c}), 0) = 0 THEN 1.0 ELSE STDDEV_POP({c}) END AS s_{c}"
    for c in ENSEMBLE_FEATURES) + " FROM f) SELECT minute_ts, [" + ", ".join(
    f"(f.{c} - m.m_{c}) / m.s_{c}" for c in ENSEMBLE_FEATURES) + "] AS features_std FROM f CROSS JOIN m"


def merchant_rolling_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant risk counts with trailing 60-row means over each merchant's own minutes.

    The keyed form of the 60-row view: every merchant's series has its own
    frame, and a merchant with a long series spreads over several blocks.
    """
    pivot = pivot_table(spark, data_dir, keys=("merchant_id",))
    return feat.rolling_60(pivot, keys=("merchant_id",))


MERCHANT_ROLLING_60_SQL = f"""
WITH p AS ({pivots.MERCHANT_MINUTE_PIVOT_SQL})
SELECT merchant_id, minute_ts, denied, failed, reversed, backend_reversed,
       AVG(denied::DOUBLE) OVER w AS denied_rolling_avg_60m,
       AVG(failed::DOUBLE) OVER w AS failed_rolling_avg_60m,
       AVG(reversed::DOUBLE) OVER w AS reversed_rolling_avg_60m
FROM p WINDOW w AS (PARTITION BY merchant_id ORDER BY minute_ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""
