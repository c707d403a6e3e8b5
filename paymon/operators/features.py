"""Per-minute features: rates, authorization codes, time encodings, windows.

These feed the ensemble (23 features per minute) and the hybrid detector
(a feature map per status-matrix timestamp).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.functions.numeric import ratio_or_zero, ratio_zero_den_as_one
from paymon.functions.timecols import trunc_minute, utc_hour, utc_weekday
from paymon.operators.pivots import MINUTE_PIVOT_SQL, StatusMatrix
from paymon.operators.rolling import trailing_mean_std
from paymon.schemas import ENSEMBLE_FEATURES, RISK_STATUSES


def outcome_rates(pivot: DataFrame) -> DataFrame:
    """Denial, failure, reversal and approval rates over the minute's total, 0 on a zero total."""
    total = F.col("total_count")
    return pivot.select(
        "minute_ts",
        ratio_or_zero(F.col("denied"), total).alias("denial_rate"),
        ratio_or_zero(F.col("failed"), total).alias("failure_rate"),
        ratio_or_zero(F.col("reversed") + F.col("backend_reversed"), total).alias("reversal_rate"),
        ratio_or_zero(F.col("approved"), total).alias("approval_rate"))


def with_outcome_rates(pivot: DataFrame) -> DataFrame:
    total = F.col("total_count")
    return pivot.select(
        "*",
        ratio_or_zero(F.col("denied"), total).alias("denial_rate"),
        ratio_or_zero(F.col("failed"), total).alias("failure_rate"),
        ratio_or_zero(F.col("reversed") + F.col("backend_reversed"), total).alias("reversal_rate"),
        ratio_or_zero(F.col("approved"), total).alias("approval_rate"))


INSUFFICIENT_FUNDS = "51"
SUSPECTED_FRAUD = "59"


def auth_code_features(auth: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct codes, totals and the 51 / 59 shares per minute.

    Codes are compared as exact text, so ``' 51'`` and ``'051'`` are other codes;
    zero-count lines still count as a distinct code seen.
    """
    agg = (auth.where(F.col("timestamp").isNotNull())
           .groupBy(*keys, trunc_minute(F.col("timestamp")).alias("minute_ts"))
           .agg(F.count_distinct("auth_code").alias("distinct_auth_codes"),
                F.sum("count").alias("total_auth"),
                F.coalesce(F.sum(F.when(F.col("auth_code") == INSUFFICIENT_FUNDS, F.col("count"))),
                           F.lit(0)).alias("auth_51"),
                F.coalesce(F.sum(F.when(F.col("auth_code") == SUSPECTED_FRAUD, F.col("count"))),
                           F.lit(0)).alias("auth_59")))
    return agg.select(
        *keys, "minute_ts", "distinct_auth_codes", "total_auth", "auth_51", "auth_59",
        ratio_or_zero(F.col("auth_51"), F.col("total_auth")).alias("auth_51_rate"),
        ratio_or_zero(F.col("auth_59"), F.col("total_auth")).alias("auth_59_rate"))


AUTH_CODE_FEATURES_SQL = """
WITH a AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute_ts,
         COUNT(DISTINCT auth_code) AS distinct_auth_codes,
         SUM("count")::BIGINT AS total_auth,
         COALESCE(SUM(CASE WHEN auth_code = '51' THEN "count" END), 0)::BIGINT AS auth_51,
         COALESCE(SUM(CASE WHEN auth_code = '59' THEN "count" END), 0)::BIGINT AS auth_59
  FROM auth_code_counts WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT minute_ts, distinct_auth_codes, total_auth, auth_51, auth_59,
       COALESCE(auth_51::DOUBLE / NULLIF(total_auth, 0), 0.0) AS auth_51_rate,
       COALESCE(auth_59::DOUBLE / NULLIF(total_auth, 0), 0.0) AS auth_59_rate
FROM a
"""


def cyclical_columns(ts_col: str = "minute_ts"):
    h = utc_hour(F.col(ts_col)).cast("double")
    w = utc_weekday(F.col(ts_col)).cast("double")
    two_pi = 2 * math.pi
    return [F.sin(F.lit(two_pi) * h / F.lit(24.0)).alias("hour_sin"),
            F.cos(F.lit(two_pi) * h / F.lit(24.0)).alias("hour_cos"),
            F.sin(F.lit(two_pi) * w / F.lit(7.0)).alias("dow_sin"),
            F.cos(F.lit(two_pi) * w / F.lit(7.0)).alias("dow_cos")]


def cyclical_time(pivot: DataFrame) -> DataFrame:
    """Sine and cosine of the UTC hour of day and of the weekday (Monday = 0)."""
    return pivot.select("minute_ts", *cyclical_columns())


ROLLING_30_MEANS = {"rolling_denied_30m": "denied", "rolling_failed_30m": "failed",
                    "rolling_total_30m": "total_count"}
ROLLING_30_STDS = {"stddev_denied_30m": "denied", "stddev_total_30m": "total_count"}


def with_rolling_30(pivot: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trailing 30-row means of denied, failed, total and sample deviations of denied and total."""
    return trailing_mean_std(pivot, "minute_ts", 30, ROLLING_30_MEANS, ROLLING_30_STDS, keys)


def rolling_30(pivot: DataFrame) -> DataFrame:
    return with_rolling_30(pivot).select("minute_ts", *ROLLING_30_MEANS, *ROLLING_30_STDS)


ROLLING_60_MEANS = {"denied_rolling_avg_60m": "denied", "failed_rolling_avg_60m": "failed",
                    "reversed_rolling_avg_60m": "reversed"}


def rolling_60(pivot: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Risk counts per minute with trailing 60-row means of denied, failed and reversed."""
    base = pivot.select(*keys, "minute_ts", *RISK_STATUSES)
    out = trailing_mean_std(base, "minute_ts", 60, ROLLING_60_MEANS, {}, keys)
    return out.select(*keys, "minute_ts", *RISK_STATUSES, *ROLLING_60_MEANS)


ROLLING_60_SQL = f"""
WITH p AS ({MINUTE_PIVOT_SQL})
SELECT minute_ts, denied, failed, reversed, backend_reversed,
       AVG(denied::DOUBLE) OVER w AS denied_rolling_avg_60m,
       AVG(failed::DOUBLE) OVER w AS failed_rolling_avg_60m,
       AVG(reversed::DOUBLE) OVER w AS reversed_rolling_avg_60m
FROM p WINDOW w AS (ORDER BY minute_ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

ROLLING_30_SQL = f"""
WITH p AS ({MINUTE_PIVOT_SQL})
SELECT minute_ts,
       AVG(denied::DOUBLE) OVER w AS rolling_denied_30m,
       AVG(failed::DOUBLE) OVER w AS rolling_failed_30m,
       AVG(total_count::DOUBLE) OVER w AS rolling_total_30m,
       COALESCE(STDDEV_SAMP(denied::DOUBLE) OVER w, 0.0) AS stddev_denied_30m,
       COALESCE(STDDEV_SAMP(total_count::DOUBLE) OVER w, 0.0) AS stddev_total_30m
FROM p WINDOW w AS (ORDER BY minute_ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def ensemble_features(pivot: DataFrame, auth: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The 23 ensemble features per minute (minutes of the pivot; auth-only minutes dropped).

    ``auth`` is the output of :func:`auth_code_features`; its minutes join on
    ``minute_ts`` (and keys) and are 0 when absent.
    """
    base = with_rolling_30(with_outcome_rates(pivot), keys)
    auth_cols = auth.select(*keys, "minute_ts", "distinct_auth_codes", "auth_51_rate", "auth_59_rate")
    joined = base.join(auth_cols, [*keys, "minute_ts"], "left")
    time_cols = ("hour_sin", "hour_cos", "dow_sin", "dow_cos")
    feats = []
    for name in ENSEMBLE_FEATURES:
        if name in time_cols:
            continue
        feats.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
    out = joined.select(*keys, "minute_ts", *feats, *cyclical_columns())
    return out.select(*keys, "minute_ts", *ENSEMBLE_FEATURES)


ENSEMBLE_FEATURES_SQL = f"""
WITH p AS ({MINUTE_PIVOT_SQL}),
     r AS ({ROLLING_30_SQL}),
     a AS ({AUTH_CODE_FEATURES_SQL})
SELECT p.minute_ts,
       p.approved::DOUBLE AS approved, p.denied::DOUBLE AS denied, p.failed::DOUBLE AS failed,
       p.reversed::DOUBLE AS reversed, p.backend_reversed::DOUBLE AS backend_reversed,
       p.refunded::DOUBLE AS refunded, p.total_count::DOUBLE AS total_count,
       COALESCE(p.denied::DOUBLE / NULLIF(p.total_count, 0), 0.0) AS denial_rate,
       COALESCE(p.failed::DOUBLE / NULLIF(p.total_count, 0), 0.0) AS failure_rate,
       COALESCE((p.reversed + p.backend_reversed)::DOUBLE / NULLIF(p.total_count, 0), 0.0) AS reversal_rate,
       COALESCE(p.approved::DOUBLE / NULLIF(p.total_count, 0), 0.0) AS approval_rate,
       sin(2 * pi() * hour(p.minute_ts AT TIME ZONE 'UTC') / 24.0) AS hour_sin,
       cos(2 * pi() * hour(p.minute_ts AT TIME ZONE 'UTC') / 24.0) AS hour_cos,
       sin(2 * pi() * ((isodow(p.minute_ts AT TIME ZONE 'UTC') - 1)) / 7.0) AS dow_sin,
       cos(2 * pi() * ((isodow(p.minute_ts AT TIME ZONE 'UTC') - 1)) / 7.0) AS dow_cos,
       r.rolling_denied_30m, r.rolling_failed_30m, r.rolling_total_30m,
       r.stddev_denied_30m, r.stddev_total_30m,
       COALESCE(a.distinct_auth_codes, 0)::DOUBLE AS distinct_auth_codes,
       COALESCE(a.auth_51_rate, 0.0) AS auth_51_rate,
       COALESCE(a.auth_59_rate, 0.0) AS auth_59_rate
FROM p JOIN r USING (minute_ts) LEFT JOIN a USING (minute_ts)
"""


def hybrid_features(matrix: StatusMatrix, window: int = 30) -> DataFrame:
    """Feature columns of the hybrid detector per status-matrix timestamp.

    For every status s: ``s`` (the matrix value) and ``s_ratio`` (its share);
    for each risk status present, the trailing ``window``-row mean and sample
    deviation (0 for one row); and ``approval_rate`` when approved and denied
    are both statuses. Columns are returned as ``(name, column)`` in a wide
    frame whose column names are ``f0``, ``f1``… with the names in
    :func:`hybrid_feature_names`.
    """
    names = hybrid_feature_names(matrix.statuses)
    total = matrix.total()
    cols = {}
    for s in matrix.statuses:
        cols[s] = matrix.value(s)
    for s in matrix.statuses:
        cols[f"{s}_ratio"] = ratio_zero_den_as_one(matrix.value(s), total)
    if matrix.has("approved") and matrix.has("denied"):
        a, d = matrix.value("approved"), matrix.value("denied")
        cols["approval_rate"] = ratio_zero_den_as_one(a, a + d)
    base = matrix.wide.select("timestamp", *matrix.wide.columns[1:],
                              *[c.alias(f"f{names.index(n)}") for n, c in cols.items()])
    means = {f"f{names.index(s + '_rolling_mean')}": matrix.name(s)
             for s in RISK_STATUSES if matrix.has(s)}
    stds = {f"f{names.index(s + '_rolling_std')}": matrix.name(s)
            for s in RISK_STATUSES if matrix.has(s)}
    rolled = trailing_mean_std(base, "timestamp", window, means, stds) if means else base
    return rolled.select("timestamp", *[f"f{i}" for i in range(len(names))])


def hybrid_feature_names(statuses: tuple[str, ...]) -> list[str]:
    """Feature names in model order: values, shares, rolling stats, approval rate."""
    names = list(statuses) + [f"{s}_ratio" for s in statuses]
    for s in RISK_STATUSES:
        if s in statuses:
            names += [f"{s}_rolling_mean", f"{s}_rolling_std"]
    if "approved" in statuses and "denied" in statuses:
        names.append("approval_rate")
    return names


def hybrid_feature_map(matrix: StatusMatrix, window: int = 30) -> DataFrame:
    """Hybrid features as ``(timestamp, features MAP<STRING,DOUBLE>)``."""
    names = hybrid_feature_names(matrix.statuses)
    wide = hybrid_features(matrix, window)
    kv = []
    for i, n in enumerate(names):
        kv += [F.lit(n), F.col(f"f{i}").cast("double")]
    return wide.select("timestamp", F.create_map(*kv).alias("features"))


def standardize_moments(features: DataFrame, columns=ENSEMBLE_FEATURES) -> DataFrame:
    """One row: mean and population std of every feature (the fitted scaler)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"mean__{c}"), F.stddev_pop(c).alias(f"std__{c}")]
    return features.agg(*aggs)


def scaler_params(moments_row, columns=ENSEMBLE_FEATURES) -> tuple[list[float], list[float]]:
    """Means and scales from a moments row; a zero (or undefined) deviation scales by 1."""
    means, scales = [], []
    for c in columns:
        m = moments_row[f"mean__{c}"]
        s = moments_row[f"std__{c}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s is not None and s != 0 else 1.0)
    return means, scales


def standardize(features: DataFrame, means: list[float], scales: list[float],
                columns=ENSEMBLE_FEATURES, keep=("minute_ts",)) -> DataFrame:
    """``(x - mean) / scale`` per feature, as an ``array<double>`` in column order."""
    arr = F.array(*[((F.col(c) - F.lit(m)) / F.lit(s)) for c, m, s in zip(columns, means, scales)])
    return features.select(*keep, arr.alias("features_std"))
