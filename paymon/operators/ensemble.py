"""Combining four raw outlier scores into the ensemble score and level.

Raw scores (higher = more anomalous) are min-max normalised with the bounds
seen in training and clipped to [0, 1]; the ensemble score is their mean.
Warning and critical thresholds are the 75th and 90th percentiles of the
training ensemble scores, so about a quarter of training minutes are flagged
by construction. Fitted bounds and thresholds are a handful of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymon.functions.numeric import round_half_even_exact
from paymon.functions.quantiles import exact_percentiles
from paymon.functions.timecols import minute_id

MODEL_FIELDS = ("isolation_forest", "lof", "ocsvm", "autoencoder")
MIN_RANGE = 1e-10
WARNING_PCT = 0.75
CRITICAL_PCT = 0.90
ENSEMBLE_METHOD = "weighted_average"


@dataclass
class EnsembleParams:
    """Training bounds per raw score and the adaptive thresholds."""

    bounds: dict = field(default_factory=dict)
    warning: float | None = None
    critical: float | None = None
    n: int = 0


def fit_bounds(train: DataFrame, cols: tuple[str, ...]) -> dict:
    """Minimum and maximum of each raw score over the training rows (one aggregate)."""
    row = train.agg(*[x for c in cols for x in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def normalized(col: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo) clipped to [0, 1]; 0 everywhere on a range below 1e-10."""
    if lo is None or hi is None or (hi - lo) < MIN_RANGE:
        return F.lit(0.0)
    scaled = (col.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))


def normalize_scores(df: DataFrame, bounds: dict, names: dict[str, str]) -> DataFrame:
    """Add normalised columns ``names[raw] `` for each raw score column."""
    return df.select("*", *[normalized(F.col(raw), *bounds[raw]).alias(out) for raw, out in names.items()])


def ensemble_mean(cols: list[Column]) -> Column:
    """Equal weights of 0.25 (exact in binary, so equal to the plain mean)."""
    out = F.lit(0.25) * cols[0]
    for c in cols[1:]:
        out = out + F.lit(0.25) * c
    return out


def fit_thresholds(train_scores: DataFrame, score_col: str = "score", approx: bool = False,
                   accuracy: int = 1000) -> tuple[float | None, float | None, int]:
    """75th and 90th percentiles of training scores (linear interpolation) and n.

    The exact form narrows the range of each rank by counting, so no task holds
    all scores. ``approx`` reads them once with ``percentile_approx``, whose rank
    error is at most n / accuracy.
    """
    shares = [WARNING_PCT, CRITICAL_PCT]
    n = train_scores.count()
    found = (train_scores.agg(F.percentile_approx(score_col, shares, accuracy)).first()[0] if approx
             else exact_percentiles(train_scores, score_col, shares))
    if found is None:
        return None, None, n
    return float(found[0]), float(found[1]), n


def level_of(score: Column, warning: float | None, critical: float | None) -> Column:
    """CRITICAL at or above the critical threshold, WARNING at or above warning, else NORMAL."""
    if warning is None or critical is None:
        return F.lit("NORMAL")
    return (F.when(score >= F.lit(critical), F.lit("CRITICAL"))
            .when(score >= F.lit(warning), F.lit("WARNING"))
            .otherwise(F.lit("NORMAL")))


def ensemble_results(scored: DataFrame, norm_cols: dict[str, str], params: EnsembleParams,
                     ts_col: str = "minute_ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project scored minutes onto the ensemble result table.

    ``norm_cols`` maps each model field to the column holding its normalised
    score. The level uses the unrounded mean; the stored score has 3 dp and
    each model score 4 dp. Columns to ``keep`` follow as they are.
    """
    score = ensemble_mean([F.col(norm_cols[f]) for f in MODEL_FIELDS])
    level = level_of(score, params.warning, params.critical)
    model_scores = F.struct(*[round_half_even_exact(F.col(norm_cols[f]), 4).alias(f) for f in MODEL_FIELDS],
                            F.lit(None).cast("string").alias("synced_from"))
    return scored.select(
        minute_id(F.col(ts_col)).alias("id"),
        F.col(ts_col).alias("timestamp"),
        (level != F.lit("NORMAL")).alias("is_anomaly"),
        round_half_even_exact(score, 3).cast("decimal(6,3)").alias("anomaly_score"),
        level.alias("alert_level"),
        model_scores.alias("model_scores"),
        F.lit(ENSEMBLE_METHOD).alias("ensemble_method"), *keep)
