"""The hybrid detector: z-score rules blended with a batch-rescaled isolation forest.

Input is the per-minute status totals in long form (minute, status text,
count), the table the detector has always read. Fitting builds the
zero-filled status matrix (statuses from the data), the per-status baseline
(mean and sample deviation over all matrix rows), the feature matrix
(values, shares, trailing 30-row risk statistics, approval rate), the
standardiser and a 200-tree forest. Evaluating a batch rebuilds the matrix
with the fitted status list (a missing status is 0, an extra one dropped),
rescales the forest decision to [0, 1] with the batch's own minimum and
maximum, and blends 0.6 z component + 0.4 forest component with the rule
floors and levels.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.functions.numeric import round_even
from paymon.functions.timecols import minute_id, trunc_minute
from paymon.models import iforest
from paymon.operators import features as feat
from paymon.operators import pivots, rules
from paymon.schemas import SCORED_STATUSES
from paymon.session import cut_lineage

ISO_EPS = 1e-10


def minute_status_totals(txn: DataFrame) -> DataFrame:
    """Long per-minute totals: (timestamp = minute, status, count) over all merchants."""
    return (txn.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
            .groupBy(trunc_minute(F.col("timestamp")).alias("timestamp"), "status")
            .agg(F.sum("count").alias("count")))


@dataclass
class HybridModel:
    statuses: tuple
    feature_names: list
    baseline: rules.Baseline
    means: list
    scales: list
    forest_nodes: pd.DataFrame
    psi: int
    params: rules.RuleParams
    version: str
    n: int
    decision_min: float | None = None
    decision_max: float | None = None


def _feature_points(matrix: pivots.StatusMatrix, window: int) -> tuple[DataFrame, list]:
    names = feat.hybrid_feature_names(matrix.statuses)
    wide = feat.hybrid_features(matrix, window)
    return wide, names


def fit_hybrid(lines: DataFrame, params: rules.RuleParams = rules.RuleParams(), window: int = 30,
               n_trees: int = 200, psi: int = 256, seed: int = 42) -> HybridModel:
    """Fit baseline, standardiser and forest on all ``lines`` (timestamp, status, count)."""
    m = pivots.status_matrix(lines)
    matrix = pivots.StatusMatrix(cut_lineage(m.wide), m.statuses)
    stats = matrix.wide.agg(*[x for s in matrix.statuses for x in (
        F.avg(matrix.value(s)).alias(f"m{matrix.name(s)}"),
        F.stddev_samp(matrix.value(s)).alias(f"s{matrix.name(s)}"))], F.count(F.lit(1)).alias("n")).first()
    baseline = rules.Baseline(means={s: stats[f"m{matrix.name(s)}"] for s in matrix.statuses},
                              stds={s: stats[f"s{matrix.name(s)}"] for s in matrix.statuses}, n=int(stats["n"]))
    wide, names = _feature_points(matrix, window)
    wide = cut_lineage(wide)
    moments = wide.agg(*[x for i in range(len(names)) for x in (
        F.avg(f"f{i}").alias(f"mean__f{i}"), F.stddev_pop(f"f{i}").alias(f"std__f{i}"))]).first()
    cols = [f"f{i}" for i in range(len(names))]
    means, scales = feat.scaler_params(moments, cols)
    points = cut_lineage(feat.standardize(wide, means, scales, columns=cols, keep=("timestamp",))
                         .select(minute_id(F.col("timestamp")).alias("key"), F.col("features_std").alias("features")))
    nodes, psi_eff = iforest.fit_forest(points, n_trees, psi, seed)
    # Training range of the forest decision, for rescaling with training bounds.
    train = iforest.score_points(points, nodes, psi_eff, ["key"]).agg(
        F.min(-F.col("iforest_score")).alias("lo"), F.max(-F.col("iforest_score")).alias("hi")).first()
    return HybridModel(matrix.statuses, names, baseline, means, scales, nodes, psi_eff, params,
                       dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ"), baseline.n,
                       train["lo"], train["hi"])


def evaluate(lines: DataFrame, model: HybridModel, window: int = 30, iso_bounds: str = "batch") -> DataFrame:
    """Score the timestamps of ``lines`` with a fitted model.

    ``iso_bounds='batch'`` rescales forest decisions with the batch's own
    minimum and maximum (a one-row batch then always gets 1); ``'train'``
    uses the training range, clipped to [0, 1], so a minute's component does
    not depend on which other minutes share its batch (the choice for streams).
    """
    if iso_bounds not in ("batch", "train"):
        raise ValueError("iso_bounds is 'batch' or 'train'")
    m = pivots.status_matrix(lines, statuses=model.statuses)
    matrix = pivots.StatusMatrix(cut_lineage(m.wide), m.statuses)
    wide, names = _feature_points(matrix, window)
    cols = [f"f{i}" for i in range(len(names))]
    std = feat.standardize(wide, model.means, model.scales, columns=cols, keep=("timestamp",))
    points = std.select(minute_id(F.col("timestamp")).alias("key"), "timestamp",
                        F.col("features_std").alias("features"))
    scored = cut_lineage(iforest.score_points(points, model.forest_nodes, model.psi, ["key", "timestamp"]))
    # Decision of the forest: higher is more normal; rescaled inside the batch.
    decision = -F.col("iforest_score")
    if iso_bounds == "train":
        lo, hi = F.lit(model.decision_min), F.lit(model.decision_max)
        rescaled = F.lit(1.0) - (decision - lo) / (hi - lo + F.lit(ISO_EPS))
        iso = F.least(F.greatest(rescaled, F.lit(0.0)), F.lit(1.0))
    else:
        lo = scored.select(F.min(decision)).scalar()
        hi = scored.select(F.max(decision)).scalar()
        iso = F.lit(1.0) - (decision - lo) / (hi - lo + F.lit(ISO_EPS))
    counts = {s: (matrix.value(s) if matrix.has(s) else F.lit(0.0)) for s in SCORED_STATUSES}
    b = model.baseline
    rule_cols = rules.score_columns({s: F.col(f"c_{s}") for s in SCORED_STATUSES},
                                    {s: b.mean(s) for s in SCORED_STATUSES},
                                    {s: b.std(s) for s in SCORED_STATUSES}, F.col("iso"), model.params)
    count_map = F.create_map(*[x for s in model.statuses for x in (F.lit(s), matrix.value(s).cast("bigint"))])
    base = matrix.wide.select("timestamp", *[c.alias(f"c_{s}") for s, c in counts.items()],
                              count_map.alias("counts"))
    joined = base.join(scored.select("timestamp", iso.alias("iso")), "timestamp")
    out = joined.select("timestamp", "counts", *[c.alias(n) for n, c in rule_cols.items()])
    return out.select(minute_id(F.col("timestamp")).alias("id"), "timestamp", "is_anomaly", "anomaly_score",
                      "alert_level", "triggered_rules", "z_scores", "iso_score", "counts",
                      round_even(F.col("z_component"), 3).alias("z_component"))


def summary(model: HybridModel, spark) -> DataFrame:
    """The fitted parameters as rows: one per status with its baseline, plus the model stamp."""
    rows = [(model.version, model.n, s, model.baseline.means.get(s), model.baseline.stds.get(s),
             len(model.feature_names), int(model.forest_nodes["tree"].nunique()), model.psi)
            for s in model.statuses]
    return spark.createDataFrame(rows, "model_version string, num_training_rows long, status string, "
                                       "mean double, std double, n_features int, n_trees int, psi int")


META_SCHEMA = ("version string, n long, psi int, statuses array<string>, feature_names array<string>, "
               "means array<double>, scales array<double>, base_means array<double>, base_stds array<double>, "
               "z_threshold double, z_weight double, warning_score double, critical_score double, "
               "decision_min double, decision_max double")


def save_hybrid(model: HybridModel, spark, path: str) -> str:
    """Store a fitted model as two small tables (parameters, forest nodes) under ``path``."""
    p = model.params
    meta = [(model.version, model.n, model.psi, list(model.statuses), list(model.feature_names),
             [float(v) for v in model.means], [float(v) for v in model.scales],
             [model.baseline.means.get(s) for s in model.statuses],
             [model.baseline.stds.get(s) for s in model.statuses],
             p.z_threshold, p.z_weight, p.warning_score, p.critical_score,
             model.decision_min, model.decision_max)]
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
    spark.createDataFrame(model.forest_nodes, iforest.NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/forest")
    return path


def load_hybrid(spark, path: str) -> HybridModel:
    """Read back a model stored by :func:`save_hybrid`."""
    m = spark.read.parquet(f"{path}/meta").first()
    nodes = spark.read.parquet(f"{path}/forest").toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    statuses = tuple(m["statuses"])
    baseline = rules.Baseline(means=dict(zip(statuses, m["base_means"])),
                              stds=dict(zip(statuses, m["base_stds"])), n=int(m["n"]))
    params = rules.RuleParams(m["z_threshold"], m["z_weight"], m["warning_score"], m["critical_score"])
    return HybridModel(statuses, list(m["feature_names"]), baseline, list(m["means"]), list(m["scales"]),
                       nodes, int(m["psi"]), params, m["version"], int(m["n"]),
                       m["decision_min"], m["decision_max"])
