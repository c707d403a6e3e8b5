"""Jobs of the outlier models and of the two detectors, batch and incremental."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymon.functions.timecols import utc
from paymon.models import autoencoder as ae_mod
from paymon.models import ensemble_model, hybrid, iforest, lof, ocsvm
from paymon.operators import ensemble as ens
from paymon.operators import reports
from paymon.operators.features import scaler_params, standardize_moments
from paymon.plans.common import rule_table
from paymon.plans.feature_jobs import ensemble_feature_table
from paymon.schemas import ENSEMBLE_RESULTS, MODEL_SCORES, RULE_RESULTS
from paymon.session import cut_lineage, ensure_utc, run_folder, storage_root
from paymon.sources import store, tables

HYBRID_RESULTS = T.StructType(RULE_RESULTS.fields + [T.StructField("z_component", T.DoubleType())])


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised ensemble features of every minute as (key, minute_ts, features)."""
    feats = ensemble_feature_table(spark, data_dir)
    means, scales = scaler_params(standardize_moments(feats).first())
    return cut_lineage(ensemble_model.to_points(feats, means, scales))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every minute (200 trees, 256 rows each, seed 42)."""
    points = _points(spark, data_dir)
    nodes, psi = iforest.fit_forest(points, 200, 256, 42)
    return iforest.score_points(points, nodes, psi, ["minute_ts"])


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact local outlier factor (k = 20) of every minute against all minutes."""
    points = _points(spark, data_dir)
    return points.select("key", "minute_ts").join(lof.lof_scores(points, 20), "key").select("minute_ts", "lof")


def lof_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF of every minute against a hashed sample of 4,096 training minutes."""
    points = _points(spark, data_dir)
    return (points.select("key", "minute_ts").join(lof.lof_scores_sampled(points, 20, 4096), "key")
            .select("minute_ts", "lof"))


def one_class_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM score (RBF via random features, nu 0.05) of every minute."""
    points = _points(spark, data_dir)
    return ocsvm.score_ocsvm(points, ocsvm.fit_ocsvm(points, 0.05, 42), ["minute_ts"])


def autoencoder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder reconstruction error of every minute."""
    points = _points(spark, data_dir)
    model, _ = ae_mod.fit_autoencoder(points, 42)
    return ae_mod.score_autoencoder(points, model, ["minute_ts"])


def ensemble_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four-model ensemble on all feature history, store it versioned; one row of its parameters."""
    model = ensemble_model.fit_ensemble(ensemble_feature_table(spark, data_dir))
    path = ensemble_model.save_ensemble(
        model, spark, f"{storage_root(spark)}/paymon/models/ensemble/{model.version}-{uuid.uuid4().hex[:8]}")
    return ensemble_model.summary(model, spark).withColumn("stored_at", F.lit(path))


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all minutes, then score every minute with the fitted ensemble."""
    feats = ensemble_feature_table(spark, data_dir)
    model = ensemble_model.fit_ensemble(feats)
    return ensemble_model.predict(feats, model, lof_train=True)


def _hybrid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cut_lineage(hybrid.minute_status_totals(tables.txn_counts(spark, data_dir)))


def hybrid_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hybrid detector on all history, store it versioned; its baseline per status."""
    model = hybrid.fit_hybrid(_hybrid_lines(spark, data_dir))
    path = hybrid.save_hybrid(model, spark, f"{storage_root(spark)}/paymon/models/hybrid/{model.version}-"
                                            f"{uuid.uuid4().hex[:8]}")
    return hybrid.summary(model, spark).withColumn("stored_at", F.lit(path))


def hybrid_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all history, then score every minute as one batch."""
    lines = _hybrid_lines(spark, data_dir)
    return hybrid.evaluate(lines, hybrid.fit_hybrid(lines))


def batch_iso_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest component of every minute, rescaled to [0, 1] inside the scored batch."""
    return hybrid_evaluate(spark, data_dir).select("id", "timestamp", "iso_score")


# ---------------------------------------------------------------- incremental cycles

def hybrid_cycle(lines: DataFrame, results_path: str, model_params=None) -> DataFrame:
    """One detection cycle: refit on all history, score lines past the table's mark, append.

    Rolling features come from the new lines alone, and the refit includes
    them. Returns the rows appended by this cycle (empty when nothing is new).
    """
    spark = lines.sparkSession
    existing = store.read_table(spark, results_path, HYBRID_RESULTS)
    # As microseconds: a collected timestamp would be a local time of this Python process.
    mark = existing.select(F.max(F.unix_micros("timestamp"))).first()[0]
    new = reports.new_since_mark(lines, mark)
    if new.limit(1).count() == 0:
        return spark.createDataFrame([], HYBRID_RESULTS)
    model = hybrid.fit_hybrid(lines) if model_params is None else hybrid.fit_hybrid(lines, model_params)
    scored = cut_lineage(hybrid.evaluate(new, model))
    store.append_new(scored, results_path, ["id"], HYBRID_RESULTS)
    return scored


def hybrid_detection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cycle against a fresh result table: every minute is past the (empty) mark."""
    path = run_folder(spark, "hybrid_results")
    return hybrid_cycle(_hybrid_lines(spark, data_dir), path)


def mirror_rows(rule_rows: DataFrame) -> DataFrame:
    """Ensemble rows copied from rule results, counts included, for minutes the ensemble cannot score."""
    synced = F.struct(*[F.lit(None).cast("double").alias(f) for f in ens.MODEL_FIELDS],
                      F.lit("rule_based").alias("synced_from")).cast(MODEL_SCORES)
    return rule_rows.select("id", "timestamp", "is_anomaly", "anomaly_score", "alert_level",
                            synced.alias("model_scores"), F.lit(ens.ENSEMBLE_METHOD).alias("ensemble_method"),
                            F.col("counts").cast("map<string,double>").alias("counts"))


def backfill_gaps(rule_results: DataFrame, ensemble_results: DataFrame, features: DataFrame,
                  model: ensemble_model.EnsembleModel | None, limit: int | None = None) -> DataFrame:
    """Ensemble rows for minutes the rule detector has and the ensemble lacks.

    A gap with a feature row and a fitted model is scored; any other gap
    mirrors the rule result, tagged ``synced_from = 'rule_based'``. ``limit``
    takes only the oldest gaps (the rest wait for the next cycle).
    """
    gaps = rule_results.join(ensemble_results.select("timestamp"), "timestamp", "left_anti")
    if limit is not None:
        gaps = gaps.orderBy("timestamp", "id").limit(limit)
    gaps = cut_lineage(gaps)
    if model is None:
        return mirror_rows(gaps)
    gap_feats = features.join(gaps.select(F.col("timestamp").alias("minute_ts")), "minute_ts", "left_semi")
    scored = ensemble_model.predict(gap_feats, model)
    no_feats = gaps.join(features.select(F.col("minute_ts").alias("timestamp")), "timestamp", "left_anti")
    return scored.unionByName(mirror_rows(no_feats))


def ensemble_cycle(features: DataFrame, results_path: str, rule_results: DataFrame,
                   model: ensemble_model.EnsembleModel | None, refit: bool,
                   backfill_limit: int | None = None):
    """One ensemble cycle; returns (model, rows appended by this cycle)."""
    spark = features.sparkSession
    existing = store.read_table(spark, results_path, ENSEMBLE_RESULTS)
    mark = existing.select(F.max(F.unix_micros("timestamp"))).first()[0]
    if model is None or refit:
        model = ensemble_model.fit_ensemble(features)
    new = features if mark is None else features.where(F.col("minute_ts") > utc(mark))
    scored = cut_lineage(ensemble_model.predict(new, model, lof_train=mark is None and refit))
    store.append_new(scored, results_path, ["id"], ENSEMBLE_RESULTS)
    stored = store.read_table(spark, results_path, ENSEMBLE_RESULTS)
    filled = cut_lineage(backfill_gaps(rule_results, stored, features, model, backfill_limit))
    store.append_new(filled, results_path, ["id"], ENSEMBLE_RESULTS)
    return model, scored.unionByName(filled)


def ensemble_detection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first cycle against a fresh result table: fit, score every minute, backfill."""
    path = run_folder(spark, "ensemble_results")
    feats = ensemble_feature_table(spark, data_dir)
    _, rows = ensemble_cycle(feats, path, rule_table(spark, data_dir), None, True)
    return rows



# ---------------------------------------------------------------- reports on the stored results

def ensemble_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure on the ensemble's own results, read from the table that its cycle stored."""
    path = run_folder(spark, "ensemble_results")
    ensemble_cycle(ensemble_feature_table(spark, data_dir), path, rule_table(spark, data_dir), None, True)
    return reports.ensemble_figures(store.read_table(spark, path, ENSEMBLE_RESULTS))


def hybrid_results_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure on the hybrid detector's own results, read from the table that its cycle stored.

    The detector scores each timestamp as reported, seconds included; lines
    that share timestamp and status count with their mean.
    """
    ensure_utc(spark)
    path = run_folder(spark, "hybrid_results")
    lines = cut_lineage(tables.txn_counts(spark, data_dir).select("timestamp", "status", "count"))
    hybrid_cycle(lines, path)
    return reports.hybrid_figures(store.read_table(spark, path, HYBRID_RESULTS), tables.ack_requests(spark, data_dir))
