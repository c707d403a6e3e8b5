"""Reports on the stored results of the two model-based detectors."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paymon.operators import ensemble, pivots, reports, rules
from paymon.plans import model_jobs
from paymon.schemas import ENSEMBLE_RESULTS, SCORED_STATUSES
from paymon.sources import tables


def by_report(rows) -> dict:
    found: dict = defaultdict(dict)
    for r in rows:
        assert (r.item, r.measure) not in found[r.report]
        found[r.report][r.item, r.measure] = r.value
    return found


def test_ensemble_figures_by_hand(spark):
    minute = 60_000_000
    rows = [(0, 0.2, "NORMAL", (0.1, 0.1, 0.3, 0.3)), (1, 0.8, "CRITICAL", (0.9, 0.7, 0.8, 0.8)),
            (61, 0.6, "WARNING", (0.5, 0.7, 0.6, 0.6)), (62, 0.8, "CRITICAL", (0.7, 0.9, 1.0, 0.6))]
    e = spark.createDataFrame([(m * minute, s, level, (*models, None)) for m, s, level, models in rows],
                              "id long, anomaly_score double, alert_level string, model_scores struct<isolation_forest:double,"
                              "lof:double,ocsvm:double,autoencoder:double,synced_from:string>")
    e = e.withColumns({"timestamp": F.timestamp_micros("id"), "is_anomaly": F.col("alert_level") != "NORMAL"})
    got = by_report(reports.ensemble_figures(e).collect())
    assert got["timeline"] == {(str(m * minute), "score"): s for m, s, _, _ in rows}
    assert got["overview"] == {("all", "total"): 4, ("all", "anomalies"): 3, ("all", "pct"): 75}
    assert got["levels"] == {("NORMAL", "cnt"): 1, ("WARNING", "cnt"): 1, ("CRITICAL", "cnt"): 2}
    assert got["models"] == {("isolation_forest", "avg_score"): 0.7, ("lof", "avg_score"): 0.7667,
                             ("ocsvm", "avg_score"): 0.8, ("autoencoder", "avg_score"): 0.6667}
    assert got["hourly"] == {("0", "critical"): 1, ("0", "warning"): 0, (str(60 * minute), "critical"): 1, (str(60 * minute), "warning"): 1}
    assert {item for item, _ in got["top_critical"]} == {str(minute), str(62 * minute)}
    assert got["top_critical"][str(62 * minute), "lof"] == 0.9
    empty = by_report(reports.ensemble_figures(spark.createDataFrame([], ENSEMBLE_RESULTS)).collect())
    assert empty["overview"]["all", "total"] == 0 and set(empty["models"].values()) == {None} and not empty["timeline"]


def test_ensemble_reports_agree_with_each_other(spark, small_dir, monkeypatch):
    stored = []
    figures = reports.ensemble_figures
    monkeypatch.setattr(reports, "ensemble_figures", lambda e: stored.append(e) or figures(e))
    got = by_report(model_jobs.ensemble_model_reports(spark, small_dir).collect())
    total = got["overview"]["all", "total"]
    assert total == len(got["timeline"]) == sum(got["levels"].values()) > 0
    assert all(0 <= s <= 1 for s in got["timeline"].values())
    assert sum(got["hourly"].values()) == got["overview"]["all", "anomalies"] == pytest.approx(total / 4, rel=0.01)
    assert got["levels"]["CRITICAL", "cnt"] == pytest.approx(total / 10, rel=0.01)
    rows = stored[0].collect()
    assert len({r.id for r in rows}) == len(rows) == total
    for r in rows:
        assert float(r.anomaly_score) == pytest.approx(sum(r.model_scores[f] for f in ensemble.MODEL_FIELDS) / 4, abs=6e-4)
    feats = {r.us: r for r in model_jobs.ensemble_feature_table(spark, small_dir).select(
        "*", F.unix_micros("minute_ts").alias("us")).collect()}
    assert all(r.counts["total_count"] == feats[r.id].total_count and r.counts["auth_51_rate"] == pytest.approx(
        feats[r.id].auth_51_rate, abs=6e-5) for r in rows)


def test_hybrid_reports_stay_within_the_rules(spark, small_dir):
    """Every score lies between the rules' scores with a forest component of 0 and of 1."""
    got = by_report(model_jobs.hybrid_results_reports(spark, small_dir).collect())
    stats = {measure: value for (_, measure), value in got["stats"].items()}
    assert stats["evaluated"] == len(got["timeline"]) == sum(got["histogram"].values()) > 0
    assert stats["anomalies"] == sum(got["levels"].values()) and stats["max_score"] == max(got["timeline"].values())
    matrix = pivots.status_matrix(tables.txn_counts(spark, small_dir))
    wide = matrix.wide.select("timestamp", *[matrix.value(s).alias(f"c_{s}") for s in SCORED_STATUSES]).cache()
    base = wide.agg(*[f(f"c_{s}").alias(f"{n}_{s}") for s in SCORED_STATUSES for n, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    bounds = [rules.score_columns({s: F.col(f"c_{s}") for s in SCORED_STATUSES}, {s: F.lit(base[f"m_{s}"]) for s in SCORED_STATUSES},
                                  {s: F.lit(base[f"s_{s}"]) for s in SCORED_STATUSES}, F.lit(iso), rules.RuleParams())["anomaly_score"]
              for iso in (0.0, 1.0)]
    rows = wide.select(F.unix_micros("timestamp").alias("id"), bounds[0].alias("low"), bounds[1].alias("high")).collect()
    assert len(rows) == len(got["timeline"])
    assert all(float(r.low) - 1e-9 <= got["timeline"][str(r.id), "score"] <= float(r.high) + 1e-9 for r in rows)
