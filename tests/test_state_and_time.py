"""Stored state, advice, limits and instants that do not depend on any time zone."""

import time

import pytest
from pyspark.sql import functions as F

from paymon.functions.timecols import utc
from paymon.operators import reports
from paymon.session import run_folder
from paymon.sources import store


def test_append_keeps_one_row_for_each_key(spark):
    path = run_folder(spark, "append")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, v string")
    store.append_new(rows, path, ["id"])
    store.append_new(rows, path, ["id"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_scored_minutes_are_stored_once(spark, small_dir):
    from paymon.plans import rule_jobs

    scored = rule_jobs.rule_scores(spark, small_dir)
    rule_jobs.rule_scores(spark, small_dir)
    stored = spark.read.parquet(store.result_folder(spark, small_dir, "anomaly_results"))
    assert stored.count() == stored.select("id").distinct().count() == scored.count() > 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Sao_Paulo"])
def test_second_cycle_scores_later_minutes_only(spark, monkeypatch, zone):
    from paymon.plans.model_jobs import hybrid_cycle

    def lines(n):
        minute = F.floor(F.col("id") / 2)
        return spark.range(2 * n).select(
            F.timestamp_seconds(1772323200 + 60 * minute).alias("timestamp"),
            F.when(F.col("id") % 2 == 0, "approved").otherwise("denied").alias("status"), (50 + minute % 7).alias("count"))

    path = run_folder(spark, "cycles")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        first, second = hybrid_cycle(lines(60), path), hybrid_cycle(lines(90), path)
        assert (first.count(), second.count()) == (60, 30)
        assert second.agg(F.min("timestamp")).first()[0] > first.agg(F.max("timestamp")).first()[0]
        assert spark.read.parquet(path).count() == 90
        assert hybrid_cycle(lines(90), path).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_second_dispatch_sends_nothing_and_the_history_stays(spark, small_dir):
    from paymon.plans import alert_jobs

    alert_jobs.alert_dispatch(spark, small_dir)
    assert alert_jobs.alert_dispatch(spark, small_dir).count() == 0
    history = alert_jobs.notification_history(spark, small_dir)
    log = spark.read.parquet(store.result_folder(spark, small_dir, "notification_log"))
    assert history.count() == log.count() > 0


def test_gaps_without_features_copy_the_rule_result(spark):
    from paymon.plans.model_jobs import backfill_gaps
    from paymon.schemas import ENSEMBLE_RESULTS

    rules = spark.range(3).select("id", F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.lit(True).alias("is_anomaly"),
                                  F.lit(0.7).alias("anomaly_score"), F.lit("WARNING").alias("alert_level"),
                                  F.create_map(F.lit("denied"), F.col("id")).alias("counts"))
    have = spark.createDataFrame([], ENSEMBLE_RESULTS)
    got = backfill_gaps(rules, have, None, None, limit=2).collect()
    assert sorted((r.id, r.anomaly_score, r.model_scores.synced_from, r.counts["denied"]) for r in got) == [
        (0, 0.7, "rule_based", 0.0), (1, 0.7, "rule_based", 1.0)]


def test_limits_over_the_most_are_refused(spark):
    with pytest.raises(ValueError):
        reports.query_transactions(spark.createDataFrame([], "timestamp timestamp, status string"), limit=5001)
