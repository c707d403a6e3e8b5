"""Jobs of the rule detector: baseline, z-scores, rules and the scored-minute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.operators import pivots, restatement, rules
from paymon.plans.common import pivot_table, rule_table, scored_minutes
from paymon.schemas import RULE_RESULTS
from paymon.session import cut_lineage, ensure_utc
from paymon.sources import store, tables


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute of the whole stream scored by the z-score rules at iso 0.5 (table R).

    Minutes that the stored table ``anomaly_results`` does not have yet are appended to it.
    """
    r = cut_lineage(rule_table(spark, data_dir))
    store.append_new(r, store.result_folder(spark, data_dir, "anomaly_results"), ["id"], RULE_RESULTS)
    return r


def status_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each scored status per minute against the minute baseline."""
    scored, baseline = scored_minutes(spark, data_dir)
    return rules.status_z_scores(scored, baseline)


def mandatory_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The above-normal rules fired per minute, in fixed order."""
    scored, _ = scored_minutes(spark, data_dir)
    return scored.select("minute_ts", "mandatory_rules")


def approved_drop_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose approved count fell more than the threshold below normal."""
    scored, _ = scored_minutes(spark, data_dir)
    return rules.approved_drop_tags(scored)


def status_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and interpolated 99th percentile per status of the matrix.

    The percentile aggregate keeps a count per distinct value, so its buffer
    grows with the distinct mean counts of a status, not with its rows.
    """
    ensure_utc(spark)
    return (pivots.status_means(tables.txn_counts(spark, data_dir)).groupBy("status")
            .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                 F.percentile("value", F.lit(0.99)).alias("q99")))


def merchant_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant-minute scored against that merchant's own baseline."""
    pivot = pivot_table(spark, data_dir, keys=("merchant_id",))
    scored = rules.keyed_rule_scores(pivot, ("merchant_id",))
    return scored.select("merchant_id", "minute_ts", "anomaly_score", "alert_level",
                         "is_anomaly", "triggered_rules")


def restated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that the daily runs never scored, or that late lines have given another alert level.

    Results of days that the stored table ``daily_results`` does not have yet are appended to it.
    """
    ensure_utc(spark)
    txn = tables.txn_counts(spark, data_dir)
    deltas = cut_lineage(restatement.arrivals(txn))
    folder = store.result_folder(spark, data_dir, "daily_results")
    store.append_new(restatement.daily_results(deltas), folder, ["id"])
    pivot = cut_lineage(deltas.groupBy("minute_ts").agg(
        *[F.sum(c).cast("long").alias(c) for c in pivots.PIVOT_COLUMNS]))
    return restatement.restated_alerts(spark.read.parquet(folder), rules.rule_scores(pivot), txn)


# DuckDB statements of the jobs above, over the raw tables, for tests.
RULE_SCORES_SQL = rules.rule_scores_sql(pivots.MINUTE_PIVOT_SQL)

STATUS_BASELINE_SQL = f"""
SELECT status, AVG(value) AS mean, STDDEV_SAMP(value) AS std, QUANTILE_CONT(value, 0.99) AS q99
FROM ({pivots.STATUS_MATRIX_SQL}) GROUP BY status
"""

_Z_SQL = f"""
WITH p AS ({pivots.MINUTE_PIVOT_SQL}),
     b AS (SELECT {", ".join(f"AVG({s}::DOUBLE) AS m_{s}, STDDEV_SAMP({s}::DOUBLE) AS s_{s}"
                             for s in ("denied", "failed", "reversed", "backend_reversed", "approved"))} FROM p),
     z AS ({" UNION ALL ".join(
        f"SELECT minute_ts, '{s}' AS status, (p.{s} - b.m_{s}) / b.s_{s} AS z FROM p CROSS JOIN b WHERE b.s_{s} > 0"
        for s in ("denied", "failed", "reversed", "backend_reversed", "approved"))})
"""

STATUS_Z_SCORES_SQL = _Z_SQL + "SELECT minute_ts, status, z, round_even(z, 2) AS z_rounded FROM z"

MANDATORY_RULES_SQL = _Z_SQL + """
SELECT p.minute_ts, COALESCE(list(rule ORDER BY ord) FILTER (WHERE rule IS NOT NULL), []) AS mandatory_rules
FROM p LEFT JOIN (
  SELECT minute_ts, 'ALERT_' || upper(status) || '_ABOVE_NORMAL' AS rule,
         CASE status WHEN 'denied' THEN 1 WHEN 'failed' THEN 2 WHEN 'reversed' THEN 3 ELSE 4 END AS ord
  FROM z WHERE status <> 'approved' AND z > 2.5) r USING (minute_ts)
GROUP BY p.minute_ts
"""

APPROVED_DROP_TAGS_SQL = _Z_SQL + """
SELECT minute_ts, z, 'approved_drop_zscore_' || printf('%.1f', z) AS tag
FROM z WHERE status = 'approved' AND z < -2.5
"""

MERCHANT_RULE_SCORES_SQL = f"""
SELECT merchant_id, "timestamp" AS minute_ts, anomaly_score, alert_level, is_anomaly, triggered_rules
FROM ({rules.rule_scores_sql(pivots.MERCHANT_MINUTE_PIVOT_SQL, keys=("merchant_id",))})
"""
