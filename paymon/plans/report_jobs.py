"""Report, read and on-demand evaluation jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.operators import advice, alerts, checkout, reports, requests
from paymon.operators.pivots import MINUTE_PIVOT_SQL
from paymon.operators.rules import RuleParams, fit_baseline, rule_scores_sql
from paymon.plans.common import pivot_table, rule_table
from paymon.session import cut_lineage, ensure_utc
from paymon.sources import tables


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status text: lines, sum, mean, maximum and time range."""
    return reports.status_summary(tables.txn_counts(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 newest count lines."""
    return reports.latest_transactions(tables.txn_counts(spark, data_dir))


def query_transactions(spark: SparkSession, data_dir: str, status: str | None = None,
                       start=None, end=None, limit: int = 500) -> DataFrame:
    """Count lines by exact status and inclusive time range, newest first."""
    return reports.query_transactions(tables.txn_counts(spark, data_dir), status, start, end, limit)


def hourly_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums of approved and of denied counts."""
    ensure_utc(spark)
    return reports.hourly_totals(tables.txn_counts(spark, data_dir), "status", ("approved", "denied"))


def hourly_auth_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums of insufficient-funds (51) and suspected-fraud (59) responses."""
    ensure_utc(spark)
    return reports.hourly_totals(tables.auth_code_counts(spark, data_dir), "auth_code", ("51", "59"))


def checkout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checkout rows with today and the baselines, for comparison by hour label."""
    return reports.checkout_comparison(tables.checkout(spark, data_dir))


def checkout_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every checkout hour flagged dropout, spike, below normal or normal against its monthly average."""
    return checkout.checkout_anomalies(tables.checkout(spark, data_dir))


def checkout_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the flagged checkout hours, with their deviation from the monthly average."""
    return checkout.checkout_anomaly_report(tables.checkout(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount transacted per day for the latest 90 days present."""
    return reports.daily_volume(tables.transactions_db(spark, data_dir))


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest 3,000 scored minutes with their scores."""
    return reports.score_timeline(rule_table(spark, data_dir))


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous scored minutes per alert level."""
    return reports.alerts_by_level(rule_table(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores in twenty equal buckets on [0, 1); a score of 1 lands in bucket 21."""
    return reports.score_histogram(rule_table(spark, data_dir))


def top_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 highest-scoring critical minutes, with rules and whether each was acknowledged."""
    return reports.top_critical(rule_table(spark, data_dir), tables.ack_requests(spark, data_dir))


def query_anomalies(spark: SparkSession, data_dir: str, level: str | None = None, start=None, end=None,
                    only_anomalies: bool = True, limit: int = 100) -> DataFrame:
    """Scored minutes filtered by level and time, highest score first, limited."""
    return reports.query_anomalies(rule_table(spark, data_dir), level, start, end, only_anomalies, limit)


def detection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health summary: counts, score statistics, time range, notified and pending."""
    return reports.detection_stats(rule_table(spark, data_dir), tables.ack_requests(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a scoring run over every minute."""
    return reports.run_summary(rule_table(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator advice for every scored minute from its level and rules."""
    return advice.recommendations(rule_table(spark, data_dir))


def validate_minute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-demand minute requests turned into typed counts or a rejection reason."""
    return requests.validate_minute_requests(tables.eval_requests(spark, data_dir))


def evaluate_minute_requests(spark: SparkSession, data_dir: str,
                             params: RuleParams = RuleParams()) -> DataFrame:
    """Score valid on-demand requests against the baseline of all count lines."""
    baseline = fit_baseline(pivot_table(spark, data_dir))
    # Scoring uses every count many times; without this cut the optimizer puts the parsing into each use.
    validated = cut_lineage(requests.validate_minute_requests(tables.eval_requests(spark, data_dir)))
    return requests.evaluate_minute_requests(validated, baseline, params)


def inline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous on-demand evaluations fanned out to the configured channels."""
    return alerts.inline_alerts(evaluate_minute_requests(spark, data_dir))


def new_since_mark(spark: SparkSession, data_dir: str, mark=None) -> DataFrame:
    """Count lines strictly after ``mark`` (every timestamped line when there is none)."""
    return reports.new_since_mark(tables.txn_counts(spark, data_dir), mark)


def late_rows(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """Lines that arrived after a run for minutes at or before its mark."""
    if run_at is None:
        run_at = tables.txn_counts(spark, data_dir).select(F.max(F.unix_micros("ingested_at"))).first()[0]
    return reports.late_rows(tables.txn_counts(spark, data_dir), run_at)


# DuckDB statements of the jobs above, over the raw tables, for tests.
_R = rule_scores_sql(MINUTE_PIVOT_SQL)

STATUS_SUMMARY_SQL = """
SELECT status, COUNT(*) AS "rows", SUM("count")::BIGINT AS total,
       ROUND(SUM("count")::DECIMAL(38,0) / NULLIF(COUNT("count"), 0), 2)::DECIMAL(20,2) AS mean,
       MAX("count") AS max_count, MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM txn_counts GROUP BY status
"""

LATEST_TRANSACTIONS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY "timestamp" DESC NULLS FIRST, ingested_at DESC, merchant_id)::INT AS rank,
       "timestamp", status, "count"
FROM txn_counts ORDER BY rank LIMIT 200
"""

HOURLY_STATUS_TOTALS_SQL = """
SELECT status, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hr, SUM("count")::BIGINT AS total
FROM txn_counts WHERE status IN ('approved', 'denied') AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

HOURLY_AUTH_CODE_TOTALS_SQL = """
SELECT auth_code, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hr, SUM("count")::BIGINT AS total
FROM auth_code_counts WHERE auth_code IN ('51', '59') AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

CHECKOUT_COMPARISON_SQL = """
SELECT source, "time", today, yesterday, same_day_last_week, avg_last_week, avg_last_month FROM checkout
"""

CHECKOUT_ANOMALIES_SQL = """
SELECT source, "time", today, avg_last_month,
       CASE WHEN avg_last_month <> 0
            THEN ROUND(100 * (today - avg_last_month)::DECIMAL(18,4) / avg_last_month, 1) END::DECIMAL(12,1)
         AS deviation_pct,
       CASE WHEN avg_last_month > 3 AND today = 0 THEN 'DROPOUT'
            WHEN today > 1.5 * avg_last_month THEN 'SPIKE'
            WHEN today < 0.5 * avg_last_month AND avg_last_month > 3 THEN 'BELOW_NORMAL'
            ELSE 'NORMAL' END AS anomaly_flag
FROM checkout
"""

CHECKOUT_ANOMALY_REPORT_SQL = f"SELECT * FROM ({CHECKOUT_ANOMALIES_SQL}) WHERE anomaly_flag <> 'NORMAL'"

DAILY_VOLUME_SQL = """
SELECT "day" AS d, SUM(amount_transacted)::DOUBLE AS volume FROM transactions_db
GROUP BY 1 ORDER BY 1 DESC LIMIT 90
"""

SCORE_TIMELINE_SQL = f"""
SELECT "timestamp" AS ts, anomaly_score::DOUBLE AS anomaly_score FROM ({_R}) ORDER BY "timestamp" LIMIT 3000
"""

ALERTS_BY_LEVEL_SQL = f"SELECT alert_level, COUNT(*) AS cnt FROM ({_R}) WHERE is_anomaly GROUP BY 1"

SCORE_HISTOGRAM_SQL = f"""
SELECT (FLOOR(anomaly_score * 20) + 1)::INT AS bucket, COUNT(*) AS cnt FROM ({_R}) GROUP BY 1
"""

TOP_CRITICAL_SQL = f"""
SELECT id, "timestamp", anomaly_score, triggered_rules,
       id IN (SELECT anomaly_id FROM ack_requests) AS notified
FROM ({_R}) WHERE alert_level = 'CRITICAL' ORDER BY anomaly_score DESC, id DESC LIMIT 40
"""

DETECTION_STATS_SQL = f"""
WITH r AS ({_R}), a AS (SELECT DISTINCT anomaly_id FROM ack_requests),
     f AS (SELECT r.*, a.anomaly_id IS NOT NULL AS notified FROM r LEFT JOIN a ON a.anomaly_id = r.id)
SELECT COUNT(*) AS evaluated,
       SUM(CASE WHEN is_anomaly THEN 1 ELSE 0 END)::BIGINT AS anomalies,
       SUM(CASE WHEN alert_level = 'CRITICAL' THEN 1 ELSE 0 END)::BIGINT AS critical,
       SUM(CASE WHEN alert_level = 'WARNING' THEN 1 ELSE 0 END)::BIGINT AS warning,
       ROUND(SUM(anomaly_score)::DECIMAL(38,3) / COUNT(anomaly_score), 4)::DECIMAL(10,4) AS avg_score,
       MAX(anomaly_score) AS max_score, MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts,
       SUM(CASE WHEN notified THEN 1 ELSE 0 END)::BIGINT AS notified,
       SUM(CASE WHEN is_anomaly AND NOT notified THEN 1 ELSE 0 END)::BIGINT AS pending
FROM f
"""

RUN_SUMMARY_SQL = f"""
WITH r AS ({_R})
SELECT COUNT(*) AS evaluated,
       SUM(CASE WHEN is_anomaly THEN 1 ELSE 0 END)::BIGINT AS anomalies,
       ROUND(100.0 * SUM(CASE WHEN is_anomaly THEN 1 ELSE 0 END)::DECIMAL(38,0) / NULLIF(COUNT(*), 0), 2)::DOUBLE
         AS anomaly_pct,
       SUM(CASE WHEN alert_level = 'WARNING' THEN 1 ELSE 0 END)::BIGINT AS warning,
       SUM(CASE WHEN alert_level = 'CRITICAL' THEN 1 ELSE 0 END)::BIGINT AS critical,
       COALESCE((SELECT list(id ORDER BY anomaly_score DESC, id) FROM
                   (SELECT id, anomaly_score FROM r WHERE alert_level = 'CRITICAL'
                    ORDER BY anomaly_score DESC, id LIMIT 10)), []) AS top_critical_ids
FROM r
"""

NEW_SINCE_MARK_SQL_TEMPLATE = """
SELECT "timestamp", merchant_id, status, "count", ingested_at FROM txn_counts
WHERE "timestamp" > TIMESTAMPTZ '{mark}+00'
"""

LATE_ROWS_SQL_TEMPLATE = """
WITH m AS (SELECT MAX("timestamp") AS mark FROM txn_counts WHERE ingested_at <= TIMESTAMPTZ '{run_at}+00')
SELECT "timestamp", merchant_id, status, "count", ingested_at,
       FLOOR((epoch_us(ingested_at) - epoch_us("timestamp")) / 60000000.0)::BIGINT AS lateness_minutes
FROM txn_counts, m
WHERE ingested_at > TIMESTAMPTZ '{run_at}+00' AND "timestamp" IS NOT NULL AND "timestamp" <= m.mark
"""

QUERY_TRANSACTIONS_SQL_TEMPLATE = """
SELECT ROW_NUMBER() OVER (ORDER BY "timestamp" DESC, ingested_at DESC, merchant_id)::INT AS rank,
       "timestamp", status, "count", merchant_id, ingested_at
FROM txn_counts
WHERE status = '{status}' AND "timestamp" >= TIMESTAMPTZ '{start}+00' AND "timestamp" <= TIMESTAMPTZ '{end}+00'
ORDER BY rank LIMIT {limit}
"""

QUERY_ANOMALIES_SQL_TEMPLATE = f"""
SELECT ROW_NUMBER() OVER (ORDER BY anomaly_score DESC, "timestamp" DESC)::INT AS rank,
       id, "timestamp", anomaly_score, alert_level, triggered_rules
FROM ({_R}) WHERE alert_level = upper('{{level}}') AND is_anomaly
ORDER BY rank LIMIT {{limit}}
"""

INGEST_TXN_COUNTS_SQL = """
SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS "day" FROM txn_counts
WHERE "timestamp" IS NOT NULL AND ("count" IS NULL OR "count" >= 0)
"""

INGEST_AUTH_CODE_COUNTS_SQL = INGEST_TXN_COUNTS_SQL.replace("txn_counts", "auth_code_counts")
INGEST_CHECKOUT_REPORTS_SQL = "SELECT * FROM checkout"
INGEST_DAILY_OPERATIONS_SQL = "SELECT * FROM transactions_db"
