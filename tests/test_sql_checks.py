"""Jobs compared with their DuckDB statements over the smallest tables."""

import pytest

import compare
from paymon.plans import alert_jobs, feature_jobs, report_jobs, rule_jobs

CASES = [
    (feature_jobs.minute_pivot, feature_jobs.MINUTE_PIVOT_SQL),
    (feature_jobs.merchant_minute_pivot, feature_jobs.MERCHANT_MINUTE_PIVOT_SQL),
    (feature_jobs.status_matrix, feature_jobs.STATUS_MATRIX_SQL),
    (feature_jobs.status_shares, feature_jobs.STATUS_SHARES_SQL),
    (feature_jobs.approval_rate, feature_jobs.APPROVAL_RATE_SQL),
    (feature_jobs.outcome_rates, feature_jobs.OUTCOME_RATES_SQL),
    (feature_jobs.auth_code_features, feature_jobs.AUTH_CODE_FEATURES_SQL),
    (feature_jobs.cyclical_time, feature_jobs.CYCLICAL_TIME_SQL),
    (feature_jobs.rolling_60, feature_jobs.ROLLING_60_SQL),
    (feature_jobs.rolling_30, feature_jobs.ROLLING_30_SQL),
    (feature_jobs.rolling_risk_stats, feature_jobs.ROLLING_RISK_STATS_SQL),
    (feature_jobs.ensemble_features, feature_jobs.ENSEMBLE_FEATURES_SQL),
    (feature_jobs.standardize_features, feature_jobs.STANDARDIZE_FEATURES_SQL),
    (feature_jobs.status_trend_60, feature_jobs.STATUS_TREND_60_SQL),
    (feature_jobs.backend_reversed_trend, feature_jobs.BACKEND_REVERSED_TREND_SQL),
    (feature_jobs.latest_minutes, feature_jobs.LATEST_MINUTES_SQL),
    (feature_jobs.merchant_rolling_60, feature_jobs.MERCHANT_ROLLING_60_SQL),
    (rule_jobs.rule_scores, rule_jobs.RULE_SCORES_SQL),
    (rule_jobs.status_z_scores, rule_jobs.STATUS_Z_SCORES_SQL),
    (rule_jobs.mandatory_rules, rule_jobs.MANDATORY_RULES_SQL),
    (rule_jobs.approved_drop_tags, rule_jobs.APPROVED_DROP_TAGS_SQL),
    (rule_jobs.status_baseline, rule_jobs.STATUS_BASELINE_SQL),
    (rule_jobs.merchant_rule_scores, rule_jobs.MERCHANT_RULE_SCORES_SQL),
    (report_jobs.status_summary, report_jobs.STATUS_SUMMARY_SQL),
    (report_jobs.latest_transactions, report_jobs.LATEST_TRANSACTIONS_SQL),
    (report_jobs.hourly_status_totals, report_jobs.HOURLY_STATUS_TOTALS_SQL),
    (report_jobs.hourly_auth_code_totals, report_jobs.HOURLY_AUTH_CODE_TOTALS_SQL),
    (report_jobs.checkout_comparison, report_jobs.CHECKOUT_COMPARISON_SQL),
    (report_jobs.checkout_anomalies, report_jobs.CHECKOUT_ANOMALIES_SQL),
    (report_jobs.checkout_anomaly_report, report_jobs.CHECKOUT_ANOMALY_REPORT_SQL),
    (report_jobs.daily_volume, report_jobs.DAILY_VOLUME_SQL),
    (report_jobs.score_timeline, report_jobs.SCORE_TIMELINE_SQL),
    (report_jobs.alerts_by_level, report_jobs.ALERTS_BY_LEVEL_SQL),
    (report_jobs.score_histogram, report_jobs.SCORE_HISTOGRAM_SQL),
    (report_jobs.top_critical, report_jobs.TOP_CRITICAL_SQL),
    (report_jobs.detection_stats, report_jobs.DETECTION_STATS_SQL),
    (report_jobs.run_summary, report_jobs.RUN_SUMMARY_SQL),
    (alert_jobs.pending_alerts, alert_jobs.PENDING_ALERTS_SQL),
    (alert_jobs.notification_gate, alert_jobs.NOTIFICATION_GATE_SQL),
    (alert_jobs.route_channels, alert_jobs.ROUTE_CHANNELS_SQL),
    (alert_jobs.acknowledge_anomalies, alert_jobs.ACKNOWLEDGE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck_small, job, sql):
    compare.assert_same(job(spark, small_dir), duck_small, sql)


def test_parameterised_reads(spark, small_dir, duck_small):
    start, end, mark = "2026-03-10 00:00:00", "2026-03-10 23:59:59", "2026-03-20 00:00:00"
    compare.assert_same(report_jobs.query_transactions(spark, small_dir, "denied", start, end, 500), duck_small,
                        report_jobs.QUERY_TRANSACTIONS_SQL_TEMPLATE.format(status="denied", start=start,
                                                                           end=end, limit=500))
    compare.assert_same(report_jobs.query_anomalies(spark, small_dir, "critical", limit=100), duck_small,
                        report_jobs.QUERY_ANOMALIES_SQL_TEMPLATE.format(level="critical", limit=100))
    compare.assert_same(report_jobs.new_since_mark(spark, small_dir, mark), duck_small,
                        report_jobs.NEW_SINCE_MARK_SQL_TEMPLATE.format(mark=mark))
    compare.assert_same(report_jobs.late_rows(spark, small_dir, mark), duck_small,
                        report_jobs.LATE_ROWS_SQL_TEMPLATE.format(run_at=mark))


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "minute_pivot", "merchant_minute_pivot", "auth_code_features", "rolling_60", "ensemble_features",
    "rule_scores", "merchant_rule_scores", "status_summary", "latest_transactions", "checkout_anomalies",
    "daily_volume", "detection_stats", "pending_alerts", "acknowledge_anomalies", "status_baseline"}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_tables(spark, job, sql):
    # The odd tables hold nulls, repeated rows and repeated keys.
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    compare.assert_same(job(spark, folder), compare.duck(folder), sql)
