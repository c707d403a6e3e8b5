"""Plans: the relational jobs stay in the JVM and push their filters into the scan."""

import pytest

from paymon.plans import alert_jobs, feature_jobs, report_jobs, rule_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JOBS = [feature_jobs.minute_pivot, feature_jobs.rolling_60, feature_jobs.ensemble_features,
        feature_jobs.merchant_rolling_60, rule_jobs.rule_scores, rule_jobs.merchant_rule_scores,
        report_jobs.detection_stats, report_jobs.evaluate_minute_requests, report_jobs.checkout_anomalies,
        alert_jobs.pending_alerts, alert_jobs.render_messages]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_relational_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = report_jobs.query_transactions(spark, small_dir, "denied", "2026-03-10 00:00:00", "2026-03-10 23:59:59")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), IsNotNull(timestamp), EqualTo(status,denied)" in plan
    hourly = report_jobs.hourly_status_totals(spark, small_dir)
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp,status:string,count:int>" in plan
