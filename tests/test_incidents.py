"""Incidents from scored minutes and count lines worked out by hand."""

import datetime as dt

import compare
from paymon.operators import incidents
from paymon.plans import incident_jobs
from paymon.schemas import TXN_COUNTS
from paymon.session import storage_root
from paymon.sources import store

DENIED, FAILED = "ALERT_DENIED_ABOVE_NORMAL", "ALERT_FAILED_ABOVE_NORMAL"


def at(day, hour, minute, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


def scored(spark, rows):
    return spark.createDataFrame(
        [(t, level != "NORMAL", score, level, rules) for t, level, score, rules in rows],
        "timestamp timestamp, is_anomaly boolean, anomaly_score double, alert_level string, triggered_rules array<string>")


MINUTES = [
    (at(1, 23, 50), "WARNING", 0.5, [FAILED]),
    (at(1, 23, 55), "NORMAL", 0.2, []),
    (at(2, 0, 0), "CRITICAL", 0.8, [DENIED, FAILED, "approved_drop_zscore_-3.1"]),
    (at(2, 0, 3), "WARNING", 0.6, [DENIED]),
    (at(2, 0, 14), "WARNING", 0.55, ["approved_drop_zscore_-2.9"]),
    (at(3, 9, 0), "CRITICAL", 0.9, [DENIED, FAILED]),
]
LINES = [
    (at(1, 23, 50, 30), 7, "failed", 5), (at(1, 23, 55), 3, "denied", 9), (at(2, 0, 3, 59), 4, "reversed", 5),
    (at(2, 0, 3), 8, "approved", 90), (at(2, 0, 3), 9, "denied", -4), (at(2, 0, 3), 9, " denied", 50),
    (at(2, 0, 4), 5, "denied", 100), (at(2, 0, 0), 6, "denied", None), (at(3, 9, 0), 1, "denied", 2),
    *[(at(3, 9, 0), 10 + m, "failed", m) for m in range(1, 7)],
]


def test_an_incident_crosses_midnight_and_ends_after_eleven_minutes(spark):
    lines = spark.createDataFrame([(*line, line[0]) for line in LINES], TXN_COUNTS)
    got = {r.started_at: r for r in incidents.incident_report(scored(spark, MINUTES), lines).collect()}
    assert len(got) == 3
    night = got[at(1, 23, 50)]
    assert (night.ended_at, night.anomalous_minutes, night.peak_score, night.alert_level) == (at(2, 0, 3), 3, 0.8, "CRITICAL")
    assert (night.triggered_rules, night.escalated_at) == ([DENIED, FAILED], at(2, 0, 0))
    assert (night.risk_count, night.top_merchants) == (5 + 9 + 5 - 4, [3, 4, 7])
    quiet = got[at(2, 0, 14)]
    assert (quiet.triggered_rules, quiet.escalated_at, quiet.risk_count, quiet.top_merchants) == ([], None, 0, [])
    assert got[at(3, 9, 0)].escalated_at is None and got[at(3, 9, 0)].top_merchants == [16, 15, 14, 13, 1]


def test_a_second_alert_comes_only_with_an_escalation(spark):
    lines = spark.createDataFrame([], TXN_COUNTS)
    outbox = f"{storage_root(spark)}/incident-outbox-test"

    def send(minutes):
        alerts = incidents.incident_alerts(incidents.incident_report(scored(spark, minutes), lines))
        store.append_new(alerts, outbox, ["anomaly_id", "channel"])
        return sorted(r.subject for r in spark.read.parquet(outbox).collect())

    first = ["[WARNING] Payment incident began at 2026-03-01 23:50:00"]
    assert send(MINUTES[:2]) == first
    assert send(MINUTES[:2]) == first
    escalated = ["[CRITICAL] Payment incident escalated at 2026-03-02 00:00:00", *first]
    assert send(MINUTES[:3]) == escalated
    assert send(MINUTES[:4]) == escalated
    assert len(send(MINUTES)) == 4


def test_report_matches_sql_and_writes_each_alert_once(spark, small_dir, duck_small):
    report = incident_jobs.incident_report(spark, small_dir)
    compare.assert_same(report, duck_small, incident_jobs.INCIDENT_REPORT_SQL)
    outbox = store.result_folder(spark, small_dir, "incident_outbox")
    raised = report.count() + report.where("escalated_at is not null").count()
    assert spark.read.parquet(outbox).count() == raised
    incident_jobs.incident_report(spark, small_dir)
    assert spark.read.parquet(outbox).count() == raised
