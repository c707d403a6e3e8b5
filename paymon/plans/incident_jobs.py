"""Jobs on incidents, the series of anomalous minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.operators import incidents
from paymon.operators.pivots import MINUTE_PIVOT_SQL
from paymon.operators.rules import rule_scores_sql
from paymon.plans.common import rule_table
from paymon.schemas import OUTBOX
from paymon.session import cut_lineage
from paymon.sources import store, tables


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their peak, rules and main merchants.

    New incidents and escalations are written to the stored table ``incident_outbox``.
    """
    r = cut_lineage(rule_table(spark, data_dir))
    report = cut_lineage(incidents.incident_report(r, tables.txn_counts(spark, data_dir)))
    alerts = incidents.incident_alerts(report).withColumn("created_at", F.current_timestamp())
    store.append_new(alerts, store.result_folder(spark, data_dir, "incident_outbox"), ["anomaly_id", "channel"], OUTBOX)
    return report


# DuckDB statement of the job above, over the raw tables, for tests.
INCIDENT_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({rule_scores_sql(MINUTE_PIVOT_SQL)}) WHERE is_anomaly),
     marked AS (SELECT *, COALESCE("timestamp" - LAG("timestamp") OVER w > INTERVAL 10 MINUTE, TRUE) AS opens
                FROM r WINDOW w AS (ORDER BY "timestamp")),
     numbered AS (SELECT *, SUM(opens::INT) OVER (ORDER BY "timestamp") AS series FROM marked),
     i AS (SELECT series, MIN(id) AS incident_id, MIN("timestamp") AS started_at, MAX("timestamp") AS ended_at,
                  COUNT(*) AS anomalous_minutes, MAX(anomaly_score) AS peak_score,
                  CASE WHEN BOOL_OR(alert_level = 'CRITICAL') THEN 'CRITICAL' ELSE 'WARNING' END AS alert_level,
                  list_filter(['ALERT_DENIED_ABOVE_NORMAL', 'ALERT_FAILED_ABOVE_NORMAL', 'ALERT_REVERSED_ABOVE_NORMAL',
                               'ALERT_BACKEND_REVERSED_ABOVE_NORMAL'],
                              lambda x: list_contains(flatten(list(triggered_rules)), x)) AS triggered_rules,
                  CASE WHEN arg_min(alert_level, "timestamp") = 'WARNING'
                       THEN MIN("timestamp") FILTER (alert_level = 'CRITICAL') END AS escalated_at
           FROM numbered GROUP BY series),
     own AS (SELECT incident_id, merchant_id, COALESCE(SUM("count"), 0) AS n FROM txn_counts t
             JOIN i ON time_bucket(INTERVAL 1 MINUTE, t."timestamp") BETWEEN started_at AND ended_at
             WHERE status IN ('denied', 'failed', 'reversed', 'backend_reversed') GROUP BY ALL)
SELECT incident_id, started_at, ended_at, anomalous_minutes, peak_score, alert_level, triggered_rules, escalated_at,
       COALESCE((SELECT SUM(n) FROM own WHERE own.incident_id = i.incident_id), 0)::BIGINT AS risk_count,
       COALESCE((SELECT list(merchant_id ORDER BY n DESC, merchant_id)[:5] FROM own
                 WHERE own.incident_id = i.incident_id AND n > 0), []) AS top_merchants
FROM i
"""
