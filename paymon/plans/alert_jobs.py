"""Jobs of the alert pipeline over the scored-minute table R."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymon.functions.timecols import utc
from paymon.operators import alerts
from paymon.operators.pivots import MINUTE_PIVOT_SQL
from paymon.operators.rules import rule_scores_sql
from paymon.plans.common import rule_table
from paymon.schemas import ACKNOWLEDGEMENTS, NOTIFICATION_LOG, OUTBOX
from paymon.session import cut_lineage
from paymon.sources import store, tables


def acknowledge(r: DataFrame, requests: DataFrame, acks_path: str) -> DataFrame:
    """Apply acknowledgement requests: known ids are appended, unknown ones reported.

    Returns one row per request with ``accepted``; repeated requests for an
    id are all accepted and readers count the latest ``acked_at``.
    """
    known = r.select(F.col("id").alias("anomaly_id")).distinct().withColumn("_known", F.lit(True))
    answered = (requests.join(known, "anomaly_id", "left")
                .select("request_id", "anomaly_id", F.coalesce("_known", F.lit(False)).alias("accepted"),
                        F.col("requested_at").alias("acked_at")))
    answered = cut_lineage(answered)
    store.append_new(answered.where("accepted").select("anomaly_id", "acked_at"),
                     acks_path, ["anomaly_id", "acked_at"], ACKNOWLEDGEMENTS)
    return answered


def dispatch(r: DataFrame, acks_path: str, outbox_path: str, log_path: str,
             routing: alerts.Routing = alerts.Routing(), run_time: dt.datetime | None = None) -> DataFrame:
    """Send every pending alertable minute to its channels; return this run's log rows.

    Order of writes: outbox, then notification log, then acknowledgements of
    every processed anomaly (sent, failed or gated alike), so a second run
    finds nothing pending.
    """
    spark = r.sparkSession
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = utc(run_time)
    acks = store.read_acknowledgements(spark, acks_path)
    pending = cut_lineage(alerts.pending_anomalies(r, acks).dropDuplicates(["id"]))
    tried = cut_lineage(alerts.attempts(pending, routing).withColumn("sent_at", stamp))
    store.append_new(tried.where(F.col("status") == "sent")
                     .select("anomaly_id", "channel", "subject", "body", stamp.alias("created_at")),
                     outbox_path, ["anomaly_id", "channel"], OUTBOX)
    log = tried.select("anomaly_id", "channel", "status", "error_message", "sent_at")
    store.append_new(log, log_path, ["anomaly_id", "channel"], NOTIFICATION_LOG)
    store.append_new(pending.select(F.col("id").alias("anomaly_id"), stamp.alias("acked_at")),
                     acks_path, ["anomaly_id"], ACKNOWLEDGEMENTS)
    return log


def _stored(spark: SparkSession, data_dir: str) -> dict:
    """Where dispatch keeps what it sent, logged and acknowledged; the same on every run."""
    return {name: store.result_folder(spark, data_dir, name) for name in ("acknowledgements", "outbox", "notification_log")}


def acknowledge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored acknowledgement requests to R."""
    r = rule_table(spark, data_dir)
    return acknowledge(r, tables.ack_requests(spark, data_dir), _stored(spark, data_dir)["acknowledgements"])


def alert_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply acknowledgement requests, then dispatch every pending alert of R once.

    What was sent is stored, so the next run returns only alerts that are new.
    """
    return _dispatch_stored(spark, data_dir, rule_table(spark, data_dir))


def _dispatch_stored(spark: SparkSession, data_dir: str, r: DataFrame) -> DataFrame:
    paths = _stored(spark, data_dir)
    acknowledge(r, tables.ack_requests(spark, data_dir), paths["acknowledgements"])
    return dispatch(r, paths["acknowledgements"], paths["outbox"], paths["notification_log"])


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 50 unacknowledged warning or critical minutes, critical first."""
    r = rule_table(spark, data_dir)
    return alerts.pending_alerts(r, tables.ack_requests(spark, data_dir))


def notification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anomaly: sent, or only acknowledged (score below 0.5 or no alert level)."""
    return alerts.notification_gate(rule_table(spark, data_dir))


def route_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alertable minute and channel configured for its severity."""
    return alerts.route_channels(rule_table(spark, data_dir))


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text message and e-mail subject of every alertable minute."""
    return alerts.render_messages(rule_table(spark, data_dir))


def render_chat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-webhook JSON payload of every alertable minute."""
    return alerts.render_chat_payloads(rule_table(spark, data_dir))


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything dispatch has logged, pending alerts included, joined to the anomalies it concerns."""
    r = cut_lineage(rule_table(spark, data_dir))
    _dispatch_stored(spark, data_dir, r)
    log = store.read_table(spark, _stored(spark, data_dir)["notification_log"], NOTIFICATION_LOG)
    return alerts.notification_history(log, r)


# DuckDB statements of the jobs above, over the raw tables, for tests.
_R = rule_scores_sql(MINUTE_PIVOT_SQL)

PENDING_ALERTS_SQL = f"""
WITH c AS (SELECT * FROM ({_R}) WHERE alert_level IN ('WARNING', 'CRITICAL')
           AND id NOT IN (SELECT anomaly_id FROM ack_requests))
SELECT ROW_NUMBER() OVER (ORDER BY CASE WHEN alert_level = 'CRITICAL' THEN 0 ELSE 1 END,
                                   anomaly_score DESC, id)::INT AS rank,
       id, "timestamp", alert_level, anomaly_score, triggered_rules
FROM c ORDER BY rank LIMIT 50
"""

NOTIFICATION_GATE_SQL = f"""
SELECT id, anomaly_score >= 0.5 AND alert_level IN ('WARNING', 'CRITICAL') AS notify
FROM ({_R}) WHERE is_anomaly
"""

ROUTE_CHANNELS_SQL = f"""
SELECT id, trim(unnest(string_split('console,email', ','))) AS channel
FROM ({_R}) WHERE alert_level IN ('WARNING', 'CRITICAL')
"""

ACKNOWLEDGE_ANOMALIES_SQL = f"""
SELECT request_id, anomaly_id, anomaly_id IN (SELECT id FROM ({_R})) AS accepted, requested_at AS acked_at
FROM ack_requests
"""
