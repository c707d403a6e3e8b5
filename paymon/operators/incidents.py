"""Incidents: series of anomalous minutes, with what drove them and the alerts they raise.

An operator wants one alert for an outage of an hour, not sixty. Anomalous
minutes with short gaps between them form an incident; it raises an alert when
it begins and another one if it later turns critical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.functions.timecols import MINUTE_US, minute_id, trunc_minute
from paymon.operators.alerts import Routing, channel_list, ts_text
from paymon.operators.rules import RULE_IDS
from paymon.schemas import LEVELS, RISK_STATUSES

GAP_MINUTES = 10
TOP_MERCHANTS = 5


def _level_rank() -> Column:
    return F.array_position(F.array(*[F.lit(level) for level in LEVELS]), F.col("alert_level"))


def find_incidents(r: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per series of anomalous minutes that follow each other by at most ``gap_minutes``.

    ``r`` holds scored minutes. Sessions merge partial results of every task,
    and there is at most one row per minute of the calendar.
    """
    critical = F.min(F.when(F.col("alert_level") == "CRITICAL", F.col("timestamp")))
    fired = [F.when(F.bool_or(F.array_contains("triggered_rules", rule)), F.lit(rule)) for rule in RULE_IDS.values()]
    # Minutes are whole, so one second more than the gap takes in a minute exactly that far away.
    session = F.session_window("timestamp", f"{60 * gap_minutes + 1} seconds")
    return (
        r.where("is_anomaly").groupBy(session.alias("session")).agg(
            F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
            F.count("*").alias("anomalous_minutes"), F.max("anomaly_score").alias("peak_score"),
            F.max(_level_rank()).alias("level"), F.min_by("alert_level", "timestamp").alias("first_level"),
            F.array_compact(F.array(*fired)).alias("triggered_rules"), critical.alias("first_critical"))
        .select(minute_id(F.col("started_at")).alias("incident_id"), "started_at", "ended_at", "anomalous_minutes",
                "peak_score", F.element_at(F.array(*[F.lit(level) for level in LEVELS]), F.col("level").cast("int"))
                .alias("alert_level"), "triggered_rules",
                F.when(F.col("first_level") == "WARNING", F.col("first_critical")).alias("escalated_at")))


def merchant_shares(incidents: DataFrame, txn: DataFrame, top: int = TOP_MERCHANTS) -> DataFrame:
    """Risk counts of each incident in all, and the ``top`` merchants with the most, largest first.

    Incidents are spelt out as their minutes, so lines find theirs by an equal
    minute, and each task sums its lines per merchant before they are shuffled.
    """
    minutes = incidents.select("incident_id", F.explode(F.sequence(
        F.unix_micros("started_at"), F.unix_micros("ended_at"), F.lit(MINUTE_US))).alias("minute"))
    lines = txn.where(F.col("status").isin(*RISK_STATUSES) & F.col("timestamp").isNotNull()).select(
        "merchant_id", "count", F.unix_micros(trunc_minute(F.col("timestamp"))).alias("minute"))
    own = (lines.join(minutes, "minute").groupBy("incident_id", "merchant_id")
           .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("own")))
    largest = Window.partitionBy("incident_id").orderBy(F.desc("own"), F.asc_nulls_last("merchant_id"))
    leading = (own.where((F.col("own") > 0) & F.col("merchant_id").isNotNull())
               .withColumn("place", F.row_number().over(largest)).where(F.col("place") <= top)
               .groupBy("incident_id").agg(F.array_sort(F.collect_list(F.struct("place", "merchant_id"))).alias("m")))
    totals = own.groupBy("incident_id").agg(F.sum("own").alias("risk_count"))
    return totals.join(leading, "incident_id", "left").select("incident_id", "risk_count", "m.merchant_id")


def incident_report(r: DataFrame, txn: DataFrame) -> DataFrame:
    """Incidents of the scored minutes ``r`` with their risk counts and main merchants in the lines ``txn``."""
    found = find_incidents(r)
    return found.join(merchant_shares(found, txn), "incident_id", "left").select(
        *found.columns, F.coalesce("risk_count", F.lit(0)).cast("long").alias("risk_count"),
        F.coalesce("merchant_id", F.array().cast("array<long>")).alias("top_merchants"))


def incident_alerts(incidents: DataFrame, routing: Routing = Routing()) -> DataFrame:
    """Outbox rows: one alert when an incident begins, one more when it turns critical.

    Each carries the id of the minute that raised it, so an incident that goes
    on, or is reported again, raises nothing twice.
    """
    begun = F.when(F.col("escalated_at").isNotNull(), "WARNING").otherwise(F.col("alert_level"))
    raised = F.array_compact(F.array(
        F.struct(F.col("started_at").alias("timestamp"), begun.alias("alert_level"), F.lit("began").alias("event")),
        F.when(F.col("escalated_at").isNotNull(), F.struct(
            F.col("escalated_at").alias("timestamp"), F.lit("CRITICAL").alias("alert_level"),
            F.lit("escalated").alias("event")))))
    rows = incidents.withColumn("raised", F.explode(raised)).drop("alert_level").select("*", "raised.*").withColumn(
        "channel", F.explode(F.transform(channel_list(routing), F.lower)))
    merchants = F.when(F.size("top_merchants") > 0, F.array_join("top_merchants", ", ")).otherwise("N/A")
    rules = F.when(F.size("triggered_rules") > 0, F.array_join("triggered_rules", ", ")).otherwise("N/A")
    lines = {"Level": F.col("alert_level"), "Began": ts_text("started_at"), "Rules": rules, "Main merchants": merchants}
    return rows.where(F.col("channel").isin(*routing.configured)).select(
        minute_id(F.col("timestamp")).alias("anomaly_id"), "channel",
        F.concat(F.lit("["), "alert_level", F.lit("] Payment incident "), "event", F.lit(" at "), ts_text()).alias("subject"),
        F.concat_ws("\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()]).alias("body"))
