"""Declared schemas of the raw inputs and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six payment outcomes, in report order.
STATUSES = ("approved", "denied", "failed", "reversed", "backend_reversed", "refunded")
# Statuses whose rise above normal is an alert, in rule order.
RISK_STATUSES = ("denied", "failed", "reversed", "backend_reversed")
# Statuses that get a z-score: the risk statuses, then approved (refunded is never scored).
SCORED_STATUSES = RISK_STATUSES + ("approved",)
LEVELS = ("NORMAL", "WARNING", "CRITICAL")

TXN_COUNTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

AUTH_CODE_COUNTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("auth_code", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CHECKOUT = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("today", T.IntegerType()),
    T.StructField("yesterday", T.IntegerType()),
    T.StructField("same_day_last_week", T.IntegerType()),
    T.StructField("avg_last_week", T.DecimalType(10, 2)),
    T.StructField("avg_last_month", T.DecimalType(10, 2)),
])

# The export's own column names, including its misspelt merchant count.
TRANSACTIONS_DB = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("entity", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price_tier", T.StringType()),
    T.StructField("anticipation_method", T.StringType()),
    T.StructField("nitro_or_d0", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("installments", T.IntegerType()),
    T.StructField("amount_transacted", T.DecimalType(15, 2)),
    T.StructField("quantity_transactions", T.IntegerType()),
    T.StructField("quantitu_of_merchants", T.IntegerType()),
])

EVAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ACK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("anomaly_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

INPUTS = {
    "txn_counts": TXN_COUNTS,
    "auth_code_counts": AUTH_CODE_COUNTS,
    "checkout": CHECKOUT,
    "transactions_db": TRANSACTIONS_DB,
    "eval_requests": EVAL_REQUESTS,
    "ack_requests": ACK_REQUESTS,
}

# Model scores of an ensemble result; mirrored rows carry only synced_from.
MODEL_SCORES = T.StructType([
    T.StructField("isolation_forest", T.DoubleType()),
    T.StructField("lof", T.DoubleType()),
    T.StructField("ocsvm", T.DoubleType()),
    T.StructField("autoencoder", T.DoubleType()),
    T.StructField("synced_from", T.StringType()),
])

# The scored-minute table of the rule (hybrid) detector.
RULE_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_score", T.DecimalType(6, 3)),
    T.StructField("alert_level", T.StringType()),
    T.StructField("triggered_rules", T.ArrayType(T.StringType())),
    T.StructField("z_scores", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("iso_score", T.DecimalType(6, 3)),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])

ENSEMBLE_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_score", T.DecimalType(6, 3)),
    T.StructField("alert_level", T.StringType()),
    T.StructField("model_scores", MODEL_SCORES),
    T.StructField("ensemble_method", T.StringType()),
    # What the minute looked like when it was scored: six of its features, or the status counts of a mirrored result.
    T.StructField("counts", T.MapType(T.StringType(), T.DoubleType())),
])

SNAPSHOT_FEATURES = ("denial_rate", "failure_rate", "reversal_rate", "total_count", "rolling_denied_30m", "auth_51_rate")

ACKNOWLEDGEMENTS = T.StructType([
    T.StructField("anomaly_id", T.LongType()),
    T.StructField("acked_at", T.TimestampType()),
])

NOTIFICATION_LOG = T.StructType([
    T.StructField("anomaly_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("anomaly_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# The 23 ensemble features, in model input order.
ENSEMBLE_FEATURES = (
    "approved", "denied", "failed", "reversed", "backend_reversed", "refunded", "total_count",
    "denial_rate", "failure_rate", "reversal_rate", "approval_rate",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "rolling_denied_30m", "rolling_failed_30m", "rolling_total_30m",
    "stddev_denied_30m", "stddev_total_30m",
    "distinct_auth_codes", "auth_51_rate", "auth_59_rate",
)
