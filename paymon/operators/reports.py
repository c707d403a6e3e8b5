"""Report and read queries over the scored-minute tables and the raw lines.

``R`` is the rule detector's result table and ``E`` the ensemble's. Reports
that need a global value (the latest ensemble minute, a count) use scalar
subqueries, which Spark runs once as their own small job, instead of joining
a one-row table to every row. Top-k reads use ``orderBy().limit()``, which
Spark runs as a per-partition top-k followed by a final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.functions.timecols import MINUTE_US, at_most, trunc_hour, utc


# ---------------------------------------------------------------- helpers

def exact_ratio_rounded(num: Column, den: Column, digits: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero, computed on integers.

    Decimal division rounds at its own scale first, which can move a value
    onto a tie; integer arithmetic avoids rounding twice.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    den_signed = den.cast("decimal(38,0)")
    d = F.abs(den_signed)
    negative = (n < 0) != (den_signed < 0)
    mag = F.abs(n) * F.lit(scale)
    q = (F.lit(2) * mag + d).cast("decimal(38,0)")
    two_d = (F.lit(2) * d).cast("decimal(38,0)")
    # Exact integer division: q - (q mod 2d) is a multiple of 2d.
    rounded = ((q - F.pmod(q, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when(negative & (n != 0), -rounded).otherwise(rounded)
    return F.when(d > 0, (signed.cast(f"decimal({precision},0)") / F.lit(scale))
                  .cast(f"decimal({precision},{digits})"))


def ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (bounded by ``n``)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def acked_ids(acks: DataFrame) -> DataFrame:
    """Distinct acknowledged anomaly ids."""
    return acks.select("anomaly_id").distinct()


def with_notified(r: DataFrame, acks: DataFrame) -> DataFrame:
    """R with ``notified``: some acknowledgement names the row's id."""
    flag = acked_ids(acks).withColumn("notified", F.lit(True))
    return (r.join(flag, r["id"] == flag["anomaly_id"], "left")
            .drop("anomaly_id").withColumn("notified", F.coalesce("notified", F.lit(False))))


# ---------------------------------------------------------------- reads of raw lines

def query_transactions(txn: DataFrame, status: str | None = None, start=None, end=None,
                       limit: int = 500) -> DataFrame:
    """Count lines filtered by exact status and inclusive time range, newest first."""
    limit = at_most(limit, 5000)
    df = txn
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    if start is not None:
        df = df.where(F.col("timestamp") >= utc(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= utc(end))
    order = [F.col("timestamp").desc_nulls_first(), F.col("ingested_at").desc(),
             F.col("merchant_id").asc()]
    return ranked(df, order, limit).select(
        "rank", "timestamp", "status", "count", "merchant_id", "ingested_at")


def latest_transactions(txn: DataFrame, n: int = 200) -> DataFrame:
    """The newest ``n`` count lines; null timestamps sort as the largest."""
    order = [F.col("timestamp").desc_nulls_first(), F.col("ingested_at").desc(),
             F.col("merchant_id").asc()]
    return ranked(txn, order, n).select("rank", "timestamp", "status", "count")


def status_summary(txn: DataFrame) -> DataFrame:
    """Per exact status text: lines, sum, mean (2 dp), max and time range."""
    agg = txn.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("total"),
        F.count("count").alias("_n"), F.max("count").alias("max_count"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("status", "rows", "total",
                      exact_ratio_rounded(F.col("total"), F.col("_n"), 2, 20).alias("mean"),
                      "max_count", "first_ts", "last_ts")


def hourly_totals(df: DataFrame, label_col: str, labels: tuple[str, ...]) -> DataFrame:
    """Hourly sums of ``count`` for lines whose ``label_col`` is exactly one of ``labels``."""
    return (df.where(F.col(label_col).isin(*labels) & F.col("timestamp").isNotNull())
            .groupBy(label_col, trunc_hour(F.col("timestamp")).alias("hr"))
            .agg(F.sum("count").alias("total")))


def checkout_comparison(checkout: DataFrame) -> DataFrame:
    return checkout.select("source", "time", "today", "yesterday", "same_day_last_week",
                           "avg_last_week", "avg_last_month")


def daily_volume(ops: DataFrame, days: int = 90) -> DataFrame:
    """Exact daily sum of amounts, as a double, for the latest ``days`` days present."""
    daily = ops.groupBy(F.col("day").alias("d")).agg(
        F.sum("amount_transacted").cast("double").alias("volume"))
    return daily.orderBy(F.col("d").desc()).limit(days)


# ---------------------------------------------------------------- reports on R

def score_timeline(r: DataFrame, n: int = 3000) -> DataFrame:
    return (r.orderBy(F.col("timestamp").asc(), F.col("id").asc()).limit(n)
            .select(F.col("timestamp").alias("ts"), F.col("anomaly_score").cast("double").alias("anomaly_score")))


def alerts_by_level(r: DataFrame) -> DataFrame:
    return r.where("is_anomaly").groupBy("alert_level").agg(F.count(F.lit(1)).alias("cnt"))


def score_histogram(r: DataFrame) -> DataFrame:
    """Twenty equal buckets on [0, 1) computed on the exact decimal; 1 lands in 21."""
    bucket = (F.floor(F.col("anomaly_score") * F.lit(20)) + F.lit(1)).cast("int")
    return r.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("cnt"))


def top_critical(r: DataFrame, acks: DataFrame, n: int = 40) -> DataFrame:
    top = (r.where(F.col("alert_level") == "CRITICAL")
           .orderBy(F.col("anomaly_score").desc(), F.col("id").desc()).limit(n))
    return with_notified(top, acks).select("id", "timestamp", "anomaly_score", "triggered_rules", "notified")


def query_anomalies(r: DataFrame, level: str | None = None, start=None, end=None,
                    only_anomalies: bool = True, limit: int = 100) -> DataFrame:
    """Scored minutes filtered by level (upper-cased) and time, highest score first."""
    limit = at_most(limit, 2000)
    df = r
    if level is not None:
        df = df.where(F.col("alert_level") == F.lit(level.upper()))
    if only_anomalies:
        df = df.where("is_anomaly")
    if start is not None:
        df = df.where(F.col("timestamp") >= utc(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= utc(end))
    order = [F.col("anomaly_score").desc(), F.col("timestamp").desc()]
    return ranked(df, order, limit).select("rank", "id", "timestamp", "anomaly_score",
                                           "alert_level", "triggered_rules")


def detection_stats(r: DataFrame, acks: DataFrame) -> DataFrame:
    """One-row health summary: counts, score statistics, time range, notified and pending."""
    df = with_notified(r, acks)
    one = F.lit(1)
    zero = F.lit(0)

    def count_when(cond: Column) -> Column:
        return F.sum(F.when(cond, one).otherwise(zero)).cast("bigint")

    agg = df.agg(
        F.count(one).alias("evaluated"),
        count_when(F.col("is_anomaly")).alias("anomalies"),
        count_when(F.col("alert_level") == "CRITICAL").alias("critical"),
        count_when(F.col("alert_level") == "WARNING").alias("warning"),
        F.sum((F.col("anomaly_score") * F.lit(1000)).cast("bigint")).alias("_milli"),
        F.count("anomaly_score").alias("_n"),
        F.max("anomaly_score").alias("max_score"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        count_when(F.col("notified")).alias("notified"),
        count_when(F.col("is_anomaly") & ~F.col("notified")).alias("pending"))
    # The mean of thousandths, to 4 dp, is milli / n / 1000 rounded: ratio at 1 extra digit.
    avg_score = (exact_ratio_rounded(F.col("_milli"), F.col("_n"), 1, 20) / F.lit(1000)).cast("decimal(10,4)")
    return agg.select("evaluated", "anomalies", "critical", "warning", avg_score.alias("avg_score"),
                      "max_score", "first_ts", "last_ts", "notified", "pending")


def run_summary(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Evaluated, anomalies (and share), level counts and the highest critical ids of a run."""
    one, zero = F.lit(1), F.lit(0)
    top = (scored.where(F.col("alert_level") == "CRITICAL")
           .orderBy(F.col("anomaly_score").desc(), F.col("id").asc()).limit(top_n))
    top_ids = top.select(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("anomaly_score")).alias("neg"), F.col("id").alias("id")))),
        lambda x: x["id"]).alias("ids")).scalar()
    agg = scored.agg(
        F.count(one).alias("evaluated"),
        F.sum(F.when(F.col("is_anomaly"), one).otherwise(zero)).cast("bigint").alias("anomalies"),
        F.sum(F.when(F.col("alert_level") == "WARNING", one).otherwise(zero)).cast("bigint").alias("warning"),
        F.sum(F.when(F.col("alert_level") == "CRITICAL", one).otherwise(zero)).cast("bigint").alias("critical"))
    pct = exact_ratio_rounded(F.col("anomalies") * F.lit(100), F.col("evaluated"), 2, 30).cast("double")
    return agg.select("evaluated", "anomalies", pct.alias("anomaly_pct"), "warning", "critical",
                      F.coalesce(top_ids, F.array().cast("array<bigint>")).alias("top_critical_ids"))


# ---------------------------------------------------------------- reports on E

def ensemble_timeline(e: DataFrame, n: int = 5000) -> DataFrame:
    return (e.orderBy(F.col("timestamp").asc(), F.col("id").asc()).limit(n)
            .select(F.col("timestamp").alias("ts"), F.col("anomaly_score").cast("double").alias("score")))


def ensemble_overview(e: DataFrame) -> DataFrame:
    agg = e.agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("is_anomaly")).alias("anomalies"))
    pct = exact_ratio_rounded(F.col("anomalies") * F.lit(100), F.col("total"), 2, 6)
    return agg.select("total", "anomalies", pct.alias("pct"))


def ensemble_level_counts(e: DataFrame) -> DataFrame:
    return e.groupBy("alert_level").agg(F.count(F.lit(1)).alias("cnt"))


MODEL_LABELS = (("Isolation Forest", "isolation_forest"), ("LOF", "lof"),
                ("One-Class SVM", "ocsvm"), ("Autoencoder", "autoencoder"))


def mean_score_by_model(e: DataFrame) -> DataFrame:
    """Mean of each model's score over anomalies, always four rows (one aggregate, then unpivot)."""
    anomalies = e.where("is_anomaly")
    agg = anomalies.agg(*[F.avg(F.col("model_scores")[f]).alias(f) for _, f in MODEL_LABELS])
    entries = F.array(*[F.struct(F.lit(label).alias("model"),
                                 F.round(F.col(f), 4).cast("decimal(10,4)").alias("avg_score"))
                        for label, f in MODEL_LABELS])
    return agg.select(F.inline(entries))


def model_score_columns():
    return [F.col("model_scores.isolation_forest").alias("iso_forest"),
            F.col("model_scores.lof").alias("lof"),
            F.col("model_scores.ocsvm").alias("ocsvm"),
            F.col("model_scores.autoencoder").alias("autoencoder")]


def model_score_timeline(e: DataFrame, n: int = 2000) -> DataFrame:
    return (e.where("is_anomaly").orderBy(F.col("timestamp").asc(), F.col("id").asc()).limit(n)
            .select(F.col("timestamp").alias("ts"), *model_score_columns()))


def ensemble_top_critical(e: DataFrame, n: int = 50) -> DataFrame:
    return (e.where(F.col("alert_level") == "CRITICAL")
            .orderBy(F.col("anomaly_score").desc(), F.col("id").desc()).limit(n)
            .select("id", "timestamp", "anomaly_score", "alert_level", *model_score_columns()))


def ensemble_hourly_alerts(e: DataFrame) -> DataFrame:
    return (e.where("is_anomaly").groupBy(trunc_hour(F.col("timestamp")).alias("hr"))
            .agg(F.count_if(F.col("alert_level") == "CRITICAL").alias("critical"),
                 F.count_if(F.col("alert_level") == "WARNING").alias("warning")))


def _tagged(r: DataFrame, e: DataFrame) -> DataFrame:
    """R and E stacked with a source tag, so one aggregation reads both."""
    return (r.select(F.lit("R").alias("src"), "timestamp", "anomaly_score")
            .unionByName(e.select(F.lit("E").alias("src"), "timestamp", "anomaly_score")))


def detector_comparison(r: DataFrame, e: DataFrame, n: int = 500) -> DataFrame:
    """Hourly mean score of each detector side by side; hours of either side, earliest ``n``."""
    both = _tagged(r, e)
    score = F.col("anomaly_score").cast("double")
    hourly = both.groupBy(trunc_hour(F.col("timestamp")).alias("hr")).agg(
        F.avg(F.when(F.col("src") == "E", score)).alias("ai_score"),
        F.avg(F.when(F.col("src") == "R", score)).alias("rule_score"))
    return hourly.orderBy("hr").limit(n)


def ensemble_freshness(r: DataFrame, e: DataFrame) -> DataFrame:
    """Latest ensemble minute and the rule detector's lead over it, in rounded minutes."""
    both = _tagged(r, e)
    agg = both.agg(F.max(F.when(F.col("src") == "R", F.col("timestamp"))).alias("r_max"),
                   F.max(F.when(F.col("src") == "E", F.col("timestamp"))).alias("e_max"))
    diff = F.unix_micros("r_max") - F.unix_micros("e_max")
    lag = exact_ratio_rounded(diff, F.lit(MINUTE_US), 0, 38).cast("bigint")
    return agg.select(F.col("e_max").alias("last_analysis"), lag.alias("lag_minutes"))


EPOCH = "1970-01-01 00:00:00"


def unreviewed_critical(r: DataFrame, e: DataFrame, n: int = 50) -> DataFrame:
    """Critical R minutes after E's latest minute (the epoch when E is empty), newest ``n``."""
    cut = F.coalesce(e.select(F.max("timestamp")).scalar(), F.lit(EPOCH).cast("timestamp"))
    cand = r.where((F.col("alert_level") == "CRITICAL") & (F.col("timestamp") > cut))
    pending = cand.select(F.count(F.lit(1))).scalar()
    return (cand.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(n)
            .select("id", "timestamp", "anomaly_score", "alert_level", "triggered_rules",
                    pending.alias("pending")))


def result_gaps(r: DataFrame, e: DataFrame, n: int = 1000) -> DataFrame:
    """The oldest ``n`` R minutes whose timestamp has no E row."""
    gaps = r.join(e.select("timestamp"), "timestamp", "left_anti")
    return (gaps.orderBy(F.col("timestamp").asc(), F.col("id").asc()).limit(n)
            .select("id", "timestamp", "anomaly_score", "alert_level", "is_anomaly"))


# ---------------------------------------------------------------- incremental marks

def new_since_mark(txn: DataFrame, mark) -> DataFrame:
    """Lines strictly after the mark (all lines with a timestamp when the mark is None)."""
    df = txn.where(F.col("timestamp").isNotNull())
    if mark is not None:
        df = df.where(F.col("timestamp") > utc(mark))
    return df


def late_rows(txn: DataFrame, run_at) -> DataFrame:
    """Lines that arrived after ``run_at`` for minutes at or before the run's mark.

    The mark is the latest timestamp among lines that had arrived by
    ``run_at``; such late lines were never scored but still train and report.
    """
    run = utc(run_at)
    mark = txn.where(F.col("ingested_at") <= run).select(F.max("timestamp")).scalar()
    late = txn.where((F.col("ingested_at") > run) & F.col("timestamp").isNotNull()
                     & (F.col("timestamp") <= mark))
    minutes = F.floor((F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / F.lit(MINUTE_US))
    return late.select("timestamp", "merchant_id", "status", "count", "ingested_at",
                       minutes.cast("bigint").alias("lateness_minutes"))


# ---------------------------------------------------------------- all figures of a detector in one table

def _figures(df: DataFrame, report: str, item: Column, measures: dict[str, Column]) -> DataFrame:
    """(report, item, measure, value): one row for each measure of each row of ``df``."""
    entries = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                        for name, value in measures.items()])
    return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"), F.inline(entries))


def _columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def ensemble_figures(e: DataFrame) -> DataFrame:
    """Timeline, overview, levels, model means, top critical minutes and hourly alerts of ensemble results.

    Minutes and hours are named by their start in microseconds since 1970 UTC.
    An empty table gives an overview of zeros and model means without a value.
    """
    every = F.lit("all")
    fields = dict(MODEL_LABELS)
    names = F.create_map(*[F.lit(x) for pair in fields.items() for x in pair])
    top = ensemble_top_critical(e).withColumnsRenamed({"iso_forest": "isolation_forest", "anomaly_score": "score"})
    found = [
        _figures(e, "timeline", F.unix_micros("timestamp"), {"score": F.col("anomaly_score")}),
        _figures(ensemble_overview(e), "overview", every, _columns("total", "anomalies", "pct")),
        _figures(ensemble_level_counts(e), "levels", F.col("alert_level"), _columns("cnt")),
        _figures(mean_score_by_model(e), "models", names[F.col("model")], _columns("avg_score")),
        _figures(top, "top_critical", F.unix_micros("timestamp"), _columns("score", *fields.values())),
        _figures(ensemble_hourly_alerts(e), "hourly", F.unix_micros("hr"), _columns("critical", "warning"))]
    return reduce(DataFrame.unionAll, found)


def hybrid_figures(h: DataFrame, acks: DataFrame) -> DataFrame:
    """Timeline, levels, histogram, top critical results and health figures of hybrid results.

    A result counts as notified once an acknowledgement names its id.
    """
    top = top_critical(h, acks).withColumn("notified", F.col("notified").cast("int"))
    stats = ("evaluated", "anomalies", "critical", "warning", "avg_score", "max_score", "notified", "pending")
    found = [
        _figures(h, "timeline", F.col("id"), {"score": F.col("anomaly_score")}),
        _figures(alerts_by_level(h), "levels", F.col("alert_level"), _columns("cnt")),
        _figures(score_histogram(h), "histogram", F.col("bucket"), _columns("cnt")),
        _figures(top, "top_critical", F.col("id"), {"score": F.col("anomaly_score"), "notified": F.col("notified")}),
        _figures(detection_stats(h, acks), "stats", F.lit("all"), _columns(*stats))]
    return reduce(DataFrame.unionAll, found)
