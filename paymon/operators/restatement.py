"""What daily scoring runs stored, and how late lines have changed it since.

A run at the end of each day scores the minutes later than every stored one,
against the baseline of all lines that had arrived. Lines that come later change
the minute's counts and the baseline, but not the stored result. All runs are
worked out at once: the baseline of every day follows from running sums of the
counts and of their squares, so no history is fitted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.functions.timecols import trunc_minute, utc_date
from paymon.operators.pivots import minute_pivot
from paymon.operators.rules import RuleParams, rule_results, score_columns
from paymon.schemas import LEVELS, SCORED_STATUSES

EXACT = "decimal(38,0)"


def arrivals(txn: DataFrame) -> DataFrame:
    """Status sums per minute and day of arrival."""
    return minute_pivot(txn.withColumn("arrived", utc_date(F.col("ingested_at"))), ("arrived",))


def daily_baselines(deltas: DataFrame) -> DataFrame:
    """Per day of arrival: mean and deviation of each scored status as known then, and the latest minute before.

    When a minute's count grows by s to c, its square grows by s (2c - s), so
    the sums of each day add up to the moments of all minutes.
    """
    so_far = Window.partitionBy("minute_ts").orderBy("arrived")
    grown = deltas.select(
        "arrived", "minute_ts", (F.row_number().over(so_far) == 1).cast("long").alias("new"),
        *[F.col(s).cast(EXACT).alias(s) for s in SCORED_STATUSES],
        *[(F.col(s) * (2 * F.sum(s).over(so_far) - F.col(s)).cast(EXACT)).cast(EXACT).alias(f"square_{s}")
          for s in SCORED_STATUSES])
    sums = ["new", *SCORED_STATUSES, *[f"square_{s}" for s in SCORED_STATUSES]]
    days = grown.groupBy("arrived").agg(F.max("minute_ts").alias("latest"), *[F.sum(c).alias(c) for c in sums])
    # One row per day.
    until = Window.orderBy("arrived")
    total = {c: F.sum(c).over(until).cast(EXACT) for c in sums}
    n = total["new"]

    def deviation(s: str) -> Column:
        spread = (n * total[f"square_{s}"] - total[s] * total[s]).cast("double")
        return F.when(n > 1, F.sqrt(spread / (n * (n - 1)).cast("double")))

    return days.select(
        "arrived", F.max("latest").over(until.rowsBetween(Window.unboundedPreceding, -1)).alias("mark"),
        *[(total[s].cast("double") / n.cast("double")).alias(f"mean_{s}") for s in SCORED_STATUSES],
        *[deviation(s).alias(f"std_{s}") for s in SCORED_STATUSES])


def daily_results(deltas: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """Scored minutes as the run of each day stores them, with the day as ``scored_on``.

    ``deltas`` is the materialised output of :func:`arrivals`. A minute is
    scored on the day of its first line, or never if a later minute was stored
    before that day.
    """
    first = deltas.withColumn("turn", F.row_number().over(Window.partitionBy("minute_ts").orderBy("arrived"))).where(
        F.col("turn") == 1)
    known = first.join(daily_baselines(deltas), "arrived").where(F.col("mark").isNull() | (F.col("minute_ts") > F.col("mark")))
    scores = score_columns({s: F.col(s) for s in SCORED_STATUSES}, {s: F.col(f"mean_{s}") for s in SCORED_STATUSES},
                           {s: F.col(f"std_{s}") for s in SCORED_STATUSES}, F.lit(0.5), params)
    return rule_results(known.select("*", *[c.alias(name) for name, c in scores.items()]), ("arrived",)).withColumnRenamed(
        "arrived", "scored_on")


def restated_alerts(stored: DataFrame, current: DataFrame, txn: DataFrame) -> DataFrame:
    """Current minutes that were never stored, or stored with another alert level.

    ``late_lines`` counts the minute's lines that arrived after it was scored,
    or all of them if it never was.
    """
    def rank(level: str) -> Column:
        return F.array_position(F.array(*[F.lit(name) for name in LEVELS]), F.col(level))

    then = stored.select("id", "scored_on", F.col("anomaly_score").alias("stored_score"),
                         F.col("alert_level").alias("stored_level"))
    now = current.select("id", "timestamp", F.col("anomaly_score").alias("current_score"),
                         F.col("alert_level").alias("current_level"))
    change = (F.when(F.col("stored_level").isNull(), "unscored")
              .when(rank("current_level") > rank("stored_level"), "raised").otherwise("lowered"))
    changed = now.join(then, "id", "left").where(
        ~F.col("current_level").eqNullSafe(F.col("stored_level"))).withColumn("change", change)
    lines = txn.where(F.col("timestamp").isNotNull()).groupBy(
        trunc_minute(F.col("timestamp")).alias("timestamp"), utc_date(F.col("ingested_at")).alias("arrived")).count()
    late = F.when(F.col("scored_on").isNull() | (F.col("arrived") > F.col("scored_on")), F.col("count")).otherwise(0)
    columns = ["id", "timestamp", "change", "scored_on", "stored_score", "stored_level", "current_score", "current_level"]
    return changed.join(lines, "timestamp").groupBy(*columns).agg(F.sum(late).alias("late_lines"))
