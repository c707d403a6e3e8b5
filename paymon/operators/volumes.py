"""What moved the transacted volume of a day against a week earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.operators.reports import exact_ratio_rounded

DIMENSIONS = ("entity", "product", "price_tier", "anticipation_method", "nitro_or_d0", "payment_method", "installments")


def volume_change_drivers(operations: DataFrame) -> DataFrame:
    """Volume per day, dimension and value, next to that of seven days earlier.

    Days whose day a week earlier is missing are left out. Values are compared
    in lower case without outer spaces, and missing ones are called unknown.
    Rows are summed over all dimensions first; only these sums are spread over
    the single dimensions, once for their own day and once for the week after.
    """
    named = {d: F.lower(F.trim(F.col(d).cast("string"))) for d in DIMENSIONS}
    combined = operations.where("day is not null").groupBy(
        "day", *[F.when(v != "", v).otherwise("unknown").alias(d) for d, v in named.items()]).agg(
        F.coalesce(F.sum("amount_transacted"), F.lit(0)).cast("decimal(25,2)").alias("amount"),
        F.coalesce(F.sum("quantity_transactions"), F.lit(0)).alias("quantity"))
    nothing = F.lit(0).cast("decimal(25,2)")
    uses = F.array(
        F.struct("day", F.col("amount").alias("volume"), nothing.alias("volume_last_week"), F.col("quantity").alias("transactions")),
        F.struct(F.date_add("day", 7).alias("day"), nothing.alias("volume"), F.col("amount").alias("volume_last_week"),
                 F.lit(0).cast("long").alias("transactions")))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
    sums = (
        combined.select("*", F.explode(values).alias("part")).select("part.*", F.inline(uses))
        .groupBy("day", "dimension", "value").agg(*[F.sum(c).alias(c) for c in ("volume", "volume_last_week", "transactions")]))
    days = operations.select("day").distinct()
    comparable = days.join(days.select(F.date_add("day", 7).alias("day")), "day", "left_semi")
    volume = F.col("volume").cast("decimal(25,2)")
    cents = (volume * 100).cast("decimal(38,0)")
    return sums.join(comparable, "day", "left_semi").select(
        "day", "dimension", "value", volume.alias("volume"), F.col("volume_last_week").cast("decimal(25,2)").alias("volume_last_week"),
        (F.col("volume") - F.col("volume_last_week")).cast("decimal(25,2)").alias("change"), "transactions",
        exact_ratio_rounded(cents, F.col("transactions") * 100, 2, 25).alias("avg_ticket"))
