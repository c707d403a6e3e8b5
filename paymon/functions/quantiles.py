"""Exact percentiles of very many values without gathering or sorting them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
FEW_ROWS = 10_000


def exact_percentiles(df: DataFrame, column: str, shares: list[float]) -> list[float] | None:
    """Percentiles with linear interpolation, as ``percentile`` gives them; None without any value.

    Each round counts the values of the ranges that hold a wanted rank in 4,096
    buckets and keeps only the buckets with such a rank. A range ends when all
    its values are equal or it has at most 10,000 rows, which are then read.
    Nulls and NaN do not count; infinite values are an error.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where("x is not null and not isnan(x)")
    low, high, n = values.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if n == 0:
        return None
    if math.isinf(low) or math.isinf(high):
        raise ValueError(f"{column} has infinite values")
    places = [share * (n - 1) for share in shares]
    wanted = sorted({rank for place in places for rank in (math.floor(place), math.ceil(place))})
    found: dict[int, float] = {}
    # Least and greatest value, rows before the range, rows in it.
    ranges = [(low, high, 0, n)]
    while ranges:
        wide = []
        for low, high, before, rows in ranges:
            ranks = [r for r in wanted if before <= r < before + rows]
            if low == high:
                found |= dict.fromkeys(ranks, low)
            elif rows <= FEW_ROWS:
                own = sorted(r.x for r in values.where(F.col("x").between(low, high)).collect())
                found |= {r: own[r - before] for r in ranks}
            elif ranks:
                wide.append((low, high, before, rows))
        if not wide:
            break
        # Halves keep the width of the range finite.
        bucket = F.coalesce(*[F.when(F.col("x").between(low, high), F.struct(F.lit(i).alias("range"), F.floor(
            (F.col("x") / 2 - low / 2) / (high / 2 - low / 2) * BUCKETS).alias("bucket"))) for i, (low, high, _, _) in enumerate(wide)])
        counted = values.select("x", bucket.alias("at")).where("at is not null").groupBy("at").agg(
            F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("rows")).collect()
        ranges, before = [], {i: r[2] for i, r in enumerate(wide)}
        for c in sorted(counted, key=lambda c: (c["at"]["range"], c["at"]["bucket"])):
            start = before[c["at"]["range"]]
            before[c["at"]["range"]] = start + c["rows"]
            if any(start <= r < start + c["rows"] for r in wanted):
                ranges.append((c["low"], c["high"], start, c["rows"]))
    return [found[math.floor(p)] if p == math.floor(p) else
            (math.ceil(p) - p) * found[math.floor(p)] + (p - math.floor(p)) * found[math.ceil(p)] for p in places]
