"""Trailing row-count windows computed without a single-partition exchange.

A frame of "this row and the n - 1 before it" over a whole series needs a
global row order. ``Window.orderBy`` without ``partitionBy`` moves every row
into one task, which does not survive a long history. Instead:

1. number the rows: a row number inside each (key, day) plus the count of the
   key's rows on earlier days (a per-(key, day) table, one row per day);
2. cut the numbered rows into blocks of ``block_rows`` and copy each block's
   last n - 1 rows into the next block as context;
3. window inside each block, then drop the copies.

The overlap is by row count, not by time, so missing minutes stretch the
frame exactly as a ROWS frame does. Blocks spread a long series (or a hot
merchant's series) over many tasks.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.functions.timecols import DAY_US

DEFAULT_BLOCK_ROWS = 16_384


def number_rows(df: DataFrame, order_col: str, keys: tuple[str, ...] = (),
                bucket_us: int = DAY_US, pos_col: str = "_pos") -> DataFrame:
    """Add a 1-based position of each row in ``order_col`` order within its key."""
    bucket = F.floor(F.unix_micros(F.col(order_col)) / F.lit(bucket_us)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    rn = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order_col))
    numbered = with_bucket.withColumn("_rn", rn)
    # One row per (key, bucket): the number of the key's rows in earlier buckets.
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys, "_bucket",
        (F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")
                          .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"))
    # The offsets table has one row per (key, day); adaptive execution
    # broadcasts it when its measured size is small and shuffles it otherwise.
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(pos_col, F.col("_offset") + F.col("_rn"))
            .drop("_bucket", "_rn", "_offset"))


def trailing_rows(df: DataFrame, order_col: str, n: int,
                  aggregates: dict[str, Callable[[Window], Column]],
                  keys: tuple[str, ...] = (), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add trailing-frame aggregates over this row and up to ``n - 1`` before it.

    ``aggregates`` maps an output column to a function of the window spec,
    e.g. ``{"avg_denied": lambda w: F.avg("denied").over(w)}``. Rows must be
    unique in ``order_col`` within a key. The frame starts partial. ``df``
    is read twice (row numbers and per-day offsets), so pass a materialised
    table when it comes from a large scan.
    """
    if block_rows < n:
        raise ValueError("block_rows must be at least the frame length")
    numbered = number_rows(df, order_col, keys)
    overlap = n - 1
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows))
    in_tail = F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= F.lit(block_rows - overlap)
    copies = F.when(in_tail & F.lit(overlap > 0),
                    F.array(F.struct(block.alias("_block"), F.lit(False).alias("_ctx")),
                            F.struct((block + 1).alias("_block"), F.lit(True).alias("_ctx")))
                    ).otherwise(F.array(F.struct(block.alias("_block"), F.lit(False).alias("_ctx"))))
    expanded = numbered.withColumn("_copy", F.explode(copies)).select("*", "_copy.*").drop("_copy")
    w = (Window.partitionBy(*keys, "_block").orderBy("_pos").rowsBetween(-overlap, 0))
    out = expanded.select("*", *[fn(w).alias(name) for name, fn in aggregates.items()])
    return out.where(~F.col("_ctx")).drop("_block", "_ctx", "_pos")


def trailing_mean_std(df: DataFrame, order_col: str, n: int, means: dict[str, str],
                      stds: dict[str, str], keys: tuple[str, ...] = (),
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing means and sample deviations (0 for a one-row frame)."""
    aggs: dict[str, Callable[[Window], Column]] = {}
    for out, src in means.items():
        aggs[out] = lambda w, c=src: F.avg(F.col(c).cast("double")).over(w)
    for out, src in stds.items():
        aggs[out] = lambda w, c=src: F.coalesce(F.stddev_samp(F.col(c).cast("double")).over(w), F.lit(0.0))
    return trailing_rows(df, order_col, n, aggs, keys, block_rows)
