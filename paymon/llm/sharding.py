"""Shuffled shards by a two-pass external shuffle.

The first pass scatters the rows over buckets that fit in memory, by a seeded
hash of their content. The second loads one bucket at a time, orders it by a
Fisher-Yates shuffle and writes it. The buckets one after another are then a
uniformly random order of all rows, which is cut into shards of equal length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymon.session import run_folder, ship_package

BUCKET_BYTES = 32 << 20
BROADCAST_BUCKETS = 1_000_000


def _copy_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For each row hash, how many equal ones this task had before.

    It scatters equal rows too: without it, a row that fills a third of the
    table would fill one bucket.
    """
    seen: dict[int, int] = {}
    for hashes in batches:
        number = hashes.groupby(hashes).cumcount() + hashes.map(seen).fillna(0).astype("int64")
        seen.update((number + 1).groupby(hashes).max().to_dict())
        yield number


def _fisher_yates(seed: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        # A bucket's rows arrive in any order; sorted first, they are shuffled alike on every run.
        rows = rows.sort_by("hash")
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, key[0].as_py()]).shuffle(order)
        return pa.table({"bucket": rows["bucket"], "place": np.arange(rows.num_rows), "row": rows["row"].take(order)})
    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows with their shard (from 0) and their slot in it (from 0, without gaps).

    Shards differ by one row at most. The same rows and seed give the same
    result, however the input is split. Buckets hold ``bucket_bytes`` of text on
    average; a single longer text makes its bucket as long. Rows without id or
    text are dealt like others, repeated rows each get a slot of their own, and
    an empty table gives an empty result. Columns of ``docs`` that are called
    shard or slot are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    content = [f"`{f.name}`" for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    copy_number = F.pandas_udf(_copy_numbers, "long").asNondeterministic()
    scattered = (
        docs.select(F.xxhash64(F.lit(seed), *content).alias("hash"), F.struct("*").alias("row"))
        .withColumn("copy", copy_number("hash"))
        .select(F.pmod(F.xxhash64("hash", "copy"), F.lit(buckets)).alias("bucket"), "hash", "row"))
    layout = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("place", T.LongType()),
                           scattered.schema["row"]])
    folder = run_folder(spark, "shuffled-buckets")
    scattered.groupBy("bucket").applyInArrow(_fisher_yates(seed), layout).write.parquet(folder)

    written = spark.read.schema(layout).parquet(folder)
    # One row per bucket, so these windows see a count for every 32 MB of text.
    starts = written.groupBy("bucket").count().select(
        "bucket", F.sum("count").over(Window.partitionBy()).alias("rows"),
        (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"))
    # A million starts fit on every executor and spare the texts a second shuffle.
    if buckets <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (
        written.join(starts, "bucket")
        .withColumn("at", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"at * {shards} div rows"))
        .withColumn("slot", F.expr(f"at - (shard * rows + {shards - 1}) div {shards}"))
        .select(*own, F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, every file in the order of the slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
