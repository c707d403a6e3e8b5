"""Result tables in the shared storage folder: append-only, idempotent by key.

Parquet tables do not support updates, so state that the alert pipeline
changes (a minute being handled) lives in its own append-only
acknowledgement table, and readers take the latest acknowledgement per id.
Appends skip rows whose key is already stored (anti join), so a retried or
replayed batch never doubles a table; a table has a single writer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymon.schemas import ACKNOWLEDGEMENTS
from paymon.session import storage_root


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def table_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def table_exists_any(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists at all (a log folder of per-batch tables)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def result_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the jobs over ``data_dir`` keep the result table ``name``; the same on every run."""
    return f"{storage_root(spark)}/paymon/results/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}/{name}"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows, or an empty frame of ``schema`` when nothing was written yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, keys: list[str], schema: T.StructType | None = None) -> None:
    """Append one row for each of the ``keys`` of ``df`` that are not stored yet.

    The new rows are written as their own files next to the old ones, so the
    append is one write and the stored files are never rewritten.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    existing = read_table(spark, path, schema)
    new = df.join(existing.select(*keys).distinct(), keys, "left_anti").dropDuplicates(keys)
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    new.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (a rerun replaces, never doubles)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def latest_acknowledgements(acks: DataFrame) -> DataFrame:
    """One row per anomaly id with its latest ``acked_at`` (what readers count)."""
    return acks.groupBy("anomaly_id").agg(F.max("acked_at").alias("acked_at"))


def read_acknowledgements(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ACKNOWLEDGEMENTS)
