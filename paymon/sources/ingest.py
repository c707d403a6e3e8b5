"""Loading raw inputs into typed tables in the shared storage folder.

Loaders enforce the declared schema on read, keep every usable line exactly
as received (no trimming, case folding or de-duplication), send unusable
lines to a quarantine table with a reason, and write partitioned by UTC day.
A rerun overwrites, so loading the same input twice never doubles a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymon.functions.timecols import utc_date
from paymon.schemas import CHECKOUT
from paymon.sources import store


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV bound to ``schema`` by position; a malformed value fails the load."""
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", enforceSchema=True)


def count_line_reason() -> F.Column:
    """Why a count line cannot be used, or null when it can."""
    return (F.when(F.col("timestamp").isNull(), F.lit("null timestamp"))
            .when(F.col("count") < 0, F.lit("negative count")))


def split_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines with their UTC ``day``, quarantined lines with a ``reason``)."""
    reason = count_line_reason()
    tagged = lines.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("day", utc_date(F.col("timestamp")))
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def ingest_count_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines partitioned by day and the rest to quarantine; return the stored valid rows."""
    spark = lines.sparkSession
    columns = lines.columns
    valid, rejected = split_count_lines(lines)
    store.overwrite(valid, table_path, partition_by=["day"])
    store.overwrite(rejected, quarantine_path)
    schema = T.StructType(list(lines.schema.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table_path).select(*columns, "day")


def stack_reports(reports: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack hourly checkout report files into one table with a ``source`` column.

    Every row of every file is kept, also when a file is loaded twice.
    """
    out = None
    for source, df in reports:
        part = df.select(F.lit(source).alias("source"), *[c for c in CHECKOUT.fieldNames() if c != "source"])
        out = part if out is None else out.unionByName(part)
    return out


def load_checkout_csvs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each checkout CSV (positional columns) and stack them with their file name."""
    file_schema = T.StructType([f for f in CHECKOUT.fields if f.name != "source"])
    return stack_reports([(p.rsplit("/", 1)[-1], load_csv(spark, p, file_schema)) for p in paths])


def ingest_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table with ``df`` and return the stored rows in the input's column order."""
    spark = df.sparkSession
    store.overwrite(df, table_path, partition_by)
    return spark.read.schema(df.schema).parquet(table_path).select(*df.columns)
