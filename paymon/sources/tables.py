"""Readers for the raw input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymon.schemas import INPUTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    The schema is enforced on read, so a file whose columns drift fails here
    instead of deep inside a job; filters and projections applied later reach
    the Parquet scan.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(data_dir, name))


def txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_counts")


def auth_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auth_code_counts")


def checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkout")


def transactions_db(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions_db")


def eval_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_requests")


def ack_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ack_requests")
