"""Jobs that load the raw inputs into typed tables under the storage root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymon.session import ensure_utc, storage_root
from paymon.sources import ingest, tables


def _table_root(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/paymon/tables"


def ingest_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, day-partitioned status-count lines; unusable lines quarantined."""
    ensure_utc(spark)
    root = _table_root(spark)
    return ingest.ingest_count_lines(tables.txn_counts(spark, data_dir), f"{root}/txn_counts",
                                     f"{root}/txn_counts_quarantine")


def ingest_auth_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, day-partitioned authorization-code lines; unusable lines quarantined."""
    ensure_utc(spark)
    root = _table_root(spark)
    return ingest.ingest_count_lines(tables.auth_code_counts(spark, data_dir), f"{root}/auth_code_counts",
                                     f"{root}/auth_code_counts_quarantine")


def ingest_checkout_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checkout report rows stacked in one table, file of origin kept."""
    return ingest.ingest_table(tables.checkout(spark, data_dir), f"{_table_root(spark)}/checkout")


def ingest_daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily operations export as a typed table partitioned by day."""
    return ingest.ingest_table(tables.transactions_db(spark, data_dir),
                               f"{_table_root(spark)}/transactions_db", partition_by=["day"])
