"""Loaders: declared schemas, quarantine, stacking report files, reruns replace."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymon.schemas import CHECKOUT
from paymon.sources import ingest, tables

T0 = dt.datetime(2026, 3, 1, 0, 1)


def test_count_lines_split_into_valid_and_quarantined(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="ingest-")
    lines = tables.txn_counts(spark, small_dir)
    table, quarantine = os.path.join(folder, "t"), os.path.join(folder, "q")
    first = ingest.ingest_count_lines(lines, table, quarantine).count()
    # A rerun replaces the table; it never adds the lines a second time.
    got = ingest.ingest_count_lines(lines, table, quarantine)
    rejected = spark.read.parquet(quarantine)
    assert got.count() == first
    assert got.count() + rejected.count() == lines.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert got.where(F.col("timestamp").isNull() | (F.col("count") < 0)).count() == 0
    back = got.drop("day").unionByName(rejected.drop("reason"))
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    assert got.where(F.col("day") != F.to_date("timestamp")).count() == 0


def test_checkout_csv_files_stack_with_their_source(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Two small report files made up for the test; the second avg_last_week has three decimals.
    first = os.path.join(folder, "checkout_1.csv")
    second = os.path.join(folder, "checkout_2.csv")
    header = "time,today,yesterday,same_day_last_week,avg_last_week,avg_last_month\n"
    with open(first, "w") as fh:
        fh.write(header + "00h,9,8,7,6.50,5.25\n01h,0,1,2,3.00,4.00\n")
    with open(second, "w") as fh:
        fh.write(header + "00h,1,9,7,22.427,0.00\n")
    df = ingest.load_checkout_csvs(spark, [first, second, first])
    assert df.columns == CHECKOUT.fieldNames()
    assert df.count() == 5
    row = df.where((F.col("source") == "checkout_2.csv")).first()
    assert row["avg_last_week"] == Decimal("22.43")


def test_csv_rejects_a_malformed_value(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("time,today,yesterday,same_day_last_week,avg_last_week,avg_last_month\n00h,x,1,1,1.0,1.0\n")
    schema = ingest.T.StructType([f for f in CHECKOUT.fields if f.name != "source"])
    with pytest.raises(Exception):
        ingest.load_csv(spark, bad, schema).collect()
