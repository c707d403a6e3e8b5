"""Percentiles by counting against Spark's own aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymon.functions import quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]


@pytest.mark.parametrize("value", ["rand(3)", "exp(40 * randn(5))", "cast(floor(rand(4) * 7) as double)", "if(id < 4000, 1.5, -id)",
                                   "cast(null as double)", "if(id % 3 = 0, null, 1e308 * (rand(6) * 3 - 1.5))", "2.5D"])
@pytest.mark.parametrize("few", [1, 50])
def test_percentiles_equal_the_aggregate(spark, monkeypatch, value, few):
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    monkeypatch.setattr(quantiles, "FEW_ROWS", few)
    df = spark.range(5000).select(F.expr(value).alias("v")).cache()
    assert quantiles.exact_percentiles(df, "v", SHARES) == df.agg(F.percentile("v", F.array(*map(F.lit, SHARES)))).first()[0]


def test_nan_does_not_count_and_infinite_values_are_refused(spark):
    rows = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "v double")
    assert quantiles.exact_percentiles(rows, "v", [0.5]) == [2.0]
    with pytest.raises(ValueError):
        quantiles.exact_percentiles(rows.unionAll(spark.createDataFrame([(float("inf"),)], "v double")), "v", [0.5])
