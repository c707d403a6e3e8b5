"""Distributed trailing windows against pandas, and on-demand request validation."""

import datetime as dt

import numpy as np
import pandas as pd
from paymon.operators.rolling import trailing_mean_std

T0 = dt.datetime(2026, 3, 1)


def test_blocks_equal_a_global_rows_frame(spark):
    rng = np.random.default_rng(3)
    # Sparse minutes over three days for two keys; gaps stretch the ROWS frame.
    rows = []
    for key in (1, 2):
        minutes = np.sort(rng.choice(3 * 1440, size=900, replace=False))
        rows += [(key, T0 + dt.timedelta(minutes=int(m)), float(rng.poisson(3))) for m in minutes]
    df = spark.createDataFrame(rows, "k long, minute_ts timestamp, v double")
    got = (trailing_mean_std(df, "minute_ts", 30, {"mean": "v"}, {"std": "v"}, keys=("k",), block_rows=64)
           .toPandas().sort_values(["k", "minute_ts"]).reset_index(drop=True))
    pdf = pd.DataFrame(rows, columns=["k", "minute_ts", "v"]).sort_values(["k", "minute_ts"])
    want_mean = pdf.groupby("k")["v"].transform(lambda s: s.rolling(30, min_periods=1).mean()).to_numpy()
    want_std = pdf.groupby("k")["v"].transform(lambda s: s.rolling(30, min_periods=1).std()).fillna(0).to_numpy()
    assert len(got) == len(pdf)
    assert np.allclose(got["mean"].to_numpy(), want_mean)
    assert np.allclose(got["std"].to_numpy(), want_std)


def test_window_plan_is_partitioned_by_block(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(minutes=i), float(i)) for i in range(100)],
                               "minute_ts timestamp, v double")
    plan = trailing_mean_std(df, "minute_ts", 30, {"m": "v"}, {}, block_rows=32)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "_block" in plan
