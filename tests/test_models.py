"""Model properties: planted outliers rank first, exact neighbours, LOF against NumPy."""

import tracemalloc

import numpy as np
import pandas as pd


def _points(spark, x):
    return spark.createDataFrame(pd.DataFrame({"key": np.arange(len(x)), "features": list(x)}),
                                 "key long, features array<double>")


def _data(n=1500, d=5, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[:5] += 7
    x[200:210] = x[200]
    return x


def test_stored_hybrid_model_scores_the_same(spark, small_dir):
    import tempfile

    from paymon.models import hybrid
    from paymon.sources import tables

    lines = hybrid.minute_status_totals(tables.txn_counts(spark, small_dir))
    model = hybrid.fit_hybrid(lines, n_trees=50)
    path = hybrid.save_hybrid(model, spark, tempfile.mkdtemp(prefix="hybrid-model-"))
    again = hybrid.load_hybrid(spark, path)
    cols = ["id", "anomaly_score", "alert_level", "triggered_rules", "iso_score"]
    first = hybrid.evaluate(lines, model).select(cols)
    second = hybrid.evaluate(lines, again).select(cols)
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0
    # On the training lines the batch range is the training range, so both rescalings agree.
    by_train = hybrid.evaluate(lines, again, iso_bounds="train").select("id", "iso_score")
    by_batch = first.select("id", "iso_score")
    assert by_train.exceptAll(by_batch).count() == 0
