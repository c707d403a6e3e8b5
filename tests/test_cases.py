"""Hand-derived cases: rule scores, checkout flags, rounding, edges of the pivots."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymon.functions.numeric import format_one_decimal_exact, round_half_even_exact
from paymon.operators import ensemble, pivots, rules
from paymon.operators.features import auth_code_features, outcome_rates, rolling_30
from paymon.schemas import STATUSES

T0 = dt.datetime(2026, 3, 1, 0, 0)


def pivot_rows(spark, rows):
    data = [(T0 + dt.timedelta(minutes=i), *r, sum(r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "minute_ts timestamp, " + ", ".join(f"{s} bigint" for s in STATUSES) + ", total_count bigint")


# Training minutes: approved 90/100/110, denied 8/10/12, failed and reversed 1/2/3,
# backend_reversed 1/1/1, refunded 0/1/2 (means 100, 10, 2, 2, 1, 1; deviations 10, 2, 1, 1, 0, 1).
TRAIN = [(90, 8, 1, 1, 1, 0), (100, 10, 2, 2, 1, 1), (110, 12, 3, 3, 1, 2)]
MEAN = (100, 10, 2, 2, 1, 1)


def change(**kw):
    row = dict(zip(STATUSES, MEAN))
    row.update(kw)
    return tuple(row[s] for s in STATUSES)


@pytest.mark.parametrize("counts,score,level,rules_fired", [
    (change(), "0.200", "NORMAL", []),
    (change(denied=15), "0.350", "NORMAL", []),
    (change(denied=16), "0.500", "WARNING", ["ALERT_DENIED_ABOVE_NORMAL"]),
    (change(denied=16, failed=5), "0.750", "CRITICAL",
     ["ALERT_DENIED_ABOVE_NORMAL", "ALERT_FAILED_ABOVE_NORMAL"]),
    (change(denied=40), "0.800", "CRITICAL", ["ALERT_DENIED_ABOVE_NORMAL"]),
    (change(approved=70), "0.380", "NORMAL", ["approved_drop_zscore_-3.0"]),
    (change(approved=40), "0.560", "WARNING", ["approved_drop_zscore_-6.0"]),
    (change(approved=160), "0.560", "WARNING", []),
    (change(backend_reversed=999, refunded=999), "0.200", "NORMAL", []),
])
def test_rule_score_cases(spark, counts, score, level, rules_fired):
    baseline = rules.fit_baseline(pivot_rows(spark, TRAIN))
    out = rules.rule_results(rules.score_pivot(pivot_rows(spark, [counts]), baseline)).first()
    assert out["anomaly_score"] == Decimal(score)
    assert out["alert_level"] == level
    assert out["triggered_rules"] == rules_fired
    assert out["is_anomaly"] == (level != "NORMAL")


def test_batch_of_one_with_full_forest_component(spark):
    baseline = rules.fit_baseline(pivot_rows(spark, TRAIN))
    scored = rules.score_pivot(pivot_rows(spark, [change(), change(denied=14)]), baseline, iso=F.lit(1.0))
    got = [(r["anomaly_score"], r["alert_level"]) for r in scored.orderBy("minute_ts").collect()]
    assert got == [(Decimal("0.400"), "NORMAL"), (Decimal("0.520"), "WARNING")]


def test_exact_rounding_matches_python(spark):
    rnd = random.Random(5)
    vals = [-3.25, -2.85, -2.65, 0.0625, 2.675, 0.80625, 0.0078125]
    vals += [rnd.uniform(-40, 40) for _ in range(3000)] + [round(rnd.uniform(-9, 9), 2) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "z double")
    rows = df.select("z", format_one_decimal_exact(F.col("z")).alias("f"),
                     round_half_even_exact(F.col("z"), 3).alias("r")).collect()
    assert all(r["f"] == f"{r['z']:.1f}" for r in rows)
    assert all(r["r"] == round(r["z"], 3) for r in rows)


def test_pivots_sum_and_average(spark):
    lines = spark.createDataFrame(
        [(T0, 1, "denied", 4, T0), (T0, 2, "denied", 6, T0), (T0, 3, "chargeback", 5, T0),
         (T0, 4, None, 7, T0), (None, 5, "denied", 9, T0)],
        "timestamp timestamp, merchant_id long, status string, count int, ingested_at timestamp")
    p = pivots.minute_pivot(lines).first()
    assert (p["denied"], p["total_count"]) == (10, 22)
    m = pivots.status_matrix(lines)
    long = {r["status"]: r["value"] for r in m.long().collect()}
    assert long == {"denied": 5.0, "chargeback": 5.0}


def test_zero_totals_give_zero_rates(spark):
    p = pivot_rows(spark, [(0, 0, 0, 0, 0, 0)])
    assert outcome_rates(p).first()["denial_rate"] == 0.0
    auth = spark.createDataFrame([(T0, 1, "51", 0, T0)],
                                 "timestamp timestamp, merchant_id long, auth_code string, count int, "
                                 "ingested_at timestamp")
    a = auth_code_features(auth).first()
    assert (a["distinct_auth_codes"], a["auth_51_rate"]) == (1, 0.0)


def test_rolling_thirty_over_missing_minutes(spark):
    df = spark.createDataFrame([(T0, 2, 2), (T0 + dt.timedelta(hours=5), 4, 4)],
                               "minute_ts timestamp, denied bigint, total_count bigint").withColumn(
        "failed", F.lit(0))
    rows = rolling_30(df).orderBy("minute_ts").collect()
    assert [r["rolling_denied_30m"] for r in rows] == [2.0, 3.0]
    assert rows[0]["stddev_denied_30m"] == 0.0
    assert abs(rows[1]["stddev_denied_30m"] - 2 ** 0.5) < 1e-12


def test_normalisation_and_thresholds(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (9.0,)], "x double")
    got = [r[0] for r in df.select(ensemble.normalized(F.col("x"), 2.0, 4.0)).collect()]
    assert got == [0.0, 0.5, 1.0]
    assert [r[0] for r in df.select(ensemble.normalized(F.col("x"), 2.0, 2.0)).collect()] == [0.0] * 3
    scores = spark.createDataFrame([(0.1,), (0.2,), (0.4,), (1.0,)], "score double")
    w, c, n = ensemble.fit_thresholds(scores)
    assert (round(w, 10), round(c, 10), n) == (0.55, 0.82, 4)
