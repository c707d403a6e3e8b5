"""Sales reports against SQL and against cases worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import compare
from paymon.operators import volumes
from paymon.schemas import TRANSACTIONS_DB

SPAN = {"since": dt.date(2026, 3, 1), "first": dt.date(2026, 3, 8), "last": dt.date(2026, 3, 30)}


def test_volumes_add_up_in_every_dimension(spark):
    def row(day, entity, product, amount, n, installments=1):
        return dt.date(2026, 1, day), entity, product, None, "d1", " ", "credit", installments, amount and Decimal(amount), n, 1

    rows = [row(1, "BIZ", "pix", "10.00", 2), row(1, "IND", "pix", "5.00", 1), row(8, " biz ", None, "7.55", 2, None),
            row(8, "BIZ", "PIX", "-0.05", 2), row(8, "BIZ", "pix", None, None), row(9, "BIZ", "pix", "3.00", 1)]
    got = {(r.day.day, r.dimension, r.value): tuple(r)[3:] for r in
           volumes.volume_change_drivers(spark.createDataFrame(rows, TRANSACTIONS_DB)).collect()}
    d = Decimal
    assert {day for day, _, _ in got} == {8}
    assert got[8, "entity", "biz"] == (d("7.50"), d("10.00"), d("-2.50"), 4, d("1.88"))
    assert got[8, "entity", "ind"] == (d("0.00"), d("5.00"), d("-5.00"), 0, None)
    assert got[8, "product", "pix"] == (d("-0.05"), d("15.00"), d("-15.05"), 2, d("-0.03"))
    assert got[8, "installments", "unknown"][0] == d("7.55") and got[8, "nitro_or_d0", "unknown"][0] == d("7.50")
    for dimension in volumes.DIMENSIONS:
        assert sum(v[0] for (_, name, _), v in got.items() if name == dimension) == d("7.50")
