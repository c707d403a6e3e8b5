"""Frozen feature snapshots against features recomputed for every day with the lines known then."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from paymon.operators.features import ENSEMBLE_FEATURES_SQL
from paymon.sources import tables
from paymon.streaming.snapshots import VALUES, feature_snapshot_stream

DAYS = [dt.date(2026, 3, d) for d in range(1, 7)]


def land(lines, folder, days):
    for day in days:
        lines.where(F.to_date("ingested_at") == F.lit(day)).coalesce(2).write.mode("append").parquet(folder)


def expected(folder, days):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows, mark = [], dt.datetime.min
    for day in days:
        for name in ("txn_counts", "auth_code_counts"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet' "
                        f"WHERE ingested_at < TIMESTAMP '{day}' + INTERVAL 1 DAY")
        found = con.execute(f'SELECT minute_ts::TIMESTAMP, {", ".join(VALUES)} FROM ({ENSEMBLE_FEATURES_SQL})').fetchall()
        new = [(r[0], day, *(round(v, 4) for v in r[1:])) for r in found if r[0] > mark]
        rows += new
        mark = max([mark, *(r[0] for r in new)])
    return sorted(rows)


def test_snapshots_hold_what_was_known_on_their_day(spark, small_dir, tmp_path):
    txn, auth = tables.txn_counts(spark, small_dir), tables.auth_code_counts(spark, small_dir)
    sources = [str(tmp_path / name) for name in ("txn", "auth")]
    work = str(tmp_path / "work")
    land(txn, sources[0], DAYS[:4])
    land(auth, sources[1], DAYS[:3])
    # The slower feed has reached the third day, so only two days are closed.
    early = feature_snapshot_stream(spark, *sources, work, files_per_trigger=3).collect()
    assert {r.scored_on for r in early} == set(DAYS[:2])
    land(auth, sources[1], DAYS[3:])
    land(txn, sources[0], DAYS[4:])
    done = feature_snapshot_stream(spark, *sources, work, complete_through=DAYS[-1], files_per_trigger=3)
    got = sorted(tuple(r) for r in done.collect())
    want = expected(os.path.abspath(small_dir), DAYS)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(abs(a - b) < 1e-9 for g, w in zip(got, want) for a, b in zip(g[2:], w[2:]))
    again = feature_snapshot_stream(spark, *sources, work, complete_through=DAYS[-1])
    assert sorted(tuple(r) for r in again.collect()) == got
