"""Daily stored results against one refit of the rules per day with the lines known then."""

import duckdb

import compare
from paymon.operators.rules import rule_scores_sql
from paymon.operators.pivots import MINUTE_PIVOT_SQL
from paymon.plans import rule_jobs
from paymon.sources import store

R = f'SELECT id, "timestamp", anomaly_score, alert_level FROM ({rule_scores_sql(MINUTE_PIVOT_SQL)})'
AUDIT = """
SELECT r.id, r."timestamp", CASE WHEN s.id IS NULL THEN 'unscored'
         WHEN list_position(['NORMAL', 'WARNING', 'CRITICAL'], r.alert_level)
            > list_position(['NORMAL', 'WARNING', 'CRITICAL'], s.alert_level) THEN 'raised' ELSE 'lowered' END,
       s.scored_on, s.anomaly_score, s.alert_level, r.anomaly_score, r.alert_level,
       (SELECT COUNT(*) FROM every_line t WHERE time_bucket(INTERVAL 1 MINUTE, t."timestamp") = r."timestamp"
         AND (s.id IS NULL OR t.ingested_at::DATE > s.scored_on))
FROM current_results r LEFT JOIN stored s USING (id) WHERE s.id IS NULL OR s.alert_level <> r.alert_level
"""


def test_audit_equals_daily_refits(spark, small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE every_line AS SELECT * FROM '{small_dir}/txn_counts.parquet'")
    con.execute("CREATE VIEW txn_counts AS SELECT * FROM every_line")
    con.execute(f"CREATE TABLE current_results AS {R}")
    con.execute("CREATE TABLE stored AS SELECT *, NULL::DATE AS scored_on FROM current_results LIMIT 0")
    for (day,) in con.execute("SELECT DISTINCT ingested_at::DATE AS d FROM every_line ORDER BY d").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW txn_counts AS SELECT * FROM every_line WHERE ingested_at::DATE <= DATE '{day}'")
        con.execute(f"INSERT INTO stored SELECT *, DATE '{day}' FROM ({R}) "
                    "WHERE id > COALESCE((SELECT MAX(id) FROM stored), -1)")
    compare.assert_same(rule_jobs.restated_alerts(spark, small_dir), con, AUDIT)
    table = spark.read.parquet(store.result_folder(spark, small_dir, "daily_results"))
    stored = table.count()
    assert stored == con.execute("SELECT COUNT(*) FROM stored").fetchone()[0]
    assert rule_jobs.restated_alerts(spark, small_dir).count() > 0
    assert spark.read.parquet(store.result_folder(spark, small_dir, "daily_results")).count() == stored
