"""Shared building blocks of the jobs: materialised pivots and the table R."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymon.operators.pivots import minute_pivot
from paymon.operators.rules import RuleParams, fit_baseline, rule_results, score_pivot
from paymon.session import cut_lineage, ensure_utc
from paymon.sources import tables


def pivot_table(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The minute pivot of all count lines, materialised in the checkpoint folder.

    Fitting and scoring both read it, so the raw lines are scanned once; the
    checkpoint is reliable storage, so a lost executor does not rescan them.
    """
    ensure_utc(spark)
    return cut_lineage(minute_pivot(tables.txn_counts(spark, data_dir), keys))


def scored_minutes(spark: SparkSession, data_dir: str, params: RuleParams = RuleParams()):
    """Minute pivot scored with the rule detector at iso 0.5, plus its baseline."""
    pivot = pivot_table(spark, data_dir)
    baseline = fit_baseline(pivot)
    return score_pivot(pivot, baseline, params), baseline


def rule_table(spark: SparkSession, data_dir: str, params: RuleParams = RuleParams()) -> DataFrame:
    """The scored-minute table R: every minute scored by the rules at iso 0.5."""
    scored, _ = scored_minutes(spark, data_dir, params)
    return rule_results(scored)
