"""Z-score rules and the rule-based score of a minute.

Per scored status the baseline is a mean and a sample standard deviation. A
minute's z-scores feed two things:

* mandatory rules: ``ALERT_<STATUS>_ABOVE_NORMAL`` for each risk status whose
  raw z is strictly above the threshold, in fixed order, plus a tag when the
  approved count drops far below normal (the tag sets no floor);
* the score: ``z_weight * min(max |z rounded to 2 dp| / 10, 1) +
  (1 - z_weight) * iso``, at 3 dp, lifted to the warning score by one
  mandatory rule and to the critical score by two or more.

``iso`` is the model component: a fixed 0.5 for rule-only scoring and the
batch-rescaled isolation-forest score in the hybrid detector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymon.functions.numeric import format_one_decimal_exact, round_even
from paymon.functions.timecols import minute_id
from paymon.schemas import RISK_STATUSES, SCORED_STATUSES, STATUSES

RULE_IDS = {s: f"ALERT_{s.upper()}_ABOVE_NORMAL" for s in RISK_STATUSES}
DROP_TAG_PREFIX = "approved_drop_zscore_"


@dataclass(frozen=True)
class RuleParams:
    z_threshold: float = 2.5
    z_weight: float = 0.6
    warning_score: float = 0.5
    critical_score: float = 0.75


@dataclass
class Baseline:
    """Fitted per-status mean and sample deviation (``None`` when undefined)."""

    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    n: int = 0

    def mean(self, s: str) -> Column:
        return F.lit(self.means.get(s)).cast("double")

    def std(self, s: str) -> Column:
        return F.lit(self.stds.get(s)).cast("double")


def baseline_aggregates(statuses=STATUSES):
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in statuses:
        aggs += [F.avg(F.col(s).cast("double")).alias(f"mean_{s}"),
                 F.stddev_samp(F.col(s).cast("double")).alias(f"std_{s}")]
    return aggs


def fit_baseline(pivot: DataFrame, statuses=STATUSES) -> Baseline:
    """Mean and sample deviation of each status column over all pivot rows.

    The result is one row of a dozen numbers, the fitted parameters.
    """
    row = pivot.agg(*baseline_aggregates(statuses)).first()
    return Baseline(means={s: row[f"mean_{s}"] for s in statuses},
                    stds={s: row[f"std_{s}"] for s in statuses}, n=int(row["n"]))


def keyed_baseline(pivot: DataFrame, keys: tuple[str, ...], statuses=STATUSES) -> DataFrame:
    """Per-key baseline, one row per key with ``mean_<s>`` and ``std_<s>``."""
    return pivot.groupBy(*keys).agg(*baseline_aggregates(statuses))


def z_score(count: Column, mean: Column, std: Column) -> Column:
    """(count - mean) / std, null unless std > 0."""
    return F.when(std > 0, (count.cast("double") - mean) / std)


def score_columns(counts: dict[str, Column], means: dict[str, Column], stds: dict[str, Column],
                  iso: Column, params: RuleParams = RuleParams()) -> dict[str, Column]:
    """All rule outputs for one minute, as columns keyed by name.

    ``counts`` maps each scored status to its count (a missing status is 0).
    """
    thr = params.z_threshold
    z = {s: z_score(F.coalesce(counts[s], F.lit(0)), means[s], stds[s]) for s in SCORED_STATUSES}
    zr = {s: round_even(z[s], 2) for s in SCORED_STATUSES}
    mandatory = F.array_compact(F.array(*[F.when(z[s] > F.lit(thr), F.lit(RULE_IDS[s]))
                                          for s in RISK_STATUSES]))
    drop_tag = F.when(z["approved"] < F.lit(-thr),
                      F.concat(F.lit(DROP_TAG_PREFIX), format_one_decimal_exact(z["approved"])))
    triggered = F.concat(mandatory, F.array_compact(F.array(drop_tag)))
    kv = []
    for s in SCORED_STATUSES:
        kv += [F.lit(s), zr[s]]
    z_map = F.map_filter(F.create_map(*kv), lambda k, v: v.isNotNull())
    max_abs = F.coalesce(F.greatest(*[F.abs(zr[s]) for s in SCORED_STATUSES]), F.lit(0.0))
    z_component = F.least(max_abs / F.lit(10.0), F.lit(1.0))
    iso_weight = 1 - params.z_weight
    blended = round_even(F.lit(params.z_weight) * z_component + F.lit(iso_weight) * iso, 3)
    n_mand = F.size(mandatory)
    floor_two = max(params.warning_score, min(1.0, params.critical_score))
    floored = (F.when(n_mand >= 2, F.greatest(blended, F.lit(floor_two)))
               .when(n_mand == 1, F.greatest(blended, F.lit(params.warning_score)))
               .otherwise(blended))
    score = round_even(floored, 3)
    level = (F.when(score >= F.lit(params.critical_score), F.lit("CRITICAL"))
             .when(score >= F.lit(params.warning_score), F.lit("WARNING"))
             .otherwise(F.lit("NORMAL")))
    out = {f"z_{s}": z[s] for s in SCORED_STATUSES}
    out.update({f"zr_{s}": zr[s] for s in SCORED_STATUSES})
    out.update({
        "mandatory_rules": mandatory,
        "triggered_rules": triggered,
        "z_scores": z_map,
        "z_component": round_even(z_component, 3),
        "score": score,
        "anomaly_score": score.cast("decimal(6,3)"),
        "alert_level": level,
        "is_anomaly": level != F.lit("NORMAL"),
        "iso_score": round_even(iso, 3).cast("decimal(6,3)"),
    })
    return out


def counts_map(cols=STATUSES + ("total_count",)) -> Column:
    kv = []
    for c in cols:
        kv += [F.lit(c), F.col(c).cast("bigint")]
    return F.create_map(*kv)


def score_pivot(pivot: DataFrame, baseline: Baseline, params: RuleParams = RuleParams(),
                iso: Column | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Score minute-pivot rows against a fitted global baseline (all rule columns)."""
    iso = F.lit(0.5) if iso is None else iso
    cols = score_columns({s: F.col(s) for s in SCORED_STATUSES},
                         {s: baseline.mean(s) for s in SCORED_STATUSES},
                         {s: baseline.std(s) for s in SCORED_STATUSES}, iso, params)
    return pivot.select("*", *[c.alias(n) for n, c in cols.items()])


def rule_results(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Project scored minutes onto the scored-minute result table."""
    return scored.select(
        *keys,
        minute_id(F.col("minute_ts")).alias("id"),
        F.col("minute_ts").alias("timestamp"),
        "is_anomaly", "anomaly_score", "alert_level", "triggered_rules", "z_scores",
        "iso_score", counts_map().alias("counts"))


def rule_scores(pivot: DataFrame, params: RuleParams = RuleParams(),
                baseline: Baseline | None = None) -> DataFrame:
    """Score every minute at a neutral model component of 0.5 (the table R).

    The baseline is fitted on the same pivot unless one is given. Pass a
    pivot that has been materialised (see :func:`paymon.session.cut_lineage`)
    so the raw lines are scanned once for the fit and the scoring.
    """
    baseline = baseline or fit_baseline(pivot)
    return rule_results(score_pivot(pivot, baseline, params))


def keyed_rule_scores(pivot: DataFrame, keys: tuple[str, ...],
                      params: RuleParams = RuleParams()) -> DataFrame:
    """Rule scores per key against that key's own baseline (e.g. per merchant).

    The baseline has one row per key; it joins back on the key, so each key's
    results depend only on its own rows.
    """
    base = keyed_baseline(pivot, keys)
    joined = pivot.join(base, list(keys))
    cols = score_columns({s: F.col(s) for s in SCORED_STATUSES},
                         {s: F.col(f"mean_{s}") for s in SCORED_STATUSES},
                         {s: F.col(f"std_{s}") for s in SCORED_STATUSES}, F.lit(0.5), params)
    return joined.select(*keys, "minute_ts", *[c.alias(n) for n, c in cols.items()])


def status_z_scores(scored: DataFrame, baseline: Baseline) -> DataFrame:
    """Long form ``(minute_ts, status, z, z_rounded)`` for statuses with std > 0."""
    statuses = [s for s in SCORED_STATUSES if (baseline.stds.get(s) or 0) > 0]
    if not statuses:
        return scored.sparkSession.createDataFrame(
            [], "minute_ts timestamp, status string, z double, z_rounded double")
    entries = F.array(*[F.struct(F.lit(s).alias("status"), F.col(f"z_{s}").alias("z"),
                                 F.col(f"zr_{s}").alias("z_rounded")) for s in statuses])
    return scored.select("minute_ts", F.inline(entries))


def approved_drop_tags(scored: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """Minutes whose approved z is below minus the threshold, with the drop tag."""
    return (scored.where(F.col("z_approved") < F.lit(-params.z_threshold))
            .select("minute_ts", F.col("z_approved").alias("z"),
                    F.concat(F.lit(DROP_TAG_PREFIX),
                             format_one_decimal_exact(F.col("z_approved"))).alias("tag")))


def rule_scores_sql(pivot_sql: str, z_threshold: float = 2.5, keys: tuple[str, ...] = ()) -> str:
    """DuckDB statement of rule scoring over a minute pivot, for tests.

    The drop tag is left to Python formatting in tests; here it prints with
    DuckDB's ``printf``, which rounds the exact binary value.
    """
    zs = ",\n".join(
        f"CASE WHEN b.std_{s} > 0 THEN (p.{s} - b.mean_{s}) / b.std_{s} END AS z_{s}"
        for s in SCORED_STATUSES)
    stats = ", ".join(f"AVG({s}::DOUBLE) AS mean_{s}, STDDEV_SAMP({s}::DOUBLE) AS std_{s}"
                      for s in SCORED_STATUSES)
    rules = ", ".join(f"CASE WHEN z_{s} > {z_threshold} THEN '{RULE_IDS[s]}' END" for s in RISK_STATUSES)
    zr = ", ".join(f"round_even(z_{s}, 2) AS zr_{s}" for s in SCORED_STATUSES)
    max_abs = "greatest(" + ", ".join(f"COALESCE(abs(zr_{s}), 0)" for s in SCORED_STATUSES) + ")"
    z_map = "map_from_entries(list_filter([" + ", ".join(
        f"struct_pack(k := '{s}', v := zr_{s})" for s in SCORED_STATUSES) + "], lambda e: e.v IS NOT NULL))"
    key_list = "".join(f"{k}, " for k in keys)
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    join = f"JOIN b USING ({', '.join(keys)})" if keys else "CROSS JOIN b"
    return f"""
WITH p AS ({pivot_sql}),
     b AS (SELECT {key_list}{stats} FROM p{group}),
     z AS (SELECT p.*, {zs} FROM p {join}),
     r AS (SELECT z.*, {zr},
                  list_filter([{rules}], lambda x: x IS NOT NULL) AS mand,
                  CASE WHEN z_approved < -{z_threshold}
                       THEN '{DROP_TAG_PREFIX}' || printf('%.1f', z_approved) END AS drop_tag
           FROM z),
     s AS (SELECT r.*, round(0.6 * least({max_abs} / 10.0, 1.0) + 0.2, 3) AS blended FROM r),
     f AS (SELECT s.*, round(CASE WHEN len(mand) >= 2 THEN greatest(blended, 0.75)
                                  WHEN len(mand) = 1 THEN greatest(blended, 0.5)
                                  ELSE blended END, 3) AS score FROM s)
SELECT {key_list}epoch_us(minute_ts) AS id, minute_ts AS "timestamp",
       score >= 0.5 AS is_anomaly, score::DECIMAL(6,3) AS anomaly_score,
       CASE WHEN score >= 0.75 THEN 'CRITICAL' WHEN score >= 0.5 THEN 'WARNING' ELSE 'NORMAL' END AS alert_level,
       list_concat(mand, CASE WHEN drop_tag IS NULL THEN [] ELSE [drop_tag] END) AS triggered_rules,
       {z_map} AS z_scores,
       0.5::DECIMAL(6,3) AS iso_score,
       map(['approved','denied','failed','reversed','backend_reversed','refunded','total_count'],
           [approved, denied, failed, reversed, backend_reversed, refunded, total_count]) AS counts
FROM f
"""
