"""Mixing sources to target weights by nested hash-threshold histograms.

Every source gets a target number of words. A source below its target is
repeated whole, and the remaining words come from the documents whose hash lies
under a threshold. The threshold is found by summing words per source and hash
bucket, and splitting only the bucket in which the budget runs out, level by
level. Nothing is sorted, and documents are read once more only to be filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymon.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 4
BROADCAST_SOURCES = 50_000


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _hash(key: str) -> Column:
    """A non-negative 48-bit hash, the finest threshold there is."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS * LEVEL_BITS)


def _bucket(level: int) -> Column:
    """Leading bits of the hash down to ``level`` (1 is the coarsest)."""
    return F.shiftright("hash", (LEVELS - level) * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """Target words per source from a table (source, source_size).

    The weights repeat over the sources in code-point order, null last. Targets
    share the total size by weight; a source stops at ``max_repeat`` times its
    size and the others share the excess by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shares = (
        sizes.withColumn("weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_repeat))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        # The rate per unit of weight if exactly the sources before this one are full.
        .withColumn("rate", (F.sum("source_size").over(everything)
                             - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("place", F.row_number().over(by_cap))
        # The first source that its rate does not fill ends the full ones, also among those that fill alike.
        .withColumn("final_rate", F.min_by(
            "rate", F.when(F.col("full_at") >= F.col("rate"), F.col("place"))).over(everything))
    )
    return shares.select("source", "source_size", F.least(
        "cap", F.col("weight") * F.coalesce("final_rate", F.lit(float("inf")))).alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """One row per source: its size, target, whole repeats and hash threshold."""
    sized = cut_lineage(docs.select("source", _hash("doc_id").alias("hash"), word_count("text").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_repeat)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(plan.withColumn("repeats", repeats.cast("long")).withColumn(
        "budget", F.col("target") - F.col("repeats") * F.col("source_size")))

    edge = plan.select("source", F.lit(0).cast("long").alias("edge"), F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        inside = sized.alias("d").join(
            edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
            & (_bucket(level - 1) == F.col("e.edge")))
        histogram = inside.groupBy("d.source", "e.left", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = (histogram.withColumn("upto", upto).where("upto > left")
                    .groupBy("source").agg(F.min(F.struct("bucket", "words", "upto", "left")).alias("m")))
        edge = cut_lineage(crossing.select(
            "source", F.col("m.bucket").alias("edge"),
            (F.col("m.left") - F.col("m.upto") + F.col("m.words")).alias("left"), F.col("m.words").alias("words")))

    # Documents in the last bucket share one hash value; take them if that comes nearer to the target.
    last = edge.select(F.col("source").alias("of"), (
        F.col("edge") + F.when(F.col("words") < 2 * F.col("left"), 1).otherwise(0)).alias("threshold"))
    return cut_lineage(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """The documents with how often the mix takes each of them.

    ``docs`` needs doc_id, source and text; all its columns are kept, and size,
    source_size, target and copies are added (replacing columns of those names).
    Null texts have size 0; a null source is a source of its own; rows that
    repeat a doc_id are taken alike. An empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    plan = mix_plan(docs, weights, max_repeat).withColumnRenamed("source", "of_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.of_source"))).select(
        *[F.col(f"d.`{c}`") for c in kept], word_count("d.text").alias("size"), "p.source_size", "p.target",
        (F.col("p.repeats") + (_hash("d.doc_id") < F.col("p.threshold")).cast("long")).alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as many times as ``copies`` says; rows with none go."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").select(times.alias("copy"), F.struct("*").alias("row")).select("row.*")
