"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the documents whose crc32 of the id as text falls in ``fold`` of ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int]]:
    """At most ``rows`` training texts of each class with their labels.

    The rows are those with the smallest hash of the id, so the sample is the
    same on every run. Only ids are sorted, and the chosen ids (a bounded
    number) are sent to the documents, whose texts are never shuffled.
    """
    own = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(
        ~held_out("doc_id", 5, 0) & F.col("y").isin(0, 1))
    picked = None
    for y in (0, 1):
        part = own.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = part if picked is None else picked.unionAll(part)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "y").collect()
    found = sorted({(r.doc_id, r.text or "", r.y) for r in found})
    return [t for _, t, _ in found], [y for _, _, y in found]
