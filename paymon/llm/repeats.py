"""Removal of repeated passages by hashing their lines and sentences.

Texts are cut into units at line ends and after sentences. Units with the same
words (the case of A to Z and spacing aside) have the same digest; the first occurrence in
the order of (doc_id, place) stays and the others are cut out, with their place
in the original text and the place of the kept occurrence on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.llm.textscan import Scan, mix, slices
from paymon.session import ship_package

# Shorter units stay: those with fewer characters, unless they have that many words.
MIN_CHARS = 12
MIN_WORDS = 5

UNITS = "digest long, doc_id long, start int, end int"


def _sentence_ends(data: np.ndarray) -> np.ndarray:
    """Places after the full-width marks that end sentences without a space."""
    ends = [np.zeros(0, dtype=np.int64)]
    for mark in "。！？":
        a, b, c = mark.encode()
        at = np.flatnonzero(data[:-2] == a)
        ends.append(at[(data[at + 1] == b) & (data[at + 2] == c)] + 3)
    return np.sort(np.concatenate(ends))


def text_units(scan: Scan) -> tuple[np.ndarray, ...]:
    """Row, digest, and first and last character of every unit that is long enough."""
    if not len(scan.start):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    data = np.append(scan.data, np.uint8(0))
    lines = np.concatenate([[0], np.cumsum(scan.data == 10)])
    stops = _sentence_ends(scan.data)
    inside = stops[~np.isin(stops, scan.end)]
    start, end = np.sort(np.concatenate([scan.start, inside])), np.sort(np.concatenate([scan.end, inside]))
    rows = np.searchsorted(scan.offsets, start, side="right") - 1
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.isin(data[end[:-1] - 1], np.frombuffer(b".!?", np.uint8)) | np.isin(end[:-1], stops)
               | (lines[start[1:]] != lines[start[:-1]]) | (rows[1:] != rows[:-1]))
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(new)))
    place = np.arange(len(new)) - np.repeat(first, size)
    digest = mix(np.add.reduceat(mix(scan.span_hash(start, end) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))
    chars = np.concatenate([[0], np.cumsum((scan.data & 0xC0) != 0x80)])
    # Spacing does not count, so that equal units are equally long: one space stands between two words.
    length = np.add.reduceat(chars[end] - chars[start], first) + size - 1
    keep = (length >= MIN_CHARS) | (size >= MIN_WORDS)
    first, size = first[keep], size[keep]
    row = rows[first]
    base = chars[scan.offsets[row]]
    return row, digest[keep].view(np.int64), chars[start[first]] - base, chars[end[first + size - 1]] - base


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            row, digest, start, end = text_units(Scan(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest), part.column("doc_id").take(pa.array(row)),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                names=["digest", "doc_id", "start", "end"])


def repeated_units(docs: DataFrame) -> DataFrame:
    """Every unit that repeats an earlier one: doc_id, start, end, kept_doc_id, kept_start."""
    ship_package(docs.sparkSession)
    units = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_units, UNITS)
    kept = units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    return units.join(kept, "digest").where(
        (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") != F.col("kept.start"))).select(
        "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            if text is not None and removed:
                parts, at = [], 0
                for unit in sorted(removed, key=lambda u: u["start"]):
                    parts.append(text[at:unit["start"]])
                    at = max(at, unit["end"])
                    # The space or line end after the unit goes with it, unless a word would lose its own.
                    if text[at:at + 1] == " " or (text[at:at + 1] == "\n" and "".join(parts[-1:])[-1:] in ("", "\n")):
                        at += 1
                text = "".join(parts) + text[at:]
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, the text without repeated units, their number, and where they stood.

    Units of fewer than twelve characters and five words always stay, and so do
    texts without repeats, unchanged. Null texts stay null. Rows that repeat a doc_id lose
    the same units.
    """
    removed = repeated_units(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "kept_doc_id", "kept_start")).alias("removed"))
    return docs.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id", "text", F.greatest(F.size("removed"), F.lit(0)).alias("n_removed"), "removed").mapInArrow(
        _cut, "doc_id long, text string, n_removed int, removed array<struct<start:int,end:int,kept_doc_id:long,kept_start:int>>")
