"""Benchmark decontamination with spaced seeds.

A fixed mask picks some of the words in a window and ignores the others, so a
benchmark passage is found although words at ignored places were replaced. The
masks are chosen so that, wherever the tolerated changes fall, one of them misses
all of them: no passage within the tolerance is overlooked. The hashes of the masked windows of the benchmark are held sorted; every document
is looked up against them, and around each hit the words of the benchmark item
are compared one by one with those of the document.

The benchmark is the query set and goes to the executors in blocks of a bounded
number of words, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymon.llm.textscan import Scan, mix, slices
from paymon.session import ship_package

BLOCK_WORDS = 1_000_000
WINDOW = 20
AGREEMENT = 0.8
MIN_WORDS = 5

HITS = "doc_id long, item_id long, word_at long, n_compared int, n_equal int"


# The words that count in a window: two stretches, each given by its first word and its length.
Mask = tuple[tuple[int, int], tuple[int, int]]


def masks(span: int, gaps: int) -> list[Mask]:
    """Masks over ``span`` words, one of which is untouched wherever ``gaps`` words are replaced.

    The span is cut into gaps + 2 stretches, so at least two of them stay whole; each pair is a mask.
    """
    cuts = [span * k // (gaps + 2) for k in range(gaps + 3)]
    return list(combinations([(low, high - low) for low, high in zip(cuts, cuts[1:])], 2))


class Seeds:
    """Hashes of the masked windows that begin at each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.stretches: dict[int, np.ndarray] = {}

    def stretch(self, size: int) -> np.ndarray:
        if size not in self.stretches:
            n = max(len(self.words) - size + 1, 0)
            out = np.full(n, size, dtype=np.uint64)
            for k in range(size):
                out = mix(out * np.uint64(0x100000001B3) + self.words[k:k + n])
            self.stretches[size] = out
        return self.stretches[size]

    def of(self, span: int, mask: Mask) -> np.ndarray:
        n = max(len(self.words) - span + 1, 0)
        (a, a_size), (b, b_size) = mask
        return self.stretch(a_size)[a:a + n] * np.uint64(0x9E3779B97F4A7C15) + self.stretch(b_size)[b:b + n]


@dataclass
class Benchmark:
    """Words of some benchmark items, one after another, with their sorted seeds per mask."""

    item_ids: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    seeds: list[tuple[int, Mask, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, item_ids: list[int], texts: list[str | None]) -> Benchmark:
        scan = Scan(pa.array(texts, pa.large_string()))
        words, bounds = scan.word_hash(), scan.bounds()
        lengths = np.diff(bounds)
        item = np.repeat(np.arange(len(lengths)), lengths)
        # Items that tolerate as many changes share their masks, which span the shortest of them.
        gaps = np.minimum(lengths, WINDOW) - np.ceil(AGREEMENT * np.minimum(lengths, WINDOW)).astype(np.int64)
        gaps[lengths < MIN_WORDS] = -1
        own, seeds = Seeds(words), []
        for g in np.unique(gaps[gaps >= 0]).tolist():
            span = min(int(lengths[gaps == g].min()), WINDOW)
            for mask in masks(span, g):
                found = own.of(span, mask)
                at = np.arange(len(found))
                ok = (item[at] == item[at + span - 1]) & (gaps[item[at]] == g)
                order = np.argsort(found[ok], kind="stable")
                seeds.append((span, mask, found[ok][order], at[ok][order]))
        return cls(np.asarray(item_ids, dtype=np.int64), bounds, words, seeds)

    def find(self, scan: Scan) -> list[np.ndarray]:
        """Columns row, item, word_at, n_compared, n_equal; one row per text and item found in it."""
        words, bounds = scan.word_hash(), scan.bounds()
        rows, items, starts = [], [], []
        masked = Seeds(words)
        for span, mask, seeds, where in self.seeds:
            own = masked.of(span, mask)
            if not len(own) or not len(seeds):
                continue
            # A table of leading bits rules out nearly all windows before the exact search.
            may = np.zeros(1 << 20, dtype=bool)
            may[(seeds >> np.uint64(44)).astype(np.int64)] = True
            at = np.flatnonzero(may[(own >> np.uint64(44)).astype(np.int64)])
            at = at[scan.row[at] == scan.row[at + span - 1]]
            low, high = np.searchsorted(seeds, own[at], "left"), np.searchsorted(seeds, own[at], "right")
            times = high - low
            at = np.repeat(at, times)
            hit = where[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(at))]
            item = np.searchsorted(self.bounds, hit, side="right") - 1
            rows.append(scan.row[at])
            items.append(item)
            starts.append(at - (hit - self.bounds[item]))
        if not rows or not sum(map(len, rows)):
            return [np.zeros(0, dtype=np.int64)] * 5
        lines = np.unique(np.stack([np.concatenate(rows), np.concatenate(items), np.concatenate(starts)]), axis=1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start in lines.T.tolist():
            low, high = self.bounds[item], self.bounds[item + 1]
            first, last = max(start, bounds[row]), min(start + high - low, bounds[row + 1])
            equal = words[first:last] == self.words[low + first - start:low + last - start]
            width = min(WINDOW, int(high - low))
            if len(equal) < width:
                continue
            sums = np.concatenate([[0], np.cumsum(equal)])
            windows = sums[width:] - sums[:-width]
            if windows.max() >= AGREEMENT * width:
                got = (int(equal.sum()), -int(first - bounds[row]), len(equal))
                best[row, item] = max(got, best.get((row, item), got))
        out = [(row, item, -at, n, same) for (row, item), (same, at, n) in sorted(best.items())]
        return list(np.array(out, dtype=np.int64).reshape(-1, 5).T)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items of the benchmark in blocks of at most ``BLOCK_WORDS`` words or one item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        n = len(row.text) // 2 + 1
        if ids and size + n > BLOCK_WORDS:
            yield Benchmark.of(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(-1 if row.item_id is None else row.item_id)
        texts.append(row.text)
        size += n
    if ids:
        yield Benchmark.of(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and item.

    word_at is the word at which the compared stretch begins, n_equal of its
    n_compared words agree. A passage counts when, in some window of 20 words
    (or the whole of a shorter item), four fifths agree; every such passage is
    found. Items of fewer than five words and null texts match nothing; an empty
    benchmark finds nothing. Very long texts are searched whole, repeated rows
    each give their rows, and further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], HITS)
    for block in benchmark_blocks(benchmark):
        held = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    row, item, at, n, equal = held.value.find(Scan(part.column("text")))
                    if len(row):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(row)), pa.array(held.value.item_ids[item]),
                             pa.array(at), pa.array(n.astype(np.int32)), pa.array(equal.astype(np.int32))],
                            names=["doc_id", "item_id", "word_at", "n_compared", "n_equal"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, HITS))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those in which :func:`find_leaks` finds a passage; columns stay."""
    ship_package(docs.sparkSession)
    for block in benchmark_blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[held.value.find(Scan(part.column("text")))[0]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
