"""Ranked lexical search over a length-stratified index.

A document's length enters its score only through a small integer, the
normaliser. Documents with an equal normaliser form a stratum, and inside it
the postings of a term are grouped by how often the term occurs (tf), so the
impact of a posting is computed once per tf. A search bounds what a stratum can
score for each item, visits the strata from the highest bound down and leaves
out those that cannot reach the best documents found so far.

The score of a document is the sum, over the item's terms, of the term's weight
``floor(1000 ln((2N + 2) / (2df + 1)))`` times its impact
``10^9 tf div (1000 tf + 20 m)``, with the normaliser
``m = 50 + 50 n N div L`` for a document of n terms among N documents of L terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymon.llm.textscan import IS_TERM, Scan, slices
from paymon.session import run_folder, ship_package

# Items are sought in blocks of at most this many cells (items x terms), one pass over the index each.
BLOCK_CELLS = 4_000_000
STRATUM_ROWS = 1024
SEGMENT_BYTES = 8 << 20
# A Parquet reader holds up to a whole row group of long lists in memory.
ROW_GROUP_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max

# Posting run i holds the documents doc[stop[i - 1]:stop[i]] (places in ids) with tf[i] times term[i].
STRATA = "m long, ids array<long>, term array<long>, tf array<long>, stop array<int>, doc array<int>"


@dataclass
class Index:
    """Strata of all documents, the number of documents with terms and of all their terms."""

    strata: DataFrame
    n_docs: int
    n_terms: int


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of some texts with the number of occurrences."""
    scan = Scan(texts, inside=IS_TERM)
    term = scan.word_hash().view(np.int64)
    order = np.lexsort((term, scan.row))
    row, term = scan.row[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])[:len(row)])
    return row[first], term[first], np.diff(np.append(first, len(row)))


def _lists(values: np.ndarray, stops: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), pa.array(values, kind))


def _last(*columns: np.ndarray) -> np.ndarray:
    """Places after which one of some sorted columns changes, as ends of runs."""
    changed = np.zeros(max(len(columns[0]) - 1, 0), dtype=bool)
    for c in columns:
        changed |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(changed), len(columns[0]) - 1) + 1


def _strata(docs: pa.RecordBatch, n_docs: int, n_terms: int) -> pa.RecordBatch | None:
    """The strata of some documents, one row for each normaliser; None if no document has a term."""
    parts, at = [], 0
    for part in slices(docs, "text"):
        row, term, tf = _count_terms(part.column("text"))
        parts.append((row + at, term, tf))
        at += part.num_rows
    row, term, tf = (np.concatenate(c) for c in zip(*parts))
    if not len(row):
        return None
    n = np.bincount(row, tf, docs.num_rows).astype(np.int64)
    m = 50 + 50 * n * n_docs // n_terms
    members = np.flatnonzero(n > 0)
    members = members[np.argsort(m[members], kind="stable")]
    ends = _last(m[members])
    place = np.zeros(docs.num_rows, dtype=np.int64)
    place[members] = np.arange(len(members)) - np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0))
    order = np.lexsort((tf, term, m[row]))
    row, term, tf = row[order], term[order], tf[order]
    own = m[row]
    stop = _last(own, term, tf)
    runs = _last(own[stop - 1])
    postings = stop[runs - 1]
    before = np.repeat(np.append(0, postings[:-1]), np.diff(runs, prepend=0))
    return pa.RecordBatch.from_arrays(
        [pa.array(m[members][ends - 1]), _lists(docs.column("doc_id").take(pa.array(members)), ends, pa.int64()),
         _lists(term[stop - 1], runs, pa.int64()), _lists(tf[stop - 1], runs, pa.int64()),
         _lists(stop - before, runs, pa.int32()), _lists(place[row], postings, pa.int32())],
        names=["m", "ids", "term", "tf", "stop", "doc"])


def build_index(docs: DataFrame) -> Index:
    """Index every document of ``docs`` by the terms of its whole text.

    Each task indexes its own documents, so nothing is shuffled and no stratum
    gathers in one place. Documents without text or terms are not counted and
    never found; repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = Scan(part.column("text"), inside=IS_TERM).row
                yield pa.RecordBatch.from_pydict({"docs": [len(np.unique(own))], "terms": [len(own)]})

    n_docs, n_terms = docs.select("text").mapInArrow(measure, "docs long, terms long").agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                strata = _strata(part, n_docs, n_terms)
                if strata:
                    yield strata

    folder = run_folder(spark, "search-index")
    strata = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, STRATA)
    strata.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return Index(spark.read.schema(STRATA).parquet(folder), n_docs, n_terms)


def _values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the bounds of each row's own."""
    offsets = lists.offsets.to_numpy()
    values = lists.values
    if values.null_count:
        values = values.fill_null(NO_ID)
    return values.to_numpy(), offsets


@dataclass
class Items:
    """Some items to seek: their distinct terms, sorted, and the weight of each term (row) in each item (column)."""

    terms: np.ndarray
    weights: np.ndarray

    def places(self, term: np.ndarray) -> np.ndarray:
        """Row of each term in ``weights``, -1 where no item has it."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        return np.where(self.terms[at] == term, at, -1)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, and (item, term) pairs, of the items in blocks of at most ``BLOCK_CELLS`` cells or one item."""
    ids, rows, terms, size = [], [], [], 0
    for item in items.select("item_id", "text").toLocalIterator():
        _, own, _ = _count_terms(pa.array([item.text], pa.large_string()))
        if ids and (size + len(own)) * (len(ids) + 1) > BLOCK_CELLS:
            yield ids, np.concatenate(rows), np.concatenate(terms)
            ids, rows, terms, size = [], [], [], 0
        rows.append(np.full(len(own), len(ids)))
        terms.append(own)
        ids.append(item.item_id)
        size += len(own)
    if size:
        yield ids, np.concatenate(rows), np.concatenate(terms)


def _document_counts(index: Index, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of some sorted terms occurs."""
    own = Items(terms, np.zeros((len(terms), 0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            term, bounds = _values(batch.column("term"))
            stop, _ = _values(batch.column("stop"))
            held = np.diff(stop, prepend=0)
            starts = bounds[:-1][np.diff(bounds) > 0]
            held[starts] = stop[starts]
            at = own.places(term)
            total += np.bincount(at[at >= 0], held[at >= 0], len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["at", "df"])

    found = index.strata.select("term", "stop").mapInArrow(count, "at long, df long").groupBy("at").agg(F.sum("df"))
    df = np.zeros(len(terms), dtype=np.int64)
    for at, n in found.collect():
        df[at] = n
    return df


class _Best:
    """The ``k`` best documents of each item so far, ties to the smaller id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.spare = k, 4 * k * n_items
        self.item, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.ones(n_items, dtype=np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.new.append((item, doc, score))
        self.waiting += len(item)
        if self.waiting > self.spare:
            self.settle()

    def settle(self) -> None:
        item, doc, score = (np.concatenate(c) for c in zip((self.item, self.doc, self.score), *self.new))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        full = rank == self.k - 1
        self.least[item[full]] = score[full]
        self.item, self.doc, self.score = (c[rank < self.k] for c in (item, doc, score))
        self.new, self.waiting = [], 0


def _visit(batch: pa.RecordBatch, items: Items, best: _Best) -> None:
    """Score the strata of a batch that may still hold one of the best documents of an item."""
    normaliser = batch.column("m").to_numpy()
    ids, id_bounds = _values(batch.column("ids"))
    term, run_bounds = _values(batch.column("term"))
    tf, _ = _values(batch.column("tf"))
    stop, _ = _values(batch.column("stop"))
    doc, doc_bounds = _values(batch.column("doc"))
    at = items.places(term)
    strata = []
    for s, m in enumerate(normaliser.tolist()):
        low, high = run_bounds[s], run_bounds[s + 1]
        runs = np.flatnonzero(at[low:high] >= 0)
        if not len(runs):
            continue
        tfs, which = np.unique(tf[low:high][runs], return_inverse=True)
        impact = (10**9 * tfs // (1000 * tfs + 20 * m))[which]
        column = at[low:high][runs]
        # Runs of a term are sorted by tf, so its last one has the greatest impact.
        top = _last(column) - 1
        strata.append((impact[top].astype(items.weights.dtype) @ items.weights[column[top]], s, runs, column, impact))
    strata.sort(key=lambda stratum: -stratum[0].max())
    for bound, s, runs, column, impact in strata:
        open_items = np.flatnonzero(bound >= best.least)
        if not len(open_items):
            continue
        ends = stop[run_bounds[s]:run_bounds[s + 1]]
        starts = np.append(0, ends[:-1])[runs]
        length = ends[runs] - starts
        posting = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())
        member = doc[doc_bounds[s]:doc_bounds[s + 1]][posting]
        used, column = np.unique(column, return_inverse=True)
        column, impact = np.repeat(column, length), np.repeat(impact, length)
        weights = items.weights[np.ix_(used, open_items)]
        own = ids[id_bounds[s]:id_bounds[s + 1]]
        for first in range(0, len(own), STRATUM_ROWS):
            part = (member >= first) & (member < first + STRATUM_ROWS)
            impacts = np.zeros((min(STRATUM_ROWS, len(own) - first), len(used)), dtype=weights.dtype)
            impacts[member[part] - first, column[part]] = impact[part]
            scores = impacts @ weights
            row, item = np.nonzero(scores >= best.least[open_items])
            best.add(open_items[item], own[first + row], scores[row, item].astype(np.int64))


def top_documents(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Equal scores rank by doc_id, null ids last. An item without text or known
    terms has no rows; repeated items are each answered.
    """
    spark = index.strata.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, row, term in _item_blocks(items):
        terms, at = np.unique(term, return_inverse=True)
        weight = np.array([math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * df + 1)))
                           for df in _document_counts(index, terms).tolist()], dtype=np.int64)
        weights = np.zeros((len(terms), len(ids)), dtype=np.int64)
        weights[at, row] = weight[at]
        # Doubles multiply faster and hold every sum below 2^53 exactly.
        if weights.sum(0).max() * 10**6 < 1 << 53:
            weights = weights.astype(np.float64)
        held = spark.sparkContext.broadcast((Items(terms, weights), ids))

        def seek(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            own, item_ids = held.value
            best = _Best(len(item_ids), k)
            for batch in batches:
                _visit(batch, own, best)
            best.settle()
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.item), pa.array([item_ids[i] for i in best.item.tolist()], pa.int64()),
                 pa.array(best.doc, mask=best.doc == NO_ID), pa.array(best.score)],
                names=["item", "item_id", "doc_id", "score"])

        best = index.strata.mapInArrow(seek, "item long, item_id long, doc_id long, score long")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        # The best of each task meet in groups first, so no item gathers all tasks' rows in one place.
        for group in (F.spark_partition_id() % 256, F.lit(0)):
            best = best.withColumn("group", group).withColumn(
                "rank", F.row_number().over(Window.partitionBy("item", "group").orderBy(*order))).where(F.col("rank") <= k)
        found = found.unionAll(best.select("item_id", "rank", "doc_id", "score"))
    return found
