"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of 40 words. Every passage is described by how
its characters and words are made up and encoded by a small layer; gated
attention, learned from the documents' labels, weighs the encoded passages; and
the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymon.llm.textscan import Scan, slices
from paymon.llm.training import labelled_sample
from paymon.session import ship_package

TRAIN_ROWS = 1000
PASSAGE_WORDS = 40
HIDDEN = 16
GATE = 8
EPOCHS = 60

# Kinds of bytes whose shares describe a passage.
_KINDS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".", b",", b"!?", b"|", b"%#$&*@=+<>~^_/\\{}[]"]


def passages(scan: Scan) -> tuple[np.ndarray, np.ndarray]:
    """Features and owning row of every passage; a row without words has one of zeros."""
    n_rows = len(scan.offsets) - 1
    bounds = scan.bounds()
    n = np.diff(bounds)
    if not len(scan.start):
        return np.zeros((n_rows, len(_KINDS) + 7)), np.arange(n_rows)
    place = np.arange(len(scan.start)) - np.repeat(bounds[:-1], n)
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    size = np.diff(np.append(first, len(place)))
    last = first + size - 1
    a, b = scan.start[first], scan.end[last]
    columns = []
    for kind in _KINDS:
        table = np.zeros(256, dtype=np.int64)
        table[list(kind)] = 1
        upto = np.concatenate([[0], np.cumsum(table[scan.data])])
        columns.append((upto[b] - upto[a]) / (b - a))
    length = scan.end - scan.start
    words = scan.word_hash()
    passage = np.repeat(np.arange(len(first)), size)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((words, passage))
    new = np.ones(len(words))
    new[1:] = (words[order][1:] != words[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    mark = np.isin(scan.data[scan.end - 1], np.frombuffer(b"!|%#$&*", np.uint8))
    each = np.stack([length / 10, length ** 2 / 100, length == 1, again, mark]).astype(float)
    columns += list(np.add.reduceat(each, first, axis=1) / size)
    columns += [np.bincount(passage, new[np.argsort(order)]) / size, np.minimum(size / PASSAGE_WORDS, 1)]
    x, row = np.stack(columns, axis=1), scan.row[first]
    empty = np.flatnonzero(n == 0)
    row = np.concatenate([row, empty])
    order = np.argsort(row, kind="stable")
    return np.vstack([x, np.zeros((len(empty), x.shape[1]))])[order], row[order]


@dataclass
class QualityModel:
    """Scaling of the features and the parameters of encoder, gates and output."""

    mean: np.ndarray
    scale: np.ndarray
    p: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags whose passages begin at ``first``, with what the gradient needs."""
        p, size = self.p, np.diff(np.append(first, len(x)))
        h = np.tanh(x @ p["encode"] + p["encode0"])
        v, u = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (v * u) @ p["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), size))
        weight = e / np.repeat(np.add.reduceat(e, first), size)
        z = np.add.reduceat(h * weight[:, None], first, axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["out0"], -30, 30)))
        return {"h": h, "v": v, "u": u, "weight": weight, "z": z, "score": score, "size": size}

    def scores(self, scan: Scan) -> np.ndarray:
        x, row = passages(scan)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        return self.forward((x - self.mean) / self.scale, first)["score"] if len(row) else np.zeros(0)


def _gradient(p: dict, f: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss of the bags."""
    d = (f["score"] - y) / len(y)
    dz = np.repeat(d[:, None] * p["out"], f["size"], axis=0)
    along = (f["h"] * dz).sum(1)
    de = f["weight"] * (along - np.repeat(np.add.reduceat(f["weight"] * along, first), f["size"]))
    dv = de[:, None] * p["attend"] * f["u"] * (1 - f["v"] ** 2)
    du = de[:, None] * p["attend"] * f["v"] * f["u"] * (1 - f["u"])
    dh = (dz * f["weight"][:, None] + dv @ p["value"].T + du @ p["gate"].T) * (1 - f["h"] ** 2)
    return {"out": f["z"].T @ d, "out0": np.array(d.sum()), "attend": (f["v"] * f["u"]).T @ de,
            "value": f["h"].T @ dv, "gate": f["h"].T @ du, "encode": x.T @ dh, "encode0": dh.sum(0)}


def fit_quality(texts: list[str], good: list[int]) -> QualityModel:
    """Fit on labelled texts; without any, every text scores one half."""
    x, row = passages(Scan(pa.array(texts, pa.large_string()))) if texts else (np.zeros((1, len(_KINDS) + 7)), np.zeros(1, int))
    rng = np.random.default_rng(7)
    d = x.shape[1]
    p = {"encode": rng.normal(0, d ** -0.5, (d, HIDDEN)), "encode0": np.zeros(HIDDEN),
         "value": rng.normal(0, 0.3, (HIDDEN, GATE)), "gate": rng.normal(0, 0.3, (HIDDEN, GATE)),
         "attend": rng.normal(0, 0.3, GATE), "out": np.zeros(HIDDEN), "out0": np.array(0.0)}
    model = QualityModel(x.mean(0), x.std(0) + 1e-3, p)
    if not texts:
        return model
    x, y = (x - model.mean) / model.scale, np.array(good, dtype=float)
    bag = np.searchsorted(row, np.arange(len(y) + 1))
    m, s, step = {k: 0 * v for k, v in p.items()}, {k: 0 * v for k, v in p.items()}, 0
    for _ in range(EPOCHS):
        for some in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            size = bag[some + 1] - bag[some]
            first = np.cumsum(size) - size
            own = x[np.repeat(bag[some] - first, size) + np.arange(size.sum())]
            grad, step = _gradient(p, model.forward(own, first), own, first, y[some]), step + 1
            for k in p:
                g = grad[k] + 1e-4 * p[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                s[k] = 0.999 * s[k] + 0.001 * g * g
                p[k] = p[k] - 0.005 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(s[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents of each class outside the held-out fold."""
    return fit_quality(*labelled_sample(docs, labels, "quality", rows))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 per document; null texts are scored as empty ones."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(held.value.scores(Scan(part.column("text"))))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
