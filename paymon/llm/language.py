"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of its letters in runs of four. All documents of the
training fold are counted. The n-grams of all languages stand in sorted arrays,
with one column of log probabilities per language, so that one search serves
all of them. The language with the lowest cross-entropy per letter wins; texts
whose entropy is higher than that of nearly all training texts are marked as
not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymon.functions.quantiles import exact_percentiles
from paymon.llm.textscan import slices
from paymon.session import cut_lineage, ship_package

ORDER = 4
REJECT_SHARE = 0.002
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Symbol of every 16-bit code point: the lower-case letter, or 0 for anything else."""
    if not _letters:
        table = np.zeros(1 << 16, dtype=np.uint64)
        for code in range(1 << 16):
            if chr(code).isalpha():
                low = chr(code).lower()
                table[code] = ord(low) if len(low) == 1 else code
        _letters.append(table)
    return _letters[0]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four symbols ending at each letter (or at the gap after a word), packed in 64 bits, and the row of each.

    Runs of other characters are one gap, and every text begins after a gap.
    Letters beyond 16 bits are folded into 16.
    """
    texts = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    low = codes & 0xFFFF
    symbol = _letter_table()[low]
    if (codes > 0xFFFF).any():
        wide = np.flatnonzero(codes > 0xFFFF)
        symbol[wide] = [0xE000 + (c & 0xFFF) if chr(c).isalpha() else 0 for c in codes[wide].tolist()]
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    keep = np.ones(len(symbol), dtype=bool)
    keep[1:] = (symbol[1:] > 0) | (symbol[:-1] > 0)
    keep[:1] = symbol[:1] > 0
    symbol, row = symbol[keep], row[keep]
    new = np.flatnonzero(np.diff(row, prepend=-1))
    packed = symbol.copy()
    for back in range(1, ORDER):
        before = np.zeros_like(symbol)
        before[back:] = symbol[:-back]
        for k in range(back):  # what stands before the text is a gap
            at = new + k
            before[at[at < len(before)]] = 0
        packed |= before << np.uint64(16 * back)
    return packed, row


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of each n-gram by language, added up within the task while they fit."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        gram, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return gram, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def out(lang: str) -> pa.RecordBatch:
        gram, n = merged(held.pop(lang))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                           pa.array(n)], names=["lang", "gram", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            packed, row = grams(part.column("text"))
            names = part.column("lang").to_pylist()
            langs = sorted(set(names))
            of = np.array([langs.index(x) for x in names])[row]
            for k, lang in enumerate(langs):
                held.setdefault(lang, []).append(np.unique(packed[of == k], return_counts=True))
                if len(held[lang]) >= 8:
                    held[lang] = [merged(held[lang])]
                    if len(held[lang][0][0]) > 1_000_000:
                        yield out(lang)
    for lang in list(held):
        yield out(lang)


@dataclass
class LanguageModel:
    """Per order the sorted n-grams with log probabilities, and sorted contexts with log back-off weights."""

    langs: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0
    limit: float = np.inf

    @classmethod
    def of(cls, lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
        """Build from counts of the longest n-grams (one row per language and n-gram)."""
        langs = sorted(set(lang.tolist()))
        of = np.searchsorted(langs, lang)
        tables = []
        for k in range(ORDER, 0, -1):
            keys, at = np.unique(gram, return_inverse=True)
            count = np.zeros((len(keys), len(langs)))
            np.add.at(count, (at, of), n)
            tables.append((keys, count))
            # Below the longest order a gram counts once for each different symbol before it.
            shorter = gram & np.uint64((1 << 16 * (k - 1)) - 1)
            _, first, n = np.unique(np.stack([shorter, gram, of.astype(np.uint64)]), axis=1, return_index=True, return_counts=True)
            pairs = np.stack([shorter[first], of[first].astype(np.uint64)])
            pairs, n = np.unique(pairs, axis=1, return_counts=True)
            gram, of = pairs[0], pairs[1].astype(np.int64)
        model = cls(langs)
        symbols = len(tables[-1][0])
        model.unseen = -float(np.log(symbols + 1))
        lower_keys, lower = np.zeros(1, dtype=np.uint64), np.full((1, len(langs)), 1 / (symbols + 1))
        for k, (keys, count) in enumerate(reversed(tables), start=1):
            once, twice = (count == 1).sum(0), (count == 2).sum(0)
            cut = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
            context = keys >> np.uint64(16)
            names, at = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((len(names), len(langs))), np.zeros((len(names), len(langs)))
            np.add.at(total, at, count)
            np.add.at(kinds, at, (count > 0).astype(float))
            weight = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1.0)
            shorter = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (k - 1)) - 1))]
            p = np.maximum(count - cut, 0) / np.maximum(total[at], 1) + weight[at] * shorter
            model.keys.append(keys)
            model.logs.append(np.log(p).astype(np.float32))
            model.contexts.append(names)
            model.backoff.append(np.log(weight).astype(np.float32))
            lower_keys, lower = keys, p
        return model

    def entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each row in each language, and the number of letters."""
        packed, row = grams(texts)
        logs = np.zeros((len(packed), len(self.langs)), dtype=np.float32)
        rest = np.arange(len(packed))
        for k in range(ORDER, 0, -1):
            own = packed[rest] & np.uint64((1 << 16 * k) - 1)
            keys = self.keys[k - 1]
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            logs[rest[hit]] += self.logs[k - 1][at[hit]]
            rest, own = rest[~hit], own[~hit]
            context = own >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[k - 1], context), len(self.contexts[k - 1]) - 1)
            known = self.contexts[k - 1][at] == context
            logs[rest[known]] += self.backoff[k - 1][at[known]]
        logs[rest] += self.unseen
        n = np.bincount(row, minlength=len(texts))
        sums = np.stack([np.bincount(row, logs[:, j], minlength=len(texts)) for j in range(len(self.langs))], axis=1)
        letters = np.bincount(row, (packed & np.uint64(0xFFFF)) > 0, minlength=len(texts))
        return -sums / np.maximum(n, 1)[:, None], letters

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the entropy is one that training texts have."""
        entropy, letters = self.entropy(texts)
        best = entropy.argmin(1)
        # The odds if the text held at most 30 independent letters.
        odds = np.exp(-(entropy - entropy.min(1, keepdims=True)) * np.minimum(letters, 30)[:, None])
        score = np.where(letters > 0, 1 / odds.sum(1), 0.0)
        names = [self.langs[b] if n else UNKNOWN for b, n in zip(best, letters)]
        return names, score, (letters > 0) & (entropy.min(1) <= self.limit)


def train(docs: DataFrame, use: Column) -> LanguageModel | None:
    """Count the n-grams of all documents with a language where ``use`` holds; None if there are none.

    What reaches the driver is the table of distinct n-grams per language. It
    is bounded by the letters of the languages, not by the number of texts.
    """
    ship_package(docs.sparkSession)
    own = docs.where(use & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    table = own.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    model = LanguageModel.of(np.array(table["lang"].to_pylist()), table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())
    model.limit = _limit(own, model)
    return model


def _limit(docs: DataFrame, model: LanguageModel) -> float:
    """The entropy that all but ``REJECT_SHARE`` of the documents stay within, each in its likeliest language."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(held.value.entropy(part.column("text"))[0].min(1))], names=["entropy"])

    entropies = cut_lineage(docs.select("text").mapInArrow(lowest, "entropy double"))
    held.unpersist()
    return exact_percentiles(entropies, "entropy", [1 - REJECT_SHARE])[0]


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted; texts without letters are ``und`` with score 0."""
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, value, accepted = held.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(value), pa.array(accepted)],
                                                 names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double, accepted boolean")
