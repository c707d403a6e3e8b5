"""Toxicity by a subsequence string kernel and a support vector machine.

Words are compared by the gap-weighted subsequence kernel: shared subsequences
of three letters count, each gap between them costs a factor. So an insult is
still recognised with letters inserted or spelled out ("i d i o t"). Landmarks
are the beginnings of words that toxic texts hold more often than chance
explains, so one landmark stands for a whole family of words with different
endings. They give a Nyström approximation of the kernel, a sentence or a text
is the sum of its words, and a linear machine separates the toxic ones.

Labels belong to documents. Training therefore uses whole texts and single
sentences, and alternates between choosing the sentences that stand out in toxic
documents and fitting the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymon.llm.textscan import Scan, shingle_sets, slices
from paymon.llm.training import labelled_sample
from paymon.session import ship_package

TRAIN_ROWS = 1000
# A landmark is this many standard deviations more frequent in toxic texts than chance explains.
SURPRISE = 4.0
# A text that has it in one word of a hundred counts fully, one with fewer in part.
FULL_SHARE = 0.01
# How many words of a million clean ones may resemble a landmark without beginning with it.
LOOSE_PER_MILLION = 5
DECAY = 0.8
REGULARISATION = 0.0003
ORDER = 3
SHORTEST, LONGEST = 4, 12
# A landmark in fewer clean texts than this is an insult wherever it stands.
CLEAN_SHARE = 0.003
# Words added to a text's length where hits are counted by their share, so that one hit in a short text weighs little.
FEW_WORDS = 50
# Longer words are read in overlapping stretches.
WORD_LETTERS, WORD_STEP = 48, 32

_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_BIT = np.zeros(256, dtype=np.uint32)
_BIT[97:123] = 1 << np.arange(26)
_BIT[65:91] = 1 << np.arange(26)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel of each pair of rows of letter codes; code 0 is a gap that matches nothing."""
    j = np.arange(b.shape[1])
    gap = j[None, :] - j[:, None] - 1
    step = np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)
    # reached[k]: weight of matches of k + 1 letters by place of the last letter in b.
    reached = [np.zeros(b.shape, dtype=np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(len(a), dtype=np.float32)
    for i in range(a.shape[1]):
        match = ((a[:, i, None] == b) & (b > 0)).astype(np.float32)
        ways = [match] + [match * (r @ step) for r in reached]
        total += ways.pop().sum(1)
        reached = [DECAY * r + w for r, w in zip(reached, ways)]
    return total


@dataclass
class Words:
    """Distinct words of a scan: letters, which letters occur, and where the words stand."""

    scan: Scan
    start: np.ndarray = field(init=False)
    end: np.ndarray = field(init=False)
    row: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        s = self.scan
        single = s.end - s.start == 1
        joined = single[1:] & single[:-1] & (s.row[1:] == s.row[:-1])
        first, last = np.ones(len(single), dtype=bool), np.ones(len(single), dtype=bool)
        first[1:], last[:-1] = ~joined, ~joined
        start, end, row = s.start[first], s.end[last], s.row[first]
        parts = np.maximum(1, -(-(end - start - (WORD_LETTERS - WORD_STEP)) // WORD_STEP))
        if len(parts) and parts.max() > 1:
            k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, end, row = np.repeat(start, parts) + k * WORD_STEP, np.repeat(end, parts), np.repeat(row, parts)
            end = np.minimum(end, start + WORD_LETTERS)
        self.start, self.end, self.row = start, end, row
        _, self.at, self.of = np.unique(s.span_hash(start, end), return_index=True, return_inverse=True)

    def letters(self, which: np.ndarray, width: int) -> np.ndarray:
        """Letter codes of distinct words, padded with gaps to ``width``."""
        start, end = self.start[self.at[which]], self.end[self.at[which]]
        at = start[:, None] + np.arange(width)
        codes = _LETTER[self.scan.data[np.minimum(at, len(self.scan.data) - 1)]]
        return np.where(at < end[:, None], codes, 0).astype(np.uint8)

    def letter_sets(self, width: int) -> np.ndarray:
        """Which of a to z occur in the first ``width`` bytes of each distinct word."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint32)
        order = np.argsort(self.at)  # by place, so that each byte is read once
        start = self.start[self.at[order]]
        edges = np.stack([start, np.minimum(self.end[self.at[order]], start + width)], axis=1).ravel()
        bits = np.append(_BIT[self.scan.data], np.uint32(0))
        out = np.zeros(len(order), dtype=np.uint32)
        out[order] = np.bitwise_or.reduceat(bits, edges)[::2]
        return out

    def sentences(self) -> np.ndarray:
        """Sentence number of each word; sentences end at . ! ? and line ends."""
        data = np.append(self.scan.data, np.uint8(10))
        stop = np.isin(data[self.end - 1], np.frombuffer(b".!?", np.uint8)) | (data[self.end] == 10)
        new = np.ones(len(self.start), dtype=bool)
        new[1:] = stop[:-1] | (self.row[1:] != self.row[:-1])
        return np.cumsum(new) - 1


def _first_letters(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes up to the ``n``-th letter; the rest become gaps."""
    return np.where(np.cumsum(codes > 0, axis=1) <= n, codes, 0)


def _nearness(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised kernel of word beginnings and landmarks, row by row."""
    own, other = subsequence_kernel(codes, codes), subsequence_kernel(landmarks, landmarks)
    return subsequence_kernel(codes, landmarks) / np.sqrt(np.maximum(own * other, 1e-9))


@dataclass
class ToxicityModel:
    """Landmarks (letter codes), the nearness each asks for, their weights, and the calibration of the margin.

    Hits of an ``alone`` landmark add up; those of others count by their number in a hundred words.
    """

    landmarks: np.ndarray
    least: np.ndarray
    weights: np.ndarray
    alone: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def similar(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of distinct word and landmark that are near enough, with their nearness.

        A word is read as far as the landmark is long, and one letter further
        for an inserted one. Inserted letters leave those of the landmark in
        place, so a beginning that lacks one of them (two, if the landmark has
        over five different ones) is another word.
        """
        found = []
        sets = np.bitwise_or.reduce(_BIT[self.landmarks], axis=1)
        sizes = np.count_nonzero(self.landmarks, axis=1)
        for n in np.unique(sizes).tolist():
            have = words.letter_sets(2 * n + 2)
            for mark in np.flatnonzero(sizes == n).tolist():
                lacking = np.bitwise_count(sets[mark] & ~have)
                near = np.flatnonzero(lacking <= (np.bitwise_count(sets[mark]) > 5))
                for a in range(0, len(near), 4096):
                    word = near[a:a + 4096]
                    codes = words.letters(word, 2 * n + 2)
                    landmark = np.repeat(self.landmarks[mark:mark + 1], len(word), 0)
                    value = np.maximum(*[_nearness(_first_letters(codes, k), landmark) for k in (n, n + 1)])
                    ok = value >= self.least[mark]
                    found.append((word[ok], np.full(ok.sum(), mark), value[ok]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(c) for c in zip(*found))

    def margins(self, scan: Scan) -> np.ndarray:
        """Sum of the weights of each row's words; rows without words have 0."""
        words = Words(scan)
        word, mark, value = self.similar(words)
        length = np.bincount(words.row, minlength=len(scan.offsets) - 1)
        total = np.zeros(len(length))
        for kind, scale in ((self.alone, 1), (~self.alone, 100 / (length + FEW_WORDS))):
            own = kind[mark]
            each = np.bincount(word[own], value[own] * self.weights[mark[own]], minlength=len(words.at))
            total += scale * np.bincount(words.row, each[words.of], minlength=len(length))
        return total

    def scores(self, scan: Scan) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(scan) + self.offset, -30, 30)))


def _landmarks(words: Words, y: np.ndarray) -> np.ndarray:
    """Letter codes of the word beginnings that stand in more toxic texts than chance explains.

    Texts count by the share of their words with that beginning. Of beginnings
    that continue each other, only the most surprising one is taken, the longest
    of equal ones.
    """
    letters = np.zeros((len(words.at), LONGEST), dtype=np.uint8)
    for a in range(0, len(letters), 8192):
        codes = words.letters(np.arange(a, min(a + 8192, len(letters))), 2 * LONGEST)
        place = np.cumsum(codes > 0, axis=1)
        row, at = np.nonzero((codes > 0) & (place <= LONGEST))
        letters[a + row, place[row, at] - 1] = codes[row, at]
    length = np.bincount(words.row, minlength=len(y))
    share = (y.sum() + 1) / (len(y) + 2)
    found = []
    for n in range(SHORTEST, LONGEST + 1):
        long = letters[:, n - 1] > 0
        beginnings, which = np.unique(letters[long][:, :n], axis=0, return_inverse=True)
        if not len(beginnings):
            break
        own = np.full(len(letters), -1)
        own[long] = which.ravel()
        own = own[words.of]
        pair, count = np.unique(own[own >= 0] * len(y) + words.row[own >= 0], return_counts=True)
        beginning, text = np.divmod(pair, len(y))
        part = np.minimum(count / np.maximum(FULL_SHARE * length[text], 1), 1)
        toxic, all_texts, squares = (np.bincount(beginning, v) for v in (part * y[text], part, part ** 2))
        surprise = (toxic - share * all_texts) / np.sqrt(share * (1 - share) * squares + 0.5)
        found += [(-surprise[i], -n, bytes(beginnings[i])) for i in np.flatnonzero(surprise > SURPRISE)]
    taken: list[bytes] = []
    for _, _, own in sorted(found):
        if not any(own.startswith(t) or t.startswith(own) for t in taken):
            taken.append(own)
    return np.array([list(t.ljust(LONGEST, b"\0")) for t in taken], dtype=np.uint8).reshape(-1, LONGEST)


def _least_nearness(landmarks: np.ndarray, words: Words, clean: np.ndarray) -> np.ndarray:
    """How near a word must be to each landmark.

    Near enough for one inserted letter, unless clean texts have many words
    that resemble the landmark so much; then as near as it takes to leave them out.
    """
    least = np.zeros(len(landmarks))
    for k, letters in enumerate(landmarks):
        letters = letters[letters > 0]
        # Code 1 is a letter that no landmark has.
        spoiled = np.array([np.insert(letters, at, 1) for at in range(1, len(letters))])
        least[k] = 0.98 * _nearness(spoiled, np.repeat(landmarks[k:k + 1], len(spoiled), 0)).min()
    word, mark, value = ToxicityModel(landmarks, least, np.zeros(len(landmarks)), np.ones(len(landmarks), bool)).similar(words)
    times = np.bincount(words.of[clean[words.row]], minlength=len(words.at))
    allowed = LOOSE_PER_MILLION * times.sum() / 1e6
    for k in range(len(landmarks)):
        own = np.flatnonzero((mark == k) & (value < 0.999))
        own = own[np.argsort(-value[own])]
        over = own[np.cumsum(times[word[own]]) > allowed]
        if len(over):
            least[k] = min(value[over[0]] + 1e-6, 0.999)
    return least


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss; the last column of x is constant."""
    w = np.zeros(x.shape[1])
    for turn in range(60):
        active = y * (x @ w) < 1
        own = x[active] * weight[active, None]
        new = np.linalg.solve(own.T @ x[active] + REGULARISATION * np.eye(len(w)), own.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = w + (new - w) * (1 if turn < 5 else 0.5)
    return w


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on labelled texts. With one class only, every text gets that class's share as score."""
    # One text of each group of near copies: those that share their smallest shingle.
    least = [int(s[0]) if len(s) else -1 for a in range(0, len(texts), 100)
             for s in shingle_sets(Scan(pa.array(texts[a:a + 100], pa.large_string())))]
    keep = sorted({v: i for i, v in reversed(list(enumerate(least)))}.values())
    scan = Scan(pa.array([texts[i] for i in keep], pa.large_string()))
    y = np.array([toxic[i] for i in keep], dtype=float)
    words = Words(scan)
    if not len(y) or y.min() == y.max() or not len(words.at):
        return _constant(y)
    landmarks = _landmarks(words, y)
    if not len(landmarks):
        return _constant(y)
    count = len(landmarks)
    model = ToxicityModel(landmarks, _least_nearness(landmarks, words, y == 0), np.zeros(count), np.ones(count, bool))
    gram = _nearness(np.repeat(landmarks, count, 0), np.tile(landmarks, (count, 1))).reshape(count, count)
    value, vector = np.linalg.eigh(gram.astype(float))
    whiten = vector / np.sqrt(np.maximum(value, 1e-2)) @ vector.T

    word, mark, near = model.similar(words)
    hits = np.zeros((len(words.at), count), dtype=np.float32)
    hits[word, mark] = near
    sentence = words.sentences()
    row = words.row[np.flatnonzero(np.diff(sentence, prepend=-1))]
    found = np.flatnonzero(np.isin(words.of, word))
    sentences = np.zeros((len(row), count))
    np.add.at(sentences, sentence[found], hits[words.of[found]])
    texts_of = np.zeros((len(y), count))
    np.add.at(texts_of, row, sentences)
    # A landmark that clean texts hardly ever have makes its sentence toxic; others count by their share of a text.
    model.alone = (texts_of[y == 0] > 0).mean(0) < CLEAN_SHARE
    length = np.bincount(words.row, minlength=len(y))
    texts_of[:, ~model.alone] *= 100 / (length[:, None] + FEW_WORDS)
    sentences[:, ~model.alone] = 0
    telling = (y[row] == 1) & (sentences > 0).any(1)
    taught = telling | (y[row] == 0)
    examples = np.vstack([texts_of, sentences[taught]]) @ whiten
    toxic = np.concatenate([y == 1, telling[taught]])
    w = _separate(np.column_stack([examples, np.ones(len(examples))]), np.where(toxic, 1.0, -1.0),
                  np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()))
    model.weights = whiten @ w[:count]
    # Calibrate the texts' margins by logistic regression.
    margin, a, b = model.margins(scan), 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        z, h = np.stack([margin, np.ones_like(margin)], 1), np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve((z * h[:, None]).T @ z + 1e-2 * np.eye(2), z.T @ (y - p) - 1e-2 * np.array([a, b]))
        a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
    # The even score belongs below a single disguised insult, halfway to the clean texts.
    clean, disguised = np.quantile(margin[y == 0], 0.995), (model.least * model.weights)[model.alone]
    disguised = disguised[disguised > clean]
    if a > 0 and len(disguised):
        b = max(b, -a * (clean + float(disguised.min())) / 2)
    model.slope, model.offset = a, b
    return model


def _constant(y: np.ndarray) -> ToxicityModel:
    """Without both classes, or without telling words, every text gets the share of toxic ones."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    return ToxicityModel(np.zeros((0, LONGEST), np.uint8), np.zeros(0), np.zeros(0), np.zeros(0, bool), 0.0,
                         float(np.log(share / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents of each class outside the held-out fold."""
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 per document; null and empty texts are scored as texts without insults."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(held.value.scores(Scan(part.column("text"))))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, at_least: float = 0.5) -> DataFrame:
    """The documents that score below ``at_least``; all columns stay."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(held.value.scores(Scan(part.column("text"))) < at_least))

    return docs.mapInArrow(clean, docs.schema)
