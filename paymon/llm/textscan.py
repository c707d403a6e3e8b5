"""Vectorised scanning of text columns: word spans and 64-bit hashes of words, n-grams and spans.

Everything works on the UTF-8 bytes of an Arrow column. A word is a run of
bytes other than space and tab to carriage return. Slices of a few megabytes
are scanned at a time, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INV = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 9, 10, 11, 12, 13]] = False

# Bytes of search terms: ASCII letters and digits and every byte of a character outside ASCII.
IS_TERM = np.ones(256, dtype=bool)
IS_TERM[[b for b in range(128) if not chr(b).isalnum()]] = False

# One random 64-bit value per byte; the second table gives A-Z the values of a-z.
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _LOWER[97:123]

STEP = 1 << 16

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, n: int, step: int = 1) -> np.ndarray:
    """The first ``n`` powers of ``base ** step``."""
    have = _powers.get((base, step))
    if have is None or len(have) < n:
        steps = np.full(max(n, STEP), pow(base, step, 1 << 64), dtype=_U)
        steps[0] = 1
        have = _powers[base, step] = np.cumprod(steps, out=steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Scan:
    """The words of a few texts: spans in ``data``, owning row, and 64-bit hashes.

    ``inside`` tells for each byte whether it belongs to a word.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, inside: np.ndarray = _IS_WORD):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offs = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offs[0]), int(offs[-1])
        self.offsets = offs - first
        self.data = (np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first
                     else np.zeros(0, dtype=np.uint8))
        word = inside[self.data]
        edge = self.offsets[1:][np.diff(self.offsets) > 0]
        before = np.zeros(len(word), dtype=bool)
        before[1:] = word[:-1]
        before[edge[:-1]] = False
        after = np.zeros(len(word), dtype=bool)
        after[:-1] = word[1:]
        after[edge - 1] = False
        self.start = np.flatnonzero(word & ~before)
        self.end = np.flatnonzero(word & ~after) + 1
        self.row = np.searchsorted(self.offsets, self.start, side="right") - 1
        self._table = _LOWER if lower else _EXACT
        self._sums: np.ndarray | None = None

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal spans have equal hashes wherever they stand."""
        if self._sums is None:
            # In place and step by step: each whole array takes eight times the size of the texts.
            sums = np.zeros(len(self.data) + 1, dtype=_U)
            np.take(self._table, self.data, out=sums[1:], mode="clip")
            for a, far in zip(range(1, len(sums), STEP), _power(_BASE, len(sums) // STEP + 1, STEP)):
                sums[a:a + STEP] *= _power(_BASE, STEP)[:len(sums) - a] * far
            self._sums = np.cumsum(sums, out=sums)
        raw = self._sums[end] - self._sums[start]
        raw *= _power(_BASE_INV, STEP)[start % STEP] * _power(_BASE_INV, len(self._sums) // STEP + 1, STEP)[start // STEP]
        return mix(raw)

    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)

    def bounds(self) -> np.ndarray:
        """Word index at which each row begins, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)), side="left")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (one row at least)."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offs = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offs, offs[at] + limit, side="right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def shingle_sets(scan: Scan, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each row.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    words = scan.word_hash()
    bounds = scan.bounds()
    factors = _power(0xD6E8FEB86659FD93, width + 1)[1:]
    grams = np.zeros(max(len(words) - width + 1, 0), dtype=_U)
    for k in range(width):
        grams += words[k:k + len(grams)] * factors[k]
    grams = mix(grams)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a:b - width + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=_U)
            out.append(mix(np.array([short + _U(b - a)], dtype=_U)))
        else:
            out.append(np.zeros(0, dtype=_U))
    return out
