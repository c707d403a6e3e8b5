"""Tokenised documents packed into rows of equal length.

Documents are tokenised and packed inside the tasks that read them, a bounded
number of tokens at a time. A document longer than a row is cut into pieces of
row length and a rest, without loss. Pieces go, longest first, where the
smallest sufficient space is left; a segment tree over the free space finds it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymon.llm.textscan import slices
from paymon.session import ship_package

ROW_TOKENS = 2048
GROUP_TOKENS = 4_000_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = ("input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, piece_starts array<long>")

# The tokenizer fails on very long runs of blanks, so they are tokenised in stretches of this length.
BLANKS = re.compile(r"(\s{10000})")

_encoders: dict[str, object] = {}


def encoder(ranks_path: str):
    """The tokenizer of a rank file, loaded once in each process."""
    if ranks_path not in _encoders:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[ranks_path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[ranks_path]


class FreeSpace:
    """Open rows by free space, in a segment tree that finds the smallest sufficient one."""

    def __init__(self, row_tokens: int):
        self.width = 1 << row_tokens.bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(row_tokens + 1)]

    def _add(self, space: int, n: int) -> None:
        at = space + self.width
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, row: int, space: int) -> None:
        if space:
            self.rows[space].append(row)
            self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, space) with the least space of at least ``size``."""
        at = size + self.width
        while not self.count[at]:
            while at & 1:  # nothing further to the right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.width
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit(sizes: np.ndarray, row_tokens: int) -> list[list[int]]:
    """Pieces of each row; no row holds more than ``row_tokens`` tokens."""
    free, rows = FreeSpace(row_tokens), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = free.take(size)
        if found is None:
            found = len(rows), row_tokens
            rows.append([])
        rows[found[0]].append(piece)
        free.put(found[0], found[1] - size)
    return rows


def pack(doc_ids: list, tokens: list[np.ndarray], row_tokens: int) -> pa.RecordBatch:
    """Packed rows of some tokenised documents."""
    pieces = [(d, at, t[at:at + row_tokens]) for d, t in zip(doc_ids, tokens) for at in range(0, len(t), row_tokens)]
    out: dict[str, list] = {k: [] for k in ("input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "piece_starts")}
    for row in best_fit(np.array([len(p[2]) for p in pieces], dtype=np.int64), row_tokens):
        ends = np.cumsum([len(pieces[i][2]) for i in row])
        ids = np.zeros(row_tokens, dtype="<u4")
        ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in row])
        out["input_ids"].append(ids.tobytes())
        out["n_tokens"].append(int(ends[-1]))
        out["cu_seqlens"].append([0, *ends.tolist()])
        out["position_resets"].append([0, *ends[:-1].tolist()])
        out["doc_ids"].append([pieces[i][0] for i in row])
        out["piece_starts"].append([pieces[i][1] for i in row])
    types = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """One row per packed sequence of ``row_tokens`` ids.

    input_ids holds little-endian 32-bit ids, zero after n_tokens. cu_seqlens
    are the cumulative segment lengths; positions restart at position_resets.
    Segment k is the piece of document doc_ids[k] that begins at its token
    piece_starts[k]. Null and empty texts have no tokens and are in no row.
    Texts may be of any length, blanks included. Repeated rows are packed each,
    other columns are ignored, and an empty table gives no rows.
    ``ranks_path`` defaults to a file in the folder named by TOKENIZER_DIR and
    must be there on every executor.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, held = [], [], 0
        encode = encoder(path).encode_ordinary
        for batch in batches:
            for part in slices(batch, "text"):
                for d, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    if text:
                        ids.append(d)
                        tokens.append(np.array([t for part in BLANKS.split(text) for t in encode(part)], dtype="<u4"))
                        held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield pack(ids, tokens, row_tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield pack(ids, tokens, row_tokens)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)
