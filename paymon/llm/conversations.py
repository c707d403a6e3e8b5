"""Repair of the turn structure of conversations at the least cost.

A conversation should be empty, or an optional system turn followed by pairs of
a user and an assistant turn. The edits K (keep), R (give the turn the role of
user or assistant), D (delete) and I (insert an empty turn) span a lattice of
turns passed and last role written. The cheapest way through it is found by
Dijkstra's algorithm from both ends: the two searches meet, all crossings of
equal cost are finished, and the least sequence of edit letters wins.

Long conversations are cut into blocks of consecutive turns. Each block is
searched alone, for every role before and after it, and the cheapest chain of
blocks is the cheapest repair of the whole.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymon.session import cut_lineage, ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLOCK_TURNS = 512

# Last role written: nothing yet, system, user, assistant. Which role may follow which:
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL_PAIRS = {"su", "ua", "au"}

SPACES = " \t\n\v\f\r"

Turn = tuple[str, str]  # initial of the role, fault


def _steps(turn: Turn, state: int) -> Iterator[tuple[int, int, str]]:
    """Edits that pass a turn in a state: (cost, new state, letter)."""
    initial, fault = turn
    yield DELETE, state, "D"
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if state in NEXT.get(initial, {}):
        yield KEEP + extra, NEXT[initial][state], "K"
    yield REROLE + extra, ASSISTANT if state == USER else USER, "R"


def _insertion(state: int) -> int:
    return ASSISTANT if state == USER else USER


class _Side:
    """Dijkstra's search from one end: least (cost, letters) to each place (turns passed, state).

    Free edits always pass a turn, so taking equal costs in the order of the
    turns settles a place only when all its equally cheap ways are known.
    """

    def __init__(self, turns: list[Turn], begin: list[int], backward: bool):
        self.backward = backward
        at = len(turns) if backward else 0
        self.found = {(at, state): (0, "") for state in begin}
        self.heap = [(0, 0, (at, state)) for state in begin]
        self.settled: set[tuple[int, int]] = set()
        self.turns = turns

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def _edges(self, at: int, state: int) -> Iterator[tuple[int, tuple[int, int], str]]:
        if not self.backward:
            yield INSERT, (at, _insertion(state)), "I"
            if at < len(self.turns):
                for cost, new, letter in _steps(self.turns[at], state):
                    yield cost, (at + 1, new), letter
            return
        for before in range(4):
            if _insertion(before) == state:
                yield INSERT, (at, before), "I"
            if at > 0:
                for cost, new, letter in _steps(self.turns[at - 1], before):
                    if new == state:
                        yield cost, (at - 1, before), letter

    def settle(self) -> list[tuple[int, int]]:
        """Settle the next place and return the places whose way got better."""
        _, passed, place = heapq.heappop(self.heap)
        self.settled.add(place)
        cost, letters = self.found[place]
        better = []
        for step, new, letter in self._edges(*place):
            way = (cost + step, letter + letters if self.backward else letters + letter)
            if new not in self.settled and (new not in self.found or way < self.found[new]):
                self.found[new] = way
                heapq.heappush(self.heap, (way[0], passed + (new[0] != place[0]), new))
                better.append(new)
        return better


def cheapest_edits(turns: list[Turn], start: int = START, ends: tuple[int, ...] = (START, ASSISTANT)) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from a state to one of the ``ends``; None where there is no way."""
    sides = _Side(turns, [start], False), _Side(turns, list(ends), True)
    best = 0 if not turns and start in ends else float("inf")
    while (bound := sides[0].least() + sides[1].least()) <= best and bound < float("inf"):
        near = min(sides, key=_Side.least)
        far = sides[near is sides[0]]
        for place in near.settle():
            if place in far.found:
                best = min(best, near.found[place][0] + far.found[place][0])
    crossings = [(cost + sides[1].found[place][0], letters + sides[1].found[place][1])
                 for place, (cost, letters) in sides[0].found.items() if place in sides[1].found]
    return min(crossings, default=None)


def apply_edits(letters: str, turns: list[tuple[str, str]], state: int = START) -> list[tuple[str, str]]:
    """The (role, text) turns that a sequence of edits leaves."""
    rest, out = iter(turns), []
    for letter in letters:
        role, text = next(rest) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter == "K":
            state = NEXT[role[0]][state]
        else:
            state = _insertion(state)
            role = "assistant" if state == ASSISTANT else "user"
        out.append((role, text))
    return out


TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
WAYS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "letters": pa.string()}))
COUNTS = {name: pa.int64() for name in ("blank", "duplicate", "truncated", "illegal")}
BLOCKS = pa.schema({"conv_id": pa.int64(), "at": pa.int64(), "piece": pa.int64(), "turns": TURNS, **COUNTS,
                    "first": pa.string(), "last": pa.string(), "ways": WAYS})
CHOSEN = pa.schema({"at": pa.int64(), "piece": pa.int64(), "start": pa.int32(), "cost": pa.int64(),
                    "edits": pa.string(), "joint": pa.int64()})
REPAIRED = pa.schema({"conv_id": pa.int64(), "at": pa.int64(), "piece": pa.int64(), "turns": TURNS, **COUNTS,
                      "cost": pa.int64(), "edits": pa.string()})
REPORTS = pa.schema({"conv_id": pa.int64(), **COUNTS, "cost": pa.int64(), "audit": pa.string(),
                     "repaired_sha256": pa.string()})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _map_rows(df: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Pass the rows of each partition through ``work``, in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = work(_rows(batches))
        while own := list(islice(done, 500)):
            yield pa.RecordBatch.from_pylist(own, schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def _expand(rows: Iterator[dict]) -> Iterator[tuple[int, str, str, str]]:
    """One (row number, role, text, fault) for every copy of a row."""
    for r in rows:
        end = r["text"].rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if r["repeated"] else "" if end in ".!?" else "truncated"
        yield r["at"], r["role"], r["text"], fault
        for _ in range(r["copies"] - 1):
            yield r["at"], r["role"], r["text"], fault if fault == "blank" else "duplicate"


def _block(conv_id: int, piece: int, own: list[tuple[int, str, str, str]], whole: bool) -> dict:
    """A run of turns with its faults and its cheapest edits.

    A whole conversation needs one way through; a part of one needs the ways
    between all roles that may stand before and after it.
    """
    turns = [(role[:1], fault) for _, role, _, fault in own]
    if whole:
        ways = [(START, ASSISTANT, cheapest_edits(turns))]
    else:
        ways = [(start, end, cheapest_edits(turns, start, (end,))) for start in range(4) for end in range(4)]
    faults = [fault for _, fault in turns]
    return {
        "conv_id": conv_id, "at": own[0][0], "piece": piece,
        "turns": [{"role": role, "text": text} for _, role, text, _ in own],
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(turns, turns[1:])),
        "first": turns[0][0], "last": turns[-1][0],
        "ways": [{"start": a, "end": b, "cost": way[0], "letters": way[1]} for a, b, way in ways if way]}


def _blocks(rows: Iterator[dict]) -> Iterator[dict]:
    """Blocks of sorted rows; the first and last conversation of a task may go on in another one."""
    held = None
    for number, (conv_id, own) in enumerate(groupby(rows, key=lambda r: r["conv_id"])):
        if held:
            yield _block(*held, whole=True)
            held = None
        turns = _expand(own)
        for piece, part in enumerate(iter(lambda: list(islice(turns, BLOCK_TURNS)), [])):
            if number and not piece and len(part) < BLOCK_TURNS:
                held = conv_id, piece, part
            else:
                yield _block(conv_id, piece, part, whole=False)
    if held:
        yield _block(*held, whole=False)


def _chains(rows: Iterator[dict]) -> Iterator[dict]:
    """The cheapest chain of ways through the sorted blocks of each conversation."""
    for _, own in groupby(rows, key=lambda r: r["conv_id"]):
        # Per last role: cost, letters, and the ways taken as (earlier ways, way).
        best: dict[int, tuple[int, str, tuple | None]] = {START: (0, "", None)}
        before = None
        for block in own:
            joint = int(before is not None and before + block["first"] not in LEGAL_PAIRS)
            before = block["last"]
            after: dict[int, tuple[int, str, tuple | None]] = {}
            for way in block["ways"]:
                if way["start"] in best:
                    cost, letters, taken = best[way["start"]]
                    new = cost + way["cost"], letters + way["letters"]
                    if way["end"] not in after or new < after[way["end"]][:2]:
                        after[way["end"]] = *new, (taken, {
                            "at": block["at"], "piece": block["piece"], "start": way["start"], "cost": way["cost"],
                            "edits": way["letters"], "joint": joint})
            best = after
        _, _, taken = min((best[end] for end in (START, ASSISTANT) if end in best), key=lambda b: b[:2])
        while taken:
            taken, way = taken
            yield way


def _prepared(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies, and whether an earlier turn has the same role and text."""
    own = cut_lineage(
        rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
        .withColumn("mark", F.md5(F.concat_ws("\n", "role", "text")))
        .withColumn("order", F.struct(F.col("turn").isNotNull().alias("known"), "turn")))
    firsts = own.groupBy(F.col("conv_id").alias("c"), F.col("mark").alias("m")).agg(F.min("order").alias("earliest"))
    return own.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("mark") == F.col("m"))).select(
        "conv_id", "turn", "role", "text", "copies", (F.col("order") > F.col("earliest")).alias("repeated"))


def _edited(rows: Iterator[dict]) -> Iterator[dict]:
    for r in rows:
        turns = apply_edits(r["edits"], [(t["role"], t["text"]) for t in r["turns"]], r["start"])
        yield {**r, "turns": [{"role": role, "text": text} for role, text in turns], "illegal": r["illegal"] + r["joint"]}


def repair_turns(rows: DataFrame) -> DataFrame:
    """Repair the conversations of ``rows`` (conv_id, turn, role, text).

    Returns blocks of at most ``BLOCK_TURNS`` turns, in the order of (at,
    piece): the repaired ``turns``, the ``edits`` as letters, their ``cost``,
    and how many turns were blank, duplicate or truncated and how many
    neighbours did not fit (illegal).

    Turns are taken by number, null first; equal numbers by role and text. A
    null role or text counts as empty, and a role without a first letter is
    never kept. Repeated rows are duplicates of the first. Other columns are
    ignored, and an empty table gives no rows. Rows are sorted over all tasks,
    so a conversation that fills a third of the table is searched by many.
    """
    ship_package(rows.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    ranged = _prepared(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = cut_lineage(_map_rows(ranged.withColumn("at", F.monotonically_increasing_id()), _blocks, BLOCKS))
    ways = blocks.select("conv_id", "at", "piece", "first", "last", "ways")
    chosen = _map_rows(ways.repartition("conv_id").sortWithinPartitions("conv_id", "at", "piece"), _chains, CHOSEN)
    return _map_rows(blocks.drop("ways").join(chosen, ["at", "piece"]), _edited, REPAIRED)


def _reports(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
        total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        digest, edits, joint = hashlib.sha256(), [], ""
        for block in own:
            for name in total:
                total[name] += block[name]
            edits.append(block["edits"])
            for turn in block["turns"]:
                digest.update(f"{joint}{turn['role']}:{turn['text']}".encode())
                joint = "\n"
        yield {"conv_id": conv_id, **total, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, the edits with their cost, and a digest of the result.

    The digest is the SHA-256 of the repaired ``role:text`` lines, read block by
    block. ``conversations`` (conv_id) names those to report, also without rows;
    by default all that have rows.
    """
    gaps = rows.groupBy(F.col("conv_id").alias("c")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    repaired = repair_turns(rows).repartition("conv_id").sortWithinPartitions("conv_id", "at", "piece")
    reports = _map_rows(repaired, _reports, REPORTS)
    named = (conversations or rows).select(F.col("conv_id").cast("long").alias("named")).distinct()
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return named.join(reports, F.col("named").eqNullSafe(F.col("conv_id")), "left").join(
        gaps, F.col("named").eqNullSafe(F.col("c")), "left").select(
        F.col("named").alias("conv_id"), *zero, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
