"""Search, sharding and conversation repair against plain versions. All texts and chat turns are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from paymon.llm import conversations, search, sharding

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
WORDS = "lo mi ra tu ven sor ba den ki lum por sta wel é 中文 x9".split()


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in df}
    found = []
    for item_id, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score:
                scores.append((-score, i is None, i or 0, i))
        found += [(item_id, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.choice([1, 5, 5, 40, 900]))))
            for i in range(400)]
    docs += [(1000 + i, docs[7][1].upper()) for i in range(1300)] + [(5000, None), (5001, ""), (5002, "-- !"), (None, "é ki")]
    items = [(1, "Lo, mi ra!"), (2, None), (3, "unseen"), (4, "x9 é é 中文"), (5, docs[3][1]), (5, "den")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    index = search.build_index(table)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(best_documents(docs, items, 20), key=str)
    assert sorted((tuple(r) for r in search.top_documents(index, asked, 20).collect()), key=str) == expected
    monkeypatch.setattr(search, "BLOCK_CELLS", 5)
    assert sorted((tuple(r) for r in search.top_documents(index, asked, 20).collect()), key=str) == expected


def test_search_of_empty_tables_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    index = search.build_index(none)
    assert search.top_documents(index, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert search.top_documents(index, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_shards_hold_every_row_once_in_random_order(spark, tmp_path):
    rows = [(i, f"text {i}", "a") for i in range(700)] + [(7, "same", "b")] * 500 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    first = sharding.shuffle_into_shards(docs, shards=7, seed=1, bucket_bytes=1000).toPandas()
    sizes = first.groupby("shard").size()
    assert len(first) == len(rows) and len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in first.groupby("shard"))
    assert Counter(first.text) == Counter(t for _, t, _ in rows)
    again = sharding.shuffle_into_shards(docs.repartition(3), 7, 1, 1000).where("doc_id != 7").toPandas()
    other = sharding.shuffle_into_shards(docs, 7, 2, 1000).where("doc_id != 7").toPandas()
    place = first[first.doc_id.notna() & (first.doc_id != 7)].set_index("doc_id")[["shard", "slot"]].sort_index()
    assert (place.shard != other.set_index("doc_id").sort_index().shard).mean() > 0.7
    assert abs(place.reset_index()[["doc_id", "shard"]].corr().iloc[0, 1]) < 0.15
    assert len(again) == len(other)

    folder = str(tmp_path / "shards")
    sharding.write_shards(sharding.shuffle_into_shards(docs, 7), folder)
    assert spark.read.parquet(folder).groupBy("shard").count().count() == 7
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_equal_tables_are_shuffled_alike(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    one, two = (sharding.shuffle_into_shards(d, 4, 3, 500).orderBy("doc_id").collect() for d in (docs, docs.repartition(6)))
    assert one == two


def plain_repair(turns):
    """Cheapest edits by trying every edit of every turn; turns are (role, text, fault)."""
    def follow(last):
        return "assistant" if last == "u" else "user"

    def with_insertions(best):
        for _ in range(4):
            for last, (cost, letters, out) in list(best.items()):
                keep(best, follow(last)[0], (cost + 3, letters + "I", (out, (follow(last), ""))))
        return best

    def keep(best, last, way):
        if last not in best or way[:2] < best[last][:2]:
            best[last] = way

    best = with_insertions({"": (0, "", None)})
    for role, text, fault in turns:
        after = {}
        for last, (cost, letters, out) in best.items():
            keep(after, last, (cost + 4, letters + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            more = cost + 3 * (fault == "truncated")
            if (role[:1], last) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                keep(after, role[:1], (more, letters + "K", (out, (role, text))))
            keep(after, follow(last)[0], (more + 3, letters + "R", (out, (follow(last), text))))
        best = with_insertions(after)
    cost, letters, out = min((best[last] for last in ("", "a") if last in best), key=lambda way: way[:2])
    lines = []
    while out:
        out, (role, text) = out
        lines.append(f"{role}:{text}")
    return cost, letters, "\n".join(reversed(lines))


@pytest.mark.parametrize("block", [3, 512])
def test_edits_are_the_cheapest_and_least(block, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(block)
    rows, expected = [], {}
    for conv_id in range(300):
        turns = [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No?", "and then", " \t", "Fine!", "a.", "b.", "c.", "d"])) for _ in range(rng.randint(1, 9))]
        own = []
        for role, text in turns:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in {t[:2] for t in own}
                     else "truncated" if text[-1] not in ".!?" else "")
            own.append((role, text, fault))
            rows.append({"conv_id": conv_id, "at": len(rows), "role": role, "text": text, "copies": 1,
                         "repeated": fault == "duplicate"})
        expected[conv_id] = plain_repair(own)
    blocks = list(conversations._blocks(iter(rows)))
    ways = {(w["at"], w["piece"]): w for w in conversations._chains(iter(blocks))}
    edited = conversations._edited({**b, **ways[b["at"], b["piece"]]} for b in blocks)
    reports = {r["conv_id"]: r for r in conversations._reports(edited)}
    for conv_id, (cost, letters, text) in expected.items():
        got = reports[conv_id]
        assert (got["cost"], got["audit"], got["repaired_sha256"]) == (cost, letters, hashlib.sha256(text.encode()).hexdigest())


def test_report_counts_faults_of_short_long_and_missing_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello")]
    rows += [(2, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1400)] + [(2, 3, "assistant", "Turn 3.")] * 600
    rows += [(3, None, None, None), (3, None, "user", "Why?"), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, at int")
    named = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(table, named).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 0, 1, 0, 3, "KKK")
    assert tuple(got[2])[1:8] == (0, 0, 600, 0, 600, 2400, "K" * 4 + "D" * 600 + "K" * 1396)
    text = "\n".join(f"{r[2]}:{r[3]}" for r in rows[3:1403])
    assert got[2].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 1, 7, "DKI")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_report(table.limit(0)).count() == 0
