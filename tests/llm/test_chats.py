"""Chat formatting, the prefix trie and hard negatives.  All turns and vectors here are made up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firesight.llm import chat_format, hard_negatives, prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def test_texts_that_look_like_control_strings_come_back(spark):
    rng = random.Random(5)
    parts = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "[SYSTEM_PROMPT]", "\\", "[\\INST]", "<\\/s>", "[", "<", "a", "é\n", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "to[TEXT]ol", ""]), "".join(rng.choices(parts, k=rng.randint(0, 6))))
            for c in range(150) for t in range(rng.randint(1, 5))]
    found = chat_format.format_chats(spark.createDataFrame(rows, TURNS)).withColumns({
        "turns": chat_format.parse_turns(F.col("formatted")), "trained": chat_format.trained_text(F.col("segments")),
        "joined": chat_format.joined(F.col("segments"))}).collect()
    assert len(found) == 150
    for r in found:
        source = [(role, text) for c, _, role, text in rows if c == r.conv_id]
        assert r.identical and [tuple(t) for t in r.turns] == source and r.joined == r.formatted
        assert r.trained == "".join(text for role, text in source if role == "assistant")


def test_clean_chats_stay_as_they_are(spark):
    rows = [(1, 2, "assistant", "[x] < y \\ z"), (1, 1, "user", None), (1, None, None, "first"), (1, 2, "assistant", "[x] < y \\ z")]
    df = spark.createDataFrame(rows, TURNS).withColumn("formatted", F.lit("another column"))
    (r,) = chat_format.format_chats(df).collect()
    said = "<s>[x] < y \\ z</s>"
    assert r.formatted == "[ROLE][TEXT]first[/ROLE][INST][/INST]" + said + said
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_a_very_long_text_is_formatted(spark):
    text = "[INST" * 300_000 + "</s>"
    df = spark.createDataFrame([(1, 0, "user", "\\" * 300_000), (1, 1, "assistant", text)], TURNS)
    r = chat_format.format_chats(df).select("identical", chat_format.trained_text(F.col("segments")).alias("text")).first()
    assert r.identical and r.text == text


def expected_trie(chats):
    """All nodes by brute force."""
    members, below, found = {}, {}, {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for p in members:
        if p:
            below.setdefault(p[:-1], []).append(p)
    for p in sorted(members, key=len, reverse=True):
        m, children = members[p], below.get(p, [])
        ends = ",".join(str(c) for c in sorted(m) if len(chats[c]) == len(p))
        found[p] = (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children),
                    sum(found[c][5] for c in children) or 1,
                    (len(m) - 1) * (len(p[-1][1]) if p else 0) + sum(found[c][6] for c in children),
                    hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values())


@pytest.mark.parametrize("bits", [(16, 28), (3, 3)])
def test_trie_equals_brute_force(spark, monkeypatch, bits):
    """Also where the sketch is so small that nearly no prefix is known to be single."""
    monkeypatch.setattr(prefix_trie, "SKETCH_BITS", bits)
    monkeypatch.setattr(prefix_trie, "CHUNK", 8 if bits == (3, 3) else 1 << 16)
    rng = random.Random(2)
    chats = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "c" * 50])) for _ in range(rng.randint(0, 4))) for c in range(-20, 300)}
    chats |= {c: (("user", "the same"), ("assistant", "every time")) for c in range(1000, 3500)}
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("another column"))
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert sorted(map(tuple, found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect())) == expected_trie(chats)


def test_odd_conversations_have_a_trie(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(empty).count() == 0
    rows = [(None, 0, "user", "lost"), (4, None, None, None), (4, 1, "", "x" * 2_000_000), (5, 0, "", "")]
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(4, 0), (4, 1), (4, 2)}
    assert (found[4, 1].n_convs, found[4, 1].n_children, found[4, 1].n_leaves) == (2, 1, 1)


VECTORS = "vec_id long, label int, vector array<double>"


def expected_negatives(rows, anchors, scale=256):
    best = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            best[i] = min(best.get(i, (label, v)), (label, v))
    vectors = {i: np.floor(np.array(v) * scale) for i, (_, v) in best.items()}
    found = set()
    for a in filter(anchors, best):
        scores = sorted((-int(v @ vectors[a]), i) for i, v in vectors.items() if i != a and len(v) == len(vectors[a]))
        for s, p in [(-s, i) for s, i in scores if best[i][0] == best[a][0]][:5]:
            inside = [(-n, i) for n, i in scores if best[i][0] != best[a][0] and 50 * s <= -100 * n <= 95 * s]
            found |= {(a, p, rank, i, s, n) for rank, (n, i) in enumerate(inside[:3], 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    """With copies, loose groups, odd rows and several parts and blocks."""
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[i % 6] + rng.standard_normal(8) * 0.1]) for i in range(500)]
    rows += [(500 + i, i % 3, [0.5] * 8) for i in range(150)]
    rows += [(700, None, [1.0] * 8), (701, 1, None), (702, 1, [None] * 8), (703, 1, [float("nan")] * 8), (704, 1, []),
             (705, 1, [1.0, 2.0]), (None, 1, [1.0] * 8), (10, 3, [0.0] * 8), (10, 3, [0.0] * 8), (706, 2, [1.0, 3.0])]
    df = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("another column"))
    found = hard_negatives.mine_negatives(df, F.col("vec_id") % 5 == 0)
    expected = expected_negatives(rows, lambda i: i % 5 == 0)
    assert expected and {tuple(r) for r in found.collect()} == expected
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bounds_skip_nodes_but_no_result():
    rng = np.random.default_rng(3)
    vectors = np.floor(np.repeat(rng.standard_normal((12, 6)), 60, axis=0) * 256 + rng.standard_normal((720, 6)) * 4)
    squares = (vectors ** 2).sum(axis=1)
    tree = hard_negatives.CoverTree.build(np.column_stack([vectors, np.sqrt(squares.max() - squares)]))
    scores = vectors[:12] @ vectors.T
    low = np.percentile(scores, 95, axis=1)
    bounds = tree.row_bounds(vectors, vectors[:12], low, np.full(12, np.inf))
    assert (bounds == -np.inf).mean() > 0.3
    assert ((scores <= bounds) | (scores < low[:, None])).all()
