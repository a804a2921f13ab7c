"""Each operator on small rows made up for the test, against a plain version of
the same rule."""

import hashlib
import io
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from firesight.llm import (decontamination, embedding_groups, language_id, line_dedup, passage_dedup, pii, simhash,
                           text_scoring, warc)
from firesight.llm.components import component_ids
from firesight.llm import suffix_array as suffixes

RNG = random.Random(7)
VOCABULARY = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta,", "eta.", "theta", "iota", "kappa"]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(9)) for _ in range(words))


PASSAGE = prose(30)
TEXTS = [None, "", "   ", "\n\n", PASSAGE, PASSAGE, PASSAGE + " tail", "Head " + PASSAGE.upper(), prose(400),
         prose(5) + "\n" + PASSAGE + "\n" + prose(5), PASSAGE + "\n" + prose(3), "a long shared line of text\nx",
         "A long shared line of TEXT  \ny", " a long shared line of text", "é" * 60, "é" * 61, "x" * 5000]
DOCS = list(enumerate(TEXTS, 10)) + [(None, PASSAGE), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents, with further columns named like those that operators add."""
    return (spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
            .selectExpr("*", "1 AS n_lines", "2 AS component_id", "3 AS spans", "4 AS score", "5 AS base", "6 AS part"))


def groups(nodes, links):
    label = {n: n for n in nodes}
    before = None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201)]
    got = {r.node: r.component for r in component_ids(spark.createDataFrame(links, "u long, v long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    want = groups(nodes, links)
    assert got == want
    assert component_ids(spark.createDataFrame([], "u long, v long")).count() == 0


def test_language_by_words_then_ngrams(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat sat on the mat", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("nothing", None)] * 20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the mat", "und die", "mats", "Katzen", None, "", "12 + 7", "²"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    got = [r.lang_pred for r in language_id.identify(asked, model).orderBy("doc_id").collect()]
    assert got == ["en", "de", "en", "de", "und", "und", "und", "und"]
    empty = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(asked, empty).collect()} == {"und"}


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["the mat", "漢字", "É", None, "", "12 + 7", "²"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, rows, "")
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_lines_in_several_documents_stay_in_the_last(docs):
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= 20 else None

    holders = {}
    for i, t in DOCS:
        for k in {key(x) for x in (t or "").split("\n")} - {None} if i is not None else ():
            holders.setdefault(k, set()).add(i)
    want = []
    for i, t in DOCS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        want.append((str(i), None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [(str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_simhash_groups(docs):
    def bits(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    own = {i: bits(t) for i, t in DOCS if i is not None}
    label = groups(own, [(a, b) for a, b in combinations(own, 2) if (own[a] ^ own[b]).bit_count() <= 3])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {i: got[i] for i in own} == {i: (f"{b:016x}", label[i]) for i, b in own.items()}


def test_near_links_connect_all_in_small_groups(spark):
    start = RNG.getrandbits(62)
    near = {start ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(0, 60, 5)}
    rows = spark.createDataFrame([(x,) for x in near | {RNG.getrandbits(62) for _ in range(50)}], "bits long")
    links = [tuple(r) for r in simhash.near_links(rows, 3, group_rows=7).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = groups({n for pair in links for n in pair} | near, set(links))
    assert len({label[n] for n in near}) == 1


def test_passages_of_items(spark, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(PASSAGE.split()[5:20])), (2, "long shared line"), (3, None), (4, "!"), (5, prose(12)), (10, "TEXT")]
    windows = {(tuple(w[a:a + 10]), i) for i, t in items for w in [words(t)] if w for a in range(max(1, len(w) - 9))}
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (10 ** 6, 5):
        for r in decontamination.find_passages(docs, table, block_words=block).collect():
            own, hit, found = words(r.text), set(), set()
            for window, item in windows:
                for a in range(len(own) - len(window) + 1):
                    if tuple(own[a:a + len(window)]) == window:
                        hit |= set(range(a, a + len(window)))
                        found.add(str(item))
            assert (r.n_words, r["items"]) == (len(own), sorted(found))
            assert {i for s in r.spans for i in range(s.first, s.end)} == hit
    cut = decontamination.remove_passages(docs.select("doc_id", "text"), table).collect()
    assert {r.doc_id for r in cut if r.text and "shared" in r.text} == set()


@pytest.mark.parametrize("digits", [2, 2048])
def test_suffixes_and_common_prefixes(monkeypatch, digits):
    monkeypatch.setattr(suffixes, "DIGITS", digits)
    for n in range(300):
        text = [RNG.randrange(1, RNG.choice([2, 4, 30])) for _ in range(RNG.randrange(60))] * (1 + n % 4) + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        array = suffixes.suffix_array(np.array(text, np.uint16))
        assert array.tolist() == order
        common = suffixes.common_prefixes(np.array(text, np.uint16), array)
        for a, b in zip(order, order[1:]):
            assert text[a:][:common[b]] == text[b:][:common[b]] and text[a:][common[b]] != text[b:][common[b]]


def test_repeated_passages(docs, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", 3000)
    first = {}
    for i, t in DOCS:
        b = (t or "").encode()
        for a in range(len(b) - 49) if i is not None else ():
            first[b[a:a + 50]] = min(i, first.get(b[a:a + 50], i))
    want = []
    for i, t in DOCS:
        b = (t or "").encode()
        gone = {x for a in range(len(b) - 49) if i is not None and first[b[a:a + 50]] < i for x in range(a, a + 50)}
        want.append((str(i), len(b), len(gone), sum(x - 1 not in gone for x in gone),
                     bytes(c for x, c in enumerate(b) if x not in gone)))
    got = [(str(r[0]), r[1], r[2], r[3], bytes(r[4])) for r in passage_dedup.drop_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)


def test_one_of_equal_segments_leaves_a_block():
    text = np.frombuffer(PASSAGE.encode() * 50, np.uint8)
    first = np.arange(50) * len(PASSAGE.encode())
    known = passage_dedup.repeats_in_block(text, first, first + 60, np.array([3, 3, *range(4, 52)]))
    assert known.tolist() == [False] * 2 + [True] * 48


def test_archives_read_back(spark, tmp_path):
    payloads = ["", None, "short", "short", "x\r\n\r\nWARC/1.1\r\n" * 20, "x\r\n\r\nWARC/1.1\r\n" * 20, "é" * 90000]
    rows = spark.createDataFrame([(i, "http://a b\n", p) for i, p in enumerate(payloads)], "record_id long, uri string, payload string")
    warc.write_archives(rows, str(tmp_path / "w"))
    chunks = warc.read_archives(spark, str(tmp_path / "w"), chunk_bytes=50_000).orderBy("record_id", "chunk_no").collect()
    last = [r for r in chunks if r["last"]]
    full = [(p or "").encode() for p in payloads]
    assert [(r.payload_bytes, r.payload_digest) for r in last] == [(len(b), hashlib.sha256(b).hexdigest()) for b in full]
    assert [r.refers_to for r in last] == [None] * 5 + [4, None]
    assert b"".join(r.payload for r in chunks if r.record_id == 6) == full[6] and len(chunks) == 10
    with pytest.raises(EOFError):
        list(warc.read_chunks(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\n\r\nabc"), 5))


# Made up for the test: no address, card, account or number here is a real person's.
PRIVATE = ["é a.b@c.example.org_d@e.org x@y", "1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
           "+1 (319) 555-5132 +12 +1234567890123456", "IBAN GB82 WEST 1234 5698 7654 32", "call (319) 555-5132 or 319 555-5133",
           None, "", "1" * 3000, "1 " * 1000]


def test_personal_data(spark):
    def luhn(v):
        d = [int(c) for c in re.sub("[^0-9]", "", v)][::-1]
        return 14 <= len(d) <= 19 and sum(d[::2] + [x * 2 // 10 + x * 2 % 10 for x in d[1::2]]) % 10 == 0

    base = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    rows = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string").withColumn("base", F.lit(1))
    more = {}
    for r in pii.find_personal_data(rows).collect():
        want = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(base) for m in re.finditer(p, r.text or "") if ok(m[0]))
        assert [(f.start, f.order, f.end) for f in r.base] == want, r.text
        more[r.doc_id] = [r.text[f.start:f.end] for f in r.finds if f.order > 3]
    assert more[4] == ["GB82 WEST 1234 5698 7654 32"] and more[5] == ["(319) 555-5132"]
    assert not any(v for k, v in more.items() if k not in (4, 5))


def test_account_numbers_end_before_the_next_word(spark):
    # Made up for the test, from published example numbers.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    after = ["", " BIC COBADEFFXXX", " 2024 12", ", B", " A 1 B 2"]
    texts = [f"IBAN {n}{a}" for n in numbers for a in after] + ["IBAN DE88 3704 0044 0532 0130 00 BIC", "DE89 3704 0044 0532 0130 001"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [r.text[f.start:f.end] for f in r.finds if f.kind == "iban"] for r in pii.find_personal_data(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [[n] for n in numbers for _ in after] + [[], []]


def test_personal_data_in_long_texts(spark):
    # Made up for the test: short numbers, long ones, addresses, and published example account numbers.
    texts = ["12, " * 250_000, "7" * 1_000_000, "a@b.cd, DE89 3704 0044 0532 0130 00; " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_more", F.lit("kept"))
    got = {r.doc_id: r for r in pii.find_personal_data(rows).collect()}
    assert not got[0].finds and not got[1].finds and got[0]["_more"] == "kept"
    want = [(37 * i + at, kind, 37 * i + end) for i in range(20_000) for at, kind, end in ((0, "email", 6), (8, "iban", 35))]
    assert [(f.start, f.kind, f.end) for f in got[2].finds] == want


def test_word_counts_and_model(spark):
    pattern = [f"a{i % 5} b{i % 5} c{i % 5}" for i in range(300)]
    train = spark.createDataFrame(list(enumerate(pattern)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a1 b1 c1"), (2, "a1 b3 c2"), (3, None), (4, "new A1")], "doc_id long, text string")
    got = {r.doc_id: r for r in text_scoring.score_texts(asked, train).collect()}
    log = lambda *counts: sum(np.log10((c + 1) / (1200 + 17)) for c in counts)
    for i, counts in {1: (60, 60, 60, 300), 2: (60, 60, 60, 300), 3: (300,), 4: (0, 60, 300)}.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(counts), sum(c > 0 for c in counts), 1200)
        assert r.base_score == pytest.approx(log(*counts))
    assert got[1].score > got[2].score


def test_model_learns_from_all_texts(spark):
    texts = [(i, "a b c " * 100) for i in range(60)] + [(99, "x y z " * 150_000)]
    train = spark.createDataFrame(texts, "doc_id long, text string")
    parts = text_scoring.training_parts(train, {b"\n": 0, b"x": 2}, 468_061)
    sizes = [len(r.tokens) for r in parts.collect()]
    assert sum(sizes) == 60 * 301 + 450_001 and max(sizes) <= text_scoring.PART_TOKENS
    asked = spark.createDataFrame([(1, "x y z " * 9), (2, "x z y " * 9)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in text_scoring.score_texts(asked, train.filter("doc_id = 99")).collect()}
    assert got[1] > got[2] + 5


def test_vectors_in_groups(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    found = np.repeat(centres, 40, axis=0) + 0.25 * rng.standard_normal((1200, 16))
    found[50] = found[10]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*found.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("links", F.lit(1))
    got = {r.vec_id: r for r in embedding_groups.near_duplicates(table).collect()}
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(1200)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert [got[1200 + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (line_dedup.drop_repeated_lines(none), simhash.near_duplicates(none), pii.find_personal_data(none),
                  decontamination.find_passages(none, items), passage_dedup.drop_repeated_passages(none),
                  text_scoring.score_texts(none, none),
                  embedding_groups.near_duplicates(spark.createDataFrame([], "vec_id long, vector array<float>"))):
        assert found.count() == 0


def test_model_goes_on_learning_after_the_first_pass(spark):
    train = spark.createDataFrame([(i, f"a{i % 5} b{i % 5} c{i % 5}") for i in range(300)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a1 b1 c1")], "doc_id long, text string")
    usual, once = (text_scoring.score_texts(asked, train, **options).first().score for options in ({}, {"rounds": 1}))
    assert usual > once
