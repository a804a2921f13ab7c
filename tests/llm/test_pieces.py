import random

import numpy as np
import pytest

from firesight.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary.load(pieces.default_model())


# Made up for the test: spaces in runs, the space mark itself, other scripts, controls.
TEXTS = ["", " ", "hello world", "  two  spaces ", "tabs\tand\n\nlines\n", "literal ▁ mark", "漢字 é ñ 🙂",
         "x" * 300, "aaaa" * 60 + " b", "The quick-brown fox's 12,345 jumps!\x00"]


def test_without_dropout_cuts_like_the_model(vocabulary):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.default_model())
    for text in TEXTS:
        if "▁" not in text and "\x00" not in text:
            assert vocabulary.encode(text) == model.encode(text), text


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5, 0.99])
def test_every_cut_decodes_to_the_text(vocabulary, dropout):
    for key, text in enumerate(TEXTS):
        assert vocabulary.decode(vocabulary.encode(text, dropout, key)) == text


def test_units_side_by_side_are_cut_as_alone(vocabulary):
    rng = random.Random(3)
    units = [" " + "".join(rng.choice("theandionrsé漢") for _ in range(rng.randrange(0, 60))) for _ in range(800)]
    for dropout in (0.0, 0.1, 0.5):
        cuts = [np.frombuffer(b, np.int32).tolist() for b in vocabulary.encode_units(units, dropout, 5)]
        assert cuts == [vocabulary.encode_unit(u, dropout, 5) for u in units]


def test_dropout_varies_by_seed_and_repeats(spark, vocabulary):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS pieces", "2 AS decoded")

    def cut(seed):
        rows = pieces.round_trip(docs, vocabulary, 0.3, seed).collect()
        assert all(r["lossless"] for r in rows if r["text"] is not None)
        assert [r["pieces"] for r in rows if r["text"] is None] == [None]
        return sorted((r["text"] or "", r["pieces"] or []) for r in rows)

    assert cut(1) == cut(1) != cut(2)


def test_a_word_is_cut_anew_each_time(spark, vocabulary):
    docs = spark.createDataFrame([(i, "internationally " * 400) for i in range(2)], "doc_id long, text string")
    found = []
    for row in pieces.encode_pieces(docs, vocabulary, 0.1).collect():
        cuts, text = [[]], b""
        for i in row.pieces:
            text += vocabulary.bytes[i]
            if text.startswith(b" ") and vocabulary.bytes[i].startswith(b" ") and cuts[-1]:
                cuts.append([])
            cuts[-1].append(i)
        found.append([tuple(c) for c in cuts[:400]])
    whole = tuple(vocabulary.encode_unit(" internationally"))
    merges = vocabulary.merge_short([" internationally"], [()])[1][0]
    assert found[0] != found[1] and all(len(set(f)) > 8 for f in found)
    # Some skips lead to the same cut by another way.
    assert 0.9 ** merges - 0.06 < sum(c == whole for f in found for c in f) / 800 < 0.9


def test_long_words_alone(vocabulary):
    word = "x" * 90
    assert vocabulary.encode_units([word], 0.3, 5) == [np.array(vocabulary.encode_unit(word, 0.3, 5), np.int32).tobytes()]
