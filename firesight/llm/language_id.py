"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores its log frequency in each language.  A word
never seen falls back to its character n-grams, the longest length first: the
first length with any known n-gram decides, by the mean of their log
frequencies.  A text's score is the sum over its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .common import SLICE_ROWS, add_columns, map_batches

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
CACHED_SCORES = 2_000_000


def ngrams(word: str, size: int) -> list[str]:
    """The n-grams of a word with its ends marked; single letters stand alone."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """``tables[0]`` scores words, ``tables[n]`` n-grams of n characters; each
    value holds one log frequency per language."""

    languages: list[str]
    tables: list[dict[str, tuple[float, ...]]]

    def score(self, word: str) -> tuple[float, ...]:
        known = self.tables[0].get(word)
        if known:
            return known
        for size in range(len(self.tables) - 1, 0, -1):
            table = self.tables[size]
            found = [table[g] for g in ngrams(word, size) if g in table]
            if found:
                return tuple(sum(c) / len(found) for c in zip(*found))
        return (0.0,) * len(self.languages)


def _count_grams(max_size: int):
    def start():
        def count(batch):
            words = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words[lang].update(WORD.findall(text.lower()))
            rows = []
            for lang, counts in words.items():
                grams = [counts, *(Counter() for _ in range(max_size))]
                for word, n in counts.items():
                    for size in range(1, max_size + 1):
                        for g in ngrams(word, size):
                            grams[size][g] += n
                rows += [(lang, size, g, n) for size, c in enumerate(grams) for g, n in c.items()]
            return dict(zip(("lang", "size", "gram", "n"), map(list, zip(*rows)))) if rows else {
                "lang": pa.array([], pa.string()), "size": pa.array([], pa.int64()),
                "gram": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        return count
    return start


def train(labelled: DataFrame, sample_per_language: int = 4000, max_words: int = 20_000,
          max_ngrams: int = 6_000, max_size: int = 4) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang`` of labelled rows.

    About ``sample_per_language`` rows of each language are used, picked by a
    hash of their id; this bounds the model's cost, not what it can classify.
    The model keeps each language's ``max_words`` most frequent words and, of
    each length up to ``max_size``, ``max_ngrams`` n-grams.  Rows without text
    or language are skipped; no rows at all give a model without languages.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [{} for _ in range(max_size + 1)])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, sample_per_language / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(place < share[F.col("lang")])
    counts = (map_batches(sample.select("text", "lang"), "lang string, size long, gram string, n long",
                          _count_grams(max_size))
              .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))
    by = Window.partitionBy("lang", "size")
    rows = (counts.withColumn("total", F.sum("n").over(by))
            .withColumn("rank", F.row_number().over(by.orderBy(F.desc("n"), "gram")))
            .filter(F.col("rank") <= F.when(F.col("size") == 0, max_words).otherwise(max_ngrams))
            .select("lang", "size", "gram", "n", "total").toPandas())
    languages = sorted(sizes)
    at = {lang: i for i, lang in enumerate(languages)}
    totals = np.ones((max_size + 1, len(languages)))
    tables: list[dict[str, list[float]]] = [{} for _ in range(max_size + 1)]
    for lang, size, gram, n, total in rows.itertuples(index=False):
        totals[size, at[lang]] = total
        tables[size].setdefault(gram, [0.0] * len(languages))[at[lang]] = n
    for size, table in enumerate(tables):
        logs = np.log(totals[size] + 0.5 * max(1, len(table)))
        for gram, ns in table.items():
            table[gram] = tuple(math.log(n + 0.5) - t for n, t in zip(ns, logs))
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the
    model's languages.

    Null texts, texts without letters, and all texts when the model knows no
    language get ``und`` and score 0.  Ties go to the first language in
    alphabetical order.  Whole texts count, however long; every row is kept.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        languages = [*model.languages, UNDETERMINED]
        width = max(1, len(model.languages))
        most = CACHED_SCORES // width
        scores = np.zeros((most + 1, width))
        index: dict[str, int] = {}

        def number(word):
            """The word's row in the score table; row 0 is for what holds no letter."""
            if not any(map(str.isalpha, word)):
                index[word] = 0
                return 0
            row = index[word] = len(index) + 1
            scores[row] = model.score(word)
            return row

        def run(batch):
            best, sure = [], []
            column = batch.column("text")
            for first in range(0, len(column), SLICE_ROWS):
                for text in column.slice(first, SLICE_ROWS).to_pylist():
                    words = WORD.findall(text.lower()) if text and model.languages else []
                    total, letters = np.zeros(width), False
                    for i in range(0, len(words), most // 2):
                        part = words[i:i + most // 2]
                        if len(index) + len(part) > most - 1:
                            index.clear()
                        rows = [index[w] if w in index else number(w) for w in part]
                        letters = letters or any(rows)
                        total += scores[rows].sum(axis=0) if rows else 0
                    if not letters:
                        best.append(UNDETERMINED)
                        sure.append(0.0)
                        continue
                    k = int(total.argmax())
                    best.append(languages[k])
                    sure.append(float(1 / np.exp(total - total[k]).sum()))
            return {"lang_pred": pa.array(best, pa.string()), "score": pa.array(sure, pa.float64())}

        return run

    return add_columns(docs, added, start)
