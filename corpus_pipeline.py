"""The corpus pipeline: documents in, clean and encoded documents out.

Each stage takes the session, the documents that the one before it kept, and the
folder of tables; it works on all of them.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesight.llm import decontamination, language_id, line_dedup, pieces, simhash
from firesight.llm.common import read_corpus_table, stored


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or letters.

    Without any labelled document to learn from, all languages are undetermined,
    and the letters alone decide."""
    model = language_id.train(docs)
    if not model.languages:
        return _measured(docs.filter(F.col("text").rlike(r"\p{L}")))
    row = docs.select("doc_id", "text", F.struct(*docs.columns[:]).dropFields("text").alias("row"))
    found = language_id.identify(row, model)
    return _restored(found.filter(F.col("lang_pred") != language_id.UNDETERMINED), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that repeat across documents, and documents with nothing left."""
    row = docs.select("doc_id", "text", F.struct(*docs.columns).dropFields("text").alias("row"))
    kept = line_dedup.drop_repeated_lines(row)
    return _restored(kept.filter((F.col("n_dropped") == 0) | (F.trim("text") != "")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    others = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them."""
    cut = decontamination.remove_passages(docs, read_corpus_table(spark, root, "benchmark"))
    return _measured(cut)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's subword pieces, cut with merge-dropout."""
    return pieces.round_trip(docs, pieces.PieceVocabulary.load(pieces.default_model()))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found``'s rows with the columns of ``docs``, the text as it is now."""
    return _measured(found.select(*[F.col(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is stored for the next stage."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
