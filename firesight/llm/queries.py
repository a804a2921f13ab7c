"""The corpus jobs over a folder of tables: each applies one operator to a whole
table and reports its result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, embedding_groups, language_id, line_dedup, passage_dedup, pieces, pii, simhash, text_scoring, warc
from .common import read_corpus_table, scratch_folder


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three of four folds of ids; the
    fourth is ``held_out``, so accuracy can be measured there."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as its WARC record has it, after writing archives of all pages
    and reading them back."""
    pages = read_corpus_table(spark, root, "pages")
    folder = scratch_folder(spark, "archives")
    warc.write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                                     F.col("html").alias("payload")), folder)
    return warc.read_archives(spark, folder).filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def decontaminate(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them
    and of which items."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_corpus_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability by word counts and by a recurrent model;
    one of seven folds of ids is ``held_out`` from what they learn."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold(7) == 2
    scored = text_scoring.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's subword pieces under merge-dropout, and whether they
    decode to its text."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    vocabulary = pieces.PieceVocabulary.load(pieces.default_model())
    return pieces.round_trip(docs, vocabulary).select("doc_id", "n_pieces", "pieces", "lossless")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_corpus_table(spark, root, "documents"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How many e-mail and IP addresses, card and phone numbers each document
    holds, a digest of their places, and the places of all finds."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)

    def count(kind):
        return F.size(F.filter("base", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(pii.span_list("base"), 256).alias("base_sha256"), pii.span_list("finds").alias("spans"))


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of links, group of near-duplicates, and whether it
    is the one that stands for the group."""
    vectors = read_corpus_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return embedding_groups.near_duplicates(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document has and loses to passages that documents with
    smaller ids hold, in how many runs, and a digest of what stays."""
    found = passage_dedup.drop_repeated_passages(read_corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
