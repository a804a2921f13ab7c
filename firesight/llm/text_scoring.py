"""Log-probabilities of whole documents: by word counts and by a recurrent model.

Counts cover every training token.  The most frequent words go to all tasks, up
to a fixed number; the others are joined.  The model learns from every training
token too: replicas, whose number grows with the corpus, train on a share of the
texts each, and their weights are averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches, stored
from .recurrent_lm import END, UNKNOWN, RecurrentModel

END_WORD = b"\n"        # no word holds white space
HEAD_WORDS = 150_000    # words sent to every task
MODEL_WORDS = 2000      # words the recurrent model knows
REPLICA_TOKENS = 300_000
PART_TOKENS = 50_000    # longer texts are split between replicas
ROUNDS = 3
SPLIT_ROWS = 2000       # texts cut into words at once


def split_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For some texts at a time, their words between white space, A-Z in lower
    case, and how many words there are up to the end of each text."""
    for start in range(0, len(texts), SPLIT_ROWS):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, SPLIT_ROWS).fill_null("")))
        words = lists.flatten().cast(pa.binary())
        # White space at either end of a text leaves an empty word there.
        full = pc.greater(pc.binary_length(words), 0)
        ends = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[lists.offsets.to_numpy()[1:]]
        yield words.filter(full), ends


def number_words(texts: pa.Array, known: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For some texts at a time, the place in ``known`` of each word and each end of
    a text, -1 for none; where each text ends among them; and those with none."""
    last = pc.index(known, pa.scalar(END_WORD, pa.binary())).as_py()
    for words, ends in split_words(texts):
        found = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()
        at = np.insert(found, ends, last)
        missing = np.insert(np.arange(len(found)), ends, len(found))[at < 0]
        words = pa.concat_arrays([words, pa.array([END_WORD], pa.binary())])
        yield at, ends + np.arange(1, len(ends) + 1), words.take(pa.array(missing))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and its number ``n`` in the texts, ends of texts included."""

    def start():
        def run(batch):
            found = [pa.table({"word": [END_WORD], "n": [batch.num_rows]})] if batch.num_rows else []
            for words, _ in split_words(batch.column("text")):
                words, n = pc.value_counts(words).flatten()
                found.append(pa.table({"word": words, "n": n}))
            if not found:
                return {"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}
            counts = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
            return {"word": counts["word"].combine_chunks(), "n": counts["n_sum"].combine_chunks()}
        return run

    return map_batches(docs.select("text"), "word binary, n long", start).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Words of the highest counts, at most ``most``, all of a count range or none."""
    level = F.floor(F.log2("n") * 16).cast("int")
    left, least = most, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        if row["count"] > left:
            break
        left, least = left - row["count"], row["level"]
    if least is None:
        return {}
    return {bytes(r["word"]): r["n"] for r in counts.filter(level >= least).toLocalIterator()}


def training_parts(training: DataFrame, ids: dict[bytes, int], total: int) -> DataFrame:
    """The ``tokens`` of all texts as word numbers, long texts in several rows, dealt
    to files of about a replica's size each; ``total`` is the number of tokens."""
    shared = training.sparkSession.sparkContext.broadcast(ids)

    def start():
        ids = shared.value
        known, numbers = pa.array(ids.keys(), pa.binary()), np.array([*ids.values(), UNKNOWN], np.int32)

        def run(batch):
            parts = []
            for at, ends, _ in number_words(batch.column("text"), known):
                for text in np.split(numbers[at], ends[:-1]):
                    parts += [text[a:a + PART_TOKENS] for a in range(0, len(text), PART_TOKENS)]
            return {"tokens": pa.array(parts, pa.list_(pa.int32()))}

        return run

    parts = map_batches(training.select("text"), "tokens array<int>", start)
    dealt = parts.withColumn("row", F.monotonically_increasing_id()).repartition(
        max(1, round(total / REPLICA_TOKENS)), "row")
    return stored(dealt.select("tokens"), "training-tokens")


def _train(parts: DataFrame, counts: np.ndarray, rounds: int) -> RecurrentModel:
    """A model that learns from all ``parts`` in each round."""
    context = parts.sparkSession.sparkContext
    model = RecurrentModel(counts)
    for _ in range(rounds):
        shared = context.broadcast(model)

        def run(batches):
            texts, waiting, size, total = [], 0, 0, 0.0

            def fitted():
                own = pickle.loads(pickle.dumps(shared.value))
                own.fit(texts)
                return own.values * np.float64(waiting)

            for batch in batches:
                for part in batch.column("tokens"):
                    texts.append(part.values.to_numpy())
                    waiting += len(texts[-1])
                    if waiting >= REPLICA_TOKENS:
                        size, total = size + waiting, total + fitted()
                        texts, waiting = [], 0
            if texts:
                size, total = size + waiting, total + fitted()
            if size:
                yield pa.RecordBatch.from_pydict({"size": [size], "weights": [total.tobytes()]})

        trained = parts.mapInArrow(run, "size long, weights binary")
        size, flat = trained.rdd.map(lambda r: (r["size"], np.frombuffer(r["weights"]))).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]))
        model.values = (flat / size).astype(np.float32)
    return model


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with the log10 probabilities of
    their whole texts, learned from the texts of ``training``.

    ``base_score`` takes each token with probability (c + 1) / (N + V + 1), for
    its count c among the N training tokens of V kinds; ``n_tokens``, ``n_known``
    (tokens with c > 0) and ``train_tokens`` (N) go with it.  ``score`` is the
    recurrent model's.  Null texts are empty ones: one token, the end.  Without
    training texts the model stays as it starts.
    """
    counts = stored(count_words(training), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = frequent_words(counts, HEAD_WORDS)
    names = sorted(head.keys() - {END_WORD}, key=lambda w: (-head[w], w))[:MODEL_WORDS]
    ids = {END_WORD: END} | {w: i for i, w in enumerate(names, UNKNOWN + 1)}
    ends = head.get(END_WORD, 0)
    rest = total - ends - sum(head[w] for w in names)
    model_counts = np.array([ends, rest, *(head[w] for w in names)], np.float64)
    model = _train(training_parts(training, ids, total), model_counts, rounds) if total else RecurrentModel(model_counts)
    unknown_kinds = max(0, kinds - len(ids)) + 1

    context = docs.sparkSession.sparkContext
    places = pa.array(head.keys(), pa.binary())
    # The last entry of each stands for words that are not sent along.
    logs = np.log10(np.array([*head.values(), 0], np.float64) + 1)
    numbers = np.array([*(ids.get(w, UNKNOWN) for w in head), UNKNOWN], np.int32)
    shared = context.broadcast((model, places, logs, numbers))

    def start():
        model, places, logs, numbers = shared.value

        def run(batch):
            found, tail, texts = [], [], []
            for at, ends, missing in number_words(batch.column("text"), places):
                own, base, starts = numbers[at], logs[at], np.append(0, ends[:-1])
                outside = own == UNKNOWN
                found.append([np.add.reduceat(x, starts) for x in (
                    np.ones_like(at), (at >= 0).astype(int), base, outside.astype(int), np.where(outside, base, 0.0))])
                left = np.append(0, np.cumsum(at < 0))[np.append(0, ends)]
                tail.append(pa.ListArray.from_arrays(pa.array(left, pa.int32()), missing))
                texts += np.split(own, ends[:-1])
            size, known, base, unknown, unknown_base = map(np.concatenate, zip(*found)) if found else [[]] * 5
            tail = pa.concat_arrays(tail) if tail else []
            return {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(size, pa.int64()),
                    "n_head": pa.array(known, pa.int64()), "base": pa.array(base, pa.float64()),
                    "n_unknown": pa.array(unknown, pa.int64()), "unknown_base": pa.array(unknown_base, pa.float64()),
                    "model": pa.array(model.score(texts) / np.log(10)), "tail": pa.array(tail, pa.list_(pa.binary()))}

        return run

    first = map_batches(docs.select("doc_id", "text"),
                        "doc_id long, n_tokens long, n_head long, base double, n_unknown long, unknown_base double, "
                        "model double, tail array<binary>", start)
    first = stored(first.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    count = F.coalesce("n", F.lit(0))
    tail = (first.select("row", F.explode("tail").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(count + 1)).alias("tail_base"), F.sum((count > 0).cast("long")).alias("n_tail")))
    base = F.coalesce("tail_base", F.lit(0.0))
    return first.drop("tail").join(tail, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + base - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        (F.col("model") + F.col("unknown_base") + base
         - F.col("n_unknown") * F.log10(F.lit(float(rest + unknown_kinds)))).alias("score"))
