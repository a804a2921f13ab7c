"""Finding and removing benchmark passages with a generalised suffix automaton.

The automaton of all items' words accepts every run of words that occurs in
some item.  Streaming a document through it gives, at each word, the longest
run ending there that also occurs in an item; runs of ``window`` words, and
whole items that are shorter, mark their words as hit.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .common import add_columns, utf8_values

# Every byte that is no ASCII letter or digit and not part of a longer character
# becomes a space; A-Z become a-z.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
WORD = re.compile(rb"[^ ]+")
BLOCK_WORDS = 1_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PassageAutomaton:
    """The generalised suffix automaton of the items' words, with the items
    that each state's passages belong to."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: (length, item) of the passages that end there, longest first.
        self.passages: dict[int, list[tuple[int, object]]] = {}
        own: dict[int, set] = {}
        for item, words in items:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if size and i + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    own.setdefault(state, set()).add((size, item))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = own.get(state, set()) | set(self.passages.get(self.link[state], ()))
            if found:
                self.passages[state] = sorted(found, key=lambda x: -x[0])

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the state ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        state = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[state] = target if fits else self._split(last, target, word)
        return state

    def _state(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, target: int, word: bytes) -> int:
        """Part the shorter runs of ``target`` off into a state of their own."""
        state = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = state
        while last != -1 and self.next[last].get(word) == target:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The maximal hit spans (first word, word after the last) and the items hit."""
        after, link, length, passages = self.next, self.link, self.length, self.passages
        state = run = 0
        spans: list[list[int]] = []
        items = set()
        for i, word in enumerate(words):
            to = after[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = after[state].get(word)
            if to is None:
                continue
            state, run = to, run + 1
            if state in passages:
                found = [x for x in passages[state] if x[0] <= run]
                if found:
                    items.update(item for _, item in found)
                    first = i + 1 - found[0][0]
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, i + 1])
        return [(a, b) for a, b in spans], items


def item_blocks(items: DataFrame, block_words: int):
    """The items as lists of about ``block_words`` words, one list at a time."""
    rows, size = [], 0
    for row in items.toLocalIterator():
        words = words_of(row["text"].encode())
        if rows and size + len(words) > block_words:
            yield rows
            rows, size = [], 0
        rows.append((row["item_id"], words))
        size += len(words)
    yield rows


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, the hit ``spans`` (first word, word after the
    last; sorted and apart) and the ``items`` that hit it, as sorted strings.

    Items of fewer words than ``window`` count as a whole; null texts have no
    words.  Rows of ``items`` with the same id count as one item, and an item
    without an id marks words but is not listed.  The
    items go out in blocks of ``block_words`` words, and each document passes
    all of them, so the size of an automaton is bounded and no item is left out.
    """
    span = StructType([StructField("first", LongType()), StructField("end", LongType())])
    added = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(span)),
                        StructField("items", ArrayType(StringType()))])
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "spans", "items")])
    context = docs.sparkSession.sparkContext
    chosen = items.select(F.col("item_id").cast("string"), "text").dropna(subset=["text"])
    for number, rows in enumerate(item_blocks(chosen, block_words)):
        shared = context.broadcast(PassageAutomaton(rows, window))
        docs = add_columns(docs if not number else docs.withColumnsRenamed(
            {"spans": "_spans", "items": "_items"}), added, _matcher(shared, number > 0))
        docs = docs.drop("_spans", "_items")
    return docs


def _matcher(shared, again: bool):
    """Match a batch's texts; ``again`` adds to what earlier blocks have found."""

    def start():
        automaton = shared.value

        def run(batch):
            sizes, spans, items = [], [], []
            for i, text in enumerate(utf8_values(batch.column("text"))):
                words = words_of(text)
                found, hit = automaton.match(words)
                if again:
                    found = merged(found + [(s["first"], s["end"]) for s in batch.column("_spans")[i].as_py()])
                    hit |= set(batch.column("_items")[i].as_py())
                sizes.append(len(words))
                spans.append([{"first": a, "end": b} for a, b in found])
                items.append(sorted(hit - {None}))
            kind = pa.struct([("first", pa.int64()), ("end", pa.int64())])
            return {"n_words": pa.array(sizes, pa.int64()), "spans": pa.array(spans, pa.list_(kind)),
                    "items": pa.array(items, pa.list_(pa.string()))}

        return run

    return start


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            first, end = out[-1][0], max(end, out.pop()[1])
        out.append((first, end))
    return out


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                    max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of :func:`find_passages`, and without the
    documents of which over ``max_coverage`` of the words are hit.

    A passage goes from its first to its last word; what stood around it stays,
    joined by a space.  Untouched texts stay as they are, null included.
    """
    columns = docs.columns
    renamed = docs.select(F.struct(*[c for c in columns if c != "text"]).alias("row"), F.col("text"))
    found = find_passages(renamed, items, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    found = found.filter(hit <= max_coverage * F.col("n_words"))

    def start():
        def run(batch):
            texts = []
            for text, spans in zip(utf8_values(batch.column("text")), batch.column("spans").to_pylist()):
                if spans:
                    at = [m.span() for m in WORD.finditer(text.translate(WORD_BYTES))]
                    edges = [0, *(x for s in spans for x in (at[s["first"]][0], at[s["end"] - 1][1])), len(text)]
                    text = b" ".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(text)
            return {"text": pa.array(texts, pa.binary()).cast(pa.string())}
        return run

    cut = add_columns(found, StructType([]), start)
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])
