"""Encoding text to subword pieces with seeded merge-dropout, and decoding it.

The vocabulary is that of a SentencePiece BPE model.  A unit of text (spaces and
the word after them) starts as single characters; an agenda holds the pairs that
can merge, best score first.  With dropout, each candidate taken from the agenda is
skipped by chance, drawn anew for every unit of every text from a hash of the seed,
the text's id and the unit's place.  So a word can be cut in many ways, even within
a text, the same way each time, and each decodes to it.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from .common import SLICE_ROWS, add_columns, utf8_values

SPACE = "▁"
UNIT = re.compile(r"\n| +[^ \n]*|[^ \n]+")
CACHED_CUTS = 300_000
SHORT_UNIT = 40
ROWS = 4096
UNITS_AT_ONCE = 200_000
ROWS_AT_ONCE = 1000
MOST_TAKEN = 2 ** 31    # more than any agenda has


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Each 64-bit key's hash."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(factor)
    return keys ^ keys >> np.uint64(31)


def unit_keys(text_keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key for each unit, from its text's key and its place there."""
    return _mixed(text_keys.astype(np.uint64) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _merges_before_skip(keys: np.ndarray, numbers: np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates merge between a unit's skips ``number - 1`` and ``number``:
    as many as if each were skipped with probability ``dropout``."""
    if dropout <= 0:
        return np.full(np.broadcast(keys, numbers).shape, MOST_TAKEN)
    drawn = _mixed(keys ^ (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    drawn = ((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53
    rate = math.log1p(-dropout) if dropout < 1 else -math.inf
    return np.minimum(np.log(drawn) / rate, MOST_TAKEN).astype(np.int64)


def _skips(key: int, dropout: float) -> Iterator[int]:
    """The numbers of the candidates that a unit skips, in order."""
    at, known = -1, 0
    while True:
        for merges in _merges_before_skip(np.array([key], np.uint64), np.arange(known, known + 64), dropout).tolist():
            at += merges + 1
            yield at
        known += 64


class PieceVocabulary:
    """Pieces with their ids and ranks, spaces written as such."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: dict[int, int]):
        """``pieces``: text and score by id; ``byte_ids``: the ids of single bytes."""
        self.byte_ids = byte_ids
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.bytes = [b""] * len(pieces)
        special = set(byte_ids.values())
        for i, (piece, score) in enumerate(pieces):
            if i in special or score is None:
                continue
            text = piece.replace(SPACE, " ")
            if len(UNIT.findall(text)) != 1:
                raise ValueError(f"piece {i} crosses a word boundary: {piece!r}")
            self.ids[text], self.ranks[text] = i, -score
            self.bytes[i] = text.encode()
        for byte, i in byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.texts = {i: text for text, i in self.ids.items()}
        self.pairs = self._pairs()

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls([(model.id_to_piece(i), None if i in special else model.get_score(i)) for i in size],
                   {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)})

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of pieces that can merge, as sorted numbers, with the merged
        piece's id and its rank among all pieces (the best is 0)."""
        order = {i: n for n, i in enumerate(sorted(self.ids.values(), key=lambda i: self.ranks[self.texts[i]]))}
        found = sorted((self.ids[text[:k]] * len(self.bytes) + self.ids[text[k:]], i, order[i])
                       for text, i in self.ids.items() for k in range(1, len(text))
                       if text[:k] in self.ids and text[k:] in self.ids)
        pairs, merged, ranks = zip(*[(-1, 0, 0), *found])
        return np.array(pairs, np.int64), np.array(merged, np.int32), np.array(ranks, np.int32)

    def encode_unit(self, unit: str, dropout: float = 0.0, key: int = 0) -> list[int]:
        """The ids of one unit of text."""
        ids, out = self.ids, []
        for part in self._merge(unit, _skips(key, dropout)):
            out += [ids[part]] if part in ids else [self.byte_ids[b] for b in part.encode()]
        return out

    def encode_units(self, units: list[str], dropout: float = 0.0, key: int = 0) -> list[bytes]:
        """:meth:`encode_unit` for many units; the ids of each come as 4-byte numbers,
        which take little room."""
        ids, sizes = KnownCuts(self, dropout).encode(units, np.full(len(units), key, np.uint64))
        return [own.tobytes() for own in np.split(ids, np.cumsum(sizes)[:-1])]

    def merge_short(self, units: list[str], skips: list[tuple[int, ...]]) -> tuple[list[bytes], np.ndarray]:
        """The ids of short units, worked on side by side, that skip the candidates
        with the given numbers, and how many candidates each takes."""
        out, taken = [b""] * len(units), np.zeros(len(units), np.int64)
        order = sorted(range(len(units)), key=lambda i: len(units[i]))
        for a in range(0, len(order), ROWS):
            part = order[a:a + ROWS]
            cuts, taken[part] = self._merge_rows([units[i] for i in part], [skips[i] for i in part])
            for i, ids in zip(part, cuts):
                out[i] = ids
        return out, taken

    def _merge_rows(self, units: list[str], skips: list[tuple[int, ...]]) -> tuple[list[bytes], np.ndarray]:
        """The agendas of many units, the longest last, as rows of a matrix: each round
        takes the best candidate of every row, and merges or skips it."""
        pairs, merged, ranks = self.pairs
        size = np.array([len(u) for u in units])
        chars, which = np.unique(np.frombuffer("".join(units).encode("utf-32-le"), np.uint32), return_inverse=True)
        known = [self.ids.get(chr(c), len(self.bytes) + n) for n, c in enumerate(chars.tolist())]
        parts = np.full((len(units), size[-1] + 1), -1, np.int32)
        parts[np.arange(parts.shape[1]) < size[:, None]] = np.array(known)[which]
        most = max(map(len, skips))
        skipped = np.array([(*x, *[-1] * (most - len(x))) for x in skips], np.int64).reshape(len(units), most)
        taken = np.zeros(len(units), np.int64)

        def candidates(left, right):
            """The rank and the id of what each pair merges to."""
            wanted = np.where((np.maximum(left, right) < len(self.bytes)) & (right >= 0),
                              left * np.int64(len(self.bytes)) + right, -2)
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            return np.where(pairs[at] == wanted, ranks[at], np.int32(len(self.bytes))), merged[at]

        agenda, ids = candidates(parts[:, :-1], parts[:, 1:])
        columns, left = np.arange(parts.shape[1]), np.arange(len(units))
        while len(left):
            best = agenda[left].argmin(axis=1)
            going = agenda[left, best] < len(self.bytes)
            left, best = left[going], best[going]
            piece = ids[left, best]
            rows = left
            if most:
                skip = (skipped[left] == taken[left, None]).any(axis=1)
                agenda[left[skip], best[skip]] = len(self.bytes)
                rows, best, piece = left[~skip], best[~skip], piece[~skip]
            taken[left] += 1
            # Close the gap after each merged pair.
            source = np.minimum(columns + (columns > best[:, None]), columns[-1])
            parts[rows] = parts[rows[:, None], source]
            parts[rows, best] = piece
            source = np.minimum(columns[:-1] + (columns[:-1] > best[:, None]), columns[-2])
            agenda[rows], ids[rows] = agenda[rows[:, None], source], ids[rows[:, None], source]
            agenda[rows, best], ids[rows, best] = candidates(piece, parts[rows, best + 1])
            inner = best > 0
            rows, best = rows[inner], best[inner]
            agenda[rows, best - 1], ids[rows, best - 1] = candidates(parts[rows, best - 1], parts[rows, best])
        spelled = [[self.byte_ids[b] for b in chr(c).encode()] for c in chars.tolist()]
        whole = parts >= 0
        flat, edges = parts[whole].tobytes(), np.append(0, 4 * np.cumsum(whole.sum(axis=1))).tolist()
        out = [flat[a:b] for a, b in zip(edges, edges[1:])]
        for i in np.flatnonzero((parts >= len(self.bytes)).any(axis=1)).tolist():
            row = [x for p in parts[i][whole[i]].tolist()
                   for x in (spelled[p - len(self.bytes)] if p >= len(self.bytes) else (p,))]
            out[i] = np.array(row, np.int32).tobytes()
        return out, taken

    def _merge(self, unit: str, skips: Iterator[int]) -> list[str]:
        """The parts of a unit of any length, with a heap as agenda."""
        ranks, last = self.ranks, len(unit)
        parts: list[str | None] = list(unit)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        agenda = [(ranks[p], i, p) for i, p in enumerate(map("".join, zip(unit, unit[1:]))) if p in ranks]
        heapify(agenda)
        number, skip = -1, next(skips)
        while agenda:
            _, i, piece = heappop(agenda)
            left, j = parts[i], after[i]
            if left is None or j >= last or len(left) + len(parts[j]) != len(piece) or left + parts[j] != piece:
                continue
            number += 1
            if number == skip:
                skip = next(skips)
                continue
            parts[i], parts[j] = piece, None
            j = after[i] = after[j]
            if j < last:
                before[j] = i
            for k, joined in ((i, piece + parts[j] if j < last else ""),
                              (before[i], parts[before[i]] + piece if before[i] >= 0 else "")):
                if joined in ranks:
                    heappush(agenda, (ranks[joined], k, joined))
        return [p for p in parts if p is not None]

    def encode(self, text: str, dropout: float = 0.0, key: int = 0) -> list[int]:
        """A text's ids; like the model, put a space before it first."""
        units = UNIT.findall(" " + text) if text else []
        keys = unit_keys(np.full(len(units), key, np.uint64), np.arange(len(units))).tolist()
        return [i for unit, own in zip(units, keys) for i in self.encode_unit(unit, dropout, own)]

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


class KnownCuts:
    """Cuts of short units, kept by the candidates that were skipped.

    What a unit's skips lead to is always the same, so it is worked out once; which
    candidates are skipped is drawn for each unit on its own.  Each cut takes about 80
    bytes, as a row of number arrays.
    """

    def __init__(self, vocabulary: PieceVocabulary, dropout: float):
        self.vocabulary, self.dropout = vocabulary, dropout
        self.clear()

    def clear(self) -> None:
        self.whole: dict[str, int] = {}         # unit -> its cut without skips
        self.units: dict[int, str] = {}         # and back
        self.before = np.zeros(0, np.int64)     # the cut with one skip less, and the number of the last skip
        self.skip = np.zeros(0, np.int64)
        self.taken = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)     # of each cut in ``ids``
        self.further = np.zeros(0, np.int64)    # sorted: a cut and the number of one more skip ...
        self.reached = np.zeros(0, np.int64)    # ... and the cut that they lead to

    def _add(self, units: list[str], before: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """New cuts of ``units``, each with one more skip than the cut before it."""
        ids, taken = self.vocabulary.merge_short(units, [(*self._skips(b), s) if b >= 0 else () for b, s in zip(before.tolist(), skip.tolist())])
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        self.before, self.skip, self.taken = np.append(self.before, before), np.append(self.skip, skip), np.append(self.taken, taken)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), np.int32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        return np.arange(len(self.taken) - len(ids), len(self.taken))

    def _skips(self, cut: int) -> tuple[int, ...]:
        before = self.before[cut]
        return (*self._skips(before), int(self.skip[cut])) if before >= 0 else ()

    def _unit(self, cut: int) -> str:
        while self.before[cut] >= 0:
            cut = self.before[cut]
        return self.units[int(cut)]

    def encode(self, units: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units, with skips drawn by their keys, and how many each has."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a in range(0, len(units), UNITS_AT_ONCE):
            if len(self.taken) > CACHED_CUTS:
                self.clear()
            for values, new in zip((ids, sizes), self._encode(units[a:a + UNITS_AT_ONCE], keys[a:a + UNITS_AT_ONCE])):
                values.append(new)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode(self, units: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = [u for u in set(units).difference(self.whole) if len(u) <= SHORT_UNIT]
        none = np.full(len(new), -1)
        added = self._add(new, none, none).tolist()
        self.whole.update(zip(new, added))
        self.units.update(zip(added, new))
        cuts = np.array([self.whole.get(u, -1) for u in units], np.int64)
        going = np.flatnonzero(cuts >= 0)
        last, number = np.full(len(going), -1), 0
        while len(going):
            last = last + 1 + _merges_before_skip(keys[going], np.array([number]), self.dropout)
            inside = last < self.taken[cuts[going]]
            going, last = going[inside], last[inside]
            wanted = cuts[going] * MOST_TAKEN + last
            places = np.searchsorted(self.further, wanted)
            new = np.sort(wanted[np.append(self.further, -1)[places] != wanted])
            if len(new):
                new = new[np.append(True, new[1:] != new[:-1])]
                before, skip = np.divmod(new, MOST_TAKEN)
                added = self._add([self._unit(b) for b in before], before, skip)
                places = np.searchsorted(self.further, new)
                self.further, self.reached = np.insert(self.further, places, new), np.insert(self.reached, places, added)
            cuts[going] = self.reached[np.searchsorted(self.further, wanted)]
            number += 1
        return self._joined(units, keys, cuts)

    def _joined(self, units: list[str], keys: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each unit's cut, one after another; long units, which have none, are cut here."""
        known = cuts >= 0
        alone = {i: self.vocabulary.encode_unit(units[i], self.dropout, int(keys[i])) for i in np.flatnonzero(~known).tolist()}
        sizes = np.where(known, self.starts[cuts + 1] - self.starts[cuts], 0)
        for i, ids in alone.items():
            sizes[i] = len(ids)
        ends = np.cumsum(sizes)
        # Where each unit's ids are kept, less where they go.
        offsets = np.where(known, self.starts[cuts], 0) - (ends - sizes)
        places = np.arange(sizes.sum()) + np.repeat(offsets, sizes)
        if not alone:
            return self.ids[places], sizes
        out = np.zeros(len(places), np.int32)
        from_known = np.repeat(known, sizes)
        out[from_known] = self.ids[places[from_known]]
        for i, ids in alone.items():
            out[ends[i] - sizes[i]:ends[i]] = ids
        return out, sizes


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoder(vocabulary: PieceVocabulary, dropout: float, seed: int):
    known = KnownCuts(vocabulary, dropout)

    def run(texts: pa.Array, ids: pa.Array) -> pa.ListArray:
        sizes, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for first in range(0, len(texts), SLICE_ROWS):
            slice_texts = texts.slice(first, SLICE_ROWS).to_pylist()
            units = [UNIT.findall(" " + t) if t else [] for t in slice_texts]
            own = np.array([xxhash.xxh64_intdigest(str(t if i is None else i), seed)
                            for i, t in zip(ids.slice(first, SLICE_ROWS).to_pylist(), slice_texts)], np.uint64)
            counts = np.array([len(u) for u in units])
            ends = np.cumsum(counts)
            keys = unit_keys(np.repeat(own, counts), np.arange(ends[-1]) - np.repeat(ends - counts, counts))
            cut, lengths = known.encode([u for text in units for u in text], keys)
            parts.append(cut)
            sizes.append(np.diff(np.append(0, np.cumsum(lengths))[np.append(0, ends)]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(parts)), mask=texts.is_null())

    return run


def _decoded(column: pa.ListArray, pieces: list[bytes]) -> list[bytes | None]:
    return [b"".join(map(pieces.__getitem__, x.values.to_numpy(zero_copy_only=False).tolist()))[1:]
            if x.is_valid else None for x in column]


PIECES = StructField("pieces", ArrayType(IntegerType()))


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole ``text``.

    Skips are drawn for each word of each document, by ``seed``, ``doc_id`` (without
    one, the text) and the word's place.  Null texts give null, empty ones no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encode = _encoder(shared.value, dropout, seed)
        return lambda batch: {"pieces": encode(batch.column("text"), batch.column("doc_id"))}

    return add_columns(docs, StructType([PIECES]), start, ROWS_AT_ONCE)


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``pieces`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes)

    def start():
        return lambda batch: {"decoded": pa.array(_decoded(batch.column("pieces"), shared.value), pa.binary()).cast(pa.string())}

    return add_columns(encoded, StructType([StructField("decoded", StringType())]), start, ROWS_AT_ONCE)


def round_trip(docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces`` as in :func:`encode_pieces`, their number ``n_pieces``, and
    ``lossless``, whether they decode to the text again (null for null texts)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encode = _encoder(shared.value, dropout, seed)

        def run(batch):
            texts = batch.column("text")
            pieces = encode(texts, batch.column("doc_id"))
            same = [a if a is None else a == b for a, b in zip(_decoded(pieces, shared.value.bytes), utf8_values(texts))]
            return {"pieces": pieces, "n_pieces": pieces.value_lengths(), "lossless": pa.array(same, pa.bool_())}

        return run

    added = StructType([PIECES, StructField("n_pieces", IntegerType()), StructField("lossless", BooleanType())])
    return add_columns(docs, added, start, ROWS_AT_ONCE)
