"""Suffix arrays by induced sorting, one array operation per bucket, in numpy."""

from __future__ import annotations

import numpy as np

DIGITS = 2048    # names are written in two digits from here on, so that buckets stay few


def _smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes] < text[changes + 1], True)
    return np.repeat(rises, np.diff(np.concatenate([[-1], changes, [len(text) - 1]])))


def _with_runs(found: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``found`` and then the suffixes reached from it through equal characters, those
    one place before first; ``before`` counts the equal characters before each."""
    size = before[found]
    if not size.any():
        return found
    step = np.arange(1, size.sum() + 1) - np.repeat(np.cumsum(size) - size, size)
    order = np.argsort(step, kind="stable")
    return np.append(found, (np.repeat(found, size) - step)[order].astype(found.dtype))


def _induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of the ``leftmost`` smaller ones."""
    size = np.bincount(text)
    end = np.cumsum(size)
    start = end - size
    place = np.arange(len(text), dtype=np.int32 if len(text) < 2 ** 31 else np.int64)
    run_start = np.where(np.append(True, text[1:] != text[:-1]), place, 0)
    before = place - np.maximum.accumulate(run_start)
    array = np.zeros(len(text), place.dtype)
    leftmost = leftmost.astype(place.dtype)
    by_char = leftmost[np.argsort(text[leftmost], kind="stable")]
    edges = np.searchsorted(text[by_char], np.arange(len(size) + 1))

    def dealt(places):
        """``places`` by first character, in their present order, and what it takes to
        find each one's place in its bucket."""
        chars = text[places]
        order = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=len(size))
        return places[order], chars[order], counts, np.cumsum(counts) - counts

    head = start.copy()
    for c in np.flatnonzero(size):
        larger = _with_runs(array[start[c]:head[c]], before)
        array[start[c]:start[c] + len(larger)] = larger
        head[c] = start[c] + len(larger)
        found = np.append(larger, by_char[edges[c]:edges[c + 1]])
        found = found[found > 0] - 1
        found, chars, counts, first = dealt(found[text[found] > c])
        array[(head - first)[chars] + place[:len(found)]] = found
        head += counts
    tail = end.copy()
    for c in np.flatnonzero(size)[:0:-1]:
        smaller = _with_runs(array[tail[c]:end[c]][::-1], before)
        array[end[c] - len(smaller):end[c]] = smaller[::-1]
        found = np.append(smaller, array[start[c]:head[c]][::-1])
        found = found[found > 0] - 1
        found, chars, counts, first = dealt(found[text[found] < c])
        array[(tail - 1 + first)[chars] - place[:len(found)]] = found
        tail -= counts
    array[0] = len(text) - 1
    return array


def _group_places(sorted_keys: np.ndarray) -> np.ndarray:
    """The place of the first equal key, for each of the ``sorted_keys``."""
    place = np.arange(len(sorted_keys))
    return np.maximum.accumulate(np.where(np.append(True, sorted_keys[1:] != sorted_keys[:-1]), place, 0))


def _name_substrings(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The rank of each substring from one leftmost smaller suffix to the next; equal ones
    share it.  Of equal characters, that of a larger suffix comes first.

    As many characters as fit in a number are compared at once, then the next ones of
    those still equal.  None is the beginning of another, as types show where one ends.
    """
    typed = text.astype(np.uint32) * 2 + smaller
    bits = int(typed.max()).bit_length()
    width = 64 // bits
    size = np.diff(leftmost, append=len(text) - 1) + 1
    names = np.zeros(len(leftmost), np.int64)
    left, offset = np.arange(len(leftmost)), 0
    while len(left):
        keys = np.zeros(len(left), np.uint64)
        at, more = leftmost[left] + offset, size[left] - offset
        for n in range(width):
            keys <<= np.uint64(bits)
            keys |= np.where(more > n, typed[np.minimum(at + n, len(text) - 1)], 0).astype(np.uint64)
        order = np.lexsort((keys, names[left])) if offset else np.argsort(keys)
        left, keys, known = left[order], keys[order], names[left[order]]
        group = np.maximum(_group_places(keys), _group_places(known))
        names[left] = known + group - _group_places(known)
        offset += width
        left = left[(np.bincount(group)[group] > 1) & (size[left] > offset)]
    return names


def _rank_names(names: np.ndarray) -> np.ndarray:
    """The rank of each suffix of ``names``, whose last one stands nowhere else.

    A name that stands once ranks its suffix by itself, and ends every comparison that
    reaches it.  So only the others are sorted, each stretch with the name after it."""
    counts = np.bincount(names)
    repeated = counts[names] > 1
    ranks = (np.cumsum(counts) - counts)[names]
    if not repeated.any():
        return ranks
    kept = np.flatnonzero(repeated | np.append(False, repeated[:-1]))
    present = np.zeros(len(counts), np.int64)
    present[names[kept]] = 1
    number = (np.cumsum(present) - 1)[names[kept]]
    width = 1 if number.max() < DIGITS else 2
    base = int(np.sqrt(number.max())) + 1
    text = np.zeros(width * len(kept) + 1, np.uint16 if base < 2 ** 16 - 1 else np.uint32)
    if width == 1:
        text[:-1] = number + 1
    else:
        text[:-1:2], text[1::2] = number // base + 1, number % base + 1
    array = suffix_array(text)[1:]
    order = kept[array[array % width == 0] // width]
    ranks[order[repeated[order]]] = np.flatnonzero(np.repeat(counts > 1, counts))
    return ranks


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of ``text``'s suffixes in sorted order.

    ``text`` holds small numbers and ends in a 0 that stands nowhere else.  Suffixes
    are classified, and the leftmost smaller substrings sorted and named.  The string
    of their names is sorted in the same way, and all other suffixes are induced from
    its order.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    smaller = _smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ranks = _rank_names(_name_substrings(text, smaller, leftmost))
    order = np.empty_like(leftmost)
    order[ranks] = leftmost
    return _induce(text, order)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """By place in the text: the length of the common prefix with the suffix sorted just
    before; 0 for the first.

    Where the characters before two neighbours are equal, the places before them are
    neighbours too, with a prefix longer by one.  So only the other places are compared.
    """
    previous = np.full(len(text), len(text) - 1, array.dtype)
    previous[array[1:]] = array[:-1]
    place = np.arange(len(text))
    compared = (previous == 0) | (text[place - 1] != text[previous - 1])
    compared[[0, -1]] = True
    at = np.flatnonzero(compared[:-1])
    chars = 8 // text.itemsize
    padded = np.append(text, np.zeros(chars, text.dtype))
    # Whole words of several characters, one starting at each place.
    words = np.ndarray(len(text), np.uint64, padded, strides=padded.strides)
    length = np.zeros(len(text), np.int64)
    offset = 0
    while len(at):
        differs = words[at + offset] ^ words[previous[at] + offset]
        ends = differs != 0
        equal = sum((differs[ends] << np.uint64(64 - 8 * text.itemsize * n) == 0).astype(np.int64) for n in range(1, chars))
        length[at[ends]] = offset + equal
        offset += chars
        at = at[~ends]
    source = np.maximum.accumulate(np.where(compared, place, 0))
    return length[source] + source - place
