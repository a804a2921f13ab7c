"""A gated recurrent language model in numpy, trained by parameter averaging.

The output is factored: a word's probability is that of its class times that of
the word in its class, so a step costs about two square roots of the vocabulary.
Words outside the vocabulary share one token; what each of them gets of its
probability follows from its count in the corpus (:mod:`text_scoring`).
"""

from __future__ import annotations

import math

import numpy as np

END, UNKNOWN = 0, 1
BLOCK = 2048    # outputs computed at once, few enough to stay in a core's cache


def word_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """A class for each word; words of like frequency share one, and each class
    has about the same sum of the frequencies' square roots."""
    order = np.argsort(-counts, kind="stable")
    mass = np.cumsum(np.sqrt(counts[order] + 1.0))
    found = np.empty(len(counts), np.int64)
    found[order] = np.minimum((mass - mass[0]) * classes // mass[-1], classes - 1).astype(np.int64)
    return np.unique(found, return_inverse=True)[1]


def _small(table: np.ndarray) -> bool:
    """Whether the exponentials of all its outputs are in range: no state is beyond 1."""
    return bool(np.abs(table).sum(axis=1).max() < 80)


class RecurrentModel:
    """A gated recurrent unit over word ids with a class-factored softmax.

    ``values`` holds all weights in a row, and :meth:`tables` names its parts.  In
    them the words of a class stand side by side; a last column holds the bias of
    the outputs, whose states end in a one.
    """

    def __init__(self, counts: np.ndarray, hidden: int = 24, seed: int = 0):
        classes = word_classes(counts, max(1, round(len(counts) ** 0.5)))
        by_class = np.argsort(classes, kind="stable")
        self.place = np.empty(len(counts), np.int64)
        self.place[by_class] = np.arange(len(counts))
        self.classes = classes[by_class].astype(np.uint16)
        self.edges = np.searchsorted(self.classes, np.arange(classes.max() + 2)).tolist()
        rng = np.random.default_rng(seed)

        def normal(*shape):
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        h, v, c = hidden, len(counts), len(self.edges) - 1
        self.hidden = hidden
        self.shapes = {"input": (v, 3 * h), "state": (3, h, h), "bias": (3 * h,), "class": (c, h + 1), "word": (v, h + 1)}
        self.values = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        w = self.tables(self.values)
        share = np.bincount(classes, counts + 1.0)
        w["input"][:] = normal(v, 3 * h)[by_class]
        w["state"][:] = normal(h, 3, h).transpose(1, 0, 2)
        w["class"][:, :h] = normal(h, c).T
        w["class"][:, h] = np.log(share / share.sum())
        w["word"][:, :h] = normal(v, h)[by_class]
        w["word"][:, h] = np.log((counts + 1.0) / share[classes])[by_class]

    def tables(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of ``values``, weights or their gradient, by name."""
        found, at = {}, 0
        for name, shape in self.shapes.items():
            found[name] = values[at:at + math.prod(shape)].reshape(shape)
            at += math.prod(shape)
        return found

    def _by_class(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, int]]]:
        """The order of words by class; where each stands in a table of its class's
        words by those found, read as one row; and for each class found the ends of
        its words and of its part of the order."""
        classes = self.classes[places]
        order = np.argsort(classes, kind="stable")
        found = np.bincount(classes, minlength=len(self.edges) - 1)
        ends = np.cumsum(found)
        at = (places[order] - np.repeat(self.edges[:-1], found)) * np.repeat(found, found)
        at += np.arange(len(order)) - np.repeat(ends - found, found)
        groups = zip(self.edges, self.edges[1:], (ends - found).tolist(), ends.tolist())
        return order, at, [g for g in groups if g[2] < g[3]]

    def _class_blocks(self, places: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Blocks of rows, and where their classes stand in a table of all classes by a block."""
        classes, size = self.classes[places].astype(np.int64), len(places)
        blocks = [(a, min(a + BLOCK, size)) for a in range(0, size, BLOCK)]
        return [(a, b, classes[a:b] * (b - a) + np.arange(b - a)) for a, b in blocks]

    def _inputs(self, w: dict) -> np.ndarray:
        """What each word adds to both gates and to the new state, a row for each."""
        return (w["input"] + w["bias"]).reshape(-1, self.hidden)

    @staticmethod
    def _step(state: np.ndarray, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after ``h``, and the old states' part in the new ones; ``x``,
        the inputs, becomes both gates and the new states."""
        u = np.matmul(h, state)
        gates, new = x[:2], x[2]
        gates += u[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new += gates[1] * u[2]
        np.tanh(new, out=new)
        h = h - new
        h *= gates[0]
        h += new
        return h, u[2]

    def output(self, w: dict, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The log probability of each row's target, a place in the tables."""

        def logs(table, small, h, at):
            x = table @ h.T
            if not small:
                x -= x.max(axis=0)
            right = x.reshape(-1)[at]
            return right - np.log(np.exp(x, out=x).sum(axis=0))

        order, at, groups = self._by_class(targets)
        h, total, small = np.take(h, order, axis=0), np.empty(len(h)), _small(w["class"])
        for a, b, own in self._class_blocks(targets[order]):
            total[a:b] = logs(w["class"], small, h[a:b], own)
        small = _small(w["word"])
        for first, last, a, b in groups:
            if last - first > 1:
                total[a:b] += logs(w["word"][first:last], small, h[a:b], at[a:b])
        found = np.empty_like(total)
        found[order] = total
        return found

    def _output_gradient(self, w: dict, h: np.ndarray, targets: np.ndarray, gradient: dict) -> np.ndarray:
        """Add to the gradient of the output tables; return that of ``h``."""

        def add(table, small, h, at, gradient, dh):
            x = table @ h.T
            if not small:
                x -= x.max(axis=0)
            np.exp(x, out=x)
            x *= 1 / x.sum(axis=0)
            x.reshape(-1)[at] -= 1
            gradient += x @ h
            dh += x.T @ table

        order, at, groups = self._by_class(targets)
        h, small = np.take(h, order, axis=0), _small(w["class"])
        dh = np.zeros_like(h)
        for a, b, own in self._class_blocks(targets[order]):
            add(w["class"], small, h[a:b], own, gradient["class"], dh[a:b])
        small = _small(w["word"])
        for first, last, a, b in groups:
            add(w["word"][first:last], small, h[a:b], at[a:b], gradient["word"][first:last], dh[a:b])
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return np.take(dh, back, axis=0)[:, :-1]

    def fit(self, texts: list[np.ndarray], streams: int = 512, window: int = 16, rate: float = 0.04) -> None:
        """One pass over texts, or parts of long ones, by truncated backpropagation.

        The tokens are cut into ``streams`` rows read side by side, ``window``
        steps at a time; the state goes on from window to window, the gradient
        does not.  A state starts at zero with each text.  To fill the last row,
        a few of the first tokens are read again.
        """
        tokens = np.concatenate(texts)
        previous = np.append(END, tokens[:-1])
        previous[np.cumsum([len(t) for t in texts[:-1]], dtype=np.int64)] = END
        streams = max(1, min(streams, len(tokens) // (2 * window)))
        length = -(-len(tokens) // streams)
        grid, previous = (np.ascontiguousarray(np.resize(self.place[x], streams * length).reshape(streams, length).T)
                          for x in (tokens, previous))
        h = np.zeros((streams, self.hidden), np.float32)
        flat, first, second = (np.zeros_like(self.values) for _ in range(3))
        weights, gradient = self.tables(self.values), self.tables(flat)
        blocks = [[x[a:a + 8 * BLOCK] for x in (self.values, flat, first, second)] for a in range(0, len(flat), 8 * BLOCK)]
        for number, start in enumerate(range(0, length, window), 1):
            targets = grid[start:start + window]
            h = self._learn(weights, previous[start:start + window], targets, h, gradient)
            scale = rate * (1 - 0.99 ** number) ** 0.5 / (1 - 0.9 ** number)
            for values, change, mean, square in blocks:
                change /= targets.size
                mean += 0.1 * (change - mean)
                change *= change
                change -= square
                change *= 0.01
                square += change
                values -= scale * mean / (np.sqrt(square) + 1e-7)
                change[:] = 0

    def _learn(self, w: dict, before: np.ndarray, targets: np.ndarray, h: np.ndarray, gradient: dict) -> np.ndarray:
        """Read a window, a row a step, from the states ``h`` on; add to the
        gradient and return the last states."""
        n, (steps, streams) = self.hidden, before.shape
        parts = np.arange(3)
        x = np.take(self._inputs(w), 3 * before[:, None] + parts[:, None], axis=0)
        states = np.ones((steps, streams, n + 1), np.float32)
        saved = []
        for t in range(steps):
            starts = np.flatnonzero(before[t] == self.place[END])
            h[starts] = 0
            old = h
            h, inner = self._step(w["state"], x[t], old)
            states[t, :, :n] = h
            saved.append((starts, old, inner))
        outer = self._output_gradient(w, states.reshape(-1, n + 1), targets.reshape(-1), gradient)
        outer = outer.reshape(steps, streams, n)

        back = np.ascontiguousarray(w["state"].transpose(0, 2, 1))
        dh, du = np.zeros_like(h), np.empty_like(x[0])
        for t in range(steps - 1, -1, -1):
            (starts, old, inner), (keep, reset, new) = saved[t], x[t]
            dh += outer[t]
            left = 1 - keep
            dnew = dh * left
            dkeep, dreset = du[0], du[1]
            np.subtract(old, new, out=dkeep)
            dkeep *= dh
            dkeep *= keep
            dkeep *= left
            new *= new
            np.subtract(1, new, out=new)
            dnew *= new
            np.multiply(dnew, reset, out=du[2])
            np.multiply(du[2], inner, out=dreset)
            np.subtract(1, reset, out=reset)
            dreset *= reset
            dh *= keep
            x[t, :2], x[t, 2] = du[:2], dnew      # from here on, the inputs' gradient
            gradient["state"] += np.matmul(old.T, du)
            for part in np.matmul(du, back):
                dh += part
            dh[starts] = 0

        order, at, groups = self._by_class(before.reshape(-1))
        rows = order + order // streams * (2 * streams)
        changes = np.take(x.reshape(-1, n), rows[:, None] + parts * streams, axis=0).reshape(-1, 3 * n)
        for first, last, a, b in groups:
            is_word = np.zeros((last - first, b - a), np.float32)
            is_word.reshape(-1)[at[a:b]] = 1
            np.matmul(is_word, changes[a:b], out=gradient["input"][first:last])
        np.sum(gradient["input"], axis=0, out=gradient["bias"])
        return h

    def score(self, texts: list[np.ndarray], entries: int = 65536) -> np.ndarray:
        """The natural log probability of each text, END included in it.

        Texts go side by side, the longest first, and drop out as they end; the
        state is carried from window to window through the whole text.
        """
        totals = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        if not len(lengths):
            return totals
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        tokens = self.place[np.concatenate([texts[i] for i in order])]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        w = self.tables(self.values)
        inputs, parts = self._inputs(w), np.arange(3)[:, None]
        h = np.zeros((len(texts), self.hidden), np.float32)
        before = np.full(len(texts), self.place[END])
        t = 0
        while t < lengths[0]:
            states, rows, size = [], [], 0
            while t < lengths[0] and size < entries:
                n = active[t]
                h, _ = self._step(w["state"], np.take(inputs, 3 * before[:n] + parts, axis=0), h[:n])
                before = tokens[starts[:n] + t]
                states.append(h)
                rows.append(before)
                size += n
                t += 1
            wide = np.ones((size, self.hidden + 1), np.float32)
            np.concatenate(states, out=wide[:, :-1])
            logs = self.output(w, wide, np.concatenate(rows))
            owners = np.concatenate([np.arange(len(r)) for r in rows])
            totals[order] += np.bincount(owners, logs, len(texts))
        return totals
