"""The recurrent model's arithmetic against plain formulas, and how texts are cut into words."""

import numpy as np
import pyarrow as pa
import pytest

from firesight.llm.recurrent_lm import END, RecurrentModel
from firesight.llm.text_scoring import END_WORD, number_words


def _trained() -> tuple[RecurrentModel, list[np.ndarray]]:
    rng = np.random.default_rng(3)
    texts = [np.append(rng.zipf(1.5, n) % 60 + 1, END).astype(np.int32) for n in rng.integers(0, 90, 80)]
    model = RecurrentModel(np.bincount(np.concatenate(texts), minlength=62).astype(float), hidden=8)
    model.fit(texts, streams=16)
    return model, texts


def _plain_score(model: RecurrentModel, text: np.ndarray) -> float:
    """One word after the other, in double precision."""
    w = {k: v.astype(np.float64) for k, v in model.tables(model.values).items()}
    n, h, total, before = model.hidden, np.zeros(model.hidden), 0.0, model.place[END]
    for word in model.place[text]:
        x, u = w["input"][before] + w["bias"], [h @ s for s in w["state"]]
        keep, reset = (1 / (1 + np.exp(-(x[k * n:k * n + n] + u[k]))) for k in (0, 1))
        new = np.tanh(x[2 * n:] + reset * u[2])
        h = keep * h + (1 - keep) * new
        own = model.classes[word]
        members = np.flatnonzero(model.classes == own)
        for table, at in ((w["class"], own), (w["word"][members], word - members[0])):
            logits = table @ np.append(h, 1)
            total += logits[at] - np.log(np.exp(logits).sum())
        before = word
    return total


def test_scores_equal_plain_steps():
    model, texts = _trained()
    assert model.score(texts[:20], entries=50) == pytest.approx([_plain_score(model, t) for t in texts[:20]], rel=1e-4)


def test_gradient_is_the_slope_of_the_score():
    model, _ = _trained()
    rng = np.random.default_rng(4)
    words = model.place[rng.integers(0, 62, (7, 5))]
    words[3, 2] = model.place[END]      # a text that starts within the window
    before, targets = words[:-1], words[1:]

    def loss(values, gradient):
        w, h = model.tables(values), np.zeros((5, model.hidden), np.float32)
        model._learn(w, before, targets, h, model.tables(gradient))
        total, h = 0.0, np.zeros((5, model.hidden), np.float32)
        for row, wanted in zip(before, targets):
            h = h * (row != model.place[END])[:, None]
            x = np.stack([model._inputs(w)[3 * row + k] for k in range(3)])
            h, _ = model._step(w["state"], x, h)
            total -= model.output(w, np.c_[h, np.ones(5, np.float32)], wanted).sum()
        return total

    gradient = np.zeros_like(model.values)
    loss(model.values, gradient)
    for part in model.tables(np.arange(len(gradient))).values():
        step = np.zeros_like(gradient)
        step[part.ravel()] = rng.choice([-0.003, 0.003], part.size)
        up, down = (loss(model.values + s, np.zeros_like(gradient)) for s in (step, -step))
        assert (up - down) / 2 == pytest.approx(float(gradient @ step), rel=0.03, abs=2e-3)


@pytest.mark.parametrize("known", [[b"a", END_WORD, "é".encode()], [b"a"]])
def test_words_are_cut_at_ascii_white_space(known):
    texts = [" A\tb\r\n", None, "", "É é a\x1ca", "\x0b\x0c", "a" * 9 + " a", "x a a\x00"]
    found = []
    for at, ends, missing in number_words(pa.array(texts), pa.array(known, pa.binary())):
        left = iter(missing.to_pylist())
        found += [[known[i] if i >= 0 else next(left) for i in part] for part in np.split(at, ends[:-1])]
    assert found == [[*(t or "").encode().lower().split(), END_WORD] for t in texts]
