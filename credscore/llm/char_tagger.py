"""A character-level tagger: an LSTM in both directions under a conditional random field, in numpy.

Windows of text are rows of character classes (``classes_of``); tags are 0 for outside and, for each
type of span, one for its first character and one for the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: ASCII characters have classes of their own; all others share the last.
CLASSES = 129
HIDDEN = 16


class Tagger(NamedTuple):
    """Both directions stand side by side in the first axis of ``inputs``, ``recurrent`` and ``bias``."""

    inputs: np.ndarray  # (2, CLASSES, 4 * HIDDEN)
    recurrent: np.ndarray  # (2, HIDDEN, 4 * HIDDEN)
    bias: np.ndarray  # (2, 1, 4 * HIDDEN)
    output: np.ndarray  # (2 * HIDDEN, tags)
    output_bias: np.ndarray  # (tags,)
    transitions: np.ndarray  # (tags, tags)


def classes_of(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), CLASSES - 1).astype(np.uint8)


def _new(tags: int, random: np.random.Generator) -> Tagger:
    made = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
    bias = np.zeros((2, 1, 4 * HIDDEN), dtype=np.float32)
    bias[..., HIDDEN : 2 * HIDDEN] = 1  # remember by default
    return Tagger(made(2, CLASSES, 4 * HIDDEN), made(2, HIDDEN, 4 * HIDDEN), bias, made(2 * HIDDEN, tags),
                  np.zeros(tags, dtype=np.float32), np.zeros((tags, tags), dtype=np.float32))


def _states(model: Tagger, chars: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (step, direction, window, HIDDEN) of windows ``chars`` (window, step), and what learning needs.

    The second direction's steps run backwards."""
    steps = chars.shape[1]
    both = np.stack([chars.T, chars.T[::-1]], axis=1)  # (step, direction, window)
    hidden = np.zeros((steps, 2, len(chars), HIDDEN), dtype=np.float32)
    h = np.zeros((2, len(chars), HIDDEN), dtype=np.float32)
    c, kept = h, []
    for t in range(steps):
        gates = h @ model.recurrent + model.bias
        gates[0] += model.inputs[0][both[t, 0]]
        gates[1] += model.inputs[1][both[t, 1]]
        gates[..., : 3 * HIDDEN] *= 0.5
        np.tanh(gates, out=gates)
        gates[..., : 3 * HIDDEN] = gates[..., : 3 * HIDDEN] * 0.5 + 0.5  # the logistic function
        i, f, o, g = np.split(gates, 4, axis=-1)
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((i, f, o, g, before, squashed, h))
        h = o * squashed
        hidden[t] = h
    return hidden, kept


def _emissions(model: Tagger, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag scores (step, window, tag), and the states of both directions side by side."""
    joined = np.concatenate([hidden[:, 0], hidden[::-1, 1]], axis=-1)
    return joined @ model.output + model.output_bias, joined


def _field_gradient(emissions: np.ndarray, tags: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log likelihood of ``tags`` (step, window), by forward and backward sums."""
    steps, windows, kinds = emissions.shape
    follow, e = np.exp(transitions), np.exp(emissions - emissions.max(axis=-1, keepdims=True))
    ahead, back = np.empty_like(e), np.empty_like(e)
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
    ahead[0], back[-1] = scaled(e[0]), 1
    for t in range(1, steps):
        ahead[t] = scaled(ahead[t - 1] @ follow * e[t])
        back[-t - 1] = scaled((e[-t] * back[-t]) @ follow.T)
    by_tag = scaled(ahead * back)
    after = e[1:] * back[1:]
    total = ((ahead[:-1] @ follow) * after).sum(axis=-1, keepdims=True)
    by_pair = follow * ((ahead[:-1] / total).reshape(-1, kinds).T @ after.reshape(-1, kinds))
    np.subtract.at(by_pair, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    by_tag[np.arange(steps)[:, None], np.arange(windows), tags] -= 1
    return by_tag, by_pair


def _gradient(model: Tagger, chars: np.ndarray, tags: np.ndarray) -> Tagger:
    hidden, kept = _states(model, chars)
    emissions, joined = _emissions(model, hidden)
    by_emission, by_transition = _field_gradient(emissions, tags.T, model.transitions)
    flat = by_emission.reshape(-1, by_emission.shape[-1])
    by_joined = by_emission @ model.output.T
    by_hidden = np.stack([by_joined[..., :HIDDEN], by_joined[::-1, :, HIDDEN:]], axis=1)
    by_gates = np.empty((*by_hidden.shape[:-1], 4 * HIDDEN), dtype=np.float32)
    by_recurrent = np.zeros_like(model.recurrent)
    h_next = c_next = 0
    for t in range(len(kept) - 1, -1, -1):
        i, f, o, g, before, squashed, h = kept[t]
        by_h = by_hidden[t] + h_next
        by_c = by_h * o * (1 - squashed**2) + c_next
        gates = [by_c * g * i * (1 - i), by_c * before * f * (1 - f), by_h * squashed * o * (1 - o), by_c * i * (1 - g**2)]
        by_gates[t] = np.concatenate(gates, axis=-1)
        by_recurrent += h.transpose(0, 2, 1) @ by_gates[t]
        h_next, c_next = by_gates[t] @ model.recurrent.transpose(0, 2, 1), by_c * f
    one_hot = np.eye(CLASSES, dtype=np.float32)[chars.T]
    by_input = [
        (own.reshape(-1, CLASSES).T @ by_gates[:, d].reshape(-1, 4 * HIDDEN)) for d, own in enumerate((one_hot, one_hot[::-1]))
    ]
    return Tagger(np.stack(by_input), by_recurrent, by_gates.sum(axis=(0, 2))[:, None], joined.reshape(len(flat), -1).T @ flat,
                  flat.sum(axis=0), by_transition)


def train(chars: np.ndarray, tags: np.ndarray, kinds: int, updates: int = 200, batch: int = 96, rate: float = 0.03, seed: int = 0) -> Tagger:
    """A tagger for windows (window, step) and their tags, learned with Adam over random batches."""
    random = np.random.default_rng(seed)
    model = _new(kinds, random)
    mean, square = (Tagger(*(np.zeros_like(p) for p in model)) for _ in range(2))
    for step in range(1, updates + 1):
        rows = random.integers(0, len(chars), batch)
        now = rate * min(1, 2 * (1 - (step - 1) / updates))
        for p, m, s, g in zip(model, mean, square, _gradient(model, chars[rows], tags[rows])):
            g = g / batch
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            p -= (now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def emissions(model: Tagger, chars: np.ndarray) -> np.ndarray:
    """Tag scores (step, tag, window) of windows (window, step) of any length, without what learning needs."""
    windows, steps = chars.shape
    scale = np.repeat(np.float32([0.5, 1]), [3 * HIDDEN, HIDDEN])  # tanh then gives the logistic function too
    inputs, recurrent = (model.inputs + model.bias) * scale, model.recurrent * scale
    columns = np.ascontiguousarray(chars.T)
    found = np.empty((steps, len(model.output_bias), windows), dtype=np.float32)
    gates, looked_up = (np.empty((windows, 4 * HIDDEN), dtype=np.float32) for _ in range(2))
    for direction, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        output = model.output[direction * HIDDEN : (direction + 1) * HIDDEN].T.copy()
        h, c, new = (np.zeros((windows, HIDDEN), dtype=np.float32) for _ in range(3))
        for t in order:
            np.matmul(h, recurrent[direction], out=gates)
            np.take(inputs[direction], columns[t], axis=0, out=looked_up, mode="clip")
            np.tanh(np.add(gates, looked_up, out=gates), out=gates)
            opened = gates[:, : 3 * HIDDEN]
            opened *= 0.5
            opened += 0.5
            c *= gates[:, HIDDEN : 2 * HIDDEN]
            c += np.multiply(gates[:, :HIDDEN], gates[:, 3 * HIDDEN :], out=new)
            np.multiply(np.tanh(c, out=new), gates[:, 2 * HIDDEN : 3 * HIDDEN], out=h)
            if direction:
                found[t] += output @ h.T
            else:
                np.matmul(output, h.T, out=found[t])
    found += model.output_bias[:, None]
    return found


def decode(model: Tagger, chars: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window (window, step).

    A path only leaves "outside" for a run of steps whose scores, with the most that transitions can add, beat
    staying. Windows without such a run are outside throughout.
    """
    scores = emissions(model, chars)
    follow = model.transitions - model.transitions[0, 0]
    enter, stay, leave = follow[0, 1:].max(), follow[1:, 1:].max(), follow[1:, 0].max()
    ahead = np.cumsum(scores[:, 1:].max(axis=1) - scores[:, 0] + stay, axis=0)
    before = np.minimum.accumulate(np.concatenate([np.zeros_like(ahead[:1]), ahead[:-1]]), axis=0)
    run = ahead - before
    # runs within a window pay for a step in and out; one at an edge may save either
    paid = enter + leave - stay
    open_to_doubt = run.max(axis=0) + paid >= 0
    open_to_doubt |= (np.maximum(ahead, 0).max(axis=0) + leave - stay >= 0) | (run[-1] + enter - stay >= 0) | (ahead[-1] - stay >= 0)
    tags = np.zeros(chars.shape, dtype=np.int8)
    scores = np.ascontiguousarray(scores[:, :, open_to_doubt])
    steps, kinds, windows = scores.shape
    came = np.zeros((steps, kinds, windows), dtype=np.int8)
    score = scores[0]
    for t in range(1, steps):
        best = score[0] + follow[0][:, None]
        for k in range(1, kinds):
            way = score[k] + follow[k][:, None]
            np.copyto(came[t], k, where=way > best)
            np.maximum(best, way, out=best)
        score = best + scores[t]
    found = np.empty((windows, steps), dtype=np.int8)
    found[:, -1] = score.argmax(axis=0)
    for t in range(steps - 1, 0, -1):
        found[:, t - 1] = came[t, found[:, t], np.arange(windows)]
    tags[open_to_doubt] = found
    return tags
