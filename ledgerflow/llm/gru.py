"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as the sum of a word vector (for words common in the training
windows) and the mean vector of its character 4-grams, so unseen inflections
and compounds still carry signal. Two gated layers read a window of words in
both directions, attention weighs their joint states, and a logistic unit
scores the pooled state.

``Network`` holds the parameters and is what tasks receive; the sizes below
bound it. ``fit`` trains it on windows with Adam.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

MAX_KNOWN_WORDS, CHAR_SLOTS = 4000, 1 << 14
WIDTH, STATE = 16, 8
GATES = 3 * STATE  # update gate, reset gate, candidate
PAD = -1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def sum_by(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of ``values`` for each."""
    order = np.argsort(rows, kind="stable")
    ranked = rows[order]
    starts = np.flatnonzero(np.diff(ranked, prepend=ranked[0] - 1))
    return ranked[starts], np.add.reduceat(values[order], starts, axis=0)


def char_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the word, table slot) of every character 4-gram, word edges included; one at least per word."""
    joined = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words) + b"\0\0\0", np.uint8).astype(np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    start = np.cumsum(length) - length
    packed = joined[:-3] | joined[1:-2] << np.uint32(8) | joined[2:-1] << np.uint32(16) | joined[3:] << np.uint32(24)
    owner = np.repeat(np.arange(len(words)), length)
    inside = np.arange(len(owner)) - start[owner] <= np.maximum(length[owner] - 4, 0)
    return owner[inside], ((packed[inside] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


@dataclass
class Network:
    known: dict[bytes, int]  # word -> row of ``word``; others have row 0, which stays zero
    word: np.ndarray
    char: np.ndarray
    into: np.ndarray   # (2 directions, WIDTH, GATES)
    bias: np.ndarray   # (2, GATES)
    back: np.ndarray   # (2, STATE, GATES)
    look: np.ndarray   # (2 STATE,) attention
    out: np.ndarray    # (2 STATE + 1,) logistic unit and its bias

    @staticmethod
    def new(known: dict[bytes, int], seed: int) -> Network:
        r = np.random.default_rng(seed)

        def start(scale: float, *shape: int) -> np.ndarray:
            return r.normal(0, scale, shape).astype(np.float32)

        return Network(known, np.zeros((len(known) + 1, WIDTH), np.float32), np.zeros((CHAR_SLOTS, WIDTH), np.float32), start(0.3, 2, WIDTH, GATES),
                       np.zeros((2, GATES), np.float32), start(0.3, 2, STATE, GATES), start(0.1, 2 * STATE), start(0.3, 2 * STATE + 1))

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, tuple]:
        """What each direction takes from each word, with a last row of zeros for padding; the word vectors; their sources."""
        row = np.fromiter((self.known.get(w, 0) for w in words), np.int64, len(words))
        owner, gram = char_grams(words)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        share = (1 / np.diff(starts, append=len(owner))).astype(np.float32)[:, None]
        vectors = self.word[row] + np.add.reduceat(self.char[gram], starts, axis=0) * share
        taken = np.zeros((2, len(words) + 1, GATES), np.float32)
        taken[:, :-1] = vectors @ self.into + self.bias[:, None]
        return taken, vectors, (row, owner, gram, share)

    def run(self, taken: np.ndarray, windows: np.ndarray, tape: list | None = None) -> tuple:
        """Logit of every window (rows of word numbers, ``PAD`` after the end), and what training needs."""
        n, steps = windows.shape
        columns = np.ascontiguousarray(windows.T)
        there = columns != PAD
        partly = ~there.all(axis=1)
        states = np.empty((steps, n, 2 * STATE), np.float32)
        for d, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            h = np.zeros((n, STATE), np.float32)
            for t in order:
                x, a = taken[d].take(columns[t], axis=0, mode="wrap"), h @ self.back[d]
                gates = a[:, :2 * STATE] + x[:, :2 * STATE]
                gates *= 0.5
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                c = gates[:, STATE:] * a[:, 2 * STATE:]
                c += x[:, 2 * STATE:]
                np.tanh(c, out=c)
                if tape is not None:
                    tape.append((d, t, h, gates, c, a[:, 2 * STATE:]))
                step = c - h
                step *= gates[:, :STATE]
                if partly[t]:
                    step *= there[t][:, None]
                h = h + step
                states[t, :, d * STATE:(d + 1) * STATE] = h
        weight = np.exp(np.clip(states @ self.look, -30, 30)) * there
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ self.out[:-1] + self.out[-1], states, weight, pooled, there


class Numbers(dict):
    """Numbers keys from 0 as they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


def number_words(windows: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and the windows as rows of word numbers."""
    number = Numbers()
    grid = np.full((len(windows), max(map(len, windows))), PAD)
    for i, w in enumerate(windows):
        grid[i, :len(w)] = list(map(number.__getitem__, w))
    return list(number), grid


def gradients(net: Network, windows: list[list[bytes]], target: np.ndarray) -> dict[str, tuple]:
    """For each parameter: the rows touched and their gradient of the mean log loss."""
    words, grid = number_words(windows)
    taken, vectors, (row, owner, gram, share) = net.inputs(words)
    tape: list = []
    logit, states, weight, pooled, there = net.run(taken, grid, tape)
    d_logit = ((sigmoid(logit) - target) / len(target)).astype(np.float32)
    d_pooled = d_logit[:, None] * net.out[:-1]
    d_weight = np.einsum("ns,tns->tn", d_pooled, states)
    d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * net.look
    d_back, d_taken = np.zeros_like(net.back), np.empty((2, *there.shape, GATES), np.float32)
    last, d_h = None, np.zeros(0)
    for d, t, h, gates, c, a in reversed(tape):
        if d != last:
            d_h, last = np.zeros_like(h), d
        z, r = gates[:, :STATE], gates[:, STATE:]
        d_h = d_h + d_states[t, :, d * STATE:(d + 1) * STATE]
        d_new = d_h * there[t][:, None]
        d_c = d_new * z * (1 - c * c)
        d_gates = np.concatenate([d_new * (c - h) * z * (1 - z), d_c * a * r * (1 - r)], axis=1)
        d_a = np.concatenate([d_gates, d_c * r], axis=1)
        d_taken[d, t, :, :2 * STATE], d_taken[d, t, :, 2 * STATE:] = d_gates, d_c
        d_back[d] += h.T @ d_a
        d_h = d_h - d_new * z + d_a @ net.back[d].T
    used = grid.T.ravel() != PAD
    both = np.concatenate([d_taken[0].reshape(-1, GATES), d_taken[1].reshape(-1, GATES)], axis=1)[used]
    _, per_word = sum_by(grid.T.ravel()[used], both)
    per_word = per_word.reshape(len(words), 2, GATES).transpose(1, 0, 2)
    d_vectors = np.einsum("dwg,dvg->wv", per_word, net.into)
    known = np.flatnonzero(row)
    every = slice(None)
    return {"char": sum_by(gram, (d_vectors * share)[owner]), "word": (row[known], d_vectors[known]), "into": (every, vectors.T @ per_word),
            "bias": (every, per_word.sum(axis=1)), "back": (every, d_back), "look": (every, np.einsum("tn,tns->s", d_look, states)),
            "out": (every, np.append(pooled.T @ d_logit, d_logit.sum()))}


def common_inputs(windows: list[list[bytes]], owner: np.ndarray, least_share: float = 0.01) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers from 1 for the words, and a mark for the 4-grams, that occur in a large enough share of the documents.

    Rarer ones would only be learned by heart.
    """
    per_document: dict[int, set[bytes]] = {}
    for o, words in zip(owner.tolist(), windows, strict=True):
        per_document.setdefault(o, set()).update(words)
    least = max(3, least_share * len(per_document))
    seen, grams = Counter(), np.zeros(CHAR_SLOTS, np.int64)
    for words in per_document.values():
        seen.update(words)
        grams[np.unique(char_grams(list(words))[1])] += 1
    ranked = sorted((-n, w) for w, n in seen.items() if n >= least)[:MAX_KNOWN_WORDS]
    return {w: i for i, (_, w) in enumerate(ranked, 1)}, grams >= least


def fit(windows: list[list[bytes]], owner: np.ndarray, label: np.ndarray, seed: int = 7, rounds: int = 3,
        least_windows: int = 8_000, batch: int = 256, rate: float = 0.01) -> Network:
    """Train on non-empty ``windows`` of documents ``owner`` with document labels ``label``.

    A toxic document need not be toxic in every window. The first round takes
    the document's label for each window; later rounds leave out windows of
    toxic documents that score no higher than clean ones, except each one's highest.
    A round repeats windows until it has ``least_windows``.
    """
    known, common = common_inputs(windows, owner)
    net, r = Network.new(known, seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(p), np.zeros_like(p)) for k, p in vars(net).items() if k != "known"}
    target, count = label[owner].astype(np.float32), 0
    chosen = np.arange(len(windows))
    for turn in range(rounds):
        if turn:
            logit = score_windows(net, windows)
            best = np.full(len(label), -np.inf)
            np.maximum.at(best, owner, logit)
            clean = np.quantile(logit[target == 0], 0.998)
            chosen = np.flatnonzero((target == 0) | (logit > clean) | (logit == best[owner]))
        chosen = np.resize(r.permutation(chosen), max(len(chosen), least_windows))
        for start in range(0, len(chosen), batch):
            rows = chosen[start:start + batch]
            count += 1
            pace = rate * (1 - 0.8 * turn / rounds)
            for name, (at, g) in gradients(net, [windows[k] for k in rows], target[rows]).items():
                p, (mean, square) = getattr(net, name), moments[name]
                if name == "char":
                    at, g = at[common[at]], g[common[at]]
                mean[at] += 0.1 * (g - mean[at])
                square[at] += 0.001 * (g * g - square[at])
                p[at] -= pace * (mean[at] / (1 - 0.9 ** count)) / (np.sqrt(square[at] / (1 - 0.999 ** count)) + 1e-6)
    # A document counts by its highest window: zero lies between the highest clean windows and the lowest toxic documents.
    logit, best = score_windows(net, windows), np.full(len(label), -np.inf)
    np.maximum.at(best, owner, logit)
    net.out[-1] -= (np.quantile(logit[target == 0], 0.9995) + np.quantile(best[label == 1], 0.1)) / 2
    return net


def score_windows(net: Network, windows: list[list[bytes]], at_once: int = 2048) -> np.ndarray:
    """Logit of every window; ``windows`` are non-empty lists of words."""
    out = []
    for start in range(0, len(windows), at_once):
        words, grid = number_words(windows[start:start + at_once])
        out.append(net.run(net.inputs(words)[0], grid)[0])
    return np.concatenate(out)
