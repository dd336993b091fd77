"""Linear-chain conditional random field over sparse binary features, in numpy.

A position of a sequence has a fixed number of feature slots, each naming one row of the weight
table; its label scores are the sum of these rows. Row 0 is always zero and fills unused slots.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np


def feature_ids(names: list[str], slots: int, buckets: int) -> list[int]:
    """Rows of the named features, padded or cut to ``slots``."""
    ids = [1 + zlib.crc32(n.encode()) % (buckets - 1) for n in names[:slots]]
    return ids + [0] * (slots - len(ids))


def _pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack sequences of slots into one array, with the length of each."""
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), int(lengths.max()), sequences[0].shape[1]), dtype=np.int32)
    for row, s in zip(out, sequences):
        row[:len(s)] = s
    return out, lengths


@dataclass
class ChainCRF:
    weights: np.ndarray      # (buckets, labels)
    transitions: np.ndarray  # (from, to)

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The most probable labels of each sequence (Viterbi), many sequences of like length at a time."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        start = 0
        while start < len(order):
            longest, stop = len(sequences[order[start]]), start
            while stop < len(order) and len(sequences[order[stop]]) <= max(longest * 1.3, 8) and stop - start < 2048:
                stop += 1
            chosen = order[start:stop]
            slots, lengths = _pad([sequences[i] for i in chosen])
            best = self._viterbi(slots, lengths)
            for i, row, n in zip(chosen, best, lengths):
                out[i] = row[:n]
            start = stop
        return out

    def _viterbi(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n, steps, _ = slots.shape
        score = self.weights[slots[:, 0]].sum(axis=1)
        back = np.zeros((steps, n, score.shape[1]), dtype=np.int8)
        for t in range(1, steps):
            paths = score[:, :, None] + self.transitions
            back[t] = paths.argmax(axis=1)
            new = paths.max(axis=1) + self.weights[slots[:, t]].sum(axis=1)
            score = np.where((t < lengths)[:, None], new, score)
        labels = np.zeros((n, steps), dtype=np.int64)
        at = score.argmax(axis=1)
        rows = np.arange(n)
        for t in range(steps - 1, -1, -1):
            labels[:, t] = at
            at = np.where(t < lengths, back[t, rows, at], at) if t else at
        return labels


def train(sequences: list[np.ndarray], labels: list[np.ndarray], n_labels: int, buckets: int,
          steps: int = 150, rate: float = 0.1, penalty: float = 0.02) -> ChainCRF:
    """Maximise the penalised likelihood of labelled sequences with Adam; the same input gives the same model."""
    slots, lengths = _pad(sequences)
    n, longest, _ = slots.shape
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((n, longest, n_labels))
    for i, y in enumerate(labels):
        truth[i, np.arange(len(y)), y] = 1
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1] * inside[:, 1:, None], truth[:, 1:])
    used, where = np.unique(slots, return_inverse=True)
    where = where.reshape(slots.shape)
    w, t = np.zeros((len(used), n_labels)), np.zeros((n_labels, n_labels))
    moments = [np.zeros_like(x) for x in (w, w, t, t)]

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, steps + 1):
        emit = w[where].sum(axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for k in range(1, longest):
            new = log_sum(forward[:, k - 1, :, None] + t, 1) + emit[:, k]
            forward[:, k] = np.where(inside[:, k, None], new, forward[:, k - 1])
        total = log_sum(forward[:, -1], 1)
        for k in range(longest - 2, -1, -1):
            new = log_sum(t + (emit[:, k + 1] + backward[:, k + 1])[:, None, :], 2)
            backward[:, k] = np.where(inside[:, k + 1, None], new, 0.0)
        at = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
        joint = np.exp(forward[:, :-1, :, None] + t + (emit + backward)[:, 1:, None, :] - total[:, None, None, None])
        grad_t = pairs - (joint * inside[:, 1:, None, None]).sum(axis=(0, 1)) - penalty * t
        grad_w = np.zeros_like(w)
        np.add.at(grad_w, where.reshape(-1), np.repeat((truth - at).reshape(-1, n_labels), slots.shape[2], axis=0))
        grad_w -= penalty * w
        for x, grad, m, v in ((w, grad_w, moments[0], moments[1]), (t, grad_t, moments[2], moments[3])):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad ** 2 - v)
            x += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w[used == 0] = 0.0
    weights = np.zeros((buckets, n_labels))
    weights[used] = w
    return ChainCRF(weights, t)
