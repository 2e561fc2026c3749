"""A small sequence tagger: a bidirectional LSTM over characters with CRF transitions.

Sequences stand in columns: ``symbols`` has one row for each place, and every place of all
sequences is worked on at once.  ``x / (1 + |x|)`` takes the place of ``tanh``, because it has
much the same shape and takes a fraction of the time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _bend(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    size = np.abs(values)
    size += np.float32(1)
    return np.divide(values, size, out=out)


@dataclass
class Tagger:
    """Weights: ``inputs`` (symbol to gates) and ``state`` (last output to gates) for both directions."""

    inputs: np.ndarray  # (2, symbols, 4 * hidden)
    state: np.ndarray  # (2, hidden, 4 * hidden)
    output: np.ndarray  # (2 * hidden + 1, tags)
    moves: np.ndarray  # (tags, tags), score of one tag after another

    @classmethod
    def new(cls, symbols: int, hidden: int, tags: int, rng: np.random.Generator) -> Tagger:
        def noise(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        return cls(noise(2, symbols, 4 * hidden), noise(2, hidden, 4 * hidden), noise(2 * hidden + 1, tags), np.zeros((tags, tags), np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output, self.moves]

    def _run(self, way: int, symbols: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Outputs of one direction for every place, and what its gradient needs."""
        hidden = self.state.shape[1]
        out = np.empty((*symbols.shape, hidden), np.float32)
        last = np.zeros((symbols.shape[1], hidden), np.float32)
        cell, held = last.copy(), []
        for t in range(len(symbols))[:: -1 if way else 1]:
            gates = self.inputs[way].take(symbols[t], 0)
            gates += last @ self.state[way]
            _bend(gates, gates)
            opened = gates[:, : 3 * hidden] * np.float32(0.5)
            opened += np.float32(0.5)
            fresh = gates[:, 3 * hidden :]
            before = cell
            cell = opened[:, :hidden] * before + opened[:, hidden : 2 * hidden] * fresh
            shown = _bend(cell)
            if keep:
                held.append((t, last, before, gates, opened, shown))
            last = np.multiply(opened[:, 2 * hidden :], shown, out=out[t])
        return out, held

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """A score for each tag at every place."""
        hidden = self.state.shape[1]
        there, back = (self._run(way, symbols, False)[0] for way in (0, 1))
        return there @ self.output[:hidden] + back @ self.output[hidden:-1] + self.output[-1]

    def surely_plain(self, emissions: np.ndarray) -> np.ndarray:
        """Sequences whose best path is certainly tag 0 throughout, so that they need no decoding.

        No move gains more than ``most`` over staying at tag 0, and a stretch of other
        tags has at most two moves for each of its places.
        """
        most = max(float((self.moves - self.moves[0, 0]).max()), 0.0)
        best = emissions[:, :, 1]
        for tag in range(2, emissions.shape[2]):
            best = np.maximum(best, emissions[:, :, tag])
        return (best + 2 * most < emissions[:, :, 0]).all(0)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best tags by Viterbi's algorithm."""
        score, chosen = emissions[0], []
        for now in emissions[1:]:
            ways = score[:, :, None] + self.moves
            chosen.append(ways.argmax(1))
            score = ways.max(1) + now
        tags = [score.argmax(1)]
        for best in reversed(chosen):
            tags.append(np.take_along_axis(best, tags[-1][:, None], 1)[:, 0])
        return np.array(tags[::-1], np.uint8)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss of the true tags and its gradient for all weights."""
        hidden, places, count = self.state.shape[1], *symbols.shape
        runs = [self._run(way, symbols, True) for way in (0, 1)]
        outputs = np.concatenate([runs[0][0], runs[1][0], np.ones((places, count, 1), np.float32)], 2)
        loss, slope, moves = self._crf(outputs @ self.output, tags)
        output = np.einsum("tbh,tbk->hk", outputs, slope, optimize=True)
        into = slope @ self.output.T
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        every = np.arange(self.inputs.shape[1])[:, None]
        for way, (_, held) in enumerate(runs):
            carried, kept = np.zeros((count, hidden), np.float32), np.zeros((count, hidden), np.float32)
            for t, last, before, gates, opened, shown in reversed(held):
                carried = carried + into[t, :, way * hidden : (way + 1) * hidden]
                kept = kept + carried * opened[:, 2 * hidden :] * (1 - np.abs(shown)) ** 2
                down = np.concatenate([kept * before, kept * gates[:, 3 * hidden :], carried * shown, kept * opened[:, hidden : 2 * hidden]], 1)
                down[:, : 3 * hidden] *= 0.5
                down *= (1 - np.abs(gates)) ** 2
                inputs[way] += (symbols[t] == every).astype(np.float32) @ down
                state[way] += last.T @ down
                kept = kept * opened[:, :hidden]
                carried = down @ self.state[way].T
        return loss, [inputs, state, output, moves]

    def _crf(self, emissions: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, and its gradient for emissions and moves, by the forward and backward sums over all paths.

        The sums at each place are scaled to 1, and ``scale`` holds their size.
        """
        places, count, _ = emissions.shape
        top = emissions.max(2, keepdims=True)
        weight, move = np.exp(emissions - top, dtype=np.float64), np.exp(self.moves, dtype=np.float64)
        ahead, behind, scale = np.empty_like(weight), np.ones_like(weight), np.empty((places, count, 1))
        for t in range(places):
            ahead[t] = weight[t] * (ahead[t - 1] @ move if t else 1)
            scale[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= scale[t]
        weight /= scale
        for t in range(places - 2, -1, -1):
            behind[t] = (weight[t + 1] * behind[t + 1]) @ move.T
        slope = ahead * behind
        moves = np.einsum("tbi,tbj->ij", ahead[:-1], (weight * behind)[1:], optimize=True) * move
        where = np.indices(tags.shape)
        truth = emissions[where[0], where[1], tags].sum() + self.moves[tags[:-1], tags[1:]].sum()
        slope[where[0], where[1], tags] -= 1
        np.subtract.at(moves, (tags[:-1], tags[1:]), 1)
        return (np.log(scale).sum() + top.sum() - truth) / count, (slope / count).astype(np.float32), (moves / count).astype(np.float32)


def train(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, hidden: int, epochs: int, seed: int = 0) -> Tagger:
    """Fit by Adam on sequences in columns; the same input gives the same tagger."""
    rng = np.random.default_rng(seed)
    model = Tagger.new(n_symbols, hidden, n_tags, rng)
    means, squares, step, size = [np.zeros_like(p) for p in model.parts()], [np.zeros_like(p) for p in model.parts()], 0, 128
    total = epochs * -(-symbols.shape[1] // size)
    for _ in range(epochs):
        order = rng.permutation(symbols.shape[1])
        for at in range(0, len(order), size):
            picked = order[at : at + size]
            _, slopes = model.gradients(symbols[:, picked], tags[:, picked])
            step += 1
            rate = 0.02 * (1 - 0.95 * step / total)
            for part, slope, mean, square in zip(model.parts(), slopes, means, squares):
                slope = slope.clip(-1, 1)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model
