"""A small causal self-attention model over subword ids, trained in numpy.

Each position attends to itself and to the up to ``2 * STRIDE - 1`` positions
before it, by content and by distance.  Windows overlap by half: every token is
scored once, in the window that gives it the longer context.  Texts lie end to
end in one array, and a mask keeps a token from seeing the text before its own.

The next subword is predicted in two steps, its class and its place in the
class, so that the probabilities of all subwords add up to one without
computing them all.  Subwords that begin a word have classes of their own, whose
part of the probability says how likely the word before them has ended.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRIDE = 8
HEADS, HEAD_SIZE = 2, 16
WIDTH = HEADS * HEAD_SIZE
HIDDEN = 64
CLASSES = MEMBERS = 32
SLOTS = CLASSES * MEMBERS

# Distance from each position of a window's second half back to each position of the window.
_DISTANCE = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)
_LATER = _DISTANCE < 0
HIDDEN_SCORE, MOST_SCORE = np.float32(-1e9), np.float32(60)


def _softmax(values: np.ndarray) -> np.ndarray:
    np.exp(values - values.max(axis=-1, keepdims=True), out=values)
    values /= values.sum(axis=-1, keepdims=True)
    return values


@dataclass
class Attention:
    """Parameters by name; each is an array of single precision."""

    parameters: dict[str, np.ndarray]
    word_classes: int  # so many classes, the first, hold the subwords that begin a word

    @staticmethod
    def fresh(frequencies: np.ndarray, word_classes: int, seed: int = 0) -> Attention:
        """Random weights; the output starts at the frequencies of the slots, -1 for one that is not used."""
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape)
        rate = np.maximum(frequencies + 1, 1e-9).reshape(CLASSES, MEMBERS)
        distance = np.zeros((HEADS, 2 * STRIDE))
        distance[0] = -np.arange(2 * STRIDE)  # one head begins by looking at the nearest subwords
        return Attention({name: value.astype(np.float32) for name, value in {
            "embedding": rng.normal(0, 1, (SLOTS, WIDTH)), "query": normal(WIDTH, WIDTH) / 4, "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH), "distance": distance, "mix": normal(2 * WIDTH, HIDDEN), "mix_bias": np.zeros(HIDDEN),
            "class": normal(HIDDEN, CLASSES) / 4, "class_bias": np.log(rate.sum(axis=1)),
            "member": normal(CLASSES, HIDDEN, MEMBERS) / 4, "member_bias": np.log(rate)}.items()}, word_classes)

    def _attend(self, slots: np.ndarray, depth: np.ndarray) -> dict[str, np.ndarray]:
        """Hidden states and what leads to them; ``depth`` counts the tokens before each in its text."""
        p = self.parameters
        halves = slots.reshape(-1, STRIDE)
        windows = np.concatenate([np.concatenate([halves[:1], halves[:-1]]), halves], axis=1)
        look_up = lambda name, at: (p["embedding"] @ p[name]).take(at, axis=0).reshape(
            *at.shape, HEADS, HEAD_SIZE).transpose(0, 2, 1, 3)
        queries, keys, values = look_up("query", halves), look_up("key", windows), look_up("value", windows)
        weights = queries @ keys.transpose(0, 1, 3, 2)
        weights += np.where(_LATER, HIDDEN_SCORE, p["distance"][:, np.clip(_DISTANCE, 0, None)])
        depth = depth.reshape(-1, STRIDE)
        starts = np.flatnonzero(depth.min(axis=1) < STRIDE)  # windows that reach back into another text
        weights[starts] += np.where(_DISTANCE > depth[starts][:, None, :, None], HIDDEN_SCORE, np.float32(0))
        np.exp(np.minimum(weights, MOST_SCORE, out=weights), out=weights)
        weights /= weights.sum(axis=-1, keepdims=True)
        context = (weights @ values).transpose(0, 2, 1, 3).reshape(-1, WIDTH)
        hidden = context @ p["mix"][WIDTH:]
        hidden += (p["embedding"] @ p["mix"][:WIDTH] + p["mix_bias"]).take(slots, axis=0)
        np.maximum(hidden, 0, out=hidden)
        return {"queries": queries, "keys": keys, "values": values, "weights": weights, "context": context, "hidden": hidden}

    def log10(self, slots: np.ndarray, depth: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log probabilities at each position: of the slot that follows, and of any that begins a word.

        The number of positions is a multiple of ``STRIDE``.
        """
        p = self.parameters
        kind, place = np.divmod(following.astype(np.uint16), np.uint16(MEMBERS))
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        hidden, place, sums = self._attend(slots, depth)["hidden"][order], place[order], np.empty((2, len(slots)), np.float32)
        chosen = np.empty_like(sums)
        logits = hidden @ p["class"]
        logits += p["class_bias"]
        chosen[0] = logits[np.arange(len(order)), kind[order]]
        sums[0] = np.exp(logits, out=logits).sum(axis=1)
        begins = logits[:, :self.word_classes].sum(axis=1) / sums[0]
        for c in range(CLASSES):
            own = slice(bounds[c], bounds[c + 1])
            logits = hidden[own] @ p["member"][c]
            logits += p["member_bias"][c]
            chosen[1, own] = logits[np.arange(len(logits)), place[own]]
            sums[1, own] = np.exp(logits, out=logits).sum(axis=1)
        result = np.empty((2, len(order)), np.float32)
        result[:, order] = (chosen - np.log(sums)).sum(axis=0), np.log(begins)
        return result / np.float32(np.log(10))

    def slopes(self, slots: np.ndarray, depth: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log probability for every parameter."""
        p, s = self.parameters, self._attend(slots, depth)
        hidden, out, n = s["hidden"], {}, len(slots)
        kind, place = np.divmod(following, MEMBERS)
        missing = -_softmax(hidden @ p["class"] + p["class_bias"])
        missing[np.arange(n), kind] += 1
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        out["class"], out["class_bias"] = hidden.T @ missing, missing.sum(axis=0)
        back = missing @ p["class"].T
        out["member"], out["member_bias"] = np.zeros_like(p["member"]), np.zeros_like(p["member_bias"])
        for c in range(CLASSES):
            own = order[bounds[c]:bounds[c + 1]]
            missing = -_softmax(hidden[own] @ p["member"][c] + p["member_bias"][c])
            missing[np.arange(len(own)), place[own]] += 1
            out["member"][c], out["member_bias"][c] = hidden[own].T @ missing, missing.sum(axis=0)
            back[own] += missing @ p["member"][c].T
        back *= hidden > 0
        embedded = p["embedding"][slots]
        out["mix"], out["mix_bias"] = np.concatenate([embedded, s["context"]], axis=1).T @ back, back.sum(axis=0)
        back = back @ p["mix"].T
        rows = back[:, :WIDTH].copy()
        context = back[:, WIDTH:].reshape(-1, STRIDE, HEADS, HEAD_SIZE).transpose(0, 2, 1, 3)
        weights = s["weights"]
        to_weights = context @ s["values"].transpose(0, 1, 3, 2)
        to_scores = weights * (to_weights - (to_weights * weights).sum(axis=-1, keepdims=True))
        out["distance"] = np.zeros_like(p["distance"])
        np.add.at(out["distance"], (slice(None), np.clip(_DISTANCE, 0, None)), to_scores.sum(axis=0))

        def flat(windows: np.ndarray) -> np.ndarray:
            """What each half gets from both windows that hold it."""
            halves = windows[:, :, STRIDE:].copy()
            halves[:-1] += windows[1:, :, :STRIDE]
            return halves.transpose(0, 2, 1, 3).reshape(-1, WIDTH)

        for name, slope in (("query", (to_scores @ s["keys"]).transpose(0, 2, 1, 3).reshape(-1, WIDTH)),
                            ("key", flat(to_scores.transpose(0, 1, 3, 2) @ s["queries"])),
                            ("value", flat(weights.transpose(0, 1, 3, 2) @ context))):
            out[name] = embedded.T @ slope
            rows += slope @ p[name].T
        order = np.argsort(slots, kind="stable")
        begins = np.flatnonzero(np.diff(slots[order], prepend=-1))
        out["embedding"] = np.zeros_like(p["embedding"])
        out["embedding"][slots[order][begins]] = np.add.reduceat(rows[order], begins)
        return {name: slope / n for name, slope in out.items()}


class Trainer:
    """Fits a model by gradient steps of adapted size (Adam), and can go on from the mean of several trainers."""

    def __init__(self, frequencies: np.ndarray, word_classes: int, seed: int = 0):
        self.model, self.steps = Attention.fresh(frequencies, word_classes, seed), 0.0
        self.first, self.second = ({name: np.zeros_like(value) for name, value in self.model.parameters.items()} for _ in range(2))

    def learn(self, slots: np.ndarray, depth: np.ndarray, following: np.ndarray, rng: np.random.Generator,
              pace: tuple[float, float] = (1, 0), batch: int = 4096, rate: float = 4e-3) -> None:
        """One pass over tokens whose number is a multiple of ``STRIDE``; the rate goes from the first to the second pace."""
        starts = rng.permutation(np.arange(0, len(slots), batch))
        for at, share in zip(starts, np.linspace(*pace, len(starts), endpoint=False)):
            part = slice(at, at + batch)
            self.steps += 1
            size = rate * share * min(1, self.steps / 50) * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
            for name, slope in self.model.slopes(slots[part], depth[part], following[part]).items():
                self.first[name] += 0.1 * (slope - self.first[name])
                self.second[name] += 0.01 * (slope * slope - self.second[name])
                self.model.parameters[name] += np.float32(size) * self.first[name] / (np.sqrt(self.second[name]) + 1e-8)

    def numbers(self) -> np.ndarray:
        """All that the trainer has learnt, as one array."""
        kinds = self.model.parameters, self.first, self.second
        return np.concatenate([*(value.ravel() for kind in kinds for value in kind.values()), [self.steps]]).astype(np.float32)

    def resume(self, numbers: np.ndarray) -> None:
        """Go on from such an array."""
        at = 0
        for kind in (self.model.parameters, self.first, self.second):
            for name, value in kind.items():
                kind[name] = numbers[at:at + value.size].reshape(value.shape).copy()
                at += value.size
        self.steps = float(numbers[at])
