"""A small causal self-attention model over subword ids, trained and applied in numpy.

The probability of the next id is P(class | context) * P(id | class, group of the id before).
Attention over a short context window gives the first factor; the second is counted over all
training documents. Windows overlap, so that every id is predicted once, with at least
``CONTEXT`` ids before it. Every id has its own embedding, and a class found from the ids that it
follows. Ids that start a word have other classes than those inside words, so the model also
tells how likely a word ends.

Training goes through texts once, in parts: each part starts from shared weights, and the
weights it ends with are averaged with those of the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

WINDOW, CONTEXT, WIDTH, CLASSES = 32, 8, 16, 128
STRIDE = WINDOW - CONTEXT
#: Classes from this one on hold the ids that start a word.
FIRST_START = CLASSES // 2
#: Windows computed at once, and in one step of training.
BATCH, STEP = 128, 256
#: Windows whose matrices are multiplied as one, few enough for their logits to stay in a core's own cache.
TOGETHER = 16
#: Ids before another are counted in so many groups; the id that stands before a text.
BEFORE, FIRST_BEFORE = 512, 50256
#: Counts that an id's share of its class is worth beside its counts after one group.
PRIOR = 20
#: Logits are cut here, far beyond trained ones, so that their exponentials stay finite and above zero.
HIGHEST = np.float32(60)
#: Exponentials are taken as powers of two, which numpy computes faster: exp(x) is 2 ** (POWER * x).
POWER = np.float32(1 / np.log(2))


@dataclass
class AttentionModel:
    """``slots`` and ``classes`` map ids to their embedding row and output class; ``log_share`` is ids x groups before."""

    slots: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, slots: np.ndarray, classes: np.ndarray, pairs: np.ndarray, seed: int = 3) -> AttentionModel:
        """Random weights; ``pairs`` counts each id in the training documents after each group of ids."""
        rng = np.random.default_rng(seed)
        random = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        counts = pairs.sum(axis=1, dtype=float) + 1
        in_class = np.bincount(classes, counts, CLASSES)
        weights = {
            "embedding": random(len(slots) + 1, WIDTH, scale=0.3),
            "query": random(WIDTH, WIDTH, scale=0.25), "key": random(WIDTH, WIDTH, scale=0.25), "value": random(WIDTH, WIDTH, scale=0.25),
            "distance": np.zeros(WINDOW, np.float32),
            "output": random(WIDTH, CLASSES, scale=0.25),
            "bias": np.log(in_class / in_class.sum() + 1e-9).astype(np.float32),
        }
        log_share = (pairs + (PRIOR * counts / in_class[classes])[:, None]).astype(np.float32)
        np.log(log_share, out=log_share)
        for one in range(CLASSES):
            log_share[classes == one] -= np.log(PRIOR + pairs[classes == one].sum(axis=0, dtype=float)).astype(np.float32)
        return cls(slots, classes, log_share, weights)

    def _forward(self, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hidden numbers, and a one for the bias, at the last ``STRIDE`` places of windows of input slots, and what led to them.

        The attention weights are left unscaled; ``sums`` are their sums.
        """
        w = self.weights
        x = w["embedding"].take(slots, axis=0)
        last = x[:, CONTEXT:]
        query, key, value = last @ w["query"], x @ w["key"], x @ w["value"]
        back = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
        mask = np.where(back >= 0, w["distance"][np.maximum(back, 0)], np.float32(-1e9))
        attention = query @ turned(key)
        np.clip(attention, -HIGHEST, HIGHEST, out=attention)
        attention += mask
        np.exp(attention, out=attention)
        sums = attention @ np.ones((WINDOW, 1), attention.dtype)
        seen = attention @ value
        seen /= sums
        hidden = np.ones((*seen.shape[:2], WIDTH + 1), x.dtype)
        np.add(last, seen, out=hidden[..., :-1])
        return hidden, x, query, key, value, attention, sums, seen

    def slopes(self, slots: np.ndarray, targets: np.ndarray, there: np.ndarray | None = None) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """The mean loss of target classes (windows x STRIDE), of those that are ``there``, its gradient, and the embedding rows that this is for."""
        w = self.weights
        hidden, x, query, key, value, attention, sums, seen = self._forward(slots)
        there = np.ones(targets.shape, bool) if there is None else there
        share = (there / max(there.sum(), 1)).astype(hidden.dtype)
        weights, back_weights, ones = np.vstack([w["output"], w["bias"]]), turned(w["output"]), np.ones(CLASSES, hidden.dtype)
        loss, output, d_hidden = 0.0, np.zeros_like(weights), np.empty_like(seen)
        for at in range(0, len(slots), TOGETHER):
            some = slice(at, at + TOGETHER)
            rows = hidden[some].reshape(-1, WIDTH + 1)
            off = class_logits(rows, weights)
            np.exp2(off, out=off)
            total, places = off @ ones, np.arange(len(off)) * CLASSES + targets[some].ravel()
            loss -= float(share[some].ravel() @ np.log(off.take(places) / total + 1e-12))
            off.ravel()[places] -= total
            # ``scale`` belongs to the rows of ``off``; it is cheaper to apply to the narrow matrices.
            scale = (share[some].ravel() / total)[:, None]
            output += (rows * scale).T @ off
            d_hidden[some] = (off @ back_weights * scale).reshape(-1, STRIDE, WIDTH)
        grad = {"output": output[:-1], "bias": output[-1]}
        d_seen = d_hidden / sums
        d_value = attention.transpose(0, 2, 1) @ d_seen
        d_scores = d_seen @ turned(value)
        d_scores -= np.einsum("ijk,ijk->ij", d_seen, seen)[..., None]
        d_scores *= attention
        back = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
        grad["distance"] = np.bincount(back[back >= 0], d_scores.sum(axis=0)[back >= 0], WINDOW)
        d_query, d_key = d_scores @ key, d_scores.transpose(0, 2, 1) @ query
        grad |= {"query": summed_products(x[:, CONTEXT:], d_query), "key": summed_products(x, d_key), "value": summed_products(x, d_value)}
        d_x = d_key @ turned(w["key"])
        d_x += d_value @ turned(w["value"])
        d_hidden += d_query @ turned(w["query"])
        d_x[:, CONTEXT:] += d_hidden
        order = np.argsort(slots.astype(np.min_scalar_type(len(self.slots))), axis=None, kind="stable")
        ordered = slots.take(order)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        grad["embedding"] = np.add.reduceat(d_x.reshape(-1, WIDTH).take(order, axis=0), first)
        return loss, grad, ordered[first]

    def train(self, texts: Iterable[list[np.ndarray]], rate: float, seed: int = 5) -> int:
        """One pass of AdaGrad over all windows of the texts, a list at a time; returns the number of windows."""
        rng, seen = np.random.default_rng(seed), 0
        squares = {name: np.full_like(values, 1e-8) for name, values in self.weights.items()}
        for some in texts:
            inputs, targets, there = self.windows(some)
            order = rng.permutation(len(inputs))
            seen += len(order)
            for at in range(0, len(order), STEP):
                chosen = order[at : at + STEP]
                _, grad, touched = self.slopes(inputs[chosen], self.classes[targets[chosen]], there[chosen])
                for name, slope in grad.items():
                    rows = touched if name == "embedding" else np.arange(len(slope))
                    total = squares[name].take(rows, axis=0) + slope**2
                    squares[name][rows] = total
                    self.weights[name][rows] = self.weights[name].take(rows, axis=0) - rate * slope / np.sqrt(total)
        return seen

    def rows(self) -> np.ndarray:
        """A copy of all weights as rows of ``WIDTH`` numbers."""
        return np.concatenate([values.ravel() for values in self.weights.values()]).reshape(-1, WIDTH)

    def set_rows(self, rows: np.ndarray) -> None:
        at = 0
        for name, values in self.weights.items():
            self.weights[name] = rows.ravel()[at : at + values.size].reshape(values.shape).astype(np.float32)
            at += values.size

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input slots (windows x WINDOW), target ids (windows x STRIDE), and which targets exist; texts in order.

        Each text is a non-empty array of ids.
        """
        none, sizes = len(self.slots), np.array([len(text) for text in texts], np.int64)
        ids, counts = np.concatenate([np.empty(0, np.int64), *texts]), -(-sizes // STRIDE)
        first, first_window = sizes.cumsum() - sizes, counts.cumsum() - counts
        place = np.arange(len(ids)) + np.repeat(first_window * STRIDE - first, sizes)
        targets, there = np.zeros((counts.sum(), STRIDE), np.int64), np.zeros((counts.sum(), STRIDE), bool)
        targets.ravel()[place], there.ravel()[place] = ids, True
        before = np.append(none, self.slots.take(ids[:-1]))[: len(ids)]
        before[first] = none
        inputs = np.full((len(targets), WINDOW), none, np.int64)
        inputs[:, CONTEXT:][there] = before
        inputs[1:, :CONTEXT] = inputs[:-1, -CONTEXT:]
        inputs[first_window, :CONTEXT] = none
        return inputs, targets, there

    def projections(self) -> tuple[np.ndarray, ...]:
        """Queries, keys, values and embeddings by slot.

        A column of ones among the values gives the sum of the attention weights and carries
        the output bias.
        """
        w, one = self.weights, np.ones((len(self.slots) + 1, 1), np.float32)
        return w["embedding"] @ w["query"], w["embedding"] @ w["key"], np.hstack([w["embedding"] @ w["value"], one]), np.hstack([w["embedding"], 0 * one])

    def log_probabilities(self, texts: list[np.ndarray], projections: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Natural logs of each id's probability and of that of any word start at its place, text after text.

        Each text is a non-empty array of ids.
        """
        w, (queries, keys, values, last) = self.weights, projections
        output = np.vstack([w["output"], w["bias"]])
        ones = np.ones(CLASSES, np.float32)
        back = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
        mask = np.where(back >= 0, w["distance"][np.maximum(back, 0)], np.float32(-1e9))
        inputs, targets, there = self.windows(texts)
        logs, starts = np.empty(targets.shape), np.empty(targets.shape)
        for at in range(0, len(inputs), BATCH):
            slots, ids = inputs[at : at + BATCH], targets[at : at + BATCH]
            scored = slots[:, CONTEXT:]
            scores = queries.take(scored, axis=0) @ turned(keys.take(slots, axis=0))
            np.clip(scores, -HIGHEST, HIGHEST, out=scores)
            scores += mask
            np.exp(scores, out=scores)
            hidden = scores @ values.take(slots, axis=0)
            hidden /= hidden[..., -1:]
            hidden += last.take(scored, axis=0)
            logits = class_logits(hidden.reshape(ids.size, -1), output)
            wanted = logits[np.arange(ids.size), self.classes.take(ids).ravel()]
            np.exp2(logits, out=logits)
            total = np.log(logits @ ones)
            logs[at : at + BATCH] = (wanted / POWER - total).reshape(ids.shape)
            starts[at : at + BATCH] = (np.log(logits[:, FIRST_START:] @ ones[FIRST_START:]) - total).reshape(ids.shape)
        ids = np.concatenate(texts) if texts else np.empty(0, np.int64)
        return logs[there] + self.log_share[ids, groups_before(texts)], starts[there]

    def word_logs(self, texts: list[np.ndarray], projections: tuple[np.ndarray, ...]) -> np.ndarray:
        """The natural log of each word's probability among all words that could stand there, text after text.

        A word ends where the next one starts, so its ids' probabilities are multiplied by that of a
        start after it; the start of its own first id is given. Nothing follows a text's last word.
        """
        by_id, start = self.log_probabilities(texts, projections)
        ids = np.concatenate(texts) if texts else np.empty(0, np.int64)
        first = np.flatnonzero(self.classes[ids] >= FIRST_START)
        ends = np.append(start[first[1:]], 0.0)
        ends[np.searchsorted(first, np.cumsum([len(text) for text in texts])) - 1] = 0.0
        return np.add.reduceat(by_id, first) - start[first] + ends if len(first) else by_id


def turned(matrices: np.ndarray) -> np.ndarray:
    """Each matrix transposed and laid out anew, which makes products with small ones faster."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def class_logits(hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Class logits as powers of two, for rows that end in a one; ``output`` ends in the bias."""
    logits = hidden @ (output * POWER)
    return np.clip(logits, -HIGHEST * POWER, HIGHEST * POWER, out=logits)


def summed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum of left.T @ right over windows, some windows at a time: one long product takes twice the time."""
    whole = len(left) // TOGETHER * TOGETHER
    parts = [(left[:whole], right[:whole], TOGETHER), (left[whole:], right[whole:], len(left) - whole)]
    return sum((a.reshape(-1, n * a.shape[1], a.shape[2]).transpose(0, 2, 1) @ b.reshape(-1, n * b.shape[1], b.shape[2])).sum(axis=0) for a, b, n in parts if len(a))


def groups_before(texts: list[np.ndarray]) -> np.ndarray:
    """The group of the id before each id; ``FIRST_BEFORE`` stands before a text."""
    return np.concatenate([np.append(FIRST_BEFORE, text[:-1]) for text in texts] or [np.empty(0, np.int64)]) % BEFORE


def id_slots(counts: np.ndarray) -> np.ndarray:
    """Each id's embedding row; those of frequent ids lie together."""
    slots = np.empty(len(counts), np.int64)
    slots[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return slots


def id_classes(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Output classes: ids that follow similar ids, those that start a word (``starts``) apart from the others.

    Groups are merged by fours, which is fine enough for classes.
    """
    classes = np.empty(len(pairs), np.int64)
    pairs = pairs.reshape(len(pairs), 4, -1).sum(axis=1)
    for kind, first, last in ((~starts, 0, FIRST_START), (starts, FIRST_START, CLASSES)):
        classes[kind] = first + _clusters(pairs[kind], last - first)
    return classes


def _clusters(pairs: np.ndarray, most: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """k-means over ``pairs``, ids x groups of the id before."""
    counts = pairs.sum(axis=1)
    points = np.sqrt(pairs / np.maximum(counts, 1)[:, None])
    chance = np.sqrt(counts) + 1e-3
    centres = points[np.random.default_rng(seed).choice(len(pairs), most, replace=False, p=chance / chance.sum())]
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(order)))[:, None]
    return nearest
