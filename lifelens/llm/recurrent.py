"""A small gated recurrent language model in numpy.

One gate decides how much of the state each step replaces. The softmax is factored into classes: the
class of the next token given the state, then the token within its class. Gradients go back through
windows of a fixed number of steps, while the state carries on over the whole document.
"""
from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

HIDDEN = 16
CLASSES = 32
OUTPUTS = CLASSES * CLASSES
STEPS = 24
UPDATES = 100
ONES = np.ones(CLASSES, np.float32)
Params = dict[str, np.ndarray]
SHAPES = {"input": (OUTPUTS, 2 * HIDDEN), "gate": (HIDDEN, HIDDEN), "state": (HIDDEN, HIDDEN), "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "word": (CLASSES, HIDDEN, CLASSES), "word_bias": (CLASSES, CLASSES)}


def new_params(counts: np.ndarray) -> Params:
    """Random weights; the biases start at the tokens' frequencies."""
    rng = np.random.default_rng(5)
    p = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in SHAPES.items()}
    c = counts.reshape(CLASSES, CLASSES) + 0.5
    return p | {"class_bias": np.log(c.sum(1) / c.sum()).astype(np.float32), "word_bias": np.log(c / c.sum(1, keepdims=True)).astype(np.float32)}


def flatten(p: Params) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in SHAPES])


def unflatten(flat: np.ndarray) -> Params:
    """The weights by name; they share the memory of flat if its items are 4-byte floats."""
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {k: part.reshape(s).astype(np.float32, copy=False) for (k, s), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def step(p: Params, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a = p["input"].take(x, 0)
    f = 0.5 + 0.5 * np.tanh(0.5 * (a[:, :HIDDEN] + h @ p["gate"]))
    g = np.tanh(a[:, HIDDEN:] + (f * h) @ p["state"])
    return f, g, h + f * (g - h)


class Order(NamedTuple):
    """States in the order of their targets' classes, so that all of one class meet its weights in one product."""

    states: np.ndarray
    place: np.ndarray  # of each state in that order
    classes: list[tuple[int, slice]]  # the classes that occur, and their places
    targets: np.ndarray  # where the targets are in an array (2, place, CLASSES): first the class, then the token within it


def by_class(target: np.ndarray) -> Iterator[Order]:
    """The order for each row of target, worked out for all rows at once."""
    n = target.shape[1]
    kind = target // CLASSES
    states = np.argsort(kind.astype(np.int8), axis=1, kind="stable")
    row = n * np.arange(len(target))[:, None]
    place = np.empty_like(states)
    place.reshape(-1)[states + row] = np.arange(n)
    ends = np.cumsum(np.bincount((kind + CLASSES * np.arange(len(target))[:, None]).ravel(), minlength=len(target) * CLASSES).reshape(-1, CLASSES), 1).tolist()
    targets = np.stack([kind + CLASSES * place, target - CLASSES * kind + CLASSES * (place + n)], 1)
    for s, p, e, t in zip(states, place, ends, targets):
        yield Order(s, p, [(c, slice(begin, end)) for c, (begin, end) in enumerate(zip([0, *e], e)) if begin < end], t)


class Outputs:
    """Both softmaxes of a window. The states have a last column of ones, for the biases."""

    def __init__(self, of_class: np.ndarray, of_word: np.ndarray, states: np.ndarray, order: Order):
        self.of_class, self.of_word, self.order = of_class, of_word, order
        self.states = states.take(order.states, 0)
        self.z = np.empty((2, len(states), CLASSES), np.float32)
        kinds, words = self.z
        np.dot(self.states, of_class, kinds)
        for c, at in order.classes:
            np.dot(self.states[at], of_word[c], words[at])

    def exponentials(self) -> tuple[np.ndarray, np.ndarray]:
        """exp(z) and its sums. Where a sum would leave the range of the numbers, z first loses the maximum of each softmax."""
        e = np.exp(self.z)
        total = e.reshape(-1, CLASSES) @ ONES
        if not (total.min() > 1e-30 and total.max() < 1e30):
            self.z -= self.z.max(2, keepdims=True)
            e = np.exp(self.z)
            total = e.reshape(-1, CLASSES) @ ONES
        return e, total

    def log_p(self) -> np.ndarray:
        """Natural log probability of each target."""
        total = np.log(self.exponentials()[1]).reshape(2, -1).sum(0)
        return self.z.reshape(-1)[self.order.targets].sum(0) - total[self.order.place]

    def back(self, class_grad: np.ndarray, word_grad: np.ndarray, scale: float = 1) -> np.ndarray:
        """Sets the gradients of the weights, times scale, and returns that of the states."""
        wrong, total = self.exponentials()
        wrong *= (np.float32(scale) / total).reshape(2, -1, 1)
        wrong.reshape(-1)[self.order.targets.reshape(-1)] -= np.float32(scale)
        kinds, words = wrong
        columns, to_states = self.states.T, self.of_word[:, :-1].transpose(0, 2, 1)
        np.dot(columns, kinds, class_grad)
        word_grad[:] = 0
        out = np.empty((len(words), HIDDEN), np.float32)
        for c, at in self.order.classes:
            own = words[at]
            np.dot(columns[:, at], own, word_grad[c])
            np.dot(own, to_states[c], out[at])
        out += kinds @ self.of_class[:-1].T
        return out.take(self.order.place, 0)


def with_biases(p: Params) -> tuple[np.ndarray, np.ndarray]:
    """The weights of the classes and of the words, each with its bias as the last row."""
    return np.concatenate([p["class"], p["class_bias"][None]]), np.concatenate([p["word"], p["word_bias"][:, None]], axis=1)


@np.errstate(over="ignore")
def outputs(p: Params, h: np.ndarray, target: np.ndarray, grads: Params | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target given its state; with grads, sets those of its weights and returns the states' gradient."""
    states = np.ones((len(h), HIDDEN + 1), np.float32)
    states[:, :-1] = h
    out = Outputs(*with_biases(p), states, *by_class(target[None]))
    log_p = out.log_p()
    if grads is None:
        return log_p, None
    of_class, of_word = np.empty((HIDDEN + 1, CLASSES), np.float32), np.empty((CLASSES, HIDDEN + 1, CLASSES), np.float32)
    back = out.back(of_class, of_word)
    grads |= {"class": of_class[:-1], "class_bias": of_class[-1], "word": of_word[:, :-1], "word_bias": of_word[:, -1]}
    return log_p, back


def streams(docs: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents one behind the other in lanes of about equal length.

    Returns the tokens (step by lane, the documents' end token where a lane is over), and the lane and
    first step of each document. Every document ends with the end token, which also starts the next.
    """
    free = [(0, lane) for lane in range(lanes)]
    lane_of, first = np.empty(len(docs), np.int64), np.empty(len(docs), np.int64)
    for i in sorted(range(len(docs)), key=lambda i: -len(docs[i])):
        first[i], lane_of[i] = free[0]
        heapq.heapreplace(free, (free[0][0] + len(docs[i]), free[0][1]))
    out = np.full((lanes, max(n for n, _ in free)), docs[0][-1], np.int32)
    for d, lane, at in zip(docs, lane_of, first):
        out[lane, at : at + len(d)] = d
    return np.ascontiguousarray(out.T), lane_of, first


def log_likelihoods(p: Params, docs: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each document's tokens, with one state from its first token to its last.

    The last token of every document is the end token.
    """
    if not docs:
        return np.zeros(0)
    x, lane, first = streams(docs, max(1, sum(map(len, docs)) // max(2048, *map(len, docs))))
    steps, lanes = x.shape
    end = docs[0][-1]
    log_p = np.zeros((steps + 1, lanes))
    h, before = np.zeros((lanes, HIDDEN), np.float32), np.full(lanes, end, np.int32)
    window = max(1, 16_000 // lanes)
    for begin in range(0, steps, window):
        states = []
        for t in range(begin, min(begin + window, steps)):
            h = step(p, before, h * (before != end)[:, None])[2]
            before = x[t]
            states.append(h)
        log_p[begin + 1 : begin + 1 + len(states)] = outputs(p, np.concatenate(states), x[begin : begin + len(states)].ravel())[0].reshape(-1, lanes)
    total = np.cumsum(log_p, axis=0)
    return total[first + [len(d) for d in docs], lane] - total[first, lane]


def descend(weights: np.ndarray, memory: np.ndarray, grad: np.ndarray, rate: float) -> None:
    """One update, in place; grad is overwritten."""
    by = grad * grad
    memory += by
    np.add(memory, 1e-8, by)
    np.sqrt(by, by)
    grad /= by
    grad *= rate
    weights -= grad


def windows(x: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bool], Order, np.ndarray, np.ndarray]]:
    """For every STEPS steps of x: the tokens read, where a document goes on (1) or begins (0), the steps at which any begins, the order of the targets, that of the tokens read and where each token begins in it."""
    read = np.concatenate([np.full_like(x[:1], end), x[:-1]])
    whole = len(x) - len(x) % STEPS
    for begin, stop, steps in [*((i, min(i + 16 * STEPS, whole), STEPS) for i in range(0, whole, 16 * STEPS)), (whole, len(x), len(x) - whole)]:
        if begin < stop:
            target, source = (a[begin:stop].reshape((stop - begin) // steps, -1) for a in (x, read))
            order = np.argsort(source.astype(np.int16), axis=1, kind="stable")
            in_order = np.take_along_axis(source, order, 1)
            new = np.diff(in_order, axis=1, prepend=-1) != 0
            source = source.reshape(len(source), steps, -1)
            goes_on = source != end
            for r, k, a, at, o, n in zip(source, goes_on.astype(np.float32), (~goes_on.all(2)).tolist(), by_class(target), order, new):
                yield r, k, a, at, o, np.flatnonzero(n)


@np.errstate(over="ignore")
def train(params: Params, docs: list[np.ndarray], memory: Params, rate: float = 0.15, lanes: int = 32) -> None:
    """Truncated backpropagation over the documents, in place; memory holds squared gradients.

    Documents too few for UPDATES updates are gone over again. States are kept as columns, one a lane.
    With F = 2 * gate - 1, old state h and proposed state g, the new state is (h - F h + g + F g) / 2. So
    the next step's products take these four as they are, and few operations are left in each step.
    """
    x, _, _ = streams(docs, lanes)
    x = np.tile(x, (ceil(UPDATES * STEPS / len(x)), 1))
    end = docs[0][-1]
    pack = lambda p: np.concatenate([p["gate"].ravel(), p["state"].ravel(), *(w.ravel() for w in with_biases(p))])
    cuts = np.cumsum([HIDDEN**2, HIDDEN**2, (HIDDEN + 1) * CLASSES])
    named = lambda flat: [a.reshape(s) for a, s in zip(np.split(flat, cuts), [(HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN + 1, CLASSES), (CLASSES, HIDDEN + 1, CLASSES)])]
    table, squares, flat, held = params["input"].copy(), memory["input"].copy(), pack(params), pack(memory)
    grad = np.empty_like(flat)
    (gate, state, of_class, of_word), (gate_grad, state_grad, class_grad, word_grad) = named(flat), named(grad)

    one, none = np.eye(HIDDEN, dtype=np.float32), np.zeros((HIDDEN, HIDDEN), np.float32)
    signs = np.array([0.25, -0.25, 0.25, 0.25], np.float32)[:, None]
    to_gate = np.block([[none, none, none, none, one / 2], [one / 2, -one / 2, one / 2, one / 2, none]])
    to_state, to_old = np.concatenate([one, none, none, none], axis=1), np.concatenate([none, none, one, none, one, one], axis=1)
    # Each step's rows: the token's part of the gate and of the state, F, h, F h, g, F g. The first step is the one before the window.
    rows = np.zeros((STEPS + 1, 7, HIDDEN, lanes), np.float32)
    flat_rows = rows.reshape(-1, lanes)
    size = 7 * HIDDEN
    forward = [(flat_rows[i - 4 * HIDDEN : i + HIDDEN], flat_rows[i + 2 * HIDDEN : i + 4 * HIDDEN], flat_rows[i + HIDDEN : i + 5 * HIDDEN], *rows[i // size, 2:]) for i in range(size, len(flat_rows), size)]
    # Each step's gradients: of the gate's argument, of the proposed state's argument and of h, through the new state; of the
    # gate's argument and of h, through the gated state; then the gradient that the outputs give the step before.
    parts = np.zeros((STEPS, 6, HIDDEN, lanes), np.float32)
    by = np.empty((5, STEPS, HIDDEN, lanes), np.float32)  # what they are multiplied by
    backward = [(by[:3, i], p[:3], p[1], by[3:, i], p[3:5], p.reshape(-1, lanes)) for i, p in enumerate(parts)]
    d, through = np.empty((2, HIDDEN, lanes), np.float32)
    states = np.ones((STEPS, lanes, HIDDEN + 1), np.float32)

    dot, multiply, tanh = np.dot, np.multiply, np.tanh  # looked up once: the loops over the steps are short
    for read, keep, anew, at, order, first in windows(x, end):
        n = len(read)
        rows[1 : n + 1, :2] = table.take(read, 0).transpose(0, 2, 1).reshape(n, 2, HIDDEN, lanes)
        np.multiply(gate.T[:, None], signs, to_gate[:HIDDEN, : 4 * HIDDEN].reshape(HIDDEN, 4, HIDDEN))
        np.multiply(state.T[:, None], 0.5, to_state[:, 2 * HIDDEN :].reshape(HIDDEN, 2, HIDDEN))
        to_old[:, :HIDDEN] = to_old[:, 3 * HIDDEN : 4 * HIDDEN] = gate
        for new_docs, k, (before, gate_and_old, gated, f, h, fh, g, fg) in zip(anew, keep, forward):
            if new_docs:
                before = before.copy()
                before[: 4 * HIDDEN] *= k
            dot(to_gate, before, gate_and_old)
            tanh(f, f)
            multiply(f, h, fh)
            dot(to_state, gated, g)
            tanh(g, g)
            multiply(f, g, fg)
        f, h, _, g = rows[1 : n + 1, 2:6].transpose(1, 0, 2, 3).copy()
        change = g - h
        new = f * change
        new += g
        new += h
        new *= 0.5
        states[:n, :, :-1] = new.transpose(0, 2, 1)
        back = Outputs(of_class, of_word, states[:n].reshape(-1, HIDDEN + 1), at).back(class_grad, word_grad, 1 / read.size).reshape(n, lanes, HIDDEN).transpose(0, 2, 1)

        to_slope, to_new, stays, to_slope_gated, taken = by[:, :n]
        np.multiply(f, 0.5, taken)
        taken += 0.5
        np.subtract(1, taken, stays)
        np.multiply(taken, stays, f)
        np.multiply(change, f, to_slope)
        np.multiply(h, f, to_slope_gated)
        np.multiply(g, g, g)
        np.subtract(1, g, g)
        np.multiply(g, taken, to_new)
        parts[1:n, 5] = back[:-1]
        d[:] = back[-1]
        for new_docs, k, (by_new, of_new, dg, by_gated, of_gated, old) in zip(anew[::-1], keep[::-1], backward[n - 1 :: -1]):
            multiply(by_new, d, of_new)
            dot(state, dg, through)
            multiply(by_gated, through, of_gated)
            if new_docs:
                old = old.copy()
                old[: 5 * HIDDEN] *= k
            dot(to_old, old, d)
        parts[:n, 0] += parts[:n, 3]
        arguments = parts[:n, :2].reshape(n, 2 * HIDDEN, lanes).transpose(0, 2, 1).copy()
        both = (rows[1 : n + 1, 3:5].reshape(n, 2 * HIDDEN, lanes) @ arguments).sum(0)
        gate_grad[:] = both[:HIDDEN, :HIDDEN]
        np.multiply(both[:HIDDEN, HIDDEN:] + both[HIDDEN:, HIDDEN:], 0.5, state_grad)
        # Only tokens that were read have a gradient. Two numbers are added up at once, as one complex number.
        in_order = arguments.reshape(-1, 2 * HIDDEN).take(order, 0)
        sums = np.add.reduceat(in_order.view(np.complex64), first, 0).view(np.float32)
        tokens = read.reshape(-1)[order[first]]
        own, own_squares = table.take(tokens, 0), squares.take(tokens, 0)
        descend(own, own_squares, sums, rate)
        table[tokens], squares[tokens] = own, own_squares
        descend(flat, held, grad, rate)
        rows[0] = rows[n]
    for p, inputs, packed in ((params, table, flat), (memory, squares, held)):
        gate, state, of_class, of_word = named(packed)
        p.update({"input": inputs, "gate": gate, "state": state, "class": of_class[:-1], "class_bias": of_class[-1], "word": of_word[:, :-1], "word_bias": of_word[:, -1]})
