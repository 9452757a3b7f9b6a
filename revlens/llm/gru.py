"""Gated recurrent network over a fixed vocabulary, in numpy.

The output softmax has two factors: the class of the next token, then the token within
its class. Tokens 0 to V-1 are words in classes of equal size; token V stands for any
other word, token V+1 for the end of a text, and each of these is a class of its own.
"""

from __future__ import annotations

import numpy as np

STATE = 32
CLASS_WORDS = 64
WINDOW, LONGEST_WINDOW = 16, 256
#: Exponents up to this size, and sums of their powers, stay within single precision.
LARGEST_EXPONENT = 80
#: Texts trained side by side, tokens between two changes of the weights, and the rate of change.
BATCH, CHANGE, RATE = 128, 1024, 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Network:
    """Weights are views of one vector, ``flat``, so that networks can be averaged."""

    def __init__(self, counts: np.ndarray, flat: np.ndarray | None = None):
        """``counts`` of the V words, of other words, and of ends; they give the first guess."""
        self.words = len(counts) - 2
        self.classes = -(-self.words // CLASS_WORDS)
        shapes = {"enter": (self.words + 2, 3 * STATE), "carry": (STATE, 3 * STATE), "gate": (3 * STATE,),
                  "to_class": (STATE, self.classes + 2), "class_bias": (self.classes + 2,),
                  "to_word": (self.classes * CLASS_WORDS, STATE), "word_bias": (self.classes * CLASS_WORDS,)}
        size = sum(int(np.prod(s)) for s in shapes.values())
        fresh = flat is None
        self.flat = np.zeros(size, np.float32) if fresh else flat.astype(np.float32)
        begin = 0
        for name, shape in shapes.items():
            end = begin + int(np.prod(shape))
            setattr(self, name, self.flat[begin:end].reshape(shape))
            begin = end
        if fresh:
            random = np.random.default_rng(1)
            self.enter[:] = random.standard_normal(self.enter.shape) * 0.1
            self.carry[:] = random.standard_normal(self.carry.shape) / STATE**0.5
            self.gate[:STATE] = 1
            logs = np.full(self.classes * CLASS_WORDS, -30.0)
            logs[:self.words] = np.log(counts[:-2] + 0.1)
            self.word_bias[:] = logs
            sums = np.append(np.exp(logs).reshape(-1, CLASS_WORDS).sum(1), counts[-2:] + 0.1)
            self.class_bias[:] = np.log(sums / sums.sum())

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.words, tokens // CLASS_WORDS, tokens - self.words + self.classes)

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state and the gates that led to it."""
        return self._step(self.enter.take(tokens, axis=0) + self.gate, state)

    def _step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        held = state @ self.carry
        given[:, :2 * STATE] += held[:, :2 * STATE]
        keep_reset = _sigmoid(given[:, :2 * STATE])
        keep, reset, inner = keep_reset[:, :STATE], keep_reset[:, STATE:], held[:, 2 * STATE:]
        new = reset * inner
        new += given[:, 2 * STATE:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, new, inner

    def _softmax(self, logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of the targets, and all probabilities."""
        if logits.size and max(logits.max(), -logits.min()) > LARGEST_EXPONENT:
            logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= 1 / (logits @ np.ones((logits.shape[1], 1), np.float32))
        return np.log(logits[np.arange(len(target)), target] + 1e-30), logits

    def outputs(self, states: np.ndarray, tokens: np.ndarray, grad: Network | None = None):
        """Log-probability of each token after each state; with ``grad``, also the slope of their sum by state."""
        group = self.classes_of(tokens)
        logs, share = self._softmax(states @ self.to_class + self.class_bias, group)
        slope = None
        if grad is not None:
            share *= -1
            share[np.arange(len(group)), group] += 1
            grad.to_class += states.T @ share
            grad.class_bias += share.sum(0)
            slope = share @ self.to_class.T
        # Rows of one class lie together, so that only the products go class by class.
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.classes + 1))
        order = order[:edges[-1]]
        own = [(slice(edges[k], edges[k + 1]), slice(k * CLASS_WORDS, (k + 1) * CLASS_WORDS))
               for k in np.flatnonzero(np.diff(edges)).tolist()]
        near, inner = states[order], tokens[order] % CLASS_WORDS
        logits = np.empty((len(order), CLASS_WORDS), np.float32)
        for rows, words in own:
            np.matmul(near[rows], self.to_word[words].T, out=logits[rows])
            logits[rows] += self.word_bias[words]
        more, share = self._softmax(logits, inner)
        logs[order] += more
        if grad is not None:
            share *= -1
            share[np.arange(len(order)), inner] += 1
            back = np.empty_like(near)
            for rows, words in own:
                grad.to_word[words] += share[rows].T @ near[rows]
                grad.word_bias[words] += share[rows].sum(0)
                np.matmul(share[rows], self.to_word[words], out=back[rows])
            slope[order] += back
        return logs, slope

    def slopes(self, before: np.ndarray, tokens: np.ndarray, state: np.ndarray, grad: Network) -> np.ndarray:
        """Add the slopes of the log-probability of a window to ``grad``; returns the state after it.

        ``before`` and ``tokens`` have a column per step: the token read and the one to predict,
        -1 behind the end of a text. Slopes stop at the start of the window.
        """
        kept, given = [], self.enter.take(np.maximum(before.T, 0), axis=0)
        given += self.gate
        for t in range(tokens.shape[1]):
            after, *gates = self._step(given[t], state)
            kept.append((state, after, *gates))
            state = after
        after = np.stack([k[1] for k in kept], 1).reshape(-1, STATE)
        real = np.flatnonzero(tokens.ravel() >= 0)
        slope = np.zeros_like(after)
        slope[real] = self.outputs(after[real], tokens.ravel()[real], grad)[1]
        slope = slope.reshape(len(tokens), -1, STATE)
        held, _, keep, reset, new, inner = (np.stack(x) for x in zip(*kept, strict=True))
        # What each gate passes back of the slope at its step.
        other = 1 - keep
        by_keep, by_new, by_reset = (held - new) * keep * other, other * (1 - new * new), inner * reset * (1 - reset)
        back, carry = np.zeros_like(state), np.ascontiguousarray(self.carry.T)
        entered, to_new = np.empty((*held.shape[:2], 3 * STATE), np.float32), np.empty_like(held)
        for t in range(len(held) - 1, -1, -1):
            back += slope[:, t]
            gates, own = entered[t], np.multiply(back, by_new[t], out=to_new[t])
            np.multiply(back, by_keep[t], out=gates[:, :STATE])
            np.multiply(own, by_reset[t], out=gates[:, STATE:2 * STATE])
            np.multiply(own, reset[t], out=gates[:, 2 * STATE:])
            back *= keep[t]
            back += gates @ carry
        grad.carry += held.reshape(-1, STATE).T @ entered.reshape(-1, 3 * STATE)
        entered[:, :, 2 * STATE:] = to_new
        # Slopes of the tokens read, added up per token before they are stored.
        entered, read = entered.reshape(-1, 3 * STATE), np.maximum(before.T.ravel(), 0)
        order = np.argsort(read, kind="stable")
        first = np.flatnonzero(np.diff(read[order], prepend=-1))
        grad.enter[read[order[first]]] += np.add.reduceat(entered[order], first, axis=0)
        grad.gate += entered.sum(0)
        return state

    def train(self, tokens: np.ndarray, first: np.ndarray, rate: float = RATE, batch: int = BATCH) -> None:
        """One pass over whole texts; text i has the tokens from ``first[i]``, and ends with its end token.

        ``batch`` texts advance together in windows, the state of each carried from one to the next.
        Where one ends, the next text takes its place, the longest first. Weights change whenever the
        windows since the last change hold ``CHANGE`` tokens. Each token weighs the same in the slopes.
        """
        counts = np.zeros(self.words + 2)
        grad, seen, steps = Network(counts, np.zeros_like(self.flat)), 0, 0
        mean, square, spare = (np.zeros_like(self.flat) for _ in range(3))
        order = np.argsort(-np.diff(first), kind="stable")
        begins, stops, taken = first[:-1][order], first[1:][order], min(batch, len(order))
        begin, stop = begins[:taken].copy(), stops[:taken].copy()
        state = np.zeros((len(begin), STATE), np.float32)
        while len(begin):
            # The few longest texts, left alone at the end, advance in longer windows of as many tokens.
            window = min(WINDOW * max(1, min(batch, BATCH) // len(begin)), LONGEST_WINDOW)
            at = begin[:, None] + np.arange(-1, window)
            some = tokens[np.clip(at, 0, len(tokens) - 1)]  # before a text stands the end of another
            some[at < 0] = self.words + 1
            some[at >= stop[:, None]] = -1
            state = self.slopes(some[:, :-1], some[:, 1:], state, grad)
            seen += int(np.minimum(stop - begin, window).sum())
            begin += window
            done = np.flatnonzero(begin >= stop)
            new = np.arange(taken, min(taken + len(done), len(order)))
            fresh, over = done[:len(new)], done[len(new):]
            begin[fresh], stop[fresh], state[fresh] = begins[new], stops[new], 0
            taken += len(new)
            if len(over):
                begin, stop, state = np.delete(begin, over), np.delete(stop, over), np.delete(state, over, 0)
            if seen < CHANGE and len(begin):
                continue
            # Adam's rule, in place.
            slope, steps = grad.flat, steps + 1
            slope /= max(seen, CHANGE)
            mean *= 0.9
            mean += np.multiply(slope, 0.1, out=spare)
            square *= 0.99
            slope *= slope
            slope *= 0.01
            square += slope
            np.sqrt(square, out=spare)
            spare += 1e-6 * (1 - 0.99**steps) ** 0.5
            np.divide(mean, spare, out=spare)
            spare *= rate * (1 - 0.99**steps) ** 0.5 / (1 - 0.9**steps)
            self.flat += spare
            slope[:] = 0
            seen = 0

    def score(self, tokens: np.ndarray, first: np.ndarray, together: int = 8192) -> np.ndarray:
        """Log-probability of each token of whole texts; text i has those from ``first[i]``, and ends with its end token.

        Texts advance together, each with its own state. Outputs follow whenever ``together`` states have gathered.
        """
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        begins, counts = first[:-1][order], counts[order]
        out = np.zeros(len(tokens), np.float32)
        read, state = np.full(len(begins), self.words + 1), np.zeros((len(begins), STATE), np.float32)
        states, rows, waiting = [], [], 0
        for t in range(int(counts[0]) if len(counts) else 0):
            active = int(np.searchsorted(-counts, -t, "left"))
            state = self.step(read[:active], state[:active])[0]
            states.append(state)
            rows.append(begins[:active] + t)
            read = tokens[rows[-1]]
            waiting += active
            if waiting >= together or t + 1 == counts[0]:
                at = np.concatenate(rows)
                out[at] = self.outputs(np.concatenate(states), tokens[at])[0]
                states, rows, waiting = [], [], 0
        return out
