"""A gated recurrent network over tokens, in NumPy, with a softmax factored by class.

The network reads one token number per step.  From its state it predicts the next
token's class and, by a second softmax among the tokens of that class, the token.  Texts of any
length run side by side in lanes; where a text ends, the next one starts in its lane with
a fresh state.  Work is done in windows of steps, and the state at a window's end is
where the next window starts, so a text's likelihood covers all of it.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
"""Steps that are worked on at once, and through which training follows the error back."""
SCORED_AT_ONCE = 8192
"""States from which likelihoods are worked out together, however few lanes are left."""
SEGMENT = 16 * WINDOW
"""Tokens that training reads in a row; the next ones of a longer text are learned beside them."""


def into_lanes(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place texts in up to ``most`` lanes, longest first, each time in the shortest lane.

    Gives the lane and the first step of each text, and the steps of each lane, longest first.
    """
    ends = np.zeros(max(1, min(most, len(lengths))), dtype=np.int64)
    lane, start = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        lane[i] = ends.argmin()
        start[i] = ends[lane[i]]
        ends[lane[i]] += lengths[i]
    order = np.argsort(-ends, kind="stable")
    return np.argsort(order)[lane], start, ends[order]


def _sigmoid_of_twice(x: np.ndarray) -> np.ndarray:
    """The logistic function of 2 * ``x``, written over ``x``."""
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _thirds(weight: np.ndarray) -> list[np.ndarray]:
    """The columns for the reset gate, the update gate and the candidate, each in one piece of memory."""
    return [np.ascontiguousarray(part) for part in np.split(weight, 3, axis=1)]


def _log_chance(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of the softmax of each column at its target; ``scores`` is written over."""
    scores -= scores.max(axis=0)
    found = scores[target, np.arange(len(target))]
    return found - np.log(np.exp(scores, out=scores).sum(axis=0))


def _softmax_error(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gradient of each column's loss by its scores: the softmax, less one at the target; written over ``scores``."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    scores[target, np.arange(len(target))] -= 1
    return scores


class RecurrentModel:
    """Gates and candidate from the token read (``read``) and the state (``state``); output weights
    ``out`` for classes and ``token`` for the tokens within their class.

    ``class_of`` gives each token's class and ``share`` how much of its class it makes up,
    which is its probability there where the state says nothing.
    """

    def __init__(self, class_of: np.ndarray, share: np.ndarray, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        classes, self.hidden = int(class_of.max()) + 1, hidden
        self.class_of, self.log_share = class_of.astype(np.int16), np.log(share).astype(np.float32)
        self.members = [np.flatnonzero(class_of == c) for c in range(classes)]
        self.place = np.zeros(len(class_of), dtype=np.int64)
        for members in self.members:
            self.place[members] = np.arange(len(members))
        self.weights = {
            "token": np.zeros((len(class_of), hidden)),
            "read": rng.normal(0, 0.1, (len(class_of), 3 * hidden)),
            "state": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
            "out": rng.normal(0, 0.1, (hidden, classes)),
            "bias": np.zeros(classes),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.start_learning()

    def start_learning(self) -> None:
        """Forget the running means of the gradients and their squares, and the steps taken."""
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.steps = 0

    def run(self, read: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: bool = False):
        """States after each step of a window (steps x lanes); with ``keep``, also what training needs."""
        *read_gates, read_new = _thirds(self.weights["read"])
        *state_gates, state_new = _thirds(self.weights["state"])
        # both gates are worked out in one go, from half the weights
        state_gates = np.stack(state_gates) * 0.5
        to_gates, to_new = (np.stack(read_gates) * 0.5).take(read, axis=1), read_new.take(read, axis=0)
        states = np.empty((*read.shape, self.hidden), dtype=np.float32)
        kept, starts = [], fresh.any(axis=1)
        for t in range(len(read)):
            if starts[t]:
                state = state * ~fresh[t, :, None]
            gates = state @ state_gates
            gates += to_gates[:, t]
            reset, update = _sigmoid_of_twice(gates)
            new = (reset * state) @ state_new
            new += to_new[t]
            np.tanh(new, out=new)
            if keep:
                kept.append((state, reset, update, new))
            state = state + update * (new - state)
            states[t] = state
        return states, kept

    def by_class(self, states: np.ndarray, target: np.ndarray):
        """The steps in the order of their target's class, and their states and targets in that order."""
        order = np.argsort(self.class_of[target], axis=None, kind="stable")
        return order, states.reshape(-1, self.hidden).take(order, axis=0), target.take(order)

    def within_classes(self, states: np.ndarray, target: np.ndarray):
        """For each class of several tokens: the steps whose target is in it, its tokens, their scores
        (tokens x steps), and the target's place among them.  Steps come in the order of ``by_class``."""
        ends = np.searchsorted(self.class_of[target], np.arange(len(self.members) + 1))
        place = self.place[target]
        for c in np.flatnonzero(np.diff(ends)):
            steps, members = slice(ends[c], ends[c + 1]), self.members[c]
            if len(members) > 1:
                scores = self.weights["token"].take(members, axis=0) @ states[steps].T
                scores += self.log_share[members, None]
                yield steps, members, scores, place[steps]

    def class_scores(self, states: np.ndarray) -> np.ndarray:
        """Score of each class (classes x steps)."""
        scores = self.weights["out"].T.copy() @ states.T
        scores += self.weights["bias"][:, None]
        return scores

    def log_likelihood(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target token: of its class, and of the token within it."""
        order, states, tokens = self.by_class(states, target)
        chance = _log_chance(self.class_scores(states), self.class_of[tokens])
        for steps, _, scores, place in self.within_classes(states, tokens):
            chance[steps] += _log_chance(scores, place)
        found = np.empty_like(chance)
        found[order] = chance
        return found.reshape(target.shape)

    def gradients(self, read, target, fresh, used, state):
        """Gradients of the mean loss over one window, and the state at its end."""
        h, w = self.hidden, self.weights
        states, kept = self.run(read, fresh, state, keep=True)
        order, flat, tokens = self.by_class(states, target)
        weight = used.take(order) / max(1, used.sum())
        error = _softmax_error(self.class_scores(flat), self.class_of[tokens])
        error *= weight
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["out"], found["bias"] = (error @ flat).T, error.sum(axis=1)
        from_output = error.T @ w["out"].T
        for steps, members, scores, place in self.within_classes(flat, tokens):
            error = _softmax_error(scores, place)
            error *= weight[steps]
            found["token"][members] = error @ flat[steps]
            from_output[steps] += error.T @ w["token"].take(members, axis=0)
        from_output = from_output.take(np.argsort(order, kind="stable"), axis=0).reshape(states.shape)
        later = np.zeros_like(state)
        to_input = np.empty((*read.shape, 3 * h), dtype=np.float32)
        back_reset, back_update, back_new = (part.T.copy() for part in _thirds(w["state"]))
        starts = fresh.any(axis=1)
        for t in reversed(range(len(read))):
            before, reset, update, new = kept[t]
            error = from_output[t] + later
            step = error * update
            to_new = step * (1 - new * new)
            through = to_new @ back_new
            through *= reset
            to_reset = through * before * (1 - reset)
            to_update = step * (new - before) * (1 - update)
            to_input[t, :, :h], to_input[t, :, h : 2 * h], to_input[t, :, 2 * h :] = to_reset, to_update, to_new
            later = error - step + through + to_reset @ back_reset + to_update @ back_update
            if starts[t]:
                later *= ~fresh[t, :, None]
        # the weights are the same at every step, so their gradients are summed over all steps at once
        to_input = to_input.reshape(-1, 3 * h)
        before, reset = (np.concatenate([k[i] for k in kept]) for i in (0, 1))
        found["state"][:, : 2 * h] = before.T @ to_input[:, : 2 * h]
        found["state"][:, 2 * h :] = (reset * before).T @ to_input[:, 2 * h :]
        order = np.argsort(read, axis=None, kind="stable")
        tokens, starts = np.unique(read.take(order), return_index=True)
        found["read"][tokens] = np.add.reduceat(to_input.take(order, axis=0), starts)
        return found, states[-1]

    def train(self, texts: list[np.ndarray], passes: int = 4, rate: float = 0.01, lanes: int = 64) -> None:
        """Truncated back-propagation with Adam over texts of token numbers, each ending with token 0.

        Long texts are learned in segments side by side, so that no lane runs on alone; each
        starts with the token before it and a fresh state.  A further call goes on where
        the last one ended.
        """
        if not texts:
            return
        cuts = [(text, i) for text in texts for i in range(0, len(text), SEGMENT)]
        read, target, fresh, used, (lane, start, ends) = self._laid_out([text[i : i + SEGMENT] for text, i in cuts], lanes)
        read[start, lane] = [text[i - 1] if i else 0 for text, i in cuts]
        for _ in range(passes):
            state = np.zeros((read.shape[1], self.hidden), dtype=np.float32)
            for start in range(0, len(read), WINDOW):
                part = slice(start, start + WINDOW), slice(np.count_nonzero(ends > start))  # lanes that have not ended
                found, state = self.gradients(read[part], target[part], fresh[part], used[part], state[part[1]])
                self.steps += 1
                weight = used[part].sum() / (WINDOW * read.shape[1])  # the last windows hold few lanes, and count for less
                for k, g in found.items():
                    g = np.clip(g, -1, 1) * weight
                    self.mean[k] += 0.1 * (g - self.mean[k])
                    self.square[k] += 0.001 * (g * g - self.square[k])
                    change = self.mean[k] / (1 - 0.9**self.steps) / (np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8)
                    self.weights[k] -= np.float32(rate / (1 + self.steps / 300)) * change

    def _laid_out(self, texts, most):
        lane, start, ends = into_lanes(np.array([len(t) for t in texts]), most)
        target = np.zeros((ends[0], len(ends)), dtype=np.int32)
        read, fresh, used = np.zeros_like(target), np.zeros(target.shape, dtype=bool), np.zeros(target.shape, dtype=np.float32)
        for text, column, first in zip(texts, lane, start, strict=True):
            target[first : first + len(text), column] = text
            read[first + 1 : first + len(text), column] = text[:-1]
            fresh[first, column] = True
            used[first : first + len(text), column] = 1
        return read, target, fresh, used, (lane, start, ends)

    def score(self, texts: list[np.ndarray], lanes: int = 256) -> np.ndarray:
        """Natural log-likelihood of each whole text of token numbers."""
        if not texts:
            return np.zeros(0)
        read, target, fresh, used, (lane, start, ends) = self._laid_out(texts, lanes)
        state = np.zeros((read.shape[1], self.hidden), dtype=np.float32)
        total = np.zeros((len(read) + 1, read.shape[1]))
        waiting: list[tuple] = []
        for first in range(0, len(read), WINDOW):
            part = slice(first, first + WINDOW), slice(np.count_nonzero(ends > first))
            states, _ = self.run(read[part], fresh[part], state[part[1]])
            state = states[-1]
            waiting.append((part, states.reshape(-1, self.hidden)))
            if sum(len(s) for _, s in waiting) >= SCORED_AT_ONCE or first + WINDOW >= len(read):
                found = self.log_likelihood(np.concatenate([s for _, s in waiting]), np.concatenate([target[p].ravel() for p, _ in waiting]))
                for (rows, columns), states in waiting:
                    here = used[rows, columns]
                    total[rows.start + 1 : rows.start + 1 + len(here), columns] = found[: len(states)].reshape(here.shape) * here
                    found = found[len(states) :]
                waiting = []
        total = np.cumsum(total, axis=0)
        return total[start + np.array([len(t) for t in texts]), lane] - total[start, lane]
