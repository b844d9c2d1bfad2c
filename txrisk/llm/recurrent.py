"""A gated recurrent language model in numpy with a class-factored softmax.

The state first predicts the class of the next word and then the word within
its class. Words are numbered by falling frequency; WORDS of them are in
classes of CLASS_SIZE neighbours, and one last class stands for all rarer
words. Output biases start as log frequencies, so the untrained model is the
unigram model and training only adds what the context tells.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
CLASS_SIZE = 64
CLASSES = 64
WORDS = CLASS_SIZE * CLASSES
RARE, START = WORDS, WORDS + 1
WINDOW = 32
# Streams that are trained on side by side; fewer words have fewer, so that they give enough steps.
STREAMS = 128
# Texts of similar length that are scored together; their states fit a processor's cache.
SIDE_BY_SIDE = 512
EMPTY = -1e9


def chosen(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each row's target, and the probabilities times their sum in each row.

    Logits start as log frequencies and stay far below where float32 overflows.
    """
    weights = np.exp(logits)
    return logits[np.arange(len(targets)), targets] - np.log(weights.sum(axis=1)), weights


def slope_of(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The gradient of the negative log-probability by the logits."""
    weights /= weights.sum(axis=1, keepdims=True)
    weights[np.arange(len(targets)), targets] -= 1
    return weights


class GatedModel:
    """Parameters, forward steps and training by truncated backpropagation."""

    def __init__(self, counts: np.ndarray, rare_count: float):
        """``counts`` are those of the most frequent words, at most WORDS of them."""
        random = np.random.default_rng(0)
        known = np.zeros(WORDS)
        total = max(1.0, float(counts.sum()) + rare_count)
        known[:len(counts)] = counts / total
        with np.errstate(divide="ignore"):
            words = np.maximum(np.log(known), EMPTY)
            classes = np.maximum(np.log(np.append(known.reshape(CLASSES, -1).sum(axis=1), max(rare_count, 1.0) / total)), EMPTY)
        size = (HIDDEN, 3 * HIDDEN)
        self.parameters = {
            "inputs": random.normal(0, 0.1, (WORDS + 2, 3 * HIDDEN)), "state": random.normal(0, 0.15, size),
            "classes": np.zeros((HIDDEN, CLASSES + 1)), "class_bias": classes,
            "words": np.zeros((CLASSES, HIDDEN, CLASS_SIZE)), "word_bias": words.reshape(CLASSES, -1)}
        self.parameters = {name: value.astype(np.float32) for name, value in self.parameters.items()}
        # Sums of squared gradients, by which training shortens its steps.
        self.squares = {name: np.full_like(value, 1e-3) for name, value in self.parameters.items()}

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([value.ravel() for value in self.parameters.values()])

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the reset gate, update gate, candidate and recurrent part behind it."""
        given, carried = self.parameters["inputs"][words], state @ self.parameters["state"]
        gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])))
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(given[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
        return candidate + update * (state - candidate), reset, update, candidate, carried[:, 2 * HIDDEN:]

    def log_probabilities(self, states: np.ndarray, words: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural logs of the probability of each word, RARE standing for its whole class.

        With ``slopes``, adds the gradients of the negative sum to it, that by
        the states under the name "states".
        """
        p = self.parameters
        groups = np.minimum(words // CLASS_SIZE, CLASSES)
        result, weights = chosen(states @ p["classes"] + p["class_bias"], groups)
        if slopes is not None:
            error = slope_of(weights, groups)
            slopes["classes"], slopes["class_bias"] = states.T @ error, error.sum(axis=0)
            slopes["states"] = error @ p["classes"].T
            slopes["words"], slopes["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
        order = np.argsort(groups, kind="stable")
        borders = np.searchsorted(groups[order], np.arange(CLASSES + 1))
        for group, (start, end) in enumerate(zip(borders, borders[1:])):
            if start == end:
                continue
            own = order[start:end]
            places = words[own] % CLASS_SIZE
            logs, weights = chosen(states[own] @ p["words"][group] + p["word_bias"][group], places)
            result[own] += logs
            if slopes is not None:
                error = slope_of(weights, places)
                slopes["words"][group], slopes["word_bias"][group] = states[own].T @ error, error.sum(axis=0)
                slopes["states"][own] += error @ p["words"][group].T
        return result

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, goes_on: np.ndarray,
               state: np.ndarray) -> tuple[float, np.ndarray, dict]:
        """(loss, last state, gradients) of one window; rows are steps, columns streams.

        ``goes_on`` is 0 where a new document starts and the state is cleared.
        """
        steps = []
        for words, kept in zip(inputs, goes_on):
            state = state * kept[:, None]
            steps.append((state, *self.step(words, state)))
            state = steps[-1][1]
        found: dict = {}
        loss = -self.log_probabilities(np.concatenate([s[1] for s in steps]), targets.ravel(), found).sum()
        outer = found.pop("states").reshape(len(inputs), -1, HIDDEN)
        found["state"], found["inputs"] = np.zeros_like(self.parameters["state"]), np.zeros_like(self.parameters["inputs"])
        later, by_inputs = np.zeros_like(state), np.zeros((*inputs.shape, 3 * HIDDEN), state.dtype)
        for at in range(len(steps) - 1, -1, -1):
            before, _, reset, update, candidate, carried = steps[at]
            slope = outer[at] + later
            by_candidate = slope * (1 - update) * (1 - candidate * candidate)
            by_update = slope * (before - candidate) * update * (1 - update)
            by_reset = by_candidate * carried * reset * (1 - reset)
            by_carried = np.concatenate([by_reset, by_update, by_candidate * reset], axis=1)
            by_inputs[at] = np.concatenate([by_reset, by_update, by_candidate], axis=1)
            found["state"] += before.T @ by_carried
            later = (slope * update + by_carried @ self.parameters["state"].T) * goes_on[at][:, None]
        order = np.argsort(inputs, axis=None, kind="stable")
        words, starts = np.unique(inputs.ravel()[order], return_index=True)
        found["inputs"][words] = np.add.reduceat(by_inputs.reshape(-1, 3 * HIDDEN)[order], starts)
        return float(loss), state, found

    def train(self, texts: list[np.ndarray], rate: float = 0.05) -> float:
        """Fit to texts of word numbers in one pass; returns the mean loss per word.

        The texts are laid in a row and cut into parallel streams, the last one
        filled up from the start. Gradients reach back over one window, and the
        state is carried to the next. Later calls go on with smaller steps.
        """
        words = np.concatenate(texts)
        streams = min(STREAMS, 1 + int(len(words) ** 0.5) // 6)
        length = -(-len(words) // streams)
        starts = np.zeros(len(words), bool)
        starts[np.cumsum([0] + [len(text) for text in texts[:-1]])] = True
        before = np.where(starts, START, np.roll(words, 1))
        targets, inputs, goes_on = (np.resize(x, (streams, length)).T for x in (words, before, (~starts).astype(np.float32)))
        state, total = np.zeros((streams, HIDDEN), np.float32), 0.0
        for at in range(0, length, WINDOW):
            window = slice(at, at + WINDOW)
            loss, state, found = self.slopes(inputs[window], targets[window], goes_on[window], state)
            total += loss
            for name, slope in found.items():
                slope /= targets[window].size
                self.squares[name] += slope * slope
                self.parameters[name] -= rate * slope / np.sqrt(self.squares[name])
        return total / (length * streams)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log-probability of each whole text, read from start to end."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        result = np.zeros(len(texts))
        for at in range(0, len(order), SIDE_BY_SIDE):
            some = order[at:at + SIDE_BY_SIDE]
            result[some] = self.score_together([texts[i] for i in some])
        return result

    def score_together(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores of texts in falling order of length; the state is carried from window to window."""
        lengths = np.array([len(text) for text in texts])
        state, totals = np.zeros((len(texts), HIDDEN), np.float32), np.zeros(len(texts))
        last = np.full(len(texts), START)
        for at in range(0, lengths.max(initial=0), WINDOW):
            active = int((lengths > at).sum())
            window = np.full((WINDOW, active), START)
            for column, text in enumerate(texts[:active]):
                part = text[at:at + WINDOW]
                window[:len(part), column] = part
            states, targets, rows = [], [], []
            for step, words in enumerate(window):
                active = int((lengths > at + step).sum())
                if not active:
                    break
                state = self.step(last[:active], state[:active])[0]
                last = words
                states.append(state)
                targets.append(words[:active])
                rows.append(np.arange(active))
            logs = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(np.concatenate(rows), logs, len(texts))
        return totals


def model_of(flat: np.ndarray) -> GatedModel:
    """A model with the parameters that ``flat`` returned, ready to be trained further."""
    model, at = GatedModel(np.zeros(0), 0.0), 0
    for name, value in model.parameters.items():
        model.parameters[name] = flat[at:at + value.size].reshape(value.shape).copy()
        at += value.size
    return model
