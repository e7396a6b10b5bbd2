"""A maximum-entropy model of the next word, with hashed features and a softmax factored by classes.

Given the words before it, a word is predicted in two steps: its class, then the word among its class.
Frequent words are dealt to ``WORD_CLASSES`` classes of ``WIDTH`` words by frequency; every other word
belongs to one of ``ENDING_CLASSES`` classes by its last letters, where words share the class in
proportion to their counts, and words never seen in training share a small part. So every sequence of words has a
probability, and those of all next words sum to 1.

Each step is a softmax over ``WIDTH`` outcomes. Its scores are the logarithms of the plain
frequencies plus one row of weights for each feature: the word before (pairs of words), and the one before that (a
skip). Rows are found by hashing, so the weights have a fixed size for any vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm import arrays

WIDTH = 32
WORD_CLASSES = 8
ENDING_CLASSES = WIDTH - WORD_CLASSES
#: Rows of weights for classes, and for words within classes; their numbers have 16 bits.
CLASS_ROWS, WORD_ROWS = 1 << 14, 1 << 15
#: Every word counts as seen this often more than it was; so do all unseen words of an ending together.
SMOOTHING = 0.1
RATE = 1.0
#: Words whose gradient is taken together.
BATCH = 4096

_SEEDS = np.array([0x9AE16A3B2F90404F, 0xC949C7DEE5DBC2C3], np.uint64)


def ending_class(last_bytes: np.ndarray) -> np.ndarray:
    """Class of a word outside the vocabulary, by its last two bytes as one number."""
    return (WORD_CLASSES + arrays.mix(last_bytes.astype(np.uint64) + np.uint64(1)) % np.uint64(ENDING_CLASSES)).astype(np.int32)


@dataclass
class Prior:
    """Plain frequencies: log-probability of each class, and of each word of the vocabulary within its class."""

    classes: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(word_counts: np.ndarray, ending_counts: np.ndarray) -> "Prior":
        """From the counts of the vocabulary, most frequent first, and of all other words by their ending."""
        counts = np.zeros((WORD_CLASSES, WIDTH))
        counts.ravel()[:len(word_counts)] = word_counts
        with np.errstate(divide="ignore", invalid="ignore"):
            classes = np.log(np.concatenate([counts.sum(1), ending_counts + SMOOTHING]))
            words = np.log(counts) - classes[:WORD_CLASSES, None]
        # Places that no word holds can't be chosen; a large negative number keeps the arithmetic finite.
        classes = np.maximum(classes - np.log(np.exp(classes).sum()), -60)
        return Prior(classes.astype(np.float32), np.maximum(np.nan_to_num(words, nan=-60), -60).astype(np.float32))


@dataclass
class Weights:
    """Weights of both steps, and how often training used each row."""

    classes: np.ndarray
    words: np.ndarray
    class_uses: np.ndarray
    word_uses: np.ndarray

    @staticmethod
    def zero() -> "Weights":
        return Weights(np.zeros((CLASS_ROWS, WIDTH), np.float32), np.zeros((WORD_ROWS, WIDTH), np.float32),
                       np.zeros(CLASS_ROWS, np.float32), np.zeros(WORD_ROWS, np.float32))


def features(hashes: np.ndarray, since_start: np.ndarray) -> np.ndarray:
    """One hash for each feature of every token; ``since_start`` counts the tokens before it in its text."""
    before = np.zeros((2, len(hashes)), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = hashes[:-back]
        before[back - 1, since_start < back] = 0
    last, skipped = before
    return np.stack([arrays.mix(last + _SEEDS[0]), arrays.mix(skipped + _SEEDS[1])])


def _rows(found: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
    """Rows of weights for each feature; within a class the class is part of the feature."""
    if classes is None:
        return (found % np.uint64(CLASS_ROWS)).astype(np.uint16)
    return (arrays.mix(found + classes.astype(np.uint64)) % np.uint64(WORD_ROWS)).astype(np.uint16)


def _scores(prior: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithms of the outcomes' chances, up to a constant."""
    scores = weights[rows[0]]
    for row in rows[1:]:
        scores += weights[row]
    scores += prior
    return np.minimum(scores, 80, out=scores)  # so that exponentials stay finite


def _log_chance(scores: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Logarithm of the chance of one outcome in each row."""
    chosen = scores[np.arange(len(scores)), outcomes]
    return chosen - np.log(np.exp(scores, out=scores).sum(1))


def log_probabilities(prior: Prior, weights: Weights, hashes: np.ndarray, since_start: np.ndarray,
                      classes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's class and, for words of the vocabulary, of the word in it.

    ``members`` is a word's place in its class, -1 outside the vocabulary.
    """
    found = features(hashes, since_start)
    out = np.empty(len(hashes))
    for start in range(0, len(hashes), BATCH):
        part = slice(start, start + BATCH)
        out[part] = _log_chance(_scores(prior.classes, weights.classes, _rows(found[:, part], None)), classes[part])
        inner = start + np.flatnonzero(members[part] >= 0)
        out[inner] += _log_chance(
            _scores(prior.words[classes[inner]], weights.words, _rows(found[:, inner], classes[inner])), members[inner])
    return out


class Trainer:
    """Takes gradient steps from given weights on; each row has a step size of its own (Adagrad)."""

    def __init__(self, prior: Prior, weights: Weights):
        self.prior = prior
        # New arrays with NumPy's own type object: sums over unpickled arrays take ten times as long.
        self.weights = Weights(weights.classes.astype(np.float32), weights.words.astype(np.float32),
                               np.zeros(CLASS_ROWS, np.float32), np.zeros(WORD_ROWS, np.float32))
        self._steepness = np.full(CLASS_ROWS, 1e-6, np.float32), np.full(WORD_ROWS, 1e-6, np.float32)

    def _step(self, prior, table, uses, steepness, rows, outcomes) -> None:
        error = _scores(prior, table, rows)
        np.exp(error, out=error)
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(outcomes)), outcomes] -= 1
        at = rows.ravel()
        order = np.argsort(at, kind="stable")
        at = at[order]
        begins = np.concatenate([[True], at[1:] != at[:-1]])
        first = np.flatnonzero(begins)
        changed = at[first]
        gradient = np.zeros((len(changed), WIDTH), np.float32)
        places = (np.cumsum(begins) - 1)[:, None] * WIDTH + np.arange(WIDTH)
        np.add.at(gradient.ravel(), places.ravel(), error.take(order % len(outcomes), axis=0).ravel())
        steepness[changed] += np.einsum("ij,ij->i", gradient, gradient)
        table[changed] -= (RATE / np.sqrt(steepness[changed]))[:, None] * gradient
        uses[changed] += np.diff(np.append(first, len(at)))

    def learn(self, hashes: np.ndarray, since_start: np.ndarray, classes: np.ndarray, members: np.ndarray) -> None:
        """One pass over the tokens of some texts."""
        found = features(hashes, since_start)
        w = self.weights
        for start in range(0, len(hashes), BATCH):
            part = slice(start, start + BATCH)
            self._step(self.prior.classes, w.classes, w.class_uses, self._steepness[0], _rows(found[:, part], None), classes[part])
            inner = start + np.flatnonzero(members[part] >= 0)
            if len(inner):
                self._step(self.prior.words[classes[inner]], w.words, w.word_uses, self._steepness[1],
                           _rows(found[:, inner], classes[inner]), members[inner])
