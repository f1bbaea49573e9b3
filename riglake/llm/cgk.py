"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

Uses the embedding of Chakraborty, Goldenberg and Koucký (STOC 2016), as in EmbedJoin (Zhang and Zhang,
KDD 2017). A random walk emits the current word, then advances or stays based on a random bit derived from the word
and the step. Walks over two similar texts diverge at an edit and soon resynchronize, so a small edit distance
maps to a small Hamming distance. A signature samples a few coordinates of the embedding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np

from riglake.llm.arrays import splitmix64_mix

_NUM_SAMPLED_POSITIONS = 4
_NUM_TRIALS = 1000


@dataclass(frozen=True)
class WindowHash:
    """LSH for windows of ``size`` words. Each repetition uses its own embedding and sampled coordinates."""

    size: int
    repetitions: int

    @classmethod
    def reaching(cls, target_recall: float, size: int, num_edits: int) -> "WindowHash":
        """Pick the fewest repetitions that reach ``target_recall`` on windows with ``num_edits`` random edits."""
        rng = np.random.default_rng([size, num_edits])
        originals = rng.integers(1, 1 << 63, (_NUM_TRIALS, size + num_edits), np.uint64)
        copies = originals.tolist()
        for copy in copies:
            for i in sorted(
                rng.choice(size, num_edits, replace=False).tolist(), reverse=True
            ):
                random_word = int(rng.integers(1, 1 << 63))
                copy[i : i + 1] = ([], [random_word], [random_word, copy[i]])[
                    random_word % 3
                ]
        words = np.concatenate(
            [originals[:, :size], np.array([copy[:size] for copy in copies], np.uint64)]
        ).ravel()
        collided = np.zeros(_NUM_TRIALS, bool)
        walks = _iter_random_walks(words, np.arange(0, len(words), size), size)
        repetitions = 0
        while collided.mean() < target_recall:
            collided |= np.equal(*np.split(next(walks), 2))
            repetitions += 1
        return cls(size, repetitions)

    def signatures(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per repetition with the signatures of the windows beginning at ``starts``."""
        return islice(_iter_random_walks(words, starts, self.size), self.repetitions)


def _iter_random_walks(
    words: np.ndarray, starts: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    # Terminate each window with a zero sentinel, which a walk never advances past.
    windows = np.zeros((len(starts), size + 1), np.uint64)
    windows[:, :size] = words[starts[:, None] + np.arange(size)]
    windows = windows.ravel()
    for repetition in count():
        rng = np.random.default_rng([size, repetition])
        sampled_steps = set(
            (
                (np.arange(_NUM_SAMPLED_POSITIONS) + rng.random(_NUM_SAMPLED_POSITIONS))
                * rng.uniform(0.5, 2)
                * size
                // _NUM_SAMPLED_POSITIONS
            ).tolist()
        )
        multipliers = (
            rng.integers(0, 1 << 63, int(max(sampled_steps)) + 1, np.uint64) << 1 | 1
        )
        positions = np.arange(len(starts)) * (size + 1)
        signature = np.full(len(starts), multipliers[0])
        for step, multiplier in enumerate(multipliers):
            current_words = windows[positions]
            if step in sampled_steps:
                signature = splitmix64_mix(signature + current_words)
            positions += (current_words * multiplier >> 63).view(np.int64)
        yield signature


def substring_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers' bit-vector method, 1999)."""
    match_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        match_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos) & full_mask
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
    return min_distance
