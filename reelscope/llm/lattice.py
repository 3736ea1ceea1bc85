"""Probability of words summed over all their segmentations into pieces of a vocabulary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_START = "▁"

_BASE = np.uint64(0x9E3779B97F4A7C15)

# Entries of the lattices that are worked on at a time.
_BLOCK = 1_000_000


def _sum_logs(values: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials along the last axis, where some value is finite."""
    most = values.max(axis=-1)
    return most + np.log(np.exp(values - most[..., None]).sum(axis=-1))


class Lattice:
    """A unigram model over vocabulary pieces. A word is any sequence of pieces that spells
    it after a word-start mark; a character outside the vocabulary counts as ``unknown``."""

    def __init__(self, pieces: list[str], log_probs: np.ndarray):
        self.unknown, self.none = len(pieces), len(pieces) + 1
        self.log_probs = np.append(log_probs, -np.inf)  # pieces, unknown, no such piece
        by_length = defaultdict(list)
        for number, piece in enumerate(pieces):
            by_length[len(piece)].append(number)
        self.longest = max(by_length, default=1)
        # Hashes of the pieces of each length in order, and the pieces' numbers.
        self.hashes = {}
        for length, numbers in by_length.items():
            codes = self._codes([pieces[k] for k in numbers], length)
            found = np.zeros(len(numbers), np.uint64)
            for k in range(length):
                found = found * _BASE + codes[:, k]
            order = np.argsort(found)
            self.hashes[length] = found[order], np.array(numbers, np.int32)[order]

    @staticmethod
    def _codes(words: list[str], size: int) -> np.ndarray:
        """Characters of equally long words as numbers from 1."""
        return np.array(words, f"<U{size}").view(np.uint32).reshape(len(words), size).astype(np.uint64) + np.uint64(1)

    def _edges(self, words: list[str], size: int) -> np.ndarray:
        """Piece numbers [word, start, length - 1] of words of ``size`` characters. Substrings
        of all words are hashed together, one length after the other."""
        codes, reach = self._codes(words, size), min(self.longest, size)
        edges = np.full((len(words), size, reach), self.none, np.int32)
        found = np.zeros_like(codes)
        for length in range(1, reach + 1):
            found = found[:, : size - length + 1] * _BASE + codes[:, length - 1 :]
            if length in self.hashes:
                hashes, numbers = self.hashes[length]
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                edges[:, : size - length + 1, length - 1] = np.where(hashes[at] == found, numbers[at], self.none)
        single = edges[:, :, 0]
        single[single == self.none] = self.unknown
        return edges

    def _groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length together, in blocks of bounded size."""
        by_size = defaultdict(list)
        for k, word in enumerate(words):
            by_size[len(word) + 1].append(k)
        for size, members in by_size.items():
            block = max(1, _BLOCK // (size * min(self.longest, size)))
            for at in range(0, len(members), block):
                part = members[at : at + block]
                yield np.array(part), self._edges([WORD_START + words[k] for k in part], size)

    def _forward(self, costs: np.ndarray) -> np.ndarray:
        """Log probability of every prefix, by log-space recursion over the last piece."""
        n, size, reach = costs.shape
        # The same costs by where a piece ends, the longest piece first.
        ending = np.full((n, size + 1, reach), -np.inf)
        for length in range(1, reach + 1):
            ending[:, length:, reach - length] = costs[:, : size - length + 1, length - 1]
        reached = np.zeros((n, size + 1))
        for end in range(1, size + 1):
            back = min(reach, end)
            reached[:, end] = _sum_logs(reached[:, end - back : end] + ending[:, end, reach - back :])
        return reached

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        found = np.zeros(len(words))
        for members, edges in self._groups(words):
            found[members] = self._forward(self.log_probs[edges])[:, -1]
        return found

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> tuple[np.ndarray, float]:
        """How often each piece (``unknown`` last) is expected in ``counts`` of the words, and
        the log probability of all of them."""
        found, total = np.zeros(self.none), 0.0
        for members, edges in self._groups(words):
            costs = self.log_probs[edges]
            n, size, reach = costs.shape
            left = self._forward(costs)
            right = np.zeros((n, size + reach))  # costs are infinite where a piece would pass the end
            for start in range(size - 1, -1, -1):
                ahead = min(reach, size - start)
                right[:, start] = _sum_logs(right[:, start + 1 : start + 1 + ahead] + costs[:, start, :ahead])
            costs += sliding_window_view(right[:, 1:], reach, axis=1)
            costs += (left[:, :size] - left[:, -1:])[:, :, None]
            real = edges != self.none
            each = np.repeat(counts[members], np.count_nonzero(real, axis=(1, 2)))
            found += np.bincount(edges[real], np.exp(costs[real]) * each, minlength=self.none)
            total += float((left[:, -1] * counts[members]).sum())
        return found, total
