"""Labels from heuristics that overlap and err: a latent-class model fitted by
expectation-maximisation.

Each labeller votes good (1), bad (-1) or abstains (0). Rows can be bad in different ways,
so there is one latent class of good rows and one of bad rows for each labeller. The model
knows how often each labeller calls the rows of each class good or bad, and from that how
likely a row is good. Abstaining says nothing.
"""

from __future__ import annotations

import numpy as np


class LabelModel:
    """Vote rates of every labeller in every class, and the classes' shares; class 0 is good."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 200, tolerance: float = 1e-9):
        """Fit to patterns of votes (one row per pattern, one column per labeller) that
        occur ``counts`` times."""
        # Starts from: any objection makes a row bad, in the way of those who object.
        objections = (votes < 0) + 0.01
        bad = np.where((votes < 0).any(axis=1), 0.99, 0.01)
        member = np.vstack([1 - bad, bad * (objections / objections.sum(axis=1, keepdims=True)).T])
        for _ in range(rounds):
            self._fit(votes, counts, member)
            before, member = member, self._members(votes)
            if np.abs(member - before).max(initial=0) < tolerance:
                break

    def _fit(self, votes: np.ndarray, counts: np.ndarray, member: np.ndarray) -> None:
        weight = member * counts  # class x pattern
        against, favour = weight @ (votes < 0) + 0.1, weight @ (votes > 0) + 0.1  # class x labeller
        self.against, self.favour = against / (against + favour), favour / (against + favour)
        size = weight.sum(axis=1) + 0.1
        self.share = size / size.sum()

    def _members(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each class for each row of votes."""
        scores = np.log(self.share)[:, None] + np.log(self.against) @ (votes < 0).T + np.log(self.favour) @ (votes > 0).T
        odds = np.exp(scores - scores.max(axis=0, initial=-np.inf))
        return odds / odds.sum(axis=0)

    def good(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a row with these votes is good."""
        return self._members(votes)[0]

    def accuracy(self) -> np.ndarray:
        """How likely each labeller is right when it votes."""
        return self.share[0] * self.favour[0] + self.share[1:] @ self.against[1:]
