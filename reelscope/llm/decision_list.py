"""Learns an ordered list of threshold rules from labelled numbers (sequential covering).

Each rule is a conjunction such as ``symbol_share > 0.2 and n_words > 30``. It is grown on
two thirds of the remaining rows by adding the condition that gains most information, then
pruned on the rest; rows it covers are set aside and the next rule is learned, until no
rule is precise enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]

# A rule must cover this many of the rows held back from its growing.
LEAST_PROOF = 5


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    tests = [(values[c.feature] > c.threshold) == c.above for c in rule]
    return reduce(np.logical_and, tests, np.ones(size, bool))


def _best_condition(values: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest FOIL gain: wanted rows kept times the gain in precision."""
    total, best = wanted.sum(), (0.0, None)
    before = np.log2(total / len(wanted))
    for feature, column in values.items():
        order = np.argsort(column, kind="stable")
        ordered = column[order]
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1  # thresholds lie between different values
        if not len(cuts):
            continue
        below = np.cumsum(wanted[order])[cuts - 1]
        for above, hits, size in ((False, below, cuts), (True, total - below, len(column) - cuts)):
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - before)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                middle = (ordered[cuts[k] - 1] + ordered[cuts[k]]) / 2
                best = float(gain[k]), Condition(feature, above, float(middle))
    return best


def _precision(rule: Rule, values: dict[str, np.ndarray], wanted: np.ndarray) -> float:
    hit = _covered(rule, values)
    return (wanted[hit].sum() + 1) / (hit.sum() + 2)


def learn_rules(
    values: dict[str, np.ndarray], wanted: np.ndarray, precision: float = 0.95, most_conditions: int = 4, seed: int = 7
) -> list[Rule]:
    """Rules that together cover the ``wanted`` rows, each at least ``precision`` pure on rows
    held back from its growing. Without wanted rows there are none."""
    draw, left, rules = np.random.default_rng(seed), np.arange(len(wanted)), []
    while wanted[left].sum() >= LEAST_PROOF:
        part = draw.random(len(left)) < 2 / 3
        grow, prune = left[part], left[~part]
        rule: Rule = ()
        inside = grow
        while len(rule) < most_conditions and 0 < wanted[inside].sum() < len(inside):
            _, condition = _best_condition({f: v[inside] for f, v in values.items()}, wanted[inside])
            if condition is None:
                break
            rule += (condition,)
            inside = inside[_covered((condition,), {f: v[inside] for f, v in values.items()})]
        held = {f: v[prune] for f, v in values.items()}
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (_precision(r, held, wanted[prune]), -len(r)), default=())
        covered = _covered(rule, {f: v[left] for f, v in values.items()})
        proof = wanted[prune][_covered(rule, held)]
        if not rule or len(proof) < LEAST_PROOF or proof.mean() < precision:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row meets, null where none applies."""
    decision = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        tests = [F.col(c.feature) > c.threshold if c.above else F.col(c.feature) <= c.threshold for c in rule]
        decision = F.when(reduce(Column.__and__, tests), F.lit(k)).otherwise(decision)
    return decision
