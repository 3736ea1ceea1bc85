"""Scores document quality without hand-made labels.

1. Simple labellers look at each text's statistics and vote good or bad, or abstain.
2. The votes of all documents are counted by pattern, and a label model estimates from the
   counts how accurate each labeller is (``weak_labels``).
3. The model's probabilities are the targets of a linear scorer over hashed word shapes,
   which also judges documents on which no labeller has a say.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import staged
from .quality_rules import COUNTS, FEATURES, text_counts
from .weak_labels import LabelModel
from .words import CACHE_WORDS, map_batches, text_bytes

# Each labeller's feature, the value up to which it votes good, and from which it votes bad.
LABELLERS = {
    "repeated passages": ("repeat_share", 0.05, 0.3),
    "repeated lines": ("dup_line_share", 0.05, 0.5),
    "few different words": ("repeat_next_share", 0.05, 0.3),
    "symbols": ("symbol_share", 0.01, 0.08),
    "shouted marks": ("mark_share", 0.08, 0.16),
    "capitals": ("upper_share", 0.15, 0.5),
    "loose symbols": ("loose_share", 0.02, 0.15),
}
# Labellers abstain on texts of fewer words, whose shares say little.
LEAST_WORDS = 20

# The scorer sees each text with so many average words added: a few words of its own are weak evidence.
ADDED_WORDS = 3

# The scorer has this many weights and is fitted to at most this many documents, those whose ids hash lowest.
BUCKETS = 1024
SAMPLE_DOCUMENTS = 20_000

_SHAPES = [(re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0")]
# The first buckets count words equal to the one before, words without a letter or digit, and other words with a symbol.
_AGAIN, _LOOSE, _SYMBOL, _FIRST_SHAPE = 0, 1, 2, 3


class ShapeBuckets(dict):
    """Buckets of words by shape: ``Hello!!`` and ``Yes!!`` are both ``Aa!!``. Remembers up to
    ``CACHE_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        shape = word
        for run, mark in _SHAPES:
            shape = run.sub(mark, shape)
        if not re.search(rb"[Aa0]", shape):
            value = _LOOSE
        elif re.search(rb"[#*$%&|<>]", shape):
            value = _SYMBOL
        else:
            value = _FIRST_SHAPE + int.from_bytes(shape[-8:], "little") * 2654435761 % 4294967291 % (BUCKETS - _FIRST_SHAPE)
        self[word] = value
        return value


_buckets = ShapeBuckets()


def shape_shares(text: bytes) -> np.ndarray:
    """Share of the text's words in each bucket."""
    words = text.split()
    if not words:
        return np.zeros(BUCKETS, np.float32)
    found = np.bincount(np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    found[_AGAIN] = sum(map(bytes.__eq__, words, words[1:]))
    return (found / len(words)).astype(np.float32)


_DESCRIBED = pa.schema([
    ("id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("repeat_next_share", pa.float64()),
    ("loose_share", pa.float64()), ("buckets", pa.binary()), ("shares", pa.binary()),
])


def _described(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text its counts and its non-zero bucket shares."""

    def rows(batch: dict) -> dict:
        counts = np.array([text_counts(t) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
        out = {"id": batch["id"], **dict(zip(COUNTS, counts.T))}
        shares = [shape_shares(t) for t in batch["text"]]
        filled = [np.flatnonzero(s) for s in shares]
        return out | {
            "repeat_next_share": [float(s[_AGAIN]) for s in shares], "loose_share": [float(s[_LOOSE]) for s in shares],
            "buckets": [f.astype("<u2").tobytes() for f in filled], "shares": [s[f].tobytes() for s, f in zip(shares, filled)],
        }

    texts = documents.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    return map_batches(texts, rows, _DESCRIBED)


def _shares(buckets: list[bytes], shares: list[bytes]) -> np.ndarray:
    """One row of ``BUCKETS`` shares per document."""
    table = np.zeros((len(buckets), BUCKETS), np.float32)
    for row, b, s in zip(table, buckets, shares):
        row[np.frombuffer(b, "<u2")] = np.frombuffer(s, np.float32)
    return table


def _seen(table: np.ndarray, n_words: list[int], average: np.ndarray) -> np.ndarray:
    """What the scorer sees of texts with these shares: ``ADDED_WORDS`` average words are added
    to each, and roots keep rare shapes in sight."""
    own = (np.array(n_words, np.float32) / (np.array(n_words, np.float32) + ADDED_WORDS)).reshape(-1, 1)
    return np.sqrt(own * table + (1 - own) * average)


def votes() -> list[Column]:
    """The vote of each labeller: 1 good, -1 bad, 0 abstains."""
    shares = {f: F.col(a) / F.greatest(F.col(b), F.lit(1)) for f, (a, b) in FEATURES.items()}

    def vote(feature: str, good: float, bad: float) -> Column:
        value = shares.get(feature, F.col(feature))
        return F.when(F.col("n_words") < LEAST_WORDS, 0).when(value >= bad, -1).when(value <= good, 1).otherwise(0)

    return [vote(*labeller) for labeller in LABELLERS.values()]


def fit_scorer(table: np.ndarray, target: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for targets between 0 and 1, by accelerated
    gradient steps."""
    x = np.hstack([table, np.ones((len(table), 1), np.float32)])
    weights = ahead = np.zeros(x.shape[1], np.float32)
    target = target.astype(np.float32)
    step = np.float32(4 / (np.square(x).sum(axis=1).max(initial=1) + 4 * penalty))
    for k in range(rounds):
        error = 1 / (1 + np.exp(-(x @ ahead))) - target
        before, weights = weights, ahead - step * (x.T @ error / max(len(x), 1) + penalty * ahead)
        ahead = weights + np.float32(k / (k + 3)) * (weights - before)
    return weights[:-1], float(weights[-1])


_SCORED = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("votes", pa.list_(pa.int32())), ("score", pa.float64())])


def score_quality(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """The probability that each document is of good quality.

    Returns one row per input row: the id, ``n_words``, ``votes`` (one per labeller),
    ``weak_label`` (the label model's probability) and ``score`` (the linear scorer's). A
    null or wordless text gets no votes and the score of an average text. Rows
    with null or repeated ids are scored like any other. Other columns are ignored. The
    label model counts the votes of all documents; the scorer is fitted to at most
    ``sample`` of them.
    """
    found = staged(_described(documents, id_col, text_col).withColumn("votes", F.array(*votes())), "quality-features")
    # At most 3 ** len(LABELLERS) patterns, whatever the number of documents.
    patterns = found.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    known = np.array([r["votes"] for r in patterns], np.int64).reshape(-1, len(LABELLERS))
    model = LabelModel(known, np.array([r["n"] for r in patterns], float))

    voted = found.where(F.exists("votes", lambda v: v != 0))
    chosen = voted.orderBy(F.xxhash64("id"), "buckets", "shares").limit(sample).select("n_words", "votes", "buckets", "shares").toPandas()
    target = model.good(np.array(chosen["votes"].tolist(), np.int64).reshape(-1, len(LABELLERS)))
    table = _shares(list(chosen["buckets"]), list(chosen["shares"]))
    average = table.sum(axis=0) / np.float32(max(len(table), 1))
    weights, bias = fit_scorer(_seen(table, list(chosen["n_words"]), average), target)

    def rows(batch: dict) -> dict:
        scores = _seen(_shares(batch["buckets"], batch["shares"]), batch["n_words"], average) @ weights + bias
        return {name: batch[name] for name in ("id", "n_words", "votes")} | {"score": 1 / (1 + np.exp(-scores))}

    scored = map_batches(found.select("id", "n_words", "votes", "buckets", "shares"), rows, _SCORED)
    table = documents.sparkSession.createDataFrame(
        list(zip(known.tolist(), model.good(known).tolist())), "votes array<int>, weak_label double"
    )
    return scored.join(F.broadcast(table), "votes").select(F.col("id").alias(id_col), "n_words", "votes", "weak_label", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and whether it is good enough to keep."""
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.select("doc_id", "n_words", "weak_label", "score", (F.col("score") >= 0.5).alias("kept"))
