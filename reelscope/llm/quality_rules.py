"""Quality rules for documents: fixed base rules and a decision list learned from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, staged
from .decision_list import Rule, learn_rules, verdict
from .words import map_batches, text_bytes

# Rules are learned from at most this many labelled documents, those whose ids hash lowest.
SAMPLE_DOCUMENTS = 20_000
# Most bytes of text that a task counts at once.
BATCH_BYTES = 8 << 20

REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_MARKS = b"!?.,;:"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_marks", "n_upper"]

# What the learned rules look at: each count against what it is a part of.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def repeated_words(codes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words (a power of two) that occur at least twice.

    Runs are numbered exactly, by doubling: a run of 2n words is a pair of runs of n.
    """
    runs, reach = codes, 1
    while reach < window:
        if len(runs) <= reach:
            return 0
        pairs = runs[:-reach] * (int(runs.max()) + 1) + runs[reach:]
        distinct, runs, count = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(runs):
            return 0  # no longer run can repeat either
        reach *= 2
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(count[runs] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for one text. Words end at ASCII white space."""
    words = text.split()
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return [
        len(words), len(text.decode("utf-8", "replace")) - count(_SPACE), count(_SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(codes), len(lines), len(number), count(_MARKS), count(_UPPER),
    ]


_COUNTED = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), *((name, pa.int64()) for name in COUNTS)])


def document_counts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text), the ``COUNTS`` of each text (all zero for null) and the ``FEATURES``."""

    def rows(batch: dict) -> dict:
        found = np.array([text_counts(t) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
        return {"id": batch["id"], "text_key": batch["text_key"], **dict(zip(COUNTS, found.T))}

    key = F.xxhash64(F.col(text_col)).alias("text_key")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), key, text_bytes(text_col).alias("text"))
    counted = map_batches(texts, rows, _COUNTED, BATCH_BYTES)
    return counted.withColumns({f: F.col(a) / F.greatest(F.col(b), F.lit(1)) for f, (a, b) in FEATURES.items()})


def base_failed() -> Column:
    """Too short, or over 30 per cent of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sample: int = SAMPLE_DOCUMENTS,
) -> list[Rule]:
    """Rules that tell documents labelled ``quality`` 0, from at most ``sample`` labelled ones.

    Labels without an id or a quality are ignored, as are ids without a document; an id
    labelled both ways counts as good.
    """
    named = labels.select(F.col(id_col).cast("long").alias("label_id"), F.col("quality").cast("int").alias("quality"))
    named = named.where("label_id is not null and quality is not null").orderBy(F.xxhash64("label_id"), "label_id").limit(sample)
    named = named.groupBy("label_id").agg(F.max("quality").alias("quality"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(named), F.col("id") == F.col("label_id"))  # at most `sample` rows
    quality = named.withColumnRenamed("label_id", "id")
    table = document_counts(chosen, "id", "text").join(F.broadcast(quality), "id").select(*FEATURES, "quality", "id")
    rows = table.toPandas().sort_values("id", kind="stable")
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, rows["quality"].to_numpy() == 0)


def judge_documents(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's counts, ``base_failed``, the learned ``rule`` it meets (its number, or
    null) and ``kept``, which is false where the base rules or a learned rule reject it.

    A null or wordless text has zero counts and fails the base rules. Rows with null or
    repeated ids are judged like any other. Without usable labels only the base rules hold.
    """
    rules = learn_quality_rules(documents, labels, id_col, text_col)
    judged = document_counts(documents, id_col, text_col).withColumn("rule", verdict(rules)).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).withColumnRenamed("id", id_col)


def without(documents: DataFrame, rejected: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` less those that ``rejected`` names by id and ``text_key``, a hash of the
    text, so that other rows with a null or repeated id stay."""
    gone = staged(rejected.select(F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key")).distinct(), "rejected-documents")
    same = documents[id_col].eqNullSafe(gone["gone_id"]) & (F.xxhash64(documents[text_col]) == gone["gone_key"])
    return documents.join(broadcast_if_small(gone), same, "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return judge_documents(documents, labels).select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
