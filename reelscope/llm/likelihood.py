"""Scores documents by a language model over subword lattices.

A word's probability sums over all its segmentations into the pieces of an existing
vocabulary. The vocabulary's own scores give the pieces' first weights; rounds of
expectation-maximisation over the word counts of the training documents fit them to the
corpus. Each distinct word is scored once, and documents add up the scores of their words:
the most frequent words from a table of fixed size inside the tasks that read the texts, the
rest by a shuffled join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ..operators.staging import staged
from .lattice import Lattice
from .tokens import text_slices, tokenizer_file
from .words import map_batches

# The most frequent words, sent to every task.
HEAD_WORDS = 200_000

# Distinct words that one task scores.
TASK_WORDS = 200_000

# Fitting ends when a round makes an average token likelier by less than this (natural log).
LEAST_GAIN = 0.01
MOST_ROUNDS = 8


def held_out(doc_id: Column) -> Column:
    """True for the tenth of documents that the model doesn't learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a sentencepiece vocabulary and their first log weights.

    Scores of a merge vocabulary are ranks; a piece's weight falls with its rank as word
    frequencies do. The last weight is that of a character outside the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    scores = np.array([model.get_score(k) for k in plain])
    ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
    weights = np.append(1 / (ranks + 10.0), 1e-6)
    return [model.id_to_piece(k) for k in plain], np.log(weights / weights.sum())


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, and for every word of the texts its number among them and
    the number of its text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, owners = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    # Lower-cased here because ascii_lower garbles slices, which texts may be.
    coded = pc.ascii_lower(words.filter(real)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), owners.filter(real).to_numpy()


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs (``n``), and how often in training texts (``c``). ``texts``
    has ``text`` and ``learned``, 1 for those."""
    schema = pa.schema([("word", pa.large_string()), ("n", pa.int64()), ("c", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in text_slices(batch, 0):
                words, numbers, owners = _distinct_words(cut.column(0))
                n = np.bincount(numbers, minlength=len(words))
                c = np.bincount(numbers, cut.column(1).to_numpy()[owners], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(c)], schema=schema)

    return texts.mapInArrow(run, "word string, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _fitted(words: DataFrame, pieces: list[str], log_probs: np.ndarray, documents: int, tokens: int) -> tuple[np.ndarray, float]:
    """Piece weights and the end's weight after rounds over all training words."""
    schema = pa.schema([("piece", pa.int32()), ("expected", pa.float64())])
    end, before = math.log(0.5), -math.inf
    for _ in range(MOST_ROUNDS):
        lattice = Lattice(pieces, log_probs)  # built once and sent to all tasks

        def rows(batch: dict, lattice=lattice) -> dict:
            found, total = lattice.expected_pieces(batch["word"], np.array(batch["c"], float))
            used = np.flatnonzero(found)
            return {"piece": [*used, -1], "expected": [*found[used], total]}

        sums = map_batches(words, rows, schema).groupBy("piece").agg(F.sum("expected")).collect()  # one row per piece at most
        found = {piece: n for piece, n in sums}
        likelihood = (found.pop(-1, 0.0) + documents * end) / max(tokens, 1)
        if likelihood < before + LEAST_GAIN:
            break
        before, expected = likelihood, np.full(len(log_probs), 0.01)
        expected[list(found)] += list(found.values())
        total = expected.sum() + documents + 0.01
        log_probs, end = np.log(expected / total), math.log((documents + 0.01) / total)
    return log_probs, end


_SUMS = pa.schema([
    ("row", pa.int64()), ("k", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
    ("rare", pa.list_(pa.string())),
])


def _head_sums(texts: DataFrame, head: pa.Table) -> DataFrame:
    """Per text its sums over the words of ``head``, and its other words as a list."""
    words = head["word"].combine_chunks()
    # The last entry stands for words outside the head.
    known, base, score = (np.append(head[c].to_numpy(), 0) for c in ("known", "base", "log10_p"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for cut in text_slices(batch, 0):
                n = cut.num_rows
                distinct, numbers, owners = _distinct_words(cut.column(0))
                place = pc.fill_null(pc.index_in(distinct, words), len(words)).to_numpy()
                at = place[numbers]
                rare = at == len(words)
                ends = np.concatenate(([0], np.cumsum(np.bincount(owners[rare], minlength=n))))
                columns = [
                    pa.array(np.arange(row, row + n)), pa.array(np.bincount(owners, minlength=n)),
                    pa.array(np.bincount(owners, known[at], n).astype(np.int64)), pa.array(np.bincount(owners, base[at], n)),
                    pa.array(np.bincount(owners, score[at], n)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), distinct.take(pa.array(numbers[rare])).cast(pa.string())),
                ]
                row += n
                yield pa.RecordBatch.from_arrays([cut.column(1), *columns], names=["id", *_SUMS.names])

    schema = StructType([texts.schema["id"], *from_arrow_schema(_SUMS).fields])
    return texts.select("text", "id").mapInArrow(run, schema)


def score_documents(documents: DataFrame, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the lattice model and under a word-count base.

    Tokens are the words (ASCII white space apart, A-Z lower-cased) and one end per text.
    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, one row for each row given, whatever its
    id. A null text is its end alone. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    learned = F.when(held_out(F.col("id")), 0).otherwise(1).alias("learned")
    words = staged(_word_counts(texts.select("text", learned)), "counted-words")
    ends = texts.where(~held_out(F.col("id"))).count()
    n_words, distinct, every = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count("*")).first()
    total = n_words + ends
    words = words.repartition(every // TASK_WORDS + 1)

    pieces, log_probs = vocabulary(pieces_file)
    log_probs, end_score = _fitted(words.where("c > 0"), pieces, log_probs, ends, total)
    lattice = Lattice(pieces, log_probs)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("c", pa.int64()), ("log10_p", pa.float64())])

    def rows(batch: dict) -> dict:
        return batch | {"log10_p": lattice.log_probability(batch["word"]) / math.log(10)}

    scored = map_batches(words, rows, schema).select(
        "word", "n", (F.col("c") > 0).cast("int").alias("known"), F.log10(F.col("c") + 0.1).alias("base"), "log10_p"
    )
    scored = staged(scored, "scored-words")
    head = scored.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).drop("n").toArrow()
    sums = staged(_head_sums(texts, head), "document-sums", "zstd")
    tail = sums.select("row", F.explode("rare").alias("word")).join(scored.drop("n"), "word").groupBy("row").agg(
        F.sum("known").alias("tail_known"), F.sum("base").alias("tail_base"), F.sum("log10_p").alias("tail_score")
    )
    scale = math.log10(total + 0.1 * (distinct + (ends > 0) + 1))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"tail_{name}", F.lit(0))

    return sums.drop("rare").join(tail, "row", "left").select(
        F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), (F.col("k") + 1).alias("n_tokens"),
        (both("known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both("base") + math.log10(ends + 0.1) - (F.col("k") + 1) * scale).alias("base_score"),
        (both("score") + end_score / math.log(10)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
