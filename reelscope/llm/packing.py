"""Packs documents into training sequences of equal length: concatenate and cut.

The first pass encodes every document once and notes where it starts within its
partition. Partition totals (one row each) give every partition's place in the one long
run of tokens, so the second pass cuts each document at the fixed window borders without
moving any token between tasks. A window that spans partitions has its parts in both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..operators.staging import staged
from .tokens import as_binary, encoder, text_slices, tokenizer_file

SEQUENCE_TOKENS = 2048

_ENCODED = pa.schema([
    ("id", pa.int64()), ("part", pa.int32()), ("first", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())
])


def _encoded(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its ids (little-endian 32-bit) and its first token's place in the partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for cut in text_slices(batch, 1):  # ids take more room than text
                ids, ends = encoder(tokenizer).encode(cut.column(1))
                starts = np.concatenate(([0], ends[:-1]))
                columns = [cut.column(0), np.full(len(ends), part), first + starts, ends - starts]
                columns = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _ENCODED)]
                yield pa.RecordBatch.from_arrays([*columns, as_binary(ids, ends)], schema=_ENCODED)
                first += len(ids)

    return texts.mapInArrow(run, from_arrow_schema(_ENCODED))


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut all documents, each followed by the end id, into sequences of ``length`` tokens.

    Returns one row per piece of a document: the id, ``start`` (the document's tokens before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in
    its sequence) and ``ids`` (the piece's ids as little-endian 32-bit integers). Every
    sequence is full except the last. A null or empty text is its end id alone; rows with
    null or repeated ids are packed like any other. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = staged(_encoded(texts, tokenizer), "packed-ids", compression="zstd")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    bases = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    bases = bases.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("first"))

    def piece(window):
        start = F.greatest(window * length, F.col("at")) - F.col("at")
        end = F.least((window + 1) * length, F.col("at") + F.col("doc_tokens")) - F.col("at")
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), window.alias("sequence_id"),
            (F.col("at") + start - window * length).alias("offset"), ids.alias("ids"),
        )

    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    pieces = placed.select("id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("p"))
    return pieces.select(F.col("id").alias(id_col), "doc_tokens", "p.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
