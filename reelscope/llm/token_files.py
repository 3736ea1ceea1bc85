"""Writes documents as token ids to Arrow files that open without parsing.

A file holds rows of equal length: ``tokens``, a fixed-size list of ids, and ``mask``,
true where an id is real and false in the padding that ends the file. All record batches
but the last have the same number of rows, so the place of any token is arithmetic and
a memory-mapped file serves it without copying.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..operators.staging import staged
from ..session import fresh_dir
from .tokens import encoder, text_slices, tokenizer_file

ROW_TOKENS = 2048
BATCH_ROWS = 64

_INDEX = pa.schema([
    ("id", pa.int64()), ("part", pa.int32()), ("file", pa.string()), ("first", pa.int64()), ("n_tokens", pa.int64())
])


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    system, path = pa.fs.FileSystem.from_uri(uri)
    return (pa.fs.LocalFileSystem(use_mmap=True) if isinstance(system, pa.fs.LocalFileSystem) else system), path


class TokenWriter:
    """Appends runs of ids to one file, cut into rows of ``ROW_TOKENS``."""

    def __init__(self, uri: str, dtype: np.dtype):
        system, path = _file_system(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(kind, ROW_TOKENS)), ("mask", pa.list_(pa.bool_(), ROW_TOKENS))])
        self.out = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.dtype, self.waiting, self.held = dtype, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= ROW_TOKENS * BATCH_ROWS:
            self._write(ROW_TOKENS * BATCH_ROWS)

    def _write(self, size: int, last: bool = False) -> None:
        run = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.dtype)
        while len(run) >= size or last and len(run):
            real = min(size, len(run))
            tokens = np.zeros(-(-real // ROW_TOKENS) * ROW_TOKENS, self.dtype)
            tokens[:real] = run[:real]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), ROW_TOKENS) for x in (tokens, np.arange(len(tokens)) < real)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
            run = run[real:]
        self.waiting, self.held = [run], len(run)

    def close(self) -> None:
        self._write(ROW_TOKENS * BATCH_ROWS, last=True)
        self.writer.close()
        self.out.close()


class TokenReader:
    """Random access to the ids in one file."""

    def __init__(self, uri: str):
        system, path = _file_system(uri)
        self.file = pa.ipc.open_file(system.open_input_file(path))
        self.batch, self.ids = -1, None

    def ids_at(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from place ``first`` on; a view of the file where they lie in one batch."""
        parts, size = [], ROW_TOKENS * BATCH_ROWS
        while count > 0:
            batch, at = divmod(first, size)
            if batch != self.batch:
                self.batch, self.ids = batch, self.file.get_batch(batch).column("tokens").flatten().to_numpy()
            parts.append(self.ids[at : at + count])
            first, count = first + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents, each followed by the end id, into Arrow files in ``folder``.

    Documents are in ascending order of id over the files, rows without an id first, and
    each partition writes its own file. Returns the index, one row per document: ``id``,
    ``part``, ``file``, ``first`` (its place in the file), ``n_tokens`` and ``start`` (ids
    of all documents before it). Only files named there count: a task that had to run
    again leaves an unfinished file that no row names. A null or empty text is its end id
    alone. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, writer = TaskContext.get().partitionId(), 0, None
        uri = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            for cut in text_slices(batch, 1):
                ids, ends = encoder(tokenizer).encode(cut.column(1))
                writer = writer or TokenWriter(uri, encoder(tokenizer).dtype)
                writer.add(ids)
                starts = np.concatenate(([0], ends[:-1]))
                columns = [[part] * len(ends), [uri] * len(ends), first + starts, ends - starts]
                columns = [pa.array(c, f.type) for c, f in zip(columns, list(_INDEX)[1:])]
                yield pa.RecordBatch.from_arrays([cut.column(0), *columns], schema=_INDEX)
                first += len(ids)
        if writer:
            writer.close()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    index = staged(ordered.mapInArrow(run, from_arrow_schema(_INDEX)), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    bases = bases.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return index.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def read_token_files(index: DataFrame) -> DataFrame:
    """The index with each document's ``ids`` (little-endian 32-bit integers) from its file."""
    kept = index.select("id", "start", "n_tokens", "first", "file")
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                cut, ids = batch.slice(at, 1000), []
                for file, first, count in zip(*(cut.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                    if file != name:
                        name, reader = file, TokenReader(file)
                    ids.append(reader.ids_at(first, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*cut.columns[:3], pa.array(ids, pa.binary())], schema=schema)

    return kept.mapInArrow(run, from_arrow_schema(schema))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return a checksum of each
    document's ids with its place in the whole."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = write_token_files(documents, tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "tokens"))
    found = read_token_files(index)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
