"""Words, hashes and Arrow batches shared by the text operators.

Texts travel as UTF-8 bytes: ``bytes.lower`` and ``bytes.split`` fold and split on
ASCII alone, which is what these operators define words by, and are the fastest way
to do it inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# A task's memory of word hashes is emptied at this many entries.
CACHE_WORDS = 500_000

# Lower-cases A-Z and turns every other ASCII character that is not a letter or digit
# into a space; bytes of non-ASCII characters stay.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def text_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``CACHE_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def values(column: pa.Array) -> list:
    """A column as Python values; texts, bytes and plain numbers by way of NumPy, which is
    several times faster."""
    kind = column.type
    plain = not column.null_count and (pa.types.is_integer(kind) or pa.types.is_floating(kind))
    if plain or pa.types.is_string(kind) or pa.types.is_large_string(kind) or pa.types.is_binary(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def pieces(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in pieces of at most ``most_bytes`` or of one row."""
    if batch.num_rows < 2 or batch.nbytes <= most_bytes:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from pieces(batch.slice(0, half), most_bytes)
        yield from pieces(batch.slice(half), most_bytes)


def map_batches(
    df: DataFrame, rows: Callable[[dict[str, list]], dict], schema: pa.Schema, most_bytes: int | None = None
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch: columns by name in, columns of ``schema`` out.
    Batches hold a bounded number of rows, so a task never holds its whole partition. Where
    rows grow much as Python values, ``most_bytes`` bounds how much is handed over at once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in (pieces(whole, most_bytes) if most_bytes else [whole])):
            found = rows({name: values(batch.column(k)) for k, name in enumerate(batch.schema.names)})
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in schema], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))
