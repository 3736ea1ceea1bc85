"""Intermediate tables: written once to the cluster's shared folder and read back.

A written table cuts lineage, survives lost executors and lets several consumers
read one result instead of computing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new shared folder and return the table read from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows that take at most
    ``max_bytes`` written as text; otherwise unchanged, which leaves the join to a shuffle.
    Pass a staged or otherwise cheap table: it is read here."""
    if df.count() > max_rows:
        return df
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
