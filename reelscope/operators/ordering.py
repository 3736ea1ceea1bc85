"""Ranking helpers that stay distributed.

A ``Window`` with no ``partitionBy`` moves every row into one task, so it is only
used here on inputs whose size is bounded by construction (the ``k`` rows left
after a top-k, or one row per Spark partition). Full rankings of unbounded inputs
go through a range-partitioned sort and per-partition offsets instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1

# Rows of a large table that one task sorts or groups.
ROWS_PER_TASK = 250_000


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order) with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    the window afterwards sees at most ``k`` rows.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], k: int | Column, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group; Spark runs a partial top-k
    (WindowGroupLimit) before the shuffle when ``k`` is a literal."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.where(F.col(rank_col) <= limit)


def number_rows(df: DataFrame, order: Sequence[Column], pos_col: str = "rank") -> DataFrame:
    """Positions 1..N of every row in ``order``, computed without a single-task window.

    The rows are range-partitioned and sorted, tagged with an id whose high bits are
    the partition, and checkpointed so the two passes below see the same partitions.
    Per-partition row counts (one row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_rid", 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    pos = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return joined.withColumn(pos_col, pos.cast("long")).drop("_rid", "_part", "_offset")


def competition_rank(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """rank = 1 + number of rows with a larger ``value_col`` (ties share a rank,
    leaving gaps), from a histogram of the distinct values instead of a global sort."""
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    above = hist.withColumn(
        "_above",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(value_col, "_above")
    return df.join(above, value_col).withColumn(rank_col, (F.col("_above") + 1).cast("int")).drop("_above")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism before
    CPU-heavy per-row work (regex tagging, gram explosion, tokenising).

    Large inputs already arrive in many splits and are returned unchanged; a small
    input read from one file would otherwise run that work in a single task.
    Counting partitions plans the scan but runs no job.
    """
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # No local SparkContext (Spark Connect): leave partitioning to the server.
        return df
    return df.repartition(want) if have < want else df


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into as many partitions as keep
    each near ``ROWS_PER_TASK``: what a task holds then doesn't grow with the table. Tables that
    the default parallelism divides finely enough are returned unchanged."""
    pieces = math.ceil(rows / ROWS_PER_TASK)
    try:
        enough = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # No local SparkContext (Spark Connect): one task may get all rows.
        enough = 1
    return df.repartition(pieces, *keys) if pieces > enough else df
