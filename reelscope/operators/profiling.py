"""Data profiling: shapes, per-column profiles, numeric summaries, duplicates and
approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table; the counts run as one job per table,
    each a partial-aggregated count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_null(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, type, non-null, null and exact distinct counts of every column, from
    one aggregate pass (distinct counts plan as a single Expand + two-phase aggregate)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        nulls = F.count_if(_is_null(df, c))
        aggs += [nulls.alias(f"_nulls_{i}"), F.count_distinct(F.col(c)).alias(f"_distinct_{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            (F.col("_rows") - F.col(f"_nulls_{i}")).alias("non_null"),
            F.col(f"_nulls_{i}").alias("nulls"),
            F.col(f"_distinct_{i}").alias("distinct_values"),
            F.col("_rows").alias("row_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    ``percentile`` keeps a map of distinct value -> count, so its memory follows the
    number of distinct values (a few dozen years here), not the row count.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier row (nulls equal to nulls) and the distinct row count."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column in one pass (nulls ignored)."""
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("long").alias("estimate")) for i, c in enumerate(df.columns)]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
