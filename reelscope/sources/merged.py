"""Tables that successive exports are merged into: the merged catalog and its history.

Each merge adds a whole new version of the table beside the earlier ones, in a folder of its
own, and readers take the newest. A merge that is interrupted leaves the last version in
place. Merge one export at a time; old versions can be deleted once nobody reads them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.catalog_merge import title_history, upsert_catalog
from ..schema import CATALOG_COLUMNS, CATALOG_SCHEMA

MERGED_SCHEMA = T.StructType(
    [*CATALOG_SCHEMA, T.StructField("source", T.StringType()), T.StructField("updated_at", T.TimestampType())]
)
HISTORY_SCHEMA = T.StructType([
    CATALOG_SCHEMA["show_id"], T.StructField("version", T.IntegerType()), *CATALOG_SCHEMA.fields[1:],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


def _newest(spark: SparkSession, path: str, schema: T.StructType, number: str) -> tuple[DataFrame | None, int]:
    """The newest version of the table at ``path`` and its number; none and 0 before any merge."""
    try:
        versions = spark.read.schema(T.StructType([T.StructField(number, T.IntegerType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    newest = versions.agg(F.max(number)).first()[0] or 0
    return (spark.read.schema(schema).parquet(f"{path}/{number}={newest}") if newest else None), newest


def _add(table: DataFrame, path: str, schema: T.StructType, number: str, value: int) -> DataFrame:
    table.withColumn(number, F.lit(value)).write.mode("append").partitionBy(number).parquet(path)
    return table.sparkSession.read.schema(schema).parquet(f"{path}/{number}={value}")


def merge_into_catalog(spark: SparkSession, titles: DataFrame, exports: DataFrame, path: str, add_titles: bool = False) -> DataFrame:
    """Merge ``exports`` into the merged catalog at ``path`` and return its new version.
    The first merge starts from ``titles``; with ``add_titles`` later ones add those that the
    catalog lacks. A line older than the one that a title already comes from changes nothing."""
    current, version = _newest(spark, path, MERGED_SCHEMA, "version")
    if current is not None and add_titles:
        new = titles.join(current.select("show_id"), "show_id", "left_anti").select(*CATALOG_COLUMNS)
        current = current.unionByName(new.withColumn("source", F.lit("titles")), allowMissingColumns=True)
    return _add(upsert_catalog(current or titles, exports), path, MERGED_SCHEMA, "version", version + 1)


def merge_into_history(spark: SparkSession, titles: DataFrame, exports: DataFrame, path: str) -> DataFrame:
    """Merge ``exports`` into the history of all titles at ``path`` and return it. The first
    merge starts from ``titles``."""
    current, merge = _newest(spark, path, HISTORY_SCHEMA, "merge")
    return _add(title_history(current or titles, exports), path, HISTORY_SCHEMA, "merge", merge + 1)
