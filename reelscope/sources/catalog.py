"""Catalog sources: the database table, its flat-file export, CSV files and JDBC.

The catalog is read with a declared schema, so a scan prunes columns and pushes
filters into Parquet; nothing is inferred on the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..functions.values import decimal_text_to_int
from ..operators.cleaning import conform_schema, fill_defaults, reconcile_aliases
from ..schema import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    EXPORT_SCHEMA,
    INT_COLUMNS,
    INTERACTION_SCHEMA,
    QUESTION_SCHEMA,
    RESULT_SCHEMA,
    SEARCH_SCHEMA,
    VISITOR_SCHEMA,
)

SCHEMAS = {
    "titles": CATALOG_SCHEMA,
    "title_exports": EXPORT_SCHEMA,
    "user_interactions": INTERACTION_SCHEMA,
    "recommendation_logs": SEARCH_SCHEMA,
    "assistant_questions": QUESTION_SCHEMA,
    "interaction_visitors": VISITOR_SCHEMA,
    "search_results": RESULT_SCHEMA,
}


def table_file(name: str) -> str:
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_file(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def read_csv_catalog(spark: SparkSession, path: str, null_markers: tuple[str, ...] = ()) -> DataFrame:
    """Read a catalog CSV with a header: quoted fields may hold doubled quotes and
    newlines. Columns are conformed to the catalog schema (``cast`` or
    ``cast_members`` accepted, missing text columns become 'Unknown')."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
    )
    df = reader.csv(path)
    for marker in null_markers:
        df = df.replace(marker, None)
    df = reconcile_aliases(df)
    for c in ("release_year", "year_added"):
        if c in df.columns:
            df = df.withColumn(c, decimal_text_to_int(c))
    return conform_schema(df, CATALOG_SCHEMA, text_default="Unknown")


def import_csv_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The filled catalog from CSV files: empty fields are null and take the dashboards'
    defaults, all other text is kept as written."""
    rows = read_csv_catalog(spark, path)
    return fill_defaults(rows.select(*[F.nullif(c, F.lit("")).alias(c) if c not in INT_COLUMNS else F.col(c) for c in CATALOG_COLUMNS]))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan the catalog's 13 columns from a database table, optionally in parallel
    ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return conform_schema(reconcile_aliases(reader.load()), CATALOG_SCHEMA)


def typed_exports(exports: DataFrame) -> DataFrame:
    """Export lines as catalog rows: the cast column renamed, the year columns read
    as decimal text and cut to integers, everything else kept as written."""
    df = reconcile_aliases(exports)
    cols = []
    for c in CATALOG_COLUMNS:
        if c in ("release_year", "year_added"):
            cols.append(decimal_text_to_int(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, "exported_at")


def has_show_id(col: str = "show_id"):
    return F.col(col).isNotNull() & (trim_ws(F.col(col)) != "")


def ingest_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated export lines and the quarantined lines without an id.

    Exact repeats collapse by a distinct over all columns (one shuffle on the whole
    row); lines with equal ``(show_id, exported_at)`` are equal by the export's
    contract, so the distinct is also keyed by them.
    """
    typed = typed_exports(exports)
    good = typed.where(has_show_id()).dropDuplicates()
    quarantine = typed.where(~has_show_id())
    return good, quarantine


def latest_export_lines(exports: DataFrame) -> DataFrame:
    """The newest typed export line per show_id (lines without an id ignored)."""
    typed = typed_exports(exports).where(has_show_id())
    w = Window.partitionBy("show_id").orderBy(F.col("exported_at").desc())
    # Equal (show_id, exported_at) lines are copies, so row_number picks any of them.
    return typed.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def load_catalog(spark: SparkSession, titles_path: str, exports_path: str) -> DataFrame:
    """The filled catalog with an ``is_fallback`` flag.

    Reads the primary table; when it is unreadable or has no rows, reads the flat-file
    export instead (repeats kept), then fills the dashboard defaults.
    """
    primary = None
    try:
        primary = spark.read.schema(CATALOG_SCHEMA).parquet(titles_path)
        if primary.isEmpty():
            primary = None
    except Exception:
        primary = None
    if primary is not None:
        df, fallback = primary.select(*CATALOG_COLUMNS), False
    else:
        exports = spark.read.schema(EXPORT_SCHEMA).parquet(exports_path)
        df, fallback = typed_exports(exports).select(*CATALOG_COLUMNS), True
    return fill_defaults(df).withColumn("is_fallback", F.lit(fallback))
