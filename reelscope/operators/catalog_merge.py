"""Merging the flat-file export into the catalog, and reviewing what a merge would
change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CATALOG_COLUMNS
from ..sources.catalog import has_show_id, latest_export_lines, typed_exports


def upsert_catalog(titles: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per show_id of either table: the newest export line replaces the
    catalog row whole (its nulls included); ids only in the catalog keep their row.
    ``source`` says which side won and ``updated_at`` when the winning line was
    exported. Where ``titles`` is itself the result of a merge, its rows keep theirs and
    give way only to lines exported no earlier. Both sides have one row per id, so the
    full outer join is skew-free.
    """
    merged_before = "updated_at" in titles.columns
    latest = latest_export_lines(exports).select(
        *[F.col(c).alias(f"e_{c}") for c in CATALOG_COLUMNS], F.col("exported_at").alias("e_exported_at")
    )
    current = titles.select(
        *[F.col(c).alias(f"t_{c}") for c in CATALOG_COLUMNS],
        (F.col("source") if merged_before else F.lit("titles")).alias("t_source"),
        (F.col("updated_at") if merged_before else F.lit(None).cast("timestamp")).alias("t_updated_at"),
    )
    joined = current.join(latest, F.col("t_show_id") == F.col("e_show_id"), "full_outer")
    older = F.coalesce(F.col("e_exported_at") < F.col("t_updated_at"), F.lit(False))
    from_export = F.col("e_show_id").isNotNull() & ~older
    cols = [F.when(from_export, F.col(f"e_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in CATALOG_COLUMNS]
    return joined.select(
        *cols,
        F.when(from_export, F.lit("export")).otherwise(F.col("t_source")).alias("source"),
        F.when(from_export, F.col("e_exported_at")).otherwise(F.col("t_updated_at")).alias("updated_at"),
    )


def export_diff(titles: DataFrame, exports: DataFrame) -> DataFrame:
    """For ids in both tables: the catalog columns (in order) whose value the newest
    export line changes; a null against a value is a change, two nulls are not."""
    latest = latest_export_lines(exports)
    e = latest.select(*[F.col(c).alias(f"e_{c}") for c in CATALOG_COLUMNS], "exported_at")
    joined = titles.join(e, F.col("show_id") == F.col("e_show_id"))
    flags = [
        F.when(~F.col(c).eqNullSafe(F.col(f"e_{c}")), F.lit(c)) for c in CATALOG_COLUMNS if c != "show_id"
    ]
    return joined.select("show_id", F.array_compact(F.array(*flags)).alias("changed"), "exported_at")


def title_history(known: DataFrame, exports: DataFrame) -> DataFrame:
    """All versions of each title once ``exports`` are merged into ``known``, which is a
    catalog, whose rows are first versions, or an earlier history.

    Lines apply in order of ``exported_at``. One that changes nothing makes no version, so
    repeated lines and lines merged before leave no trace. Merging in several runs gives the
    same history as in one, provided that earlier lines come first.
    """
    since = F.col("valid_from") if "valid_from" in known.columns else F.lit(None).cast("timestamp")
    lines = typed_exports(exports).where(has_show_id()).select(*CATALOG_COLUMNS, F.col("exported_at").alias("valid_from"))
    both = known.select(*CATALOG_COLUMNS, since.alias("valid_from")).unionByName(lines)
    in_time = Window.partitionBy("show_id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*[c for c in CATALOG_COLUMNS if c != "show_id"])
    before = F.lag(values).over(in_time)
    changed = both.withColumn("_changed", before.isNull() | ~before.eqNullSafe(values)).where("_changed").drop("_changed")
    return changed.select(
        "show_id", F.row_number().over(in_time).alias("version"), *CATALOG_COLUMNS[1:], "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )
