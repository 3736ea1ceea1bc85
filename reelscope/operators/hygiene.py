"""Counts of dirty values in the catalog and in its exports, to track how clean they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS, trim_ws
from ..functions.values import utc_date


def _padded(column: str) -> Column:
    return trim_ws(column) != F.col(column)


def _stray_comma(column: str) -> Column:
    pieces = F.split(column, ",")
    return (F.size(pieces) > 1) & F.exists(pieces, lambda piece: trim_ws(piece) == "")


def _duration(column: str) -> Column:
    return F.lower(trim_ws(column)).rlike(f"^[0-9]+{WS}+(min|seasons?)$")


# What is checked per column, besides repeated ids.
CHECKS = [
    ("title", "padded", _padded),
    ("date_added", "padded", _padded),
    ("director", "stray_comma", _stray_comma),
    ("cast_members", "stray_comma", _stray_comma),
    ("country", "stray_comma", _stray_comma),
    ("listed_in", "stray_comma", _stray_comma),
    ("rating", "duration_in_rating", _duration),
]


def hygiene_report(titles: DataFrame, exports: DataFrame) -> DataFrame:
    """Dirty values per checked column: of ``titles`` as a whole and of each UTC day of
    ``exports``.

    Returns ``source``, ``export_day`` (null for titles), ``column_name``, ``issue``,
    ``dirty`` and ``rows`` (all rows of the group), with rows for clean columns too. An id
    counts as repeated in every line but its first, so later exports leave earlier days'
    figures as they are. Nulls are never dirty; a table without rows has no groups.
    """
    columns = ["show_id", *[name for name, _, _ in CHECKS]]
    lines = titles.select(F.lit("titles").alias("source"), F.lit(None).cast("timestamp").alias("exported_at"), *columns)
    exported = exports.withColumnRenamed("cast", "cast_members")
    lines = lines.unionByName(exported.select(F.lit("title_exports").alias("source"), "exported_at", *columns))
    group = ["source", utc_date("exported_at").alias("export_day")]

    checks = [("show_id", "repeated_id", F.col("show_id").isNotNull()), *[(c, issue, is_dirty(c)) for c, issue, is_dirty in CHECKS]]
    counts = lines.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(issue).alias("issue"), F.count_if(dirty).alias("dirty"))
            for c, issue, dirty in checks
        ]).alias("found"),
    )
    counts = counts.select("source", "export_day", F.inline("found"), "rows")
    # Lines with an id, less the first line of each id, are the repeated ones.
    firsts = lines.where("show_id is not null").groupBy("source", "show_id").agg(F.min("exported_at").alias("exported_at"))
    firsts = firsts.groupBy(*group).agg((-F.count(F.lit(1))).alias("dirty")).select(
        "source", "export_day", F.lit("show_id").alias("column_name"), F.lit("repeated_id").alias("issue"), "dirty",
        F.lit(0).cast("long").alias("rows"),
    )
    return counts.unionByName(firsts).groupBy("source", "export_day", "column_name", "issue").agg(
        F.sum("dirty").alias("dirty"), F.sum("rows").alias("rows")
    )
