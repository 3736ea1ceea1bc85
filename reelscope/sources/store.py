"""The app's store: its catalog and its two activity logs, loaded together.

Each table lies in a folder of its own under one root. A load creates what is missing and
adds only what is new, so that it can be run again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CATALOG_COLUMNS
from .catalog import has_show_id
from .logs import log_interactions, log_searches, validate_interactions, validate_searches
from .merged import merge_into_catalog


def refresh_store(
    spark: SparkSession, titles: DataFrame, exports: DataFrame, clicks: DataFrame, searches: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Bring the store at ``root`` up to date and return its tables by name.

    The catalog gains the ``titles`` that it lacks, then takes over the newest line of each
    title in ``exports``. Clicks and searches are appended unless they are there already;
    those that are rejected go to folders beside the logs, with the reason.
    """
    return {
        "catalog": merge_into_catalog(spark, titles, exports, f"{root}/catalog", add_titles=True).select(*CATALOG_COLUMNS),
        "user_interactions": log_interactions(spark, clicks, f"{root}/user_interactions", f"{root}/rejected_interactions"),
        "recommendation_logs": log_searches(spark, searches, f"{root}/recommendation_logs", f"{root}/rejected_searches"),
    }


def load_report(store: dict[str, DataFrame], titles: DataFrame, exports: DataFrame, clicks: DataFrame, searches: DataFrame) -> DataFrame:
    """Per table of the ``store``: rows received for it, repeats included, those of them that
    are rejected, and rows now stored."""
    def count(rows: DataFrame, *names: str) -> DataFrame:
        return rows.agg(*[F.count("*").alias(name) for name in names])

    received = {
        "catalog": (titles.select("show_id").unionByName(exports.select("show_id")), exports.where(~has_show_id())),
        "user_interactions": (clicks, validate_interactions(clicks)[1]),
        "recommendation_logs": (searches, validate_searches(searches)[1]),
    }
    parts = []
    for name, (rows, rejected) in received.items():
        counts = count(rows, "received").join(count(rejected, "rejected")).join(count(store[name], "stored"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "received", "rejected", "stored"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
