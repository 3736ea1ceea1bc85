"""Activity-log sinks: validated, re-runnable appends of title clicks and
recommendation searches to Parquet tables, with a quarantine for rejected rows.

Re-runs are safe: rows whose key is already in the target are skipped, and a Spark
write job commits its files only when the whole job succeeds, so a stopped run
leaves either all of its rows or none.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import trim_ws
from ..functions.values import params_to_json, utc_date
from ..schema import INTERACTION_SCHEMA, SEARCH_SCHEMA, VIEW_ACTIONS


def _existing(spark: SparkSession, target: str, key: str, days: list | None) -> DataFrame | None:
    """Keys in ``target``, those of ``days`` alone if given."""
    try:
        table = spark.read.parquet(target)
    except AnalysisException:
        return None
    return (table if days is None else table.where(F.col("day").isin(days))).select(key)


def append_new(
    spark: SparkSession, rows: DataFrame, target: str, key: str, day_of: str | None = None, days: list | None = None
) -> DataFrame:
    """Append the rows whose ``key`` is not yet in ``target``; returns the rows added.

    With ``day_of`` (a timestamp column) the table is partitioned by its UTC date in
    a ``day`` column, so readers of a date range only open that range's files.
    ``days``, from ``days_of``, limits the search for known keys to these.
    """
    rows = rows.dropDuplicates([key])
    existing = _existing(spark, target, key, days)
    if existing is not None:
        rows = rows.join(existing, key, "left_anti")
    # Rows of a day are brought together, so that each day gets few files; adaptive execution
    # splits days that are too large for one task.
    writer = rows.withColumn("day", utc_date(day_of)).hint("rebalance", "day").write if day_of else rows.write
    if day_of:
        writer = writer.partitionBy("day")
    writer.mode("append").parquet(target)
    return rows


def days_of(rows: DataFrame, time: str) -> list | None:
    """The UTC days of ``rows``, or none if some have no time: these count as logged now, and
    may have been logged on another day before."""
    days = [row[0] for row in rows.select(utc_date(time)).distinct().collect()]
    return None if None in days else days


def read_log(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """A log table as written, without its partition column; it may hold no rows yet."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def validate_interactions(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): actions trimmed and lower-cased, a missing action is a
    plain view; rows need a show_id and a known action. A missing time becomes now."""
    action = F.coalesce(F.lower(trim_ws("action_type")), F.lit("view"))
    reason = (
        F.when(F.col("show_id").isNull(), F.lit("missing show_id"))
        .when(~action.isin(*VIEW_ACTIONS), F.lit("unknown action"))
    )
    checked = clicks.select(
        "interaction_id", "show_id", "title", action.alias("action_type"),
        F.coalesce(F.col("interaction_time"), F.current_timestamp()).alias("interaction_time"),
        reason.alias("reason"), F.col("action_type").alias("raw_action_type"),
    )
    accepted = checked.where(F.col("reason").isNull()).drop("reason", "raw_action_type")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "interaction_id", "show_id", "title", F.col("raw_action_type").alias("action_type"), "interaction_time", "reason"
    )
    return accepted, rejected


def log_interactions(spark: SparkSession, clicks: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append validated clicks to ``target`` and rejected ones, with a reason, to
    ``quarantine``; both keyed by interaction_id. Returns the target as read back."""
    accepted, rejected = validate_interactions(clicks)
    append_new(spark, rejected, quarantine, "interaction_id")
    append_new(spark, accepted, target, "interaction_id", "interaction_time", days_of(clicks, "interaction_time"))
    return read_log(spark, target, INTERACTION_SCHEMA)


def validate_searches(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): parameters rewritten as compact JSON; non-null text
    that is not a printed key-value map is rejected."""
    as_json = params_to_json("query_parameters")
    bad = F.col("query_parameters").isNotNull() & as_json.isNull()
    accepted = searches.where(~bad).select(
        "log_id", "search_method", as_json.alias("query_parameters"), "results_count", "search_time"
    )
    rejected = searches.where(bad).withColumn("reason", F.lit("unreadable parameters"))
    return accepted, rejected


def log_searches(spark: SparkSession, searches: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append searches with JSON parameters to ``target``, unreadable ones to ``quarantine``."""
    accepted, rejected = validate_searches(searches)
    append_new(spark, rejected, quarantine, "log_id")
    append_new(spark, accepted, target, "log_id", "search_time", days_of(searches, "search_time"))
    return read_log(spark, target, SEARCH_SCHEMA)


def append_search(spark: SparkSession, target: str, method: str, params: dict, results: int) -> None:
    """Log one search made by a job: a new id, the method, the parameters as
    compact JSON, the result count and the current time."""
    row = spark.createDataFrame(
        [(uuid.uuid4().int >> 65, method, json.dumps(params, separators=(",", ":"), ensure_ascii=False), int(results))],
        "log_id bigint, search_method string, query_parameters string, results_count int",
    ).withColumn("search_time", F.current_timestamp())
    row = row.select(*SEARCH_SCHEMA.fieldNames()).withColumn("day", utc_date("search_time"))
    row.write.mode("append").partitionBy("day").parquet(target)
