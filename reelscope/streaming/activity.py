"""Structured Streaming jobs over the activity logs and the catalog.

Every job reads a Parquet source (a folder the logs land in, or one file) with a
declared schema, keeps its state in a checkpoint folder, and writes through
``foreachBatch`` into a table partitioned by micro-batch id. A batch replayed after
a failure overwrites only its own partition, so restarts neither lose nor repeat
rows.

Aggregating jobs write the rows each batch changed (update mode); the current
result is the latest row per key across batches, read with ``latest_rows``. Their
state is one row per key (hour and action, day and method, or a single row), so it
stays bounded by the calendar, not by the data, and no watermark is needed: late
rows are always counted in their own window.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..functions.values import pct_truncated, utc_date
from ..operators.activity import normalized_action
from ..operators.aggregates import facet_predicate
from ..operators.cleaning import fill_defaults
from ..schema import CATALOG_SCHEMA, INTERACTION_SCHEMA, SEARCH_SCHEMA
from ..sources.logs import validate_interactions


def read_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None, table: str | None = None
) -> DataFrame:
    """A Parquet stream of the files in folder ``source`` or, when ``table`` is given, of
    that table in it, be it a single file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if table:
        # A pattern that matches one name: Spark lists what it finds there, file or folder.
        source = f"{source.rstrip('/')}/{table[:-1]}[{table[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(target: str, day_of: str | None = None):
    """Write one micro-batch into its own ``batch_id`` partition (and, with
    ``day_of``, UTC ``day`` partitions below it); a replayed batch overwrites
    exactly the partitions it wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id))
        columns = ["batch_id"]
        if day_of:
            out = out.withColumn("day", utc_date(day_of))
            columns.append("day")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(target)
    return write


def _start(stream: DataFrame, checkpoint: str, target: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# What the aggregating jobs write, beside the number of the batch.
HOURLY_CLICKS = "window_start timestamp, window_end timestamp, action string, clicks long"
DAILY_SEARCHES = "day date, search_method string, searches long, zero_results long, mean_results double"
KPI_SUMS = "total long, movies long, tv_shows long, year_sum long, year_count long"


def read_written(spark: SparkSession, target: str, schema: str | StructType) -> DataFrame:
    """What a stream has written to ``target``: nothing yet where no batch had rows."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, target: str, key: list[str], schema: str) -> DataFrame:
    """The newest version of each key's row across the batch partitions."""
    changes = read_written(spark, target, f"{schema}, batch_id long")
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")


def hourly_click_counts(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, table: str | None = None,
) -> StreamingQuery:
    """Clicks per (UTC hour, normalised action), updated as the view log arrives."""
    clicks = read_stream(spark, source, INTERACTION_SCHEMA, max_files_per_trigger, table)
    counts = clicks.groupBy(F.window("interaction_time", "1 hour").alias("w"), normalized_action().alias("action")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "clicks")
    return _start(out, checkpoint, target, "update", available_now)


def daily_search_counts(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, table: str | None = None,
) -> StreamingQuery:
    """Searches per (UTC day, method): count, zero-result count and mean results."""
    searches = read_stream(spark, source, SEARCH_SCHEMA, max_files_per_trigger, table)
    out = searches.groupBy(utc_date("search_time").alias("day"), "search_method").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("results_count") == 0).alias("zero_results"),
        F.avg("results_count").alias("mean_results"),
    )
    return _start(out, checkpoint, target, "update", available_now)


def stream_activity_log(
    spark: SparkSession, source: str, checkpoint: str, target: str, quarantine: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, table: str | None = None,
) -> StreamingQuery:
    """Validate arriving clicks and append them to ``target`` (rejected ones, with a
    reason, to ``quarantine``). A click delivered twice is written once: each batch leaves
    out the ids that earlier batches wrote for the same days, so the stream keeps no state
    and reads only the days that it adds to."""
    clicks = read_stream(spark, source, INTERACTION_SCHEMA, max_files_per_trigger, table)
    written = StructType([*INTERACTION_SCHEMA, StructField("batch_id", LongType()), StructField("day", DateType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted, rejected = validate_interactions(batch.dropDuplicates(["interaction_id"]))
        _batch_writer(quarantine)(rejected, batch_id)
        days = [row.day for row in accepted.select(utc_date("interaction_time").alias("day")).distinct().collect()]
        # A batch that runs again replaces what it wrote itself.
        before = read_written(batch.sparkSession, target, written).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        new = accepted.join(before.select("interaction_id"), "interaction_id", "left_anti")
        _batch_writer(target, day_of="interaction_time")(new, batch_id)
        batch.unpersist()

    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_kpis(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    genre=None, type=None, country=None, rating=None,
    available_now: bool = True, max_files_per_trigger: int | None = None, table: str | None = None,
) -> StreamingQuery:
    """Running sums behind the headline figures of the (optionally filtered) filled
    catalog, one row, as titles are appended."""
    titles = fill_defaults(read_stream(spark, source, CATALOG_SCHEMA, max_files_per_trigger, table))
    sums = titles.where(facet_predicate(genre, type, country, rating)).groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows"),
        F.sum("release_year").alias("year_sum"),
        F.count("release_year").alias("year_count"),
    )
    return _start(sums, checkpoint, target, "complete", available_now)


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The headline figures from the running sums written by ``live_kpis``."""
    return sums.select(
        "total", "movies", "tv_shows",
        pct_truncated(F.col("movies"), F.col("total")).alias("movie_pct"),
        pct_truncated(F.col("tv_shows"), F.col("total")).alias("show_pct"),
        F.try_divide(F.col("year_sum").cast("double"), F.col("year_count")).cast("int").alias("avg_release_year"),
    )
