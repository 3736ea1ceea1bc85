"""Streaming jobs run to completion over a table: each starts its stream with an
``availableNow`` trigger (every row that has arrived, in as many micro-batches as
the source allows), waits for it, and returns the current result table.

Checkpoint and output folders default to fresh folders under the shared root; pass
the same folders again to resume a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import INTERACTION_SCHEMA
from ..session import fresh_dir
from ..sources.catalog import table_file
from ..streaming import activity as st


def _folders(spark, name, checkpoint, target):
    base = fresh_dir(spark, name) if checkpoint is None or target is None else None
    return checkpoint or f"{base}/checkpoint", target or f"{base}/table"


def interaction_counts_windowed(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                                target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly clicks per action, kept current from the view log read as a stream."""
    checkpoint, target = _folders(spark, "hourly_clicks", checkpoint, target)
    st.hourly_click_counts(spark, data_dir, checkpoint, target, max_files_per_trigger=max_files_per_trigger,
                           table=table_file("user_interactions")).awaitTermination()
    return st.latest_rows(spark, target, ["window_start", "action"], st.HOURLY_CLICKS)


INTERACTION_COUNTS_WINDOWED_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, interaction_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, interaction_time) + INTERVAL 1 HOUR AS window_end,
       coalesce(lower(trim(action_type)), 'view') AS action, count(*)::BIGINT AS clicks
FROM user_interactions GROUP BY 1, 2, 3
"""


def search_counts_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                         target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily searches per method, zero-result counts and mean results, from a stream."""
    checkpoint, target = _folders(spark, "daily_searches", checkpoint, target)
    st.daily_search_counts(spark, data_dir, checkpoint, target, max_files_per_trigger=max_files_per_trigger,
                           table=table_file("recommendation_logs")).awaitTermination()
    return st.latest_rows(spark, target, ["day", "search_method"], st.DAILY_SEARCHES)


SEARCH_COUNTS_STREAM_SQL = """
SELECT (search_time AT TIME ZONE 'UTC')::DATE AS day, search_method, count(*)::BIGINT AS searches,
       count_if(results_count = 0)::BIGINT AS zero_results, avg(results_count) AS mean_results
FROM recommendation_logs GROUP BY 1, 2
"""


def stream_activity_log(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                        target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validated clicks appended from a stream to a checkpointed log folder."""
    checkpoint, target = _folders(spark, "activity_log", checkpoint, target)
    st.stream_activity_log(
        spark, data_dir, checkpoint, target, f"{target}_quarantine", max_files_per_trigger=max_files_per_trigger,
        table=table_file("user_interactions"),
    ).awaitTermination()
    return st.read_written(spark, target, INTERACTION_SCHEMA).drop("batch_id", "day")


def live_kpis(spark: SparkSession, data_dir: str, checkpoint: str | None = None, target: str | None = None,
              genre=None, type=None, country=None, rating=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The headline figures kept current while titles arrive as a stream."""
    checkpoint, target = _folders(spark, "live_kpis", checkpoint, target)
    st.live_kpis(spark, data_dir, checkpoint, target, genre, type, country, rating,
                 max_files_per_trigger=max_files_per_trigger, table=table_file("titles")).awaitTermination()
    return st.kpis_from_sums(st.latest_rows(spark, target, [], st.KPI_SUMS))
