"""Multi-output report jobs: the analytics page and the exploratory notebook, each
as one job that writes its tables and returns its headline result.

Inputs read by several outputs are persisted for the job's duration so the
catalog is scanned once, and released at the end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates as agg
from ..operators import profiling as prof
from ..operators import ranking as rk
from ..operators import wordcloud as wc
from ..operators.cleaning import drop_incomplete
from ..operators.similarity import english_stop_words
from ..schema import CATALOG_COLUMNS
from ..session import fresh_dir
from ..sources.catalog import load_catalog, read_titles, table_path
from .. import functions as fn


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def analytics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the filled catalog; write type counts, the top 10 ratings, the release
    trend since 2000 and the top 7 countries under ``out_dir``; return the KPIs."""
    out_dir = out_dir or fresh_dir(spark, "analytics_report")
    catalog = load_catalog(spark, table_path(data_dir, "titles"), table_path(data_dir, "title_exports"))
    filled = catalog.select(*CATALOG_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(agg.value_counts(filled, "type"), f"{out_dir}/type_counts")
        _write(rk.top_ratings(filled, 10), f"{out_dir}/top_ratings")
        _write(agg.release_trend(filled, 2000), f"{out_dir}/release_trend")
        _write(rk.top_countries(filled, 7), f"{out_dir}/top_countries")
        _write(agg.catalog_kpis(filled), f"{out_dir}/kpis")
    finally:
        filled.unpersist()
    return spark.read.parquet(f"{out_dir}/kpis")


def catalog_notebook_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, stop=None) -> DataFrame:
    """The notebook's profile of the raw catalog: writes shapes before and after
    dropping incomplete rows, the duplicate count, the numeric summary, parsed added
    dates, rating-by-type and share tables, and word and phrase tables of country,
    director and genres over the complete view; returns the column profile."""
    out_dir = out_dir or fresh_dir(spark, "notebook_report")
    stop = english_stop_words() if stop is None else list(stop)
    titles = read_titles(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    complete = drop_incomplete(titles)
    try:
        _write(prof.table_shape(spark, {"titles": titles, "titles_complete": complete}), f"{out_dir}/table_shape")
        _write(prof.duplicate_count(titles), f"{out_dir}/duplicate_count")
        _write(prof.describe_numeric(titles), f"{out_dir}/describe_numeric")
        added = fn.parse_date("date_added")
        _write(titles.select("show_id", added.alias("added_date"), *fn.date_parts(added)), f"{out_dir}/date_added")
        _write(agg.rating_by_type(titles), f"{out_dir}/rating_by_type")
        _write(agg.value_shares(titles, "type"), f"{out_dir}/type_shares")
        _write(agg.value_shares(titles, "rating"), f"{out_dir}/rating_shares")
        for col in ("country", "director", "listed_in"):
            _write(wc.word_frequencies(complete, col, stop), f"{out_dir}/words_{col}")
            _write(wc.word_collocations(complete, col, stop), f"{out_dir}/phrases_{col}")
        _write(prof.profile_columns(titles), f"{out_dir}/profile")
    finally:
        titles.unpersist()
    return spark.read.parquet(f"{out_dir}/profile")
