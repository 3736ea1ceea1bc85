"""Analytics over the activity logs the catalog app writes: title clicks and
recommendation searches.

The view log is the largest table and one title draws about a tenth of all clicks,
so every job here aggregates before it joins: partial (map-side) aggregation folds
the hot title inside each task, and the joins that follow see one row per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..functions.values import parse_params, utc_date
from ..schema import FILTER_METHOD, SIMILARITY_METHOD
from ..session import ensure_checkpoint_dir
from .ordering import number_rows, top_k_per_group
from .staging import staged

CLICK_KEY = ["show_id", "title", "action_type", "interaction_time"]
SEARCH_KEY = ["search_method", "query_parameters", "results_count", "search_time"]


def normalized_action(col: str = "action_type"):
    """Action trimmed and lower-cased; a missing action is a plain view."""
    return F.coalesce(F.lower(trim_ws(col)), F.lit("view"))


def dedupe_interactions(clicks: DataFrame) -> DataFrame:
    """One row per click logged several times: the lowest id and the copy count.
    Grouping keys compare nulls as equal."""
    return clicks.groupBy(*CLICK_KEY).agg(
        F.min("interaction_id").alias("interaction_id"), F.count(F.lit(1)).alias("copies")
    ).select("interaction_id", *CLICK_KEY, "copies")


def title_view_counts(clicks: DataFrame, titles: DataFrame) -> DataFrame:
    """Views per title split by origin, last view time and the catalog title."""
    deduped = dedupe_interactions(clicks).where(F.col("show_id").isNotNull())
    action = normalized_action()
    per_title = deduped.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(action == "view").alias("detail_views"),
        F.count_if(action == "view_filter_rec").alias("filter_views"),
        F.count_if(action == "view_ml_rec").alias("ml_views"),
        F.max("interaction_time").alias("last_viewed"),
    )
    named = per_title.join(titles.select("show_id", F.col("title").alias("catalog_title")), "show_id", "left")
    ranked = number_rows(named, [F.col("views").desc(), F.col("show_id").asc()])
    return ranked.select(
        "show_id", "catalog_title", "views", "detail_views", "filter_views", "ml_views", "last_viewed",
        F.col("rank").cast("int"),
    )


def weekly_top_titles(clicks: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles of each type per week (Monday to Sunday, UTC), with the
    place in the list of the week before and the number of weeks listed so far. Views are
    summed per week and title before the catalog is joined."""
    monday = F.date_sub(F.next_day(utc_date("interaction_time"), "Mon"), 7)
    views = dedupe_interactions(clicks).groupBy(monday.alias("week_start"), "show_id").agg(F.count(F.lit(1)).alias("views"))
    known = views.join(titles.where(F.col("type").isNotNull()).select("show_id", "type", "title"), "show_id")
    listed = top_k_per_group(known, ["week_start", "type"], [F.col("views").desc(), F.col("show_id").asc()], k)
    weeks = Window.partitionBy("show_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(weeks)
    previous = F.when(before["week_start"] == F.date_sub("week_start", 7), before["rank"])
    return listed.select(
        "week_start", "type", "rank", "show_id", "title", "views", previous.alias("previous_rank"),
        F.row_number().over(weeks).cast("long").alias("weeks_listed"),
    )


def orphan_interactions(clicks: DataFrame, titles: DataFrame) -> DataFrame:
    """Show ids in the log that are null or absent from the catalog, with their row
    counts, first and last times and a sample logged title."""
    per_id = clicks.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("interaction_time").alias("first_seen"),
        F.max("interaction_time").alias("last_seen"),
        F.min("title").alias("sample_title"),
    )
    # A null show_id never equals a catalog id, so the anti join keeps it.
    return per_id.join(titles.select("show_id"), "show_id", "left_anti")


def recommendation_conversion(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per UTC day: searches of each method, the clicks from each kind of pick and
    the click-through rates."""
    s = searches.dropDuplicates(SEARCH_KEY).groupBy(utc_date("search_time").alias("day")).agg(
        F.count_if(F.col("search_method") == FILTER_METHOD).alias("filter_searches"),
        F.count_if(F.col("search_method") == SIMILARITY_METHOD).alias("ml_searches"),
    )
    action = F.lower(trim_ws("action_type"))
    c = clicks.dropDuplicates(CLICK_KEY).groupBy(utc_date("interaction_time").alias("day")).agg(
        F.count_if(action == "view_filter_rec").alias("filter_clicks"),
        F.count_if(action == "view_ml_rec").alias("ml_clicks"),
    )
    both = s.join(c, "day", "full_outer")

    def z(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    out = both.select(
        "day", z("filter_searches").alias("filter_searches"), z("ml_searches").alias("ml_searches"),
        z("filter_clicks").alias("filter_clicks"), z("ml_clicks").alias("ml_clicks"),
    )
    return out.withColumns({
        "filter_ctr": F.try_divide(F.col("filter_clicks").cast("double"), F.col("filter_searches")),
        "ml_ctr": F.try_divide(F.col("ml_clicks").cast("double"), F.col("ml_searches")),
    })


def search_facet_usage(searches: DataFrame) -> DataFrame:
    """How often each (facet, value) is chosen in attribute searches."""
    # Parsed once into a column; the explode skips rows whose map is null.
    parsed = searches.where(F.col("search_method") == FILTER_METHOD).select(
        parse_params("query_parameters").alias("params"), "results_count"
    )
    pairs = parsed.select(F.explode("params").alias("facet", "value"), "results_count")
    usage = pairs.groupBy("facet", "value").agg(
        F.count(F.lit(1)).alias("searches"), F.avg("results_count").alias("mean_results")
    )
    # Facets are a handful of selector names and their values a bounded vocabulary.
    w = Window.partitionBy("facet").orderBy(F.col("searches").desc(), F.col("value").asc())
    return usage.withColumn("rank", F.row_number().over(w))


def popular_seed_titles(searches: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles asked for similar-title recommendations, how often, and how many catalog
    rows still carry that exact title."""
    parsed = searches.where(F.col("search_method") == SIMILARITY_METHOD).select(
        parse_params("query_parameters").alias("params"), "search_time"
    )
    seeds = parsed.where(F.coalesce(F.map_contains_key("params", F.lit("title")), F.lit(False))).select(
        F.col("params")["title"].alias("title"), "search_time"
    )
    per_title = seeds.groupBy("title").agg(F.count(F.lit(1)).alias("searches"), F.max("search_time").alias("last_searched"))
    catalog = titles.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("catalog_rows"))
    joined = per_title.join(catalog, "title", "left").withColumn("catalog_rows", F.coalesce("catalog_rows", F.lit(0)).cast("long"))
    ranked = number_rows(joined, [F.col("searches").desc(), F.col("title").asc()])
    return ranked.select("title", "searches", "last_searched", "catalog_rows", F.col("rank").cast("int"))


def _misra_gries(counters: int):
    """A per-partition Misra-Gries summary over Arrow batches: at most ``counters``
    ids survive each merge, each count under-estimated by at most rows/(counters+1).
    The partition's row count comes out as a row with ``is_total`` set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            ids = batch["show_id"].dropna()
            if ids.empty:
                continue
            summary = summary.add(ids.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({
            "show_id": list(summary.index) + [None],
            "count": list(summary.to_numpy(dtype="int64")) + [rows],
            "is_total": [False] * len(summary) + [True],
        })

    return run


def approx_top_viewed_titles(clicks: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Titles with at least ``support`` of all clicks, by mergeable Misra-Gries
    summaries: every partition keeps a bounded number of counters, and the summed
    summaries under-count any id by at most ``error / 2`` of all rows.

    An id is returned when its summed counter reaches ``support - error / 2`` of the
    rows, so no heavy title is missed and none below ``support - error / 2`` is kept;
    the estimate adds back half the worst-case under-count.
    """
    slack = error / 2
    counters = int(1 / slack)
    summaries = clicks.select("show_id").mapInPandas(
        _misra_gries(counters), "show_id string, count long, is_total boolean"
    )
    # Written once, so that the log is read in a single pass.
    merged = staged(summaries.groupBy("show_id", "is_total").agg(F.sum("count").alias("count")), "click-summaries")
    total = merged.where("is_total").agg(F.sum("count")).first()[0] or 0
    kept = merged.where(~F.col("is_total") & (F.col("count") >= (support - slack) * total))
    return kept.select("show_id", (F.col("count") + int(total * slack / 2)).cast("long").alias("estimate"))


def approx_daily_distinct_titles(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct titles clicked per UTC day."""
    return (
        clicks.groupBy(utc_date("interaction_time").alias("day"))
        .agg(F.approx_count_distinct("show_id", rsd).alias("estimate"))
        .withColumn("estimate", F.col("estimate").cast("long"))
    )


# Upper bounds of the lateness buckets, in seconds, with their labels.
LATENESS_BUCKETS = [(3600, "under 1 hour"), (86_400, "1 hour to 1 day"), (604_800, "1 day to 1 week")]


def click_lateness(clicks: DataFrame) -> DataFrame:
    """Each click with ``lateness_s``: how far its time lies before the latest time
    logged earlier (by interaction_id), in seconds; 0 when it is not late.

    The running maximum over arrival order is computed without a single-task window:
    rows are range-partitioned by id and checkpointed, each partition takes its own
    running maximum, and the maxima of earlier partitions (one row per partition)
    are folded in.
    """
    ensure_checkpoint_dir(clicks.sparkSession)
    ordered = (
        clicks.select("interaction_id", "interaction_time")
        .repartitionByRange("interaction_id")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    inside = Window.partitionBy("_part").orderBy("interaction_id").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_prev", F.max("interaction_time").over(inside))
    part_max = ordered.groupBy("_part").agg(F.max("interaction_time").alias("_pmax"))
    earlier = part_max.withColumn(
        "_before", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", "_before")
    prev = F.greatest(F.col("_prev"), F.col("_before"))
    lateness = F.greatest(F.lit(0.0), F.unix_micros(prev).cast("double") - F.unix_micros("interaction_time")) / 1e6
    return local.join(F.broadcast(earlier), "_part").select(
        "interaction_id", "interaction_time", F.coalesce(lateness, F.lit(0.0)).alias("lateness_s")
    )


def late_click_profile(clicks: DataFrame) -> DataFrame:
    """How late late clicks are: per lateness bucket, the number of late clicks,
    their share of all clicks, and the median and largest lateness in seconds."""
    late = click_lateness(clicks)
    bucket = F.lit("over 1 week")
    for bound, label in reversed(LATENESS_BUCKETS):
        bucket = F.when(F.col("lateness_s") < bound, F.lit(label)).otherwise(bucket)
    total = clicks.agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = late.where(F.col("lateness_s") > 0).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("late_clicks"),
        F.percentile_approx("lateness_s", 0.5).alias("median_s"),
        F.max("lateness_s").alias("max_s"),
    )
    return per_bucket.crossJoin(F.broadcast(total)).select(
        "bucket", "late_clicks", (F.col("late_clicks") / F.col("_n") * 100).alias("pct_of_clicks"), "median_s", "max_s"
    )
