"""How recommendation searches do: logged searches replayed against today's catalog, and
how often the titles that they showed were chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_ci
from ..functions.values import parse_params
from ..schema import FILTER_METHOD
from .activity import SEARCH_KEY
from .filters import ALL_FORMATS, ALL_GENRES, ALL_RATINGS, ALL_YEARS, ERA_LABELS, era_predicate
from .ordering import top_k_per_group
from .staging import broadcast_if_small, staged
from .substring_join import like_matches

SELECTORS = ["genre", "type", "era", "rating"]


def replay_searches(searches: DataFrame, filled: DataFrame, k: int = 10) -> DataFrame:
    """Each distinct attribute search with how often it was made, what it found last time,
    and its ``matches`` and first ``k`` titles in the ``filled`` catalog of today.

    All searches are answered together. Genre texts are matched to the catalog's distinct
    genre lists. Each title then counts under the few selector settings that it passes,
    itself or switched off, and of these only settings that someone searched for are kept.
    """
    params = parse_params("query_parameters")
    made = searches.where(F.col("search_method") == FILTER_METHOD).select(
        *[params[name].alias(name) for name in SELECTORS], "results_count", F.struct("search_time", "log_id").alias("made")
    )
    asked = staged(
        made.dropna(subset=SELECTORS).groupBy(*SELECTORS).agg(F.count("*").alias("searches"), F.max_by("results_count", "made").alias("logged_results")),
        "distinct-searches",
    )
    # Eras that the page doesn't offer filter nothing.
    asked = asked.withColumn("years", F.when(F.col("era").isin(*ERA_LABELS), F.col("era")).otherwise(ALL_YEARS))
    setting = ["genre", "type", "years", "rating"]

    lists = filled.select(F.col("listed_in").alias("show_id"), "listed_in").where("listed_in IS NOT NULL").distinct()
    texts = asked.where(F.col("genre") != ALL_GENRES).select(F.col("genre").alias("term")).distinct()
    holding = like_matches(texts, lists, "listed_in", ["listed_in"]).where(contains_ci("listed_in", F.col("term")))
    holding = staged(holding.select("listed_in", F.col("term").alias("genre")), "genre-lists")

    years = F.coalesce(*[F.when(era_predicate(label), F.lit(label)) for label in ERA_LABELS], F.lit(ALL_YEARS))
    titles = filled.select("show_id", "release_year", "listed_in", "type", "rating", years.alias("years"))
    by_genre = titles.join(broadcast_if_small(holding), "listed_in").unionByName(titles.withColumn("genre", F.lit(ALL_GENRES)))
    passed = by_genre.drop("listed_in")
    for column, off in (("type", ALL_FORMATS), ("years", ALL_YEARS), ("rating", ALL_RATINGS)):
        passed = passed.withColumn(column, F.explode(F.array_distinct(F.array(F.col(column), F.lit(off)))))
    sought = passed.join(broadcast_if_small(asked.select(*setting).distinct()), setting, "left_semi")

    counts = sought.groupBy(*setting).agg(F.count("*").alias("matches"))
    first = top_k_per_group(sought, setting, [F.col("release_year").desc_nulls_last(), F.col("show_id").asc()], k)
    first = first.groupBy(*setting).agg(F.sort_array(F.collect_list(F.struct("rank", "show_id")))["show_id"].alias("top_ids"))
    return asked.join(counts, setting, "left").join(first, setting, "left").select(
        *SELECTORS, "searches", "logged_results", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("top_ids", F.array().cast("array<string>")).alias("top_ids"),
    )


def shown_by_position(searches: DataFrame, results: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per kind of search, title and position on the result page: the searches that had the
    title ``shown`` there first, and those from which it was ``chosen`` according to
    ``attributed`` clicks. Searches logged twice count once."""
    known = searches.join(results.where("visitor_id IS NOT NULL"), "log_id")
    once = known.groupBy(*SEARCH_KEY, "visitor_id", "shown").agg(F.min("log_id").alias("log_id"))
    each = once.select("log_id", "search_method", "shown", F.explode(F.array_distinct("shown")).alias("show_id")).where("show_id IS NOT NULL")
    clicked = attributed.where("log_id IS NOT NULL").select("log_id", "show_id", F.lit(True).alias("clicked")).distinct()
    placed = each.withColumn("position", F.array_position("shown", F.col("show_id")).cast("int")).drop("shown")
    return placed.join(clicked, ["log_id", "show_id"], "left").groupBy("search_method", "show_id", "position").agg(
        F.count("*").alias("shown"), F.count("clicked").alias("chosen")
    )


def position_rates(placed: DataFrame) -> DataFrame:
    """How often titles at each position are chosen, over all titles of ``shown_by_position``."""
    totals = placed.groupBy("search_method", "position").agg(F.sum("shown").alias("shown"), F.sum("chosen").alias("chosen"))
    return totals.withColumn("rate", F.col("chosen") / F.col("shown"))


def shown_title_performance(placed: DataFrame, rates: DataFrame) -> DataFrame:
    """Per title and kind of search: how often it was shown and chosen, how often titles in
    its places are ``expected`` to be, and the ``lift`` of the one over the other."""
    rated = placed.join(broadcast_if_small(rates.select("search_method", "position", "rate")), ["search_method", "position"])
    totals = rated.groupBy("show_id", "search_method").agg(
        F.sum("shown").alias("shown"), F.sum("chosen").alias("chosen"), F.sum(F.col("shown") * F.col("rate")).alias("expected")
    )
    return totals.withColumn("lift", F.try_divide("chosen", "expected"))
