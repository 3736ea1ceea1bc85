"""Figures behind the insight page's headline cards: growth, genre shares, country
footprint, the peak year of additions and a segment's yearly share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_list
from .aggregates import facet_predicate
from .ordering import competition_rank, top_k


def yearly_growth(df: DataFrame, year_col: str = "year_added", base: int = 2015) -> DataFrame:
    """Titles per year with growth on the previous year and on a base year."""
    counts = df.where(F.col(year_col).isNotNull()).groupBy(F.col(year_col).alias("year")).agg(F.count(F.lit(1)).alias("count"))
    prev = counts.select((F.col("year") + 1).alias("year"), F.col("count").alias("_prev"))
    base_count = counts.where(F.col("year") == base).agg(F.max("count").alias("_base"))

    def growth(ref: str):
        return F.try_divide((F.col("count") - F.col(ref)).cast("double"), F.col(ref)) * 100

    return (
        counts.join(prev, "year", "left")
        .crossJoin(F.broadcast(base_count))
        .select("year", "count", growth("_prev").alias("prev_growth_pct"), growth("_base").alias("base_growth_pct"))
    )


def genre_shares(filled: DataFrame) -> DataFrame:
    """Titles listing each genre (repeats within a title once), share of all rows, rank."""
    per_title = filled.select(F.explode(F.array_distinct(split_list("listed_in", ","))).alias("genre"))
    counts = per_title.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    total = filled.agg(F.count(F.lit(1)).alias("_total"))
    ranked = competition_rank(counts, "titles")
    return ranked.crossJoin(F.broadcast(total)).select(
        "genre", "titles", (F.try_divide(F.col("titles").cast("double"), F.col("_total")) * 100).alias("share"), "rank"
    )


def country_footprint(df: DataFrame) -> DataFrame:
    """Number of distinct producing countries."""
    pieces = df.select(F.explode(split_list("country", ",", exclude=["Unknown"])).alias("c"))
    return pieces.agg(F.count_distinct("c").alias("countries"))


def peak_year_added(df: DataFrame) -> DataFrame:
    """The year with most additions and its count, earliest on ties."""
    counts = df.where(F.col("year_added").isNotNull()).groupBy("year_added").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("year_added").asc()], 1).select("year_added", "count")


def segment_trend(df: DataFrame, year_col: str = "year_added", genre=None, type=None, country="South Korea", rating=None) -> DataFrame:
    """Per year: all titles, the segment's titles and the segment's share."""
    agg = (
        df.where(F.col(year_col).isNotNull())
        .groupBy(F.col(year_col).alias("year"))
        .agg(F.count_if(facet_predicate(genre, type, country, rating)).alias("segment"), F.count(F.lit(1)).alias("total"))
    )
    return agg.select("year", "segment", "total", (F.col("segment") / F.col("total") * 100).alias("share"))
