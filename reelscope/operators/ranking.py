"""Top-k and sorted listings of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import split_list
from ..schema import CATALOG_COLUMNS
from .aggregates import genre_pieces
from .ordering import number_rows, top_k


def _count_top(df: DataFrame, col: str, k: int) -> DataFrame:
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, [F.col("count").desc(), F.col(col).asc()], k)
    return ranked.select(col, "count", F.col("rank").cast("int"))


def top_ratings(filled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ratings."""
    return _count_top(filled.where(F.col("rating").isNotNull()), "rating", k)


def top_countries(filled: DataFrame, k: int = 7) -> DataFrame:
    """Countries split on ', ' exactly (no trimming), rows equal to 'Unknown' dropped."""
    pieces = filled.where(F.col("country").isNotNull() & (F.col("country") != "Unknown")).select(
        F.explode(F.split("country", ", ")).alias("country")
    )
    return _count_top(pieces, "country", k)


def top_genres(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent genres."""
    return _count_top(genre_pieces(df), "genre", k)


def facet_options(filled: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` genres, top ``k`` countries and every rating, each ranked by count."""
    genres = filled.select(F.lit("genre").alias("facet"), F.explode(split_list("listed_in", ",", drop_empty=False)).alias("value"))
    countries = filled.select(
        F.lit("country").alias("facet"),
        F.explode(split_list("country", ",", drop_empty=False, exclude=["Unknown"])).alias("value"),
    )
    ratings = filled.where(F.col("rating").isNotNull() & ~F.col("rating").isin("Unknown", "")).select(
        F.lit("rating").alias("facet"), F.col("rating").alias("value")
    )
    counts = genres.unionByName(countries).unionByName(ratings).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("facet").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("facet") == "rating") | (F.col("rank") <= k))


def newest_titles(filled: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest titles: release year descending, nulls last, ties by show_id."""
    order = [F.col("release_year").desc_nulls_last(), F.col("show_id").asc()]
    return top_k(filled, order, k).select("show_id", "title", "type", "release_year", "rating", "rank")


def sorted_titles(df: DataFrame) -> DataFrame:
    """Every title with its position in code-point order, nulls last."""
    ranked = number_rows(df.select("title"), [F.col("title").asc_nulls_last()], "position")
    return ranked.select("title", "position")


def first_rows(df: DataFrame, n: int = 5, from_end: bool = False, key: str = "show_id") -> DataFrame:
    """The first ``n`` rows by ``key`` (nulls last, ties by show_id), or the last ``n``
    still listed in ascending order."""
    asc = [F.col(key).asc_nulls_last(), F.col("show_id").asc()]
    if not from_end:
        return top_k(df, asc, n).select(*CATALOG_COLUMNS, "rank")
    desc = [F.col(key).desc_nulls_first(), F.col("show_id").desc()]
    tail = df.orderBy(*desc).limit(n)
    return tail.withColumn("rank", F.row_number().over(Window.orderBy(*asc))).select(*CATALOG_COLUMNS, "rank")
