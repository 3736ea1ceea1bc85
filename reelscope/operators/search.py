"""Catalog lookups the assistant answers with: newest titles under a condition,
best title matches, people searches and reproducible random picks.

Text conditions follow SQL ``LIKE '%term%'`` ignoring case, so % and _ in a term stay
wildcards. "Newest" is release_year descending, nulls last, ties by show_id. The
"best match" for a term is the matching title with the fewest characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import like_contains, truncate_text
from .ordering import top_k
from .substring_join import like_matches

def newest_order():
    """Release year descending, nulls last, ties by show_id."""
    return [F.col("release_year").desc_nulls_last(), F.col("show_id").asc()]


def _best_order():
    return [F.length("title").asc(), F.col("show_id").asc()]


def clamp(n: int, low: int, high: int) -> int:
    """``n`` limited to the range [low, high]."""
    return max(low, min(high, n))


def trending_shows(df: DataFrame, k: int = 5) -> DataFrame:
    """TV shows by year added, then release year, newest first."""
    shows = df.where(F.col("type") == "TV Show")
    order = [F.col("year_added").desc_nulls_last(), F.col("release_year").desc_nulls_last(), F.col("show_id").asc()]
    return top_k(shows, order, k).select("show_id", "title", "release_year", "rating", "rank")


def top_from_country(df: DataFrame, country: str, k: int = 5) -> DataFrame:
    """The newest titles whose country matches, at most ten."""
    k = min(k, 10)
    hits = df.where(like_contains("country", country))
    return top_k(hits, newest_order(), k).select("show_id", "title", "type", "release_year", "rating", "rank")


def best_match(df: DataFrame, term: str) -> DataFrame:
    """The one catalog row whose title best matches ``term`` (no row when none)."""
    return df.where(like_contains("title", term)).orderBy(*_best_order()).limit(1)


def director_of(df: DataFrame, term: str) -> DataFrame:
    """Title, director, year and type of the best title match."""
    return best_match(df, term).select("show_id", "title", "director", "release_year", "type")


def titles_by_director(df: DataFrame, name: str, k: int = 5) -> DataFrame:
    """The newest titles whose director field matches a name."""
    hits = df.where(like_contains("director", name))
    return top_k(hits, newest_order(), k).select("show_id", "title", "release_year", "type", "rank")


def cast_of(df: DataFrame, term: str) -> DataFrame:
    """Title, shortened cast and year of the best title match."""
    return best_match(df, term).select("show_id", "title", truncate_text("cast_members", 200).alias("cast"), "release_year")


def titles_by_actor(df: DataFrame, name: str, k: int = 5) -> DataFrame:
    """The newest titles whose cast matches a name."""
    hits = df.where(like_contains("cast_members", name))
    return top_k(hits, newest_order(), k).select("show_id", "title", "release_year", "type", "rank")


def newest_where(df: DataFrame, n: int, type: str | None = None, genre: str | None = None, country: str | None = None) -> DataFrame:
    """The newest ``n`` titles under optional type, genre and country conditions."""
    cond = F.lit(True)
    if type is not None:
        cond = cond & F.coalesce(F.col("type") == type, F.lit(False))
    if genre is not None:
        cond = cond & like_contains("listed_in", genre)
    if country is not None:
        cond = cond & like_contains("country", country)
    return top_k(df.where(cond), newest_order(), n)


def top_n_titles(df: DataFrame, n: int, type: str | None = None, genre: str | None = None, country: str | None = None) -> DataFrame:
    """The newest ``n`` titles (n clamped to 1-10) under optional conditions."""
    return newest_where(df, clamp(n, 1, 10), type, genre, country).select(
        "show_id", "title", "type", "release_year", "rating", "rank"
    )


def release_year_of(df: DataFrame, term: str) -> DataFrame:
    """Title, year and type of the best title match."""
    return best_match(df, term).select("show_id", "title", "release_year", "type")


def detail_columns():
    """The display columns of a title record, long fields shortened."""
    return [
        "show_id", "title", "type", "release_year", "rating", "director", "country",
        truncate_text("listed_in", 80).alias("genres"),
        truncate_text("cast_members", 100).alias("cast"),
        truncate_text("description", 160).alias("description"),
    ]


def title_details(df: DataFrame, term: str) -> DataFrame:
    """The display record of the best title match."""
    return best_match(df, term).select(*detail_columns())


def browse_genre(df: DataFrame, genre: str, k: int = 5) -> DataFrame:
    """The newest titles of a genre, either type."""
    hits = df.where(like_contains("listed_in", genre))
    return top_k(hits, newest_order(), k).select("show_id", "title", "type", "release_year", "rank")


def best_matches(terms: DataFrame, catalog: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """For each distinct ``term``, the best title match: (term, show_id, title, *extra)."""
    cols = ["title", *[c for c in extra if c not in ("title", "show_id")]]
    return best_of(like_matches(terms, catalog, "title", cols), cols)


def best_of(matches: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The match with the shortest title per term (ties by show_id) from
    (term, show_id, title, ...) rows."""
    best = matches.groupBy("term").agg(
        F.min_by(
            F.struct("show_id", *cols),
            F.struct(F.length("title").alias("len"), F.col("show_id").alias("id")),
        ).alias("m")
    )
    return best.select("term", "m.*")


def title_fallback(spark_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Describe the best match of the first term (in list order, repeats and terms
    under two characters skipped) that finds one."""
    spark = spark_df.sparkSession
    seen, rows = set(), []
    for pos, t in enumerate(terms):
        if t is None or t in seen:
            continue
        seen.add(t)
        if len(t) >= 2:
            rows.append((t, pos))
    if not rows:
        return spark_df.limit(0).select(F.lit(None).cast("string").alias("term"), F.lit(None).cast("int").alias("term_position"), *detail_columns())
    wanted = spark.createDataFrame(rows, "term string, term_position int")
    hits = best_matches(wanted.select("term"), spark_df, ["type", "release_year", "rating", "director", "country", "listed_in", "cast_members", "description"])
    first = hits.join(F.broadcast(wanted), "term").orderBy("term_position").limit(1)
    return first.select("term", "term_position", *detail_columns())


def random_picks(df: DataFrame, genre: str = "Dramas", type: str | None = None, n: int = 3, seed: str = "") -> DataFrame:
    """Up to ``n`` (at most 10) titles of a genre in the order of md5(seed:show_id):
    the same seed gives the same picks, whatever the partitioning."""
    cond = like_contains("listed_in", genre)
    if type is not None:
        cond = cond & F.coalesce(F.col("type") == type, F.lit(False))
    keyed = df.where(cond).withColumn("_key", F.md5(F.concat(F.lit(f"{seed}:"), F.col("show_id"))))
    return top_k(keyed, [F.col("_key").asc(), F.col("show_id").asc()], min(n, 10)).select(
        "show_id", "title", "type", "release_year", "rating", "rank"
    )
