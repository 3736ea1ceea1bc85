"""Catalog aggregates behind the analytics page, the notebook charts and the live
dashboard. Each is a grouped or global aggregate with map-side partial aggregation;
one-row results are combined with one-row cross joins, whose size is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_ci, like_contains, split_list
from ..functions.values import pct_half_even, pct_one_decimal, pct_truncated
from .ordering import number_rows, top_k


def catalog_kpis(filled: DataFrame) -> DataFrame:
    """Total, movies, TV shows, their truncated percentages and the truncated mean year."""
    agg = filled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows"),
        F.avg("release_year").alias("_avg"),
    )
    return agg.select(
        "total",
        "movies",
        "tv_shows",
        pct_truncated(F.col("movies"), F.col("total")).alias("movie_pct"),
        pct_truncated(F.col("tv_shows"), F.col("total")).alias("show_pct"),
        F.col("_avg").cast("int").alias("avg_release_year"),
    )


def value_counts(df: DataFrame, col: str = "rating") -> DataFrame:
    """Rows per distinct non-null value, ranked by count then value."""
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = number_rows(counts, [F.col("count").desc(), F.col("value").asc()])
    return ranked.select("value", "count", F.col("rank").cast("int"))


def value_shares(df: DataFrame, col: str = "type") -> DataFrame:
    """Each value's count and percentage (one decimal) of the non-null rows."""
    vc = value_counts(df, col)
    total = df.agg(F.count(col).alias("_total"))
    return vc.crossJoin(F.broadcast(total)).select(
        "value", "count", pct_one_decimal(F.col("count"), F.col("_total")).alias("share"), "rank"
    )


def cross_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Count of every (row value, column value) pair of non-null values that occur
    in the table, zero where a pair never occurs together."""
    clean = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = clean.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    columns = df.where(F.col(col).isNotNull()).select(col).distinct()
    rows = df.where(F.col(row).isNotNull()).select(row).distinct()
    grid = rows.crossJoin(columns)
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce("count", F.lit(0)).alias("count"))


def rating_by_type(df: DataFrame) -> DataFrame:
    """Count of every (rating, type) pair of values that occur, zeros included."""
    return cross_counts(df, "rating", "type")


def release_trend(filled: DataFrame, since: int = 2000) -> DataFrame:
    """Titles per (release_year, type) from ``since`` on; empty pairs are absent."""
    return (
        filled.where((F.col("release_year") >= since) & F.col("type").isNotNull())
        .groupBy("release_year", "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def genre_pieces(df: DataFrame, col: str = "listed_in") -> DataFrame:
    """One row per genre occurrence: split at commas, trimmed, empties dropped."""
    return df.select(F.explode(split_list(col, ",")).alias("genre"))


def genre_counts(df: DataFrame) -> DataFrame:
    """Occurrences of every genre, ranked by count then genre."""
    counts = genre_pieces(df).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    ranked = number_rows(counts, [F.col("count").desc(), F.col("genre").asc()])
    return ranked.select("genre", "count", F.col("rank").cast("int"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of ``col`` with their position in code-point order."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    ranked = number_rows(values, [F.col(col).asc()])
    return ranked.select(col, F.col("rank").cast("int"))


def distinct_ratings(filled: DataFrame) -> DataFrame:
    """Distinct ratings with their position in code-point order."""
    return distinct_values(filled, "rating")


def distinct_genres(df: DataFrame) -> DataFrame:
    """Genres as the recommendation page splits them: on ', ' exactly, untrimmed."""
    pieces = df.select(F.explode(F.split("listed_in", ", ")).alias("genre")).distinct()
    ranked = number_rows(pieces, [F.col("genre").asc()])
    return ranked.select("genre", F.col("rank").cast("int"))


def _mode(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Most frequent non-null value, smallest on ties; one row (null when empty)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(F.col(col), F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias(alias))


def column_mode(filled: DataFrame) -> DataFrame:
    """Most frequent release year and rating, smallest on ties; a winning placeholder rating is 'N/A'."""
    year = _mode(filled, "release_year", "popular_year")
    rating = _mode(filled, "rating", "_rating").select(
        F.when(F.col("_rating").isin("Unknown", ""), F.lit("N/A")).otherwise(F.col("_rating")).alias("popular_rating")
    )
    return year.crossJoin(rating)


def _year_range(min_c, max_c):
    return F.when(min_c.isNull(), F.lit("N/A")).otherwise(F.concat_ws(" – ", min_c.cast("string"), max_c.cast("string")))


def year_stats(filled: DataFrame) -> DataFrame:
    """Mean release year (half to even), minimum, maximum and a printable range."""
    agg = filled.agg(F.avg("release_year").alias("_avg"), F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"))
    return agg.select(
        F.bround("_avg", 0).cast("int").alias("avg_year"),
        "min_year",
        "max_year",
        _year_range(F.col("min_year"), F.col("max_year")).alias("year_range"),
    )


def type_split(filled: DataFrame) -> DataFrame:
    """Movie and TV show counts, the movie share rounded half to even and the show share its complement."""
    agg = filled.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows"),
    )
    movie_pct = F.coalesce(pct_half_even(F.col("movies"), F.col("_n")), F.lit(0))
    return agg.select(
        "movies",
        "tv_shows",
        movie_pct.alias("movie_pct"),
        F.when(F.col("_n") == 0, F.lit(0)).otherwise(100 - movie_pct).cast("int").alias("tv_pct"),
    )


def facet_predicate(genre=None, type=None, country=None, rating=None):
    """The dashboard's facets: genre and country as case-insensitive literal
    substrings, type and rating as exact values; absent facets filter nothing."""
    cond = F.lit(True)
    if genre is not None:
        cond = cond & contains_ci("listed_in", genre)
    if country is not None:
        cond = cond & contains_ci("country", country)
    if type is not None:
        cond = cond & F.coalesce(F.col("type") == type, F.lit(False))
    if rating is not None:
        cond = cond & F.coalesce(F.col("rating") == rating, F.lit(False))
    return cond


def match_share(filled: DataFrame, genre=None, type=None, country=None, rating=None) -> DataFrame:
    """Rows passing the facets, all rows, and the percentage to one decimal."""
    agg = filled.agg(
        F.count_if(facet_predicate(genre, type, country, rating)).alias("matches"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "matches", "total", F.coalesce(pct_one_decimal(F.col("matches"), F.col("total")), F.lit(0.0)).alias("pct")
    )


def _top_piece(pieces: DataFrame, col: str, alias: str) -> DataFrame:
    counts = pieces.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.coalesce(F.min_by(F.col(col), F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))), F.lit("N/A")).alias(alias)
    )


def dashboard_metrics(selection: DataFrame) -> DataFrame:
    """The dashboard's one-row metrics record for an already filtered filled view.

    Row, genre and country grains are aggregated separately (exploding both lists
    together would multiply counts) and joined as one-row frames.
    """
    base = selection.agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("type") == "Movie").alias("movie_count"),
        F.count_if(F.col("type") == "TV Show").alias("tv_count"),
        F.avg("release_year").alias("_avg"),
        F.min("release_year").alias("_min"),
        F.max("release_year").alias("_max"),
    )
    # Genres, countries, years and ratings as one stream of (kind, value) facts from a
    # single pass; each kind is counted on its own grain, so lists never multiply.
    # Years sort by number (the key) while shown as text.
    def fact(kind: str, value, key):
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), key.alias("key"))

    facts = selection.select(F.explode(F.concat(
        F.transform(split_list("listed_in", ","), lambda g: fact("genre", g, F.lit(None).cast("string"))),
        F.transform(split_list("country", ",", exclude=["Unknown"]), lambda c: fact("country", c, F.lit(None).cast("string"))),
        F.array(
            fact("year", F.col("release_year").cast("string"), F.lpad(F.col("release_year").cast("string"), 11, "0")),
            fact("rating", F.col("rating"), F.lit(None).cast("string")),
        ),
    )).alias("f")).select("f.kind", "f.value", F.coalesce("f.key", "f.value").alias("key")).where(F.col("value").isNotNull())
    counts = facts.groupBy("kind", "value", "key").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("kind").agg(
        F.min_by("value", F.struct((-F.col("_n")).alias("n"), F.col("key").alias("k"))).alias("value")
    )

    def winner(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("value")))

    modes = best.agg(
        F.coalesce(winner("genre"), F.lit("N/A")).alias("pop_genre"),
        F.coalesce(winner("country"), F.lit("N/A")).alias("pop_country"),
        winner("year").cast("int").alias("popular_year"),
        F.when(winner("rating").isin("Unknown", ""), F.lit("N/A")).otherwise(winner("rating")).alias("popular_rating"),
    )
    newest = top_k(
        selection, [F.col("release_year").desc_nulls_last(), F.col("show_id").asc()], 5, "_r"
    ).agg(
        F.array_sort(F.collect_list(F.struct("_r", "title", "type", "release_year", "rating"))).alias("_newest")
    ).select(
        F.transform(
            "_newest",
            lambda s: F.struct(
                s["title"].alias("title"), s["type"].alias("type"),
                s["release_year"].alias("release_year"), s["rating"].alias("rating"),
            ),
        ).alias("newest")
    )
    top4 = top_k(
        counts.where(F.col("kind") == "genre").select(F.col("value").alias("g"), "_n"),
        [F.col("_n").desc(), F.col("g").asc()], 4, "_r",
    ).agg(F.array_sort(F.collect_list(F.struct("_r", "g"))).alias("_top")).select(
        F.transform("_top", lambda s: s["g"]).alias("top_genres")
    )
    movie_pct = F.coalesce(pct_half_even(F.col("movie_count"), F.col("count")), F.lit(0))
    record = base.crossJoin(modes).crossJoin(newest).crossJoin(top4)
    return record.select(
        "count",
        "pop_genre",
        "pop_country",
        F.col("popular_year").alias("pop_year"),
        F.coalesce("popular_rating", F.lit("N/A")).alias("pop_rating"),
        movie_pct.alias("movie_pct"),
        F.when(F.col("count") == 0, F.lit(0)).otherwise(100 - movie_pct).cast("int").alias("tv_pct"),
        "movie_count",
        "tv_count",
        F.bround("_avg", 0).cast("int").alias("avg_year"),
        _year_range(F.col("_min"), F.col("_max")).alias("year_range"),
        F.coalesce("newest", F.array().cast("array<struct<title:string,type:string,release_year:int,rating:string>>")).alias("newest"),
        F.coalesce("top_genres", F.array().cast("array<string>")).alias("top_genres"),
    )


def count_titles(df: DataFrame, type=None, country=None, genre=None) -> DataFrame:
    """Rows meeting every given condition: exact type; country and genre as
    case-insensitive LIKE patterns. Always one row."""
    cond = F.lit(True)
    if type is not None:
        cond = cond & F.coalesce(F.col("type") == type, F.lit(False))
    if country is not None:
        cond = cond & like_contains("country", country)
    if genre is not None:
        cond = cond & like_contains("listed_in", genre)
    return df.agg(F.count_if(cond).alias("count"))


def token_counts(
    df: DataFrame, col: str, sep: str = ",", trim: bool = True, drop_empty: bool = True, exclude=()
) -> DataFrame:
    """Occurrences of every piece of a comma list over all rows, under one of the
    splitting rules the app uses: ``sep=", "`` untrimmed (pieces keep stray commas),
    or ``sep=","`` trimmed with empty pieces dropped or kept; ``exclude`` removes
    exact values. Ranked by count, then value."""
    pieces = df.select(F.explode(split_list(col, sep, trim, drop_empty, exclude)).alias("value"))
    counts = pieces.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    ranked = number_rows(counts, [F.col("count").desc(), F.col("value").asc()])
    return ranked.select("value", "count", F.col("rank").cast("int"))
