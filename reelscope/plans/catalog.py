"""Catalog jobs: each reads the tables under ``data_dir`` and returns one result.

The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their own names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import functions as fn
from ..operators import aggregates as agg
from ..operators import filters as flt
from ..operators import headline as hl
from ..operators import profiling as prof
from ..operators import ranking as rk
from ..operators.cleaning import drop_incomplete, fill_defaults
from ..schema import FILTER_METHOD
from ..session import fresh_dir
from ..sources.catalog import read_table, read_titles
from ..sources.logs import append_search


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_defaults(read_titles(spark, data_dir))


# The filled view in SQL.
FILLED_TITLES_SQL = """
SELECT show_id, type, title,
       coalesce(director, 'Unknown') AS director,
       coalesce(cast_members, 'Unknown') AS cast_members,
       coalesce(country, 'Unknown') AS country,
       coalesce(date_added, 'Unknown') AS date_added,
       release_year,
       coalesce(rating, 'TV-MA') AS rating,
       coalesce(duration, 'Unknown') AS duration,
       listed_in, description,
       coalesce(year_added, 2021) AS year_added
FROM titles
"""


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the filled catalog: total, movies, TV shows, truncated shares and mean release year."""
    return agg.catalog_kpis(_filled(spark, data_dir))


CATALOG_KPIS_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
a AS (SELECT count(*)::BIGINT AS total,
             count_if(type = 'Movie')::BIGINT AS movies,
             count_if(type = 'TV Show')::BIGINT AS tv_shows,
             avg(release_year) AS av FROM f)
SELECT total, movies, tv_shows,
       trunc(movies::DOUBLE / nullif(total, 0) * 100)::INT AS movie_pct,
       trunc(tv_shows::DOUBLE / nullif(total, 0) * 100)::INT AS show_pct,
       trunc(av)::INT AS avg_release_year
FROM a
"""


def value_counts(spark: SparkSession, data_dir: str, col: str = "rating") -> DataFrame:
    """Rows per distinct value of a column of the filled catalog (default rating), ranked by count."""
    return agg.value_counts(_filled(spark, data_dir), col)


VALUE_COUNTS_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
c AS (SELECT rating::VARCHAR AS value, count(*)::BIGINT AS count FROM f WHERE rating IS NOT NULL GROUP BY 1)
SELECT value, count, (row_number() OVER (ORDER BY count DESC, value ASC))::INT AS rank FROM c
"""


def value_shares(spark: SparkSession, data_dir: str, col: str = "type") -> DataFrame:
    """Each value's share of the non-null rows of a raw column (default type), to one decimal."""
    return agg.value_shares(read_titles(spark, data_dir), col)


VALUE_SHARES_SQL = """
WITH c AS (SELECT type AS value, count(*)::BIGINT AS count FROM titles WHERE type IS NOT NULL GROUP BY 1),
t AS (SELECT count(type) AS n FROM titles)
SELECT value, count, round(count::DOUBLE / n * 100, 1) AS share,
       (row_number() OVER (ORDER BY count DESC, value ASC))::INT AS rank
FROM c, t
"""


def rating_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings against content types with zero for pairs that never occur."""
    return agg.rating_by_type(read_titles(spark, data_dir))


RATING_BY_TYPE_SQL = """
WITH r AS (SELECT DISTINCT rating FROM titles WHERE rating IS NOT NULL),
t AS (SELECT DISTINCT type FROM titles WHERE type IS NOT NULL),
c AS (SELECT rating, type, count(*) AS n FROM titles WHERE rating IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2)
SELECT r.rating, t.type, coalesce(c.n, 0)::BIGINT AS count
FROM r CROSS JOIN t LEFT JOIN c ON c.rating = r.rating AND c.type = t.type
"""


def release_trend(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    """Titles per release year and type from ``since`` on, behind the release-year trend chart."""
    return agg.release_trend(_filled(spark, data_dir), since)


RELEASE_TREND_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL})
SELECT release_year, type, count(*)::BIGINT AS count FROM f
WHERE release_year >= 2000 AND type IS NOT NULL GROUP BY 1, 2
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre occurrence of the comma-separated genre lists, ranked."""
    return agg.genre_counts(read_titles(spark, data_dir))


# Genre occurrences: listed_in split at commas, pieces trimmed of spaces, empties dropped.
GENRE_PIECES_SQL = """
SELECT trim(g, ' ') AS genre FROM (SELECT unnest(string_split(listed_in, ',')) AS g FROM titles WHERE listed_in IS NOT NULL)
WHERE trim(g, ' ') <> ''
"""

GENRE_COUNTS_SQL = f"""
WITH c AS (SELECT genre, count(*)::BIGINT AS count FROM ({GENRE_PIECES_SQL}) GROUP BY 1)
SELECT genre, count, (row_number() OVER (ORDER BY count DESC, genre ASC))::INT AS rank FROM c
"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct ratings of the filled catalog, offered as a filter choice."""
    return agg.distinct_ratings(_filled(spark, data_dir))


DISTINCT_RATINGS_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}), d AS (SELECT DISTINCT rating FROM f WHERE rating IS NOT NULL)
SELECT rating, (row_number() OVER (ORDER BY rating))::INT AS rank FROM d
"""


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct genres as the recommendation page splits them (on ', ', untrimmed)."""
    return agg.distinct_genres(read_titles(spark, data_dir))


DISTINCT_GENRES_SQL = """
WITH d AS (SELECT DISTINCT unnest(string_split(listed_in, ', ')) AS genre FROM titles WHERE listed_in IS NOT NULL)
SELECT genre, (row_number() OVER (ORDER BY genre))::INT AS rank FROM d
"""


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent release year and rating of the filled catalog, smallest on ties."""
    return agg.column_mode(_filled(spark, data_dir))


COLUMN_MODE_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
y AS (SELECT release_year AS v, count(*) AS n FROM f WHERE release_year IS NOT NULL GROUP BY 1),
r AS (SELECT rating AS v, count(*) AS n FROM f WHERE rating IS NOT NULL GROUP BY 1)
SELECT (SELECT v FROM y ORDER BY n DESC, v ASC LIMIT 1) AS popular_year,
       (SELECT CASE WHEN v IN ('Unknown', '') THEN 'N/A' ELSE v END FROM r ORDER BY n DESC, v ASC LIMIT 1) AS popular_rating
"""


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean (half to even), minimum and maximum release year with a printable range."""
    return agg.year_stats(_filled(spark, data_dir))


YEAR_STATS_SQL = """
WITH a AS (SELECT avg(release_year) AS av, min(release_year) AS mn, max(release_year) AS mx FROM titles)
SELECT round_even(av, 0)::INT AS avg_year, mn AS min_year, mx AS max_year,
       CASE WHEN mn IS NULL THEN 'N/A' ELSE mn::VARCHAR || ' – ' || mx::VARCHAR END AS year_range
FROM a
"""


def type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and TV show counts, the movie share rounded and the show share its complement."""
    return agg.type_split(_filled(spark, data_dir))


TYPE_SPLIT_SQL = """
WITH a AS (SELECT count(*) AS n, count_if(type = 'Movie')::BIGINT AS movies, count_if(type = 'TV Show')::BIGINT AS tv_shows FROM titles)
SELECT movies, tv_shows,
       coalesce(round_even(movies::DOUBLE / nullif(n, 0) * 100, 0), 0)::INT AS movie_pct,
       CASE WHEN n = 0 THEN 0 ELSE 100 - coalesce(round_even(movies::DOUBLE / nullif(n, 0) * 100, 0), 0) END::INT AS tv_pct
FROM a
"""


def match_share(spark: SparkSession, data_dir: str, genre=None, type="Movie", country="India", rating=None) -> DataFrame:
    """How many titles a facet selection matches, of how many, as a percentage."""
    return agg.match_share(_filled(spark, data_dir), genre=genre, type=type, country=country, rating=rating)


MATCH_SHARE_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
a AS (SELECT count_if(type = 'Movie' AND contains(lower(country), 'india'))::BIGINT AS matches, count(*)::BIGINT AS total FROM f)
SELECT matches, total, coalesce(round(matches::DOUBLE / nullif(total, 0) * 100, 1), 0.0) AS pct FROM a
"""


def dashboard_filter(spark: SparkSession, data_dir: str, genre="Dramas", type=None, country="United States", rating=None) -> DataFrame:
    """The filled catalog restricted by the dashboard's optional facets."""
    return flt.dashboard_filter(_filled(spark, data_dir), genre=genre, type=type, country=country, rating=rating)


DASHBOARD_FILTER_SQL = f"""
SELECT * FROM ({FILLED_TITLES_SQL}) f
WHERE contains(lower(listed_in), 'dramas') AND contains(lower(country), 'united states')
"""


def dashboard_metrics(spark: SparkSession, data_dir: str, genre=None, type=None, country="India", rating=None) -> DataFrame:
    """The dashboard's one-row metrics record for a facet selection."""
    selection = flt.dashboard_filter(_filled(spark, data_dir), genre=genre, type=type, country=country, rating=rating)
    return agg.dashboard_metrics(selection)


def preset_filter(spark: SparkSession, data_dir: str, preset: str = "Horror") -> DataFrame:
    """The filled catalog under one of the dashboard presets (Movies, TV Shows, India, Horror)."""
    return flt.preset_filter(_filled(spark, data_dir), preset)


def count_titles(spark: SparkSession, data_dir: str, type="Movie", country="united states", genre="dramas") -> DataFrame:
    """Titles under optional type, country and genre conditions, as the assistant counts them."""
    return agg.count_titles(read_titles(spark, data_dir), type=type, country=country, genre=genre)


COUNT_TITLES_SQL = """
SELECT count_if(type = 'Movie' AND country ILIKE '%united states%' AND listed_in ILIKE '%dramas%')::BIGINT AS count FROM titles
"""


def top_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ratings of the filled catalog."""
    return rk.top_ratings(_filled(spark, data_dir), k)


TOP_RATINGS_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}), c AS (SELECT rating, count(*)::BIGINT AS count FROM f WHERE rating IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT rating, count, (row_number() OVER (ORDER BY count DESC, rating))::INT AS rank FROM c) WHERE rank <= 10
"""


def top_countries(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` countries producing most titles, each co-production counting for each country."""
    return rk.top_countries(_filled(spark, data_dir), k)


TOP_COUNTRIES_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
p AS (SELECT unnest(string_split(country, ', ')) AS country FROM f WHERE country <> 'Unknown'),
c AS (SELECT country, count(*)::BIGINT AS count FROM p GROUP BY 1)
SELECT * FROM (SELECT country, count, (row_number() OVER (ORDER BY count DESC, country))::INT AS rank FROM c) WHERE rank <= 7
"""


def top_genres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent genres."""
    return rk.top_genres(read_titles(spark, data_dir), k)


TOP_GENRES_SQL = f"""
WITH c AS (SELECT genre, count(*)::BIGINT AS count FROM ({GENRE_PIECES_SQL}) GROUP BY 1)
SELECT * FROM (SELECT genre, count, (row_number() OVER (ORDER BY count DESC, genre))::INT AS rank FROM c) WHERE rank <= 5
"""


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filter choices: top genres, top countries and all ratings by frequency."""
    return rk.facet_options(_filled(spark, data_dir))


FACET_OPTIONS_SQL = f"""
WITH f AS ({FILLED_TITLES_SQL}),
p AS (
  SELECT 'genre' AS facet, trim(unnest(string_split(listed_in, ',')), ' ') AS value FROM f WHERE listed_in IS NOT NULL
  UNION ALL
  SELECT 'country', v FROM (SELECT trim(unnest(string_split(country, ',')), ' ') AS v FROM f) WHERE v <> 'Unknown'
  UNION ALL
  SELECT 'rating', rating FROM f WHERE rating NOT IN ('Unknown', '')
),
c AS (SELECT facet, value, count(*)::BIGINT AS count FROM p GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY count DESC, value))::INT AS rank FROM c)
SELECT * FROM r WHERE facet = 'rating' OR rank <= 15
"""


def newest_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` newest titles of the filled catalog."""
    return rk.newest_titles(_filled(spark, data_dir), k)


NEWEST_TITLES_SQL = f"""
SELECT * FROM (
  SELECT show_id, title, type, release_year, rating,
         (row_number() OVER (ORDER BY release_year DESC NULLS LAST, show_id))::INT AS rank
  FROM ({FILLED_TITLES_SQL})) WHERE rank <= 5
"""


def sorted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title in code-point order with its position, for the similar-title picker."""
    return rk.sorted_titles(read_titles(spark, data_dir))


SORTED_TITLES_SQL = """
SELECT title, (row_number() OVER (ORDER BY title ASC NULLS LAST, show_id))::BIGINT AS position FROM titles
"""


def first_rows(spark: SparkSession, data_dir: str, n: int = 5, from_end: bool = False, key: str = "show_id") -> DataFrame:
    """The first (or, with ``from_end``, last) ``n`` rows by a sort key, for inspection."""
    return rk.first_rows(read_titles(spark, data_dir), n, from_end, key)


FIRST_ROWS_SQL = """
SELECT * FROM (SELECT *, (row_number() OVER (ORDER BY show_id))::INT AS rank FROM titles) WHERE rank <= 5
"""


def last_rows(spark: SparkSession, data_dir: str, n: int = 5, key: str = "release_year") -> DataFrame:
    """The last ``n`` rows by a sort key, listed in ascending order."""
    return rk.first_rows(read_titles(spark, data_dir), n, True, key)


def filter_era(spark: SparkSession, data_dir: str, era: str = "golden") -> DataFrame:
    """Titles of one release era: new, golden or classic."""
    return flt.filter_era(read_titles(spark, data_dir), era)


FILTER_ERA_SQL = "SELECT show_id, title, release_year FROM titles WHERE release_year BETWEEN 2010 AND 2019"


def filter_contains(spark: SparkSession, data_dir: str, col: str = "listed_in", text: str = "dramas", regex: bool = False) -> DataFrame:
    """Titles whose column contains a text ignoring case, literally or as a regex."""
    return flt.filter_contains(_filled(spark, data_dir), col, text, regex)


FILTER_CONTAINS_SQL = f"""
SELECT show_id, listed_in AS value FROM ({FILLED_TITLES_SQL}) WHERE contains(lower(listed_in), 'dramas')
"""


def filter_like(spark: SparkSession, data_dir: str, col: str = "title", term: str = "the_k%r", case_sensitive: bool = False) -> DataFrame:
    """Titles whose column matches a contains-pattern with % and _ as wildcards."""
    return flt.filter_like(read_titles(spark, data_dir), col, term, case_sensitive)


FILTER_LIKE_SQL = "SELECT show_id, title AS value FROM titles WHERE title ILIKE '%the_k%r%'"


def exclude_missing(spark: SparkSession, data_dir: str, col: str = "director") -> DataFrame:
    """Titles whose column is neither null nor a placeholder such as 'Unknown' or ''."""
    return flt.exclude_missing_values(read_titles(spark, data_dir), col)


EXCLUDE_MISSING_SQL = "SELECT show_id, director AS value FROM titles WHERE director IS NOT NULL AND director NOT IN ('Unknown', '')"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete view: titles with no null in any column."""
    return drop_incomplete(read_titles(spark, data_dir))


DROP_INCOMPLETE_SQL = """
SELECT * FROM titles WHERE show_id IS NOT NULL AND type IS NOT NULL AND title IS NOT NULL AND director IS NOT NULL
  AND cast_members IS NOT NULL AND country IS NOT NULL AND date_added IS NOT NULL AND release_year IS NOT NULL
  AND rating IS NOT NULL AND duration IS NOT NULL AND listed_in IS NOT NULL AND description IS NOT NULL AND year_added IS NOT NULL
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the catalog, its export and its complete view."""
    titles = read_titles(spark, data_dir)
    return prof.table_shape(spark, {
        "titles": titles,
        "title_exports": read_table(spark, data_dir, "title_exports"),
        "titles_complete": drop_incomplete(titles),
    })


TABLE_SHAPE_SQL = f"""
SELECT 'titles' AS table_name, (SELECT count(*) FROM titles)::BIGINT AS row_count, 13 AS column_count
UNION ALL SELECT 'title_exports', (SELECT count(*) FROM title_exports)::BIGINT, 14
UNION ALL SELECT 'titles_complete', (SELECT count(*) FROM ({DROP_INCOMPLETE_SQL}))::BIGINT, 13
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the catalog's numeric columns."""
    return prof.describe_numeric(read_titles(spark, data_dir))


DESCRIBE_NUMERIC_SQL = """
SELECT 'release_year' AS column_name, count(release_year)::BIGINT AS count, avg(release_year) AS mean,
       stddev_samp(release_year) AS std, min(release_year)::DOUBLE AS min,
       quantile_cont(release_year, 0.25) AS q25, quantile_cont(release_year, 0.5) AS q50,
       quantile_cont(release_year, 0.75) AS q75, max(release_year)::DOUBLE AS max FROM titles
UNION ALL
SELECT 'year_added', count(year_added)::BIGINT, avg(year_added), stddev_samp(year_added), min(year_added)::DOUBLE,
       quantile_cont(year_added, 0.25), quantile_cont(year_added, 0.5), quantile_cont(year_added, 0.75),
       max(year_added)::DOUBLE FROM titles
"""


def duplicate_count(spark: SparkSession, data_dir: str, table: str = "title_exports") -> DataFrame:
    """Rows of a table (default the export) that repeat an earlier row exactly."""
    return prof.duplicate_count(read_table(spark, data_dir, table))


DUPLICATE_COUNT_SQL = """
SELECT ((SELECT count(*) FROM title_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_exports)))::BIGINT AS duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_exports))::BIGINT AS distinct_rows
"""


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, non-null, null and distinct counts of every catalog column."""
    return prof.profile_columns(read_titles(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str, year_col: str = "year_added", base: int = 2015) -> DataFrame:
    """Titles per year with growth over the previous year and over a base year."""
    return hl.yearly_growth(read_titles(spark, data_dir), year_col, base)


YEARLY_GROWTH_SQL = """
WITH c AS (SELECT year_added AS year, count(*)::BIGINT AS count FROM titles WHERE year_added IS NOT NULL GROUP BY 1),
b AS (SELECT max(count) AS bc FROM c WHERE year = 2015)
SELECT c.year, c.count, (c.count - p.count)::DOUBLE / p.count * 100 AS prev_growth_pct,
       (c.count - b.bc)::DOUBLE / b.bc * 100 AS base_growth_pct
FROM c LEFT JOIN c p ON p.year = c.year - 1 CROSS JOIN b
"""


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of all titles and its rank."""
    return hl.genre_shares(_filled(spark, data_dir))


GENRE_SHARES_SQL = """
WITH p AS (SELECT DISTINCT show_id, trim(g, ' ') AS genre
           FROM (SELECT show_id, unnest(string_split(listed_in, ',')) AS g FROM titles WHERE listed_in IS NOT NULL)
           WHERE trim(g, ' ') <> ''),
c AS (SELECT genre, count(*)::BIGINT AS titles FROM p GROUP BY 1)
SELECT genre, titles, titles::DOUBLE / (SELECT count(*) FROM titles) * 100 AS share,
       (rank() OVER (ORDER BY titles DESC))::INT AS rank FROM c
"""


def country_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct countries produce catalog titles."""
    return hl.country_footprint(read_titles(spark, data_dir))


COUNTRY_FOOTPRINT_SQL = """
SELECT count(DISTINCT c)::BIGINT AS countries FROM (
  SELECT trim(unnest(string_split(country, ',')), ' ') AS c FROM titles WHERE country IS NOT NULL)
WHERE c <> '' AND c <> 'Unknown'
"""


def peak_year_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which most titles were added, with its count."""
    return hl.peak_year_added(read_titles(spark, data_dir))


PEAK_YEAR_ADDED_SQL = """
SELECT year_added, count(*)::BIGINT AS count FROM titles WHERE year_added IS NOT NULL
GROUP BY 1 ORDER BY count DESC, year_added ASC LIMIT 1
"""


def segment_trend(
    spark: SparkSession, data_dir: str, country: str | None = "South Korea", year_col: str = "year_added",
    genre: str | None = None, type: str | None = None, rating: str | None = None,
) -> DataFrame:
    """A segment's count and share of the titles added each year (default South Korea)."""
    return hl.segment_trend(read_titles(spark, data_dir), year_col, genre, type, country, rating)


SEGMENT_TREND_SQL = """
SELECT year_added AS year, count_if(contains(lower(country), 'south korea'))::BIGINT AS segment, count(*)::BIGINT AS total,
       count_if(contains(lower(country), 'south korea'))::DOUBLE / count(*) * 100 AS share
FROM titles WHERE year_added IS NOT NULL GROUP BY 1
"""


def truncate_text(spark: SparkSession, data_dir: str, col: str = "description", limit: int = 140) -> DataFrame:
    """Descriptions shortened for display, with 'N/A' for missing text."""
    return read_titles(spark, data_dir).select("show_id", fn.truncate_text(col, limit).alias("short"))


def _ws_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{fn.WS}+|{fn.WS}+$', '', 'g')"


TRUNCATE_TEXT_SQL = f"""
SELECT show_id, CASE
  WHEN description IS NULL OR description IN ('', 'Unknown') THEN 'N/A'
  WHEN length({_ws_trim_sql('description')}) <= 140 THEN {_ws_trim_sql('description')}
  ELSE regexp_replace(substr({_ws_trim_sql('description')}, 1, 137), '{fn.WS}+$', '', 'g') || '...' END AS short
FROM titles
"""


def short_label(spark: SparkSession, data_dir: str, n: int = 18) -> DataFrame:
    """Chart labels: titles cut to ``n`` characters plus an ellipsis."""
    return read_titles(spark, data_dir).select("show_id", fn.short_label("title", n).alias("label"))


SHORT_LABEL_SQL = "SELECT show_id, CASE WHEN length(title) > 18 THEN substr(title, 1, 18) || '…' ELSE title END AS label FROM titles"


def parse_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text date_added as a date with its day, month and year."""
    d = fn.parse_date("date_added")
    return read_titles(spark, data_dir).select("show_id", d.alias("added_date"), *fn.date_parts(d))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every column of the view log."""
    return prof.approx_distinct_counts(read_table(spark, data_dir, "user_interactions"))


def smart_picks(
    spark: SparkSession, data_dir: str, genre: str = "Dramas", type: str = "Movie", era: str = "Golden Era (2010-2019)",
    rating: str = "All Ratings", show_all: bool = False, log_dir: str | None = None,
) -> DataFrame:
    """The recommendation page's attribute picks; the search is logged with its four
    parameters and the match count to ``log_dir`` (a fresh folder by default)."""
    picks = flt.smart_picks(_filled(spark, data_dir), genre, type, era, rating, show_all)
    matches = flt.smart_picks(_filled(spark, data_dir), genre, type, era, rating, False, 1).select("match_count").first()
    count = matches["match_count"] if matches else 0
    append_search(
        spark, log_dir or fresh_dir(spark, "search_log"), FILTER_METHOD,
        {"genre": genre, "type": type, "era": era, "rating": rating}, count,
    )
    return picks


SMART_PICKS_SQL = f"""
WITH m AS (SELECT show_id, title, type, release_year, rating, listed_in, description FROM ({FILLED_TITLES_SQL})
           WHERE contains(lower(listed_in), 'dramas') AND type = 'Movie' AND release_year BETWEEN 2010 AND 2019),
r AS (SELECT *, (row_number() OVER (ORDER BY release_year DESC NULLS LAST, show_id))::INT AS rank FROM m)
SELECT r.*, (SELECT count(*) FROM m)::BIGINT AS match_count FROM r WHERE rank <= 10
"""


PROFILE_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{'int' if c in ('release_year', 'year_added') else 'string'}' AS data_type, "
    f"count({c})::BIGINT AS non_null, (count(*) - count({c}))::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values, "
    f"count(*)::BIGINT AS row_count FROM titles"
    for i, c in enumerate(
        ["show_id", "type", "title", "director", "cast_members", "country", "date_added",
         "release_year", "rating", "duration", "listed_in", "description", "year_added"]
    )
)

PARSE_DATE_ADDED_SQL = f"""
WITH p AS (SELECT show_id, coalesce(try_strptime({_ws_trim_sql('date_added')}, '%B %-d, %Y'),
                                    try_strptime({_ws_trim_sql('date_added')}, '%Y-%m-%d'))::DATE AS added_date FROM titles)
SELECT show_id, added_date, day(added_date) AS day, month(added_date) AS month, year(added_date) AS year FROM p
"""
