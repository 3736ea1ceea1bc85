"""Jobs about what is watched and by whom, what searches offer, and who is in the catalog.
Each reads the tables under ``data_dir``; those that write take an output folder, by default
a fresh one under the shared root. ``*_SQL`` constants restate exact results in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import names, searches, segments, viewing
from ..operators.catalog_merge import title_history
from ..operators.cleaning import fill_defaults
from ..operators.staging import staged
from ..session import fresh_dir
from ..sources.catalog import read_table, read_titles
from .activity import DEDUPE_INTERACTIONS_SQL, PARAM_PAIRS_SQL
from .catalog import FILLED_TITLES_SQL
from .ingest import CATALOG_HISTORY_SQL
from .visitors import RECOMMENDATION_CLICK_ATTRIBUTION_SQL, recommendation_click_attribution


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor and director with their titles, years and closest partner."""
    return names.people_directory(read_titles(spark, data_dir))


_PARTS = "list_distinct(list_filter([trim(x) for x in string_split(coalesce({0}, ''), ',')], lambda x: x NOT IN ('', {1})))"

PEOPLE_DIRECTORY_SQL = f"""
WITH r AS (SELECT release_year, {_PARTS.format("director", "'Unknown'")} AS d, {_PARTS.format("cast_members", "'Unknown'")} AS a FROM titles),
n AS (SELECT *, unnest(list_distinct(d || a)) AS name FROM r),
o AS (SELECT name, other, count(*) AS shared FROM (SELECT name, unnest(list_distinct(d || a)) AS other FROM n) WHERE name <> other GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY name ORDER BY shared DESC, other) = 1),
p AS (SELECT name, count(*) AS titles, count(*) FILTER (list_contains(d, name)) AS directed, count(*) FILTER (list_contains(a, name)) AS acted,
             min(release_year) AS first_year, max(release_year) AS last_year FROM n GROUP BY 1)
SELECT p.*, other AS partner, coalesce(shared, 0) AS shared FROM p LEFT JOIN o USING (name)
"""


def question_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog titles and people that each assistant question names."""
    return names.question_mentions(read_table(spark, data_dir, "assistant_questions"), read_titles(spark, data_dir))


# The lower case of a dotted capital I is two characters, the second of which is no letter.
_WORDS = r"regexp_extract_all(lower(replace({0}, 'İ', 'i' || chr(775))), '[\p{{L}}\p{{Nd}}_]+')"

QUESTION_MENTIONS_SQL = f"""
WITH k AS (SELECT show_id, 'title' AS kind, array_to_string({_WORDS.format("title")}, ' ') AS name FROM titles
           UNION SELECT show_id, 'person', array_to_string({_WORDS.format("p")}, ' ')
           FROM (SELECT show_id, unnest(string_split(concat_ws(',', director, cast_members), ',')) AS p FROM titles)),
n AS (SELECT kind, name, count(*) AS titles FROM k WHERE name <> '' GROUP BY ALL),
q AS (SELECT question_id, {_WORDS.format("question")} AS w FROM assistant_questions),
s AS (SELECT question_id, w, unnest(range(1, len(w) + 1)) AS b FROM q),
r AS (SELECT question_id, b, b + l - 1 AS e, array_to_string(w[b:b + l - 1], ' ') AS name
      FROM s, (SELECT DISTINCT len(string_split(name, ' ')) AS l FROM n) WHERE b + l - 1 <= len(w)),
f AS (SELECT * FROM r JOIN n USING (name))
SELECT question_id, kind, name, min(b)::INT AS position, any_value(titles) AS titles FROM f
WHERE NOT EXISTS (SELECT 1 FROM f g WHERE g.question_id = f.question_id AND g.b <= f.b AND g.e >= f.e AND g.e - g.b > f.e - f.b)
GROUP BY ALL
"""


def replay_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each logged attribute search would find in today's catalog."""
    return searches.replay_searches(read_table(spark, data_dir, "recommendation_logs"), fill_defaults(read_titles(spark, data_dir)))


REPLAY_SEARCHES_SQL = f"""
WITH p AS (SELECT map_from_entries([{{'k': toks[2 * i - 1], 'v': toks[2 * i]}} for i in range(1, len(toks) // 2 + 1)]) AS m, * FROM ({PARAM_PAIRS_SQL})
           WHERE search_method = 'Multi-Attribute Filter'),
a AS (SELECT m['genre'] AS genre, m['type'] AS type, m['era'] AS era, m['rating'] AS rating, count(*) AS searches,
             arg_max(results_count, (search_time, log_id)) AS logged_results FROM p GROUP BY ALL),
m AS (SELECT a.genre, a.type, a.era, a.rating, count(*) AS matches, list(t.show_id ORDER BY release_year DESC NULLS LAST, t.show_id)[1:10] AS top_ids
      FROM a JOIN ({FILLED_TITLES_SQL}) t ON (a.genre = 'All Genres' OR contains(lower(t.listed_in), lower(a.genre)))
       AND a.type IN ('All Formats', t.type) AND a.rating IN ('All Ratings', t.rating)
       AND CASE a.era WHEN 'New Releases (2020-Present)' THEN release_year >= 2020 WHEN 'Golden Era (2010-2019)' THEN release_year BETWEEN 2010 AND 2019
                      WHEN 'Classic Era (Before 2010)' THEN release_year < 2010 ELSE true END
      GROUP BY ALL)
SELECT a.*, coalesce(matches, 0) AS matches, coalesce(top_ids, []) AS top_ids FROM a LEFT JOIN m USING (genre, type, era, rating)
WHERE genre IS NOT NULL AND type IS NOT NULL AND era IS NOT NULL AND rating IS NOT NULL
"""


def shown_title_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, attribution_dir: str | None = None
) -> DataFrame:
    """How often recommended titles were shown and chosen, against titles in the same places.
    How often titles at each position are chosen is written to ``<out>/positions``.
    ``attribution_dir`` is where ``recommendation_click_attribution`` wrote its tables;
    without it that job runs first."""
    out_dir = out_dir or fresh_dir(spark, "shown_titles")
    clicks = spark.read.parquet(f"{attribution_dir}/clicks") if attribution_dir else recommendation_click_attribution(spark, data_dir)
    logged, results = (read_table(spark, data_dir, name) for name in ("recommendation_logs", "search_results"))
    placed = staged(searches.shown_by_position(logged, results, clicks), "shown-titles")
    rates = searches.position_rates(placed)
    rates.write.mode("overwrite").parquet(f"{out_dir}/positions")
    return searches.shown_title_performance(placed, spark.read.schema(rates.schema).parquet(f"{out_dir}/positions"))


SHOWN_TITLE_PERFORMANCE_SQL = f"""
WITH s AS (SELECT min(log_id) AS log_id, search_method, shown FROM recommendation_logs JOIN search_results USING (log_id) WHERE visitor_id IS NOT NULL
           GROUP BY search_method, query_parameters, results_count, search_time, visitor_id, shown),
e AS (SELECT log_id, search_method, show_id, list_position(shown, show_id) AS position,
             ((log_id, show_id) IN (SELECT (log_id, show_id) FROM ({RECOMMENDATION_CLICK_ATTRIBUTION_SQL}) WHERE log_id IS NOT NULL))::INT AS c
      FROM (SELECT *, unnest(list_distinct(shown)) AS show_id FROM s)),
r AS (SELECT *, avg(c) OVER (PARTITION BY search_method, position) AS rate FROM e)
SELECT show_id, search_method, count(*) AS shown, sum(c)::BIGINT AS chosen, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN sum(c) / sum(rate) END AS lift
FROM r GROUP BY 1, 2
"""


def monthly_viewing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and visitors per month by type, rating, country and genre, as the catalog was then."""
    history = title_history(read_titles(spark, data_dir), read_table(spark, data_dir, "title_exports"))
    clicks, visitors = (read_table(spark, data_dir, name) for name in ("user_interactions", "interaction_visitors"))
    return viewing.monthly_viewing(clicks, visitors, history)


_VALUES = "list_distinct(list_filter([trim(x) for x in string_split({0}, ',')], lambda x: x <> ''))"

MONTHLY_VIEWING_REPORT_SQL = f"""
WITH v AS (SELECT date_trunc('month', interaction_time AT TIME ZONE 'UTC')::DATE AS month, interaction_id, visitor_id, type, rating, country, listed_in
           FROM ({DEDUPE_INTERACTIONS_SQL}) d LEFT JOIN interaction_visitors USING (interaction_id) JOIN ({CATALOG_HISTORY_SQL}) h ON h.show_id = d.show_id
            AND (valid_from IS NULL OR valid_from <= interaction_time) AND (valid_to IS NULL OR valid_to > interaction_time)),
f AS (SELECT month, visitor_id, 'all' AS facet, 'all' AS value FROM v UNION ALL SELECT month, visitor_id, 'type', type FROM v
      UNION ALL SELECT month, visitor_id, 'rating', rating FROM v UNION ALL SELECT month, visitor_id, 'country', unnest({_VALUES.format("country")}) FROM v
      UNION ALL SELECT month, visitor_id, 'genre', unnest({_VALUES.format("listed_in")}) FROM v)
SELECT month, facet, value, count(*) AS views, count(DISTINCT visitor_id) AS visitors FROM f WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def forecast_title_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected weekly views of every title, written to ``<out>/weeks``. The squared error
    over the last four weeks, beside that of each title's mean of the four weeks before,
    goes to ``<out>/report``."""
    out_dir = out_dir or fresh_dir(spark, "view_forecast")
    found, report = viewing.forecast_views(read_table(spark, data_dir, "user_interactions"), read_titles(spark, data_dir))
    found.write.mode("overwrite").parquet(f"{out_dir}/weeks")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/weeks")


def audience_segments(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Every visitor's segment of similar taste, written to ``<out>/visitors``; the size and
    mean taste of each segment go to ``<out>/segments``."""
    out_dir = out_dir or fresh_dir(spark, "audience_segments")
    clicks, visitors = (read_table(spark, data_dir, name) for name in ("user_interactions", "interaction_visitors"))
    found, table = segments.audience_segments(*segments.visitor_tastes(clicks, visitors, read_titles(spark, data_dir)), k)
    found.write.mode("overwrite").parquet(f"{out_dir}/visitors")
    table.write.mode("overwrite").parquet(f"{out_dir}/segments")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/visitors")
