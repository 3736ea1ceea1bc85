"""Activity-log jobs: each reads the logs (and the catalog where needed) under
``data_dir``. ``*_SQL`` constants restate the exact results in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity as act
from ..session import fresh_dir
from ..sources.catalog import read_table, read_titles


def _clicks(spark, data_dir):
    return read_table(spark, data_dir, "user_interactions")


def _searches(spark, data_dir):
    return read_table(spark, data_dir, "recommendation_logs")


def dedupe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-logged clicks collapsed to one row each, with their copy counts."""
    return act.dedupe_interactions(_clicks(spark, data_dir))


DEDUPE_INTERACTIONS_SQL = """
SELECT min(interaction_id) AS interaction_id, show_id, title, action_type, interaction_time, count(*)::BIGINT AS copies
FROM user_interactions GROUP BY show_id, title, action_type, interaction_time
"""


def title_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per title split by where the click came from, with the catalog title."""
    return act.title_view_counts(_clicks(spark, data_dir), read_titles(spark, data_dir))


TITLE_VIEW_COUNTS_SQL = f"""
WITH d AS (SELECT show_id, coalesce(lower(trim(action_type)), 'view') AS a, interaction_time
           FROM ({DEDUPE_INTERACTIONS_SQL}) WHERE show_id IS NOT NULL),
v AS (SELECT show_id, count(*)::BIGINT AS views, count_if(a = 'view')::BIGINT AS detail_views,
             count_if(a = 'view_filter_rec')::BIGINT AS filter_views, count_if(a = 'view_ml_rec')::BIGINT AS ml_views,
             max(interaction_time) AS last_viewed FROM d GROUP BY 1)
SELECT v.show_id, t.title AS catalog_title, views, detail_views, filter_views, ml_views, last_viewed,
       (row_number() OVER (ORDER BY views DESC, v.show_id))::INT AS rank
FROM v LEFT JOIN titles t ON t.show_id = v.show_id
"""


def weekly_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly top ten of movies and of TV shows by views."""
    return act.weekly_top_titles(_clicks(spark, data_dir), read_titles(spark, data_dir))


WEEKLY_TOP_TITLES_SQL = f"""
WITH v AS (SELECT date_trunc('week', interaction_time AT TIME ZONE 'UTC')::DATE AS week_start, show_id, count(*)::BIGINT AS views
           FROM ({DEDUPE_INTERACTIONS_SQL}) GROUP BY 1, 2),
l AS (SELECT v.week_start, t.type, v.show_id, t.title, v.views,
             (row_number() OVER (PARTITION BY v.week_start, t.type ORDER BY v.views DESC, v.show_id))::INT AS rank
      FROM v JOIN titles t USING (show_id) WHERE t.type IS NOT NULL QUALIFY rank <= 10)
SELECT l.week_start, l.type, l.rank, l.show_id, l.title, l.views, p.rank AS previous_rank,
       (SELECT count(*) FROM l e WHERE e.show_id = l.show_id AND e.week_start <= l.week_start)::BIGINT AS weeks_listed
FROM l LEFT JOIN l p ON p.show_id = l.show_id AND p.week_start = l.week_start - 7
"""


def orphan_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the orphan report to ``out_dir`` (a fresh shared folder by default) and
    returns it as read back."""
    report = act.orphan_interactions(_clicks(spark, data_dir), read_titles(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "orphan_interactions")
    report.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


ORPHAN_INTERACTIONS_SQL = """
SELECT show_id, count(*)::BIGINT AS rows, min(interaction_time) AS first_seen, max(interaction_time) AS last_seen,
       min(title) AS sample_title
FROM user_interactions u
WHERE show_id IS NULL OR NOT EXISTS (SELECT 1 FROM titles t WHERE t.show_id = u.show_id)
GROUP BY show_id
"""


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, recommendation searches of each kind against the clicks they led to."""
    return act.recommendation_conversion(_searches(spark, data_dir), _clicks(spark, data_dir))


RECOMMENDATION_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT search_method, query_parameters, results_count, search_time FROM recommendation_logs),
c AS (SELECT DISTINCT show_id, title, action_type, interaction_time FROM user_interactions),
sd AS (SELECT (search_time AT TIME ZONE 'UTC')::DATE AS day,
              count_if(search_method = 'Multi-Attribute Filter') AS fs, count_if(search_method = 'ML Cosine Similarity') AS ms
       FROM s GROUP BY 1),
cd AS (SELECT (interaction_time AT TIME ZONE 'UTC')::DATE AS day,
              count_if(lower(trim(action_type)) = 'view_filter_rec') AS fc, count_if(lower(trim(action_type)) = 'view_ml_rec') AS mc
       FROM c GROUP BY 1)
SELECT coalesce(sd.day, cd.day) AS day, coalesce(fs, 0)::BIGINT AS filter_searches, coalesce(ms, 0)::BIGINT AS ml_searches,
       coalesce(fc, 0)::BIGINT AS filter_clicks, coalesce(mc, 0)::BIGINT AS ml_clicks,
       coalesce(fc, 0)::DOUBLE / nullif(coalesce(fs, 0), 0) AS filter_ctr,
       coalesce(mc, 0)::DOUBLE / nullif(coalesce(ms, 0), 0) AS ml_ctr
FROM sd FULL OUTER JOIN cd ON sd.day = cd.day
"""

# Printed parameter maps read in SQL: the quoted tokens of a well-formed map, keys at
# odd positions and values at even ones (simple escapes only).
PARAM_PAIRS_SQL = r"""
SELECT log_id, search_method, results_count, search_time,
       list_transform(regexp_extract_all(query_parameters, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'),
                      lambda t: replace(replace(t[2:-2], '\''', ''''), '\"', '"')) AS toks
FROM recommendation_logs
WHERE regexp_full_match(query_parameters,
  '\s*\{(?:\s*(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")\s*:\s*(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")\s*(?:,\s*(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")\s*:\s*(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")\s*)*)?\}\s*')
"""


def search_facet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each filter value is chosen in attribute searches."""
    return act.search_facet_usage(_searches(spark, data_dir))


SEARCH_FACET_USAGE_SQL = f"""
WITH p AS ({PARAM_PAIRS_SQL}),
kv AS (SELECT toks[2 * i - 1] AS facet, toks[2 * i] AS value, results_count
       FROM p, range(1, len(toks) // 2 + 1) r(i) WHERE search_method = 'Multi-Attribute Filter'),
u AS (SELECT facet, value, count(*)::BIGINT AS searches, avg(results_count) AS mean_results FROM kv GROUP BY 1, 2)
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY searches DESC, value))::INT AS rank FROM u
"""


def popular_seed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The titles most asked for similar-title recommendations, and whether each resolves."""
    return act.popular_seed_titles(_searches(spark, data_dir), read_titles(spark, data_dir))


POPULAR_SEED_TITLES_SQL = f"""
WITH p AS ({PARAM_PAIRS_SQL}),
kv AS (SELECT toks[2 * i - 1] AS k, toks[2 * i] AS v, search_time
       FROM p, range(1, len(toks) // 2 + 1) r(i) WHERE search_method = 'ML Cosine Similarity'),
s AS (SELECT v AS title, count(*)::BIGINT AS searches, max(search_time) AS last_searched FROM kv WHERE k = 'title' GROUP BY 1),
c AS (SELECT title, count(*) AS n FROM titles WHERE title IS NOT NULL GROUP BY 1)
SELECT s.title, searches, last_searched, coalesce(c.n, 0)::BIGINT AS catalog_rows,
       (row_number() OVER (ORDER BY searches DESC, s.title))::INT AS rank
FROM s LEFT JOIN c ON c.title = s.title
"""


def approx_top_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles drawing at least one percent of all clicks, with bounded-error counts."""
    return act.approx_top_viewed_titles(_clicks(spark, data_dir))


def approx_daily_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct titles clicked per day."""
    return act.approx_daily_distinct_titles(_clicks(spark, data_dir))


def late_click_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the view log's late clicks are, by lateness bucket: sizing for
    stream state and watermarks."""
    return act.late_click_profile(_clicks(spark, data_dir))
