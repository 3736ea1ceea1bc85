"""Assistant and search jobs: question tagging and routing over the question log,
and the catalog lookups the assistant answers with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS, heading_case, normalize_text
from ..functions.values import first_top_number, thousands, time_label, utc_date
from ..operators import questions as qs
from ..operators import search as se
from ..operators.ordering import spread
from ..session import ensure_checkpoint_dir
from ..sources.catalog import read_table, read_titles


def _questions(spark, data_dir):
    return read_table(spark, data_dir, "assistant_questions")


def normalize_questions(spark: SparkSession, data_dir: str, collapse: bool = False) -> DataFrame:
    """Questions lower-cased and trimmed, optionally with spaces collapsed and '?' removed."""
    return _questions(spark, data_dir).select("question_id", normalize_text("question", collapse).alias("q"))


def tag_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre each question mentions, by the assistant's ordered keyword list."""
    return _questions(spark, data_dir).select("question_id", qs.genre_tag(qs.lowered()).alias("genre"))


# Unicode default lower-casing maps 'İ' to 'i' plus a combining dot; SQL engines
# without full case mapping need it spelled out.
LOWER_QUESTION_SQL = "lower(replace(trim(question), 'İ', 'i̇'))"


def _case_sql(pairs, q=LOWER_QUESTION_SQL):
    whens = " ".join(f"WHEN contains({q}, '{k}') THEN '{v}'" for k, v in pairs)
    return f"CASE {whens} END"


TAG_GENRE_SQL = f"SELECT question_id, {_case_sql(qs.GENRE_KEYWORDS)} AS genre FROM assistant_questions"


def tag_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listed country each question mentions."""
    return _questions(spark, data_dir).select("question_id", qs.country_tag(qs.lowered()).alias("country"))


TAG_COUNTRY_SQL = f"SELECT question_id, {_case_sql([(c, c) for c in qs.COUNTRY_KEYWORDS])} AS country FROM assistant_questions"


def tag_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each question asks about TV shows, movies or neither."""
    return _questions(spark, data_dir).select("question_id", qs.content_type_tag(qs.lowered()).alias("content_type"))


TAG_CONTENT_TYPE_SQL = f"""
SELECT question_id, CASE
  WHEN contains(q, 'tv show') OR contains(q, 'series') THEN 'TV Show'
  WHEN contains(q, 'show') AND NOT contains(q, 'movie') AND NOT contains(q, 'film') THEN 'TV Show'
  WHEN contains(q, 'movie') OR contains(q, 'film') THEN 'Movie' END AS content_type
FROM (SELECT question_id, {LOWER_QUESTION_SQL} AS q FROM assistant_questions)
"""


def extract_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list length a question asks for ('top 10 ...'), capped at ten."""
    return _questions(spark, data_dir).select("question_id", first_top_number(qs.lowered()).alias("top_n"))


def extract_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject of each question after the filler phrases are removed."""
    return _questions(spark, data_dir).select("question_id", qs.search_term(qs.lowered()).alias("term"))


def _strip_sql(expr: str, phrases) -> str:
    for p in sorted(phrases, key=len, reverse=True):
        expr = f"replace({expr}, '{p}', ' ')"
    return expr


EXTRACT_SEARCH_TERM_SQL = f"""
SELECT question_id,
       regexp_replace(trim(replace(regexp_replace({_strip_sql(LOWER_QUESTION_SQL, qs.FILLER_PHRASES)}, '\\s+', ' ', 'g'), '?', '')),
                      '^[ ,]+|[ ,]+$', '', 'g') AS term
FROM assistant_questions
"""


def classify_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assistant rule each question triggers, with its priority."""
    return qs.classify_intents(_questions(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str, seed: str = "reelscope") -> DataFrame:
    """Every question answered with the rows of the first triggered rule that finds any."""
    return qs.answer_questions(_questions(spark, data_dir), read_titles(spark, data_dir), seed=seed)


def collect_answers(spark: SparkSession, data_dir: str, seed: str = "reelscope") -> DataFrame:
    """Each question's answer rows folded into one numbered text."""
    return qs.collect_answers(answer_questions(spark, data_dir, seed))


def best_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question read as a title, resolved to the shortest catalog title containing it."""
    ensure_checkpoint_dir(spark)
    # The terms feed several joins; normalise them once and cut the lineage.
    questions = spread(_questions(spark, data_dir)).select(
        "question_id", normalize_text("question", collapse=True).alias("term")
    )
    questions = questions.where(F.col("term").isNotNull() & (F.col("term") != "")).checkpoint()
    best = se.best_matches(questions.select("term"), read_titles(spark, data_dir))
    return questions.join(best, "term").select("question_id", "term", "show_id", "title")


BEST_TITLE_MATCH_SQL = """
WITH q AS (SELECT question_id, trim(regexp_replace(replace(lower(replace(question, 'İ', 'i̇')), '?', ''), '\\s+', ' ', 'g')) AS term
           FROM assistant_questions),
m AS (SELECT q.question_id, q.term, t.show_id, t.title,
             row_number() OVER (PARTITION BY q.question_id ORDER BY length(t.title), t.show_id) AS r
      FROM q JOIN titles t ON lower(replace(t.title, 'İ', 'i̇')) LIKE '%' || q.term || '%' WHERE q.term IS NOT NULL AND q.term <> '')
SELECT question_id, term, show_id, title FROM m WHERE r = 1
"""


def format_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable clock times, length labels and headings of the questions."""
    return _questions(spark, data_dir).select(
        "question_id",
        time_label("asked_at", spark.conf.get("spark.sql.session.timeZone")).alias("time_label"),
        thousands(F.length("question")).alias("length_label"),
        heading_case("question").alias("heading"),
    )


# Catalog lookups. Default arguments name values every scale of the test catalog holds.

def trending_shows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most recently added TV shows."""
    return se.trending_shows(read_titles(spark, data_dir), k)


TRENDING_SHOWS_SQL = """
SELECT * FROM (SELECT show_id, title, release_year, rating,
  (row_number() OVER (ORDER BY year_added DESC NULLS LAST, release_year DESC NULLS LAST, show_id))::INT AS rank
  FROM titles WHERE type = 'TV Show') WHERE rank <= 5
"""


def _newest_sql(cols: str, where: str, k: int) -> str:
    return f"""
SELECT * FROM (SELECT {cols}, (row_number() OVER (ORDER BY release_year DESC NULLS LAST, show_id))::INT AS rank
  FROM titles WHERE {where}) WHERE rank <= {k}
"""


def top_from_country(spark: SparkSession, data_dir: str, country: str = "india", k: int = 5) -> DataFrame:
    """The newest titles produced in a country, at most ten."""
    return se.top_from_country(read_titles(spark, data_dir), country, k)


TOP_FROM_COUNTRY_SQL = _newest_sql("show_id, title, type, release_year, rating", "country ILIKE '%india%'", 5)


def _best_sql(cols: str, term: str) -> str:
    return f"SELECT {cols} FROM titles WHERE title ILIKE '%{term}%' ORDER BY length(title), show_id LIMIT 1"


def director_of(spark: SparkSession, data_dir: str, term: str = "keepers") -> DataFrame:
    """Who directed the title best matching a term."""
    return se.director_of(read_titles(spark, data_dir), term)


DIRECTOR_OF_SQL = _best_sql("show_id, title, director, release_year, type", "keepers")


def titles_by_director(spark: SparkSession, data_dir: str, name: str = "quimvebe", k: int = 5) -> DataFrame:
    """The newest titles whose director field contains a name."""
    return se.titles_by_director(read_titles(spark, data_dir), name, k)


TITLES_BY_DIRECTOR_SQL = _newest_sql("show_id, title, release_year, type", "director ILIKE '%quimvebe%'", 5)


def cast_of(spark: SparkSession, data_dir: str, term: str = "keepers") -> DataFrame:
    """The cast, shortened for display, of the title best matching a term."""
    return se.cast_of(read_titles(spark, data_dir), term)


def titles_by_actor(spark: SparkSession, data_dir: str, name: str = "thozne lorrathpa", k: int = 5) -> DataFrame:
    """The newest titles whose cast contains a name."""
    return se.titles_by_actor(read_titles(spark, data_dir), name, k)


TITLES_BY_ACTOR_SQL = _newest_sql("show_id, title, release_year, type", "cast_members ILIKE '%thozne lorrathpa%'", 5)


def top_n_titles(spark: SparkSession, data_dir: str, n: int = 10, type: str | None = "Movie", genre: str | None = "dramas",
                 country: str | None = None) -> DataFrame:
    """The newest ``n`` titles under optional type, genre and country conditions."""
    return se.top_n_titles(read_titles(spark, data_dir), n, type, genre, country)


TOP_N_TITLES_SQL = _newest_sql("show_id, title, type, release_year, rating", "type = 'Movie' AND listed_in ILIKE '%dramas%'", 10)


def release_year_of(spark: SparkSession, data_dir: str, term: str = "keepers") -> DataFrame:
    """The release year of the title best matching a term."""
    return se.release_year_of(read_titles(spark, data_dir), term)


RELEASE_YEAR_OF_SQL = _best_sql("show_id, title, release_year, type", "keepers")


def title_details(spark: SparkSession, data_dir: str, term: str = "keepers") -> DataFrame:
    """A display record of the title best matching a term."""
    return se.title_details(read_titles(spark, data_dir), term)


def browse_genre(spark: SparkSession, data_dir: str, genre: str = "horror", k: int = 5) -> DataFrame:
    """The newest titles of a genre."""
    return se.browse_genre(read_titles(spark, data_dir), genre, k)


BROWSE_GENRE_SQL = _newest_sql("show_id, title, type, release_year", "listed_in ILIKE '%horror%'", 5)


def title_fallback(spark: SparkSession, data_dir: str, terms=("x", "zzzz no such title", "keepers of", "love")) -> DataFrame:
    """The best title match of the first of several terms that finds one."""
    return se.title_fallback(read_titles(spark, data_dir), list(terms))


def random_picks(spark: SparkSession, data_dir: str, genre: str = "Dramas", type: str | None = None, n: int = 3,
                 seed: str = "reelscope") -> DataFrame:
    """A reproducible random pick of titles from a genre."""
    return se.random_picks(read_titles(spark, data_dir), genre, type, n, seed)


RANDOM_PICKS_SQL = """
SELECT * FROM (SELECT show_id, title, type, release_year, rating,
  (row_number() OVER (ORDER BY md5('reelscope:' || show_id), show_id))::INT AS rank
  FROM titles WHERE listed_in ILIKE '%Dramas%') WHERE rank <= 3
"""


def _truncate_sql(expr: str, limit: int) -> str:
    t = f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"
    return (f"CASE WHEN {expr} IS NULL OR {expr} IN ('', 'Unknown') THEN 'N/A' WHEN length({t}) <= {limit} THEN {t} "
            f"ELSE regexp_replace(substr({t}, 1, {limit - 3}), '{WS}+$', '', 'g') || '...' END")


CAST_OF_SQL = _best_sql(f"show_id, title, {_truncate_sql('cast_members', 200)} AS cast, release_year", "keepers")

TITLE_DETAILS_SQL = _best_sql(
    f"show_id, title, type, release_year, rating, director, country, {_truncate_sql('listed_in', 80)} AS genres, "
    f"{_truncate_sql('cast_members', 100)} AS cast, {_truncate_sql('description', 160)} AS description",
    "keepers",
)

NORMALIZE_QUESTIONS_SQL = f"""
SELECT question_id, regexp_replace(lower(replace(question, 'İ', 'i̇')), '^{WS}+|{WS}+$', '', 'g') AS q FROM assistant_questions
"""


def assistant_intent_mix(spark: SparkSession, data_dir: str, seed: str = "reelscope") -> DataFrame:
    """Per UTC day, how many questions each assistant rule answered and its share
    of the day's questions: which rules carry the assistant and which fall through."""
    questions = _questions(spark, data_dir)
    answered = qs.answer_questions(questions, read_titles(spark, data_dir), seed=seed).select("question_id", "intent").distinct()
    days = questions.select("question_id", utc_date("asked_at").alias("day"))
    per_day = days.join(answered.hint("merge"), "question_id").groupBy("day", "intent").agg(F.count(F.lit(1)).alias("questions"))
    totals = days.groupBy("day").agg(F.count(F.lit(1)).alias("_total"))
    return per_day.join(totals, "day").select(
        "day", "intent", "questions", (F.col("questions") / F.col("_total") * 100).alias("share")
    )
