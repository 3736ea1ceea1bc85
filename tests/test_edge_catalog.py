"""An eight-row catalog of edge cases: ties, nulls, stray commas, a padded date, an
impossible date, wildcard characters in titles and a duplicated title.

The rows are made up for the test."""

import pytest

from reelscope.schema import CATALOG_SCHEMA

ROWS = [
    ("e1", "Movie", "Harbor Lights", "Christopher Vale", "Ana Ruiz, Bo Chen", "United States, Canada",
     "September 25, 2021", 2020, "PG-13", "90 min", "Dramas, Thrillers", "A pilot guides ships through fog.", 2021),
    ("e2", "Movie", "Harbor Lights", "Christopher Vale", "Ana Ruiz, Bo Chen", "United States, Canada",
     "May 1, 2020", 2019, "PG-13", "95 min", "Dramas, Thrillers", "A pilot guides ships through fog.", 2020),
    ("e3", "TV Show", "Harbor", None, "Bo Chen", "India", " August 4, 2017", 2010, None, "2 Seasons",
     "TV Dramas, TV Horror", 'Fog hides a "ghost", again.', 2017),
    ("e4", "TV Show", "Stranger of the North", None, None, None, None, 2009, "TV-14", None, "Kids' TV", None, None),
    ("e5", "Movie", "100% Wool", "Dana Oak", "Eli Park", "Canada,", "June 2, 2019", 2019, "R", "80 min",
     "Comedies", "Sheep run a mill.", 2019),
    ("e6", "Movie", "100 Wools", "Dana Oak", "Eli Park", ", France", "July 3, 2020", 2020, "TV-MA", "85 min",
     "Comedies,Dramas", "Sheep sell the mill.", 2020),
    ("e7", "Movie", "Élan", "Femi Ade", "Gia Obi", "Nigeria", "March 9, 2018", 1995, "TV-MA", "100 min",
     "Documentaries", "Un élan près du café.", 2018),
    ("e8", "TV Show", "River", "Hal Issa", "Ida Sani", "Niger", "not a date", 2000, "TV-G", "1 Season",
     "Docuseries", "Boats follow the river.", 2016),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def filled(raw):
    from reelscope.operators.cleaning import fill_defaults

    return fill_defaults(raw)


def ids(df):
    return sorted(r.show_id for r in df.collect())


def test_kpis(filled):
    from reelscope.operators.aggregates import catalog_kpis, type_split, year_stats

    k = catalog_kpis(filled).first()
    assert (k.total, k.movies, k.tv_shows, k.movie_pct, k.show_pct, k.avg_release_year) == (8, 5, 3, 62, 37, 2011)
    y = year_stats(filled).first()
    assert (y.avg_year, y.min_year, y.max_year, y.year_range) == (2012, 1995, 2020, "1995 – 2020")
    t = type_split(filled).first()
    assert (t.movie_pct, t.tv_pct) == (62, 38)


def test_mode_uses_filled_rating(filled):
    from reelscope.operators.aggregates import column_mode

    m = column_mode(filled).first()
    assert (m.popular_year, m.popular_rating) == (2019, "TV-MA")


def test_complete_view_drops_incomplete_rows(raw):
    from reelscope.operators.cleaning import drop_incomplete

    assert ids(drop_incomplete(raw)) == ["e1", "e2", "e5", "e6", "e7", "e8"]


def test_country_split_rules(filled, spark):
    from reelscope.operators.aggregates import token_counts
    from reelscope.operators.ranking import top_countries

    a = {r.country: r["count"] for r in top_countries(filled, 20).collect()}
    assert a["Canada"] == 2 and a["Canada,"] == 1 and a[""] == 1
    b = {r.value: r["count"] for r in token_counts(filled, "country", exclude=["Unknown"]).collect()}
    assert b["Canada"] == 3 and "" not in b
    c = {r.value: r["count"] for r in token_counts(filled, "country", drop_empty=False, exclude=["Unknown"]).collect()}
    assert c["Canada"] == 3 and c[""] == 2


def test_best_title_match_is_shortest(raw, spark):
    from reelscope.operators.search import best_matches, director_of

    terms = spark.createDataFrame([("harbor",), ("harbor lights",), ("zzz",)], "term string")
    got = {r.term: r.show_id for r in best_matches(terms, raw).collect()}
    assert got == {"harbor": "e3", "harbor lights": "e1"}
    assert director_of(raw, "harbor").first().show_id == "e3"


def test_trending_puts_nulls_last(raw):
    from reelscope.operators.search import trending_shows

    assert [r.show_id for r in trending_shows(raw).orderBy("rank").collect()] == ["e3", "e8", "e4"]


def test_dates(raw):
    from pyspark.sql import functions as F
    from reelscope.functions import parse_date

    got = {r.show_id: r.d for r in raw.select("show_id", parse_date("date_added").alias("d")).collect()}
    assert str(got["e3"]) == "2017-08-04" and got["e4"] is None and got["e8"] is None
    assert str(got["e1"]) == "2021-09-25"
    bad = raw.sparkSession.createDataFrame([("February 30, 2020",), ("march 4, 2021",), ("2020-02-29",)], "t string")
    parsed = [r.d for r in bad.select(parse_date(F.col("t")).alias("d")).collect()]
    assert parsed[0] is None and str(parsed[1]) == "2021-03-04" and str(parsed[2]) == "2020-02-29"


def test_truncate_and_labels(spark):
    from pyspark.sql import functions as F
    from reelscope.functions import heading_case, short_label, truncate_text

    df = spark.createDataFrame([("  " + "x" * 150 + "  ",), ("Unknown",), ("",), (None,), ("short",)], "t string")
    out = [r.s for r in df.select(truncate_text(F.col("t"), 140).alias("s")).collect()]
    assert out[0] == "x" * 137 + "..." and out[1:4] == ["N/A"] * 3 and out[4] == "short"
    labels = spark.createDataFrame([("A" * 18,), ("B" * 19,)], "t string").select(short_label(F.col("t")).alias("l"))
    assert [r.l for r in labels.collect()] == ["A" * 18, "B" * 18 + "…"]
    heads = spark.createDataFrame([("kids' tv 3d",), ("ÉLAN près",)], "t string").select(heading_case(F.col("t")).alias("h"))
    assert [r.h for r in heads.collect()] == ["Kids' Tv 3D", "Élan Près"]
