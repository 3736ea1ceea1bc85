"""Catalog jobs against their reference SQL, on a regular scale and on the odd tables
(nulls, repeated rows and keys)."""

import pytest

from helpers import assert_same, duck, scale_dir
from reelscope.plans import catalog as C

CASES = [
    (C.catalog_kpis, C.CATALOG_KPIS_SQL),
    (C.value_counts, C.VALUE_COUNTS_SQL),
    (C.value_shares, C.VALUE_SHARES_SQL),
    (C.rating_by_type, C.RATING_BY_TYPE_SQL),
    (C.release_trend, C.RELEASE_TREND_SQL),
    (C.genre_counts, C.GENRE_COUNTS_SQL),
    (C.distinct_ratings, C.DISTINCT_RATINGS_SQL),
    (C.distinct_genres, C.DISTINCT_GENRES_SQL),
    (C.column_mode, C.COLUMN_MODE_SQL),
    (C.year_stats, C.YEAR_STATS_SQL),
    (C.type_split, C.TYPE_SPLIT_SQL),
    (C.match_share, C.MATCH_SHARE_SQL),
    (C.dashboard_filter, C.DASHBOARD_FILTER_SQL),
    (C.count_titles, C.COUNT_TITLES_SQL),
    (C.top_ratings, C.TOP_RATINGS_SQL),
    (C.top_countries, C.TOP_COUNTRIES_SQL),
    (C.top_genres, C.TOP_GENRES_SQL),
    (C.facet_options, C.FACET_OPTIONS_SQL),
    (C.newest_titles, C.NEWEST_TITLES_SQL),
    (C.first_rows, C.FIRST_ROWS_SQL),
    (C.filter_era, C.FILTER_ERA_SQL),
    (C.filter_contains, C.FILTER_CONTAINS_SQL),
    (C.filter_like, C.FILTER_LIKE_SQL),
    (C.exclude_missing, C.EXCLUDE_MISSING_SQL),
    (C.drop_incomplete_rows, C.DROP_INCOMPLETE_SQL),
    (C.table_shape, C.TABLE_SHAPE_SQL),
    (C.describe_numeric, C.DESCRIBE_NUMERIC_SQL),
    (C.duplicate_count, C.DUPLICATE_COUNT_SQL),
    (C.yearly_growth, C.YEARLY_GROWTH_SQL),
    (C.genre_shares, C.GENRE_SHARES_SQL),
    (C.country_footprint, C.COUNTRY_FOOTPRINT_SQL),
    (C.peak_year_added, C.PEAK_YEAR_ADDED_SQL),
    (C.segment_trend, C.SEGMENT_TREND_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    d = scale_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_sorted_titles_positions(spark):
    """Positions follow code-point order of titles; equal titles are interchangeable."""
    d = scale_dir("sf0.01")
    got = [(r.title, r.position) for r in C.sorted_titles(spark, d).orderBy("position").collect()]
    want = duck(d).execute(C.SORTED_TITLES_SQL + " ORDER BY position").fetchall()
    assert [g[1] for g in got] == list(range(1, len(got) + 1))
    assert [g[0] for g in got] == [w[0] for w in want]


def _py_metrics(rows):
    """The dashboard record computed in plain Python from filled catalog rows."""
    from collections import Counter

    def top(counter, key=lambda v: v):
        return min(counter.items(), key=lambda kv: (-kv[1], key(kv[0])))[0] if counter else None

    genres = Counter(g.strip() for r in rows if r["listed_in"] for g in r["listed_in"].split(",") if g.strip())
    countries = Counter(c.strip() for r in rows if r["country"] for c in r["country"].split(",")
                        if c.strip() and c.strip() != "Unknown")
    years = Counter(r["release_year"] for r in rows if r["release_year"] is not None)
    ratings = Counter(r["rating"] for r in rows if r["rating"] is not None)
    rating = top(ratings)
    newest = sorted(rows, key=lambda r: (r["release_year"] is None, -(r["release_year"] or 0), r["show_id"]))[:5]
    return {
        "count": len(rows),
        "pop_genre": top(genres) or "N/A",
        "pop_country": top(countries) or "N/A",
        "pop_year": top(years),
        "pop_rating": "N/A" if rating in (None, "Unknown", "") else rating,
        "newest": [r["title"] for r in newest],
        "top_genres": [g for g, _ in sorted(genres.items(), key=lambda kv: (-kv[1], kv[0]))[:4]],
    }
