"""Activity-log jobs: exact ones against SQL, approximate ones against brute-force
counts within their stated error."""

import pytest

from helpers import assert_same, duck, scale_dir
from reelscope.plans import activity as A

CASES = [
    (A.dedupe_interactions, A.DEDUPE_INTERACTIONS_SQL),
    (A.title_view_counts, A.TITLE_VIEW_COUNTS_SQL),
    (A.orphan_interactions, A.ORPHAN_INTERACTIONS_SQL),
    (A.recommendation_conversion, A.RECOMMENDATION_CONVERSION_SQL),
    (A.search_facet_usage, A.SEARCH_FACET_USAGE_SQL),
    (A.popular_seed_titles, A.POPULAR_SEED_TITLES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    d = scale_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_dedupe_laws(spark):
    from pyspark.sql import functions as F
    from reelscope.operators.activity import dedupe_interactions
    from reelscope.sources.catalog import read_table

    clicks = read_table(spark, scale_dir("odd"), "user_interactions")
    once = dedupe_interactions(clicks)
    assert once.agg(F.sum("copies")).first()[0] == clicks.count()
    twice = dedupe_interactions(once.drop("copies"))
    assert twice.where("copies != 1").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters_within_error(spark, sf):
    d = scale_dir(sf)
    con = duck(d)
    n = con.execute("SELECT count(*) FROM user_interactions").fetchone()[0]
    exact = dict(con.execute(
        "SELECT show_id, count(*) FROM user_interactions WHERE show_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.show_id: r.estimate for r in A.approx_top_viewed_titles(spark, d).collect()}
    for sid, c in exact.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.009 * n:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - exact[sid]) <= 0.001 * n


def test_heavy_hitters_bounded_summaries(spark):
    """Many partitions and a skewed id: summaries stay exact enough."""
    from reelscope.operators.activity import approx_top_viewed_titles

    # Made-up ids: one hot id (a third of the rows) among many rare ones.
    rows = [("hot",)] * 3000 + [(f"id{i % 4000}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "show_id string").repartition(16)
    got = {r.show_id: r.estimate for r in approx_top_viewed_titles(df).collect()}
    n = len(rows)
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.001 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_distinct_within_error(spark, sf):
    d = scale_dir(sf)
    exact = dict(duck(d).execute(
        "SELECT (interaction_time AT TIME ZONE 'UTC')::DATE, count(DISTINCT show_id) FROM user_interactions GROUP BY 1"
    ).fetchall())
    got = {r.day: r.estimate for r in A.approx_daily_distinct_titles(spark, d).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_error(spark, sf):
    from reelscope.plans.catalog import approx_distinct_counts

    d = scale_dir(sf)
    con = duck(d)
    got = {r.column_name: r.estimate for r in approx_distinct_counts(spark, d).collect()}
    assert set(got) == {"interaction_id", "show_id", "title", "action_type", "interaction_time"}
    for col, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM user_interactions").fetchone()[0]
        assert est >= 0 and abs(est - exact) <= 0.05 * exact
