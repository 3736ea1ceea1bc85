"""Jobs on viewing, searches, people and segments against SQL and plain Python."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, rows_of_spark, scale_dir
from reelscope.operators import names, ordering, segments, staging, viewing
from reelscope.plans import audience as A
from reelscope.plans import ingest
from reelscope.sources.catalog import read_table, read_titles

CASES = [
    (A.people_directory, A.PEOPLE_DIRECTORY_SQL),
    (A.question_mentions, A.QUESTION_MENTIONS_SQL),
    (A.replay_searches, A.REPLAY_SEARCHES_SQL),
    (A.shown_title_performance, A.SHOWN_TITLE_PERFORMANCE_SQL),
    (A.monthly_viewing_report, A.MONTHLY_VIEWING_REPORT_SQL),
    (ingest.refresh_store, ingest.REFRESH_STORE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, scale_dir(sf)), duck(scale_dir(sf)), sql)


def test_a_name_within_a_longer_one_does_not_count(spark):
    titles = spark.createDataFrame(
        [("Night", "Ann Lee, Bo", None), ("The Night Train", None, "ann lee"), ("the night-train!", "Ann Lee", "Ann Lee"), ("?!", "Train", "")],
        "title string, director string, cast_members string",
    )
    # Made-up questions.
    questions = [(1, "Is the NIGHT  train by Ann Lee?"), (2, "night, night train"), (3, None), (4, "??"), (5, "Boat")]
    found = names.question_mentions(spark.createDataFrame(questions, "question_id long, question string"), titles)
    assert rows_of_spark(found) == [
        (1, "person", "ann lee", 6, 3), (1, "title", "the night train", 3 - 1, 2), (2, "person", "train", 3, 1), (2, "title", "night", 1, 1),
    ]


def test_store_loaded_in_parts_equals_one_load(spark, scratch_dir):
    from reelscope.sources.store import refresh_store

    d = scale_dir("odd")
    tables = [read_table(spark, d, name) for name in ("titles", "title_exports", "user_interactions", "recommendation_logs")]
    middle = [None, "exported_at", "interaction_time", "search_time"]
    first = [t.where(F.col("show_id") < "s2") if time is None else t.where(F.col(time) < "2026-01-01") for t, time in zip(tables, middle)]
    refresh_store(spark, *first, f"{scratch_dir}/parts")
    parts = refresh_store(spark, *tables, f"{scratch_dir}/parts")
    again = refresh_store(spark, *tables, f"{scratch_dir}/parts")
    once = refresh_store(spark, *tables, f"{scratch_dir}/once")
    for name, table in once.items():
        assert rows_of_spark(table) == rows_of_spark(parts[name]) == rows_of_spark(again[name])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_four_weeks(spark, sf, scratch_dir):
    found = A.forecast_title_views(spark, scale_dir(sf), scratch_dir)
    assert found.groupBy("show_id").agg(F.count("*").alias("n"), F.countDistinct("week_start").alias("weeks")).where("n <> 8 OR weeks <> 8").count() == 0
    assert found.where("forecast IS NULL OR forecast < 0 OR isnan(forecast) OR is_test <> (views IS NOT NULL)").count() == 0
    report = spark.read.parquet(os.path.join(scratch_dir, "report")).first()
    error = found.where("is_test").agg(F.sum((F.col("forecast") - F.col("views")) ** 2)).first()[0]
    assert report.squared_error == pytest.approx(error)
    assert report.squared_error < report.recent_mean_squared_error


def test_forecast_of_few_weeks_and_of_none(spark):
    monday = datetime(2026, 3, 2)
    schema = "interaction_id long, show_id string, title string, action_type string, interaction_time timestamp"
    titles = spark.createDataFrame([("a",), ("b",)], "show_id string")
    clicks = [(i, "a", "A", "view", monday + timedelta(days=d)) for i, d in enumerate([0, 1, 8, 14])]
    rows = viewing.forecast_views(spark.createDataFrame(clicks, schema), titles)[0].orderBy("week_start").collect()
    assert [str(r.week_start) for r in rows][::7] == ["2026-02-16", "2026-04-06"]
    assert [r.views for r in rows] == [0, 0, 2, 1, None, None, None, None]
    assert [r.forecast for r in rows] == [0.0] * 4 + [1.5] * 4
    assert viewing.forecast_views(spark.createDataFrame([], schema), titles)[0].count() == 0


@pytest.mark.parametrize("sf,k", [("sf0.01", 8), ("odd", 5)])
def test_segments_are_tight_and_settled(spark, sf, k, scratch_dir):
    d = scale_dir(sf)
    found = {r.visitor_id: r.segment for r in A.audience_segments(spark, d, k, scratch_dir).collect()}
    tastes, genres = segments.visitor_tastes(read_table(spark, d, "user_interactions"), read_table(spark, d, "interaction_visitors"), read_titles(spark, d))
    rows = tastes.collect()
    assert set(found) == {r.visitor_id for r in rows} and len(found) == len(rows)
    values, own = np.array([r.taste for r in rows]), np.array([found[r.visitor_id] for r in rows])
    sizes = [int((own == s).sum()) for s in range(1, k + 1)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0 and sum(sizes) == len(own)

    def spread_of(groups):
        return sum(((values[groups == g] - values[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    main = values.argmax(axis=1)
    common = sorted(set(main), key=lambda g: (-(main == g).sum(), g))[: k - 1]
    assert spread_of(own) <= spread_of(np.where(np.isin(main, common), main, -1))
    centres = np.array([values[own == s].mean(axis=0) for s in range(1, k + 1)])
    distances = ((values[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.min(axis=1) < distances[np.arange(len(own)), own - 1] - 1e-12).mean() <= 0.01
    table = {r.segment: r for r in spark.read.parquet(f"{scratch_dir}/segments").collect()}
    assert [table[s].visitors for s in range(1, k + 1)] == sizes
    assert table[1].taste == pytest.approx({g: share for g, share in zip(genres, centres[0]) if share > 0})


def test_few_different_tastes_are_segments_of_their_own(spark):
    tastes = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, [0.9, 0.1]), (5, [0.5, 0.5]), (6, [1.0, 0.0])]
    tastes = spark.createDataFrame(tastes, "visitor_id long, taste array<double>")
    found, table = segments.audience_segments(tastes, ["Drama", "Comedy"])
    assert rows_of_spark(found) == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 2), (6, 1)]
    assert table.count() == 3
    assert segments.audience_segments(tastes.limit(0), [])[0].count() == 0


def test_clicks_are_counted_before_titles_are_joined(spark, monkeypatch, capsys):
    """Else one task would gather all clicks of a much viewed title, if titles are too many to broadcast."""
    def explained(df, name):
        if name == "weekly-views":
            df.explain()
        return staged(df, name)

    staged = viewing.staged
    monkeypatch.setattr(viewing, "staged", explained)
    start = datetime(2024, 1, 1)
    clicks = spark.createDataFrame(
        [(i, "a", "A", "view", start + timedelta(days=i)) for i in range(30)],
        "interaction_id long, show_id string, title string, action_type string, interaction_time timestamp",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found, _ = viewing.forecast_views(clicks, spark.createDataFrame([("a",)], "show_id string"))
        assert found.count() == 2 * viewing.WEEKS
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert 0 < plan.index("LeftSemi") < plan.index("HashAggregate(keys=[show_id")


def test_views_of_large_logs_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    clicks = spark.sql("SELECT id AS interaction_id, 's1' AS show_id, 'A' AS title, 'view' AS action_type, timestamp_seconds(id * 86400) AS interaction_time FROM range(200)")
    visitors = spark.sql("SELECT id AS interaction_id, nullif(id % 40, 0) AS visitor_id FROM range(200)")
    history = spark.sql("SELECT 's1' AS show_id, 'Movie' AS type, 'PG' AS rating, 'Chile, Peru' AS country, 'Dramas' AS listed_in, CAST(NULL AS timestamp) AS valid_from, CAST(NULL AS timestamp) AS valid_to")
    report = viewing.monthly_viewing(clicks, visitors, history)
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    found = {(str(r.month), r.value): (r.views, r.visitors) for r in report.collect()}
    assert len(found) == 7 * 6 and found["1970-01-01", "Peru"] == (31, 30) and found["1970-03-01", "all"] == (31, 30)

    plans = []

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staging.staged(df, name)

    monkeypatch.setattr(segments, "staged", kept)
    tastes, genres = segments.visitor_tastes(clicks, visitors, history)
    assert "REPARTITION_BY_NUM" in plans[0]
    assert genres == ["Dramas"] and {(r.visitor_id, *r.taste) for r in tastes.collect()} == {(v, 1.0) for v in range(1, 40)}
