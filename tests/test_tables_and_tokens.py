"""Table creation in the session catalog and the comma-list splitting rules."""

import os

from helpers import duck, scale_dir


def test_ensure_tables_is_idempotent(spark, scratch_dir):
    from reelscope.sources.logs import log_interactions
    from reelscope.sources.catalog import read_table
    from reelscope.sources.tables import ensure_tables

    names = ensure_tables(spark, "catalog_test", os.path.join(scratch_dir, "db"))
    again = ensure_tables(spark, "catalog_test", os.path.join(scratch_dir, "db"))
    assert names == again
    assert spark.table("catalog_test.user_interactions").count() == 0
    clicks = read_table(spark, scale_dir("sf0.001"), "user_interactions")
    log_interactions(spark, clicks, os.path.join(scratch_dir, "db", "user_interactions"), os.path.join(scratch_dir, "q"))
    spark.catalog.recoverPartitions("catalog_test.user_interactions")
    table = spark.table("catalog_test.user_interactions")
    assert table.count() == clicks.where("show_id IS NOT NULL").count() - clicks.where(
        "show_id IS NOT NULL AND coalesce(lower(trim(action_type)), 'view') NOT IN ('view', 'view_filter_rec', 'view_ml_rec')"
    ).count()
    day = table.select("day").first()["day"]
    assert table.where(table.day == day).count() > 0


def test_token_count_rules(spark):
    from reelscope.operators.aggregates import token_counts
    from reelscope.sources.catalog import read_titles

    d = scale_dir("odd")
    titles = read_titles(spark, d)
    con = duck(d)
    exact = {r.value: r["count"] for r in token_counts(titles, "country", sep=", ", trim=False, drop_empty=False).collect()}
    want = dict(con.execute(
        "SELECT p, count(*) FROM (SELECT unnest(string_split(country, ', ')) AS p FROM titles WHERE country IS NOT NULL) GROUP BY 1"
    ).fetchall())
    assert exact == want
    kept = {r.value: r["count"] for r in token_counts(titles, "country", drop_empty=False, exclude=["Unknown"]).collect()}
    want = dict(con.execute(
        "SELECT trim(p, ' '), count(*) FROM (SELECT unnest(string_split(country, ',')) AS p FROM titles WHERE country IS NOT NULL) "
        "WHERE trim(p, ' ') <> 'Unknown' GROUP BY 1"
    ).fetchall())
    assert kept == want
