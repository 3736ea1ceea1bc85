"""Loading, merging, log writers and streams: SQL comparisons, laws and restarts."""

import ast
import json
import os

import pytest

from helpers import assert_same, duck, rows_of_spark, scale_dir
from reelscope.plans import catalog as C
from reelscope.plans import ingest as I
from reelscope.plans import streams as ST

CASES = [
    (I.load_filled_catalog, I.LOAD_CATALOG_SQL),
    (I.ingest_title_exports, I.INGEST_TITLE_EXPORTS_SQL),
    (I.upsert_catalog_from_exports, I.UPSERT_CATALOG_FROM_EXPORTS_SQL),
    (I.catalog_export_diff, I.CATALOG_EXPORT_DIFF_SQL),
    (I.log_interactions, I.LOG_INTERACTIONS_SQL),
    (C.smart_picks, C.SMART_PICKS_SQL),
    (C.truncate_text, C.TRUNCATE_TEXT_SQL),
    (C.short_label, C.SHORT_LABEL_SQL),
    (C.parse_date_added, C.PARSE_DATE_ADDED_SQL),
    (C.profile_catalog, C.PROFILE_CATALOG_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    d = scale_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_fallback_when_titles_missing(spark, scratch_dir):
    from reelscope.sources.catalog import load_catalog, table_path

    d = scale_dir("sf0.01")
    df = load_catalog(spark, os.path.join(scratch_dir, "no_such_table"), table_path(d, "title_exports"))
    rows = df.collect()
    assert rows and all(r.is_fallback for r in rows)
    assert len(rows) == duck(d).execute("SELECT count(*) FROM title_exports").fetchone()[0]
    assert all(r.rating is not None and r.year_added is not None for r in rows)


def test_merges_build_on_each_other(spark, scratch_dir):
    from reelscope.sources.catalog import read_table, read_titles
    from reelscope.sources.merged import merge_into_catalog

    d = scale_dir("odd")
    titles, exports = read_titles(spark, d), read_table(spark, d, "title_exports")
    middle = exports.selectExpr("percentile_approx(unix_micros(exported_at), 0.5)").first()[0]
    early, late = (exports.where(f"unix_micros(exported_at) {op} {middle}") for op in ("<=", ">"))
    path = scratch_dir + "/merged"
    merge_into_catalog(spark, titles, early, path)
    both = rows_of_spark(merge_into_catalog(spark, titles, late, path))
    assert both == rows_of_spark(merge_into_catalog(spark, titles, exports, scratch_dir + "/at_once"))
    assert both == rows_of_spark(merge_into_catalog(spark, titles, late, path))
    assert both == rows_of_spark(merge_into_catalog(spark, titles, early, path))


def test_upsert_is_idempotent(spark):
    from reelscope.operators.catalog_merge import upsert_catalog
    from reelscope.schema import CATALOG_COLUMNS
    from reelscope.sources.catalog import read_table, read_titles

    d = scale_dir("odd")
    exports = read_table(spark, d, "title_exports")
    once = upsert_catalog(read_titles(spark, d), exports).select(*CATALOG_COLUMNS)
    twice = upsert_catalog(once, exports).select(*CATALOG_COLUMNS)
    assert rows_of_spark(once) == rows_of_spark(twice)
    ids = duck(d).execute(
        "SELECT count(*) FROM (SELECT show_id FROM titles UNION SELECT show_id FROM title_exports "
        "WHERE show_id IS NOT NULL AND trim(show_id) <> '')").fetchone()[0]
    assert once.count() == ids


def test_log_writers_rerun_adds_nothing(spark, scratch_dir):
    d = scale_dir("odd")
    target = os.path.join(scratch_dir, "clicks")
    first = I.log_interactions(spark, d, target).count()
    second = I.log_interactions(spark, d, target).count()
    assert first == second > 0
    searches = os.path.join(scratch_dir, "searches")
    n1 = I.log_searches(spark, d, searches).count()
    n2 = I.log_searches(spark, d, searches).count()
    assert n1 == n2 > 0


def test_search_parameters_become_json(spark, scratch_dir):
    d = scale_dir("odd")
    written = {r.log_id: r.query_parameters for r in I.log_searches(spark, d, os.path.join(scratch_dir, "s")).collect()}
    quarantined = {r.log_id for r in spark.read.parquet(os.path.join(scratch_dir, "s_quarantine")).collect()}
    for log_id, text in duck(d).execute("SELECT log_id, query_parameters FROM recommendation_logs").fetchall():
        if text is None:
            assert written[log_id] is None
            continue
        try:
            parsed = ast.literal_eval(text)
            ok = isinstance(parsed, dict) and all(isinstance(k, str) and isinstance(v, str) for k, v in parsed.items())
        except (ValueError, SyntaxError):
            ok = False
        if ok:
            assert json.loads(written[log_id]) == parsed
            assert list(json.loads(written[log_id])) == list(parsed)
        else:
            assert log_id in quarantined and log_id not in written


def _landing(spark, scratch_dir, table, key, parts):
    """The table re-written as several files in arrival order, so a stream sees it
    arrive in pieces; returns the list of part folders."""
    from reelscope.sources.catalog import read_table

    df = read_table(spark, scale_dir("sf0.01"), table)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    folders, low = [], None
    for i, high in enumerate(bounds + [None]):
        cond = "true"
        if low is not None:
            cond += f" AND {key} > {low}"
        if high is not None:
            cond += f" AND {key} <= {high}"
        path = os.path.join(scratch_dir, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        folders.append(path)
        low = high
    return folders


def test_hourly_clicks_stream_survives_restart(spark, scratch_dir):
    from reelscope.streaming import activity as st

    parts = _landing(spark, scratch_dir, "user_interactions", "interaction_id", 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    ckpt, target = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"{i}-{f}"))
        # A new query per file: each run restarts from the checkpoint.
        st.hourly_click_counts(spark, landing, ckpt, target, max_files_per_trigger=1).awaitTermination()
    got = st.latest_rows(spark, target, ["window_start", "action"], st.HOURLY_CLICKS)
    assert_same(got, duck(scale_dir("sf0.01")), ST.INTERACTION_COUNTS_WINDOWED_SQL)


def test_activity_log_stream_restarts_without_duplicates(spark, scratch_dir):
    from reelscope.streaming import activity as st

    parts = _landing(spark, scratch_dir, "user_interactions", "interaction_id", 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    ckpt, target = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"{i}-{f}"))
        st.stream_activity_log(spark, landing, ckpt, target, target + "_q").awaitTermination()
        st.stream_activity_log(spark, landing, ckpt, target, target + "_q").awaitTermination()
    got = spark.read.parquet(target).drop("batch_id", "day")
    assert_same(got, duck(scale_dir("sf0.01")), I.LOG_INTERACTIONS_SQL)


def test_streamed_activity_log_matches_the_batch_writer(spark):
    d = scale_dir("odd")
    assert_same(ST.stream_activity_log(spark, d), duck(d), I.LOG_INTERACTIONS_SQL)
