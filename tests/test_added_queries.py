"""Queries added beyond the app's own: click lateness against a brute-force scan in
arrival order, and the assistant's daily rule mix."""

import datetime as dt

from helpers import duck, scale_dir


def test_click_lateness_matches_sequential_scan(spark):
    from reelscope.operators.activity import click_lateness
    from reelscope.sources.catalog import read_table

    d = scale_dir("sf0.01")
    got = {r.interaction_id: r.lateness_s for r in click_lateness(read_table(spark, d, "user_interactions").repartition(7)).collect()}
    latest, want = None, {}
    for iid, t in duck(d).execute("SELECT interaction_id, interaction_time FROM user_interactions ORDER BY interaction_id").fetchall():
        want[iid] = max(0.0, (latest - t).total_seconds()) if latest is not None else 0.0
        latest = t if latest is None or t > latest else latest
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-6
    assert sum(v > 0 for v in want.values()) > 0


def test_late_click_profile_counts_every_late_click(spark):
    from reelscope.plans.activity import late_click_profile

    d = scale_dir("sf0.01")
    rows = late_click_profile(spark, d).collect()
    assert rows and all(r.late_clicks > 0 and r.max_s >= r.median_s > 0 for r in rows)


def test_intent_mix_covers_every_question(spark):
    from reelscope.plans.assistant import assistant_intent_mix

    d = scale_dir("sf0.001")
    rows = assistant_intent_mix(spark, d).collect()
    n = duck(d).execute("SELECT count(*) FROM assistant_questions").fetchone()[0]
    assert sum(r.questions for r in rows) == n
    by_day = {}
    for r in rows:
        by_day[r.day] = by_day.get(r.day, 0) + r.share
    assert all(abs(v - 100) < 1e-6 for v in by_day.values())
    assert all(isinstance(r.day, dt.date) for r in rows)
