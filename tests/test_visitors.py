"""Visitor jobs against SQL, and against plain counts on small made-up logs."""

import itertools
import math
import os
from datetime import datetime, timedelta

import pytest
from reelscope.operators.activity import weekly_top_titles
from reelscope.plans import activity as A


def test_a_week_without_views_breaks_the_previous_place(spark):
    monday = datetime(2026, 3, 2)
    days = [0, 6, 7, 21]  # weeks 1, 1, 2 and 4
    clicks = spark.createDataFrame(
        [(i, "a", "A", "view", monday + timedelta(d)) for i, d in enumerate(days)],
        "interaction_id long, show_id string, title string, action_type string, interaction_time timestamp",
    )
    titles = spark.createDataFrame([("a", "Movie", "A")], "show_id string, type string, title string")
    rows = weekly_top_titles(clicks, titles).orderBy("week_start").collect()
    assert [(str(r.week_start), r.views, r.previous_rank, r.weeks_listed) for r in rows] == [
        ("2026-03-02", 2, None, 1), ("2026-03-09", 1, 1, 2), ("2026-03-23", 1, None, 3),
    ]
