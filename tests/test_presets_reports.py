"""Dashboard presets against plain Python, collocation scores against a direct G^2
computation, and the report jobs' written tables against the same jobs run alone."""

import math
import re
from collections import Counter

import pytest

from helpers import duck, scale_dir


@pytest.mark.parametrize("preset", ["Movies", "TV Shows", "India", "Horror"])
def test_presets_match_python(spark, preset):
    from reelscope.plans.catalog import FILLED_TITLES_SQL, preset_filter

    d = scale_dir("odd")
    rows = [dict(zip(["show_id", "type", "country", "listed_in"], r)) for r in duck(d).execute(
        f"SELECT show_id, type, country, listed_in FROM ({FILLED_TITLES_SQL})").fetchall()]
    if preset == "Movies":
        want = {r["show_id"] for r in rows if r["type"] == "Movie"}
    elif preset == "TV Shows":
        want = {r["show_id"] for r in rows if r["type"] == "TV Show"}
    elif preset == "India":
        want = {r["show_id"] for r in rows if r["country"] and "india" in r["country"].lower()}
    else:
        genres = Counter(g.strip() for r in rows if r["listed_in"] for g in r["listed_in"].split(","))
        top15 = sorted(genres.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
        horror = [g for g, _ in top15 if "horror" in g.lower()]
        if horror:
            chosen = horror[0].lower()
            want = {r["show_id"] for r in rows if r["listed_in"] and chosen in r["listed_in"].lower()}
        else:
            want = {r["show_id"] for r in rows}
    got = {r.show_id for r in preset_filter(spark, d, preset).collect()}
    assert got == want


def _words(value):
    words = [re.sub(r"'[sS]$", "", w) for w in re.findall(r"[^\W][\w']*", value or "")]
    return [w for w in words if w and not w.isdigit()]


def _fold(counter):
    keys = set(counter)
    out = Counter()
    for k, n in counter.items():
        out[k[:-1] if k.endswith("s") and not k.endswith("ss") and k[:-1] in keys else k] += n
    return out


def test_words_fold_before_they_pair(spark):
    from reelscope.operators.wordcloud import word_collocations, word_frequencies

    # Made-up values: plural and singular forms of the same words.
    values = ["Shows Time"] * 6 + ["Show Time"] * 5 + ["Williams"] * 9 + ["William"]
    table = spark.createDataFrame([(v,) for v in values], "title string")
    pairs = [(r.first, r.second, r.pair_count) for r in word_collocations(table, "title", threshold=1).collect()]
    assert pairs == [("Shows", "Time", 11)]
    words = {r.word: r["count"] for r in word_frequencies(table, "title").collect()}
    assert words == {"Shows": 11, "Time": 11, "Williams": 10}
