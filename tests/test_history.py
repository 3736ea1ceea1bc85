"""The catalog's history against SQL, and its merge laws."""

import os

import pytest

from helpers import assert_same, duck, rows_of_spark, scale_dir
from reelscope.plans import ingest
from reelscope.schema import CATALOG_COLUMNS
from reelscope.sources.catalog import read_table, read_titles
from reelscope.sources.merged import merge_into_history


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_matches_sql_and_ends_in_the_merged_catalog(spark, sf):
    d = scale_dir(sf)
    history = ingest.catalog_history(spark, d)
    assert_same(history, duck(d), ingest.CATALOG_HISTORY_SQL)
    current = history.where("valid_to IS NULL").select(*CATALOG_COLUMNS)
    assert rows_of_spark(current) == rows_of_spark(ingest.upsert_catalog_from_exports(spark, d).select(*CATALOG_COLUMNS))


def test_merging_in_steps_and_again_gives_the_same_history(spark, scratch_dir):
    d = scale_dir("odd")
    titles, exports = read_titles(spark, d), read_table(spark, d, "title_exports")
    whole = rows_of_spark(merge_into_history(spark, titles, exports, os.path.join(scratch_dir, "whole")))
    middle = exports.selectExpr("percentile_approx(unix_micros(exported_at), 0.5)").first()[0]
    steps = os.path.join(scratch_dir, "steps")
    merge_into_history(spark, titles, exports.where(f"unix_micros(exported_at) < {middle}"), steps)
    merge_into_history(spark, titles, exports.where(f"unix_micros(exported_at) >= {middle}"), steps)
    assert rows_of_spark(merge_into_history(spark, titles, exports, steps)) == whole
