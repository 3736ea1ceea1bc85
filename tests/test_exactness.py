"""Exact percentages, long parameter texts, logs without rows and streams of part files."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from helpers import rows_of_spark, scale_dir
from reelscope.functions.text import normalize_text
from reelscope.functions.values import decimal_text_to_int, params_to_json, pct_half_even, pct_one_decimal, pct_truncated
from reelscope.plans import streams
from reelscope.schema import SEARCH_SCHEMA
from reelscope.sources.catalog import SCHEMAS
from reelscope.sources.logs import append_search, log_searches, read_log


def test_percentages_from_whole_numbers(spark):
    row = spark.range(1).select(
        pct_half_even(F.lit(115), F.lit(200)).alias("a"), pct_one_decimal(F.lit(23), F.lit(80)).alias("b"),
        pct_truncated(F.lit(29), F.lit(100)).alias("c"), pct_truncated(F.lit(0), F.lit(0)).alias("d"),
        decimal_text_to_int(F.lit("2019.9999999")).alias("e"), normalize_text(F.lit(" Who ? There "), True).alias("f"),
    ).first()
    assert tuple(row) == (58, 28.8, 29, None, 2019, "who there")


def test_long_parameters_and_escapes(spark):
    long = "x\\'\\\\y" * 20_000
    text = spark.createDataFrame([("{'title': '%s'}" % long,), ("{'a': \"it's\", 'b': 'c\\\\'}",), ("{'a': 'open}",)], "p string")
    found = [r[0] for r in text.select(params_to_json("p")).collect()]
    assert found[0] is not None and len(found[0]) > 80_000
    assert found[1:] == ['{"a":"it\'s","b":"c\\\\"}', None]


def test_search_log_without_rows_then_one_search(spark, scratch_dir):
    target = os.path.join(scratch_dir, "searches")
    rejected = spark.createDataFrame([(1, "m", "not a map", 1, None)], SEARCH_SCHEMA)
    assert log_searches(spark, rejected, target, target + "-rejected").count() == 0
    append_search(spark, target, "m", {"title": "t"}, 3)
    assert [r.results_count for r in read_log(spark, target, SEARCH_SCHEMA).collect()] == [3]


def test_streams_read_folders_of_part_files(spark, scratch_dir):
    for name in ("user_interactions", "recommendation_logs", "titles"):
        spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.interaction_counts_windowed, streams.search_counts_stream, streams.live_kpis):
        assert rows_of_spark(job(spark, scratch_dir)) == rows_of_spark(job(spark, scale_dir("sf0.001")))


def test_streams_over_empty_tables_give_empty_results(spark, scratch_dir):
    for name in ("user_interactions", "recommendation_logs", "titles"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.interaction_counts_windowed, streams.search_counts_stream, streams.stream_activity_log):
        assert job(spark, scratch_dir).count() == 0


def test_an_activity_log_without_accepted_clicks_is_empty(spark, scratch_dir):
    clicks = spark.createDataFrame([(1, None, "A", "view", None), (2, "a", "A", "other", None)], SCHEMAS["user_interactions"])
    clicks.write.parquet(f"{scratch_dir}/user_interactions.parquet")
    assert streams.stream_activity_log(spark, scratch_dir).count() == 0


def test_clicks_delivered_again_are_written_once(spark, scratch_dir):
    landing, state, out = (f"{scratch_dir}/{name}" for name in ("landing/user_interactions.parquet", "state", "out"))
    clicks = spark.createDataFrame([(i, "a", "A", "view", datetime(2026, 1, 1 + i % 3)) for i in range(9)], SCHEMAS["user_interactions"])
    for part in (clicks.where("interaction_id < 6"), clicks, clicks.unionByName(clicks)):
        part.write.mode("append").parquet(landing)
        found = streams.stream_activity_log(spark, f"{scratch_dir}/landing", state, out)
    assert sorted(r.interaction_id for r in found.collect()) == list(range(9))
