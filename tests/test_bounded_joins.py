"""Joins and scorings whose copies and broadcasts stay bounded as the catalog grows."""

import random
from reelscope.plans.assistant import assistant_intent_mix
from reelscope.schema import CATALOG_SCHEMA


def broadcast_joins(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


def small_tables(spark, folder):
    """One title and two made-up questions, written so that Spark knows how small they are."""
    title = {"show_id": "s1", "type": "Movie", "title": "Harbour Lights", "listed_in": "Dramas", "director": "Ada Brook"}
    spark.createDataFrame([tuple(map(title.get, CATALOG_SCHEMA.names))], CATALOG_SCHEMA).write.parquet(folder + "/titles.parquet")
    asked = spark.createDataFrame([(1, "Harbour Lights"), (2, "how many movies")], "question_id bigint, question string")
    asked.selectExpr("*", "timestamp '2024-05-01 10:00:00' AS asked_at").write.parquet(folder + "/assistant_questions.parquet")
    return spark.read.parquet(folder + "/titles.parquet"), spark.read.parquet(folder + "/assistant_questions.parquet")


def test_intent_mix_broadcasts_no_answers(spark, scratch_dir):
    small_tables(spark, scratch_dir)
    mix = assistant_intent_mix(spark, scratch_dir)
    assert {(r.intent, r.questions, r.share) for r in mix.collect()} == {("title_fallback", 1, 50.0), ("count", 1, 50.0)}
    assert not [line for line in broadcast_joins(mix) if "[question_id#" in line]
