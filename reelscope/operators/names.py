"""Names in the catalog: a directory of its people, and titles and people named in questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import PLACEHOLDERS, distinct_parts
from .ordering import spread
from .staging import broadcast_if_small, staged

# A word: an unbroken run of letters, digits and underscores.
WORD = r"([\p{L}\p{Nd}_]+)"


def people_directory(titles: DataFrame) -> DataFrame:
    """One row per name among directors and casts: the titles they ``directed``, ``acted`` in
    or either, the years of these, and the ``partner`` who shares most of them.

    Pairs of names are formed within one title's credits and counted inside tasks before
    they are shuffled, so a busy actor costs no more than the credits they appear in.
    """
    credits = titles.select(
        "release_year", distinct_parts("director", PLACEHOLDERS).alias("directors"), distinct_parts("cast_members", PLACEHOLDERS).alias("actors")
    ).withColumn("names", F.array_union("directors", "actors"))
    named = credits.select("*", F.explode("names").alias("name"))
    people = named.groupBy("name").agg(
        F.count("*").alias("titles"),
        F.count_if(F.array_contains("directors", F.col("name"))).alias("directed"),
        F.count_if(F.array_contains("actors", F.col("name"))).alias("acted"),
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
    )
    pairs = named.select("name", F.explode("names").alias("other")).where("name <> other").groupBy("name", "other").agg(F.count("*").alias("shared"))
    closest = pairs.groupBy("name").agg(F.min(F.struct((-F.col("shared")).alias("less"), "other")).alias("closest"))
    return people.join(closest, "name", "left").select(
        *people.columns, F.col("closest.other").alias("partner"), F.coalesce(-F.col("closest.less"), F.lit(0)).cast("long").alias("shared")
    )


def words_of(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)


def question_mentions(questions: DataFrame, titles: DataFrame) -> DataFrame:
    """The titles and people that each question names, with the ``position`` of the first
    word and how many rows of ``titles`` bear or credit the name. A name that lies within a
    longer one doesn't count.

    Every run of words that is as long as some name is looked up among the names, which is
    an equality join: no question is compared with the whole catalog.
    """
    people = F.array_union(distinct_parts("director"), distinct_parts("cast_members"))
    joined = F.array_distinct(F.transform(people, lambda name: F.array_join(words_of(name), " ")))
    known = titles.select(F.lit("title").alias("kind"), F.array_join(words_of("title"), " ").alias("name")).unionByName(
        titles.select(F.lit("person").alias("kind"), F.explode(joined).alias("name"))
    )
    names = known.where("name <> ''").groupBy("name").agg(
        F.count_if(F.col("kind") == "title").alias("title"), F.count_if(F.col("kind") == "person").alias("person")
    )
    names = staged(names, "catalog-names")
    # Names have few different lengths, and only runs of these are looked up.
    lengths = names.select(F.size(F.split("name", " ")).alias("n")).distinct()
    lengths = F.array(*[F.lit(row.n) for row in lengths.collect()]).cast("array<int>")

    asked = spread(questions.select("question_id", "question")).select("question_id", words_of("question").alias("words"))
    places = F.sequence(F.lit(1), F.size("words"))

    def runs(start: Column) -> Column:
        fitting = F.filter(lengths, lambda n: start + n - 1 <= F.size("words"))
        return F.transform(
            fitting, lambda n: F.struct(start.alias("first"), (start + n - 1).alias("last"), F.array_join(F.slice("words", start, n), " ").alias("name"))
        )

    found = asked.where(F.size("words") > 0).select("question_id", F.explode(F.flatten(F.transform(places, runs))).alias("run"))
    found = found.select("question_id", "run.*").join(broadcast_if_small(names), "name")
    # Runs that begin earlier, or here and end later, come first: one of them holds this run
    # if any of them ends no earlier.
    before = Window.partitionBy("question_id").orderBy("first", F.col("last").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longest = found.withColumn("reached", F.max("last").over(before)).where("reached IS NULL OR reached < last")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("titles")) for kind in ("title", "person")])
    each = longest.select("question_id", "name", "first", F.explode(kinds).alias("as")).where(F.col("as.titles") > 0)
    return each.groupBy("question_id", "as.kind", "name").agg(F.min("first").alias("position"), F.max("as.titles").alias("titles"))
