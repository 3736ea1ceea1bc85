"""Visitors in groups of similar taste.

A visitor's taste is how their views spread over genres. Groups start from the visitors'
main genres and are then improved in rounds: each visitor joins the nearest centre, and the
centres move to the mean of their visitors. No round makes the groups wider, so the result
is never worse than grouping by main genre. Tasks sum up their own visitors; only the
centres, groups times genres numbers, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import distinct_parts
from .activity import dedupe_interactions
from .ordering import dealt
from .staging import broadcast_if_small, staged

# Rounds end once no more than this share of visitors would change groups.
SETTLED = 0.002


def visitor_tastes(clicks: DataFrame, visitors: DataFrame, titles: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each visitor's ``taste``, the shares of their views that go to each genre, and the
    genres in the order of these shares. A view is split evenly over its title's genres."""
    genres = titles.select("show_id", distinct_parts("listed_in").alias("genres")).where(F.size("genres") > 0)
    views = dedupe_interactions(clicks).select("interaction_id", "show_id").join(visitors.where("visitor_id IS NOT NULL"), "interaction_id")
    # A visitor's views lie in one task from here on.
    views = dealt(views, clicks.count(), "visitor_id")
    per_title = views.groupBy("visitor_id", "show_id").agg(F.count("*").alias("views"))
    part = (F.col("views") / F.size("genres")).alias("part")
    each = per_title.join(broadcast_if_small(genres), "show_id").select("visitor_id", part, F.explode("genres").alias("genre"))
    parts = staged(each.groupBy("visitor_id", "genre").agg(F.sum("part").alias("part")), "visitor-genres")
    names = [row.genre for row in parts.select("genre").distinct().orderBy("genre").collect()]
    by_genre = parts.groupBy("visitor_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "part"))).alias("parts"), F.sum("part").alias("all"))
    # Rounding makes equal tastes equal, in whatever order their parts were summed.
    shares = F.transform(F.array(*[F.lit(name) for name in names]), lambda name: F.round(F.coalesce(F.col("parts")[name], F.lit(0.0)) / F.col("all"), 9))
    return staged(by_genre.select("visitor_id", shares.cast("array<double>").alias("taste")), "visitor-tastes"), names


def _nearest(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tastes of a batch, the nearest centre of each, and the squared distance to it."""
    tastes = batch.column("taste").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    distances = np.stack([((tastes - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
    nearest = distances.argmin(axis=1)
    return tastes, nearest, distances[np.arange(len(nearest)), nearest]


def _assigned(tastes: DataFrame, centres: np.ndarray) -> DataFrame:
    """``tastes`` with the index of the nearest centre and the squared ``distance`` to it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = _nearest(batch, centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(distance)], ["visitor_id", "taste", "centre", "distance"])

    return tastes.mapInArrow(assign, "visitor_id long, taste array<double>, centre int, distance double")


def _means(tastes: DataFrame, centres: np.ndarray, newer: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and mean taste of the visitors nearest to each of ``centres``, and how many of
    them are nearer to another one of the ``newer`` centres."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, moved = np.zeros(centres.shape), np.zeros(len(centres)), 0
        for batch in batches:
            values, nearest, _ = _nearest(batch, centres)
            np.add.at(sums, nearest, values)
            sizes += np.bincount(nearest, minlength=len(centres))
            moved += 0 if newer is None else int((_nearest(batch, newer)[1] != nearest).sum())
        # One row per number, the sizes in front of the sums and the moves at the end.
        numbers = np.concatenate([sizes, sums.ravel(), [moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["place", "number"])

    totals = tastes.mapInArrow(add_up, "place long, number double").groupBy("place").agg(F.sum("number").alias("number")).collect()
    numbers = np.zeros(len(centres) * (centres.shape[1] + 1) + 1)
    for row in totals:
        numbers[row.place] = row.number
    sizes, sums = numbers[: len(centres)], numbers[len(centres) : -1].reshape(centres.shape)
    return sizes, sums / np.maximum(sizes, 1)[:, None], int(numbers[-1])


def _main_genre_means(tastes: DataFrame, k: int) -> np.ndarray:
    """Mean tastes of the visitors by largest genre (ties: first by name): the ``k - 1``
    commonest such genres each, and all others together."""
    main = tastes.select("taste", F.array_position("taste", F.array_max("taste")).alias("main"))
    counts = main.groupBy("main").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "main").limit(k - 1).collect()
    groups = main.withColumn("main", F.when(F.col("main").isin([row.main for row in counts]), F.col("main")).otherwise(0))
    sums = groups.select("main", F.posexplode("taste").alias("genre", "share")).groupBy("main", "genre").agg(F.avg("share").alias("share")).collect()
    places = {main: i for i, main in enumerate(sorted({row.main for row in sums}))}
    centres = np.zeros((len(places), 1 + max(row.genre for row in sums)))
    for row in sums:
        centres[places[row.main], row.genre] = row.share
    return centres


def _filled_up(tastes: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """``centres`` and, up to ``k`` in all, the distinct tastes farthest from them."""
    far = _assigned(tastes, centres).groupBy("taste").agg(F.max("distance").alias("distance")).orderBy(F.desc("distance"), "taste")
    return np.vstack([centres, *[np.array(row.taste) for row in far.limit(k - len(centres)).collect()]])


def audience_segments(tastes: DataFrame, genres: list[str], k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Each visitor's ``segment``, from 1 for the largest to ``k``, and a table of the
    segments with their ``visitors`` and mean ``taste`` by genre.

    With fewer than ``k`` different tastes each is a segment of its own. A centre that loses
    all its visitors starts again from a taste that is far from every other centre.
    """
    k = min(k, tastes.select("taste").distinct().limit(k).count())
    if k == 0:
        nobody = tastes.select("visitor_id", F.lit(0).alias("segment")).limit(0)
        return nobody, nobody.select("segment", F.lit(0).cast("long").alias("visitors"), F.create_map().cast("map<string,double>").alias("taste"))
    centres = _main_genre_means(tastes, k)
    visitors = tastes.count()
    while True:
        if len(centres) < k:
            centres = _filled_up(tastes, centres, k)
        sizes, means, _ = _means(tastes, centres)
        if (sizes > 0).all():
            if _means(tastes, centres, means)[2] <= SETTLED * visitors:
                break
        centres = means[sizes > 0]
    order = np.argsort(-sizes, kind="stable")
    numbers = F.array(*[F.lit(int(place) + 1) for place in np.argsort(order)])
    found = _assigned(tastes, centres).select("visitor_id", numbers[F.col("centre")].alias("segment"))
    rows = [(i + 1, int(sizes[c]), {g: float(share) for g, share in zip(genres, means[c]) if share > 0}) for i, c in enumerate(order)]
    return found, tastes.sparkSession.createDataFrame(rows, "segment int, visitors long, taste map<string,double>")
