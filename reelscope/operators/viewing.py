"""Viewing over time: monthly figures by the catalog values of their day, and forecasts of
each title's weekly views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import distinct_parts
from ..functions.values import utc_date
from .activity import dedupe_interactions
from .ordering import dealt
from .staging import broadcast_if_small, staged

# Weeks that are forecast, and as many that the forecast is tested on.
WEEKS = 4

# Weights of a week's views against those of the week after it. Low ones follow changes
# quickly, 1 gives the mean of all weeks.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98, 1.0)


def monthly_viewing(clicks: DataFrame, visitors: DataFrame, history: DataFrame) -> DataFrame:
    """Views and distinct visitors per UTC month and catalog value, for all titles and by
    type, rating, country and genre.

    A view counts under the version of its title in ``history`` that held when it happened.
    Visitors are folded into one row per value and month first, then counted, so that no
    task gathers the visitors of a whole month.
    """
    one = {"all": F.lit("all"), "type": F.col("type"), "rating": F.col("rating")}
    values = [F.array(F.struct(F.lit(facet).alias("facet"), value.alias("value"))) for facet, value in one.items()]
    for facet, column in (("country", "country"), ("genre", "listed_in")):
        values.append(F.transform(distinct_parts(column), lambda value: F.struct(F.lit(facet).alias("facet"), value.alias("value"))))
    facets = F.filter(F.concat(*values), lambda value: value["value"].isNotNull())
    versions = staged(history.select("show_id", "valid_from", "valid_to", facets.alias("facets")), "title-versions")

    views = dedupe_interactions(clicks).select("interaction_id", "show_id", "interaction_time").join(visitors, "interaction_id", "left")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("interaction_time"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("interaction_time"))
    )
    seen = views.join(broadcast_if_small(versions), "show_id").where(held)
    month = F.trunc(utc_date("interaction_time"), "month").alias("month")
    # Dealt before they are exploded, views are counted where they lie. Each has several values,
    # so tasks get fewer of them.
    seen = dealt(seen.select(month, "visitor_id", "facets"), 2 * clicks.count(), "month", "visitor_id")
    each = seen.select("month", "visitor_id", F.explode("facets").alias("of")).select("month", "of.facet", "of.value", "visitor_id")
    by_visitor = each.groupBy("month", "facet", "value", "visitor_id").agg(F.count("*").alias("views"))
    return by_visitor.groupBy("month", "facet", "value").agg(F.sum("views").alias("views"), F.count("visitor_id").alias("visitors"))


def forecast_views(clicks: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expected weekly views of every title for the next ``WEEKS`` weeks and, from earlier
    views alone, for the last complete ones; and a report of the squared error there.

    A title's forecast is a mean of its past weeks in which older ones count less. How much
    less is chosen from ``DECAYS`` by the error over the weeks just before those that are
    forecast. All weighted means come from one aggregate over weekly counts. The week of the
    latest click is incomplete and left out.
    """
    monday = F.date_sub(F.next_day(utc_date("interaction_time"), "Mon"), 7)
    current = F.lit(clicks.agg(F.max("interaction_time").alias("interaction_time")).select(monday).first()[0]).cast("date")
    age = (F.date_diff(current, monday) / 7).cast("int")  # 1 for the last complete week
    # Counted before titles are joined, so that no task gathers the clicks of one title.
    counts = dedupe_interactions(clicks).groupBy("show_id", age.alias("age")).agg(F.count("*").alias("n")).where("age > 0")
    weekly = staged(counts.join(titles.select("show_id").distinct(), "show_id", "left_semi"), "weekly-views")
    span = weekly.agg(F.max("age")).first()[0] or 0

    def mean(before: int, decay: float) -> Column:
        """The weighted weekly mean of the weeks older than ``before``."""
        weights = sum(decay**week for week in range(span - before))
        past = F.sum(F.when(F.col("age") > before, F.col("n") * F.pow(F.lit(decay), F.col("age") - before - 1)))
        return F.coalesce(past / weights, F.lit(0.0)) if weights else F.lit(0.0)

    def recent(before: int, value: Column) -> Column:
        """The sum of ``value`` over the ``WEEKS`` weeks that end ``before`` weeks ago."""
        return F.coalesce(F.sum(F.when(F.col("age").between(before + 1, before + WEEKS), value)), F.lit(0))

    ends = (0, WEEKS, 2 * WEEKS)
    means = staged(
        weekly.groupBy("show_id").agg(
            *[F.array(*[mean(end, decay) for decay in DECAYS]).alias(f"means_{end}") for end in ends],
            *[recent(end, F.col("n")).alias(f"views_{end}") for end in ends],
            *[recent(end, F.col("n") * F.col("n")).alias(f"squares_{end}") for end in ends],
            F.array(*[F.coalesce(F.sum(F.when(F.col("age") == week, F.col("n"))), F.lit(0)) for week in range(1, WEEKS + 1)]).alias("tested"),
        ),
        "mean-views",
    )

    def error(end: int, forecast: Column) -> Column:
        """Squared error of a level ``forecast`` over the weeks that end ``end`` weeks ago."""
        return F.sum(F.col(f"squares_{end}") - 2 * forecast * F.col(f"views_{end}") + WEEKS * forecast * forecast)

    def best(end: int) -> int:
        """The decay that would have done best in the weeks that end ``end`` weeks ago."""
        if span <= end + WEEKS:
            return len(DECAYS) - 1
        errors = means.agg(*[error(end, F.col(f"means_{end + WEEKS}")[i]) for i in range(len(DECAYS))]).first()
        return min(range(len(DECAYS)), key=lambda i: errors[i])

    tested, coming = F.col(f"means_{WEEKS}")[best(WEEKS)], F.col("means_0")[best(0)]
    weeks = [
        F.struct(F.date_sub(current, 7 * week).alias("week_start"), F.lit(True).alias("is_test"), tested.alias("forecast"), F.col("tested")[week - 1].alias("views"))
        for week in range(WEEKS, 0, -1)
    ] + [
        F.struct(F.date_add(current, 7 * week).alias("week_start"), F.lit(False).alias("is_test"), coming.alias("forecast"), F.lit(None).cast("long").alias("views"))
        for week in range(WEEKS)
    ]
    report = means.agg(
        F.count("*").alias("titles"), error(0, tested).alias("squared_error"),
        error(0, F.col(f"views_{WEEKS}") / WEEKS).alias("recent_mean_squared_error"),
    )
    return means.select("show_id", F.explode(F.array(*weeks)).alias("week")).select("show_id", "week.*"), report
