"""How the genres' figures move over time, from everything that was ever observed of a movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.json import is_json_object
from reelhouse.functions.numbers import TOTAL_TYPE, exact_measure, half_up_mean
from reelhouse.operators.analytics import join_genre_names
from reelhouse.schemas import SEARCH_BODY_SCHEMA

DAY_SECONDS = 86_400


def week_of(time: Column) -> Column:
    """The Monday (UTC) of the week that holds ``time``, in any session time zone."""
    day = F.floor(F.unix_micros(time) / (DAY_SECONDS * 1_000_000)) + 3  # day 0 was a Thursday
    return F.date_from_unix_date((day - F.pmod(day, F.lit(7)) - 3).cast("int"))


def weekly_observations(search_responses: DataFrame) -> DataFrame:
    """The latest observation of each movie in each week: ``tmdb_id``, ``week``, ``popularity``, ``genre_ids``.

    All hits of readable, error-free responses count, wherever they stand in the
    results, if they have an id and a popularity. Of those fetched at the same
    time the highest position wins, then the highest attempt, then the first hit.
    """
    readable = F.col("error").isNull() & F.col("fetched_at").isNotNull() & is_json_object(F.col("body"))
    results = F.from_json("body", SEARCH_BODY_SCHEMA)["results"]
    hits = search_responses.where(readable).select("pos", "attempt", "fetched_at", F.posexplode(results).alias("place", "hit"))
    order = F.struct("fetched_at", "pos", "attempt", -F.col("place"))
    seen = hits.where(F.col("hit.id").isNotNull() & F.col("hit.popularity").isNotNull() & ~F.isnan("hit.popularity"))
    latest = seen.groupBy(F.col("hit.id").alias("tmdb_id"), week_of(F.col("fetched_at")).alias("week")).agg(
        F.max_by(F.struct("hit.popularity", "hit.genre_ids"), order).alias("seen")
    )
    return latest.select("tmdb_id", "week", "seen.*")


def genre_popularity_by_week(search_responses: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean popularity per week and genre name, each movie with its latest value by the end of the week.

    ``movies`` counts distinct movies; in the mean a movie counts once per element
    of its genre list. Weeks in which nothing was observed have no rows.
    Popularities of 10^11 or more count in ``movies`` only.

    An observation is added in its week and taken away again in the week of the
    movie's next one. Running sums of these changes, a few rows per genre, give
    every week's figures, so movies aren't repeated for each week that they last.
    """
    observed = weekly_observations(search_responses)
    until = F.lead("week").over(Window.partitionBy("tmdb_id").orderBy("week"))
    pairs = observed.withColumn("until", until).select("tmdb_id", "week", "until", "popularity", F.explode("genre_ids").alias("genre_id"))
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull())
    value = exact_measure(F.col("popularity"))
    held = named.groupBy("tmdb_id", "week", "until", "genre_name").agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    added = F.struct("week", F.lit(1).alias("movies"), "n", "total")
    gone = F.struct(F.col("until").alias("week"), F.lit(-1).alias("movies"), (-F.col("n")).alias("n"), (-F.col("total")).alias("total"))
    changes = held.select("genre_name", F.explode(F.array(added, gone)).alias("change")).select("genre_name", "change.*")
    sums = ("movies", "n", "total")
    weekly = changes.where(F.col("week").isNotNull()).groupBy("genre_name", "week").agg(*[F.sum(c).alias(c) for c in sums])

    # From here on there is at most a row per genre and week.
    by_week = Window.partitionBy("genre_name").orderBy("week")
    running = weekly.select("genre_name", "week", F.lead("week").over(by_week).alias("next"), *[F.sum(c).over(by_week).alias(c) for c in sums])
    weeks = observed.select("week").distinct()
    last = F.coalesce(F.date_sub("next", 7), weeks.agg(F.max("week")).scalar())
    lasting = running.withColumn("last", last).withColumn("week", F.explode(F.expr("sequence(week, last, interval 7 days)")))
    return lasting.join(weeks, "week", "left_semi").where(F.col("movies") > 0).select(
        "week", "genre_name", "movies", half_up_mean(F.col("total").try_cast(TOTAL_TYPE), F.col("n")).alias("avg_popularity")
    )
