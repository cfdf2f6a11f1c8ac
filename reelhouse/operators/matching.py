"""Match rating answers to movies by title and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import extract_year, normalize_title
from reelhouse.operators.responses import chosen_rating
from reelhouse.schemas import RATING_COLUMNS

FOUR_DIGITS = r"^[0-9]{4}\z"


def match_ratings_to_movies(movies: DataFrame, rating_responses: DataFrame) -> DataFrame:
    """The rating that belongs to each movie alone: ``tmdb_id``, ``status`` and the rating columns.

    An answer fits a movie of the same year whose title differs at most in case,
    white space or Unicode form. ``status`` is "none" if no answer fits, "matched" if
    all fitting answers name one rating id and that id fits no other movie, else
    "ambiguous". Only matched movies get a rating, that of the highest position. So
    remakes keep their own ratings, and no rating id occurs twice.

    Movies and answers only meet through their title and year. Both sides are
    reduced to one row for each of these first, so a title held by a large
    part of either table costs one row per task in the join.
    """
    answers = chosen_rating(rating_responses).where(
        F.col("parsed") & ~F.col("miss") & F.col("title").isNotNull() & F.col("imdb_id").isNotNull() & F.col("year").rlike(FOUR_DIGITS)
    )
    per_text = answers.groupBy("title", "year", "imdb_id").agg(F.max_by(F.struct("pos", *RATING_COLUMNS), "pos").alias("last"))
    fitting = per_text.select(normalize_title(F.col("title")).alias("name"), "year", "imdb_id", "last")
    per_id = fitting.groupBy("name", "year", "imdb_id").agg(F.max("last").alias("last"))

    year = extract_year(F.col("release_date"))
    named = movies.select("tmdb_id", normalize_title(F.col("title")).alias("name"), F.when(year.rlike(FOUR_DIGITS), year).alias("year"))
    holders = named.where(F.col("year").isNotNull()).groupBy("name", "year").agg(F.count(F.lit(1)).alias("movies"))
    # All movies that an id fits, under any title and year that its answers have.
    fits = per_id.join(holders, ["name", "year"]).groupBy("imdb_id").agg(F.sum("movies").alias("movies"))
    found = per_id.join(fits, "imdb_id").groupBy("name", "year").agg(
        ((F.count(F.lit(1)) == 1) & (F.max("movies") == 1)).alias("alone"), F.max("last").alias("last")
    )
    status = F.when(F.col("alone").isNull(), "none").when(F.col("alone"), "matched").otherwise("ambiguous")
    return named.join(found, ["name", "year"], "left").select(
        "tmdb_id", status.alias("status"), *[F.when(F.col("alone"), F.col("last")[c]).alias(c) for c in RATING_COLUMNS]
    )
