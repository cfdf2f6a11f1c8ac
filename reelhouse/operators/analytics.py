"""The catalog analyses: mean measure by genre and releases per year.

A movie lists its genres as an array. Instead of building a movie-genre
bridge table and joining it back to the catalog, the measure is carried
through ``explode``; that is equivalent because ``tmdb_id`` is unique. The
small genre dimension is broadcast when its size allows, and every group-by
aggregates partially before its shuffle, so a genre holding a third of all
pairs costs one row per map task in the exchange.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import mean_order, measure_sums, rounded_mean
from reelhouse.functions.text import extract_year


def explode_genres(movies: DataFrame, *carry: str) -> DataFrame:
    """One ``(tmdb_id, genre_id, *carry)`` row per element of ``genre_ids``.

    Repeated ids give repeated rows; NULL and empty lists give none; NULL
    elements stay as NULL ``genre_id``.
    """
    return movies.select("tmdb_id", *carry, F.explode("genre_ids").alias("genre_id")).select(
        "tmdb_id", "genre_id", *carry
    )


def named_genres(genres: DataFrame) -> DataFrame:
    """The dimension ready for joining: ``genre_id`` and ``genre_name``.

    No broadcast hint: the planner broadcasts the dimension only when its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution checks the real size again at run time. A dimension
    that grew past the threshold is joined by shuffle instead.
    """
    return genres.select("genre_id", "genre_name")


def join_genre_names(pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """Name each movie-genre pair; pairs with ids the dimension lacks drop out."""
    return pairs.join(named_genres(genres), "genre_id", "inner")


def join_bridge_movies(bridge: DataFrame, movies: DataFrame) -> DataFrame:
    """Give each supplied ``(tmdb_id, genre_id)`` pair its movie's measures.

    Needed only when the bridge comes from elsewhere; the analyses here carry
    the measures through ``explode`` instead.
    """
    return bridge.join(
        movies.select("tmdb_id", "omdb_rating", "tmdb_popularity"), "tmdb_id", "inner"
    ).select("tmdb_id", "genre_id", "omdb_rating", "tmdb_popularity")


def rated_movies(movies: DataFrame, measure: str = "omdb_rating") -> DataFrame:
    """Movies carrying a value for ``measure``, as ``(tmdb_id, genre_ids, value)``."""
    return movies.where(F.col(measure).isNotNull()).select(
        "tmdb_id", "genre_ids", F.col(measure).cast("double").alias("value")
    )


def mean_by_genre(movies: DataFrame, genres: DataFrame, measure: str, out: str) -> DataFrame:
    """Mean ``measure`` per exact genre name, rounded half-up to two decimals.

    Each movie counts once per element of its genre list. Unknown ids and
    NULL names drop out; a name with no values has no row. ``rank`` orders by
    the unrounded mean, ties by name. Sums are exact decimals, so the result
    does not depend on partitioning. NaN counts as no value.
    """
    pairs = explode_genres(rated_movies(movies, measure).where(~F.isnan("value")), "value")
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull())
    sums = named.groupBy("genre_name").agg(measure_sums(F.col("value")).alias("_sums"))
    order = Window.orderBy(*mean_order(F.col("_sums")), "genre_name")
    return sums.select(
        "genre_name",
        rounded_mean(F.col("_sums")).alias(out),
        F.row_number().over(order).cast("long").alias("rank"),
    )


def avg_rating_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean rating-source rating per genre name, lowest first."""
    return mean_by_genre(movies, genres, "omdb_rating", "avg_rating")


def avg_popularity_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean search-source popularity per genre name, lowest first."""
    return mean_by_genre(movies, genres, "tmdb_popularity", "avg_popularity")


def dated_movies(movies: DataFrame, *carry: str) -> DataFrame:
    """Movies with a usable release date: not NULL, not empty, non-empty year part."""
    year = extract_year(F.col("release_date"))
    return (
        movies.where(F.col("release_date") != "")
        .select("tmdb_id", "release_date", year.alias("year"), *carry)
        .where(F.col("year") != "")
    )


def releases_per_year(movies: DataFrame) -> DataFrame:
    """Movies per year text; years without movies have no row."""
    return dated_movies(movies).groupBy("year").agg(F.count(F.lit(1)).alias("releases"))


def genre_summary(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre name: pairs, distinct movies, mean rating and mean popularity."""
    pairs = explode_genres(movies, "omdb_rating", "tmdb_popularity")
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull())
    sums = named.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("tmdb_id").alias("movies"),
        measure_sums(F.col("omdb_rating")).alias("_ratings"),
        measure_sums(F.col("tmdb_popularity")).alias("_popularity"),
    )
    return sums.select(
        "genre_name",
        "pairs",
        "movies",
        rounded_mean(F.col("_ratings")).alias("avg_rating"),
        rounded_mean(F.col("_popularity")).alias("avg_popularity"),
    )


def releases_per_year_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Movies per (genre name, year); a movie counts once per distinct genre name.

    The year travels through ``explode`` with the genre ids, so no join back
    to the catalog is needed; the distinct (movie, year, name) step removes
    repeated ids and ids sharing a name before counting.
    """
    year = extract_year(F.col("release_date"))
    dated = (
        movies.where(F.col("release_date") != "")
        .select("tmdb_id", "genre_ids", year.alias("year"))
        .where(F.col("year") != "")
    )
    pairs = explode_genres(dated, "year")
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull())
    return (
        named.select("tmdb_id", "year", "genre_name")
        .distinct()
        .groupBy("genre_name", "year")
        .agg(F.count(F.lit(1)).alias("releases"))
    )


def top_movies_by_genre(movies: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of each genre name: ``genre_name``, ``rank`` and the movie.

    More votes win a tie (no vote count comes last), then the smaller id. A movie
    counts once per name, also if its list repeats an id or has several ids of
    that name: of the ids with one name, the pair with the smallest in the list is
    kept, which needs no shuffle. Each task keeps ``k`` rows per genre before the shuffle.
    """
    ids = named_genres(genres).where(F.col("genre_name").isNotNull()).distinct().groupBy("genre_name").agg(
        F.sort_array(F.collect_list("genre_id")).alias("_ids")
    )
    names = ids.select("genre_name", F.posexplode("_ids").alias("_at", "genre_id"), F.slice("_ids", 1, F.col("_at")).alias("_smaller"))
    rated = movies.where(F.col("omdb_rating").isNotNull() & ~F.isnan("omdb_rating"))
    once = rated.withColumn("_listed", F.array_distinct("genre_ids"))
    pairs = once.select("tmdb_id", "title", "omdb_rating", "omdb_vote_count", "_listed", F.explode("_listed").alias("genre_id"))
    named = pairs.join(names, "genre_id").where(F.size(F.array_intersect("_listed", "_smaller")) == 0)
    order = Window.partitionBy("genre_name").orderBy(F.desc("omdb_rating"), F.desc_nulls_last("omdb_vote_count"), "tmdb_id")
    return named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select(
        "genre_name", "rank", "tmdb_id", "title", "omdb_rating", "omdb_vote_count"
    )


# Ratings as exact decimals; the sum of the products of ten billion pairs fits.
RATING_TYPE = "decimal(13,6)"


def compare_rating_sources(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre name, how far both ratings of the same movies agree: ``pairs``, ``mean_difference``, ``correlation``.

    Movies need two finite ratings, and a search rating without votes is none. Each
    counts once per element of its genre list. The correlation is NULL if one of
    the ratings never varies.

    Ratings are first taken relative to their mean in the genre, then multiplied
    and summed as decimals with six digits after the point. So neither the
    spread of rows over tasks nor a constant added to all ratings changes the result.
    Ratings of ten million or more leave their genre without figures but ``pairs``.
    """
    def finite(c: str):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))

    voted = ~F.col("tmdb_vote_count").eqNullSafe(F.lit(0).cast("long"))
    rated = movies.where(finite("tmdb_rating") & finite("omdb_rating") & voted)
    pairs = explode_genres(rated, "tmdb_rating", "omdb_rating")
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull()).select(
        "genre_name", F.col("tmdb_rating").try_cast(RATING_TYPE).alias("x"), F.col("omdb_rating").try_cast(RATING_TYPE).alias("y")
    )

    def exact_sum(value):
        return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).cast("double")

    means = named.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        (exact_sum(F.col("y") - F.col("x")) / F.count(F.lit(1))).alias("mean_difference"),
        *[(exact_sum(F.col(c)) / F.count(F.lit(1))).cast(RATING_TYPE).alias(f"_{c}") for c in "xy"],
        *[(F.min(c) < F.max(c)).alias(f"_{c}_varies") for c in "xy"],
    )
    x, y = F.col("x") - F.col("_x"), F.col("y") - F.col("_y")
    sums = named.join(means.select("genre_name", "_x", "_y"), "genre_name").groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("_n"), *[
            F.sum(value).cast("double").alias(name)
            for name, value in (("_sx", x), ("_sy", y), ("_xx", x * x), ("_yy", y * y), ("_xy", x * y))
        ]
    )
    n = F.col("_n")
    spread = F.sqrt((F.col("_xx") - F.col("_sx") ** 2 / n) * (F.col("_yy") - F.col("_sy") ** 2 / n))
    correlation = F.when(F.col("_x_varies") & F.col("_y_varies"), (F.col("_xy") - F.col("_sx") * F.col("_sy") / n) / spread)
    return means.join(sums, "genre_name", "left").select("genre_name", "pairs", "mean_difference", correlation.alias("correlation"))
