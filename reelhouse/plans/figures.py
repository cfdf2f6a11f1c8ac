"""The figures of the three analyses as sums, so that a changed catalog needs only its changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import TOTAL_TYPE, exact_mean_key, exact_measure, half_up_mean
from reelhouse.operators.analytics import dated_movies, explode_genres, join_genre_names
from reelhouse.plans.report import SECTIONS

MEASURES = dict(zip(SECTIONS[:2], ("omdb_rating", "tmdb_popularity"), strict=True))


def figure_sums(movies: DataFrame, genres: DataFrame, *by: str) -> DataFrame:
    """What each movie adds to each figure, summed: ``section``, ``label``, ``n``, ``exact``, ``total``, ``rough``.

    Columns of ``movies`` named in ``by`` come first and keep their figures apart.

    ``n`` counts values. ``total`` is the exact sum of the ``exact`` ones among them that are
    small enough for it, and ``rough`` the floating-point sum of the others. A column
    ``sign`` of 1 or -1 in ``movies`` adds or takes away what the row stands for.
    """
    sign = F.col("sign").cast("long") if "sign" in movies.columns else F.lit(1).cast("long")
    movies = movies.withColumn("sign", sign)
    pairs = explode_genres(movies, *by, "sign", *MEASURES.values())
    named = join_genre_names(pairs, genres).where(F.col("genre_name").isNotNull())
    values = F.explode(F.array(*[F.struct(F.lit(s).alias("section"), F.col(m).alias("value")) for s, m in MEASURES.items()]))
    means = named.select(*by, "sign", F.col("genre_name").alias("label"), values.alias("v")).select(
        *by, "v.section", "label", "sign", "v.value"
    )
    years = dated_movies(movies, *by, "sign").select(
        *by, F.lit(SECTIONS[2]).alias("section"), F.col("year").alias("label"), "sign", F.lit(0.0).alias("value")
    )
    rows = means.unionByName(years).where(F.col("value").isNotNull() & ~F.isnan("value"))
    exact = exact_measure(F.col("value"))
    return rows.groupBy(*by, "section", "label").agg(
        F.sum("sign").alias("n"),
        F.sum(F.when(exact.isNotNull(), F.col("sign"))).alias("exact"),
        F.sum(F.when(F.col("sign") < 0, -exact).otherwise(exact)).alias("total"),
        F.sum(F.when(exact.isNull(), F.col("value") * F.col("sign"))).alias("rough"),
    )


def added(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """``figures`` after ``changes``, both from ``figure_sums``. A figure without values goes."""
    sums = [F.sum(c).alias(c) for c in ("n", "exact", "total", "rough")]
    summed = figures.unionByName(changes).groupBy("section", "label").agg(*sums).where("n > 0")
    return summed.withColumn("total", F.col("total").try_cast(TOTAL_TYPE))


def figure(section: Column) -> Column:
    """The figure as it is published: a count of releases, or a mean with two decimals."""
    mean = F.when(F.col("exact") == F.col("n"), half_up_mean(F.col("total"), F.col("n"))).otherwise(
        F.round((F.coalesce(F.col("total").cast("double"), F.lit(0.0)) + F.col("rough")) / F.col("n"), 2)
    )
    return F.when(section == SECTIONS[2], F.col("n").cast("double")).otherwise(mean)


def report_of(figures: DataFrame) -> DataFrame:
    """``figures`` as the report: means in ascending order before rounding, years by their text."""
    mean = F.when(F.col("section") != SECTIONS[2], F.coalesce(exact_mean_key(F.col("total"), F.col("n")).cast("double"), F.lit(0.0)) + F.coalesce("rough", F.lit(0.0)) / F.col("n"))
    order = Window.partitionBy("section").orderBy(mean, "label")
    return figures.select("section", F.row_number().over(order).cast("long").alias("rank"), "label", figure(F.col("section")).alias("value"))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure that is in one of both: ``section``, ``label``, ``old_value``, ``new_value``."""
    old = before.select("section", "label", figure(F.col("section")).alias("old_value"))
    new = after.select("section", "label", figure(F.col("section")).alias("new_value"))
    return old.join(new, ["section", "label"], "full").select("section", "label", "old_value", "new_value")
