"""Publishing: the combined report table and the three chart tables.

The three analyses are recomputed from the whole catalog each time and
published together. Results are tiny (one row per genre or year), so the
report is written as a single file with ``coalesce(1)``; the heavy work
before it stays fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.analytics import (
    avg_popularity_by_genre,
    avg_rating_by_genre,
    releases_per_year,
)
from reelhouse.operators.audits import audit_missing_genres
from reelhouse.schemas import REPORT_SCHEMA
from reelhouse.sources.snapshots import SnapshotTable

SECTIONS = ("avg_rating_by_genre", "avg_popularity_by_genre", "releases_per_year")


def results_report(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """All three analyses as ``(section, rank, label, value)`` rows.

    Genre sections keep their ranks (by unrounded mean, then name); years
    are ranked by their text in ascending order.
    """
    rating = avg_rating_by_genre(movies, genres).select(
        F.lit(SECTIONS[0]).alias("section"), "rank", F.col("genre_name").alias("label"),
        F.col("avg_rating").alias("value"),
    )
    popularity = avg_popularity_by_genre(movies, genres).select(
        F.lit(SECTIONS[1]).alias("section"), "rank", F.col("genre_name").alias("label"),
        F.col("avg_popularity").alias("value"),
    )
    years = releases_per_year(movies).select(
        F.lit(SECTIONS[2]).alias("section"),
        F.row_number().over(Window.orderBy("year")).cast("long").alias("rank"),
        F.col("year").alias("label"),
        F.col("releases").cast("double").alias("value"),
    )
    return rating.unionByName(popularity).unionByName(years)


def rating_chart_data(report: DataFrame) -> DataFrame:
    """Rows behind the rating heat map: ``Genre``, ``Average Rating``."""
    return report.where(F.col("section") == SECTIONS[0]).select(
        "rank", F.col("label").alias("Genre"), F.col("value").alias("Average Rating")
    )


def popularity_chart_data(report: DataFrame) -> DataFrame:
    """Rows behind the popularity heat map: ``Genre``, ``Average Popularity``."""
    return report.where(F.col("section") == SECTIONS[1]).select(
        "rank", F.col("label").alias("Genre"), F.col("value").alias("Average Popularity")
    )


def year_chart_data(report: DataFrame) -> DataFrame:
    """Rows behind the releases bar chart: integer ``Year``, ``Number of Movies``.

    A year that is not a number is counted in the report but cannot be
    placed on the axis, so it is left out here.
    """
    year = F.col("label").try_cast("int")
    return (
        report.where(F.col("section") == SECTIONS[2])
        .select(year.alias("Year"), F.col("value").cast("long").alias("Number of Movies"))
        .where(F.col("Year").isNotNull())
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Replace the report at ``path`` (never append) and read the current version.

    Each write is a new snapshot of the report table; readers see only the
    newest, so writing twice leaves one copy, and nothing is deleted.
    """
    table = SnapshotTable(report.sparkSession, path, REPORT_SCHEMA)
    return table.replace(report.coalesce(1))


def _replace(df: DataFrame, path: str) -> DataFrame:
    return SnapshotTable(df.sparkSession, path, df.schema).replace(df)


def publish_analyses(movies: DataFrame, genres: DataFrame, out_dir: str) -> DataFrame:
    """Recompute the analyses and replace the report, chart tables and audit.

    Writes ``report``, ``rating_chart``, ``year_chart``, ``popularity_chart``
    and ``missing_genres`` under ``out_dir``; returns the written report.
    """
    report = write_report(results_report(movies, genres), f"{out_dir}/report")
    _replace(rating_chart_data(report).coalesce(1), f"{out_dir}/rating_chart")
    _replace(year_chart_data(report).coalesce(1), f"{out_dir}/year_chart")
    _replace(popularity_chart_data(report).coalesce(1), f"{out_dir}/popularity_chart")
    _replace(audit_missing_genres(movies), f"{out_dir}/missing_genres")
    return report
