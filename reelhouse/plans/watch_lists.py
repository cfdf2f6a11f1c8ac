"""Many watch lists at once: a catalog and its analyses for each, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.figures import figure, figure_sums
from reelhouse.plans.ingest import DEFAULT_BATCH_SIZE, Staged
from reelhouse.schemas import CATALOG_COLUMNS, RATING_COLUMNS, SEARCH_COLUMNS

# Positions that one task numbers together.
BLOCK_POSITIONS = 1 << 18


def list_batches(title_requests: DataFrame, size: int = DEFAULT_BATCH_SIZE, block_positions: int = BLOCK_POSITIONS) -> DataFrame:
    """``pos``, ``list_name`` and ``batch``: which batch of ``size`` titles of its own list a position falls in, from 0.

    Positions are numbered in blocks, and each block adds how many positions of
    the list come before it, so no task holds a whole list.
    """
    placed = title_requests.select("pos", "list_name", F.floor(F.col("pos") / block_positions).alias("block"))
    earlier = Window.partitionBy("list_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("list_name", "block").count().select(
        F.col("list_name").alias("of_list"), F.col("block").alias("of_block"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("list_name", "block").orderBy("pos")) - 1
    same = F.col("list_name").eqNullSafe(F.col("of_list")) & (F.col("block") == F.col("of_block"))
    return placed.withColumn("inside", inside).join(blocks, same).select(
        "pos", "list_name", F.floor((F.col("before") + F.col("inside")) / size).alias("batch")
    )


def list_catalogs(title_requests: DataFrame, staged: Staged, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The catalog of every list: ``list_name`` and the catalog columns, as batches build it from nothing.

    A list's last hit of a movie leaves its row without a rating. The last answer
    with the row's title then sets it, unless it came in an earlier batch than
    the hit. So the rows follow from one hit and one answer each, without a
    run over the batches.
    """
    batches = list_batches(title_requests, size)

    def last(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
        newest = F.max_by(F.struct("batch", *columns), "pos").alias("last")
        return rows.join(batches, "pos").groupBy("list_name", key).agg(newest)

    hits = last(staged.hits, "tmdb_id", SEARCH_COLUMNS).select("list_name", "tmdb_id", "last.*")
    ratings = last(staged.ratings.where(F.col("title").isNotNull()), "title", RATING_COLUMNS).select(
        F.col("list_name").alias("rated_list"), F.col("title").alias("rated_title"), F.col("last.batch").alias("rated_batch"),
        *[F.col("last")[c].alias(c) for c in RATING_COLUMNS],
    )
    rated = (
        F.col("list_name").eqNullSafe(F.col("rated_list")) & (F.col("title") == F.col("rated_title"))
        & (F.col("rated_batch") >= F.col("batch"))
    )
    return hits.join(ratings, rated, "left").select("list_name", *CATALOG_COLUMNS)


def list_reports(catalogs: DataFrame, genres: DataFrame) -> DataFrame:
    """The three analyses of every list's catalog: ``list_name``, ``section``, ``label`` and ``value``."""
    return figure_sums(catalogs, genres, "list_name").select("list_name", "section", "label", figure(F.col("section")).alias("value"))
