"""Keyed merges into the catalog and the genre dimension.

Parquet has no MERGE or UPDATE, so each merge is expressed as a join that
produces the complete new table; the caller writes it as a new snapshot.

Winners per key are chosen with ``max_by`` in a ``groupBy``, which Spark
aggregates partially on the map side. A movie id or a title that recurs at
a third of all list positions therefore reaches the shuffle as one row per
map task, never as one giant group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    GENRES_SCHEMA,
    RATING_COLUMNS,
    SEARCH_COLUMNS,
    STANDARD_GENRES,
)


def _typed(name: str) -> Column:
    return F.col(name).cast(CATALOG_SCHEMA[name].dataType).alias(name)


def conform_catalog(df: DataFrame) -> DataFrame:
    """The catalog's eleven columns in declared order and types."""
    return df.select(*[_typed(c) for c in CATALOG_COLUMNS])


def latest_per_key(rows: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the ``fields`` of the row with the greatest ``order``.

    ``order`` columns compare left to right; they must identify a row within
    a key, as ``pos`` does for list positions.
    """
    best = F.max_by(F.struct(*fields), F.struct(*order))
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(key, *[F.col("_best")[f].alias(f) for f in fields])
    )


def winning_hits(hits: DataFrame, order: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Per ``tmdb_id``, the search hit of the highest list position."""
    return latest_per_key(hits, "tmdb_id", list(order), SEARCH_COLUMNS)


def upsert_movies(movies: DataFrame, hits: DataFrame, order: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Insert or wholly replace catalog rows by ``tmdb_id``.

    ``hits`` are valid first hits with ``pos`` (id and title present). Per id
    the highest position wins. A replaced row takes the hit's search columns
    and loses its rating columns, exactly as a whole-row replace would.
    Replaying the same hits gives the same table.
    """
    winners = winning_hits(hits, order)
    replaced = winners.select(
        "tmdb_id",
        *SEARCH_COLUMNS,
        *[F.lit(None).alias(c) for c in RATING_COLUMNS],
    )
    kept = movies.join(winners.select("tmdb_id"), "tmdb_id", "left_anti")
    return conform_catalog(kept.unionByName(conform_catalog(replaced)))


def winning_ratings(ratings: DataFrame, order: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Per exact returned ``title``, the rating of the highest list position."""
    return latest_per_key(ratings, "title", list(order), RATING_COLUMNS)


def enrich_by_title(movies: DataFrame, ratings: DataFrame, order: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Set the rating columns of every catalog row whose title equals a returned title.

    Titles match exactly (case and white space count). The highest-position
    rating per title wins and overwrites the old values, NULLs included.
    Rows are never inserted, so the row count is unchanged. The winners hold
    one row per title, so the join never multiplies catalog rows; a title
    shared by very many movies is split by adaptive skew-join handling.
    """
    winners = winning_ratings(ratings, order).select(
        "title", *[F.col(c).alias(f"_new_{c}") for c in RATING_COLUMNS], F.lit(True).alias("_hit")
    )
    joined = movies.join(winners, "title", "left")
    rated = {
        c: F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in RATING_COLUMNS
    }
    return conform_catalog(joined.withColumns(rated))


def standard_genres(spark) -> DataFrame:
    """The 19 standard genres as a DataFrame."""
    return spark.createDataFrame(STANDARD_GENRES, GENRES_SCHEMA)


def seed_genres(genres: DataFrame) -> DataFrame:
    """Upsert the standard genres: their ids take the standard names, other rows stay."""
    seed = standard_genres(genres.sparkSession)
    others = genres.join(seed.select("genre_id"), "genre_id", "left_anti")
    return others.select("genre_id", "genre_name").unionByName(seed)
