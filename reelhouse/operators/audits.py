"""Data-quality checks on the catalog, the genre dimension and the responses.

Each check is one or two aggregations keyed by the thing being audited, so
it runs as a distributed job over the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import extract_year
from reelhouse.operators.analytics import explode_genres, named_genres
from reelhouse.operators.merge import standard_genres
from reelhouse.operators.responses import (
    chosen_rating,
    chosen_search,
    reject_summary,
    valid_search_hits,
)
from reelhouse.schemas import CATALOG_SCHEMA


def count_catalog(movies: DataFrame) -> DataFrame:
    """One row: the number of catalog rows (0 for an empty catalog)."""
    return movies.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def audit_missing_genres(movies: DataFrame) -> DataFrame:
    """Movies that no genre analysis can count: genre list NULL or empty."""
    reason = F.when(F.col("genre_ids").isNull(), F.lit("missing")).when(
        F.size("genre_ids") == 0, F.lit("empty")
    )
    return movies.select("tmdb_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_null_profile(movies: DataFrame) -> DataFrame:
    """Per catalog column: NULL count, empty count and total rows, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for field in CATALOG_SCHEMA.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        if field.dataType.simpleString() == "string":
            empty = F.count_if(c == "")
        elif field.dataType.simpleString().startswith("array"):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"{field.name}__empties"))
    wide = movies.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").cast("long").alias("nulls"),
                F.col(f"{f.name}__empties").cast("long").alias("empties"),
                F.col("_total").cast("long").alias("total"),
            )
            for f in CATALOG_SCHEMA.fields
        ]
    )
    return wide.select(F.inline(rows))


def invalid_release_years(movies: DataFrame) -> DataFrame:
    """Year parts that are not exactly four ASCII digits, with a count and an example id."""
    year = extract_year(F.col("release_date"))
    return (
        movies.where(F.col("release_date").isNotNull())
        .select("tmdb_id", year.alias("year"))
        .where(~F.col("year").rlike(r"^[0-9]{4}\z"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("movies"), F.min("tmdb_id").alias("example_id"))
    )


def imdb_id_conflicts(movies: DataFrame) -> DataFrame:
    """Rating-source ids attached to two or more catalog movies."""
    return (
        movies.where(F.col("imdb_id").isNotNull())
        .groupBy("imdb_id")
        .agg(F.count(F.lit(1)).alias("movies"), F.count_distinct("title").alias("titles"))
        .where(F.col("movies") >= 2)
    )


def shared_title_audit(movies: DataFrame) -> DataFrame:
    """Titles held by two or more movies, with their ids in ascending order.

    The id list is materialised only for titles that are shared, and it is
    as long as the number of movies holding the title.
    """
    counts = movies.groupBy("title").agg(F.count(F.lit(1)).alias("movies")).where(
        F.col("movies") >= 2
    )
    shared = movies.select("title", "tmdb_id").join(counts.select("title"), "title", "left_semi")
    ids = shared.groupBy("title").agg(F.sort_array(F.collect_list("tmdb_id")).alias("tmdb_ids"))
    return counts.join(ids, "title").select("title", "movies", "tmdb_ids")


def unknown_genre_ids(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre ids used by movies that the dimension does not define."""
    pairs = explode_genres(movies).where(F.col("genre_id").isNotNull())
    unknown = pairs.join(named_genres(genres).select("genre_id"), "genre_id", "left_anti")
    return unknown.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("tmdb_id").alias("movies")
    )


def genre_dimension_audit(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Issues of the genre dimension before seeding, one row per (id, issue)."""
    std = standard_genres(genres.sparkSession).select(
        "genre_id", F.col("genre_name").alias("std_name")
    )
    both = genres.select("genre_id", "genre_name").join(
        F.broadcast(std).withColumn("_std", F.lit(True)), "genre_id", "full"
    )
    in_dim = F.col("_in_dim")
    both = both.join(genres.select("genre_id", F.lit(True).alias("_in_dim")), "genre_id", "left")
    missing = both.where(in_dim.isNull()).select(
        "genre_id", F.lit("missing_standard").alias("issue"), F.lit(None).cast("string").alias("genre_name")
    )
    renamed = both.where(
        in_dim & F.col("_std") & ~F.col("genre_name").eqNullSafe(F.col("std_name"))
    ).select("genre_id", F.lit("renamed_standard").alias("issue"), "genre_name")
    null_name = genres.where(F.col("genre_name").isNull()).select(
        "genre_id", F.lit("null_name").alias("issue"), "genre_name"
    )
    name_counts = genres.where(F.col("genre_name").isNotNull()).groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("_ids")
    )
    shared = (
        genres.join(name_counts.where(F.col("_ids") > 1), "genre_name")
        .select("genre_id", F.lit("shared_name").alias("issue"), "genre_name")
    )
    used = explode_genres(movies).select("genre_id").where(F.col("genre_id").isNotNull()).distinct()
    unused = genres.join(used, "genre_id", "left_anti").select(
        "genre_id", F.lit("unused").alias("issue"), "genre_name"
    )
    return missing.unionByName(renamed).unionByName(null_name).unionByName(shared).unionByName(unused)


def unmatched_ratings(rating_responses: DataFrame, movies: DataFrame) -> DataFrame:
    """Usable rating responses whose returned title matches no catalog title.

    ``case_only`` tells whether the title would match after lower-casing and
    trimming both sides. Both lookups are joins on distinct catalog titles.
    """
    ratings = chosen_rating(rating_responses).where(
        F.col("parsed") & ~F.col("miss")
    ).select("pos", "title")
    titles = movies.select("title").distinct()
    unmatched = ratings.join(titles, "title", "left_anti")
    folded = titles.select(F.trim(F.lower("title")).alias("_fold")).distinct().withColumn(
        "case_only", F.lit(True)
    )
    return unmatched.withColumn("_fold", F.trim(F.lower("title"))).join(
        folded, "_fold", "left"
    ).select("pos", "title", F.coalesce("case_only", F.lit(False)).alias("case_only"))


def rating_reset_audit(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Rated movies that a later search hit replaces, losing their rating."""
    targets = valid_search_hits(search_responses).groupBy("tmdb_id").agg(
        F.count(F.lit(1)).alias("hits"), F.max("pos").alias("last_pos")
    )
    return (
        movies.where(F.col("omdb_rating").isNotNull())
        .select("tmdb_id", F.col("omdb_rating").alias("old_rating"))
        .join(targets, "tmdb_id")
        .select("tmdb_id", "old_rating", "hits", "last_pos")
    )


def lookup_hit_rates(
    title_requests: DataFrame, search_responses: DataFrame, rating_responses: DataFrame
) -> DataFrame:
    """Per watch list: positions with a search hit, a rating find, both, and the hit rate."""
    hits = valid_search_hits(search_responses).select("pos", F.lit(True).alias("_hit"))
    finds = chosen_rating(rating_responses).where(
        F.col("parsed") & ~F.col("miss")
    ).select("pos", F.lit(True).alias("_find"))
    joined = title_requests.select("pos", "list_name").join(hits, "pos", "left").join(finds, "pos", "left")
    return joined.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_hit").alias("search_hits"),
        F.count("_find").alias("rating_finds"),
        F.count_if(F.col("_hit") & F.col("_find")).alias("both"),
    ).withColumn("hit_rate", F.col("search_hits") / F.col("requests"))


def late_responses(
    title_requests: DataFrame,
    search_responses: DataFrame,
    rating_responses: DataFrame,
    lag_hours: float = 24.0,
) -> DataFrame:
    """Response attempts fetched more than ``lag_hours`` after their title was requested."""
    requested = title_requests.select("pos", "requested_at")
    keys = ["source", "pos", "attempt", "fetched_at"]
    responses = (
        search_responses.select(F.lit("search").alias("source"), "pos", "attempt", "fetched_at")
        .unionByName(
            rating_responses.select(F.lit("rating").alias("source"), "pos", "attempt", "fetched_at")
        )
        .dropDuplicates(["source", "pos", "attempt"])
        .select(*keys)
    )
    lag = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    return (
        responses.join(requested, "pos")
        .where(lag > F.lit(int(lag_hours * 3600 * 1_000_000)))
        .select("source", "pos", "attempt", F.floor(lag / 1_000_000).cast("long").alias("lag_seconds"))
    )


def search_title_mismatch(search_responses: DataFrame) -> DataFrame:
    """Positions whose first hit's title differs from the request after normalisation.

    Normalisation needs Unicode NFC, which runs as an Arrow-batched pandas
    UDF; it is applied to distinct titles only and joined back.
    """
    from reelhouse.operators.titles import normalized_lookup

    hits = (
        chosen_search(search_responses)
        .where((F.col("kind") == "hits") & F.col("hit.title").isNotNull())
        .select("pos", "query_title", F.col("hit.title").alias("hit_title"), F.col("hit.id").alias("tmdb_id"))
    )
    texts = hits.select(F.col("query_title").alias("raw")).unionByName(
        hits.select(F.col("hit_title").alias("raw"))
    )
    norm = normalized_lookup(texts)
    q = norm.select(F.col("raw").alias("query_title"), F.col("norm").alias("_qn"))
    h = norm.select(F.col("raw").alias("hit_title"), F.col("norm").alias("_hn"))
    return (
        hits.join(q, "query_title", "left")
        .join(h, "hit_title", "left")
        .where(F.col("query_title").isNull() | (F.col("_qn") != F.col("_hn")))
        .select("pos", "query_title", "hit_title", "tmdb_id")
    )


def popularity_history(search_responses: DataFrame) -> DataFrame:
    """Per movie id: how many observations, and popularity at first and latest fetch.

    Every hit at any rank of every readable error-free response counts.
    Identical redelivered rows count once. Earliest and latest are chosen
    with ``min_by``/``max_by`` so a movie seen at a third of all positions
    is combined on the map side.
    """
    from reelhouse.schemas import SEARCH_BODY_SCHEMA

    results = F.from_json("body", SEARCH_BODY_SCHEMA)["results"]
    seen = F.transform(results, lambda hit: F.struct(hit["id"].alias("id"), hit["popularity"].alias("popularity")))
    rows = search_responses.where(F.col("error").isNull()).select("pos", "attempt", "fetched_at", seen.alias("seen"))
    obs = rows.dropDuplicates(["pos", "attempt"]).select(
        "pos", "fetched_at", F.posexplode("seen").alias("rank", "hit")
    ).select(
        F.col("hit.id").alias("tmdb_id"),
        F.col("hit.popularity").alias("popularity"),
        "fetched_at",
        "pos",
        "rank",
    ).where(F.col("tmdb_id").isNotNull() & F.col("popularity").isNotNull())
    first_key = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"), F.col("pos").alias("p"), (-F.col("rank")).alias("r")
    )
    last_key = F.struct(
        F.unix_micros("fetched_at").alias("t"), F.col("pos").alias("p"), (-F.col("rank")).alias("r")
    )
    return obs.groupBy("tmdb_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by("popularity", first_key).alias("first_popularity"),
        F.max_by("popularity", last_key).alias("last_popularity"),
    )


__all__ = [
    "audit_missing_genres",
    "catalog_null_profile",
    "count_catalog",
    "genre_dimension_audit",
    "imdb_id_conflicts",
    "invalid_release_years",
    "late_responses",
    "lookup_hit_rates",
    "popularity_history",
    "rating_reset_audit",
    "reject_summary",
    "search_title_mismatch",
    "shared_title_audit",
    "unknown_genre_ids",
    "unmatched_ratings",
]
