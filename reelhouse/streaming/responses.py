"""Streams of saved lookup responses: landing, search upserts, rating updates.

Responses arrive continuously, sometimes late, sometimes twice. Every stream
here reduces each micro-batch to the best row per key and appends it as a
delta (see ``DeltaState``); the current state is the best row per key over
all deltas. "Best" is a total order on the rows themselves (for example the
highest position, then the highest attempt), so the result does not depend
on arrival order, redelivery or where a run was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.json import is_json_object
from reelhouse.operators.merge import enrich_by_title, upsert_movies
from reelhouse.operators.responses import decode_rating, decode_search, hit_fields
from reelhouse.schemas import (
    RATING_COLUMNS,
    RATING_RESPONSES_SCHEMA,
    SEARCH_COLUMNS,
    SEARCH_RESPONSES_SCHEMA,
)
from reelhouse.sources.snapshots import SnapshotTable
from reelhouse.streaming.deltas import DeltaState, best_per_key, run_available

LANDED_FIELDS = ["attempt", "fetched_at", "body", "error"]
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def read_response_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over one response table in ``folder``: single files, or folders of part files."""
    schema = SEARCH_RESPONSES_SCHEMA if table == "search_responses" else RATING_RESPONSES_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _attempt_rank():
    """Preference among attempts: error-free first, then highest attempt, then latest fetch."""
    return F.struct(
        F.col("error").isNull().alias("ok"),
        F.col("attempt").alias("attempt"),
        F.col("fetched_at").alias("fetched_at"),
    )


def landed_view(deltas: DataFrame) -> DataFrame:
    """The attempt to use per (source, pos) over every delta."""
    return best_per_key(deltas, ["source", "pos"], _attempt_rank(), LANDED_FIELDS)


def land_responses(
    spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land both response tables as streams; return the landed table.

    Each stream keeps its own checkpoint. The landed table, keyed by
    (source, pos), gets a new version under ``state_dir/landed`` once both
    streams have caught up.
    """
    parts = []
    for source, table in (("search", "search_responses"), ("rating", "rating_responses")):
        deltas = DeltaState(spark, f"{state_dir}/deltas_{source}", LANDED_SCHEMA)
        stream = read_response_stream(spark, folder, table, max_files_per_trigger).select(
            F.lit(source).alias("source"), "pos", *LANDED_FIELDS
        )

        def handle(batch: DataFrame, batch_id: int, deltas=deltas) -> None:
            deltas.write(batch_id, landed_view(batch))

        run_available(stream, handle, f"{state_dir}/checkpoints/{source}")
        parts.append(deltas.read())
    landed = landed_view(parts[0].unionByName(parts[1]))
    return SnapshotTable(spark, f"{state_dir}/landed", LANDED_SCHEMA).replace(landed)


HIT_SCHEMA = T.StructType(
    [
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("tmdb_rating", T.DoubleType()),
        T.StructField("tmdb_vote_count", T.LongType()),
        T.StructField("tmdb_popularity", T.DoubleType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)


def _hits_of(batch: DataFrame) -> DataFrame:
    """First hits of every error-free row with a non-empty results array."""
    decoded = decode_search(batch.where(F.col("error").isNull()))
    return decoded.where(F.col("kind") == "hits").select(
        "pos", "attempt", *hit_fields(F.col("hit"))
    )


def stream_search_upserts(
    spark: SparkSession,
    folder: str,
    movies: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the catalog's search columns current from a stream of search responses.

    Unreadable bodies and hits without id or title go to quarantine. Per
    movie id the hit of the highest position, then highest attempt, wins,
    whatever its arrival time. Returns ``movies`` with every winning hit
    upserted (whole row replaced, rating columns reset).
    """
    winners = DeltaState(spark, f"{state_dir}/winners", HIT_SCHEMA)
    rejects = DeltaState(spark, f"{state_dir}/quarantine", REJECT_SCHEMA)
    order = F.struct(F.col("pos").alias("pos"), F.col("attempt").alias("attempt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("error").isNull())
        bad_body = ok.where(~is_json_object(F.col("body"))).select(
            "pos", "attempt", F.lit("not_json").alias("reject_reason")
        )
        hits = _hits_of(batch)
        bad_hit = hits.where(F.col("tmdb_id").isNull() | F.col("title").isNull()).select(
            "pos",
            "attempt",
            F.when(F.col("tmdb_id").isNull(), F.lit("missing_id"))
            .otherwise(F.lit("missing_title"))
            .alias("reject_reason"),
        )
        rejects.write(batch_id, bad_body.unionByName(bad_hit))
        valid = hits.where(F.col("tmdb_id").isNotNull() & F.col("title").isNotNull())
        winners.write(batch_id, best_per_key(valid, ["tmdb_id"], order, HIT_SCHEMA.fieldNames()[1:]))

    stream = read_response_stream(spark, folder, "search_responses", max_files_per_trigger)
    run_available(stream, handle, f"{state_dir}/checkpoint")
    current = best_per_key(winners.read(), ["tmdb_id"], order, HIT_SCHEMA.fieldNames()[1:])
    return upsert_movies(movies, current.select("tmdb_id", "pos", "attempt", *SEARCH_COLUMNS),
                         order=("pos", "attempt"))


RATING_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("omdb_rating", T.DoubleType()),
        T.StructField("omdb_vote_count", T.LongType()),
    ]
)


def stream_rating_updates(
    spark: SparkSession,
    folder: str,
    movies: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the catalog's rating columns current from a stream of rating responses.

    Unreadable bodies go to quarantine; explicit misses are skipped. Per
    exact returned title the response of the highest position, then highest
    attempt, wins. Returns ``movies`` with the winners applied by title.
    """
    winners = DeltaState(spark, f"{state_dir}/winners", RATING_SCHEMA)
    rejects = DeltaState(spark, f"{state_dir}/quarantine", REJECT_SCHEMA)
    order = F.struct(F.col("pos").alias("pos"), F.col("attempt").alias("attempt"))
    fields = RATING_SCHEMA.fieldNames()[1:]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_rating(batch.where(F.col("error").isNull()))
        rejects.write(
            batch_id,
            decoded.where(~F.col("parsed")).select("pos", "attempt", F.lit("not_json").alias("reject_reason")),
        )
        usable = decoded.where(F.col("parsed") & ~F.col("miss") & F.col("title").isNotNull())
        winners.write(batch_id, best_per_key(usable, ["title"], order, fields))

    stream = read_response_stream(spark, folder, "rating_responses", max_files_per_trigger)
    run_available(stream, handle, f"{state_dir}/checkpoint")
    current = best_per_key(winners.read(), ["title"], order, fields)
    return enrich_by_title(movies, current.select("title", "pos", "attempt", *RATING_COLUMNS),
                           order=("pos", "attempt"))
