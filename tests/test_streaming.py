"""Streams: a stopped and restarted run ends where an uninterrupted run ends."""

import os
import shutil

from helpers import rows_of
from pyspark.sql import functions as F

from reelhouse.plans import ingest, jobs
from reelhouse.sources.snapshots import list_names
from reelhouse.sources.tables import read_table
from reelhouse.streaming.responses import land_responses, stream_rating_updates, stream_search_upserts
from reelhouse.streaming.title_files import apply_landed, ingest_title_files


def split_table(spark, src_dir, table, dest, parts):
    """Write ``table`` as ``parts`` files ordered by position, for arrival one by one."""
    df = read_table(spark, src_dir, table)
    chunks = df.repartitionByRange(parts, "pos" if "pos" in df.columns else "file_id")
    tmp = f"{dest}/_split_{table}"
    chunks.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    for i, name in enumerate(files):
        os.makedirs(f"{dest}/part{i}", exist_ok=True)
        shutil.copy(f"{tmp}/{name}", f"{dest}/part{i}/{table}-{i:03d}.parquet")
    return len(files)


def arrive(dest, landing, upto):
    for i in range(upto):
        for name in os.listdir(f"{dest}/part{i}"):
            target = f"{landing}/{name}"
            if not os.path.exists(target):
                shutil.copy(f"{dest}/part{i}/{name}", target)


def test_landing_is_independent_of_stops_and_redelivery(spark, small_dir, scratch):
    n = split_table(spark, small_dir, "search_responses", f"{scratch}/s", 4)
    split_table(spark, small_dir, "rating_responses", f"{scratch}/s", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    arrive(f"{scratch}/s", landing, 2)
    land_responses(spark, landing, f"{scratch}/state", max_files_per_trigger=1)
    arrive(f"{scratch}/s", landing, n)
    restarted = land_responses(spark, landing, f"{scratch}/state", max_files_per_trigger=1)
    whole = land_responses(spark, small_dir, f"{scratch}/state_whole")
    assert rows_of(restarted) == rows_of(whole)


def test_search_and_rating_streams_survive_restart(spark, small_dir, scratch):
    movies = read_table(spark, small_dir, "movies")
    n = split_table(spark, small_dir, "search_responses", f"{scratch}/s", 3)
    split_table(spark, small_dir, "rating_responses", f"{scratch}/s", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    arrive(f"{scratch}/s", landing, 1)
    stream_search_upserts(spark, landing, movies, f"{scratch}/search", max_files_per_trigger=1)
    stream_rating_updates(spark, landing, movies, f"{scratch}/rating", max_files_per_trigger=1)
    arrive(f"{scratch}/s", landing, n)
    search = stream_search_upserts(spark, landing, movies, f"{scratch}/search", max_files_per_trigger=1)
    rating = stream_rating_updates(spark, landing, movies, f"{scratch}/rating", max_files_per_trigger=1)
    assert rows_of(search) == rows_of(stream_search_upserts(spark, small_dir, movies, f"{scratch}/s1"))
    assert rows_of(rating) == rows_of(stream_rating_updates(spark, small_dir, movies, f"{scratch}/r1"))
    assert rating.count() == movies.count()


def test_title_stream_restart_equals_one_run(spark, small_dir, scratch):
    movies = read_table(spark, small_dir, "movies")
    staged = ingest.materialize_staged(
        ingest.stage_lookups(None, read_table(spark, small_dir, "search_responses"),
                             read_table(spark, small_dir, "rating_responses")),
        f"{scratch}/staged",
    )
    whole = ingest_title_files(spark, small_dir, ingest.open_store(spark, f"{scratch}/c1", movies),
                               staged, f"{scratch}/t1")
    store = ingest.open_store(spark, f"{scratch}/c2", movies)
    ingest_title_files(spark, small_dir, store, staged, f"{scratch}/t2")
    # A second run over the same checkpoint finds nothing new and changes nothing.
    again = ingest_title_files(spark, small_dir, store, staged, f"{scratch}/t2")
    assert rows_of(again) == rows_of(whole)
    # Replaying with a lost checkpoint skips files whose batch is complete.
    replay = ingest_title_files(spark, small_dir, store, staged, f"{scratch}/t3")
    assert rows_of(replay) == rows_of(whole)


def test_thousands_of_title_files_are_committed_together_in_arrival_order(spark, small_dir, scratch):
    """Files made up for the test: one position each, the last position first, and some delivered twice."""
    n = 2500
    staged = ingest.stage_lookups(None, read_table(spark, small_dir, "search_responses"), read_table(spark, small_dir, "rating_responses"))
    store = ingest.open_store(spark, f"{scratch}/c", read_table(spark, small_dir, "movies"))
    at = F.timestamp_seconds(F.lit(10**9) - F.floor(F.col("id") / 2))
    files = spark.range(n).select(F.col("id").alias("file_id"), at.alias("arrived_at"), F.col("id").alias("first_pos"), F.lit(1).cast("long").alias("n"))
    apply_landed(store, staged, files.union(files.where("file_id < 9")).repartition(7))
    assert len(list_names(spark, store.log_dir)) == 2  # the catalog it began with and one commit
    found = [(r.run, r.file_id, r.start, r.end) for r in store.run_log().orderBy("run").collect()]
    order = sorted(range(n), key=lambda i: (-(i // 2), i))
    assert found == [(run, i, i, i + 1) for run, i in enumerate(order, 1)]
    apply_landed(store, staged, files)
    assert len(list_names(spark, store.log_dir)) == 2


def test_streams_read_folders_of_part_files_like_single_files(spark, small_dir, scratch):
    for table in ("search_responses", "rating_responses", "title_lists", "movies"):
        read_table(spark, small_dir, table).repartition(3).write.parquet(f"{scratch}/data/{table}.parquet")
    landed = jobs.response_landing_stream(spark, f"{scratch}/data")
    assert landed.count() > 0 and rows_of(landed) == rows_of(jobs.response_landing_stream(spark, small_dir))
    for job in (jobs.search_stream_upsert, jobs.rating_stream_enrich):
        assert rows_of(job(spark, f"{scratch}/data")) == rows_of(job(spark, small_dir))
