"""Batch ingestion: list positions -> first search hits and ratings -> catalog.

A batch is a contiguous range of list positions. Its saved responses are
decoded once into *staged* hits and ratings; the batch then upserts the hits
by ``tmdb_id`` (whole-row replace, ratings reset) and afterwards applies the
ratings by exact returned title. Every batch becomes a catalog snapshot of its
own, which stores only what the batch brings, and the next position is committed
only after the write (see ``CatalogStore``).

Staging is separated from merging so that a loop over many small batches
decodes each JSON body exactly once: ``stage_lookups`` writes the staged
rows sorted by ``pos``, and each batch reads its range with a pushed-down
filter that skips unrelated row groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.history import batch_updates
from reelhouse.operators.merge import enrich_by_title, upsert_movies
from reelhouse.operators.responses import (
    REJECT_OUTCOMES,
    chosen_rating,
    chosen_search,
    hit_fields,
    rating_outcome,
    search_outcome,
)
from reelhouse.schemas import RATING_COLUMNS, SEARCH_COLUMNS
from reelhouse.sources.snapshots import CatalogStore, Commit, write_new

DEFAULT_BATCH_SIZE = 25


@dataclass
class Staged:
    """Decoded lookups of a set of positions, one narrow row per position and source.

    ``search`` holds ``pos``, ``query_title``, ``outcome`` and the typed hit
    fields; ``rating`` holds ``pos``, ``query_title``, ``outcome`` and the
    typed rating fields. Each source is decoded once; hits, ratings and
    rejects are filters on these rows.
    """

    search: DataFrame
    rating: DataFrame

    def between(self, start: int, end: int) -> "Staged":
        """The positions ``start <= pos < end``."""
        in_range = (F.col("pos") >= F.lit(start)) & (F.col("pos") < F.lit(end))
        return Staged(self.search.where(in_range), self.rating.where(in_range))

    @property
    def hits(self) -> DataFrame:
        """Valid first hits: ``pos``, ``tmdb_id`` and the search columns."""
        return self.search.where(F.col("outcome") == "hit").select("pos", "tmdb_id", *SEARCH_COLUMNS)

    @property
    def ratings(self) -> DataFrame:
        """Usable ratings: ``pos``, returned ``title`` and the rating columns."""
        return self.rating.where(F.col("outcome") == "found").select("pos", "title", *RATING_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        """Responses that cannot enter the catalog, with their reason."""

        def rejected(df: DataFrame, source: str) -> DataFrame:
            return df.where(F.col("outcome").isin(*REJECT_OUTCOMES)).select(
                F.lit(source).alias("source"), "pos", "query_title", F.col("outcome").alias("reject_reason")
            )

        return rejected(self.search, "search").unionByName(rejected(self.rating, "rating"))


def stage_lookups(
    title_requests: DataFrame | None, search_responses: DataFrame, rating_responses: DataFrame
) -> Staged:
    """Decode the attempt each list position should use, for both sources.

    Only positions of ``title_requests`` take part (all positions when it is
    None, for lists that arrive as files). The restriction is a join on
    ``pos`` after the attempt choice, which already partitions the responses
    by ``pos``, so only the narrow position list is shuffled. Each body is
    decoded once; rejected responses (failed, unreadable, hits without id or
    title) are told apart by ``outcome`` before any deduplication by movie id.
    """

    def restrict(df: DataFrame) -> DataFrame:
        if title_requests is None:
            return df
        return df.join(title_requests.select("pos"), "pos", "left_semi")

    search = restrict(chosen_search(search_responses, usable_only=False)).select(
        "pos", "query_title", search_outcome().alias("outcome"), *hit_fields(F.col("hit"))
    )
    rating = restrict(chosen_rating(rating_responses, usable_only=False)).select(
        "pos", "query_title", rating_outcome().alias("outcome"), "title", *RATING_COLUMNS
    )
    return Staged(search, rating)


def materialize_staged(staged: Staged, folder: str) -> Staged:
    """Write the decoded rows, sorted by ``pos`` within each file, and read them back.

    This cuts the lineage, so later batches never decode JSON again, and
    the sorted files give tight ``pos`` statistics per row group, which the
    batches' range filters use to skip data. A plain write, not a range
    repartition: range partitioning would sample its input first and so
    decode every body twice.
    """
    spark = staged.search.sparkSession
    out = {}
    for name in ("search", "rating"):
        df = getattr(staged, name)
        path = f"{folder}/{name}"
        df.sortWithinPartitions("pos").write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return Staged(**out)


def stage_range(
    title_requests: DataFrame,
    search_responses: DataFrame,
    rating_responses: DataFrame,
    start: int,
    size: int,
) -> Staged:
    """Staged lookups of positions ``start .. start + size - 1`` only.

    The range filter reaches all three parquet scans, so a small batch
    decodes only its own responses.
    """
    in_range = (F.col("pos") >= F.lit(start)) & (F.col("pos") < F.lit(start + size))
    return stage_lookups(
        title_requests.where(in_range), search_responses.where(in_range), rating_responses.where(in_range)
    )


def apply_batch(movies: DataFrame, staged: Staged) -> DataFrame:
    """The catalog after one batch: all search upserts, then all rating updates."""
    return enrich_by_title(upsert_movies(movies, staged.hits), staged.ratings)


def apply_search_only(movies: DataFrame, staged: Staged) -> DataFrame:
    """The catalog after only the search half of a batch (an interrupted run)."""
    return upsert_movies(movies, staged.hits)


def list_length(title_requests: DataFrame) -> int:
    """Length of the list: one past its last position (positions are dense from 0)."""
    last = title_requests.agg(F.max("pos")).first()[0]
    return 0 if last is None else int(last) + 1


@dataclass
class BatchResult:
    catalog: DataFrame
    start: int
    next_pos: int
    rows_before: int
    rows_after: int
    ran: bool


BATCHES = "run long, start long, end long, file_id long"


def apply_batches(store: CatalogStore, staged: Staged, batches: DataFrame | list[dict], next_is_size: bool = False) -> Commit:
    """Apply ``batches`` in order, each the positions from ``start`` to before ``end``, and commit them together.

    One pass finds what each of them brings, so the number of jobs doesn't grow
    with the number of batches. Batches may overlap and come in any order of positions.
    A table of batches also has their numbers, ``run``, and ``file_id``.
    """
    if isinstance(batches, list):
        rows = [(run, b["start"], b["end"], b.get("file_id")) for run, b in enumerate(batches, store.latest().run + 1)]
        batches = store.spark.createDataFrame(rows, BATCHES)
    low, high = batches.agg(F.min("start"), F.max("end")).first()
    covered = batches.where(F.col("end") > F.col("start")).select(
        F.col("run").alias("snapshot"), F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("pos")
    ).hint("merge")  # a few batches may cover very many positions
    window = staged.between(low, high)
    return store.append(*batch_updates(window.hits.join(covered, "pos"), window.ratings.join(covered, "pos")), batches, next_is_size)


def apply_range(store: CatalogStore, staged: Staged, start: int, end: int, size: int) -> Commit:
    """Apply the positions from ``start`` to before ``end`` in batches of ``size``, and commit them together."""
    first = store.latest().run + 1
    at = F.lit(start) + F.col("id") * size
    batches = store.spark.range(-(-(end - start) // size)).select(
        (F.col("id") + first).alias("run"), at.alias("start"), F.least(at + size, F.lit(end)).alias("end"), F.lit(None).cast("long").alias("file_id")
    )
    window = staged.between(start, end)
    snapshot = F.floor((F.col("pos") - start) / size) + first
    return store.append(*batch_updates(window.hits.withColumn("snapshot", snapshot), window.ratings.withColumn("snapshot", snapshot)), batches)


def run_batch(
    store: CatalogStore,
    staged: Staged,
    total: int,
    size: int = DEFAULT_BATCH_SIZE,
    start: int | None = None,
    quarantine_dir: str | None = None,
) -> BatchResult:
    """Ingest one batch from the stored position (or ``start``) into ``store``.

    Does nothing at or past the end of the list. Otherwise writes the batch's
    rejected responses to ``quarantine_dir``, and then the rows that it changes,
    its row counts and the next position.
    """
    begin = store.stored_position() if start is None else start
    if begin >= total:
        rows = store.read("tmdb_id").count()
        return BatchResult(store.read(), begin, begin, rows, rows, False)
    end = min(begin + size, total)
    if quarantine_dir is not None:
        write_new(staged.between(begin, end).rejects, quarantine_dir, f"from={begin:010d}")
    info = apply_range(store, staged, begin, end, size).info
    return BatchResult(store.read(), begin, end, info["rows_before"], info["rows"], True)


def open_store(spark: SparkSession, root: str, movies: DataFrame | None = None) -> CatalogStore:
    """A catalog store at ``root``, created from ``movies`` when it is empty."""
    store = CatalogStore(spark, root)
    store.create(movies)
    return store


def progress_frame(spark: SparkSession, result: BatchResult, total_titles: int) -> DataFrame:
    """The batch's progress figures as a one-row table.

    ``remaining`` is titles minus catalog rows, the legacy figure; misses and
    repeated ids keep it above zero, so it is not a completion test.
    """
    row = (
        result.rows_before,
        result.rows_after,
        result.rows_after - result.rows_before,
        total_titles,
        total_titles - result.rows_after,
    )
    return spark.createDataFrame(
        [row],
        "rows_before bigint, rows_after bigint, rows_added bigint, total_titles bigint, remaining bigint",
    )


# Batches that are committed together. A stopped loop repeats at most so many.
BATCHES_PER_COMMIT = 100_000


def ingest_all(
    store: CatalogStore,
    staged: Staged,
    total: int,
    size: int = DEFAULT_BATCH_SIZE,
    quarantine_dir: str | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    cursor: str = "position",
) -> DataFrame:
    """Run batches from the stored position until the list is consumed.

    Batches of ``size`` positions apply in list order, each as a snapshot with its
    own next position. Up to ``batches_per_commit`` of them are written together, so a stopped loop
    resumes after the last group. Rejected responses of all remaining positions are
    quarantined once, up front.

    With ``cursor="row_count"`` each batch starts at the number of catalog rows
    instead. Misses and repeated ids then make batches overlap, and the loop ends
    with the first batch that adds no row. This needs a store that began empty.
    """
    if batches_per_commit < 1:
        raise ValueError("batches_per_commit must be at least 1")
    if cursor not in ("position", "row_count"):
        raise ValueError(f"unknown cursor: {cursor}")
    begin = store.stored_position()
    if quarantine_dir is not None and begin < total:
        write_new(staged.between(begin, total).rejects, quarantine_dir, f"from={begin:010d}")
    if cursor == "row_count":
        path = write_new(row_count_runs(staged.hits, total, size), f"{store.root}/cursor", "runs")
        runs = store.spark.read.schema(RUNS).parquet(path).select(
            "run", "start", F.least(F.col("start") + size, F.lit(total)).alias("end"), F.lit(None).cast("long").alias("file_id")
        )
        last = runs.agg(F.max("run")).first()[0] or 0
        while (done := store.latest().run) < last:
            apply_batches(store, staged, runs.where(F.col("run").between(done + 1, done + batches_per_commit)), next_is_size=True)
        return store.read()
    while (start := store.stored_position()) < total:
        apply_range(store, staged, start, min(start + size * batches_per_commit, total), size)
    return store.read()


def backfill(store: CatalogStore, staged: Staged, total: int, quarantine_dir: str | None = None) -> DataFrame:
    """The whole list as one batch, written as a full snapshot: the bulk load for large lists."""
    if quarantine_dir is not None:
        write_new(staged.rejects, quarantine_dir, "from=0000000000")
    store.save(apply_batch(store.read(), staged), total)
    return store.read()


# Positions that one task follows the row-count rule through.
CURSOR_BLOCK = 1 << 18
RUNS = "run long, start long, rows_after long"


def _follow(first_seen: np.ndarray, rows: int, start: int, stop: int, total: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and rows afterwards of each run that begins before ``stop``, up to the first that adds no row.

    ``first_seen`` holds the positions, in order, at which a new id first
    stands, from a place that ``rows`` such positions precede.
    """
    while start < min(stop, total):
        after = rows + int(np.searchsorted(first_seen, min(start + size, total)))
        yield start, after
        if after <= start:
            return
        start = after


def row_count_runs(hits: DataFrame, total: int, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Runs that each start at the catalog's row count, from an empty catalog: ``run``, ``start``, ``rows_after``.

    What has been read is always the beginning of the list, so the row count
    after a run that ends at ``e`` is the number of ids that first stand before
    ``e``. It is at most ``e``, so a run enters the next block of positions within its
    first ``size``. Each block therefore finds, for every such entry, where the runs
    leave it and how many there are. The driver links these blocks, and the ones that
    runs pass through then list them. The number of jobs doesn't depend on the list.
    """
    spark = hits.sparkSession
    block_size = max(CURSOR_BLOCK, size)
    first_seen = hits.groupBy("tmdb_id").agg(F.min("pos").alias("pos")).where(F.col("pos") < total)
    block = F.floor(F.col("pos") / block_size)
    new_ids = dict(first_seen.groupBy(block.alias("block")).count().collect())
    n_blocks = -(-total // block_size)
    rows_before = [0]
    for i in range(n_blocks):
        rows_before.append(rows_before[-1] + new_ids.get(i, 0))
    # A run that starts at the end of a block also reads the beginning of the next.
    before = F.floor((F.col("pos") - size) / block_size)
    placed = first_seen.select("pos", F.explode(F.array_distinct(F.array(block, F.greatest(before, F.lit(0))))).alias("block"))

    def positions(table: pa.Table) -> tuple[int, np.ndarray]:
        return table["block"][0].as_py(), np.sort(np.asarray(table["pos"]))

    def exits(table: pa.Table) -> pa.Table:
        at, seen = positions(table)
        begin, out = at * block_size, []
        for entry in range(begin, begin + size):
            runs = list(_follow(seen, rows_before[at], entry, begin + block_size, total, size))
            out.append({"block": at, "entry": entry, "runs": len(runs), "leaves": runs[-1][1] if runs and runs[-1][1] > runs[-1][0] else -1})
        return pa.Table.from_pylist(out, pa.schema([(c, pa.int64()) for c in ("block", "entry", "runs", "leaves")]))

    links = {(r.block, r.entry): r for r in placed.groupBy("block").applyInArrow(exits, "block long, entry long, runs long, leaves long").collect()}
    entries, start, run = {}, 0, 1
    while 0 <= start < total:
        link = links.get((start // block_size, start))
        if link is None:  # no id first stands in this block
            entries[start // block_size] = (start, run)
            break
        entries[link.block] = (start, run)
        start, run = link.leaves, run + link.runs

    def listed(table: pa.Table) -> pa.Table:
        at, seen = positions(table)
        start, run = entries[at]
        runs = [(run + i, *r) for i, r in enumerate(_follow(seen, rows_before[at], start, (at + 1) * block_size, total, size))]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*runs, strict=True)] or [pa.array([], pa.int64())] * 3, names=["run", "start", "rows_after"])

    found = placed.where(F.col("block").isin(list(entries))).groupBy("block").applyInArrow(listed, RUNS)
    last = [(run, start, start) for start, run in entries.values() if (start // block_size, start) not in links]
    return found.unionByName(spark.createDataFrame(last, RUNS))


def snapshot_diff(movies: DataFrame, hits: DataFrame) -> DataFrame:
    """Classify each id the batch's valid first ``hits`` touch as inserted, replaced or unchanged."""
    from reelhouse.operators.merge import winning_hits

    new = winning_hits(hits)
    old = movies.select(
        "tmdb_id",
        *[F.col(c).alias(f"_old_{c}") for c in SEARCH_COLUMNS + RATING_COLUMNS],
        F.lit(True).alias("_present"),
    )
    joined = new.join(old, "tmdb_id", "left")
    same = F.lit(True)
    for c in SEARCH_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    for c in RATING_COLUMNS:
        same = same & F.col(f"_old_{c}").isNull()
    change = (
        F.when(F.col("_present").isNull(), F.lit("inserted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select(
        "tmdb_id",
        change.alias("change"),
        F.coalesce(F.col("_old_omdb_rating").isNotNull() & F.col("_present"), F.lit(False)).alias(
            "rating_lost"
        ),
    )
