"""Ingest uploaded title-list files as a stream, one catalog batch per file.

Files land in a folder as rows ``(file_id, file_name, arrived_at,
first_pos, body)``. Each readable file is one ingest batch over positions
``first_pos .. first_pos + n - 1``. Batches apply in arrival order (ties by file
id), because a later one overwrites what an earlier one wrote.

The stream reads each file once and lands a small row about it; its checkpoint
records which input was read. When no input is left, the landed files that have
no batch in the catalog's log yet are applied in order. So the result doesn't
depend on how the stream split its input, redelivered files and replayed
micro-batches add nothing, and a stopped run goes on with the next file. A file that
turns up after later ones were applied is applied last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.ingest import BATCHES_PER_COMMIT, Staged, apply_batches
from reelhouse.schemas import TITLE_LISTS_SCHEMA
from reelhouse.sources.snapshots import CatalogStore, path_exists, write_new
from reelhouse.sources.title_files import with_parsed_titles
from reelhouse.streaming.deltas import run_available


def read_title_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the title lists in ``folder``: single parquet files, or folders of part files."""
    reader = spark.readStream.schema(TITLE_LISTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/title_lists*.parquet")


LANDED = "file_id long, arrived_at timestamp, first_pos long, n long"


def numbered(files: DataFrame, first: int) -> DataFrame:
    """``files``, a written table with a ``row`` from ``monotonically_increasing_id``, as batches numbered from ``first`` on in that order."""
    part, at = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n_files")).select(  # a row per task that wrote
        "part", F.coalesce(F.sum("n_files").over(before), F.lit(0)).alias("before")
    )
    return files.withColumn("part", part).join(parts, "part").select(
        (F.col("before") + at + first).alias("run"), F.col("first_pos").alias("start"), (F.col("first_pos") + F.col("n")).alias("end"), "file_id"
    )


def apply_landed(store: CatalogStore, staged: Staged, landed: DataFrame) -> None:
    """Apply all ``landed`` files (file_id, arrived_at, first_pos, n) that the store's log doesn't name, in arrival order.

    Each commit reads the ids of the whole catalog, so up to ``BATCHES_PER_COMMIT`` files are committed together.
    """
    done = store.run_log().select("file_id").where("file_id IS NOT NULL")
    waiting = landed.dropDuplicates(["file_id"]).join(done, "file_id", "left_anti").orderBy("arrived_at", "file_id")
    path = write_new(waiting.select("file_id", "first_pos", "n", F.monotonically_increasing_id().alias("row")), f"{store.root}/waiting", "files")
    files = store.spark.read.schema("file_id long, first_pos long, n long, row long").parquet(path)
    start = store.latest().run
    batches, last = numbered(files, start + 1), start + files.count()
    while (run := store.latest().run) < last:
        apply_batches(store, staged, batches.where(F.col("run").between(run + 1, run + BATCHES_PER_COMMIT)))


def ingest_title_files(
    spark: SparkSession,
    folder: str,
    store: CatalogStore,
    staged: Staged,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available title file into ``store``; return the final catalog.

    ``staged`` holds the decoded lookups of every position, sorted by
    position, so each group of files reads only its own range. Unreadable
    files are written to ``state_dir/quarantine`` with their reason.
    """
    stream = read_title_file_stream(spark, folder, max_files_per_trigger).dropDuplicates(["file_id"])

    def land(batch: DataFrame, batch_id: int) -> None:
        files = with_parsed_titles(batch).select(
            "file_id", "file_name", "arrived_at", "first_pos", F.size("titles").cast("long").alias("n"), "reject_reason"
        ).persist()
        try:
            name = f"batch={batch_id:012d}"
            rejected = files.where(F.col("reject_reason").isNotNull())
            write_new(rejected.select("file_id", "file_name", "reject_reason"), f"{state_dir}/quarantine", name)
            accepted = files.where(F.col("reject_reason").isNull())
            write_new(accepted.select("file_id", "arrived_at", "first_pos", "n"), f"{state_dir}/landed", name)
        finally:
            files.unpersist()

    run_available(stream, land, f"{state_dir}/checkpoint")
    if path_exists(spark, f"{state_dir}/landed"):
        apply_landed(store, staged, spark.read.schema(LANDED).option("recursiveFileLookup", "true").parquet(f"{state_dir}/landed"))
    return store.read()
