"""Tables stored as immutable parquet snapshots plus a commit log.

Parquet has no in-place update, and overwriting a folder while it is being
read destroys it. A table therefore lives as a series of snapshots:

- every write goes to a new folder ``snapshots/run=<run>-<token>``; Spark's
  committer marks it complete with ``_SUCCESS``;
- only after that does a small log entry ``log/run=<run>.json`` record the
  run number, the next list position and the snapshot folder.

The current table is the snapshot named by the newest log entry. A job
that dies between the two steps leaves an orphan folder that is never read,
so a half-applied batch is never visible and the stored position advances
only after a complete write. Log entries are created exclusively, so two
writers cannot both commit the same run.

The catalog changes little from batch to batch. Its ingest batches store only what
they bring (see ``CatalogStore``); each is still a snapshot that can be read.

Folders are resolved through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.history import batch_changes, overlay
from reelhouse.schemas import BATCH_HITS_SCHEMA, BATCH_RATINGS_SCHEMA, CATALOG_SCHEMA, CHANGES_SCHEMA

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False when it already exists."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, as in a local session, the warehouse folder is used
    and registered as the checkpoint folder, so ``checkpoint()`` works too.
    On a cluster a warehouse on the machine's own disk is refused, as executors
    wouldn't see each other's files.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local_disk = warehouse.startswith("file:") or "://" not in warehouse
    if local_disk and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    work = f"{warehouse}/_reelhouse_work"
    spark.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    return work


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_work_dir(spark)}/reelhouse/{job}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Commit:
    run: int
    next_pos: int
    snapshot: str
    info: dict
    first_run: int = 0
    changes: tuple[str, ...] = ()  # folders of batches since the snapshot, oldest first


def write_new(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` to a new uniquely named folder under ``folder``; returns its path.

    Nothing is ever overwritten: a retried write lands next to what a failed
    attempt left behind.
    """
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


class SnapshotTable:
    """A table kept as immutable snapshots under ``root`` with a commit log.

    Saving a new version replaces the table for every reader without
    deleting the previous version, so "overwrite" never destroys data that
    a concurrent reader may still be scanning.
    """

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if schema is not None else CATALOG_SCHEMA

    @property
    def log_dir(self) -> str:
        return f"{self.root}/log"

    def _log_path(self, run: int) -> str:
        return f"{self.log_dir}/run={run:010d}.json"

    def latest(self, run: int | None = None) -> Commit | None:
        """The newest commit (the one that holds ``run``, if given), or None for an empty store."""
        runs = sorted(n for n in list_names(self.spark, self.log_dir) if n.startswith("run="))
        if run is not None:
            runs = [n for n in runs if n <= f"run={run:010d}.json"]
        for name in reversed(runs):
            entry = json.loads(read_text(self.spark, f"{self.log_dir}/{name}"))
            if path_exists(self.spark, f"{entry['snapshot']}/{SUCCESS_MARKER}"):
                return Commit(
                    entry["run"], entry["next_pos"], entry["snapshot"], entry.get("info", {}),
                    entry.get("first_run", entry["run"]), tuple(entry.get("changes", ())),
                )
        return None

    def stored_position(self) -> int:
        """The next list position to ingest, 0 for an empty store."""
        commit = self.latest()
        return commit.next_pos if commit else 0

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, *columns: str) -> DataFrame:
        """The current version with the declared schema, optionally pruned."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        df = self.spark.read.schema(self.schema).parquet(commit.snapshot)
        return df.select(*columns) if columns else df

    def write_snapshot(self, catalog: DataFrame, run: int, next_pos: int | None = None) -> str:
        """Write ``catalog`` to a new, uncommitted snapshot folder; returns it.

        The folder is named for the run number and, when given, the next
        list position; a random suffix keeps a retried write apart from the
        folder a failed attempt left behind.
        """
        position = "" if next_pos is None else f"-next={next_pos}"
        folder = f"{self.root}/snapshots/run={run:010d}{position}-{uuid.uuid4().hex[:12]}"
        catalog.write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, snapshot: str, run: int, next_pos: int, info: dict | None = None) -> Commit:
        """Make a completed snapshot current and store the next position."""
        if not path_exists(self.spark, f"{snapshot}/{SUCCESS_MARKER}"):
            raise RuntimeError(f"snapshot {snapshot} is not complete")
        entry = {"run": run, "next_pos": next_pos, "snapshot": snapshot, "info": info or {}}
        if not write_text_once(self.spark, self._log_path(run), json.dumps(entry)):
            raise RuntimeError(f"run {run} of {self.root} was already committed")
        return Commit(run, next_pos, snapshot, entry["info"])

    def save(self, catalog: DataFrame, next_pos: int, info: dict | None = None) -> Commit:
        """Write and commit a new snapshot as the next run."""
        current = self.latest()
        run = current.run + 1 if current else 0
        snapshot = self.write_snapshot(catalog, run, next_pos)
        return self.commit(snapshot, run, next_pos, info)

    def create(self, initial: DataFrame | None = None) -> Commit:
        """Create the catalog when the store is empty; otherwise leave it untouched.

        ``initial`` imports an existing catalog table; without it the catalog
        starts typed and empty.
        """
        current = self.latest()
        if current is not None:
            return current
        rows = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        return self.save(rows.select(*self.schema.fieldNames()), 0)

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's only visible content; returns the new version."""
        self.save(df.select(*self.schema.fieldNames()), 0)
        return self.read()


# A reader overlays the batches of at most so many commits. The next commit then starts from a full snapshot.
MOST_CHANGES = 40
# Batches whose rows are summed up in one task.
LOG_BLOCK = 10_000
LOG = "run long, start long, end long, next_pos long, rows_before long, rows_after long, file_id long"


class CatalogStore(SnapshotTable):
    """The catalog, with every ingest batch as a snapshot of its own.

    ``append`` commits one or more batches at once and writes only what they bring:
    search values by id and ratings by title. A rating counts for all movies of its
    title, so it is stored once and not for each of them. Each batch has its own
    number, start and next position in the log, and ``read_at`` gives the catalog as the batch left it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CATALOG_SCHEMA)

    def read(self, *columns: str) -> DataFrame:
        """The current catalog, optionally pruned."""
        return self._read(self.latest(), None, *columns)

    def read_at(self, run: int) -> DataFrame:
        """The catalog after ``run``: 0 is the catalog that the store began with."""
        return self._read(self.latest(run), run)

    def _updates(self, folders: list[str]) -> tuple[DataFrame, DataFrame]:
        """The hits and ratings of all batches in ``folders``."""
        return tuple(
            self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])
            for name, schema in (("hits", BATCH_HITS_SCHEMA), ("ratings", BATCH_RATINGS_SCHEMA))
        )

    def _read(self, commit: Commit | None, run: int | None, *columns: str) -> DataFrame:
        if commit is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        df = self.spark.read.schema(self.schema).parquet(commit.snapshot)
        if commit.changes:
            updates = self._updates(commit.changes)
            df = overlay(df, *[u if run is None else u.where(F.col("snapshot") <= run) for u in updates])
        return df.select(*columns) if columns else df

    def append(self, hits: DataFrame, ratings: DataFrame, batches: DataFrame, next_is_size: bool = False) -> Commit:
        """Commit ``batches`` with what they bring (from ``batch_updates``).

        Each batch names its ``run``, the numbers after the current one, its ``start``
        and ``end`` in the list, and its ``file_id`` or NULL. The next position after a batch is its
        end, or with ``next_is_size`` the number of catalog rows. Nothing is visible before all is written.
        """
        current = self.latest()
        base, earlier = current.snapshot, current.changes
        if len(earlier) >= MOST_CHANGES:
            base, earlier = self.write_snapshot(self.read(), current.run), ()
        held = self.spark.read.schema(self.schema).parquet(base).select("tmdb_id")
        rows = current.info.get("rows")
        if rows is None:
            rows = held.count()
        if earlier:
            held = held.unionByName(self._updates(earlier)[0].select("tmdb_id"))
        first = current.run + 1
        folder = f"{self.root}/changes/run={first:010d}-{uuid.uuid4().hex[:12]}"
        hits.select(*BATCH_HITS_SCHEMA.fieldNames()).write.parquet(f"{folder}/hits")
        ratings.select(*BATCH_RATINGS_SCHEMA.fieldNames()).write.parquet(f"{folder}/ratings")

        new = self._updates([folder])[0].groupBy("tmdb_id").agg(F.min("snapshot").alias("run")).join(held, "tmdb_id", "left_anti")
        log = batches.join(new.groupBy("run").agg(F.count(F.lit(1)).alias("added")), "run", "left").fillna(0, ["added"])
        log = log.withColumn("block", F.floor((F.col("run") - first) / LOG_BLOCK))
        blocks = log.groupBy("block").agg(F.sum("added").alias("rows")).select(
            "block", (F.sum("rows").over(Window.orderBy("block")) - F.col("rows") + rows).alias("rows")
        )
        after = F.col("rows") + F.sum("added").over(Window.partitionBy("block").orderBy("run"))
        log = log.join(blocks, "block").withColumn("rows_after", after).withColumn("rows_before", F.col("rows_after") - F.col("added"))
        log = log.withColumn("next_pos", F.col("rows_after" if next_is_size else "end"))
        log.select("run", "start", "end", "next_pos", "rows_before", "rows_after", "file_id").write.parquet(f"{folder}/log")
        last = self.spark.read.schema(LOG).parquet(f"{folder}/log").orderBy(F.desc("run")).first()
        entry = {
            "run": last.run, "first_run": first, "next_pos": last.next_pos, "snapshot": base,
            "changes": [*earlier, folder], "wrote": folder, "info": {"rows_before": rows, "rows": last.rows_after},
        }
        if not write_text_once(self.spark, self._log_path(first), json.dumps(entry)):
            raise RuntimeError(f"run {first} of {self.root} was already committed")
        return self.latest()

    def _commits(self, since: int = 0) -> list:
        """``run``, ``snapshot`` and ``wrote`` of each commit after ``since``, in order."""
        entries = self.spark.read.schema("run long, snapshot string, wrote string").json(self.log_dir)
        return entries.where(F.col("run") > since).orderBy("run").collect()

    def run_log(self) -> DataFrame:
        """The log as a table, a row per batch: ``run``, ``start``, ``end``, ``next_pos``, ``rows_before``, ``rows_after``, ``file_id``."""
        folders = [f"{c.wrote}/log" for c in self._commits() if c.wrote]
        return self.spark.read.schema(LOG).parquet(*folders) if folders else self.spark.createDataFrame([], LOG)

    def history(self, since: int = 0) -> DataFrame:
        """Every row that a batch after ``since`` changed, with the number of the batch in ``snapshot``."""
        parts = [(self.read_at(since), [])]
        for commit in self._commits(since):
            if commit.wrote:
                parts[-1][1].append(commit.wrote)
            else:  # a full snapshot, which later batches start from
                parts.append((self.spark.read.schema(self.schema).parquet(commit.snapshot), []))
        found = self.spark.createDataFrame([], CHANGES_SCHEMA)
        for catalog, folders in parts:
            if folders:
                updates = [u.where(F.col("snapshot") > since) for u in self._updates(folders)]
                found = found.unionByName(batch_changes(catalog, *updates))
        return found
