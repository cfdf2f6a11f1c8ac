"""Keyed "latest wins" state kept as append-only deltas of a streaming query.

Each micro-batch reduces its rows to the best row per key and writes them to
a new folder ``<root>/batch=<id>-<token>``. Structured Streaming replays a
failed micro-batch with the same rows; the replay writes a second folder
with the same rows, which changes nothing, because "best per key" is a
maximum. For the same reason arrival order, redeliveries and restarts never
change the reduced view. Reading reduces all deltas once more.

Each micro-batch therefore writes work proportional to its own size, never
to the size of the accumulated state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def best_per_key(rows: DataFrame, keys: list[str], order: Column, fields: list[str]) -> DataFrame:
    """One row per ``keys``: the ``fields`` of the row with the greatest ``order``.

    ``max_by`` aggregates partially on the map side, so a hot key is
    combined before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*fields), order).alias("_best"))
        .select(*keys, *[F.col("_best")[f].alias(f) for f in fields])
    )


class DeltaState:
    """Append-only deltas under ``root`` with a fixed schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        from reelhouse.sources.snapshots import write_new

        write_new(rows.select(*self.schema.fieldNames()), self.root, f"batch={batch_id:012d}")

    def read(self) -> DataFrame:
        """All deltas written so far (empty when there are none)."""
        from reelhouse.sources.snapshots import path_exists

        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root).select(*self.schema.fieldNames())


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now through ``handle_batch``, then stop.

    The checkpoint records which input files each micro-batch covered, so a
    stopped run restarted with the same checkpoint resumes without loss or
    repetition.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
