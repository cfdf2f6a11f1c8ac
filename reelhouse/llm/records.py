"""Token sequences as length-delimited binary records, with an offset index for reads in any order.

A record is: the payload's length (unsigned, 8 bytes), a masked checksum of
those bytes (4), the payload, and a masked checksum of the payload (4), all
little-endian. The payload is one byte with the width of an id (2 or 4), then
the ids. A checksum is the CRC-32 rotated right by 15 bits plus a constant, so
that data which holds checksums itself is still checked well.
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tokens import encoder

MASK_DELTA = 0xA282EAD8
# A task reads about so many bytes of a record file.
READ_BYTES = 32 << 20
INDEX_SCHEMA = "doc_id long, part int, file string, at long, bytes long, start_in_file long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` as a record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((
        length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))
    ))


def unframe(record: bytes) -> bytes:
    """The payload of a record. Raises ValueError if a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", record)
    if check != masked_checksum(record[:8]) or len(record) != length + 16:
        raise ValueError("a record's length is damaged")
    payload = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_checksum(payload):
        raise ValueError("a record's payload is damaged")
    return payload


def pack_ids(ids: bytes) -> bytes:
    """32-bit ids as a payload of the least width that holds them."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if not len(wide) or wide.max() < 1 << 16 else b"\x04" + ids


def unpack_ids(payload: bytes) -> bytes:
    """The 32-bit ids of a payload."""
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes()


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, text: str = "text") -> None:
    """Encode every text and write record files in ascending ``doc_id`` order under ``folder``.

    Files follow each other by their part number. ``folder``/index gets a row
    per record: where it lies, how long it is and how many ids its file holds
    before it. Null texts are empty documents of one end-of-text id; rows that
    share an id stand next to each other; an empty table gives an index
    without rows. ``folder`` must be one that all executors share.

    Each task writes a file under a name of its own, and only the files of
    successful tasks are in the index, so a repeated task does no harm.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        out = None
        at = tokens = 0
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if out is None:
                    files, path = fs.FileSystem.from_uri(folder)
                    name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
                    files.create_dir(f"{path}/data", recursive=True)
                    out = files.open_output_stream(f"{path}/data/{name}", buffer_size=1 << 20)
                ids = encoder(tokenizer).encode(value.as_py())
                record = frame(pack_ids(ids))
                out.write(record)
                rows.append((doc_id, part, name, at, len(record), tokens, len(ids) // 4))
                at += len(record)
                tokens += len(ids) // 4
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), index_types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
        if out is not None:
            out.close()

    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    index_types = [pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4]
    rows = documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    # The row number splits an id that holds very many rows.
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select("doc_id", "text").mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records under ``folder``: ``doc_id``, ``start`` (ids of all records before it) and ``ids``.

    ``ids`` are unsigned little-endian 32-bit integers. Every length and
    checksum is verified; a damaged record fails the read. Records are found by
    the index, so any subset or order of its rows can be read in the same way.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                ids = []
                for file, at, size in zip(*(some[c].to_pylist() for c in ("file", "at", "bytes")), strict=True):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, files.open_input_file(f"{path}/data/{file}")
                    source.seek(at)
                    ids.append(unpack_ids(unframe(source.read(size))))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["start"], pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                )
        if source is not None:
            source.close()

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(  # a row per file
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    wanted = index.join(bases, "part").select(
        "doc_id", "file", "at", "bytes", (F.col("base") + F.col("start_in_file")).alias("start"),
        F.floor(F.col("at") / READ_BYTES).alias("block"),
    )
    # Spark would choose the number of tasks by the size of the index, not of the records.
    tasks = math.ceil((index.agg(F.sum("bytes")).first()[0] or 1) / READ_BYTES)
    return (
        wanted.repartition(tasks, "file", "block").sortWithinPartitions("file", "at")
        .mapInArrow(read, "doc_id long, start long, ids binary")
    )
