"""Write web pages as WARC archives, and read records back by following their chain of boundaries.

A payload may hold text that looks like the start of a record. A record counts
only if it can be reached from the start of its file, each one beginning where
the one before it ends.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import written

MAGIC = b"WARC/1.1\r\n"
# Files are searched in blocks of this size, each by one task at a time.
BLOCK_BYTES = 16 << 20
HEADER_BYTES = 64 << 10  # what is read beyond a block for the last header in it; longer ones take another read
HEADER_END = b"\r\n\r\n"
RECORD_ID = re.compile(rb"<urn:page:(-?\d*)>")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file string, at long"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit without the payload if another record holds the same one."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    header = [
        f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return MAGIC + "\r\n".join(header).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def header_of(data: bytes, at: int, limit: int | None = None) -> tuple[dict[bytes, bytes], int, int] | None:
    """The fields of the record that seems to begin at ``at``, where its block begins, and where the record ends.

    A header never holds the magic text, so it ends before ``limit``, where that occurs next.
    """
    end = data.find(HEADER_END, at, limit)
    if end < 0:
        return None
    fields = dict(line.split(b": ", 1) for line in data[at + len(MAGIC) : end].split(b"\r\n") if b": " in line)
    size = fields.get(b"Content-Length", b"")
    if not size.isdigit() or b"WARC-Type" not in fields:
        return None
    return fields, end + 4, end + 4 + int(size) + 4


def with_header(source: pa.NativeFile, size: int, data: bytes, low: int, at: int) -> bytes:
    """``data``, read from ``low`` on, and as much more as the header at ``at`` in it needs."""
    while data.find(HEADER_END, at) < 0 and low + len(data) < size:
        data += source.read_at(max(len(data), HEADER_BYTES), low + len(data))
    return data


def write_archives(pages: DataFrame, folder: str, html: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the files: ``file``, ``bytes``.

    Of pages with equal payloads the one with the smallest ``page_id`` keeps
    it; the others refer to that page. Null html is an empty payload. Of rows
    that share both page id and payload, all are written alike. Pages without an
    id always keep their payload. ``folder`` must
    be one that all executors share. A repeated task writes a new file, and only
    the files of successful tasks are returned.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, size = None, f"{uuid.uuid4().hex}.warc", 0
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns, strict=True):
                if out is None:
                    files, path = fs.FileSystem.from_uri(folder)
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
                page_id, first = page_id.as_py(), first.as_py()
                data = record(page_id, url.as_py(), payload.as_py() or b"", None if first == page_id else first)
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["file", "bytes"])

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    digest = F.sha2("payload", 256).alias("digest")
    shared = (  # only payloads that more than one page has
        rows.select("page_id", digest).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")
    )
    # Page ids are short; the payloads stay where they were read.
    owners = written(rows.select("page_id", digest).join(shared, "digest").select("page_id", "digest", "first").distinct(), "archives")
    placed = rows.withColumn("digest", digest).join(owners, ["page_id", "digest"], "left")
    return written(
        placed.select("page_id", "url", "payload", F.coalesce("first", "page_id").alias("first")).mapInArrow(write, "file string, bytes long"),
        "archives",
    )


def boundary_jumps(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each record candidate leads: ``file``, ``block``, ``at``, ``leaves`` (the first place past its block).

    Every block of every file is searched for the magic text. A candidate names
    its successor by its length; successors inside the block are followed on the spot.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, block in zip(*(batch[c].to_pylist() for c in ("file", "bytes", "block")), strict=True):
                low, high = block * block_bytes, min(size, (block + 1) * block_bytes)
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(high - low + HEADER_BYTES, low)
                    starts = [m.start() for m in re.finditer(re.escape(MAGIC), data) if m.start() < high - low]
                    if starts:
                        data = with_header(source, size, data, low, starts[-1])
                leaves: dict[int, int] = {}
                for at, limit in zip(reversed(starts), [None, *reversed(starts)], strict=False):
                    if found := header_of(data, at, limit):
                        leaves[low + at] = leaves.get(low + found[2], low + found[2] if low + found[2] >= high else -1)
                kept = [(at, to) for at, to in leaves.items() if to >= 0]  # others end where no record begins
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(kept), pa.string()), pa.array([block] * len(kept), pa.int64()),
                     pa.array([a for a, _ in kept], pa.int64()), pa.array([b for _, b in kept], pa.int64())],
                    ["file", "block", "at", "leaves"],
                )

    return _blocks(files, block_bytes).mapInArrow(search, "file string, block long, at long, leaves long")


def _tasks(files: DataFrame, block_bytes: int) -> int:
    """How many tasks share the blocks of ``files``. Spark would choose by the size of their names alone."""
    return files.agg(F.sum(F.ceil(F.col("bytes") / block_bytes))).first()[0] or 1


def _blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    last = F.floor((F.col("bytes") - 1) / block_bytes)
    blocks = files.where("bytes > 0").select("file", "bytes", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return blocks.repartition(_tasks(files, block_bytes), "file", "block")


def chain_entries(jumps: DataFrame) -> DataFrame:
    """The places in ``jumps`` (file, at, leaves) that a chain from the start of the file reaches: ``file``, ``at``.

    Pointer jumping: each round doubles how far every pointer leads, so a chain
    of n jumps takes about log2(n) rounds.
    """
    jumps = written(jumps.select("file", "at", "leaves"), "archives")
    reached = written(jumps.where("at = 0").select("file", "at"), "archives")
    known = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        reached = written(reached.union(further).distinct(), "archives")
        if (now := reached.count()) == known:
            return reached
        known = now
        ahead = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = written(
            jumps.join(ahead, ["file", "leaves"], "left").select("file", "at", F.coalesce("beyond", "leaves").alias("leaves")), "archives"
        )


def read_archives(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All true records of ``files`` (file, bytes), with the fields of ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, which hold none. A digest that doesn't match its payload, or
    a chain that breaks off before the end of its file, fails the read.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        types = [kinds[c.split()[1]] for c in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for file, size, at in zip(*(batch[c].to_pylist() for c in ("file", "bytes", "at")), strict=True):
                high = min(size, (at // block_bytes + 1) * block_bytes)
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    data, low, rows, held = source.read_at(high - at + HEADER_BYTES, at), at, [], 0
                    while at < high:
                        data = with_header(source, size, data, low, at - low)
                        fields, body, end = header_of(data, at - low)
                        block = data[body : end - 4]
                        if len(block) < end - 4 - body:
                            block = source.read_at(end - 4 - body, low + body)
                        rows.append((*_parsed(fields, block), file, at))
                        held += len(block)
                        at = low + end
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    entries = chain_entries(boundary_jumps(files, block_bytes))
    ends = entries.withColumnRenamed("at", "bytes")
    if broken := files.where("bytes > 0").join(ends, ["file", "bytes"], "left_anti").head():
        raise ValueError(f"records of {broken['file']} don't follow each other to its end")
    return entries.join(files, "file").where("at < bytes").repartition(_tasks(files, block_bytes), "file", "at").mapInArrow(read, RECORDS)


def _parsed(fields: dict[bytes, bytes], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
    digest = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    other = RECORD_ID.fullmatch(fields.get(b"WARC-Refers-To", b""))
    if not other and (digest != payload_digest(payload) or size != len(payload)):
        raise ValueError(f"a payload is damaged: {fields[b'WARC-Record-ID']!r}")
    url, page_id = fields.get(b"WARC-Target-URI"), RECORD_ID.fullmatch(fields[b"WARC-Record-ID"])[1]
    return (
        int(page_id) if page_id else None, url and url.decode("utf-8", "replace"), fields[b"WARC-Type"].decode(),
        other and int(other[1]), size, digest, None if other else payload,
    )
