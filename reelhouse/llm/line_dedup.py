"""Remove passages of whole lines that stand in the corpus more than once.

A passage is any run of lines with ``LEAST_WORDS`` words or more in all. To find
each repeated one, wherever it begins and ends, every line gets the shortest run
of enough words that begins with it and the shortest that ends with it. All lines
of a repeated passage lie in such runs inside it, and these repeat as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import if_small, limit_batches, written

# Shorter passages are left alone: such lines recur by chance.
LEAST_WORDS = 20
# A line counts as a word for at least every so many bytes, as some languages put no spaces between words.
WORD_BYTES = 24
# Rows that go back to Spark at once.
BATCH_ROWS = 20_000


def line_size(line: str) -> int:
    """How many words ``line`` counts as."""
    words = line.split()
    return max(len(words), sum(len(w.encode()) for w in words) // WORD_BYTES)


def line_runs(sizes: list[int], least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int]]:
    """The shortest runs of lines with ``least_words`` words, given the words of each line: first line and line after the last.

    There is one that begins and one that ends with each line, as far as the
    text has enough words there. Runs neither begin nor end with a blank line.
    """
    lines = [i for i, size in enumerate(sizes) if size]
    begin = n_words = begun = 0  # lines before `begun` have a run that begins with them
    for i in lines:
        n_words += sizes[i]
        while n_words - sizes[lines[begin]] >= least_words:
            n_words -= sizes[lines[begin]]
            begin += 1
        if n_words >= least_words:
            for first in range(min(begun, begin), begin + 1):
                yield lines[first], i + 1
            begun = begin + 1


def _run_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, doc_id, text) to a row per run, with the SHA-256 digest of its bytes."""
    names = ["row", "doc_id", "begin", "end", "digest"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows = []
    for batch in batches:
        for row, doc_id, value in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], strict=True):
            lines = (value.as_py() or "").split("\n")
            data = [x.encode() for x in lines]
            for begin, end in line_runs([line_size(x) for x in lines]):
                rows.append((row, doc_id, begin, end, hashlib.sha256(b"\n".join(data[begin:end])).digest()))
                if len(rows) == BATCH_ROWS:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of lines of ``texts`` (row, doc_id, text) that repeat an earlier one: ``row``, ``begin``, ``end``.

    The run with the smallest (doc_id, row, begin) is the one that stays, and so
    do those that overlap it.
    """
    runs = written(texts.mapInArrow(_run_rows, "row long, doc_id long, begin int, end int, digest binary"), "line-dedup")
    digests = written(runs.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "line-dedup")
    repeated = written(runs.join(if_small(digests), "digest"), "line-dedup")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "begin", "end")
    first = written(repeated.groupBy("digest").agg(F.min(place).alias("first")), "line-dedup")
    later = (F.col("row") != F.col("first.row")) | (F.col("begin") >= F.col("first.end"))
    return repeated.join(if_small(first), "digest").where(later).select("row", "begin", "end")


def without_repeated_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``documents`` as ``document``, with repeated passages taken out of ``text``, and ``removed``, how many lines went.

    A passage stays where it stands first, by ``doc_id``, then by row. All rows
    are kept: a repeated row ends up empty unless it is too short to compare,
    and null or empty texts stay as they are (``removed`` is null where nothing went). Columns of any name are allowed.

    The rows are numbered and written once, so the lines found are cut from the
    texts that they were found in, whatever tasks read them later.
    """
    limit_batches(documents.sparkSession)
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "line-dedup")
    whole = F.col("document").getField(text)
    repeated = repeated_runs(rows.select("row", F.col("document.doc_id").cast("long").alias("doc_id"), whole.alias("text")))
    cuts = written(repeated.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("cuts")), "line-dedup")

    @F.arrow_udf("struct<text: string, removed: int>")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        parts = [cut_lines(x, runs) if runs else (x, 0) for x, runs in zip(texts.to_pylist(), cuts.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in parts], pa.string()), pa.array([n for _, n in parts], pa.int32())], ["text", "removed"])

    shorter = F.when(F.col("cuts").isNull(), whole).otherwise(F.col("shorter.text"))
    return (
        rows.join(if_small(cuts), "row", "left")
        .withColumn("shorter", without(F.when(F.col("cuts").isNotNull(), whole), F.col("cuts")))  # other texts stay in the JVM
        .select(F.col("document").withField(text, shorter).alias("document"), F.when(F.col("cuts").isNotNull(), F.col("shorter.removed")).alias("removed"))
    )


def remove_repeated_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` after ``without_repeated_lines``, with a column ``removed_lines``, which replaces one of that name."""
    found = without_repeated_lines(documents, text)
    return found.select(F.col("document").withField("removed_lines", F.coalesce("removed", F.lit(0))).alias("document")).select("document.*")


def cut_lines(text: str, runs: list[dict]) -> tuple[str, int]:
    """``text`` without the lines from ``begin`` to before ``end`` of each of ``runs``, and how many lines went.

    Blank lines go too where no line with words is left between them and the
    next cut or the end of the text on either side.
    """
    lines = text.split("\n")
    cut = np.zeros(len(lines), bool)
    for run in runs:
        cut[run["begin"] : run["end"]] = True
    at, gone = 0, True
    for i in [*(i for i, line in enumerate(lines) if line.split()), len(lines)]:
        goes = i == len(lines) or bool(cut[i])
        if gone and goes:
            cut[at:i] = True
        at, gone = i + 1, goes
    return "\n".join(line for line, goes in zip(lines, cut.tolist(), strict=True) if not goes), int(cut.sum())
