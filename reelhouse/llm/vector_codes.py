"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from k-means in whole numbers, so they don't depend on how rows
are spread over tasks. Each round is one pass over the table; tasks add up the parts
of each entry, and only these sums reach the driver.

To find nearest entries, space is cut into a grid. All parts in one cell share a list of
the entries that can be nearest somewhere in the cell: those whose smallest distance
to it is no more than the smallest of all largest distances. The list is kept from row to
row, and only its entries are compared with a part exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.llm.vectors import matrix

# Cells that a task remembers for each part, about 10 MB in all. It then starts anew.
CACHED_CELLS = 50_000
# Cells along the spread of a codebook in each dimension.
CELLS_ACROSS = 3


class NearestEntry:
    """Finds the nearest of ``entries`` (a row each) for many vectors, with a memory of grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.low = entries.min(0)
        self.width = (entries.max(0) - self.low) // CELLS_ACROSS + 1
        self.known: dict[bytes, int] = {}
        self.lists = np.zeros((0, len(entries)), bool)

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """For each of ``cells`` (a row of grid numbers each), which entries can be nearest in it."""
        begin = cells * self.width + self.low
        end = begin + self.width - 1
        out = np.zeros((len(cells), len(self.entries)), bool)
        least, most = np.zeros(out.shape, np.int64), np.zeros(out.shape, np.int64)
        for i, entry in enumerate(self.entries):
            below, above = begin - entry, entry - end
            least[:, i] = np.square(np.maximum(np.maximum(below, above), 0)).sum(1)
            most[:, i] = np.square(np.maximum(np.abs(below), np.abs(above))).sum(1)
        return least <= most.min(1, keepdims=True)

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, the entries that its cell leaves possible."""
        cells = (vectors - self.low) // self.width
        if not cells.shape[1]:
            return np.ones((len(vectors), len(self.entries)), bool)
        keys = np.ascontiguousarray(cells).view(np.dtype((np.void, cells.shape[1] * 8))).ravel()
        keys, first, of = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_CELLS:
            self.known, self.lists = {}, self.lists[:0]
        names = keys.tolist()
        new = [i for i, name in enumerate(names) if name not in self.known]
        if new:
            self.known.update((names[i], len(self.lists) + n) for n, i in enumerate(new))
            self.lists = np.concatenate([self.lists, self.possible(cells[first[new]])])
        return self.lists[[self.known[name] for name in names]][of]

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry (the lower one of two as near) and its squared distance."""
        possible = self.lists_of(vectors)
        nearest, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            at = np.flatnonzero(possible[:, i])
            exact = np.square(vectors[at] - entry).sum(1)
            closer = exact < distance[at]
            nearest[at[closer]], distance[at[closer]] = i, exact[closer]
        return nearest, distance


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """``vectors`` in ``parts`` consecutive parts, equal if the length allows."""
    bounds = [i * vectors.shape[1] // parts for i in range(parts + 1)]
    return [vectors[:, a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def _sums(codebooks: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many parts each entry got in a task, and their sum in each dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(entries) for entries in codebooks]
        counts = [np.zeros(len(entries), np.int64) for entries in codebooks]
        totals = [np.zeros_like(entries) for entries in codebooks]
        for batch in batches:
            for find, count, total, part in zip(search, counts, totals, cut(matrix(batch["vector"]), len(codebooks)), strict=True):
                nearest, _ = find.find(part)
                count += np.bincount(nearest, minlength=len(count))
                np.add.at(total, nearest, part)
        for number, (count, total) in enumerate(zip(counts, totals, strict=True)):
            entry, position = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, number)), pa.array(entry), pa.array(position), pa.array(count[entry]), pa.array(total.ravel())],
                ["part", "entry", "position", "n", "total"],
            )

    return add


def fit_codebooks(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """A codebook for each part of the vectors, after ``rounds`` rounds of k-means over all ``rows``.

    They start as the vectors of the smallest ids. An entry that no part is
    nearest to stays as it is. Fewer rows than ``entries`` give smaller codebooks,
    and an empty table gives none.
    """
    first = rows.orderBy("id").limit(entries).select("vector").collect()
    if not first:
        return []
    codebooks = cut(np.array([r.vector for r in first], np.int64).reshape(len(first), -1), parts)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(codebooks), "part long, entry long, position long, n long, total long")
        codebooks = [entries.copy() for entries in codebooks]
        for r in sums.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
            codebooks[r.part][r.entry, r.position] = r.total // r.n
    return codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks, in order."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def encode_vectors(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``code``, two hex digits for each part, and ``error``, the squared distance to what it stands for.

    Expects ``id``, ``vector`` (of the length that the codebooks were fitted on) and ``label``.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(entries) for entries in codebooks]
        for batch in batches:
            found = [find.find(part) for find, part in zip(search, cut(matrix(batch["vector"]), len(codebooks)), strict=True)] if len(batch) else []
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8) if found else np.zeros((0, len(codebooks)), np.uint8)
            error = sum((distance for _, distance in found), np.zeros(len(batch), np.int64))
            code = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], code, pa.array(error)], ["id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.select("id", "label", "vector").mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes for all ``rows`` (``id``, ``vector``, ``label``, from ``whole_vectors``).

    Adds to ``id`` and ``label``: ``code``, ``error``, ``label_error`` (the errors of all rows of the
    same label; rows without one count together) and ``codebooks_sha256``. At most 256 ``entries``.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has at most 256 entries")
    rows = written(rows.select("id", "label", "vector"), "vector-codes")
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    coded = written(encode_vectors(rows, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
