"""Pack tokenized documents into sequences of a fixed length with little room left."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import if_small, limit_batches, written
from reelhouse.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
# Pieces packed together. Each such group leaves about one sequence partly filled.
GROUP_PIECES = 50_000


def token_pieces(documents: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every text as pieces of up to ``size`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only longer texts are cut. ``ids`` are unsigned little-endian 32-bit
    integers; the last of a text is the end-of-text id, so that null and empty
    texts are one piece of one id.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder(tokenizer).encode(value.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    limit_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenBins:
    """Bins by remaining capacity, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether a node has an open bin below it
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, bin_id: int) -> None:
        self.bins[remaining].append(bin_id)
        node = self.leaves + remaining
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (remaining, bin) with the least capacity that holds ``length``."""
        filled, node = self.filled, self.leaves + length
        while not filled[node]:
            while node & 1:  # a right child: what is larger lies to the right of an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of this level
                return None
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        bin_id = self.bins[remaining].pop()
        if not self.bins[remaining]:
            while node and not (node < self.leaves and (filled[2 * node] or filled[2 * node + 1])):
                filled[node] = 0
                node >>= 1
        return remaining, bin_id


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there, placing the longest first into the tightest open bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        remaining, bin_id = free.take(length) or (capacity, opened)
        opened += bin_id == opened
        bins[i], offsets[i] = bin_id, capacity - remaining
        if remaining > length:
            free.add(remaining - length, bin_id)
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, for sequences of up to ``size`` tokens.

    Needs a ``length`` from 1 to ``size``; all other columns are kept. Pieces
    of a sequence follow each other without gaps from offset 0. Equal pieces
    are placed one by one; an empty table stays empty.

    Only row numbers and lengths are packed, in groups drawn by hash, so each
    group has the same mix of lengths and is as full as one over all pieces.
    The places found are sent to the pieces, unless there are very many, so
    that ids aren't shuffled.
    """
    pieces = written(pieces.withColumn("_piece_row", F.monotonically_increasing_id()), "packing")
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), size)
        return pd.DataFrame({"_piece_row": rows["_piece_row"], "sequence_id": (int(key[0]) << 32) + bins, "offset": offsets})

    places = (
        pieces.select("_piece_row", F.col("length").cast("long"), F.pmod(F.xxhash64("_piece_row"), F.lit(groups)).alias("group"))
        .groupBy("group").applyInPandas(place, "_piece_row long, sequence_id long, offset long")
    )
    return pieces.join(if_small(written(places, "packing")), "_piece_row").drop("_piece_row")
