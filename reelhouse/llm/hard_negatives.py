"""Mine hard negatives: rows of another label that score almost as high as a true match.

Two threshold joins of the anchors with all rows find them. The first looks for each
anchor's best rows of its own label, its positives. The second looks for rows of other
labels in a window below the score of each positive.

Rows and anchors meet in blocks. In each block a threshold join runs per anchor:

- Dimensions are put in order, the ones with most weight first. A row is in the inverted
  index only with its leading dimensions: the norm of what follows shows that these alone
  can't reach the threshold.
- Partial scores add up list by list. A row that can't reach the threshold of any
  anchor with the norms that remain is dropped.
- What is left is scored exactly, in whole numbers.
- Anchors whose windows aren't full search again with a lower threshold, down to the
  lower end of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.llm.vectors import matrix

# A block has about so many rows and anchors: a few dozen MB for vectors of usual length.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 16_384
# Smaller inputs are cut into more blocks than that, but not smaller ones than this.
LEAST_ROWS = 512
# Anchors whose scores with a block are held at once, and pairs that are scored exactly at once.
ANCHORS_AT_ONCE, PAIRS_AT_ONCE = 64, 65_536
# Dimensions that are added to the partial scores between two looks at what is still possible.
DIMENSIONS = 8
# The first threshold, and how far the next ones go down, as parts of the highest possible score.
FIRST, STEP = 0.9, 0.15
ANY = 2**62


class BlockIndex:
    """The rows of a block as an inverted index over their leading dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(-np.square(vectors.astype(float)).sum(0), kind="stable")
        self.ids, self.exact, self.order = ids, vectors, order
        self.values = vectors[:, order].astype(float)
        self.rest = remaining_norms(self.values)
        self.largest = float(self.rest[:, 0].max(initial=0.0))

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a row that may score as high as the query's threshold: all that do, and few others."""
        values = queries[:, self.order].astype(float)
        rest = remaining_norms(values)
        norms = np.maximum(rest[:, 0], 1e-300)
        # Rounding in the sums below is far smaller than this.
        least = thresholds - 1e-9 * norms * self.largest - 1e-6
        # A row stays out of the lists from where its remaining norm alone is too small for every query.
        lengths = (self.rest > max(float((least / norms).min()), 0.0)).sum(1)
        if (least <= 0).any():
            lengths[:] = self.values.shape[1]
        rows = np.flatnonzero(lengths)
        rows = rows[np.argsort(-lengths[rows], kind="stable")]
        partial = np.zeros((len(queries), len(rows)))
        for first in range(0, self.values.shape[1], DIMENSIONS):
            last = min(first + DIMENSIONS, self.values.shape[1])
            listed = int(np.searchsorted(-lengths[rows], -first, "left"))  # the others have ended
            if not listed:
                break
            partial[:, :listed] += values[:, first:last] @ self.values[rows[:listed], first:last].T
            done = np.where(np.arange(len(rows)) < listed, last, -(-lengths[rows] // DIMENSIONS) * DIMENSIONS)
            done = np.minimum(done, self.values.shape[1])
            possible = (partial + rest[:, done] * self.rest[rows, done] >= least[:, None]).any(0)
            rows, partial = rows[possible], partial[:, possible]
        done = np.minimum(-(-lengths[rows] // DIMENSIONS) * DIMENSIONS, self.values.shape[1])
        query, at = np.nonzero(partial + rest[:, done] * self.rest[rows, done] >= least[:, None])
        for low in range(0, len(query), PAIRS_AT_ONCE):
            yield query[low : low + PAIRS_AT_ONCE], rows[at[low : low + PAIRS_AT_ONCE]]

    def best(self, queries: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
        """The ``k`` best rows in each window ``low`` to ``high`` of scores (a row per query, a column per window).

        Rows with the id in ``own`` don't count. Returns the query, window, row
        and score of each find.
        """
        finds = []
        norms = np.sqrt(np.square(queries.astype(float)).sum(1))
        top = np.minimum(high.max(1), norms * self.largest)
        threshold = FIRST * top
        bottom = np.where(low <= high, low, ANY).min(1)
        waiting = np.flatnonzero(bottom < ANY)
        bottom = np.maximum(bottom, np.floor(-norms * self.largest).astype(np.int64) - 1)  # no score is lower
        while len(waiting):
            last = threshold[waiting] <= bottom[waiting]
            limits = np.where(last, bottom[waiting], np.ceil(threshold[waiting])).astype(np.int64)
            found = []
            for query, row in self.reaching(queries[waiting], limits.astype(float)):
                score = np.einsum("ij,ij->i", queries[waiting[query]], self.exact[row])
                keep = (score >= limits[query]) & (self.ids[row] != own[waiting[query]])
                found.append((query[keep], row[keep], score[keep]))
            query, row, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
            by = np.lexsort((self.ids[row], -score, query))
            query, row, score = query[by], row[by], score[by]
            full = np.ones(len(waiting), bool)
            picked = []
            for window in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[waiting[query], window]) & (score <= high[waiting[query], window]))
                of = query[inside]
                rank = np.arange(len(of)) - np.searchsorted(of, of)
                full &= (np.bincount(of, minlength=len(waiting)) >= k) | (low[waiting, window] >= limits) | (low[waiting, window] > high[waiting, window])
                picked.append((of[rank < k], np.full(int((rank < k).sum()), window), inside[rank < k]))
            full |= last
            for of, window, at in picked:
                ready = full[of]
                finds.append(np.stack([waiting[of[ready]], window[ready], row[at[ready]], score[at[ready]]]))
            waiting = waiting[~full]
            threshold[waiting] -= np.maximum(STEP * norms[waiting] * self.largest, 1.0)
        return np.concatenate(finds, 1) if finds else np.zeros((4, 0), np.int64)


def remaining_norms(values: np.ndarray) -> np.ndarray:
    """The norm of what each row has from every dimension on, and 0 after the last."""
    squares = np.zeros((len(values), values.shape[1] + 1))
    squares[:, :-1] = np.cumsum(np.square(values)[:, ::-1], 1)[:, ::-1]
    return np.sqrt(squares)


FOUND = "anchor long, window int, id long, score long"


def _search(same_label: bool, k: int):
    """A function for each block: its anchors' best rows of the same label, or of others."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        if len(rows) and len(anchors):
            ids, vectors = np.asarray(rows["id"]), matrix(rows["vector"])
            own, queries = np.asarray(anchors["id"]), matrix(anchors["vector"])
            low, high = matrix(anchors["low"]), matrix(anchors["high"])
            names, label = np.unique(np.concatenate([np.asarray(rows["label"]), np.asarray(anchors["label"])]), return_inverse=True)
            label, wanted = label[: len(ids)], label[len(ids) :]
            for value in np.unique(wanted):
                index_rows = np.flatnonzero((label == value) == same_label)
                if not len(index_rows):
                    continue
                index = BlockIndex(ids[index_rows], vectors[index_rows])
                mine = np.flatnonzero(wanted == value)
                for at in range(0, len(mine), ANCHORS_AT_ONCE):
                    part = mine[at : at + ANCHORS_AT_ONCE]
                    query, window, row, score = index.best(queries[part], own[part], low[part], high[part], k)
                    out.append(np.stack([own[part[query]], window, index.ids[row], score]))
        anchor, window, row, score = np.concatenate(out, 1)
        return pa.table({"anchor": anchor, "window": pa.array(window, pa.int32()), "id": row, "score": score})

    return search


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each anchor and window: ``anchor``, ``window``, ``id``, ``score``, ``rank``."""
    spark = rows.sparkSession
    n, m = rows.count(), anchors.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-n // BLOCK_ROWS), min(tasks, n // LEAST_ROWS))
    groups = max(1, -(-m // BLOCK_ANCHORS))

    def placed(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its own side, and once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, block).withColumn(other, copies).groupBy("row_block", "anchor_block")

    left = placed(rows, "row_block", blocks, "anchor_block", groups)
    right = placed(anchors, "anchor_block", groups, "row_block", blocks)
    found = left.cogroup(right).applyInArrow(_search(same_label, k), FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (``id``, ``vector``, ``label``, from ``whole_vectors``).

    The score of two rows is the inner product of their vectors. Higher scores
    come first, ties by smaller id. Positives of an anchor are its first
    ``positives`` other rows of the same label. For each, the result has the first
    ``negatives`` rows of other labels that score at least ``percent`` per cent of
    what the positive scores, and no more than it: ``anchor``, ``positive``,
    ``rank``, ``negative``, ``positive_score``, ``negative_score``.

    ``is_anchor`` is a condition on the columns of ``rows``. Rows without a label
    take no part. Anchors without a positive, and positives without a negative in
    their window, give no rows; nor do empty tables. Equal vectors are separate rows.
    """
    rows = written(rows.where(F.col("label").isNotNull()).select("id", "vector", "label"), "hard-negatives")
    anchors = written(rows.where(is_anchor), "hard-negatives")
    everything = anchors.withColumn("low", F.array(F.lit(-ANY))).withColumn("high", F.array(F.lit(ANY)))
    best = written(_best_rows(rows, everything, True, positives), "hard-negatives")
    # From its first to its last positive, an anchor has a window for each.
    scores = best.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("high"))
    full = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("high", i), F.lit(-ANY)))
    # `percent` hundredths of the positive's score, rounded up to a whole score.
    low = F.expr(f"transform(high, x -> if(x = {-ANY}, {ANY}, (x * {percent} + pmod(-x * {percent}, 100L)) div 100))")
    windows = anchors.join(scores, "id").withColumn("high", full).withColumn("low", low)
    found = _best_rows(rows, windows, False, negatives)
    of = best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "window"]).select(
        "anchor", "positive", "rank", F.col("id").alias("negative"), "positive_score", F.col("score").alias("negative_score")
    )
