"""Group documents whose word shingles are nearly the same.

Two documents are linked if the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more. No link between different sets is missed:

1. Equal sets form a class, and one of them stands for it.
2. A linked set shares some of its smallest hashes with another, so classes that
   share too few of them drop out. Most do.
3. What is left falls into families that share one of their rarest shingles. A
   link never leaves a family.
4. In each family a few sets at a time search an inverted index of all others
   (``ShingleIndex``), until only one group is left that has sets which haven't
   searched. Any link between two groups has then been seen from one side.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import if_small, limit_batches, written
from reelhouse.llm.components import connected_components
from reelhouse.llm.hashing import mix, slices, windows, words

SHINGLE_WORDS = 5
# An index holds about so many shingles. Larger families are split over several.
INDEX_SHINGLES = 1_000_000
# About so many sets of a family search first; then this many times more in each round.
FIRST_SEARCHES = 8
# An inverted list counts as long from this many times the median on.
LONG_LIST = 4


def least_overlap(n):
    """How many of its ``n`` shingles a set shares at least with any set that it is linked to."""
    return (4 * n + 4) // 5


def spare(n):
    """By how many shingles the part of a set that is compared first is longer than it has to be."""
    return np.maximum(1, n // 20)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text. Shorter texts are one shingle, and those without words none."""
    for some in slices(texts):
        found = words(some, lower=True)
        keys, at = windows(found, SHINGLE_WORDS)
        bounds = np.searchsorted(at, found.first)
        sizes = np.diff(found.first)
        for i in range(len(some)):
            if sizes[i] >= SHINGLE_WORDS:
                yield np.unique(keys[bounds[i] : bounds[i + 1]])
            elif sizes[i]:
                whole = hashlib.blake2b(found.hashes[found.first[i] : found.first[i + 1]].tobytes(), digest_size=8).digest()
                yield mix(np.frombuffer(whole, np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the size and digest of each set, and its smallest hashes."""
    for batch in batches:
        for low in range(0, batch.num_rows, 2000):
            part = batch.slice(low, 2000)
            sets = list(shingle_sets(part["text"]))
            heads = [s[: len(s) - least_overlap(len(s)) + int(spare(len(s)))].view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(heads)))],
                ["doc_id", "n", "digest", "head"],
            )


def _sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, node, digest, text) to the whole set of each class. Rows that only share the id are left out."""
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        kept = [i for i, (s, d) in enumerate(zip(sets, batch["digest"].to_pylist(), strict=True)) if _digest(s) == d]
        yield pa.RecordBatch.from_arrays(
            [batch["node"].take(pa.array(kept, pa.int64())), pa.array([len(sets[i]) for i in kept], pa.int64()),
             pa.array([sets[i].tobytes() for i in kept], pa.binary())],
            ["node", "n", "shingles"],
        )


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, n, shingles) to a row per shingle."""
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            n = part["n"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part["node"].to_numpy(), n)), pa.array(np.repeat(n, n)),
                 pa.array(np.frombuffer(b"".join(part["shingles"].to_pylist()), np.int64))],
                ["node", "n", "shingle"],
            )


class ShingleIndex:
    """Inverted lists of shingle sets, searched for all sets with a required overlap (T-occurrence by DivideSkip)."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")  # within a shingle the sets stay in order
        self.lists = np.repeat(np.arange(len(sets)), self.sizes)[order]
        every = every[order]
        self.begins = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        self.shingles = every[self.begins]
        self.lengths = np.diff(np.concatenate([self.begins, [len(every)]]))

    def search(self, query: np.ndarray) -> np.ndarray:
        """The numbers of all sets linked to ``query``.

        The short lists are merged, counting how often each set occurs. A linked
        set is missing from few lists, so it must occur there unless it is in
        nearly all long ones. Only sets that occur often enough are looked up in
        the long lists, by binary search.
        """
        if not len(self.shingles):  # a family of few long sets can leave one of its indexes empty
            return np.zeros(0, np.int64)
        needed = least_overlap(len(query))
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        if len(at) < needed:
            return np.zeros(0, np.int64)
        at = at[np.argsort(self.lengths[at], kind="stable")]
        lengths = self.lengths[at]
        n_long = min(int((lengths > LONG_LIST * lengths[len(at) // 2]).sum()), needed - 1)
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        sizes = self.lengths[short]
        places = np.arange(sizes.sum()) + np.repeat(self.begins[short] - np.cumsum(sizes) + sizes, sizes)
        counts = np.bincount(self.lists[places], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= needed - n_long)
        found = found[(5 * self.sizes[found] >= 4 * len(query)) & (4 * self.sizes[found] <= 5 * len(query))]
        counts = counts[found]
        for one in long:
            entries = self.lists[self.begins[one] : self.begins[one] + self.lengths[one]]
            near = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            counts += entries[near] == found
        return found[100 * counts >= 80 * (len(query) + self.sizes[found] - counts)]


def _search(table: pa.Table) -> pa.Table:
    """Search one index: links from each asking set to one set of each other group that it is linked to."""
    nodes, groups = table["node"].to_numpy(), table["group"].to_numpy()
    asks = table["asks"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    held = np.flatnonzero(~asks)
    index = ShingleIndex([sets[i] for i in held])
    a, b = [], []
    for i in np.flatnonzero(asks):
        linked = held[index.search(sets[i])]
        linked = linked[groups[linked] != groups[i]]
        linked = linked[np.unique(groups[linked], return_index=True)[1]]
        a += [nodes[i]] * len(linked)
        b += nodes[linked].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def families(sets: DataFrame) -> DataFrame:
    """Sets that can be linked at all: ``node``, ``family``. Links never leave a family."""
    tokens = sets.mapInArrow(_tokens, "node long, n long, shingle long")
    common = tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    # Rarest first, a linked set shares one of its first n - least_overlap(n) + 1 shingles. Those that it has alone come before all.
    own = (
        tokens.join(common, "shingle").groupBy("node")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
    )
    free = F.size("common") - F.floor((4 * F.col("n") + 4) / 5) + 1
    rare = written(
        own.where(free > 0).select("node", F.explode(F.slice("common", F.lit(1), free.cast("int"))).alias("s")).select("node", "s.shingle"),
        "near-copies",
    )
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    links = rare.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    return connected_components(links).withColumnRenamed("component", "family")


def _drawn(waiting: DataFrame, searches: int) -> DataFrame:
    """About ``searches`` sets of each family in ``waiting`` (node, family), at least one, and all of those with fewer.

    Each set draws a number from its own hash, so no task ranks a whole family.
    """
    draw = F.shiftrightunsigned(F.xxhash64("node"), 11)
    drawn = waiting.select("node", "family", draw.alias("draw"))
    limits = written(drawn.groupBy("family").agg(F.count("*").alias("n"), F.min("draw").alias("first")), "near-copies")
    chosen = (F.col("draw") == F.col("first")) | (F.col("draw") / F.lit(float(1 << 53)) * F.col("n") < searches)
    return drawn.join(if_small(limits), "family").where(chosen).select("node", "family")


def search_blocks(active: DataFrame, asking: DataFrame, pools: int) -> DataFrame:
    """The rows of every search: sets of ``active`` (node, n, family, parts, group, shingles) to look in, and those in ``asking`` to look for.

    A large family is cut into parts, and so are the sets of it that ask. Each part
    of the one meets each of the other under its own ``home``, ``part`` and ``block``,
    with about ``INDEX_SHINGLES`` from either side. Small families share a home.
    """
    small = F.col("parts") == 1
    home = F.when(small, -1 - F.pmod(F.xxhash64("family"), F.lit(pools))).otherwise(F.col("family")).alias("home")
    asked = active.join(asking.select("node"), "node", "left_semi")
    blocks = asked.where("parts > 1").groupBy("family").agg(F.ceil(F.sum("n") / INDEX_SHINGLES).cast("int").alias("blocks"))
    blocks = if_small(written(blocks, "near-copies"))

    def placed(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Each set in one place on its own side and, in large families, in all on the other."""
        rows = rows.join(blocks, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        count = {"part": F.col("parts"), "block": F.col("blocks")}
        return rows.select(
            home, F.pmod(F.xxhash64("node", F.lit(own)), count[own]).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), count[other] - 1)).alias(other), "node", "group", "shingles", F.lit(asks).alias("asks"),
        )

    return placed(active, "part", "block", False).unionByName(placed(asked, "block", "part", True))


def _linked_groups(sets: DataFrame) -> DataFrame:
    """All of ``sets`` (node, n, shingles) that have links: ``node``, ``component``."""
    known = written(sets.join(families(sets), "node"), "near-copies")
    sizes = known.groupBy("family").agg(F.sum("n").alias("total"))
    pools = max(1, math.ceil((known.agg(F.sum("n")).first()[0] or 0) / INDEX_SHINGLES))
    parts = F.ceil(F.col("total") / INDEX_SHINGLES).cast("int")
    sizes = if_small(written(sizes.select("family", parts.alias("parts")), "near-copies"))
    known = written(known.join(sizes, "family"), "near-copies")

    state = known.select("node", "family", F.col("node").alias("group"), F.lit(False).alias("searched"))
    links, searches = None, FIRST_SEARCHES
    while True:
        counts = state.groupBy("family", "group").agg(F.count("*").alias("size"))
        largest = counts.groupBy("family").agg(F.max(F.struct("size", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
        largest = if_small(written(largest.where("groups > 1"), "near-copies"))
        waiting = state.join(largest, "family").where("NOT searched AND group <> largest")
        asking = written(_drawn(waiting, searches), "near-copies")
        if asking.isEmpty():
            return state.select("node", F.col("group").alias("component"))
        active = known.join(asking.select("family").distinct(), "family", "left_semi").join(state.select("node", "group"), "node")
        rows = search_blocks(active, asking, pools)
        found = written(rows.groupBy("home", "part", "block").applyInArrow(_search, "a long, b long"), "near-copies")
        links = found if links is None else links.union(found)
        state = (
            state.drop("group").join(connected_components(links).select("node", F.col("component").alias("group")), "node", "left")
            .join(asking.select("node", F.lit(True).alias("now")), "node", "left")
            .select("node", "family", F.coalesce("group", "node").alias("group"), (F.col("searched") | F.coalesce("now", F.lit(False))).alias("searched"))
        )
        state = written(state, "near-copies")
        searches *= FIRST_SEARCHES


def find_near_copies(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. Words are
    runs of anything but ASCII white space, with A-Z lower-cased. Null and
    empty texts have no shingles and no links; equal texts are linked; rows
    that share an id are compared one by one.
    """
    limit_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    described = written(texts.mapInArrow(_describe, "doc_id long, n long, digest binary, head array<long>"), "near-copies")
    classes = described.where("n > 0").groupBy("digest").agg(
        F.first("n").alias("n"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "near-copies")

    short_digest = F.xxhash64("digest").alias("class")
    heads = described.select(short_digest, F.explode("head").alias("shingle"))
    shared = heads.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("shingle")
    seen = heads.join(shared, "shingle").groupBy("class").agg(F.count("*").alias("seen"))
    needed = F.greatest(F.lit(1), F.floor(F.floor((4 * F.col("n") + 4) / 5) / 20))
    hopeful = written(
        classes.withColumn("class", short_digest).join(seen, "class").where(F.col("seen") >= needed * F.col("copies"))
        .select("doc_id", "digest", "node"), "near-copies",
    )
    sets = written(
        texts.join(if_small(hopeful), "doc_id").mapInArrow(_sets_of, "node long, n long, shingles binary").dropDuplicates(["node"]), "near-copies"
    )
    groups = _linked_groups(sets)

    placed = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Most documents are alone, so only the others are looked up.
    answers = written(
        placed.join(smallest, "component").where("copies > 1 OR component_id <> doc_id").select("digest", "component_id"), "near-copies"
    )
    return described.select("doc_id", "n", "digest").join(if_small(answers), "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near copies. Rows without words are never copies and stay."""
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "near-copies")
    found = find_near_copies(rows.select(F.col("row").alias("doc_id"), F.col("document").getField(text).alias("text")))
    copies = found.where("component_id <> doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("document.*")
