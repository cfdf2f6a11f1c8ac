"""Find the passages of test sets in training texts, and take them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import ascii_words

WINDOW_WORDS = 13
# Windows that fit into a broadcast: about 200 bytes each. Larger sets are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def test_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct word windows of all items: ``window``, ``length``, ``gram`` (its hash), ``items``.

    An item with fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), ascii_words(F.col(text)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (
        items.select("item", "words", "length", F.explode(starts).alias("at"))
        .select("item", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
        .groupBy("window", "length").agg(F.collect_set("item").alias("items"))
        .withColumn("gram", F.xxhash64("window"))
    )


def _covered(spans: Column) -> Column:
    """Merge ``spans`` (start, end), sorted by start, into disjoint ones."""
    span = "struct<start:int,end:int>"
    start = F.struct(
        F.array().cast(f"array<{span}>").alias("done"), F.lit(None).cast(span).alias("open")
    )

    def add(state: Column, x: Column) -> Column:
        joined = F.struct(state["open"]["start"].alias("start"), F.greatest(state["open"]["end"], x["end"]).alias("end"))
        touches = x["start"] <= state["open"]["end"]
        return (
            F.when(state["open"].isNull(), F.struct(state["done"].alias("done"), x.alias("open")))
            .when(touches, F.struct(state["done"].alias("done"), joined.alias("open")))
            .otherwise(F.struct(F.concat(state["done"], F.array(state["open"])).alias("done"), x.alias("open")))
        )

    return F.aggregate(
        spans, start, add,
        lambda s: F.when(s["open"].isNull(), s["done"]).otherwise(F.concat(s["done"], F.array(s["open"]))),
    )


def find_test_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    key: Column,
    text: str = "text",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``spans``, ``n_hit``, ``items``, ``contaminated``.

    ``spans`` are the disjoint runs of words (start from 0, end exclusive) that
    lie in an occurrence of a test window, ``n_hit`` counts their words, and
    ``items`` are the sorted ids of the items found. A document counts as
    contaminated if hit words make up a twentieth of it or more. Null or empty
    texts have no words and are clean; repeated rows are judged one by one.

    All windows of all texts are hashed and looked up in a broadcast hash set
    of test windows; a match counts only if its words are equal.
    """
    windows = test_windows(benchmark, size=size)
    facts = windows.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most `size` rows
    if sum(r["n"] for r in facts) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    # Length 0 gives each document one row that is kept whether or not anything is found.
    lengths = F.array(*[F.lit(n) for n in sorted({0, *(r["length"] for r in facts)})])
    rows = documents.select(key.alias("key"), ascii_words(F.col(text)).alias("words"), F.monotonically_increasing_id().alias("row"))
    rows = rows.select("*", F.size("words").alias("n_words"), F.explode(lengths).alias("span"))
    places = (
        F.when(F.col("span") == 0, F.array(F.lit(1)))
        .when(F.col("n_words") >= F.col("span"), F.sequence(F.lit(1), F.col("n_words") - F.col("span") + 1))
    )
    grams = rows.select("*", F.explode(places).alias("at"))
    grams = grams.select("row", "key", "n_words", "span", "at", F.slice("words", F.col("at"), F.col("span")).alias("seen"))
    hits = (
        grams.join(windows, (F.xxhash64("seen") == F.col("gram")) & (F.col("seen") == F.col("window")), "left")
        .where((F.col("span") == 0) | F.col("gram").isNotNull())
        .select("row", "key", "n_words", "items", F.when(F.col("span") > 0, F.struct(
            (F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("span")).alias("end"))).alias("hit"))
    )
    found = hits.groupBy("row").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"),
        _covered(F.sort_array(F.collect_list("hit"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop("row")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without those whose text is contaminated; all others stay as they are.

    The verdict depends on the text alone, so the texts to drop are matched by
    their digest. Rows with a null text stay.
    """
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    found = find_test_passages(documents, benchmark, digest, text)
    bad = found.where("contaminated").select(F.col("key").alias("digest")).distinct()
    rows = documents.select(digest.alias("digest"), F.struct("*").alias("document"))  # their columns may have any name
    return rows.join(bad, "digest", "left_anti").select("document.*")
