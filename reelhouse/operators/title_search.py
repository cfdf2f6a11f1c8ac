"""Find titles in the catalog although they were mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import fold_case_and_space, nfc

# A typing error is one character inserted, deleted or replaced. One is allowed for every so many characters.
CHARACTERS_PER_ERROR = 5
MOST_ERRORS = 2
# From this length on, texts are compared by three pieces, which are then long enough to be rare.
LONG_TEXT = 24


def allowed_errors(length: Column) -> Column:
    """How many typing errors a title of this length may have."""
    return F.least(F.floor(length / CHARACTERS_PER_ERROR).cast("int"), F.lit(MOST_ERRORS))


def shortened(text: Column, errors: Column) -> Column:
    """Hashes of ``text`` and of all that is left of it after deleting up to ``errors`` (0 to 2) characters.

    Two texts that are so many errors apart have one of these in common.
    """
    n = F.char_length(text)

    def part(first: Column, last: Column) -> Column:
        return F.substring(text, first, last - first + 1)

    def one(i: Column) -> Column:
        return F.xxhash64(F.concat(part(F.lit(1), i - 1), part(i + 1, n)))

    def two(i: Column) -> Column:
        return F.transform(F.sequence(i + 1, n), lambda j: F.xxhash64(F.concat(part(F.lit(1), i - 1), part(i + 1, j - 1), part(j + 1, n))))

    none = F.array().cast("array<bigint>")
    return F.concat(
        F.array(F.xxhash64(text)),
        F.when((errors >= 1) & (n >= 1), F.transform(F.sequence(F.lit(1), n), one)).otherwise(none),
        F.when((errors >= 2) & (n >= 2), F.flatten(F.transform(F.sequence(F.lit(1), n - 1), two))).otherwise(none),
    )


def pieces(text: Column, length: Column, moved: int = 0) -> Column:
    """Hashes of the thirds of a text of ``length`` characters, as ``text`` holds them up to ``moved`` characters away.

    Two errors leave one of three pieces as it was, at most two characters from its place.
    """
    def at(third: int, by: int) -> Column:
        first, end = (F.floor(length * i / 3).cast("int") for i in (third, third + 1))
        return F.when(first + by >= 0, F.xxhash64(length, F.lit(third), F.substring(text, first + by + 1, end - first)))

    return F.array_compact(F.array(*[at(third, by) for third in range(3) for by in range(-moved, moved + 1)]))


def find_titles_in_catalog(title_requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Per requested title: ``requested``, ``positions``, and the closest movies' ``distance`` and ``tmdb_ids``.

    Case, white space and Unicode form don't matter. A title may have one typing
    error for every five characters, at most two. Without a match, ``distance``
    is NULL and ``tmdb_ids`` empty.

    Only distinct titles that the catalog lacks as they are get compared. They meet
    catalog titles through hashes that two close texts always share: texts with
    up to two characters left out if they are short, else thirds of the text.
    The distance then decides, so no match is lost or wrong.
    """
    exact_title = title_requests.where(F.col("query_title").isNotNull()).groupBy("query_title").agg(F.count(F.lit(1)).alias("n"))
    asked = exact_title.select(fold_case_and_space(nfc(F.col("query_title"))).alias("requested"), "n").where(F.col("requested") != "")
    asked = asked.groupBy("requested").agg(F.sum("n").alias("positions"))
    titles = movies.select(fold_case_and_space(nfc(F.col("title"))).alias("title"), "tmdb_id").where(F.col("title").isNotNull())
    titles = titles.groupBy("title").agg(F.sort_array(F.collect_set("tmdb_id")).alias("ids"))

    length = F.char_length("requested")
    missing = asked.join(titles, F.col("requested") == F.col("title"), "left_anti").where(length >= CHARACTERS_PER_ERROR)
    keys = F.when(length < LONG_TEXT, shortened(F.col("requested"), allowed_errors(length))).otherwise(pieces(F.col("requested"), length))
    wanted = missing.select("requested", F.explode(F.array_distinct(keys)).alias("key"))

    size = F.char_length("title")
    short = F.when(size < LONG_TEXT + MOST_ERRORS, shortened(F.col("title"), allowed_errors(size + MOST_ERRORS)))
    lengths = F.sequence(F.greatest(size - MOST_ERRORS, F.lit(LONG_TEXT)), size + MOST_ERRORS)
    long = F.when(size + MOST_ERRORS >= LONG_TEXT, F.flatten(F.transform(lengths, lambda n: pieces(F.col("title"), n, MOST_ERRORS))))
    none = F.array().cast("array<bigint>")
    held = titles.select("title", F.explode(F.array_distinct(F.concat(F.coalesce(short, none), F.coalesce(long, none)))).alias("key"))

    distance = F.levenshtein("requested", "title", MOST_ERRORS)
    # A text has up to hundreds of keys, which the planner's sizes leave out. Without the hint it would broadcast them.
    close = wanted.join(held.hint("merge"), "key").select("requested", "title").distinct().withColumn("distance", distance)
    close = close.where((F.col("distance") >= 0) & (F.col("distance") <= allowed_errors(length)))
    same = asked.join(titles, F.col("requested") == F.col("title")).select("requested", F.lit(0).alias("distance"), "ids")
    best = (
        close.join(titles, "title").groupBy("requested", "distance").agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("ids"))
        .groupBy("requested").agg(F.min("distance").alias("distance"), F.min_by("ids", "distance").alias("ids"))
    )
    return asked.join(same.unionByName(best), "requested", "left").select(
        "requested", "positions", "distance", F.coalesce("ids", F.array().cast("array<bigint>")).alias("tmdb_ids")
    )
