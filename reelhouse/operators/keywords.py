"""Words that set a group of movies apart from the rest of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import nfc
from reelhouse.operators.analytics import named_genres


def overview_words(overview: Column) -> Column:
    """The distinct words of a text, in lower case: runs of letters and combining marks."""
    return F.array_distinct(F.regexp_extract_all(F.lower(nfc(overview)), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def log_likelihood(both: Column, group: Column, word: Column, total: Column) -> Column:
    """The log-likelihood ratio (G²) of a word and a group, from numbers of movies.

    ``both`` are in the group and have the word, ``group`` and ``word`` are all
    that are in the one or have the other, of ``total`` movies.
    """
    def part(found: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(found > 0, found * F.ln(found / expected)).otherwise(0.0)

    rest, others = total - group, total - word
    return 2 * (
        part(both, group, word) + part(group - both, group, others)
        + part(word - both, rest, word) + part(rest - word + both, rest, others)
    )


def genre_keywords(movies: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each genre name's overviews apart: ``genre_name``, ``rank``, ``word``, ``movies``, ``score``.

    A word counts once per movie, and a movie once per genre name. Only words
    more frequent in the genre than in all movies with an overview take part.
    Equal scores are ordered by the word.

    All counts come from one aggregation: a movie counts for each of its genre
    names and once more for the whole catalog, with each of its words and once more
    without any. Tasks add up these counts before the shuffle, so common words and large genres cost little.
    """
    told = movies.where(F.col("overview") != "")
    names = (
        told.select("tmdb_id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")).join(named_genres(genres), "genre_id")
        .where(F.col("genre_name").isNotNull()).groupBy("tmdb_id").agg(F.collect_set("genre_name").alias("names"))
    )
    no_name, no_word = F.array(F.lit(None).cast("string")), F.array(F.lit(None).cast("string"))
    each = told.select("tmdb_id", overview_words(F.col("overview")).alias("words")).join(names, "tmdb_id", "left")
    counts = (
        each.select("words", F.explode(F.concat(F.coalesce("names", F.array().cast("array<string>")), no_name)).alias("genre_name"))
        .select("genre_name", F.explode(F.concat("words", no_word)).alias("word"))
        .groupBy("word", "genre_name").agg(F.count(F.lit(1)).alias("movies"))
    )
    of_word = Window.partitionBy("word")
    everywhere = F.max(F.when(F.col("genre_name").isNull(), F.col("movies")))
    words = counts.withColumn("word_movies", everywhere.over(of_word)).where(F.col("genre_name").isNotNull())
    sizes = words.where(F.col("word").isNull()).select(
        "genre_name", F.col("movies").alias("genre_movies"), F.col("word_movies").alias("all_movies")
    )
    both, group, word, total = (F.col(c) for c in ("movies", "genre_movies", "word_movies", "all_movies"))
    scored = words.where(F.col("word").isNotNull()).join(sizes, "genre_name").where(both * total > group * word)
    order = Window.partitionBy("genre_name").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("score", log_likelihood(both, group, word, total)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= k).select("genre_name", "rank", "word", "movies", "score")
