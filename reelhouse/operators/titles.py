"""Operators on the ordered title list: batching, deduplication, request URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import form_encode, normalize_title

# Relative standard deviation of the HyperLogLog++ sketch used to size lists.
APPROX_DISTINCT_RSD = 0.01


def slice_titles(title_requests: DataFrame, start: int = 0, size: int = 25) -> DataFrame:
    """Positions ``start <= pos < start + size``; fewer near the end of the list.

    A plain range filter on ``pos``, pushed down to the parquet scan.
    """
    return title_requests.where(
        (F.col("pos") >= F.lit(start)) & (F.col("pos") < F.lit(start + size))
    ).select("pos", "query_title")


def distinct_lookup_titles(title_requests: DataFrame) -> DataFrame:
    """One row per exact non-NULL title, so each costly lookup runs once."""
    return (
        title_requests.where(F.col("query_title").isNotNull())
        .groupBy("query_title")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )


def normalized_lookup(texts: DataFrame, column: str = "raw") -> DataFrame:
    """``(raw, norm)`` for each distinct non-NULL text in ``column``.

    ``norm`` is NFC, lower case, trimmed, with white-space runs collapsed.
    The Unicode step is a pandas UDF, so it runs once per distinct text
    rather than once per row.
    """
    distinct = texts.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", normalize_title(F.col("raw")).alias("norm"))


def normalized_title_groups(title_requests: DataFrame) -> DataFrame:
    """Titles that differ only by case, spacing or Unicode form, grouped.

    Positions are first counted per exact title (partial aggregation absorbs
    a title held by a large share of the list), then each distinct title is
    normalised once, on the already aggregated rows, and regrouped.
    """
    per_title = (
        title_requests.where(F.col("query_title").isNotNull())
        .groupBy("query_title")
        .agg(F.count(F.lit(1)).alias("_positions"))
    )
    return (
        per_title.select("_positions", normalize_title(F.col("query_title")).alias("norm"))
        .where(F.col("norm") != "")
        .groupBy(F.col("norm").alias("norm_title"))
        .agg(
            F.sum("_positions").cast("long").alias("positions"),
            F.count(F.lit(1)).alias("variants"),
        )
    )


def build_request_urls(
    title_requests: DataFrame, search_prefix: str, rating_prefix: str
) -> DataFrame:
    """Both lookup URLs per position, with the title form-encoded.

    Prefixes end just before the title value. Credentials are never placed in
    the data; the fetch function adds them when it sends the request.
    """
    encoded = form_encode(F.col("query_title"))
    return title_requests.select(
        "pos",
        F.concat(F.lit(search_prefix), encoded).alias("search_url"),
        F.concat(F.lit(rating_prefix), encoded).alias("rating_url"),
    )


def approx_distinct_query_titles(title_requests: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per watch list: an estimate of distinct titles, and the exact request count.

    HyperLogLog++ keeps a fixed-size sketch per list, so the cost does not
    grow with the number of distinct titles; repeated rows never change it.
    """
    return title_requests.groupBy("list_name").agg(
        F.approx_count_distinct("query_title", rsd).alias("distinct_titles"),
        F.count(F.lit(1)).alias("requests"),
    )
