"""Saved lookup responses: choose an attempt, decode, classify, validate.

Each source has one row per fetch attempt (``pos``, ``attempt``,
``fetched_at``, ``body``, ``error``). Bodies are decoded with explicit schemas
where they are read, so that a shuffle moves a few typed fields and never a body,
unless the result has bodies. Then retries and redelivered copies are
collapsed per position. All choices are made by aggregation, so copies of one
position are folded map-side before they reach a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json import is_json, is_json_object, json_keys
from reelhouse.functions.numbers import parse_rating, parse_vote_count
from reelhouse.schemas import RATING_BODY_SCHEMA, SEARCH_BODY_SCHEMA

RESPONSE_COLUMNS = ["pos", "query_title", "attempt", "fetched_at", "body", "error"]


def _attempt_rank(fields: list[str]) -> Column:
    """Orders a position's attempts: the greatest is the one to use.

    Error-free beats failed, then the highest attempt, then the latest fetch;
    a NULL attempt or fetch time ranks below any value. The remaining columns
    only break exact ties, so the choice is deterministic.
    """
    return F.struct(
        F.col("error").isNull().alias("ok"),
        F.col("attempt").alias("attempt_rank"),
        F.col("fetched_at").alias("fetched_rank"),
        F.struct(*fields).alias("row"),
    )


def choose_attempt(
    responses: DataFrame,
    usable_only: bool = True,
    count_attempts: bool = False,
    count_rows: bool = False,
    fields: list[str] = RESPONSE_COLUMNS,
) -> DataFrame:
    """One row per ``pos``: the ``fields`` of its latest error-free attempt.

    With ``usable_only=False`` a position whose attempts all failed keeps its
    latest failed attempt. ``count_attempts`` adds ``attempts``, the number of
    distinct attempt numbers seen, so identical redelivered rows count once;
    ``count_rows`` adds ``rows``, every saved row of the position.

    The choice is a maximum in a ``groupBy``, not a window: partial
    aggregation folds redelivered copies inside each map task, so a position
    with a huge number of copies ships one row per task through the shuffle.
    """
    rows = responses
    if usable_only:
        rows = rows.where(F.col("error").isNull())
    aggs = [F.max(_attempt_rank(fields)).alias("_best")]
    extra = []
    if count_attempts:
        aggs.append(F.count_distinct("attempt").alias("attempts"))
        extra.append("attempts")
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
        extra.append("rows")
    best = rows.groupBy("pos").agg(*aggs)
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in fields], *extra)


def decode_search(responses: DataFrame) -> DataFrame:
    """Adds ``kind``, ``n_results`` and ``hit`` (element 0 of ``results``).

    ``kind`` is failed, not_json, no_results_key, null_results, empty_results
    or hits. Keys the catalog does not use are ignored.
    """
    keys = json_keys(F.col("body"))
    results = F.from_json("body", SEARCH_BODY_SCHEMA)["results"]
    kind = (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(keys.isNull(), F.lit("not_json"))
        .when(~F.array_contains(keys, "results"), F.lit("no_results_key"))
        .when(F.col("_results").isNull(), F.lit("null_results"))
        .when(F.size("_results") == 0, F.lit("empty_results"))
        .otherwise(F.lit("hits"))
    )
    return (
        responses.withColumn("_results", results)
        .withColumn("kind", kind)
        .withColumn(
            "n_results",
            F.when(F.col("kind").isin("hits", "empty_results"), F.size("_results")),
        )
        .withColumn("hit", F.get("_results", 0))
        .drop("_results")
    )


def chosen_search(search_responses: DataFrame, usable_only: bool = True) -> DataFrame:
    """The decoded search attempt that each position should use (see ``choose_attempt``), without its body."""
    fields = ["pos", "query_title", "error", "kind", "n_results", "hit"]
    return choose_attempt(decode_search(search_responses), usable_only, fields=fields)


def classify_search_bodies(search_responses: DataFrame) -> DataFrame:
    """Per position: how its chosen search response reads."""
    return chosen_search(search_responses, usable_only=False).select("pos", "kind", "n_results")


def hit_fields(hit: Column) -> list[Column]:
    """Catalog search columns from one search hit; absent genre lists become []."""
    return [
        hit["id"].alias("tmdb_id"),
        hit["title"].alias("title"),
        hit["release_date"].alias("release_date"),
        hit["overview"].alias("overview"),
        F.coalesce(hit["genre_ids"], F.array().cast("array<int>")).alias("genre_ids"),
        hit["vote_average"].alias("tmdb_rating"),
        hit["vote_count"].alias("tmdb_vote_count"),
        hit["popularity"].alias("tmdb_popularity"),
    ]


def search_hits(search_responses: DataFrame) -> DataFrame:
    """One candidate catalog row per position whose usable response has hits.

    The first hit is taken in the source's order, with no check that it is the
    movie asked for. Rows lacking id or title are kept; ``valid_search_hits``
    drops them.
    """
    decoded = chosen_search(search_responses)
    return decoded.where(F.col("kind") == "hits").select("pos", *hit_fields(F.col("hit")))


def valid_search_hits(search_responses: DataFrame) -> DataFrame:
    """``search_hits`` that can enter the catalog: id and title present."""
    return search_hits(search_responses).where(
        F.col("tmdb_id").isNotNull() & F.col("title").isNotNull()
    )


def decode_rating(responses: DataFrame) -> DataFrame:
    """Adds ``parsed`` (body is a JSON object), ``miss`` and the typed fields."""
    body = F.from_json("body", RATING_BODY_SCHEMA)
    return (
        responses.withColumn("_b", body)
        .withColumn("parsed", is_json_object(F.col("body")))
        .withColumn("miss", F.col("_b.Response").eqNullSafe(F.lit("False")))
        .withColumn("title", F.col("_b.Title"))
        .withColumn("year", F.col("_b.Year"))
        .withColumn("imdb_id", F.col("_b.imdbID"))
        .withColumn("raw_rating", F.col("_b.imdbRating"))
        .withColumn("raw_votes", F.col("_b.imdbVotes"))
        .withColumn("omdb_rating", parse_rating(F.col("raw_rating")))
        .withColumn("omdb_vote_count", parse_vote_count(F.col("raw_votes")))
        .drop("_b")
    )


def chosen_rating(rating_responses: DataFrame, usable_only: bool = True) -> DataFrame:
    """The decoded rating attempt that each position should use (see ``choose_attempt``), without its body."""
    fields = ["pos", "query_title", "error", "parsed", "miss", "title", "year", "imdb_id", "omdb_rating", "omdb_vote_count"]
    return choose_attempt(decode_rating(rating_responses), usable_only, fields=fields)


def rating_hits(rating_responses: DataFrame) -> DataFrame:
    """Typed rating fields per position, keyed by the title the source returned.

    Unreadable bodies and explicit misses (``Response`` exactly "False") give
    no row; a body without ``Response`` is kept.
    """
    decoded = chosen_rating(rating_responses)
    return decoded.where(F.col("parsed") & ~F.col("miss")).select(
        "pos", "title", "imdb_id", "omdb_rating", "omdb_vote_count"
    )


def search_outcome() -> Column:
    """Outcome of a decoded search row: fetch_failed, not_json, no_results, missing_id, missing_title or hit."""
    hit = F.col("hit")
    return (
        F.when(F.col("kind") == "failed", F.lit("fetch_failed"))
        .when(F.col("kind") == "not_json", F.lit("not_json"))
        .when(F.col("kind") != "hits", F.lit("no_results"))
        .when(hit["id"].isNull(), F.lit("missing_id"))
        .when(hit["title"].isNull(), F.lit("missing_title"))
        .otherwise(F.lit("hit"))
    )


def rating_outcome() -> Column:
    """Outcome of a decoded rating row: fetch_failed, not_json, miss or found."""
    return (
        F.when(F.col("error").isNotNull(), F.lit("fetch_failed"))
        .when(~F.col("parsed"), F.lit("not_json"))
        .when(F.col("miss"), F.lit("miss"))
        .otherwise(F.lit("found"))
    )


def response_outcomes(search_responses: DataFrame, rating_responses: DataFrame) -> DataFrame:
    """Exactly one outcome per (source, pos) from its chosen attempt."""
    search = chosen_search(search_responses, usable_only=False).select(
        F.lit("search").alias("source"), "pos", "query_title", search_outcome().alias("outcome")
    )
    rating = chosen_rating(rating_responses, usable_only=False).select(
        F.lit("rating").alias("source"), "pos", "query_title", rating_outcome().alias("outcome")
    )
    return search.unionByName(rating)


REJECT_OUTCOMES = ("fetch_failed", "not_json", "missing_id", "missing_title")


def reject_invalid_responses(search_responses: DataFrame, rating_responses: DataFrame) -> DataFrame:
    """Responses that cannot enter the catalog, one reason each.

    Misses are answers, not rejections. Rejection happens per position,
    before any deduplication by movie id.
    """
    outcomes = response_outcomes(search_responses, rating_responses)
    return outcomes.where(F.col("outcome").isin(*REJECT_OUTCOMES)).select(
        "source", "pos", "query_title", F.col("outcome").alias("reject_reason")
    )


def reject_summary(search_responses: DataFrame, rating_responses: DataFrame) -> DataFrame:
    """Positions per (source, outcome); per source they sum to its positions."""
    return (
        response_outcomes(search_responses, rating_responses)
        .groupBy("source", "outcome")
        .agg(F.count(F.lit(1)).alias("positions"))
    )


def stage_responses(title_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every list position with the one saved response to use, or its failure."""
    chosen = choose_attempt(responses, usable_only=False, count_attempts=True).select(
        "pos", "body", "error", "attempts"
    )
    return title_requests.select("pos", "query_title").join(chosen, "pos", "left").select(
        "pos",
        "query_title",
        "body",
        "error",
        F.coalesce(F.col("attempts").cast("long"), F.lit(0).cast("long")).alias("attempts"),
    )


def dedupe_response_attempts(search_responses: DataFrame, rating_responses: DataFrame) -> DataFrame:
    """Per (source, pos): the attempt to use, and how many redelivered copies there were."""

    def one(source: str, responses: DataFrame) -> DataFrame:
        chosen = choose_attempt(responses, usable_only=False, count_attempts=True, count_rows=True)
        return chosen.select(
            F.lit(source).alias("source"),
            "pos",
            "attempt",
            "fetched_at",
            "body",
            "error",
            (F.col("rows") - F.col("attempts")).alias("duplicates"),
        )

    return one("search", search_responses).unionByName(one("rating", rating_responses))


def failed_lookups_to_retry(
    title_requests: DataFrame, search_responses: DataFrame, rating_responses: DataFrame
) -> DataFrame:
    """List positions whose lookup must be fetched again, per source.

    A position needs a retry when no error-free attempt has a body that
    parses as JSON. Misses are answers, not retries. One aggregation per
    source keyed by ``pos`` gives the reason and the last error text.
    """
    requests = title_requests.select("pos", "query_title")

    def one(source: str, responses: DataFrame) -> DataFrame:
        ok = F.col("error").isNull()
        state = responses.groupBy("pos").agg(
            F.max(ok & is_json(F.col("body"))).alias("_usable"),
            F.max(ok).alias("_any_ok"),
            F.max_by(F.col("error"), F.when(~ok, F.struct("attempt", "fetched_at"))).alias("last_error"),
        )
        reason = (
            F.when(F.col("_usable").isNull(), F.lit("never_fetched"))
            .when(~F.col("_any_ok"), F.lit("all_failed"))
            .when(~F.col("_usable"), F.lit("not_json"))
        )
        return (
            requests.join(state, "pos", "left")
            .select(F.lit(source).alias("source"), "pos", "query_title", reason.alias("reason"), "last_error")
            .where(F.col("reason").isNotNull())
        )

    return one("search", search_responses).unionByName(one("rating", rating_responses))


def lookup_retry_plan(
    title_requests: DataFrame, search_responses: DataFrame, rating_responses: DataFrame
) -> DataFrame:
    """Per source, the distinct titles to fetch again, so a retry run sends each once.

    Built on ``failed_lookups_to_retry``; positions without a title cannot
    be looked up and are left out. ``positions`` counts the list positions
    the answer will serve; ``first_pos`` is the earliest of them.
    """
    retry = failed_lookups_to_retry(title_requests, search_responses, rating_responses)
    return (
        retry.where(F.col("query_title").isNotNull())
        .groupBy("source", "query_title")
        .agg(F.count(F.lit(1)).alias("positions"), F.min("pos").alias("first_pos"))
    )
