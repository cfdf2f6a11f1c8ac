"""Lookups of titles in the search and rating services, as a distributed fetch.

A source answers a table of distinct titles with a table of attempts. ``live``
makes one of a fetch function, ``saved_answers`` one of responses saved earlier.

The fetch itself is a caller-supplied function ``fetch(title) -> (status,
body)``; it may raise. Each distinct title is fetched once, in parallel
tasks whose number caps the load on the service, and the answers are joined
back to every list position that asked for the title. Failures become rows
with ``error`` set and are retried up to ``max_attempts`` times, so nothing
is lost and a later run can fetch only what failed.

Credentials live inside the fetch function (see ``http_fetcher``) and never
enter a column.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], tuple[int | None, str | None]]
Source = Callable[[DataFrame], DataFrame]

FETCHED_SCHEMA = (
    "query_title string, attempt int, fetched_at timestamp, status int, body string, error string"
)


def http_fetcher(prefix: str, key_param: str | None = None, key: str | None = None,
                 timeout: float = 10.0) -> Fetch:
    """A fetch function for ``prefix + form-encoded title``.

    The key is appended when the request is sent, so it never appears in the
    data. HTTP errors raise, which the lookup records as a failed attempt.
    """

    def fetch(title: str) -> tuple[int | None, str | None]:
        url = prefix + urllib.parse.quote_plus(title, safe="-_.*")
        if key_param and key:
            url += f"&{key_param}={urllib.parse.quote_plus(key)}"
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return fetch


def _fetch_partitions(fetch: Fetch, max_attempts: int, backoff_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for title in batch["query_title"]:
                for attempt in range(1, max_attempts + 1):
                    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                    try:
                        status, body = fetch(title)
                        rows.append((title, attempt, fetched_at, status, body, None))
                        break
                    except Exception as exc:  # every failure is kept as a row
                        rows.append((title, attempt, fetched_at, None, None, f"{type(exc).__name__}: {exc}"))
                        if attempt < max_attempts:
                            time.sleep(backoff_seconds * attempt)
            yield pd.DataFrame(
                rows, columns=["query_title", "attempt", "fetched_at", "status", "body", "error"]
            )

    return run


def fetch_titles(
    titles: DataFrame,
    fetch: Fetch,
    parallelism: int = 8,
    max_attempts: int = 2,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """One row per fetch attempt for each row of ``titles`` (column ``query_title``).

    ``parallelism`` is the number of concurrent tasks, hence the most
    requests in flight against the service.
    """
    return titles.select("query_title").repartition(parallelism).mapInPandas(
        _fetch_partitions(fetch, max_attempts, backoff_seconds), FETCHED_SCHEMA
    )


def live(fetch: Fetch, parallelism: int = 8, max_attempts: int = 2, backoff_seconds: float = 1.0) -> Source:
    """A source that asks ``fetch`` for each title (see ``fetch_titles``)."""
    return lambda titles: fetch_titles(titles, fetch, parallelism, max_attempts, backoff_seconds)


def saved_answers(responses: DataFrame) -> Source:
    """A source that answers each title as ``responses`` did, without a service.

    Of the error-free responses to exactly that title, the one with the highest
    position, then attempt, counts. Other titles fail. It is a join, so the saved
    responses may be of any size.
    """
    newest = responses.where(F.col("error").isNull() & F.col("query_title").isNotNull()).groupBy("query_title").agg(
        F.max_by(F.struct("fetched_at", "body"), F.struct("pos", "attempt")).alias("saved")
    )
    error = F.when(F.col("saved").isNull(), F.lit("no saved answer"))

    def answer(titles: DataFrame) -> DataFrame:
        return titles.select("query_title").join(newest, "query_title", "left").select(
            "query_title", F.lit(1).alias("attempt"), F.coalesce("saved.fetched_at", F.current_timestamp()).alias("fetched_at"),
            F.lit(None).cast("int").alias("status"), "saved.body", error.alias("error"),
        )

    return answer


def lookup_positions(
    title_requests: DataFrame,
    fetch: Fetch,
    parallelism: int = 8,
    max_attempts: int = 2,
    backoff_seconds: float = 1.0,
    land_dir: str | None = None,
) -> DataFrame:
    """``answer_positions`` with a live source."""
    return answer_positions(title_requests, live(fetch, parallelism, max_attempts, backoff_seconds), land_dir)


def answer_positions(title_requests: DataFrame, source: Source, land_dir: str | None = None) -> DataFrame:
    """Ask ``source`` for each distinct non-NULL title once and attach the attempts to its positions.

    With ``land_dir`` the raw answers are written there before anything
    else reads them. Fetching is not repeatable, so landing them first means
    a recomputed task downstream reads the same answers instead of fetching
    again.

    The result has the layout of the saved response tables: ``pos``,
    ``query_title``, ``attempt``, ``fetched_at``, ``status``, ``body``,
    ``error``. A position with a NULL title is never sent and keeps one row
    with ``error`` explaining why.
    """
    distinct = title_requests.where(F.col("query_title").isNotNull()).select("query_title").distinct()
    fetched = source(distinct)
    if land_dir is not None:
        fetched.write.mode("errorifexists").parquet(land_dir)
        fetched = title_requests.sparkSession.read.schema(FETCHED_SCHEMA).parquet(land_dir)
    asked = title_requests.where(F.col("query_title").isNotNull()).select("pos", "query_title")
    answered = asked.join(fetched, "query_title").select(
        "pos", "query_title", "attempt", "fetched_at", "status", "body", "error"
    )
    unsent = title_requests.where(F.col("query_title").isNull()).select(
        "pos",
        "query_title",
        F.lit(1).alias("attempt"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"),
        F.lit("no title to look up").alias("error"),
    )
    return answered.unionByName(unsent)
