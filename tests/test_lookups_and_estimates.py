"""Distributed lookups with a made-up in-process service, and the distinct-title estimate."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import titles
from reelhouse.plans import jobs
from reelhouse.schemas import TITLE_REQUESTS_SCHEMA
from reelhouse.sources.lookups import live, lookup_positions, saved_answers
from reelhouse.sources.tables import read_table

T0 = datetime.datetime(2026, 1, 1)


def test_each_title_is_fetched_once_and_failures_are_retried(spark, scratch):
    requests = spark.createDataFrame(
        [(0, "A", "w", T0), (1, "A", "w", T0), (2, "boom", "w", T0), (3, None, "w", T0), (4, "always", "w", T0)],
        TITLE_REQUESTS_SCHEMA,
    )

    def fetch(title):
        # A made-up service: "boom" fails once per task attempt, "always" never answers.
        import json

        if title == "always":
            raise ConnectionError("made-up outage")
        if title == "boom" and not getattr(fetch, "failed", False):
            fetch.failed = True
            raise TimeoutError("made-up timeout")
        return 200, json.dumps({"echo": title})

    got = lookup_positions(requests, fetch, parallelism=2, max_attempts=2, backoff_seconds=0.0,
                           land_dir=f"{scratch}/answers")
    rows = sorted((r.pos, r.attempt, r.status, r.error is None) for r in got.collect())
    assert rows == [
        (0, 1, 200, True), (1, 1, 200, True),
        (2, 1, None, False), (2, 2, 200, True),
        (3, 1, None, False),
        (4, 1, None, False), (4, 2, None, False),
    ]
    assert "api_key" not in " ".join(got.columns)


def test_distinct_title_estimate_is_within_five_percent(spark, data_root):
    requests = read_table(spark, f"{data_root}/sf0.01", "title_requests")
    estimate = {r.list_name: (r.distinct_titles, r.requests) for r in titles.approx_distinct_query_titles(requests).collect()}
    exact = requests.groupBy("list_name").agg(
        F.count_distinct("query_title").alias("d"), F.count(F.lit(1)).alias("n")
    ).collect()
    for r in exact:
        got, n = estimate[r.list_name]
        assert n == r.n
        assert abs(got - r.d) <= 0.05 * r.d
    doubled = titles.approx_distinct_query_titles(requests.unionByName(requests))
    assert {r.list_name: r.distinct_titles for r in doubled.collect()} == {k: v[0] for k, v in estimate.items()}


def test_a_json_file_of_titles_becomes_a_catalog(spark, scratch):
    # Titles and answers are made up for the test.
    def search(title):
        hits = {"Alpha": [{"id": 1, "title": "Alpha", "genre_ids": [18]}], "Beta": [{"id": 2, "title": "Beta"}]}
        return 200, json.dumps({"results": hits.get(title, [])})

    def rating(title):
        known = {"Title": title, "imdbRating": "7.5", "Response": "True"}
        return 200, json.dumps(known if title == "Alpha" else {"Response": "False"})

    Path(scratch, "titles.json").write_text('["Alpha",\n "Beta", null, "Gamma", "Alpha"]')
    movies = jobs.catalog_from_title_file(spark, f"{scratch}/titles.json", live(search, 2), live(rating, 2), f"{scratch}/store")
    assert sorted((m.tmdb_id, m.title, m.omdb_rating) for m in movies.collect()) == [(1, "Alpha", 7.5), (2, "Beta", None)]


def test_a_title_file_is_read_once(spark, scratch):
    """Made-up answers from a source that replaces the file before it answers: the job has read it by then."""
    path = Path(scratch, "titles.json")
    path.write_text('["Alpha", "Beta"]')

    def search(titles):
        path.write_text('["Gamma"]')
        body = F.to_json(F.struct(F.array(F.struct(F.crc32("query_title").alias("id"), F.col("query_title").alias("title"))).alias("results")))
        return titles.selectExpr("query_title", "1 AS attempt", "now() AS fetched_at", "200 AS status").select("*", body.alias("body"), F.lit(None).cast("string").alias("error"))

    movies = jobs.catalog_from_title_file(spark, str(path), search, live(lambda title: (200, '{"Response": "False"}'), 2), f"{scratch}/store")
    assert sorted(m.title for m in movies.collect()) == ["Alpha", "Beta"]


def test_saved_answers_stand_in_for_a_service(spark):
    """Responses made up for the test: of several to one title, the last counts."""
    saved = spark.createDataFrame(
        [(0, "a", 1, T0, "old", None), (5, "a", 1, T0, "new", None), (5, "a", 2, T0, None, "failed"), (6, "A", 1, T0, "other", None)],
        "pos long, query_title string, attempt int, fetched_at timestamp, body string, error string",
    )
    asked = spark.createDataFrame([("a",), ("b",)], "query_title string")
    found = saved_answers(saved)(asked).collect()
    assert sorted((r.query_title, r.body, r.error) for r in found) == [("a", "new", None), ("b", None, "no saved answer")]
