"""An eight-title list that exercises misses, repeats, shared titles and resets.

Every title, id and body is made up for the test.
"""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import analytics, merge
from reelhouse.plans import ingest
from reelhouse.schemas import (
    CATALOG_SCHEMA,
    GENRES_SCHEMA,
    RATING_RESPONSES_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    TITLE_REQUESTS_SCHEMA,
)

T0 = datetime.datetime(2026, 1, 1)


def hit(i, title, date, genres, popularity):
    h = {"id": i, "title": title, "popularity": popularity, "vote_average": 5.0, "vote_count": 1, "overview": ""}
    if date is not None:
        h["release_date"] = date
    if genres is not None:
        h["genre_ids"] = genres
    return h


SEARCH = [
    {"results": []},
    {"results": [hit(1, "Alpha", "1994-09-23", [18, 80], 10.0), hit(99, "Other", "2000-01-01", [12], 1.0)]},
    {"results": [hit(2, "Beta", "1994-01-01", [18, 18], 20.0)]},
    {"results": [hit(3, "Gamma", "", [28, 4242], 30.0)]},
    {"results": [hit(4, "Twin", "1984-12-14", [878], 4.0)]},
    {"results": [hit(5, "Twin", "2021-09-15", [878, 28], 6.0)]},
    {"results": [{**hit(6, "Delta", None, None, 1.0), "release_date": None}]},
    {"results": [hit(1, "Alpha", "1994-09-23", [18, 80], 13.0)]},
]
RATINGS = [
    {"Response": "False", "Error": "Movie not found!"},
    {"Title": "Alpha", "imdbRating": "9.3", "imdbVotes": "2,900,000", "imdbID": "tt1", "Response": "True"},
    {"Title": "Beta", "imdbRating": "8.1", "imdbVotes": "1,234", "imdbID": "tt2", "Response": "True"},
    {"Title": "GAMMA", "imdbRating": "7.0", "imdbVotes": "10", "imdbID": "tt3", "Response": "True"},
    {"Title": "Twin", "imdbRating": "6.3", "imdbVotes": "100", "imdbID": "tt4", "Response": "True"},
    {"Title": "Twin", "imdbRating": "8.0", "imdbVotes": "200", "imdbID": "tt5", "Response": "True"},
    {"Title": "Delta", "imdbRating": "N/A", "imdbVotes": "N/A", "imdbID": "tt6", "Response": "True"},
    {"Response": "False", "Error": "Movie not found!"},
]
QUERIES = ["Nothing Here", "alpha", "beta", "gamma", "twin", "twin 2021", "delta", "alpha again"]


@pytest.fixture(scope="module")
def fixture(spark):
    at = [T0 + datetime.timedelta(minutes=i) for i in range(8)]
    requests = spark.createDataFrame([(i, q, "w", at[i]) for i, q in enumerate(QUERIES)], TITLE_REQUESTS_SCHEMA)
    search = spark.createDataFrame(
        [(i, QUERIES[i], 1, at[i], 200, json.dumps(b), None) for i, b in enumerate(SEARCH)], SEARCH_RESPONSES_SCHEMA
    )
    rating = spark.createDataFrame(
        [(i, QUERIES[i], 1, at[i], json.dumps(b), None) for i, b in enumerate(RATINGS)], RATING_RESPONSES_SCHEMA
    )
    staged = ingest.stage_lookups(requests, search, rating)
    empty = spark.createDataFrame([], CATALOG_SCHEMA)
    genres = merge.seed_genres(spark.createDataFrame([], GENRES_SCHEMA))
    return staged, empty, genres


def ratings_by_id(catalog):
    return {r.tmdb_id: r.omdb_rating for r in catalog.collect()}


def analyses(catalog, genres):
    rating = [(r.genre_name, r.avg_rating) for r in analytics.avg_rating_by_genre(catalog, genres).orderBy("rank").collect()]
    popularity = [(r.genre_name, r.avg_popularity)
                  for r in analytics.avg_popularity_by_genre(catalog, genres).orderBy("rank").collect()]
    years = sorted(tuple(r) for r in analytics.releases_per_year(catalog).collect())
    return rating, popularity, years


def test_one_batch(spark, scratch, fixture):
    staged, empty, genres = fixture
    store = ingest.open_store(spark, scratch, empty)
    catalog = ingest.backfill(store, staged, 8)
    assert ratings_by_id(catalog) == {1: 9.3, 2: 8.1, 3: None, 4: 8.0, 5: 8.0, 6: None}
    assert 99 not in ratings_by_id(catalog)
    rating, popularity, years = analyses(catalog, genres)
    assert rating == [("Action", 8.0), ("Science Fiction", 8.0), ("Drama", 8.5), ("Crime", 9.3)]
    assert popularity == [("Science Fiction", 5.0), ("Crime", 13.0), ("Drama", 17.67), ("Action", 18.0)]
    assert years == [("1984", 1), ("1994", 2), ("2021", 1)]
    delta = catalog.where(F.col("tmdb_id") == 6).first()
    assert delta.genre_ids == [] and delta.release_date is None and delta.omdb_vote_count is None


def test_two_batches_reset_the_replaced_rating(spark, scratch, fixture):
    staged, empty, genres = fixture
    store = ingest.open_store(spark, scratch, empty)
    catalog = ingest.ingest_all(store, staged, 8, size=7)
    assert ratings_by_id(catalog) == {1: None, 2: 8.1, 3: None, 4: 8.0, 5: 8.0, 6: None}
    rating, popularity, years = analyses(catalog, genres)
    assert rating == [("Action", 8.0), ("Science Fiction", 8.0), ("Drama", 8.1)]
    assert popularity == [("Science Fiction", 5.0), ("Crime", 13.0), ("Drama", 17.67), ("Action", 18.0)]


def test_row_count_cursor_stalls_and_stored_position_finishes(spark, scratch, fixture):
    staged, empty, genres = fixture
    runs = ingest.row_count_runs(staged.hits, 8, 3).orderBy("run").collect()
    assert [r.start for r in runs] == [0, 2, 4, 6]
    assert runs[-1].rows_after == 6
    store = ingest.open_store(spark, scratch, empty)
    starts = []
    while store.stored_position() < 8:
        starts.append(store.stored_position())
        ingest.run_batch(store, staged, 8, 3)
    assert starts == [0, 3, 6] and store.stored_position() == 8
