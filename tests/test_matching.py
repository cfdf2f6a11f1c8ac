"""Ratings matched by title and year, the best movies of a genre and the agreement of both ratings, on small made-up rows."""

import json

import numpy as np
import pytest

from reelhouse.operators.analytics import compare_rating_sources, top_movies_by_genre
from reelhouse.operators.matching import match_ratings_to_movies
from reelhouse.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, GENRES_SCHEMA, RATING_RESPONSES_SCHEMA


def catalog(spark, rows: list[dict]):
    return spark.createDataFrame([[r.get(c) for c in CATALOG_COLUMNS] for r in rows], CATALOG_SCHEMA)


def answers(spark, rows: list[tuple]):
    """Saved answers: title, year, id and rating, in list order."""
    fields = RATING_RESPONSES_SCHEMA.fieldNames()
    bodies = [{"Title": t, "Year": y, "imdbID": i, "imdbRating": r, "imdbVotes": "1,000", "Response": "True"} for t, y, i, r in rows]
    saved = [{"pos": pos, "attempt": 1, "body": json.dumps(b)} for pos, b in enumerate(bodies)]
    return spark.createDataFrame([[r.get(f) for f in fields] for r in saved], RATING_RESPONSES_SCHEMA)


def test_remakes_keep_their_own_ratings(spark):
    movies = catalog(spark, [
        {"tmdb_id": 1, "title": "The Sea", "release_date": "1950-01-01"},
        {"tmdb_id": 2, "title": "the  sea ", "release_date": "1999"},
        {"tmdb_id": 3, "title": "Twin", "release_date": "2000-05-05"},
        {"tmdb_id": 4, "title": "TWIN", "release_date": "2000-07-07"},
        {"tmdb_id": 5, "title": "Caf\u00e9", "release_date": "2001-01-01"},
        {"tmdb_id": 6, "title": "Two Answers", "release_date": "2002-01-01"},
        {"tmdb_id": 7, "title": "Elsewhere", "release_date": "2003-01-01"},
        {"tmdb_id": 8, "title": "Elsewhere Too", "release_date": "2004-01-01"},
        {"tmdb_id": 9, "title": "No Date"},
        {"tmdb_id": 10, "title": "Odd Year", "release_date": "20x0-01-01"},
    ])
    found = match_ratings_to_movies(movies, answers(spark, [
        ("The Sea", "1950", "tt1", "6.0"), ("THE SEA", "1999", "tt2", "7.0"), ("The Sea", "1950", "tt1", "N/A"),
        ("Twin", "2000", "tt3", "5.0"), ("Cafe\u0301", "2001", "tt5", "8.5"),
        ("Two Answers", "2002", "tt6", "1.0"), ("Two answers", "2002", "tt7", "2.0"),
        ("Elsewhere", "2003", "tt8", "3.0"), ("Elsewhere Too", "2004", "tt8", "3.0"),
        ("No Date", None, "tt9", "3.0"), ("Odd Year", "20x0", "tt10", "3.0"),
    ])).collect()
    assert {r.tmdb_id: (r.status, r.imdb_id, r.omdb_rating) for r in found} == {
        1: ("matched", "tt1", None), 2: ("matched", "tt2", 7.0), 3: ("ambiguous", None, None), 4: ("ambiguous", None, None),
        5: ("matched", "tt5", 8.5), 6: ("ambiguous", None, None), 7: ("ambiguous", None, None), 8: ("ambiguous", None, None),
        9: ("none", None, None), 10: ("none", None, None),
    }


def test_best_movies_with_ties_repeated_ids_and_shared_names(spark):
    genres = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], GENRES_SCHEMA)
    movies = catalog(spark, [
        {"tmdb_id": 9, "title": "x", "genre_ids": [2, 1, 1, 2], "omdb_rating": 5.0, "omdb_vote_count": 7},
        {"tmdb_id": 8, "title": "x", "genre_ids": [2, 3, 99], "omdb_rating": 5.0, "omdb_vote_count": 7},
        {"tmdb_id": 7, "title": "x", "genre_ids": [1, 4, None], "omdb_rating": 5.0},
        {"tmdb_id": 6, "title": "x", "genre_ids": [1], "omdb_rating": 6.0},
        {"tmdb_id": 5, "title": "x", "genre_ids": [1], "omdb_rating": float("nan")},
        {"tmdb_id": 4, "title": "x", "genre_ids": [3]},
    ])
    found = sorted((r.genre_name, r.rank, r.tmdb_id) for r in top_movies_by_genre(movies, genres, 3).collect())
    assert found == [("A", 1, 6), ("A", 2, 8), ("A", 3, 9), ("B", 1, 8)]


@pytest.mark.parametrize("added", [0.0, 1000.0])
def test_agreement_does_not_depend_on_a_constant(spark, added):
    genres = spark.createDataFrame([(1, "many"), (2, "one"), (3, "constant")], GENRES_SCHEMA)
    rows = [(1, 2.0, 1.5), (1, 4.0, 3.0), (1, 5.0, 5.5), (1, 7.0, 6.0), (2, 3.0, 4.0), (3, 5.0, 1.0), (3, 5.0, 2.0)]
    movies = catalog(spark, [
        {"tmdb_id": i, "title": "x", "genre_ids": [g], "tmdb_rating": a, "tmdb_vote_count": 3, "omdb_rating": b + added}
        for i, (g, a, b) in enumerate(rows)
    ] + [{"tmdb_id": 99, "title": "x", "genre_ids": [1], "tmdb_rating": 0.0, "tmdb_vote_count": 0, "omdb_rating": 9.0}])
    found = {r.genre_name: (r.pairs, r.mean_difference, r.correlation) for r in compare_rating_sources(movies.repartition(3), genres).collect()}
    assert found == {
        "many": (4, pytest.approx(added - 0.5), pytest.approx(np.corrcoef(*zip(*[r[1:] for r in rows[:4]]))[0, 1])), "one": (1, pytest.approx(added + 1.0), None),
        "constant": (2, pytest.approx(added - 3.5), None),
    }
