"""Edge cases of the catalog rules, on small rows built here.

All titles, ids and response bodies below are made up for the tests.
"""

import datetime
import json

from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_rating, parse_vote_count
from reelhouse.operators import analytics, audits, merge, responses, titles
from reelhouse.schemas import (
    CATALOG_SCHEMA,
    GENRES_SCHEMA,
    RATING_RESPONSES_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    TITLE_REQUESTS_SCHEMA,
)

T0 = datetime.datetime(2026, 1, 1)


def movie(tmdb_id, title, genre_ids=(18,), rating=None, popularity=None, date="2000-01-01", imdb=None):
    return (tmdb_id, title, date, "", list(genre_ids) if genre_ids is not None else None,
            None, None, popularity, imdb, rating, None)


def movies_df(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def genres_df(spark, rows):
    return spark.createDataFrame(rows, GENRES_SCHEMA)


def search_body(*hits):
    return json.dumps({"page": 1, "results": list(hits)})


def hit(i, title, **extra):
    return {"id": i, "title": title, "genre_ids": [18], "popularity": 1.0, "vote_average": 5.0,
            "vote_count": 3, "release_date": "2001-02-03", "overview": "x", **extra}


def search_df(spark, rows):
    out = [(pos, q, attempt, T0 + datetime.timedelta(seconds=pos * 10 + attempt), 200 if err is None else None,
            body, err) for pos, q, attempt, body, err in rows]
    return spark.createDataFrame(out, SEARCH_RESPONSES_SCHEMA)


def rating_df(spark, rows):
    out = [(pos, q, attempt, T0 + datetime.timedelta(seconds=pos * 10 + attempt), body, err)
           for pos, q, attempt, body, err in rows]
    return spark.createDataFrame(out, RATING_RESPONSES_SCHEMA)


def rating_body(title, rating="7.0", votes="1,234", imdb="tt1", response="True"):
    body = {"Title": title, "imdbRating": rating, "imdbVotes": votes, "imdbID": imdb}
    if response is not None:
        body["Response"] = response
    return json.dumps(body)


def test_first_hit_is_taken_without_resemblance_check(spark):
    rows = [(0, "alpha", 1, search_body(hit(1, "Something Else"), hit(2, "alpha")), None)]
    got = responses.search_hits(search_df(spark, rows)).collect()
    assert [(r.pos, r.tmdb_id, r.title) for r in got] == [(0, 1, "Something Else")]


def test_bodies_are_classified_and_failed_attempts_fall_back(spark):
    rows = [
        (0, "a", 1, "<html>oops</html>", None),
        (1, "b", 1, json.dumps({"status_code": 7}), None),
        (2, "c", 1, json.dumps({"results": None}), None),
        (3, "d", 1, json.dumps({"results": []}), None),
        (4, "e", 1, search_body(hit(5, "e")), None),
        (5, "f", 1, None, "timeout"),
        (6, "g", 1, search_body(hit(6, "g")), None),
        (6, "g", 2, None, "timeout"),
        (7, "h", 1, '{"results": [{"id": 1', None),
        (8, "i", 1, search_body(hit(7, "i")) + " trailing", None),
    ]
    got = {r.pos: (r.kind, r.n_results) for r in responses.classify_search_bodies(search_df(spark, rows)).collect()}
    assert got == {0: ("not_json", None), 1: ("no_results_key", None), 2: ("null_results", None),
                   3: ("empty_results", 0), 4: ("hits", 1), 5: ("failed", None), 6: ("hits", 1),
                   7: ("not_json", None), 8: ("not_json", None)}


def test_upsert_replaces_whole_row_and_resets_rating(spark):
    movies = movies_df(spark, [movie(1, "Old", rating=8.0, imdb="tt9"), movie(2, "Keep", rating=6.0)])
    hits = responses.valid_search_hits(search_df(spark, [
        (0, "new", 1, search_body(hit(1, "New A")), None),
        (3, "new", 1, search_body(hit(1, "New B", genre_ids=None)), None),
        (4, "x", 1, search_body(hit(3, "Third", genre_ids=[28, 28])), None),
    ]))
    out = {r.tmdb_id: r for r in merge.upsert_movies(movies, hits).collect()}
    assert out[1].title == "New B" and out[1].genre_ids == [] and out[1].omdb_rating is None
    assert out[1].imdb_id is None
    assert out[2].omdb_rating == 6.0
    assert out[3].genre_ids == [28, 28]
    again = merge.upsert_movies(merge.upsert_movies(movies, hits), hits)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_missing_response_flag_passes_and_false_is_a_miss(spark):
    rows = [
        (0, "a", 1, rating_body("A", response=None), None),
        (1, "b", 1, rating_body("B", response="False"), None),
        (2, "c", 1, rating_body("C", response="false"), None),
        (3, "d", 1, "<html/>", None),
    ]
    got = sorted(r.pos for r in responses.rating_hits(rating_df(spark, rows)).collect())
    assert got == [0, 2]


def test_rating_numbers_parse_strictly(spark):
    df = spark.createDataFrame(
        [("7.5", "1,234"), ("N/A", "N/A"), ("", ""), ("NaN", "12.5"), (" 7.1", "1,2,3"), ("7.1\n", "1,234\n"), (None, None)],
        "r string, v string",
    )
    got = [tuple(x) for x in df.select(parse_rating(F.col("r")), parse_vote_count(F.col("v"))).collect()]
    assert got == [(7.5, 1234), (None, None), (None, None), (None, None), (None, 123), (None, None), (None, None)]


def test_enrich_matches_exact_title_and_overwrites_with_nulls(spark):
    movies = movies_df(spark, [
        movie(1, "Twin", rating=5.0, imdb="tt5"), movie(2, "Twin"), movie(3, "twin", rating=4.0),
        movie(4, "Other", rating=3.0),
    ])
    ratings = responses.rating_hits(rating_df(spark, [
        (0, "Twin", 1, rating_body("Twin", rating="9.0", imdb="tt0"), None),
        (5, "Twin", 1, rating_body("Twin", rating="N/A", votes="N/A", imdb="tt7"), None),
        (6, "Nobody", 1, rating_body("Nobody", rating="1.0"), None),
    ]))
    out = {r.tmdb_id: r for r in merge.enrich_by_title(movies, ratings).collect()}
    assert len(out) == 4
    assert (out[1].imdb_id, out[1].omdb_rating, out[1].omdb_vote_count) == ("tt7", None, None)
    assert (out[2].imdb_id, out[2].omdb_rating) == ("tt7", None)
    assert out[3].omdb_rating == 4.0 and out[4].omdb_rating == 3.0


def test_genre_means_count_repeats_merge_names_and_round_half_up(spark):
    movies = movies_df(spark, [
        movie(1, "a", genre_ids=[18, 18], rating=8.07),
        movie(2, "b", genre_ids=[9001], rating=8.08),
        movie(3, "c", genre_ids=[77777], rating=1.0),
        movie(4, "d", genre_ids=[35], rating=None),
        movie(5, "e", genre_ids=[10772], rating=2.0),
        movie(6, "f", genre_ids=None, rating=2.0),
    ])
    genres = genres_df(spark, [(18, "Drama"), (9001, "Drama"), (35, "Comedy"), (10772, None)])
    got = [tuple(r) for r in analytics.avg_rating_by_genre(movies, genres).collect()]
    # (8.07 + 8.07 + 8.08) / 3 = 8.0733..; Comedy has no rating and no row.
    assert got == [("Drama", 8.07, 1)]
    exact = movies_df(spark, [movie(1, "a", genre_ids=[18], rating=8.07), movie(2, "b", genre_ids=[18], rating=8.08)])
    assert analytics.avg_rating_by_genre(exact, genres).first().avg_rating == 8.08


def test_genre_means_of_fine_huge_and_missing_values(spark):
    genres = genres_df(spark, [(1, "Fine"), (2, "Half"), (3, "Huge"), (4, "Gap"), (5, "None"), (6, "Below")])
    movies = movies_df(spark, [
        movie(1, "a", [1], popularity=0.0049999), movie(2, "b", [2], popularity=0.005),
        movie(3, "c", [3], popularity=1e17), movie(4, "d", [4], popularity=2.0),
        movie(5, "e", [4, 5], popularity=float("nan")), movie(6, "f", [6], popularity=-0.005),
    ])
    expected = [("Below", -0.01, 1), ("Fine", 0.0, 2), ("Half", 0.01, 3), ("Gap", 2.0, 4), ("Huge", 1e17, 5)]
    found = analytics.avg_popularity_by_genre(movies, genres).select("genre_name", "avg_popularity", "rank")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == expected
    summary = {r.genre_name: r.avg_popularity for r in analytics.genre_summary(movies, genres).collect()}
    assert summary == {name: mean for name, mean, _ in expected} | {"None": None}


def test_genre_ranks_follow_unrounded_mean_then_name(spark):
    movies = movies_df(spark, [
        movie(1, "a", genre_ids=[1], popularity=2.004), movie(2, "b", genre_ids=[2], popularity=2.001),
        movie(3, "c", genre_ids=[3], popularity=2.001),
    ])
    genres = genres_df(spark, [(1, "A"), (2, "C"), (3, "B")])
    got = [(r.genre_name, r.rank) for r in analytics.avg_popularity_by_genre(movies, genres).orderBy("rank").collect()]
    assert got == [("B", 1), ("C", 2), ("A", 3)]


def test_years_are_unvalidated_text(spark):
    movies = movies_df(spark, [
        movie(1, "a", date="1999-05-01"), movie(2, "b", date="1999"), movie(3, "c", date="TBA"),
        movie(4, "d", date=""), movie(5, "e", date=None), movie(6, "f", date="-12"),
    ])
    got = sorted(tuple(r) for r in analytics.releases_per_year(movies).collect())
    assert got == [("1999", 2), ("TBA", 1)]
    invalid = sorted(tuple(r) for r in audits.invalid_release_years(movies).collect())
    assert invalid == [("", 2, 4), ("TBA", 1, 3)]


def test_missing_genre_audit(spark):
    movies = movies_df(spark, [movie(1, "a", genre_ids=None), movie(2, "b", genre_ids=[]), movie(3, "c", genre_ids=[4242])])
    got = sorted(tuple(r) for r in audits.audit_missing_genres(movies).collect())
    assert got == [(1, "missing"), (2, "empty")]


def test_request_urls_are_form_encoded(spark):
    requests = spark.createDataFrame([(0, "Fast & Furious #1 é", "w", T0), (1, None, "w", T0)], TITLE_REQUESTS_SCHEMA)
    got = {r.pos: r for r in titles.build_request_urls(requests, "S?q=", "R?t=").collect()}
    assert got[0].search_url == "S?q=Fast+%26+Furious+%231+%C3%A9"
    assert got[0].rating_url == "R?t=Fast+%26+Furious+%231+%C3%A9"
    assert got[1].search_url is None


def test_title_normalisation_groups_case_space_and_unicode(spark):
    decomposed = "Cafe\u0301"
    requests = spark.createDataFrame(
        [(0, "Café", "w", T0), (1, decomposed, "w", T0), (2, "\tcafé  ", "w", T0), (3, "  ", "w", T0),
         (4, None, "w", T0), (5, "Other  Film", "w", T0), (6, "J\u030c", "w", T0), (7, "\u01f0", "w", T0)],
        TITLE_REQUESTS_SCHEMA,
    )
    got = sorted(tuple(r) for r in titles.normalized_title_groups(requests).collect())
    assert got == [("café", 3, 3), ("other film", 1, 1), ("\u01f0", 2, 2)]


def test_seed_genres_is_repeatable_and_keeps_other_ids(spark):
    genres = genres_df(spark, [(35, "comedy "), (4242, "Experimental"), (10772, None)])
    once = merge.seed_genres(genres)
    twice = merge.seed_genres(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = dict(map(tuple, once.collect()))
    assert got[35] == "Comedy" and got[4242] == "Experimental" and got[10772] is None and len(got) == 21


def test_slice_titles_clips_at_the_end(spark):
    requests = spark.createDataFrame([(i, f"t{i}", "w", T0) for i in range(30)], TITLE_REQUESTS_SCHEMA)
    assert titles.slice_titles(requests, 25, 25).count() == 5
    assert titles.slice_titles(requests, 30, 25).count() == 0


def test_chosen_attempt_matches_brute_force_with_many_copies(spark):
    """One position holds most rows as redelivered copies; the choice and counts
    must equal a plain Python pick over the distinct rows."""
    rows = [(1, "a", 1, T0, 200, None, "timeout")] * 300  # hot position, copies of a failure
    rows += [(1, "a", 2, T0 + datetime.timedelta(1), 200, search_body(), None)] * 200
    rows += [(1, "a", None, T0 + datetime.timedelta(2), 200, "{}", None)]
    rows += [(2, "b", 3, T0, 500, None, "boom"), (2, "b", 1, T0, 500, None, "late")]
    rows += [(3, "c", None, None, 200, "[]", None), (3, "c", None, T0, 200, "{}", None)]
    df = spark.createDataFrame(rows, SEARCH_RESPONSES_SCHEMA)
    got = {
        r["pos"]: (r["attempt"], r["body"], r["error"], r["duplicates"])
        for r in responses.dedupe_response_attempts(df, df.limit(0)).collect()
    }

    def rank(r):
        return (r[6] is None, r[2] is not None, r[2] or 0, r[3] is not None, r[3] or T0)

    expected = {}
    for pos in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == pos]
        best = max(set(mine), key=rank)
        attempts = len({r[2] for r in mine if r[2] is not None})
        expected[pos] = (best[2], best[5], best[6], len(mine) - attempts)
    assert got == expected
