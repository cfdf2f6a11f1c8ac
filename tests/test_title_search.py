"""Titles found despite typing errors equal a comparison of all pairs."""

import random
import re
import unicodedata
from collections import Counter

from reelhouse.operators.title_search import find_titles_in_catalog
from reelhouse.sources.tables import read_table


def folded(text):
    return re.sub(r"[ \t\n\r\f\v]+", " ", unicodedata.normalize("NFC", text).lower()).strip(" ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_pairs(requests, movies):
    titles = {}
    for i, title in movies:
        titles.setdefault(folded(title), []).append(i)
    out = {}
    for text, n in Counter(folded(r) for r in requests if r is not None).items():
        near = [(edits(text, t), ids) for t, ids in titles.items() if abs(len(text) - len(t)) <= 2]
        near = [(d, ids) for d, ids in near if d <= min(2, len(text) // 5)]
        best = min((d for d, _ in near), default=None)
        out[text] = (n, best, sorted(i for d, ids in near if d == best for i in ids))
    out.pop("", None)
    return out


def searched(requests, movies):
    found = find_titles_in_catalog(requests, movies).collect()
    assert len({r.requested for r in found}) == len(found)
    return {r.requested: (r.positions, r.distance, r.tmdb_ids) for r in found}


def mistyped(rng, text, errors):
    for _ in range(errors):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "a", "é", "😀"]) + text[at + rng.randint(0, 1) :]
    return text


def test_every_close_title_is_found(spark):
    rng = random.Random(4)
    titles = ["".join(rng.choices("ab é😀", k=n)) for n in [*range(40)] * 6] + ["x" * 3000, "Same", "same "]
    requests = [mistyped(rng, t, rng.randint(0, 3)) for t in titles * 2] + [None, "", " \t", "é" * 6, "É" * 6, "x" * 2998]
    movies = list(enumerate([*titles, "é" * 6]))
    expected = by_all_pairs(requests, movies)
    assert searched(spark.createDataFrame([(r,) for r in requests], "query_title string"), spark.createDataFrame(movies, "tmdb_id long, title string")) == expected
    assert {d for _, d, _ in expected.values()} == {None, 0, 1, 2}
    assert expected["x" * 2998][1] == 2 and expected["é" * 6][:2] == (2, 0)


def test_requested_titles_are_found_in_the_catalog(spark, small_dir):
    requests, movies = read_table(spark, small_dir, "title_requests"), read_table(spark, small_dir, "movies")
    expected = by_all_pairs([r.query_title for r in requests.collect()], [(r.tmdb_id, r.title) for r in movies.collect()])
    assert searched(requests, movies) == expected
    assert searched(requests.limit(0), movies) == {}
    assert {d for _, d, _ in searched(requests, movies.limit(0)).values()} == {None}
