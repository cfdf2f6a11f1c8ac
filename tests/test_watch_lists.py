"""Catalogs of many watch lists equal those that a plain run over each list's batches gives."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from reelhouse.plans import ingest, jobs, watch_lists
from reelhouse.sources.tables import read_table


def replayed(requests, hits, ratings, size):
    """(list, id) to (title, imdb_id, rating) after all batches, one after another."""
    lists, catalogs = {}, {}
    for r in sorted(requests, key=lambda r: r.pos):
        lists.setdefault(r.list_name, []).append(r.pos)
    for name, positions in lists.items():
        rows = {}
        for at in range(0, len(positions), size):
            batch = positions[at : at + size]
            for h in (hits[p] for p in batch if p in hits):
                rows[h.tmdb_id] = (h.title, None, None)
            for a in (ratings[p] for p in batch if p in ratings):
                rows |= {i: (t, a.imdb_id, a.omdb_rating) for i, (t, *_) in rows.items() if t == a.title}
        catalogs |= {(name, i): row for i, row in rows.items()}
    return catalogs


@pytest.mark.parametrize("size", [1, 7, 25])
def test_catalogs_equal_a_replay_of_every_list(spark, small_dir, size):
    named = F.when(F.col("pos") % 11 > 0, F.col("list_name"))  # titles without a list form one of their own
    requests = read_table(spark, small_dir, "title_requests").withColumn("list_name", named)
    staged = ingest.stage_lookups(requests, read_table(spark, small_dir, "search_responses"), read_table(spark, small_dir, "rating_responses"))
    hits, ratings = ({r.pos: r for r in df.collect()} for df in (staged.hits, staged.ratings))
    found = watch_lists.list_catalogs(requests, staged, size).collect()
    expected = replayed(requests.collect(), hits, ratings, size)
    assert len(found) == len(expected)
    assert {(r.list_name, r.tmdb_id): (r.title, r.imdb_id, r.omdb_rating) for r in found} == expected
    assert any(rating is not None for *_, rating in expected.values())


def test_positions_are_numbered_across_blocks(spark, small_dir):
    requests = read_table(spark, small_dir, "title_requests")
    whole, blocks = (watch_lists.list_batches(requests, 4, n) for n in (1 << 18, 9))
    assert rows_of(whole) == rows_of(blocks)
    sizes = {r["count"] for r in blocks.groupBy("list_name", "batch").count().collect()}
    assert max(sizes) == 4


def test_a_second_run_replaces_the_report(spark, small_dir, scratch):
    first = rows_of(jobs.report_per_watch_list(spark, small_dir, store_dir=scratch))
    assert rows_of(jobs.report_per_watch_list(spark, small_dir, store_dir=scratch)) == first != []
