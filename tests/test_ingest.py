"""Batch ingest: each batch against a plain replay, resume, and the catalog store."""

import pytest
from pyspark.sql import functions as F

from helpers import normalise, rows_of
from reelhouse.plans import ingest
from reelhouse.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from reelhouse.sources.snapshots import CatalogStore, write_new
from reelhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_dir, tmp_path_factory):
    requests = read_table(spark, small_dir, "title_requests")
    staged = ingest.stage_lookups(
        requests, read_table(spark, small_dir, "search_responses"), read_table(spark, small_dir, "rating_responses")
    )
    staged = ingest.materialize_staged(staged, str(tmp_path_factory.mktemp("staged")))
    movies = read_table(spark, small_dir, "movies")
    return requests, staged, movies, ingest.list_length(requests)


def snapshots(inputs, batches, movies=None) -> list[dict]:
    """The catalog before and after each batch, by plain replay: id -> row, in the order of the catalog's columns."""
    staged = inputs[1]
    hits, ratings = ({r.pos: r for r in df.collect()} for df in (staged.hits, staged.ratings))
    catalog = {r.tmdb_id: normalise(tuple(r)) for r in (movies.collect() if movies is not None else [])}
    out = [dict(catalog)]
    for start, end in batches:
        for pos in range(start, end):
            if hit := hits.get(pos):
                catalog[hit.tmdb_id] = (*normalise(tuple(hit)[1:]), None, None, None)
        for pos in range(start, end):
            rating = ratings.get(pos)
            for key, row in catalog.items():
                if rating and row[1] == rating.title:
                    catalog[key] = (*row[:8], *normalise(tuple(rating)[2:]))
        out.append(dict(catalog))
    return out


def in_rows(catalog: dict) -> list[tuple]:
    return sorted(catalog.values())


def by_id(df) -> list[tuple]:
    return sorted(rows_of(df))


def ranges(total: int, size: int, start: int = 0) -> list[tuple[int, int]]:
    return [(at, min(at + size, total)) for at in range(start, total, size)]


@pytest.mark.parametrize(("size", "per_commit"), [(25, 1000), (60, 2)])
def test_every_batch_is_a_snapshot_that_stores_only_changes(spark, scratch, inputs, size, per_commit):
    requests, staged, movies, total = inputs
    expected = snapshots(inputs, ranges(total, size), movies)
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    ingest.ingest_all(store, staged, total, size, batches_per_commit=per_commit)
    assert store.stored_position() == total and store.latest().run == len(expected) - 1
    for run in {0, 1, 2, len(expected) // 2, len(expected) - 1}:
        assert by_id(store.read_at(run)) == in_rows(expected[run])
    changes = {(r.tmdb_id, r.snapshot): (r.change, normalise((r.tmdb_id, *r[3:]))) for r in store.history().collect()}
    assert changes == {
        (key, run): ("updated" if key in before else "inserted", row)
        for run, (before, after) in enumerate(zip(expected, expected[1:], strict=False), 1)
        for key, row in after.items() if before.get(key) != row
    }
    log = store.run_log().orderBy("run").collect()
    assert [(r.start, r.next_pos) for r in log] == ranges(total, size)
    assert [r.rows_after for r in log] == [len(c) for c in expected[1:]]
    assert [r.rows_before for r in log] == [len(c) for c in expected[:-1]]


def test_batches_may_overlap_and_come_in_any_order(spark, scratch, inputs):
    requests, staged, movies, total = inputs
    third = total // 3
    batches = [(third, 2 * third), (0, third + 5), (2 * third - 3, total), (1, 5), (7, 7), (0, total)]
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    ingest.apply_batches(store, staged, [{"start": a, "end": b} for a, b in batches])
    for run, expected in enumerate(snapshots(inputs, batches, movies)):
        assert by_id(store.read_at(run)) == in_rows(expected)


def test_many_commits_fold_into_a_full_snapshot(spark, scratch, inputs, monkeypatch):
    requests, staged, movies, total = inputs
    monkeypatch.setattr("reelhouse.sources.snapshots.MOST_CHANGES", 2)
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    expected = snapshots(inputs, ranges(total, 60), movies)
    ingest.ingest_all(store, staged, total, 60, batches_per_commit=1)
    assert len(store.latest().changes) <= 2
    for run in range(len(expected)):
        assert by_id(store.read_at(run)) == in_rows(expected[run])


def test_loop_resumes_from_stored_position(spark, scratch, inputs):
    # A store that stopped at position 30 goes on with batches 30..54, 55..79, ...
    requests, staged, movies, total = inputs
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    ingest.run_batch(store, staged, total, 30)
    assert store.stored_position() == 30
    resumed = ingest.ingest_all(CatalogStore(spark, f"{scratch}/catalog"), staged, total, 25)
    assert by_id(resumed) == in_rows(snapshots(inputs, [(0, 30), *ranges(total, 25, 30)], movies)[-1])


@pytest.mark.parametrize("size", [10, 25])
def test_row_count_cursor_follows_real_runs(spark, scratch, inputs, monkeypatch, size):
    requests, staged, movies, total = inputs
    batches, start, rows = [], 0, -1
    while start < total and start != rows:
        batches.append((start, min(start + size, total)))
        rows, start = start, len(snapshots(inputs, batches)[-1])
    for block in (1 << 18, 40):
        monkeypatch.setattr(ingest, "CURSOR_BLOCK", block)
        runs = ingest.row_count_runs(staged.hits, total, size).orderBy("run").collect()
        catalogs = snapshots(inputs, batches)
        assert [tuple(r) for r in runs] == [(i + 1, a, len(catalogs[i + 1])) for i, (a, _) in enumerate(batches)]
    store = ingest.open_store(spark, f"{scratch}/empty")
    final = ingest.ingest_all(store, staged, total, size, cursor="row_count", batches_per_commit=4)
    assert by_id(final) == in_rows(catalogs[-1])
    assert store.stored_position() == len(catalogs[-1])


def test_row_count_runs_over_a_list_that_never_stalls(spark, monkeypatch):
    """Made-up hits: every position has a new id but for a gap that stops the runs, or none."""
    monkeypatch.setattr(ingest, "CURSOR_BLOCK", 100)
    hits = spark.range(1000).selectExpr("id AS pos", "id AS tmdb_id")
    runs = ingest.row_count_runs(hits, 1000, 25).orderBy("run").collect()
    assert [tuple(r) for r in runs] == [(i + 1, 25 * i, 25 * i + 25) for i in range(40)]
    gap = ingest.row_count_runs(hits.where("pos < 400"), 1000, 25).orderBy("run").collect()
    assert [tuple(r) for r in gap[-2:]] == [(16, 375, 400), (17, 400, 400)]
    assert ingest.row_count_runs(hits.limit(0), 0, 25).count() == 0
    assert [tuple(r) for r in ingest.row_count_runs(hits.limit(0), 10, 25).collect()] == [(1, 0, 0)]


def test_replaying_a_batch_changes_nothing(spark, scratch, inputs):
    requests, staged, movies, total = inputs
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    once = ingest.run_batch(store, staged, total, 25, start=0).catalog
    twice = ingest.run_batch(store, staged, total, 25, start=0).catalog
    assert rows_of(once) == rows_of(twice)


def test_interrupted_batch_is_never_current(spark, scratch, inputs):
    requests, staged, movies, total = inputs
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    before = rows_of(store.read())
    half = ingest.apply_search_only(store.read(), staged.between(0, 25))
    store.write_snapshot(half, store.latest().run + 1)  # dies before the commit
    assert store.stored_position() == 0
    assert rows_of(store.read()) == before
    rerun = ingest.run_batch(store, staged, total, 25).catalog
    clean = ingest.apply_batch(movies, staged.between(0, 25))
    assert rows_of(rerun) == rows_of(clean)


def test_progress_figures(spark, scratch, inputs):
    requests, staged, movies, total = inputs
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    result = ingest.run_batch(store, staged, total, 25)
    row = ingest.progress_frame(spark, result, requests.count()).first()
    assert row.rows_before == movies.count()
    assert row.rows_after == result.catalog.count()
    assert row.rows_added == row.rows_after - row.rows_before
    assert row.remaining == requests.count() - row.rows_after


def test_nothing_happens_past_the_end(spark, scratch, inputs):
    requests, staged, movies, total = inputs
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    result = ingest.run_batch(store, staged, total, 25, start=total)
    assert not result.ran and store.latest().run == 0


def test_store_never_reads_an_uncommitted_snapshot(spark, scratch):
    store = CatalogStore(spark, f"{scratch}/store")
    store.create()
    assert store.read().count() == 0
    with pytest.raises(RuntimeError):
        store.commit(f"{scratch}/store/snapshots/missing", 1, 0)
    store.create(spark.range(3).selectExpr("id AS tmdb_id", "'t' AS title"))
    assert store.read().count() == 0


def test_log_covers_runs_that_only_knew_the_store(spark, small_dir, scratch, inputs):
    from reelhouse.plans import jobs

    requests, staged, movies, total = inputs
    jobs.ingest_next_batch(spark, small_dir, store_dir=f"{scratch}/store")
    # This run stops after writing its changes, before its commit.
    store = CatalogStore(spark, f"{scratch}/store")
    write_new(store.history(), f"{scratch}/store/changes", "run=0000000002")
    log = jobs.ingest_run_log(spark, small_dir, store_dir=f"{scratch}/store").orderBy("run").collect()
    assert [r.run for r in log] == list(range(1, len(log) + 1))
    assert sum(r.titles for r in log) == total and log[0].rows_before == movies.count()
    assert all(a.rows_after == b.rows_before for a, b in zip(log, log[1:], strict=False))
    assert all(r.remaining == total - r.rows_after and r.rows_added == r.rows_after - r.rows_before for r in log)
    again = jobs.ingest_run_log(spark, small_dir, store_dir=f"{scratch}/store")
    assert again.count() == len(log)


def test_runs_on_one_store_continue_where_the_last_stopped(spark, small_dir, scratch):
    from reelhouse.plans import jobs

    positions = []
    for _ in range(2):
        again = jobs.ingest_next_batch(spark, small_dir, size=25, store_dir=f"{scratch}/store")
        positions.append(CatalogStore(spark, f"{scratch}/store").stored_position())
    assert positions == [25, 50]
    second = jobs.resume_after_failed_batch(spark, small_dir, start=25)
    named = jobs.ingest_next_batch(spark, small_dir, start=25)
    assert sorted(map(str, second.collect())) == sorted(map(str, named.collect()))
    assert sorted(map(str, again.collect())) != sorted(map(str, jobs.ingest_next_batch(spark, small_dir).collect()))


def test_values_are_traced_to_the_batches_that_wrote_them(spark, small_dir, inputs):
    """Every traced position explains the row: its hit or rating is what a plain replay left there."""
    from reelhouse.plans import jobs

    requests, staged, movies, total = inputs
    final = snapshots(inputs, ranges(total, 25), movies)[-1]
    hits, ratings = ({r.pos: r for r in df.collect()} for df in (staged.hits, staged.ratings))
    old = {r.tmdb_id: r for r in movies.collect()}
    found = jobs.trace_catalog_values(spark, small_dir).collect()
    assert {r.tmdb_id: r.title for r in found} == {key: row[1] for key, row in final.items()}
    for r in found:
        row = final[r.tmdb_id]
        source = old[r.tmdb_id] if r.search_pos is None else hits[r.search_pos]
        assert row[2:4] == (source.release_date, source.overview)
        rating = ratings[r.rating_pos].imdb_id if r.rating_pos is not None else old[r.tmdb_id].imdb_id if r.search_pos is None else None
        assert row[8] == rating


def test_thousands_of_batches_are_one_commit(spark, scratch):
    """Made-up hits and ratings: 2,500 positions that each rate all 40 movies of one title, in batches of one."""
    movies = spark.range(40).selectExpr("id AS tmdb_id", "'Twin' AS title")
    for name in CATALOG_COLUMNS[2:]:
        movies = movies.withColumn(name, F.lit(None).cast(CATALOG_SCHEMA[name].dataType))
    found = spark.range(2500).selectExpr("id AS pos", "'found' AS outcome", "'Twin' AS title", "'tt1' AS imdb_id", "double(id) AS omdb_rating", "id AS omdb_vote_count")
    store = ingest.open_store(spark, f"{scratch}/catalog", movies)
    none = movies.where("false").selectExpr("0L AS pos", "'hit' AS outcome", "*")
    catalog = ingest.ingest_all(store, ingest.Staged(none, found), 2500, 1)
    assert store.latest().first_run == 1 and store.latest().run == store.run_log().count() == 2500
    assert {(r.omdb_rating, r.omdb_vote_count) for r in catalog.collect()} == {(2499.0, 2499)}
    # A rating is stored once, not for each movie that it counts for.
    assert spark.read.parquet(f"{store.latest().changes[0]}/ratings").count() == 2500
    assert store.history().count() == 40 * 2500
