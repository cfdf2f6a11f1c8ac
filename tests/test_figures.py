"""Figures brought up to date from changed rows equal those of the whole new catalog."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from reelhouse.plans import figures, jobs, report
from reelhouse.sources.tables import read_table


def published(movies, genres) -> dict:
    rows = report.results_report(movies, genres).collect()
    return {(r.section, r.label): r.value for r in rows}


def test_changed_figures_equal_those_of_both_catalogs(spark, small_dir):
    movies, genres = read_table(spark, small_dir, "movies"), read_table(spark, small_dir, "genres")
    old, new = published(movies, genres), published(jobs.backfill_catalog(spark, small_dir), genres)
    found = {(r.section, r.label): (r.old_value, r.new_value) for r in jobs.refresh_change_report(spark, small_dir).collect()}
    assert found == {key: (old.get(key), new.get(key)) for key in old.keys() | new.keys()}
    assert any(a != b for a, b in found.values())


def test_figures_appear_and_vanish(spark, small_dir):
    movies, genres = read_table(spark, small_dir, "movies"), read_table(spark, small_dir, "genres")
    some, others = movies.where("tmdb_id % 3 = 0 AND release_date < '2005'"), movies.where("tmdb_id % 3 = 1")
    big = others.withColumn("tmdb_popularity", F.when(F.col("tmdb_id") % 2 == 0, F.lit(1e15)).otherwise(F.col("tmdb_popularity")))
    moved = some.withColumn("sign", F.lit(-1)).unionByName(big.withColumn("sign", F.lit(1)))
    after = figures.added(figures.figure_sums(some, genres), figures.figure_sums(moved, genres))
    expected = {k: pytest.approx(v, rel=1e-12) for k, v in published(big, genres).items()}
    assert {(r.section, r.label): r.value for r in figures.report_of(after).collect()} == expected
    whole = figures.report_of(figures.figure_sums(movies, genres))
    assert rows_of(whole) == rows_of(report.results_report(movies, genres))


def test_an_unchanged_report_is_written_once(spark, small_dir, scratch):
    movies, genres = read_table(spark, small_dir, "movies"), read_table(spark, small_dir, "genres")
    found = report.results_report(movies, genres)
    report.write_report(found, f"{scratch}/report")
    assert rows_of(report.write_report(found, f"{scratch}/report")) == rows_of(found)
