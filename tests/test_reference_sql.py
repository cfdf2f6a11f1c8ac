"""Every job that has reference SQL returns exactly what the SQL states."""

import os

import pytest

from helpers import duck, rows_of
from reelhouse.plans import jobs
from reelhouse.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    columns, expected = duck(small_dir, SQL[name])
    assert df.columns == columns
    assert rows_of(df) == expected


ODD_CHECKED = [
    "avg_rating_by_genre", "releases_per_year", "search_hits", "rating_hits",
    "reject_invalid_responses", "upsert_movies", "enrich_by_title", "backfill_catalog",
    "load_title_list", "title_file_audit", "failed_lookups_to_retry",
    "report_per_watch_list", "genre_popularity_by_week", "genre_keywords",
]
