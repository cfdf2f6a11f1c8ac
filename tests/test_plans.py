"""Physical plans: pruned scans, pushed filters, broadcast dimension, no Python in analyses."""

import pytest

from reelhouse.operators import analytics, audits, responses, title_search, titles
from reelhouse.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_genre_analysis_prunes_scan_and_broadcasts_dimension(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    genres = read_table(spark, small_dir, "genres")
    text = plan(analytics.avg_rating_by_genre(movies, genres))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "ReadSchema: struct<genre_ids:array<int>,omdb_rating:double>" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_partial_aggregation_before_shuffle(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    text = plan(analytics.releases_per_year(movies))
    assert "partial_count" in text


def test_slice_pushes_the_range_to_the_scan(spark, small_dir):
    requests = read_table(spark, small_dir, "title_requests")
    text = plan(titles.slice_titles(requests, 25, 25))
    assert "PushedFilters" in text and "GreaterThanOrEqual(pos,25)" in text


@pytest.mark.parametrize("query", [
    lambda search, rating: responses.search_hits(search),
    lambda search, rating: responses.rating_hits(rating),
    responses.reject_summary,
    lambda search, rating: audits.popularity_history(search),
])
def test_bodies_are_decoded_before_any_shuffle(spark, small_dir, query):
    df = query(read_table(spark, small_dir, "search_responses"), read_table(spark, small_dir, "rating_responses"))

    def exchanges(node) -> list[str]:
        own = [node.output().toString()] if "Exchange" in node.nodeName() else []
        return own + [x for i in range(node.children().size()) for x in exchanges(node.children().apply(i))]

    found = exchanges(df._jdf.queryExecution().sparkPlan()) + exchanges(df._jdf.queryExecution().executedPlan().initialPlan())
    assert found and not any("body" in x for x in found)


def test_each_task_keeps_the_best_movies_before_the_shuffle(spark, small_dir):
    movies, genres = read_table(spark, small_dir, "movies"), read_table(spark, small_dir, "genres")
    text = plan(analytics.top_movies_by_genre(movies, genres))
    assert "WindowGroupLimit" in text.split("Exchange hashpartitioning(genre_name")[1].split("Exchange")[0]


def test_keys_of_mistyped_titles_are_never_broadcast(spark, small_dir):
    found = title_search.find_titles_in_catalog(read_table(spark, small_dir, "title_requests"), read_table(spark, small_dir, "movies"))
    text = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key" in text and "BroadcastHashJoin [key" not in text
