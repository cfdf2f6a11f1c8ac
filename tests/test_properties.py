"""Properties that must hold on the whole sample tables."""

from pyspark.sql import functions as F

from helpers import rows_of
from reelhouse.operators import analytics, merge, responses
from reelhouse.sources.tables import read_table


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    genres = read_table(spark, small_dir, "genres")
    one = analytics.genre_summary(movies.coalesce(1), genres)
    many = analytics.genre_summary(movies.repartition(7, "title"), genres)
    assert rows_of(one) == rows_of(many)


def test_upsert_keeps_ids_unique_and_enrich_keeps_row_count(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    hits = responses.valid_search_hits(read_table(spark, small_dir, "search_responses"))
    upserted = merge.upsert_movies(movies, hits)
    assert upserted.count() == upserted.select("tmdb_id").distinct().count()
    ratings = responses.rating_hits(read_table(spark, small_dir, "rating_responses"))
    assert merge.enrich_by_title(upserted, ratings).count() == upserted.count()


def test_year_counts_sum_to_dated_movies(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    total = analytics.releases_per_year(movies).agg(F.sum("releases")).first()[0]
    assert total == analytics.dated_movies(movies).count()


def test_empty_catalog_gives_empty_analyses_with_schemas(spark, small_dir):
    movies = read_table(spark, small_dir, "movies").limit(0)
    genres = read_table(spark, small_dir, "genres")
    rating = analytics.avg_rating_by_genre(movies, genres)
    assert rating.count() == 0 and rating.columns == ["genre_name", "avg_rating", "rank"]
    assert analytics.releases_per_year(movies).count() == 0
    from reelhouse.operators.audits import count_catalog

    assert count_catalog(movies).first().rows == 0
