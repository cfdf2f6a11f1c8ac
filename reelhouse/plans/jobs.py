"""Runnable jobs: each reads the input tables under a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
``title_requests``, ``title_lists``, ``search_responses``,
``rating_responses``, ``movies`` and ``genres`` as parquet. Jobs that write
(catalog snapshots, reports, quarantine, stream state) do so in a fresh
folder under the cluster's shared work folder (see ``shared_work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json import genre_ids_from_json, genre_ids_to_json
from reelhouse.functions import numbers
from reelhouse.operators import analytics, audits, history, keywords, matching, merge, responses, title_search, titles, trends
from reelhouse.plans import figures, ingest, report, watch_lists
from reelhouse.schemas import CATALOG_COLUMNS, CHANGES_SCHEMA, RATING_BODY_SCHEMA
from reelhouse.sources import title_files
from reelhouse.sources.lookups import Source, answer_positions
from reelhouse.sources.snapshots import CatalogStore, SnapshotTable, new_run_dir, write_new
from reelhouse.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- analyses


def avg_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per genre name, two decimals, lowest first."""
    return analytics.avg_rating_by_genre(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def avg_popularity_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity per genre name, two decimals, lowest first."""
    return analytics.avg_popularity_by_genre(
        _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    )


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per release-year text."""
    return analytics.releases_per_year(_t(spark, data_dir, "movies"))


def dated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with a usable release date and its year part."""
    return analytics.dated_movies(_t(spark, data_dir, "movies"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (movie, genre id) row per genre-list element."""
    return analytics.explode_genres(_t(spark, data_dir, "movies"))


def join_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre pairs named by the dimension; unknown ids drop out."""
    pairs = analytics.explode_genres(_t(spark, data_dir, "movies"))
    return analytics.join_genre_names(pairs, _t(spark, data_dir, "genres")).select(
        "tmdb_id", "genre_id", "genre_name"
    )


def join_bridge_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre pairs given their movie's rating and popularity."""
    movies = _t(spark, data_dir, "movies")
    return analytics.join_bridge_movies(analytics.explode_genres(movies), movies)


def rated_movies(spark: SparkSession, data_dir: str, measure: str = "omdb_rating") -> DataFrame:
    """Movies that carry the chosen measure."""
    return analytics.rated_movies(_t(spark, data_dir, "movies"), measure)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: pairs, movies, mean rating and mean popularity."""
    return analytics.genre_summary(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def releases_per_year_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per (genre, year)."""
    return analytics.releases_per_year_by_genre(
        _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    )


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies of each genre."""
    return analytics.top_movies_by_genre(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def compare_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, how far the ratings of both sources agree."""
    return analytics.compare_rating_sources(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def match_ratings_to_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating that belongs to each movie alone, by title and year."""
    return matching.match_ratings_to_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "rating_responses"))


def count_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalog rows."""
    return audits.count_catalog(_t(spark, data_dir, "movies"))


def audit_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose genre list is missing or empty."""
    return audits.audit_missing_genres(_t(spark, data_dir, "movies"))


def genre_ids_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lists as compact JSON text."""
    movies = _t(spark, data_dir, "movies")
    return movies.select("tmdb_id", genre_ids_to_json(F.col("genre_ids")).alias("genre_ids_json"))


def genre_ids_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lists exported as JSON text and decoded again (an exact round trip)."""
    text = genre_ids_to_text(spark, data_dir)
    return text.select("tmdb_id", genre_ids_from_json(F.col("genre_ids_json")).alias("genre_ids"))


# ----------------------------------------------------------------- results


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three analyses as one report, overwritten at its destination."""
    movies, genres = _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    out = new_run_dir(spark, "results_report")
    return report.write_report(report.results_report(movies, genres), f"{out}/report")


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, chart tables and missing-genre audit from the current catalog."""
    movies, genres = _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    return report.publish_analyses(movies, genres, new_run_dir(spark, "analysis_report"))


# --------------------------------------------------------------- responses


def _land_raw(spark: SparkSession, staged: DataFrame, job: str) -> DataFrame:
    """Write the chosen raw responses, unparsed, and read them back."""
    path = f"{new_run_dir(spark, job)}/raw"
    staged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def stage_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list position with its chosen raw search response, saved before parsing."""
    staged = responses.stage_responses(
        _t(spark, data_dir, "title_requests"), _t(spark, data_dir, "search_responses")
    )
    return _land_raw(spark, staged, "search_staging")


def stage_rating_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list position with its chosen raw rating response, saved before parsing."""
    staged = responses.stage_responses(
        _t(spark, data_dir, "title_requests"), _t(spark, data_dir, "rating_responses")
    )
    return _land_raw(spark, staged, "rating_staging")


def classify_search_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each position's chosen search response reads."""
    return responses.classify_search_bodies(_t(spark, data_dir, "search_responses"))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed first hits of usable search responses."""
    return responses.search_hits(_t(spark, data_dir, "search_responses"))


def rating_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating fields of usable rating responses."""
    return responses.rating_hits(_t(spark, data_dir, "rating_responses"))


def reject_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot enter the catalog, written to quarantine."""
    rejected = responses.reject_invalid_responses(
        _t(spark, data_dir, "search_responses"), _t(spark, data_dir, "rating_responses")
    )
    path = f"{new_run_dir(spark, 'quarantine')}/responses"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per source and outcome."""
    return responses.reject_summary(
        _t(spark, data_dir, "search_responses"), _t(spark, data_dir, "rating_responses")
    )


def dedupe_response_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt each position should use, per source."""
    return responses.dedupe_response_attempts(
        _t(spark, data_dir, "search_responses"), _t(spark, data_dir, "rating_responses")
    )


def failed_lookups_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose lookups must be fetched again."""
    return responses.failed_lookups_to_retry(
        _t(spark, data_dir, "title_requests"),
        _t(spark, data_dir, "search_responses"),
        _t(spark, data_dir, "rating_responses"),
    )


def lookup_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles to fetch again per source."""
    return responses.lookup_retry_plan(
        _t(spark, data_dir, "title_requests"),
        _t(spark, data_dir, "search_responses"),
        _t(spark, data_dir, "rating_responses"),
    )


def _raw_rating_values(spark: SparkSession, data_dir: str, key: str, raw: str) -> DataFrame:
    rows = _t(spark, data_dir, "rating_responses").where(F.col("error").isNull() & responses.is_json_object(F.col("body")))
    values = rows.select("pos", "attempt", F.from_json("body", RATING_BODY_SCHEMA)[key].alias(raw))
    return values.dropDuplicates(["pos", "attempt"]).groupBy(raw).agg(F.count(F.lit(1)).alias("rows"))


def parse_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw rating text with the number it denotes."""
    counts = _raw_rating_values(spark, data_dir, "imdbRating", "raw_rating")
    return counts.select("raw_rating", numbers.parse_rating(F.col("raw_rating")).alias("omdb_rating"), "rows")


def parse_vote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw vote-count text with the integer it denotes."""
    counts = _raw_rating_values(spark, data_dir, "imdbVotes", "raw_votes")
    return counts.select("raw_votes", numbers.parse_vote_count(F.col("raw_votes")).alias("omdb_vote_count"), "rows")


# ------------------------------------------------------------------ titles


def slice_titles(spark: SparkSession, data_dir: str, start: int = 0, size: int = 25) -> DataFrame:
    """A batch of list positions from ``start``."""
    return titles.slice_titles(_t(spark, data_dir, "title_requests"), start, size)


def distinct_lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact titles to look up."""
    return titles.distinct_lookup_titles(_t(spark, data_dir, "title_requests"))


def normalized_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by their case-, space- and Unicode-insensitive form."""
    return titles.normalized_title_groups(_t(spark, data_dir, "title_requests"))


# Prefixes of the two lookup services; each ends just before the title value.
SEARCH_URL_PREFIX = "https://api.themoviedb.org/3/search/movie?query="
RATING_URL_PREFIX = "https://www.omdbapi.com/?t="


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lookup URLs per position, titles form-encoded, no credentials."""
    return titles.build_request_urls(
        _t(spark, data_dir, "title_requests"), SEARCH_URL_PREFIX, RATING_URL_PREFIX
    )


def approx_distinct_query_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per watch list."""
    return titles.approx_distinct_query_titles(_t(spark, data_dir, "title_requests"))


def load_title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded title files as one row per list position; bad files quarantined."""
    lists = _t(spark, data_dir, "title_lists")
    path = f"{new_run_dir(spark, 'quarantine')}/title_files"
    title_files.rejected_files(lists).write.mode("errorifexists").parquet(path)
    return title_files.load_title_list(lists)


def title_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability, size, redelivery and lateness of each uploaded file."""
    return title_files.title_file_audit(_t(spark, data_dir, "title_lists"))


def reconcile_title_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions where uploaded files and the title table disagree."""
    lists = _t(spark, data_dir, "title_lists")
    path = f"{new_run_dir(spark, 'quarantine')}/title_files"
    title_files.rejected_files(lists).write.mode("errorifexists").parquet(path)
    return title_files.reconcile_title_sources(lists, _t(spark, data_dir, "title_requests"))


# ------------------------------------------------------------------ audits


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalog column."""
    return audits.catalog_null_profile(_t(spark, data_dir, "movies"))


def invalid_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year parts that are not four digits."""
    return audits.invalid_release_years(_t(spark, data_dir, "movies"))


def imdb_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-source ids held by several movies."""
    return audits.imdb_id_conflicts(_t(spark, data_dir, "movies"))


def shared_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by several movies."""
    return audits.shared_title_audit(_t(spark, data_dir, "movies"))


def unknown_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre ids the dimension does not define."""
    return audits.unknown_genre_ids(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def genre_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the genre dimension before seeding."""
    return audits.genre_dimension_audit(_t(spark, data_dir, "genres"), _t(spark, data_dir, "movies"))


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings whose title matches no catalog title."""
    return audits.unmatched_ratings(_t(spark, data_dir, "rating_responses"), _t(spark, data_dir, "movies"))


def rating_reset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies that a search hit would reset."""
    return audits.rating_reset_audit(_t(spark, data_dir, "movies"), _t(spark, data_dir, "search_responses"))


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup coverage per watch list."""
    return audits.lookup_hit_rates(
        _t(spark, data_dir, "title_requests"),
        _t(spark, data_dir, "search_responses"),
        _t(spark, data_dir, "rating_responses"),
    )


def late_responses(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Response attempts fetched long after the request."""
    return audits.late_responses(
        _t(spark, data_dir, "title_requests"),
        _t(spark, data_dir, "search_responses"),
        _t(spark, data_dir, "rating_responses"),
        lag_hours,
    )


def search_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose first hit's title differs from the request."""
    return audits.search_title_mismatch(_t(spark, data_dir, "search_responses"))


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest popularity of each movie across fetches."""
    return audits.popularity_history(_t(spark, data_dir, "search_responses"))


def find_titles_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested title's closest movies, found despite typing errors."""
    return title_search.find_titles_in_catalog(_t(spark, data_dir, "title_requests"), _t(spark, data_dir, "movies"))


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each genre's overviews apart."""
    return keywords.genre_keywords(_t(spark, data_dir, "movies"), _t(spark, data_dir, "genres"))


def genre_popularity_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's mean popularity week by week, every movie with its latest known value."""
    return trends.genre_popularity_by_week(_t(spark, data_dir, "search_responses"), _t(spark, data_dir, "genres"))


# ------------------------------------------------------------------ merges


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with every position's first search hit upserted by id."""
    search = _t(spark, data_dir, "search_responses")
    hits = responses.valid_search_hits(search)
    return merge.upsert_movies(_t(spark, data_dir, "movies"), hits)


def enrich_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with every usable rating applied by exact title."""
    return merge.enrich_by_title(
        _t(spark, data_dir, "movies"), responses.rating_hits(_t(spark, data_dir, "rating_responses"))
    )


def seed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre dimension with the standard genres upserted, written and read back."""
    seeded = merge.seed_genres(_t(spark, data_dir, "genres"))
    path = f"{new_run_dir(spark, 'genres')}/genres"
    seeded.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(seeded.schema).parquet(path)


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, replaced or unchanged, per id the search batch touches."""
    hits = responses.valid_search_hits(_t(spark, data_dir, "search_responses"))
    return ingest.snapshot_diff(_t(spark, data_dir, "movies"), hits)


# ------------------------------------------------------------------ ingest


def _ingest_inputs(spark: SparkSession, data_dir: str, root: str, start: int | None = None,
                   size: int = ingest.DEFAULT_BATCH_SIZE):
    """The title list and its decoded lookups.

    With ``start`` only that batch's positions are staged; the range filter
    reaches the scans, so a small batch reads and decodes only its own rows.
    Without it every position is staged and written once under ``root``, so
    the JSON bodies are decoded once even though the merge reads the winning
    hits twice (for the anti-join and for the new rows).
    """
    requests = _t(spark, data_dir, "title_requests")
    search = _t(spark, data_dir, "search_responses")
    rating = _t(spark, data_dir, "rating_responses")
    if start is not None:
        return requests, ingest.stage_range(requests, search, rating, start, size)
    staged = ingest.stage_lookups(requests, search, rating)
    return requests, ingest.materialize_staged(staged, f"{root}/staged")


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog if absent; an existing catalog is left untouched."""
    store = CatalogStore(spark, new_run_dir(spark, "catalog"))
    store.create(_t(spark, data_dir, "movies"))
    store.create()  # a second call finds the catalog and changes nothing
    return store.read()


def write_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a new snapshot and read the newest complete one back."""
    store = CatalogStore(spark, new_run_dir(spark, "catalog"))
    store.save(_t(spark, data_dir, "movies").select(*CATALOG_COLUMNS), next_pos=0)
    return store.read()


def ingest_next_batch(
    spark: SparkSession,
    data_dir: str,
    size: int = ingest.DEFAULT_BATCH_SIZE,
    store_dir: str | None = None,
    start: int | None = None,
) -> DataFrame:
    """One batch into the catalog store at ``store_dir``, from where its last run stopped.

    Without ``store_dir`` a new store begins with the movies of ``data_dir``.
    ``start`` names another list position to begin at.
    """
    root = store_dir or new_run_dir(spark, "catalog")
    store = ingest.open_store(spark, root, _t(spark, data_dir, "movies"))
    start = store.stored_position() if start is None else start
    requests, staged = _ingest_inputs(spark, data_dir, root, start=start, size=size)
    total = ingest.list_length(requests)
    return ingest.run_batch(store, staged, total, size, start=start, quarantine_dir=f"{root}/quarantine").catalog


def ingest_progress(spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Row counts before and after the first batch, and the legacy remaining figure."""
    root = new_run_dir(spark, "catalog")
    requests, staged = _ingest_inputs(spark, data_dir, root, start=0, size=size)
    store = ingest.open_store(spark, root, _t(spark, data_dir, "movies"))
    total = ingest.list_length(requests)
    result = ingest.run_batch(store, staged, total, size, start=0, quarantine_dir=f"{root}/quarantine")
    titles_count = int(requests.count())
    return ingest.progress_frame(spark, result, titles_count)


def ingest_all_batches(
    spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE, store_dir: str | None = None,
    cursor: str = "position",
) -> DataFrame:
    """Batches from the stored position until the list is consumed, each a catalog snapshot of its own.

    Goes on with the store at ``store_dir``, or starts a new one from the movies of ``data_dir``.
    """
    return _ingest_list(spark, data_dir, size, store_dir, cursor=cursor).read()


def _ingest_list(
    spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE, store_dir: str | None = None,
    empty: bool = False, cursor: str = "position",
) -> CatalogStore:
    """The store after all batches of the title list."""
    root = store_dir or new_run_dir(spark, "catalog")
    requests, staged = _ingest_inputs(spark, data_dir, new_run_dir(spark, "staged"))
    store = ingest.open_store(spark, root, None if empty else _t(spark, data_dir, "movies"))
    ingest.ingest_all(store, staged, ingest.list_length(requests), size, quarantine_dir=f"{root}/quarantine", cursor=cursor)
    return store


def ingest_by_row_count(spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The catalog that batches build from nothing if each starts at the catalog's row count."""
    return _ingest_list(spark, data_dir, size, empty=True, cursor="row_count").read()


def catalog_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per movie, every batch of the title list that inserted or updated its row, with the row after it."""
    return _ingest_list(spark, data_dir, store_dir=store_dir).history()


def trace_catalog_values(spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE) -> DataFrame:
    """For each movie after all batches of the title list, the requests that gave it its search values and its rating."""
    requests, staged = _ingest_inputs(spark, data_dir, new_run_dir(spark, "trace"))
    return history.trace_values(_t(spark, data_dir, "movies"), staged.hits, staged.ratings, requests, size)


def ingest_run_log(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Finish the title list on the store at ``store_dir``, then list the progress of all its runs, earlier ones too.

    ``remaining`` is the length of the list minus the catalog's rows, so it may end above or below zero.
    """
    store = _ingest_list(spark, data_dir, store_dir=store_dir)
    total = ingest.list_length(_t(spark, data_dir, "title_requests"))
    return store.run_log().select(
        "run", "start", (F.col("end") - F.col("start")).alias("titles"), "rows_before", "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), (F.lit(total) - F.col("rows_after")).alias("remaining"),
    )


def backfill_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole list as one bulk batch."""
    root = new_run_dir(spark, "catalog")
    requests, staged = _ingest_inputs(spark, data_dir, root)
    store = ingest.open_store(spark, root, _t(spark, data_dir, "movies"))
    return ingest.backfill(store, staged, ingest.list_length(requests), quarantine_dir=f"{root}/quarantine")


def catalog_from_title_file(
    spark: SparkSession, path: str, search: Source, rating: Source, store_dir: str | None = None,
    size: int = ingest.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """From a JSON file of titles to a published catalog: the whole job for a new user.

    Looks up every distinct title in both sources, ingests the list in batches and
    writes the analyses. Everything goes under ``store_dir``, or a new folder:

    - the catalog itself, as a store that further runs can go on with,
    - ``titles``: the list by position, as one task has to read the file and no later step should repeat that,
    - ``search-answers`` and ``rating-answers``: the raw answers, saved before anything reads them,
    - ``quarantine``: failed lookups and answers that can't be used, with reasons,
    - ``genres`` and ``published``: the standard genres, the report and its chart tables.
    """
    root = store_dir or new_run_dir(spark, "title-file")
    titles = title_files.read_title_file(spark, path)
    requests = spark.read.schema(titles.schema).parquet(write_new(titles.repartition("pos"), root, "titles"))
    found = [
        answer_positions(requests, source, land_dir=f"{root}/{name}-answers")
        for name, source in (("search", search), ("rating", rating))
    ]
    staged = ingest.materialize_staged(ingest.stage_lookups(requests, *found), f"{root}/staged")
    store = ingest.open_store(spark, root)
    catalog = ingest.ingest_all(store, staged, ingest.list_length(requests), size, quarantine_dir=f"{root}/quarantine")
    merge.standard_genres(spark).coalesce(1).write.parquet(f"{root}/genres")
    report.publish_analyses(catalog, merge.standard_genres(spark), f"{root}/published")
    return catalog


def resume_after_failed_batch(
    spark: SparkSession, data_dir: str, start: int = 0, size: int = ingest.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """A batch that died after its search upserts, rerun to a clean result.

    The interrupted run writes its half-applied snapshot but dies before the
    commit, so the stored position stays at ``start`` and the snapshot is
    never current. The rerun then starts again from ``start``; running the
    same batch once more changes nothing.
    """
    root = new_run_dir(spark, "catalog")
    requests, staged = _ingest_inputs(spark, data_dir, root, start=start, size=size)
    store = ingest.open_store(spark, root, _t(spark, data_dir, "movies"))
    if start:
        store.save(store.read(), start)  # where the runs before the interrupted one stopped
    total = ingest.list_length(requests)
    current = store.latest()
    batch = staged.between(start, min(start + size, total))
    store.write_snapshot(ingest.apply_search_only(store.read(), batch), current.run + 1)
    # The interrupted run never committed: the position is still ``start``.
    result = ingest.run_batch(store, staged, total, size, start=store.stored_position(),
                              quarantine_dir=f"{root}/quarantine")
    return result.catalog


def row_count_cursor_runs(spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Runs of the rule that starts each run at the catalog's row count, from an empty catalog."""
    requests, staged = _ingest_inputs(spark, data_dir, new_run_dir(spark, "cursor_runs"))
    return ingest.row_count_runs(staged.hits, ingest.list_length(requests), size)


def catalog_refresh_report(
    spark: SparkSession,
    data_dir: str,
    size: int = ingest.DEFAULT_BATCH_SIZE,
    store_dir: str | None = None,
    start: int | None = None,
) -> DataFrame:
    """Ingest the next batch as ``ingest_next_batch`` does, seed genres, then publish all analyses."""
    root = new_run_dir(spark, "refresh")
    store = ingest.open_store(spark, store_dir or f"{root}/catalog", _t(spark, data_dir, "movies"))
    start = store.stored_position() if start is None else start
    requests, staged = _ingest_inputs(spark, data_dir, root, start=start, size=size)
    result = ingest.run_batch(store, staged, ingest.list_length(requests), size, start=start,
                              quarantine_dir=f"{root}/quarantine")
    seeded = merge.seed_genres(_t(spark, data_dir, "genres"))
    seeded.coalesce(1).write.mode("errorifexists").parquet(f"{root}/genres")
    genres = spark.read.schema(seeded.schema).parquet(f"{root}/genres")
    return report.publish_analyses(result.catalog, genres, f"{root}/published")


def refresh_change_report(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the whole title list as one batch, publish the new report, and show how each figure moved.

    Only the old catalog is read whole. The batch's changed rows, taken away as
    they were and added as they are now, give the new figures.
    """
    root = new_run_dir(spark, "refresh")
    requests, staged = _ingest_inputs(spark, data_dir, root)
    store = ingest.open_store(spark, store_dir or f"{root}/catalog", _t(spark, data_dir, "movies"))
    genres = _t(spark, data_dir, "genres")
    last = store.latest().run
    total = ingest.list_length(requests)
    if total:
        ingest.run_batch(store, staged, total, size=total, start=0, quarantine_dir=f"{root}/quarantine")
    old = store.read_at(last)
    changes = write_new(store.history(last), root, "changes")
    new = spark.read.schema(CHANGES_SCHEMA).parquet(changes).select(*CATALOG_COLUMNS)
    gone = old.join(new.select("tmdb_id"), "tmdb_id", "left_semi").select(*CATALOG_COLUMNS)
    moved = gone.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    # A few sums for each genre and year, which both the report and the comparison read.
    before = figures.figure_sums(old, genres)
    before.coalesce(1).write.parquet(f"{root}/figures/before")
    before = spark.read.schema(before.schema).parquet(f"{root}/figures/before")
    after = figures.added(before, figures.figure_sums(moved, genres))
    after.coalesce(1).write.parquet(f"{root}/figures/after")
    after = spark.read.schema(after.schema).parquet(f"{root}/figures/after")
    report.write_report(figures.report_of(after), f"{root}/report")
    return figures.changed_figures(before, after)


def report_per_watch_list(
    spark: SparkSession, data_dir: str, size: int = ingest.DEFAULT_BATCH_SIZE, store_dir: str | None = None
) -> DataFrame:
    """Every watch list's own catalog, built from nothing, and its analyses.

    Replaces the tables ``catalogs`` and ``report`` under ``store_dir``, or starts them in a new folder.
    """
    root = store_dir or new_run_dir(spark, "watch-lists")
    requests, staged = _ingest_inputs(spark, data_dir, new_run_dir(spark, "staged"))
    catalogs = watch_lists.list_catalogs(requests, staged, size)
    # Sorted, so that reading one list skips the others.
    catalogs = SnapshotTable(spark, f"{root}/catalogs", catalogs.schema).replace(catalogs.sortWithinPartitions("list_name"))
    found = watch_lists.list_reports(catalogs, _t(spark, data_dir, "genres"))
    return SnapshotTable(spark, f"{root}/report", found.schema).replace(found)


# --------------------------------------------------------------- streaming


def response_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both response tables as streams, keeping the attempt to use per position."""
    from reelhouse.streaming.responses import land_responses

    return land_responses(spark, data_dir, new_run_dir(spark, "landing"))


def search_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog kept current by id from a stream of search responses."""
    from reelhouse.streaming.responses import stream_search_upserts

    return stream_search_upserts(
        spark, data_dir, _t(spark, data_dir, "movies"), new_run_dir(spark, "search_stream")
    )


def rating_stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog kept current by title from a stream of rating responses."""
    from reelhouse.streaming.responses import stream_rating_updates

    return stream_rating_updates(
        spark, data_dir, _t(spark, data_dir, "movies"), new_run_dir(spark, "rating_stream")
    )


def ingest_title_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-list files ingested as a stream, one catalog batch per file."""
    from reelhouse.streaming.title_files import ingest_title_files

    root = new_run_dir(spark, "title_stream")
    staged = ingest.materialize_staged(
        ingest.stage_lookups(
            None, _t(spark, data_dir, "search_responses"), _t(spark, data_dir, "rating_responses")
        ),
        f"{root}/staged",
    )
    store = ingest.open_store(spark, f"{root}/catalog", _t(spark, data_dir, "movies"))
    return ingest_title_files(spark, data_dir, store, staged, f"{root}/stream")


# ------------------------------------------------------------ chart tables


def rating_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the rating heat map: rank, genre and its mean rating."""
    movies, genres = _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    return report.rating_chart_data(report.results_report(movies, genres))


def popularity_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the popularity heat map: rank, genre and its mean popularity."""
    movies, genres = _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    return report.popularity_chart_data(report.results_report(movies, genres))


def year_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the releases bar chart: numeric year and its number of movies."""
    movies, genres = _t(spark, data_dir, "movies"), _t(spark, data_dir, "genres")
    return report.year_chart_data(report.results_report(movies, genres))
