"""Explicit schemas for every table the library reads or writes.

Schemas are never inferred: raw tables are read with these, JSON bodies are
decoded with these, and snapshots are read back with these.
"""

from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("tmdb_id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("release_date", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("tmdb_rating", T.DoubleType()),
        T.StructField("tmdb_vote_count", T.LongType()),
        T.StructField("tmdb_popularity", T.DoubleType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("omdb_rating", T.DoubleType()),
        T.StructField("omdb_vote_count", T.LongType()),
    ]
)
# Rows that ingest batches changed: the number of the batch, and the row after it.
CHANGES_SCHEMA = T.StructType(
    [
        CATALOG_SCHEMA["tmdb_id"],
        T.StructField("snapshot", T.LongType(), False),
        T.StructField("change", T.StringType(), False),
        *CATALOG_SCHEMA.fields[1:],
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
SEARCH_COLUMNS = [
    "title",
    "release_date",
    "overview",
    "genre_ids",
    "tmdb_rating",
    "tmdb_vote_count",
    "tmdb_popularity",
]
RATING_COLUMNS = ["imdb_id", "omdb_rating", "omdb_vote_count"]
# What ingest batches bring: the number of the batch, and its search values by id or its ratings by title.
BATCH_HITS_SCHEMA = T.StructType([CHANGES_SCHEMA[c] for c in ("tmdb_id", "snapshot", *SEARCH_COLUMNS)])
BATCH_RATINGS_SCHEMA = T.StructType([CHANGES_SCHEMA[c] for c in ("title", "snapshot", *RATING_COLUMNS)])

GENRES_SCHEMA = T.StructType(
    [
        T.StructField("genre_id", T.IntegerType(), False),
        T.StructField("genre_name", T.StringType()),
    ]
)

TITLE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType(), False),
        T.StructField("query_title", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TITLE_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("first_pos", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

SEARCH_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType(), False),
        T.StructField("query_title", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

RATING_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType(), False),
        T.StructField("query_title", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# One hit of the search source; only the fields the catalog keeps.
SEARCH_HIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)
SEARCH_BODY_SCHEMA = T.StructType(
    [T.StructField("results", T.ArrayType(SEARCH_HIT_SCHEMA))]
)

# The rating source answers with strings only; numbers are parsed later.
RATING_BODY_SCHEMA = T.StructType(
    [
        T.StructField("Title", T.StringType()),
        T.StructField("Year", T.StringType()),
        T.StructField("imdbID", T.StringType()),
        T.StructField("imdbRating", T.StringType()),
        T.StructField("imdbVotes", T.StringType()),
        T.StructField("Response", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), False),
        T.StructField("rank", T.LongType(), False),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# The standard genre dimension of the search source: id and name, in name order.
STANDARD_GENRES = [
    (28, "Action"),
    (12, "Adventure"),
    (16, "Animation"),
    (35, "Comedy"),
    (80, "Crime"),
    (99, "Documentary"),
    (18, "Drama"),
    (10751, "Family"),
    (14, "Fantasy"),
    (36, "History"),
    (27, "Horror"),
    (10402, "Music"),
    (9648, "Mystery"),
    (10749, "Romance"),
    (878, "Science Fiction"),
    (10770, "TV Movie"),
    (53, "Thriller"),
    (10752, "War"),
    (37, "Western"),
]

TABLE_SCHEMAS = {
    "title_requests": TITLE_REQUESTS_SCHEMA,
    "title_lists": TITLE_LISTS_SCHEMA,
    "search_responses": SEARCH_RESPONSES_SCHEMA,
    "rating_responses": RATING_RESPONSES_SCHEMA,
    "movies": CATALOG_SCHEMA,
    "genres": GENRES_SCHEMA,
}
