"""reelhouse: a Spark-native movie catalog builder and analyser.

A title list is looked up in a search source and a rating source; the saved
answers are parsed, validated and merged into a catalog keyed by movie id, in
resumable batches or as Structured Streaming jobs. From the catalog the
library computes mean rating and popularity per genre and releases per year,
and publishes them as a report table and chart-ready tables.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst can prune, push down and
code-generate the work.
"""

__all__ = ["schemas"]
