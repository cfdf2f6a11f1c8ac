from pyspark.sql import functions as F

from reelhouse.llm.secrets import find_secrets


def test_owners_and_repositories_are_counted_exactly(spark):
    # Passwords made up for the test, each published by three owners in one repository each.
    rows = spark.range(30_000).select("id", F.concat(F.lit("password=madeupsecret"), F.floor(F.col("id") / 3)).alias("text"))
    found = find_secrets(rows, F.col("id"), F.col("id"), F.col("id")).select(F.explode("spans").alias("s"))
    assert [tuple(r) for r in found.select("s.owners", "s.repositories").distinct().collect()] == [(3, 3)]
