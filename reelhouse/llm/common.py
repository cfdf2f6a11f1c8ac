"""What the text jobs share: native word expressions and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.snapshots import new_run_dir
from reelhouse.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII that is neither a digit nor a lower-case letter separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# Texts reach Python in Arrow batches of about so many bytes, not of so many rows.
TEXT_BATCH = "2m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Keep a batch of whole texts small in the session, which otherwise takes 10,000 of any length.

    Each task holds several copies of a batch, in the JVM and in Python. A limit
    that the session has already is left as it is.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a parquet table in the shared folder, to be read several times.

    Later stages read files that every executor sees, so losing an executor
    costs no recomputation, and ids drawn while writing stay fixed. The files
    stay until the whole job is done, so they are packed more tightly than by default.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def ascii_words(text: Column) -> Column:
    """Words of ``text``: runs of digits, lower-cased letters and non-ASCII characters. Null has none."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK)
    return F.filter(parts, lambda w: w != "")


# A side of a join with at most so many rows (of a few numbers each) is sent to all executors.
SMALL_ROWS = 300_000


def if_small(df: DataFrame) -> DataFrame:
    """``df``, a written table of a few numbers per row, marked for broadcast unless it has too many rows."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
