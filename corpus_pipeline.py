"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, written as Parquet:

1. ``quality``: texts that fail the rules, or resemble poor texts, go.
2. ``line_dedup``: passages that an earlier document holds word for word are cut.
3. ``near_copies``: one document of each group of near copies stays.
4. ``decontamination``: documents that repeat passages of the benchmark go.
5. ``packing``: what is left becomes sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read_input, written
from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.line_dedup import without_repeated_lines
from reelhouse.llm.near_copies import keep_one_of_each_group
from reelhouse.llm.packing import pack, token_pieces
from reelhouse.llm.quality import LEAST_WORDS, fit_quality, keep_good
from reelhouse.llm.tokens import default_tokenizer


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents worth training on, judged by a model fitted on these documents and their labels."""
    return keep_good(docs, fit_quality(docs, read_input(spark, data_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages. What is left of a copy goes if it is too short to be a document."""
    n_words = F.size(F.filter(F.split("document.text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    return without_repeated_lines(docs).where(F.col("removed").isNull() | (n_words >= LEAST_WORDS)).select("document.*")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and all documents that have none."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return drop_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, with the sequence and the offset of each piece."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    A null text counts as empty and has too few words to stay. Other columns
    may hold nulls and have any name; they reach the last stage unchanged.
    Empty tables give no sequences.
    """
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
