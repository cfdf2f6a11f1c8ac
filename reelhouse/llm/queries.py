"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.archives import read_archives, write_archives
from reelhouse.llm.bpe import decode_ids, encode_text
from reelhouse.llm.common import limit_batches, read_input
from reelhouse.llm.decontamination import find_test_passages
from reelhouse.llm.hard_negatives import mine_hard_negatives
from reelhouse.llm.licenses import find_licenses
from reelhouse.llm.line_dedup import remove_repeated_lines
from reelhouse.llm.near_copies import find_near_copies
from reelhouse.llm.packing import pack, token_pieces
from reelhouse.llm.quality import fit_quality, judged
from reelhouse.llm.records import read_token_records, write_token_records
from reelhouse.llm.secrets import find_secrets
from reelhouse.llm.sharding import place_in_shards
from reelhouse.llm.tokens import default_tokenizer
from reelhouse.llm.vector_codes import compress_vectors
from reelhouse.llm.vectors import whole_vectors
from reelhouse.sources.snapshots import new_run_dir

SHARDS = 16


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of equal weight by their id."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = place_in_shards(
        read_input(spark, data_dir, "documents"), "doc_id", [1.0] * SHARDS,
        [(F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")],
    )
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = find_test_passages(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), F.col("doc_id")
    )
    return found.select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated", "spans",
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with how many of them look live.

    The table has no owners of its own: a source stands for the owner, and its
    texts in one language for a repository.
    """
    found = find_secrets(
        read_input(spark, data_dir, "documents"), F.col("doc_id"), F.col("source"), F.struct("source", "lang")
    )

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("spans", test)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "issued")
    return found.select(
        F.col("key").alias("doc_id"),
        count(lambda s: s["kind"] == "assign").alias("n_assign"),
        count(lambda s: s["kind"] == "access").alias("n_access"),
        count(lambda s: s["kind"] == "hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in each document."""
    found = find_licenses(read_input(spark, data_dir, "documents"), F.col("doc_id"))
    names = F.filter("found", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(names, lambda s: s["start"].cast("long"))
    return found.select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long"), F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back: where each lies and a digest of its ids."""
    folder = new_run_dir(spark, "token-records")
    write_token_records(read_input(spark, data_dir, "documents"), folder, default_tokenizer())
    return read_token_records(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece stands."""
    pieces = token_pieces(read_input(spark, data_dir, "documents"), default_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is good enough to train on."""
    documents = read_input(spark, data_dir, "documents")
    model = fit_quality(documents, read_input(spark, data_dir, "labels"))
    facts = documents.select("doc_id", judged(F.col("text"), model).alias("facts"))
    return facts.select(
        "doc_id", "facts.n_words", "facts.word_chars", "facts.n_symbols", "facts.n_dup_lines", "facts.n_repeat_words",
        "facts.base_failed", "facts.kept", "facts.score",
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each without the passages that an earlier one holds word for word."""
    return remove_repeated_lines(read_input(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then read them back: the size, digest and kind of each record."""
    files = write_archives(read_input(spark, data_dir, "pages"), new_run_dir(spark, "web-archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return find_near_copies(read_input(spark, data_dir, "documents"))


def reencoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token ids and decode these again: digests of both."""
    limit_batches(spark)
    tokenizer = default_tokenizer()
    ids = read_input(spark, data_dir, "documents").select("doc_id", encode_text(F.col("text"), tokenizer).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that look almost like a true match, for every hundredth embedding.

    Every seventh row first gets the next label, so that the table has labels that
    don't follow from its vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_vectors(read_input(spark, data_dir, "embeddings"), F.col("vec_id"), F.col("embedding"), 256, label=label)
    return mine_hard_negatives(rows, "id % 100 = 0").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), "positive_score", "negative_score",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of 16 hex digits, with what each code and each label loses."""
    rows = whole_vectors(read_input(spark, data_dir, "embeddings"), F.col("vec_id"), F.col("embedding"), 4096, label=F.col("label"))
    return compress_vectors(rows).select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")
