"""Judge texts by simple rules, by how much more they resemble trusted texts than the whole corpus, and by toxic words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import limit_batches
from reelhouse.llm.hashing import Words, slices, windows, words

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
# One- and two-word grams fall into so many buckets; two tables of them go to every task.
BUCKET_BITS = 17
# So many labelled documents are used, chosen by their ids' hashes: half to count, half to set the threshold.
LABELLED_SAMPLE = 40_000
# The thresholds reject at most this share of the trusted documents that set them, each one half of it.
TRUSTED_LOSS = 0.002
# A word counts as toxic if the log of how much more often toxic texts use it than trusted ones is above this.
TOXIC_RATIO = 2

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
FACTS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "score": pa.float64(), "toxicity": pa.float64(), "kept": pa.bool_(),
}
FACTS_TYPE = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "base_failed: boolean, score: double, toxicity: double, kept: boolean>"
)


class QualityModel(NamedTuple):
    """The log-likelihood ratio of each gram bucket and the least mean of a good text; the same for toxic words and the most."""

    ratios: np.ndarray
    threshold: float
    toxic: np.ndarray
    most_toxic: float


def _gram_buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every one- and two-word gram, and the number of its text."""
    pairs, at = windows(found, 2)
    grams = np.concatenate([found.hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return grams.astype(np.int64), np.concatenate([found.text_of, found.text_of[at]])


def _word_buckets(found: Words) -> np.ndarray:
    return (found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _scores(found: Words, n_texts: int, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's grams, 0 for texts without words."""
    buckets, text_of = _gram_buckets(found)
    total = np.bincount(text_of, ratios[buckets], n_texts)
    return total / np.maximum(np.bincount(text_of, minlength=n_texts), 1)


def _toxicity(found: Words, n_texts: int, toxic: np.ndarray) -> np.ndarray:
    """Mean weight of each text's words, 0 for texts without toxic ones."""
    total = np.bincount(found.text_of, toxic[_word_buckets(found)], n_texts)
    return total / np.maximum(np.diff(found.first), 1)


def _repeated_words(found: Words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a window which the text holds more than once."""
    keys, at = windows(found, REPEAT_WINDOW)
    keys = keys + found.text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # apart for each text
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(found.hashes) + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + REPEAT_WINDOW] -= 1
    return np.bincount(found.text_of, np.cumsum(change)[:-1] > 0, n_texts).astype(np.int64)


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _sum_by_text(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    ends = bounds.tolist()
    return np.fromiter((np.count_nonzero(marked[a:b]) for a, b in zip(ends, ends[1:])), np.int64, len(ends) - 1)


def text_facts(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    """The facts and the verdict about each text."""
    parts = []
    for some in slices(texts):
        found, n = words(some), len(some)
        n_words = np.diff(found.first)
        solid = ((found.data & 0xC0) != 0x80) & ~np.isin(found.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
        repeated = _repeated_words(found, n)
        failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
        score, toxicity = _scores(found, n, model.ratios), _toxicity(found, n, model.toxic)
        columns = [
            n_words, _sum_by_text(solid, found.bounds), _sum_by_text(SYMBOLS[found.data], found.bounds),
            np.fromiter((_repeated_lines(x) for x in some.to_pylist()), np.int64, n), repeated,
            failed, score, toxicity, ~failed & (score >= model.threshold) & (toxicity <= model.most_toxic),
        ]
        parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FACTS.values(), strict=True)], list(FACTS)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(FACTS.items())))


def judged(text: Column, model: QualityModel) -> Column:
    """A struct of the facts about ``text`` and ``kept``, the verdict. Null counts as an empty text, which fails."""

    @F.arrow_udf(FACTS_TYPE)
    def judge(texts: pa.Array) -> pa.Array:
        return text_facts(texts, model)

    return judge(text)


def fit_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", sample: int = LABELLED_SAMPLE, loss: float = TRUSTED_LOSS
) -> QualityModel:
    """Compare the grams of trusted texts (quality 1, toxic 0) with those of all texts.

    Grams are counted over every document. Of ``sample`` labelled ids one half
    gives the trusted counts, and the other sets the threshold: the score that
    separates trusted from all other labelled texts best, but loses at most a
    share of ``loss`` of the trusted ones. A few insults hardly move that score,
    so words that toxic texts use far more often have a threshold of their own. Rows of ``labels`` with nulls are left out. Without
    labelled documents nothing is rejected by score.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    order = F.xxhash64("doc_id")
    known = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg((F.min("quality") * (1 - F.max("toxic"))).cast("int").alias("good"), F.max("toxic").cast("int").alias("toxic"))
        .orderBy(order, "doc_id").limit(sample)
        .select(F.col("doc_id").alias("id"), "good", "toxic", (F.pmod(order, F.lit(2)) == 0).alias("counts"))
    )
    known = spark.createDataFrame(known.toPandas(), known.schema)  # at most `sample` rows of four numbers
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col(text).alias("text"))
    marked = texts.join(F.broadcast(known), "id", "left")
    size = 1 << BUCKET_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, trusted, plain, toxic = np.zeros((4, size), np.int64)
        for batch in batches:
            good, bad = (np.asarray(batch[c].to_numpy(zero_copy_only=False), bool) for c in ("trusted", "toxic"))
            low = 0
            for some in slices(batch["text"]):
                found = words(some)
                buckets, text_of = _gram_buckets(found)
                every += np.bincount(buckets, minlength=size)
                trusted += np.bincount(buckets[good[low + text_of]], minlength=size)
                single, text_of = _word_buckets(found), found.text_of
                plain += np.bincount(single[good[low + text_of]], minlength=size)
                toxic += np.bincount(single[bad[low + text_of]], minlength=size)
                low += len(some)
        seen = np.flatnonzero(every)
        columns = {"bucket": seen, "n": every[seen], "good": trusted[seen], "plain": plain[seen], "toxic": toxic[seen]}
        yield pa.RecordBatch.from_pydict(columns)

    trusted = F.coalesce(F.col("counts") & (F.col("good") == 1), F.lit(False))
    toxic = F.coalesce(F.col("counts") & (F.col("toxic") == 1), F.lit(False))
    counts = (
        marked.select("text", trusted.alias("trusted"), toxic.alias("toxic"))
        .mapInArrow(count, "bucket long, n long, good long, plain long, toxic long")
        .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("n", "good", "plain", "toxic"))).toPandas()  # a row per bucket
    )
    every, good = np.ones(size), np.ones(size)
    every[counts["bucket"]] += counts["n"]
    good[counts["bucket"]] += counts["good"]
    ratios = np.log(good / good.sum()) - np.log(every / every.sum())
    if not counts["good"].sum():
        return QualityModel(np.zeros(size), -np.inf, np.zeros(size), np.inf)
    weights = np.zeros(size)
    expected = counts["plain"] * (counts["toxic"].sum() / counts["plain"].sum())
    weights[counts["bucket"]] = np.log((counts["toxic"] + 1) / (expected + 1))
    weights[weights <= TOXIC_RATIO] = 0

    model = QualityModel(ratios, -np.inf, weights, np.inf)
    held = texts.join(F.broadcast(known.where("NOT counts")), "id")
    scored = (
        held.select("good", "toxic", judged(F.col("text"), model).alias("facts")).where("NOT facts.base_failed")
        .select("good", "toxic", F.round("facts.score", 3).alias("score"), F.round(-F.col("facts.toxicity"), 3).alias("mildness"))
        .groupBy("score", "mildness", "good", "toxic").agg(F.count("*").alias("n")).toPandas()  # at most a row per labelled text
    )

    def cut(by: str, poor: pd.Series) -> float:
        sums = pd.DataFrame({by: scored[by], "good": scored["good"] * scored["n"], "poor": poor * scored["n"]}).groupby(by).sum()
        sums = sums[sums.sum(axis=1) > 0]
        return best_cut(sums.index.to_numpy(), sums["good"].to_numpy(), sums["poor"].to_numpy(), loss / 2)

    # Texts without toxic words are never too toxic.
    return model._replace(threshold=cut("score", 1 - scored["good"]), most_toxic=max(0.0, -cut("mildness", scored["toxic"])))


def best_cut(scores: np.ndarray, good: np.ndarray, poor: np.ndarray, loss: float) -> float:
    """The least score to keep, given how many good and poor texts have each of the ascending ``scores``."""
    if not len(scores) or not poor.sum():
        return -np.inf
    lost = np.concatenate([[0], np.cumsum(good)]) / max(good.sum(), 1)
    caught = np.concatenate([[0], np.cumsum(poor)]) / poor.sum()
    worth = np.where(lost <= loss, caught - lost, -1)
    cut = int(np.argmax(worth))  # texts below position `cut` go
    if cut == 0:
        return -np.inf
    return float(scores[cut - 1] + 0.0005 if cut == len(scores) else (scores[cut - 1] + scores[cut]) / 2)


def keep_good(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text passes, with all their columns."""
    limit_batches(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("document"), judged(F.col(text), model).alias("verdict"))
    return rows.where("verdict.kept").select("document.*")
