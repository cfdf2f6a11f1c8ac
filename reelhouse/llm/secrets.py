"""Find credentials in texts, and tell copied examples from ones that belong to somebody."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written


class Kind(NamedTuple):
    """A pattern, the group that holds the secret, and the least length of that group."""

    name: str
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()  # lower-case text without one of these has no match


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = [
    Kind("assign", ASSIGNMENT, 2, 12, ("passw", "secret", "token", "api")),
    Kind("access", "AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    # Runs of hex digits are looked for at their least length, as nearly every word holds shorter ones.
    Kind("hex", "[0-9a-f]{16,}", 0, 16),
]
# Tokens that carry their issuer's prefix. They are reported only if they belong to few owners.
ISSUED = Kind(
    "issued", r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20,
    ("gh", "glpat-", "xox", "sk_live_", "aiza"),
)
# A value that so many owners publish is an example that people copy.
COPIED_OWNERS = 3


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """All matches of ``kind`` with the number of characters before each since the last one."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secret = found if kind.group == 0 else F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    gaps = F.split(text, kind.pattern, -1)
    rows = F.zip_with(
        F.arrays_zip(found.alias("match"), secret.alias("secret")), F.slice(gaps, 1, F.size(found)),
        lambda m, gap: F.struct(
            F.lit(order).alias("kind"), F.char_length(gap).alias("gap"),
            F.char_length(m["match"]).alias("length"), m["secret"].alias("secret"),
        ),
    )
    if not kind.hints:
        return F.when(F.regexp_like(text, F.lit(kind.pattern)), rows)
    lowered = F.lower(text)
    hinted = lowered.contains(kind.hints[0])
    for hint in kind.hints[1:]:
        hinted = hinted | lowered.contains(hint)
    return F.when(hinted, rows)


def find_secrets(
    documents: DataFrame,
    key: Column,
    owner: Column,
    repository: Column,
    text: str = "text",
    base: Sequence[Kind] = tuple(BASE_KINDS),
    owned: Sequence[Kind] = (ISSUED,),
    copied_owners: int = COPIED_OWNERS,
) -> DataFrame:
    """One row per document: ``key`` and ``spans``, the credentials in its text by start.

    A span has ``start`` and ``end`` in code points (end exclusive), the
    position of its kind (``base``, then ``owned``), the ``kind``, in how many
    ``repositories`` and by how many ``owners`` its secret is published in the
    whole corpus, and ``live``: fewer than ``copied_owners`` own it. Kinds in
    ``owned`` are left out where they are not live. Null or empty texts have no
    spans; a null owner or repository is one of its own; repeated rows are
    judged one by one.
    """
    kinds = [*base, *owned]
    whole = F.coalesce(F.col(text), F.lit(""))
    # One row of kind -1 keeps each document, found anything or not.
    nothing = F.array(F.struct(
        F.lit(-1).alias("kind"), F.lit(0).alias("gap"), F.lit(0).alias("length"), F.lit(None).cast("string").alias("secret")
    ))
    found = [F.coalesce(_matches(whole, kind, i), F.slice(nothing, 1, 0)) for i, kind in enumerate(kinds)]
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), key.alias("key"),
        F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"),
        F.concat(nothing, *found).alias("found"),
    )
    rows = (
        texts.select("row", "key", "owner", "repository", F.posexplode("found").alias("nth", "m"))
        .select("row", "key", "owner", "repository", "nth", "m.kind", "m.gap", "m.length",
                F.sha2("m.secret", 256).alias("digest"), F.char_length("m.secret").alias("secret_length"))
    )
    rows = written(rows, "secrets")

    least = F.element_at(F.array(*[F.lit(k.least) for k in kinds]), F.col("kind") + 1)
    up_to = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(up_to).cast("int"))
        .where((F.col("kind") < 0) | (F.col("secret_length") >= F.when(F.col("kind") >= 0, least)))
    )
    # Each owner counts once for a secret, however often it repeats it, before the secrets meet.
    uses = rows.where("kind >= 0").select("digest", "owner", "repository").distinct()
    spread = uses.groupBy("digest").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    # Rows without a secret get a key of their own, or all would meet in one task.
    placed = placed.withColumn("digest", F.coalesce("digest", F.col("row").cast("string")))
    judged = placed.join(spread, "digest", "left").withColumn("live", F.col("owners") < copied_owners)
    names = F.element_at(F.array(*[F.lit(k.name) for k in kinds]), F.col("kind") + 1)
    span = F.struct(
        (F.col("end") - F.col("length")).alias("start"), F.col("kind").alias("order"), "end",
        F.when(F.col("kind") >= 0, names).alias("kind"), "repositories", "owners", "live",
    )
    reported = (F.col("kind") >= 0) & ((F.col("kind") < len(base)) | F.col("live"))
    return judged.groupBy("row").agg(
        F.first("key").alias("key"), F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")
    ).drop("row")
