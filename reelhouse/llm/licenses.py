"""Find license notices in texts by voting on diagonals against short templates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import ascii_words

# Labels and the wording that stands for them. The first three are names that count wherever they stand.
LICENSE_NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# The parts of a Creative Commons license, and the combinations that exist.
CREATIVE_COMMONS_PARTS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
CREATIVE_COMMONS = ["by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"]
# Short identifiers in source files, as words.
IDENTIFIERS = [
    ("agpl", "agpl 3 0"), ("apache", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("bsl", "bsl 1 0"), ("cc0", "cc0 1 0"),
    ("epl", "epl 2 0"), ("gpl", "gpl 2 0"), ("gpl", "gpl 3 0"), ("isc", "isc"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"), ("mit", "mit"),
    ("mpl", "mpl 2 0"), ("unlicense", "unlicense"), ("zlib", "zlib"),
]
LICENSE_NOTICES = [
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("bsl", "boost software license"),
    ("cc0", "creative commons zero"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    *[(f"cc-{x}", f"licensed under cc {x.replace('-', ' ')}") for x in CREATIVE_COMMONS],
    *[(f"cc-{x}", f"creative commons {' '.join(CREATIVE_COMMONS_PARTS[part] for part in x.split('-'))}") for x in CREATIVE_COMMONS],
    *[(f"cc-{x}", f"spdx license identifier cc {x.replace('-', ' ')}") for x in CREATIVE_COMMONS],
    *[(label, f"spdx license identifier {words}") for label, words in IDENTIFIERS],
]
GRAM_WORDS = 2
# A notice counts from this share of its grams on. Names and notices of fewer grams than SHORT_NOTICE need all of them.
NOTICE_SHARE = 0.8
SHORT_NOTICE = 10
# Words added to or missing from a notice move its later grams to a neighbouring diagonal.
DIAGONAL_GAP = 2


def template_grams(spark: SparkSession, templates: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """A row per ``GRAM_WORDS``-word gram of each (label, wording, exact) template, with its position."""
    rows = [
        (i, label, exact, len(words) - GRAM_WORDS + 1, at, words[at : at + GRAM_WORDS])
        for i, (label, wording, exact) in enumerate(templates)
        for words in [wording.split()]
        for at in range(len(words) - GRAM_WORDS + 1)
    ]
    schema = "template int, label string, exact boolean, n_grams int, place int, gram array<string>"
    return spark.createDataFrame(rows, schema).withColumn("gram_hash", F.xxhash64("gram"))


def find_licenses(
    documents: DataFrame,
    key: Column,
    text: str = "text",
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
) -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``found``, the license spans in it.

    A span has its ``label``, ``start`` and ``end`` in words (end exclusive),
    ``exact`` (a name found word for word) and ``score``, the share of the
    template's grams that voted for it. Null or empty texts have no words and
    no spans; repeated rows are judged one by one.

    Every word gram of every text is joined to the places where it stands in a
    template. Grams of one notice share the difference between the two places,
    its diagonal; votes are summed by diagonal, neighbouring diagonals are
    merged, and spans with enough of the template are kept. A notice inside a
    longer one isn't a span of its own: "CC BY-NC-SA" is no "CC BY-NC". Very long
    texts are spread over tasks by their words, and only their spans come together.
    """
    spark = documents.sparkSession
    # The templates are the few listed above, so their grams always fit into a broadcast.
    grams = F.broadcast(template_grams(spark, [(*x, True) for x in names] + [(*x, False) for x in notices]))
    rows = documents.select(key.alias("key"), ascii_words(F.col(text)).alias("words"), F.monotonically_increasing_id().alias("row"))
    # Place 0 gives each document one row that is kept whether or not anything is found.
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(0)))
    rows = rows.select("row", "key", "words", F.size("words").alias("n_words"), F.explode(places).alias("at"))
    rows = rows.withColumn("seen", F.when(F.col("at") > 0, F.slice("words", F.col("at"), F.lit(GRAM_WORDS)))).drop("words")
    votes = (
        rows.join(grams, (F.xxhash64("seen") == F.col("gram_hash")) & (F.col("seen") == F.col("gram")), "left")
        .where((F.col("at") == 0) | F.col("template").isNotNull())
        .withColumn("diagonal", F.col("at") - 1 - F.col("place"))
        .groupBy("row", "template", "diagonal").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
            F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"),
            F.count("template").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"),
        )
    )
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("exact"), 0).otherwise(DIAGONAL_GAP)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("band", F.sum("apart").over(by_diagonal))
        .groupBy("row", "template", "band").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
            F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"),
            F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"),
        )
    )
    score = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    long_enough = F.col("high") - F.col("low") < 2 * F.col("n_grams")
    least = F.when(F.col("exact") | (F.col("n_grams") < SHORT_NOTICE), 1.0).otherwise(NOTICE_SHARE)
    kept = (score >= least) & (F.col("exact") | long_enough)
    spans = merged.where(F.col("template").isNull() | kept).withColumns({
        "start": F.col("low") - 1, "end": F.col("high") - 1 + GRAM_WORDS, "score": score, "notice": F.col("template").isNotNull() & ~F.col("exact"),
    })
    # The notice that reaches furthest among those that begin no later; of equal reach, the longest.
    reach = F.struct("end", -F.col("start"))
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.col("notice") & F.coalesce(F.max(F.when(F.col("notice"), reach)).over(before) > reach, F.lit(False))
    span = F.struct("start", "end", "label", "exact", "score")
    return spans.withColumn("inside", inside).groupBy("row").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("template").isNotNull() & ~F.col("inside"), span))).alias("found"),
    ).drop("row")
