"""License notices, whole, changed and inside each other. The texts are made up around public license wording."""

from pyspark.sql import functions as F

from reelhouse.llm.licenses import LICENSE_NOTICES, find_licenses


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["key"]: r["found"] for r in find_licenses(docs, F.col("doc_id")).collect()}
    return [sorted({s["label"] for s in found[i]}) for i in range(len(texts))]


def test_the_longest_notice_names_the_license(spark):
    texts = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"], "Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "licensed under cc by the way": ["cc-by"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 and Creative Commons Attribution": ["cc-by", "cc-by-nc-sa"],
        "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"], "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "GNU Lesser General Public License": ["gpl", "lgpl"], "Licensed under": [], "creative commons": [],
    }
    assert labels(spark, list(texts)) == list(texts.values())


def test_every_notice_is_found_also_if_a_long_one_lacks_a_word(spark):
    whole = labels(spark, [f"first {words} last" for _, words in LICENSE_NOTICES])
    assert all(label in found for (label, _), found in zip(LICENSE_NOTICES, whole, strict=True))
    long = [(label, words.split()) for label, words in LICENSE_NOTICES if len(words.split()) > 10]
    changed = labels(spark, [" ".join([*words[:6], *words[7:]]) for _, words in long])
    assert len(long) >= 8 and all(label in found for (label, _), found in zip(long, changed, strict=True))
    halves = labels(spark, [" ".join(words[: len(words) // 2]) for _, words in long])
    assert all(label not in found or label == "apache" for (label, _), found in zip(long, halves, strict=True))


def test_many_notices_in_one_text_stay_apart(spark):
    text = "licensed under cc by sa or " * 2000
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    found = {r["key"]: r["found"] for r in find_licenses(docs, F.col("doc_id")).collect()}
    assert [(s["start"], s["end"], s["label"]) for s in found[1]] == [(6 * i, 6 * i + 5, "cc-by-sa") for i in range(2000)]
    assert found[2] == []
