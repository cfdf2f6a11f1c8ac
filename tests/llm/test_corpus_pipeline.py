"""The whole pipeline over odd and real rows: what each stage keeps is what its operator decides."""

import os

import corpus_pipeline

from reelhouse.llm.decontamination import drop_contaminated


def test_one_row_of_equal_rows_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text), (1, text), (1, text), (2, None), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] or "" for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == ["", "", "", text]


def test_columns_of_any_name_keep_their_values(spark):
    """Rows made up for the test, with names that the stages use themselves."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"own line\n{passage}", 7, "kept"), (2, f"{' '.join(f'other{i}' for i in range(30))}\n{passage}", 8, "kept too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int, _bad_text string")
    found = corpus_pipeline.line_dedup(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.removed_lines, r["_bad_text"]) for r in found] == [(7, "kept"), (8, "kept too")] and found[1].text == rows[1][1].split("\n")[0]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert drop_contaminated(docs.where("doc_id = 1"), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).columns == docs.columns
