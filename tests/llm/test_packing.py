"""Packing token pieces: where they go, and what has to be moved for it."""

import os

from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.llm.packing import pack


def test_packing_leaves_the_ids_where_they_are(spark):
    lengths = [1 + i * 37 % 90 for i in range(300)]
    pieces = spark.createDataFrame([(i, n, bytes(4 * n)) for i, n in enumerate(lengths)], "doc_id long, length long, ids binary")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packed = pack(pieces, size=100)
        plan = packed._jdf.queryExecution().executedPlan().toString()
        rows = packed.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted((r.doc_id, r.length, len(r.ids)) for r in rows) == [(i, n, 4 * n) for i, n in enumerate(lengths)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100


def test_written_token_ids_take_less_than_two_thirds_of_their_size(spark):
    ids = F.unhex(F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(
        F.lpad(F.hex(F.pmod(F.xxhash64("id", i), F.lit(1 << 12))), 4, "0"), F.lit("0000")
    ))))
    table = written(spark.range(2000).select(ids.alias("ids")), "packing-test")
    files = [f.removeprefix("file://").removeprefix("file:") for f in table.inputFiles()]
    assert table.agg(F.sum(F.octet_length("ids"))).first()[0] == 4_000_000 and sum(map(os.path.getsize, files)) < 2_600_000
