"""Hard negatives and vector codes against plain versions that look at all pairs."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelhouse.llm import hard_negatives, queries, vector_codes


@pytest.fixture(scope="module")
def vectors(tmp_path_factory) -> tuple[str, list[dict]]:
    """A folder with made-up embeddings: clusters, equal vectors, ties, missing values and odd numbers."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(6)]
    rows = []
    for i in range(900):
        centre = rng.choice(centres)
        vector = [c + rng.gauss(0, 0.1) for c in centre] if i % 5 else list(centres[0])
        rows.append({"vec_id": i * 5, "embedding": vector, "label": rng.choice([0, 0, 0, 1, 2, 3])})
    rows[3]["embedding"] = None
    rows[20]["embedding"] = [None, *rows[20]["embedding"][1:]]
    rows[40]["embedding"] = [math.nan, *rows[40]["embedding"][1:]]
    rows[60]["embedding"] = [math.inf, *rows[60]["embedding"][1:]]
    rows[80]["embedding"] = [0.0] * 16
    rows[100]["embedding"] = [-x for x in centres[0]]
    for row in rows[7::50]:
        row["label"] = None
    rows[120]["label"] = 9  # the only one of its label
    folder = str(tmp_path_factory.mktemp("vectors"))
    kinds = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("label", pa.int32())])
    table = pa.Table.from_pylist(rows, kinds)
    for name in ("id", "vector", "window"):  # names that the jobs use themselves
        table = table.append_column(name, pa.array(["x"] * len(rows)))
    pq.write_table(table, f"{folder}/embeddings.parquet", row_group_size=100)
    rows = [r for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist() if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    return folder, rows


def all_hard_negatives(rows: list[dict]) -> set[tuple]:
    rows = [r for r in rows if r["label"] is not None]
    label = {r["vec_id"]: (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"] for r in rows}
    whole = np.array([[math.floor(256 * x) for x in r["embedding"]] for r in rows])
    ids = [r["vec_id"] for r in rows]
    out = set()
    for at, anchor in enumerate(ids):
        if anchor % 100:
            continue
        ranked = sorted(((-int(s), i) for s, i in zip(whole @ whole[at], ids, strict=True) if i != anchor))
        for s, positive in [x for x in ranked if label[x[1]] == label[anchor]][:5]:
            fits = [(n, i) for n, i in ranked if label[i] != label[anchor] and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(anchor, positive, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("blocks", [(32_768, 512), (100, 40)])
def test_hard_negatives_are_those_among_all_pairs(spark, vectors, monkeypatch, blocks):
    folder, rows = vectors
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1] // 2)
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", blocks[1])
    found = queries.hard_negatives(spark, folder).collect()
    expected = all_hard_negatives(rows)
    assert len(found) == len(expected) > 50
    assert {tuple(r) for r in found} == expected


def test_lists_leave_out_rows_that_cannot_reach_the_threshold():
    rng = np.random.default_rng(1)
    rows, queries_ = rng.integers(-200, 200, (400, 24)), rng.integers(-200, 200, (7, 24))
    rows[:200] //= 8
    index = hard_negatives.BlockIndex(np.arange(400), rows)
    scores = queries_ @ rows.T
    limits = np.sort(scores, 1)[:, -6].astype(float)
    pairs = {(int(q), int(r)) for query, row in index.reaching(queries_, limits) for q, r in zip(query, row, strict=True)}
    assert pairs >= {(q, r) for q, r in zip(*np.nonzero(scores >= limits[:, None]), strict=True)}
    assert len(pairs) < 0.2 * scores.size


def plain_codes(rows: list[dict]) -> tuple[dict, str]:
    """Codes and errors with every entry compared, in plain Python numbers."""
    size = len(rows[0]["embedding"]) // 8
    whole = {r["vec_id"]: [math.floor(4096 * x) for x in r["embedding"]] for r in rows}
    parts = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(8)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(books[p]))

    for _ in range(6):
        groups = defaultdict(list)
        for v in parts.values():
            for p, part in enumerate(v):
                groups[p, nearest(p, part)[1]].append(part)
        for (p, i), own in groups.items():
            books[p][i] = tuple(sum(c) // len(own) for c in zip(*own, strict=True))
    codes = {i: [nearest(p, part) for p, part in enumerate(v)] for i, v in parts.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{e:02x}" for _, e in c), sum(d for d, _ in c)) for i, c in codes.items()}, hashlib.sha256(text.encode()).hexdigest()


def test_codes_are_those_of_comparing_every_entry(spark, vectors, monkeypatch):
    folder, rows = vectors
    monkeypatch.setattr(vector_codes, "CACHED_CELLS", 30)
    codes, digest = plain_codes(rows)
    by_label = defaultdict(int)
    for r in rows:
        by_label[r["label"]] += codes[r["vec_id"]][1]
    found = {r.vec_id: r for r in queries.compressed_vectors(spark, folder).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == codes
    assert {r["vec_id"]: by_label[r["label"]] for r in rows} == {i: r.label_error for i, r in found.items()}
    assert {r.codebooks_sha256 for r in found.values()} == {digest}


def test_cells_leave_out_entries_but_never_the_nearest():
    rng = np.random.default_rng(2)
    entries, points = rng.integers(-3000, 3000, (16, 3)), rng.integers(-6000, 6000, (5000, 3))
    search = vector_codes.NearestEntry(entries)
    assert search.lists_of(points).mean() < 0.7
    distances = np.square(points[:, None] - entries).sum(2)
    nearest, distance = search.find(points)
    assert (nearest == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_empty_tables_and_few_rows(spark, vectors, tmp_path):
    table = pq.read_table(f"{vectors[0]}/embeddings.parquet")
    for n in (0, 2):
        (tmp_path / str(n)).mkdir()
        pq.write_table(table.slice(0, n), f"{tmp_path}/{n}/embeddings.parquet")
        assert queries.hard_negatives(spark, f"{tmp_path}/{n}").count() == 0
        assert queries.compressed_vectors(spark, f"{tmp_path}/{n}").count() == n
