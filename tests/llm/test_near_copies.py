import random

from pyspark.sql import functions as F

from reelhouse.llm import near_copies


def test_a_family_can_have_more_indexes_than_sets(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "INDEX_SHINGLES", 50)
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(f"x{i}" for i in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_near_copies(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2}


def test_a_large_family_is_searched_in_bounded_blocks(spark, monkeypatch):
    """Texts made up as edits of edits of one text, so that all may be linked and many are not."""
    monkeypatch.setattr(near_copies, "INDEX_SHINGLES", 2000)
    rng = random.Random(4)
    texts = [[f"w{i}" for i in range(80)]]
    for _ in range(250):
        edited = list(rng.choice(texts[-25:]))
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(80)] = f"n{rng.randrange(10**9)}"
        texts.append(edited)
    sets = [{tuple(t[i : i + 5]) for i in range(76)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]

    most = []
    blocks = near_copies.search_blocks

    def watched(*args):
        rows = blocks(*args)
        size = F.sum(F.octet_length("shingles") / 8)
        most.append(rows.groupBy("home", "part", "block", "asks").agg(size.alias("n")).agg(F.max("n")).first()[0])
        return rows

    monkeypatch.setattr(near_copies, "search_blocks", watched)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_near_copies(docs).collect()}
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)
    assert sum(map(len, sets)) > 9 * 2000 and max(most) < 2 * 2000
