import random

from reelhouse.llm.quality import fit_quality, keep_good


def test_toxic_texts_without_a_label_are_rejected(spark):
    # Labels and insults are made up for the test. Texts with an id from 600 on have no label.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    toxic = {i for i in range(800) if i % 4 == 0}
    texts = [rng.choices(words, k=120) for _ in range(800)]
    for i in toxic:
        for at in rng.sample(range(120), 4):
            texts[i][at] = rng.choice(["nitwit", "dimwit", "halfwit"])
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in keep_good(docs, fit_quality(docs, labels)).collect()}
    held_out = set(range(600, 800))
    assert len(held_out & toxic & kept) <= 2 and len((held_out - toxic) & kept) >= 145
