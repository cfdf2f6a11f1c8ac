import random

from reelhouse.llm import queries
from reelhouse.llm.line_dedup import remove_repeated_lines


def line(rng, n):
    return " ".join("".join(rng.choices("klmnopqrst", k=5)) for _ in range(n))


def test_a_shared_passage_stays_only_where_it_stands_first(spark):
    rng = random.Random(3)
    passage = line(rng, 60)
    short_lines = "\n".join(line(rng, 9) for _ in range(30))
    own = [line(rng, 25) for _ in range(8)]
    texts = {
        1: f"{own[1]}\n{passage}\n{own[2]}", 2: f"{passage}\n{own[3]}", 3: f"{own[4]}\n{own[5]}\n{passage}", 4: f"{own[6]}\n{short_lines}",
        5: f"short\n{own[7]}\n{short_lines}\nshort", 6: None, 7: "", 8: "short\nshort\nshort",
    }
    rows = [(i, t, "kept", "clash") for i, t in sorted(texts.items(), reverse=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, cuts string")
    found = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert {i: r["text"] for i, r in found.items() if i in (1, 2, 3, 4, 6, 7, 8)} == {
        1: texts[1], 2: own[3], 3: f"{own[4]}\n{own[5]}", 4: texts[4], 6: None, 7: "", 8: texts[8],
    }
    assert (found[5]["text"], found[5]["removed_lines"]) == (f"short\n{own[7]}\nshort", 30)
    assert all(r["row"] == "kept" and r["cuts"] == "clash" for r in found.values())


def shortened(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in remove_repeated_lines(docs).orderBy("doc_id").collect()]


def test_short_lines_of_a_repeated_passage_go_with_it(spark):
    rng = random.Random(5)
    passage = "\n".join(line(rng, n) for n in (30, 12, 30))
    mixed = "\n".join(["", line(rng, 3), line(rng, 25), "", line(rng, 4), " ", line(rng, 40), line(rng, 2), ""])
    own = [line(rng, 8) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]}\n{passage}\n{own[2]}", passage, mixed, mixed, f"{own[3]}\n\n{mixed}"]
    assert shortened(spark, texts) == [texts[0], f"{own[1]}\n{own[2]}", "", mixed, "", f"{own[3]}\n\n"]


def test_passages_of_short_lines_go_wherever_they_stand(spark):
    rng = random.Random(11)
    passages = ["\n".join(line(rng, 14) for _ in range(4)) for _ in range(25)]

    def among_own_lines():
        before, after = ("\n".join(line(rng, rng.randint(3, 15)) for _ in range(rng.randint(1, 6))) for _ in range(2))
        return before, after

    first, second = [among_own_lines() for _ in passages], [among_own_lines() for _ in passages]
    texts = [f"{a}\n{p}\n{b}" for (a, b), p in zip(first + second, passages * 2, strict=True)]
    assert shortened(spark, texts) == texts[: len(passages)] + [f"{a}\n{b}" for a, b in second]


def test_a_text_keeps_the_first_of_its_own_repetitions(spark):
    assert shortened(spark, ["\n".join(["word"] * n) for n in (30, 19)]) == ["\n".join(["word"] * 30), "\n".join(["word"] * 19)]
    assert shortened(spark, ["\n".join(["two words"] * 35)]) == ["\n".join(["two words"] * 10)]


def repeated_by_definition(texts: list[str], least_words: int = 20) -> list[str]:
    """Each text without the lines of any passage of enough words that an earlier text holds."""
    out, seen = [], set()
    for text in texts:
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= least_words]
        cut = {i for a, b in runs if tuple(lines[a:b]) in seen for i in range(a, b)}
        out.append("\n".join(x for i, x in enumerate(lines) if i not in cut))
        seen |= {tuple(lines[a:b]) for a, b in runs}
    return out


def test_whole_texts_equal_a_search_of_all_passages(spark):
    rng = random.Random(17)
    pool = [line(rng, rng.choice([1, 3, 8, 8, 12, 25])) for _ in range(40)]
    texts = []
    for _ in range(60):
        parts, left = [], list(range(40))
        while len(parts) < 12:  # runs of the pool's lines, each at most once in a text
            at, n = rng.randrange(40), rng.randint(1, 6)
            parts += [pool[i] for i in range(at, min(at + n, 40)) if i in left]
            left = [i for i in left if not at <= i < at + n]
            parts.append(line(rng, rng.randint(1, 30)))
        texts.append("\n".join(parts))
    assert shortened(spark, texts) == repeated_by_definition(texts) != texts


def test_passages_without_spaces_count_by_their_length(spark):
    rng = random.Random(2)
    passage = "\n".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(180)) for _ in range(15))
    assert shortened(spark, [f"{passage}\na", f"b\n{passage}", "c\nd"]) == [f"{passage}\na", "b", "c\nd"]
