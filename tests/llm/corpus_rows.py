import random

import pytest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, region string, a int, ranges string"


def frame(spark, rows):
    """Documents from ``(doc_id, text[, lang, source])``, with more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), len(r[1] or ""), "x", 1, "y") for r in rows], SCHEMA)


def invented(seed, n=60):
    """Made-up texts: words of random syllables, copies, edited copies, a shared passage, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["an", "be", "Co", "dé", "e", "fu", "7"]) for _ in range(r.randint(1, 4)))
    line = lambda k: " ".join(word() for _ in range(k))
    shared = line(70)
    rows = []
    for i in range(n):
        text = line(r.choice([1, 2, 5, 40, 120]))
        if i % 5 == 1:
            text = r.choice(rows)[1] or ""
        elif i % 5 == 2:
            words = (r.choice(rows)[1] or "").split(" ")
            words[r.randrange(len(words))] = word()
            text = " ".join(words)
        elif i % 7 == 3:
            text = f"{line(9)}\n{shared} {line(9)}"
        rows.append((i * 3, text))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "!?"), (1004, line(30_000)), (1005, rows[0][1].upper()),
             (1006, "ab" * 400), (1007, "語 " * 50), (1008, "a\x1cb <|endoftext|> ﬁ é Σς")]
    return rows


@pytest.fixture(scope="session")
def rows():
    return invented(1)


@pytest.fixture(scope="session")
def docs(spark, rows):
    return frame(spark, rows).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return frame(spark, [(1, "x")]).where("false")
