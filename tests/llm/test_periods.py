"""Repeating stretches against a search that tries every period at every word."""

import random

import numpy as np

from corater.llm import periods
from corpus_rows import docs, frame, nothing, rows


def every_run(words):
    """``start, period, length`` of all runs."""
    smallest = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                smallest.setdefault((start - q, i - start + q), q)
            i = max(i, start + 1)
    return sorted((start, q, length) for (start, length), q in smallest.items())


def without_repeats(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_and_what_is_left(spark, docs, rows):
    line = "the same seven words stand here again"
    made = [(5000, " ".join([line] * 9 + ["end"] + [line] * 3)), (5001, "x " * 40 + "y " + "x " * 40 + "y"), (5002, "a A " * 9),
            (5003, "  b\x1c " * 8), (5004, "one\ttwo\n" * 6), (5004, "one\ttwo\n" * 6), (None, "c " * 20)]
    found = periods.collapse_runs(docs.unionByName(frame(spark, made))).collect()
    want = []
    for i, text in rows + made[:-1]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 2000 else []  # the one long text is random
        want.append((i, [(s, n, q) for s, q, n in runs], without_repeats(words, runs)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(want)


def test_random_sequences():
    r = random.Random(2)
    for _ in range(400):
        texts = []
        for _ in range(r.randint(1, 4)):
            words = [r.randrange(r.choice([1, 2, 3, 40])) for _ in range(r.choice([0, 1, 12, 40, 130]))]
            if words and r.random() < .6:  # the end of the text goes round in a circle
                a = r.randrange(len(words))
                p = 1 + (len(words) - a) // r.randint(3, 10)
                words = [words[a + (i - a) % p] if i > a else w for i, w in enumerate(words)]
            texts.append(words)
        found = periods.find_runs(np.array(sum(texts, []), dtype=np.int64), np.cumsum([0, *map(len, texts)]))
        assert [tuple(f) for f in found.tolist()] == [(i, s, n, q) for i, t in enumerate(texts) for s, q, n in every_run(t)]


def test_one_word_throughout_a_long_text():
    words = np.zeros(200_000, dtype=np.int64)
    assert periods.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 0, 200_000, 1]]


def test_no_documents(nothing):
    assert periods.collapse_runs(nothing).count() == 0
