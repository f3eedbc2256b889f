"""Operators that judge what a text says: languages, quality, likeness, licenses and benchmark passages."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from corater.llm.decontamination import contamination
from corater.llm.language import learn_languages, predict_languages
from corater.llm.languagemodel import SMOOTHING, cross_entropy_difference
from corater.llm.licenses import PHRASES, license_scan
from corater.llm.quality import quality_scores
from corpus_rows import LOWER, docs, frame, nothing, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up(kind, n, seed, length=40):
    """Made-up sentences from the syllables of one kind of text."""
    r = random.Random(f"{kind}{seed}")
    return [" ".join("".join(r.choices(kind.split(), k=r.randint(1, 3))) for _ in range(length)) for _ in range(n)]


A, B = "th en er ing wh", "sch ung ü ver ein"


def test_languages(spark, nothing):
    known = [(i, t, "xa", None) for i, t in enumerate(made_up(A, 40, 0))] + [(i + 100, t, "xb", None) for i, t in enumerate(made_up(B, 40, 0))]
    learned = learn_languages(frame(spark, [*known, (999, None, "xa", None), (998, "the", None, None)]))
    assert learned.languages == ["xa", "xb"]
    new = [*made_up(A, 20, 1), *made_up(B, 20, 1), None, "", "12 !?", made_up(B, 1, 2, 20_000)[0]]
    found = {r.doc_id: r for r in predict_languages(frame(spark, list(enumerate(new))), learned).collect()}
    assert [found[i].lang_pred for i in range(44)] == ["xa"] * 20 + ["xb"] * 20 + ["und"] * 3 + ["xb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(nothing, learned).count() == 0
    assert {r.lang_pred for r in predict_languages(frame(spark, [(1, "the")]), learn_languages(nothing)).collect()} == {"und"}


def test_quality_of_documents_that_were_not_labelled(spark, nothing):
    good, bad = made_up(A, 120, 0), [t.upper().replace(" ", "!! ") for t in made_up(A, 120, 1)]
    rows = [(i, t, "xa", f"site{i % 3}") for i, t in enumerate([*good, *bad])]
    labels = spark.createDataFrame([(i, i < 120) for i in range(0, 240, 2)] + [(5000, None)], "doc_id long, good boolean")
    docs = frame(spark, [*rows, (900, None, None, None), (901, "", "xa", None)])
    found = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(found) == 242
    assert sum(found[i].kept == (i < 120) for i in range(1, 240, 2)) >= 118
    assert quality_scores(nothing, labels).count() == 0
    assert {r.evidence for r in quality_scores(docs, labels.where("false")).collect()} == {0.5}


def test_sparse_sites_are_drawn_to_their_surroundings(spark):
    junk = lambda seed: made_up(A, 1, seed)[0].upper().replace(" ", "!! ")
    rows = [(i, made_up(A, 1, i)[0] if i % 2 else junk(i), "xa", "good" if i % 2 else "bad") for i in range(200)]
    rows += [(i, made_up(A, 1, i // 2)[0], "xb", "good" if i % 2 else "bad") for i in range(500, 504)]
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(150)], "doc_id long, good boolean")
    found = {r.doc_id: r for r in quality_scores(frame(spark, rows), labels).collect()}
    assert found[0].host_quality < 0.3 < 0.7 < found[1].host_quality
    assert found[500].host_quality < found[500].path_quality < found[500].evidence
    assert found[500].evidence == found[501].evidence and found[500].quality < found[501].quality


def test_likeness_to_target(spark, nothing):
    rows = list(enumerate([*made_up(A, 60, 0), *made_up(B, 60, 0), None, "!"]))
    target = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    found = {r.doc_id: r for r in cross_entropy_difference(frame(spark, rows), target).collect()}
    assert len(found) == 122 and found[120].score is None and found[121].n_words == 0
    assert max(found[i].score for i in range(1, 60, 2)) < min(found[i].score for i in range(60, 120))
    assert cross_entropy_difference(nothing, target).count() == 0


def test_rare_words_count_in_a_large_corpus(spark):
    common = " ".join(["the of and to"] * 60_000)
    rows = [(0, common), (1, common), (2, "quokka burrow"), (3, "quokka burrow"), (4, "lathe spindle"), (5, "lathe spindle"),
            (6, "gneiss"), (7, "quokka burrow"), (8, "lathe spindle")]
    target = spark.createDataFrame([(0,), (2,), (3,)], "doc_id long")
    found = {r.doc_id: r.score for r in cross_entropy_difference(frame(spark, rows), target).collect()}
    assert found[7] < found[6] < found[8]


def test_likeness_is_that_of_a_direct_count(spark, docs, rows):
    chosen = [i for i, _ in rows if i % 2 == 0]
    split = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for i, t in rows}
    grams = {i: Counter([*w, *zip(w, [*w[1:], None])]) for i, w in split.items()}
    every, size = sum(grams.values(), Counter()), len({w for ws in split.values() for w in ws})
    inside = sum((grams[i] for i in chosen), Counter())
    more = SMOOTHING
    scale = sum(len(split[i]) for i in chosen) / sum(map(len, split.values()))
    found = cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in chosen], "doc_id long")).collect()
    assert len(found) == len(rows)
    for r in found:
        own, w = grams[r.doc_id], split[r.doc_id]
        if not w:
            assert r.score is None
            continue
        for loss, count, total in (
                (r.target_loss, lambda g: inside[g] - own[g] * (r.doc_id in chosen), sum(len(split[i]) for i in chosen if i != r.doc_id)),
                (r.background_loss, lambda g: scale * (every[g] - own[g]), scale * (sum(map(len, split.values())) - len(w)))):
            single = sum(math.log((total + more * size) / (count(x) + more)) for x in w)
            pair = sum(math.log((count(x) + more * (size + 1)) / (count((x, y)) + more)) for x, y in zip(w, [*w[1:], None]))
            assert loss == pytest.approx((single + pair) / 2 / len(w))


def test_licenses(spark, docs, rows, nothing):
    notices = [(2000, "CC-BY cc by, All Rights\nReserved. all rights"), (2001, "x " * 30 + "Licensed under the Apache License, Version 2.0!"),
               (2002, "Permission is hereby granted, entirely free of charge, to any person obtaining a copy of this software "
                      "and the associated documentation files"), (2003, "cc bye general public licenses")]
    found = {r.doc_id: r for r in license_scan(docs.unionByName(frame(spark, notices))).collect()}
    assert len(found) == len(rows) + 4
    for i, text in [*rows, *notices]:
        words = WORD.findall((text or "").translate(LOWER))
        places = [(k, label) for label, p in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places})))
        assert tuple(found[i])[1:6] == want
    assert [found[i].labels for i in range(2000, 2004)] == ["cc-by,reserved", "apache", "mit", ""]
    assert found[2001].score == 1 and 0.75 <= found[2002].score < 1
    assert license_scan(nothing).count() == 0


def test_contamination(spark, docs, rows, nothing):
    long = next(t for _, t in rows if t and len(t.split()) == 120)
    items = [(1, " ".join(long.split()[20:50]).upper()), (2, "ab " * 3), (3, None), (4, ""), (5, long), (None, long), (6, "語 語")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item)
    found = {r.doc_id: r for r in contamination(docs, benchmark).collect()}
    for i, text in rows:
        words, hit, ids = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    ids |= windows[tuple(words[k:k + size])]
        want = (len(words), len(hit), sorted(str(x) for x in ids if x), bool(hit) and 20 * len(hit) >= len(words))
        r = found[i]
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == want
        assert set(r.item_ids) <= set(r.near_item_ids) and sum(s.end - s.start for s in r.spans) == len(hit)
    assert any(r.contaminated for r in found.values())
    assert contamination(nothing, benchmark).count() == 0
    assert not any(r.n_hit for r in contamination(docs, benchmark.where("false")).collect())


def test_near_matches_have_words_out_of_place(spark):
    words = made_up(A, 1, 9, 13)[0].split()
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    moved = " ".join([*words[:6], "between", *words[6:]])
    r = contamination(frame(spark, [(1, moved)]), benchmark).first()
    assert (r.n_hit, r.item_ids, r.near_item_ids) == (0, [], ["7"])


@pytest.mark.parametrize("text", ["", "one", "one two"])
def test_short_items_are_one_window(spark, text):
    benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
    r = contamination(frame(spark, [(1, "zero one two three")]), benchmark).first()
    assert r.n_hit == len(text.split())
