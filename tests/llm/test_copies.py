"""Exact copies, near copies and repeated passages against plain brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corater.llm import components, exact, neardup, repeats
from corater.llm.components import least_reachable
from corater.llm.neardup import linked
from corpus_rows import LOWER, docs, frame, nothing, rows


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact.exact_duplicates(docs).collect()} == want
    # a filter of 256 cells has to split its input into slices and gives the same
    assert {tuple(r) for r in exact.exact_duplicates(docs, cell_bits=8).collect()} == want
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_groups(rows, size, percent):
    sets, group = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), g, g == i) for i, g in group.items()}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, size, percent):
    found = neardup.near_duplicates(docs, size, percent)
    assert {tuple(r) for r in found.collect()} == near_groups(rows, size, percent)


def test_crowded_cluster_is_compared_across_blocks(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(base))]
    for i in range(1, 90):
        words = list(base)
        words[i % 58 + 1] = f"x{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 10)
    monkeypatch.setattr(neardup, "SHARED", 3)
    assert {tuple(r) for r in neardup.near_duplicates(frame(spark, rows), 3, 85).collect()} == near_groups(rows, 3, 85)


def test_pairs_with_a_common_template_are_compared_in_small_groups(spark, monkeypatch):
    template = [f"w{i}" for i in range(70)]
    rows = []
    for i in range(60):
        own = [f"x{i}-{k}" for k in range(30)]
        rows += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + own[:-1] + ["y"]))]
    groups, confirm = [], neardup._confirm

    def watched(members, *more):
        groups.append(members.groupBy("cluster", "block").count().agg({"count": "max"}).first()[0])
        return confirm(members, *more)

    monkeypatch.setattr(neardup, "_confirm", watched)
    monkeypatch.setattr(neardup, "LOOSE", 0.3)
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 10)
    monkeypatch.setattr(neardup, "SHARED", 3)
    assert {tuple(r) for r in neardup.near_duplicates(frame(spark, rows), 3, 85).collect()} == near_groups(rows, 3, 85)
    assert max(groups) < 40


@pytest.mark.parametrize("piece", [40, 10**6])
def test_links_and_components(spark, monkeypatch, piece):
    monkeypatch.setattr(components, "PIECE", piece)  # several pieces, or all links in one
    random = np.random.default_rng(3)
    links = random.integers(0, 300, (200, 2))
    root = least_reachable(300, *links.T)
    found = components.components(spark.createDataFrame(links.tolist(), "a long, b long")).collect()
    touched = {int(x) for a, b in links for x in (a, b) if a != b}
    assert {(r.node, r.component) for r in found} == {(x, int(root[x])) for x in touched}
    assert linked([np.array([1, 2, 3, 4]), np.array([9]), np.array([1, 2, 3, 5]), np.array([1, 2, 3, 4])], 60).tolist() == [0, 1, 0, 0]


def test_repeated_strings(docs, rows):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    want = set()
    for k, b in data.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone])) > 0).sum())
        want.add((k, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    assert any(w[2] for w in want)
    assert {(*tuple(r)[:5], bytes(r.kept_bytes)) for r in repeats.remove_repeats(docs).collect()} == want


def test_empty_tables(nothing):
    for result in (exact.exact_duplicates(nothing), neardup.near_duplicates(nothing), repeats.remove_repeats(nothing)):
        assert result.count() == 0
