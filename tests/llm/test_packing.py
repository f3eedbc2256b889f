"""Packing: every token in its place, in few rows, and token ids that read back."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import docs, nothing, rows
from tokenizers import Tokenizer

from corater.llm.packedfiles import best_fit_decreasing, packed_rows, write_packed_rows
from corater.llm.packing import fullest, minimum_slack, pack_documents
from corater.llm.wordtokens import WordTokens, default_file


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(default_file())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}


def test_fullest_combination_is_a_largest_subset_sum():
    r = random.Random(2)
    for _ in range(100):
        counts = dict(sorted(Counter(r.randint(1, 30) for _ in range(r.randint(0, 9))).items(), reverse=True))
        room, sums = r.randint(0, 60), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = fullest(counts, room)
        assert all(taken[n] <= counts[n] for n in taken)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("plan", [minimum_slack, best_fit_decreasing])
def test_plans_place_every_piece_once(plan):
    r = random.Random(1)
    for _ in range(60):
        capacity = r.choice([7, 30, 100])
        counts = Counter(r.randint(1, capacity) for _ in range(r.randint(0, 200)))
        rows, ranks = defaultdict(list), defaultdict(list)
        for length, rank, n, row, each, offset in plan(dict(counts), capacity):
            for j in range(n):
                ranks[length].append(rank + j)
                rows[row + j // each].append((offset + j % each * length, length))
        assert {n: sorted(x) for n, x in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for row in rows.values():
            ends = np.cumsum([0, *(n for _, n in sorted(row))])
            assert [at for at, _ in sorted(row)] == ends[:-1].tolist() and ends[-1] <= capacity


def test_packed_documents(docs, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, capacity=256).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert {i: sorted(p) for i, p in pieces.items()} == {
        i: [(at // 256, at, len(x[at:at + 256]), crc(x[at:at + 256])) for at in range(0, len(x), 256)] for i, x in ids.items()}
    for row in sequences.values():
        assert [at for at, _ in sorted(row)] == np.cumsum([0, *(n for _, n in sorted(row))])[:-1].tolist()
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 1


def test_token_rows_read_back(docs, ids, tmp_path):
    path = os.path.join(tmp_path, "rows")
    found = defaultdict(dict)
    for r in write_packed_rows(docs, path, capacity=256).collect():
        tokens, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(tokens) == r.n_tokens == r.cumulative_lengths[-1] <= 256
        for i, piece, a, b in zip(r.doc_ids, r.pieces, r.cumulative_lengths, r.cumulative_lengths[1:]):
            found[i][piece] = tokens[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in found.items()} == ids


def test_empty_tables(nothing):
    assert pack_documents(nothing).count() == packed_rows(nothing).count() == 0


def test_ids_beyond_sixteen_bits_are_refused(docs, monkeypatch):
    monkeypatch.setattr("corater.llm.packing.END_ID", 1 << 16)
    with pytest.raises(Exception, match="does not fit into 16 bits"):
        packed_rows(docs).count()


def test_kept_parts_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr("corater.llm.wordtokens.KEPT_BYTES", 100_000)
    words = WordTokens(default_file())
    whole = Tokenizer.from_file(default_file())
    for text in ("語" * 5000, *(f"part{i} word{i}" for i in range(3000))):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert sum(4 * len(part) + len(ids) for part, ids in words.items()) == words.held <= 100_000
