"""Encoding against the tokenizers library, decoding as an exact round trip."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corater.llm import subwords
from corpus_rows import docs, frame, nothing, rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(subwords.default_file())


def test_texts_as_the_library_encodes_and_decodes_them(docs, rows, library):
    found = {r.doc_id: (r.ids, r.text) for r in subwords.decode_ids(subwords.encode_texts(docs)).collect()}
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert found == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want.items()}
    assert all(found[i][1] == (t or "") for i, t in rows)


def test_long_words_and_odd_characters(library):
    r = random.Random(5)
    letters = lambda of, n: "".join(r.choice(of) for _ in range(n))
    odd = ["a" * 3000, "ab" * 700 + "a", "-" * 999, letters("abcdefghijklmnopqrstuvwxyz", 4000), letters("aab", 3000), "語言模型" * 300,
           "a<|endoftext|> b  <|endoftext|>", "<|endoftext|><|endoftext|>", " \t\n x  y   ", "it's we'll 'S don’t ½ ² ٣ 3a",
           "\x1c\x1d a\x1e\x85b\xa0c d　f", "é 🎉🎉👍🏽", "\x00​", ""]
    encoder = subwords.Subwords(subwords.default_file())
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(odd)] == \
        [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_words_met_before_are_dropped_at_the_limit(library, monkeypatch):
    monkeypatch.setattr(subwords, "KEPT_BYTES", 500)
    encoder = subwords.Subwords(subwords.default_file())
    for text in ("one two three four five", "five<|endoftext|> six", "seven one"):
        assert np.frombuffer(encoder.encode([text])[0], "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) < 6


def test_ids_without_a_token(spark, nothing, library):
    cut = library.encode("語", add_special_tokens=False).ids[:-1]
    rows = [(1, None), (2, []), (3, [-5, 40, None, 999_999]), (4, cut), (4, cut)]
    found = subwords.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, ""), (2, ""), (3, library.decode([40])), *[(4, "�")] * 2]
    assert subwords.encode_texts(nothing).count() == 0
