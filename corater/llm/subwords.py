"""Byte-pair encoding and decoding of whole texts for a byte-level vocabulary file.

Words that a worker has not met are merged together: their symbols lie in one flat array, and each
numpy round looks up all neighbouring pairs by binary search in the sorted merge table and joins
those of the lowest rank.  Words stay independent, so thousands of them take as many rounds as the
slowest one.

In a long word without breaks the lowest pair of each stretch is joined, not only that of the whole
word.  That is safe when no lower pair is near enough for a token to reach from it: a merge only makes
pairs of higher rank than its own, and no token is longer than a stretch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from corater.llm.tables import texts

FILE = "byte_bpe_50k.json"
#: What the vocabulary's splitter takes for one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of words and ids that a worker keeps between batches, and of text that it handles at once.
KEPT_BYTES = 64 << 20
SLICE_BYTES = 2 << 20
#: The rank of pairs that do not merge.
NEVER = np.iinfo(np.int32).max

_loaded: dict[str, "Subwords"] = {}


def default_file() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def load(path: str) -> "Subwords":
    """The encoder for a vocabulary file, one per worker process."""
    if path not in _loaded:
        _loaded[path] = Subwords(path)
    return _loaded[path]


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}  # bytes that stand for themselves
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start+1, ..`` for each range, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Subwords:
    """A vocabulary: its merge table, its tokens' bytes and the ids of words met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, characters = file["model"]["vocab"], byte_characters()
        value = {c: b for b, c in enumerate(characters)}
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        spelled = {i: bytes(value[c] for c in token) for token, i in vocabulary.items() if token not in added}
        spelled |= {i: token.encode() for token, i in added.items()}
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(s) for s in self.spelling])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(self.spelling), dtype=np.uint8)

        self.single = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]).reshape(-1, 3)
        self.made = pairs[:, 2]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank_of = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_of]
        self.stretch = int(self.lengths.max())

        self.added = added
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ranks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The rank of each symbol with the next one of its word; :data:`NEVER` where they do not merge."""
        found = np.full(len(symbols), NEVER, dtype=np.int32)
        if len(self.keys):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found[:-1] = np.where(self.keys[at] == pair, self.rank_of[at], NEVER)
        found[ends - 1] = NEVER
        return found

    def chosen(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which pairs to join now: the lowest around, from the left where they overlap."""
        parts = -(-lengths // self.stretch)
        word = np.repeat(np.arange(len(lengths)), parts)
        within = _ranges(np.zeros(len(lengths), dtype=np.int64), parts)
        begin = np.repeat(np.cumsum(lengths) - lengths, parts) + within * self.stretch
        lowest = np.minimum.reduceat(ranks, begin)
        near = lowest.copy()
        beside = np.flatnonzero(word[1:] == word[:-1])
        near[beside] = np.minimum(near[beside], lowest[beside + 1])
        near[beside + 1] = np.minimum(near[beside + 1], lowest[beside])
        take = (ranks == np.repeat(near, np.diff(begin, append=len(ranks)))) & (ranks != NEVER)
        # neighbours of one rank are one symbol repeated: join every second pair from the first on
        at = np.flatnonzero(take)
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        count = np.diff(first, append=len(at))
        second = (np.arange(len(at)) - np.repeat(first, count)) % 2 == 1
        # such a row that starts outside the stretch has to wait for its start
        left = at[first]
        waits = (left > 0) & (ranks[left - 1] == ranks[left])
        take[at[second | np.repeat(waits, count)]] = False
        return take

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) word as little-endian signed 32-bit numbers."""
        symbols = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        number, done = np.arange(len(words)), []
        while len(number):
            ends = np.cumsum(lengths)
            ranks = self.ranks(symbols, ends)
            ready = np.minimum.reduceat(ranks, ends - lengths) == NEVER
            if ready.any():
                whole = np.repeat(ready, lengths)
                done.append((number[ready], lengths[ready], symbols[whole]))
                symbols, ranks, number, lengths = symbols[~whole], ranks[~whole], number[~ready], lengths[~ready]
                if not len(number):
                    break
            take = self.chosen(ranks, lengths)
            at = np.flatnonzero(take)
            symbols[at] = self.made[ranks[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            lengths = np.add.reduceat(stays, np.cumsum(lengths) - lengths, dtype=np.int64)
            symbols = symbols[stays]
        found = [b""] * len(words)
        for numbers, counts, ids in done:
            ids, at = ids.astype("<i4").tobytes(), 0
            for i, count in zip(numbers.tolist(), counts.tolist()):
                found[i] = ids[at:at + 4 * count]
                at += 4 * count
        return found

    def encode(self, batch: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian signed 32-bit numbers; added tokens keep their own id."""
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        if not self.known:
            self.known = {token: np.array([i], dtype="<i4").tobytes() for token, i in self.added.items()}
        split = []
        for text in batch:
            if self.split and self.split.search(text):
                split.append([w for part in self.split.split(text)
                              for w in ([part] if part in self.added else WORD.findall(part))])
            else:
                split.append(WORD.findall(text))
        new = list(set().union(*split).difference(self.known))
        if new:
            spelled = [w.encode() for w in new]
            ids = self.merge(spelled)
            self.known.update(zip(new, ids))
            self.size += sum(map(len, spelled)) + sum(map(len, ids)) + 100 * len(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ids ``bounds[i]:bounds[i+1]``; broken characters become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.pool[_ranges(self.starts[ids], lengths)].tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def _slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int):
    """Rows of a batch in slices of about ``limit``; one larger row makes a slice of its own."""
    total, at = np.cumsum(sizes), 0
    while at < len(batch):
        start = total[at] - sizes[at]
        to = max(at + 1, int(np.searchsorted(total, start + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, nothing cut, padded or added.

    Null text counts as empty and has no ids.  Repeated rows are encoded as often as they occur;
    rows without a ``doc_id`` are left out.
    """
    path = tokenizer_file or default_file()

    def run(batches):
        encoder = load(path)
        for batch in batches:
            for b in _slices(batch, pc.binary_length(batch.column("text")).to_numpy(), SLICE_BYTES):
                ids = encoder.encode(b.column("text").to_pylist())
                bounds = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text that each row of token ids stands for.

    Ids that the vocabulary lacks, and nulls, stand for nothing; null ``ids`` give an empty text.
    """
    path = tokenizer_file or default_file()

    def run(batches):
        decoder = load(path)
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()
            for b in _slices(batch, counts, SLICE_BYTES // 4):
                length = pc.fill_null(pc.list_value_length(b.column("ids")), 0).to_numpy()
                ids = pc.fill_null(pc.list_flatten(b.column("ids")), -1).to_numpy(zero_copy_only=False)
                real = (ids >= 0) & (ids < len(decoder.spelling))
                bounds = np.cumsum([0, *real])[np.cumsum([0, *length])]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"),
                                                  pa.array(decoder.decode(ids[real], bounds), pa.string())],
                                                 names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
