"""Language of whole texts from bit-sliced Bloom filters of typical n-grams.

Learning keeps, for each language, the 4-byte n-grams that make up at least ``TYPICAL`` of its text,
at most ``1 / TYPICAL`` of them however large the corpus.  They go into one Bloom filter whose cells
are bitmasks with a bit per language, so that one lookup returns all languages that contain an n-gram.
A text's language is the one with the most n-grams, less those that the filter reports by mistake.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import settle, texts
from corater.llm.wordhash import Slice, mix, slices

TYPICAL = 1e-4
HASHES = 3
CELLS_PER_GRAM = 32
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Bytes as they count in n-grams: ASCII letters and bytes beyond ASCII; all else is a blank.
_CLASS = np.full(256, 32, dtype=np.uint32)
_CLASS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
_BLANKS = 32 * 0x010101


def lowered(column: pa.Array) -> pa.Array:
    return pa.array([t.lower() if t else "" for t in column.to_pylist()], pa.string())


def text_grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of each lower-cased text as integers, and their bounds by text; runs of blanks are left out."""
    c = _CLASS[part.data]
    n = max(0, len(c) - 3)
    grams = c[:n] << 24 | c[1:n + 1] << 16 | c[2:n + 2] << 8 | c[3:n + 3] if n else np.empty(0, np.uint32)
    use = (grams >> 8 != _BLANKS) & (grams & 0xFFFFFF != _BLANKS)
    for border in range(1, 4):  # n-grams that would reach into the next text
        at = part.offsets[1:-1] - border
        use[at[(at >= 0) & (at < n)]] = False
    total = np.concatenate([[0], np.cumsum(use)])
    return grams[use], total[np.minimum(part.offsets, n)]


class LanguageFilter:
    """Bloom filter with a cell of 64 language bits for every 64 languages."""

    def __init__(self, languages: list[str], grams: list[np.ndarray]):
        self.languages = languages
        size = max((1, *(len(g) for g in grams))) * min(8, max(1, len(languages)))
        self.cells = np.zeros((-(-max(1, len(languages)) // 64), size * CELLS_PER_GRAM), dtype=np.uint64)
        for i, own in enumerate(grams):
            for cell in self.places(own):
                self.cells[i // 64, cell] |= np.uint64(1 << i % 64)
        filled = [np.mean(self.cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        self.mistaken = np.array(filled) ** HASHES

    def places(self, grams: np.ndarray) -> list[np.ndarray]:
        wide = mix(grams.astype(np.uint64))
        step = wide >> np.uint64(32) | np.uint64(1)
        return [((wide + np.uint64(i) * step) & np.uint64(0xFFFFFFFF)) % np.uint64(self.cells.shape[1]) for i in range(HASHES)]

    def counts(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """N-grams of each text in each language, corrected for mistaken answers."""
        places, sizes = self.places(grams), np.diff(bounds)
        out = np.zeros((len(sizes), len(self.languages)))
        for word, cells in enumerate(self.cells):
            mask = cells[places[0]]
            for p in places[1:]:
                mask &= cells[p]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                total = np.concatenate([[0], np.cumsum(mask >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)])
                found = total[bounds[1:]] - total[bounds[:-1]]
                out[:, i] = np.maximum(0, (found - sizes * self.mistaken[i]) / (1 - self.mistaken[i]))
        return out


def learn_languages(docs: DataFrame, typical: float = TYPICAL) -> LanguageFilter:
    """The filter for all values of ``lang`` in ``docs`` (``text, lang``); rows without one are ignored."""

    def run(batches):
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            text = lowered(b.column("text"))
            langs = np.array(b.column("lang").to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                for part in slices(text.filter(pa.array(langs == lang)), 8 << 20):
                    gram, n = np.unique(text_grams(part)[0], return_counts=True)
                    if lang in held:
                        gram, where = np.unique(np.concatenate([held[lang][0], gram]), return_inverse=True)
                        n = np.bincount(where, np.concatenate([held[lang][1], n])).astype(np.int64)
                    held[lang] = gram, n
        for lang, (gram, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                                              pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = settle(known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
                    "language-grams")
    total = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(total)
    if not languages:
        return LanguageFilter([], [])
    least = F.create_map(*(F.lit(x) for lang, n in total.items() for x in (lang, typical * n)))
    rows = counts.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toArrow()
    names, grams = np.array(rows["lang"].to_pylist(), dtype=object), rows["gram"].to_numpy()
    return LanguageFilter(languages, [grams[names == name] for name in languages])


def predict_languages(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``.

    ``score`` is the share of the best language among all languages' n-grams.  ``lang_pred`` is
    ``und`` with score 0 if the text is null or has no letter, or if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        names = shared.value.languages
        for b in batches:
            text = lowered(b.column("text"))
            for part in slices(text):
                pred, score = [UNKNOWN] * len(part), np.zeros(len(part))
                if names:
                    counts = shared.value.counts(*text_grams(part))
                    best = counts.argmax(axis=1)
                    score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
                    own = text.slice(part.first, len(part)).to_pylist()
                    pred = [names[k] if _LETTER.search(t) else UNKNOWN for k, t in zip(best, own)]
                    score[[p == UNKNOWN for p in pred]] = 0
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(part.first, len(part)), pa.array(pred, pa.string()),
                                                  pa.array(np.clip(score, 0, 1))], names=["doc_id", "lang_pred", "score"])

    return texts(docs).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
