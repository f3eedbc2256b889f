"""Token ids of whole texts for a BPE vocabulary with word ends, as fast as single words allow.

The vocabulary file's normaliser and splitter never look across white space, so the ids of a text
are those of its space-separated parts in order.  Each worker keeps the ids of parts that it has
met.  New parts are merged by ``tiktoken``'s byte-pair core: the mark for the end of a word becomes
byte 0xFF, which no UTF-8 text holds.  Parts in which normalisation could matter go to the
``tokenizers`` library as they are.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

FILE = "word_bpe_49k.json"
END = b"\xff"
#: Parts whose ids a worker keeps, and bytes of their letters and ids; beyond either it starts afresh.
KEPT, KEPT_BYTES = 1_500_000, 64 << 20
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: ``str.split`` takes these for white space, the vocabulary's patterns do not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_loaded: dict[str, "WordTokens"] = {}


def default_file() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def load(path: str) -> "WordTokens":
    """The encoder for a vocabulary file, one per worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


class WordTokens(dict):
    """Space-separated part -> its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.held = 0
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"] for t in model["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        byte = {chr(b): b for b in shown}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {}
        for token, i in model["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(byte[c] for c in body) + END * (body != token)] = i
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece

    def __missing__(self, part: str) -> bytes:
        plain = part.isascii() or unicodedata.is_normalized("NFC", part)
        if plain and "<|" not in part and "Σ" not in part and not _SEPARATORS.search(part):
            ids = [i for p in _SPLIT.findall(part.lower()) for i in self.merge(p.encode() + END)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = np.array(ids, dtype="<u4").tobytes()
        size = 4 * len(part) + len(found)
        if len(self) >= KEPT or self.held + size > KEPT_BYTES:
            self.clear()
            self.held = 0
        if size <= KEPT_BYTES // 1000:  # a long part hardly comes again
            self[part] = found
            self.held += size
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four little-endian bytes each."""
        parts = regex.split("[ \t\n\v\f\r]+", text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, parts))
