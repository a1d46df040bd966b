"""Encode whole texts with a byte-level BPE file of the tokenizers library.

Byte-level BPE never merges across the places where its splitting pattern
cuts, and that pattern always cuts before the last white-space character in
front of a word and between a word and common punctuation.  So a text's ids are
those of its chunks in order, and the ids of a chunk that was seen before come
from a bounded cache.  Texts that spell out a token of the file, such as its
end-of-text mark, are encoded in one piece instead.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = r'.,;:!?()|&*%#$"'
_CHUNKS = re.compile(f"[{_WHITE}]+(?![^{_WHITE}])| ?[^\\W_]++(?![^{_WHITE}{_MARKS}])| ?[^{_WHITE}]+|[{_WHITE}]")
_CACHED_CHUNKS = 400_000
_CACHED_CHARS = 40
# Byte-level BPE spells each byte as a printable character: itself, or one from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    They equal those of the library's own call for the whole text, so a special
    token that a text spells out gets its id.  The mapping itself is the cache
    of chunks.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        if chunk[chunk[:1] == " ":].isalpha():  # one word, which the pattern leaves whole
            spelled = chunk.encode().decode("latin-1").translate(_SPELLED)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= _CACHED_CHARS:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty."""
        if len(self) > _CACHED_CHUNKS:
            self.clear()
        text = text or ""
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join([self[c] for c in _CHUNKS.findall(text)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; later tasks find its cache filled."""
    return TextEncoder(path)
