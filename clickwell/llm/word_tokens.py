"""Whole texts to token ids with a ``tokenizers`` file whose tokens never span white space.

A worker remembers the ids of the words it has met, so the library only sees new ones.
"""

from __future__ import annotations

import sys
from array import array
from string import punctuation
from unicodedata import is_normalized

from clickwell.llm.worker import held

#: Words whose ids a worker keeps; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from code point 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: White space to Python's split() but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 16-bit integers."""
    values = array("H", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class _WordIds(dict):
    """Packed ids of words, filled when asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if not stem.lower().isalpha() or not is_normalized("NFC", word):
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word != (lower := word.lower()):
            ids = self[lower]
        elif word.islower():  # nothing to normalise or to split
            signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = packed([token.id for token in self.model.tokenize(signs)])
        else:
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes exactly as the library does, for vocabularies of up to 65,536 ids.

    The tokenizer must lower its input and drop white space before it splits words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16 or self.tokenizer.encode("A b,", add_special_tokens=False).ids != self.tokenizer.encode("a  B ,", add_special_tokens=False).ids:
            raise ValueError(f"{path}: not a lower-casing word tokenizer of up to 65,536 ids")
        self.words = _WordIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as little-endian unsigned 16-bit integers; NULL counts as empty."""
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, text.split()))


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, which must be at this path on every machine."""
    return held(("words", path), lambda: WordTokenizer(path))
