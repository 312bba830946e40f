"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

# Words that one Python worker remembers, and the longest word it does remember.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# How byte-level vocabularies write each byte: as its own character where that is visible, else as one from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: b for b in _VISIBLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))
}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Id bytes by word; a word that is not known yet is encoded when it is asked for.

    The vocabulary must ignore case and treat letters and punctuation apart. A word of small letters is then a
    single unit, which the vocabulary's model takes directly; that is several times faster than the way
    through its normaliser. Anything unusual goes that way.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def _encode(self, word: str) -> bytes:
        if word.isalpha():
            if word.islower():
                if word.isascii():
                    return _packed([t.id for t in self.model.tokenize(word)])
                if unicodedata.is_normalized("NFC", word):
                    characters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                    return _packed([t.id for t in self.model.tokenize(characters)])
            elif "\N{GREEK CAPITAL LETTER SIGMA}" not in word and (small := word.lower()).islower():
                if word.isascii() or small.isalpha() and unicodedata.is_normalized("NFC", word):
                    return self[small]
        elif word[-1] in ".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        packed = self._encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self[""] = b""
            self[word] = packed
        return packed


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The word table of this Python worker; later tasks in the same worker go on with it."""
    return WordIds(path)


def encode(text: str | None, words: WordIds) -> bytes:
    """Ids of a whole text; null is the empty text.

    The text is encoded word by word, so the vocabulary must be one that drops
    white space and never joins characters across it. Then the ids equal those
    of the whole text, and common words are encoded once.
    """
    if not text:
        return b""
    return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
