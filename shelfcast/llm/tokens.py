"""Token ids of texts, a word at a time.

For a tokenizer that drops white space, a text's ids are those of its words one
after the other.  Each Python worker remembers the ids of the words it has met,
so a repeated word costs a look-up.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer


#: Letters that each have one lower-case form and no other spelling, then punctuation.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class _Remembered(dict):
    """Ids by word, as little-endian 32-bit integers; starts afresh when full."""

    def __init__(self, find, size: int = 500_000):
        super().__init__()
        self.find, self.size = find, size

    def __missing__(self, word):
        if len(self) >= self.size:
            self.clear()
        self[word] = found = self.find(word)
        return found


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordTokenizer:
    """Encodes texts with a tokenizer file whose tokens never span white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = self.tokenizer.model
        self.parts = _Remembered(lambda part: _packed([t.id for t in model.tokenize(part)]))
        self.words = _Remembered(self._word)
        # How the tokenizer spells each letter, if it lower-cases words and parts them from punctuation as most do.
        letters = "".join(c for i in range(0x100) if PLAIN.fullmatch(c := chr(i)) and c == c.lower())
        self.spelling = {ord(c): "".join(self._split(c)) for c in letters}
        self.plain = self._split(letters.upper().replace("SS", "ß") + ".,") == [letters.translate(self.spelling), ".,"]

    def _split(self, text: str) -> list[str]:
        text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self.plain and (found := PLAIN.fullmatch(text)):
            letters, marks = found.groups()
            ids = self.parts[letters.lower().translate(self.spelling)]
            return ids + self.parts[marks] if marks else ids
        if any(s in text for s in self.special):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([self.parts[part] for part in self._split(text)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers; none for null."""
        return b"".join(map(self.words.__getitem__, (text or "").encode("utf-8", "replace").split()))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokenizer(path)
