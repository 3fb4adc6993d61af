"""Token ids of whole texts, with the ids of each word kept for the next texts."""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np

MAX_WORDS = 600_000
# Python also splits at these four control characters; the tokenizer doesn't.
JOINING = "\x1c\x1d\x1e\x1f"
SPACED = re.compile(f"(?:[^\\s]|[{JOINING}])+")


class WordTokenizer:
    """Ids as ``Tokenizer.encode`` gives them for a word-level BPE tokenizer that
    lower-cases and drops white space.

    Words never merge across white space, so a text's ids are those of its
    words in turn. The ids of a word are kept for the next text, as little-endian
    unsigned 32-bit numbers. Plain words go straight to the BPE model, all others
    through the full tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.letters: dict[int, str] = {}

    def _plain(self, word: str) -> list[int]:
        for c in word:
            if ord(c) not in self.letters:
                self.letters[ord(c)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def _ids(self, word: str) -> list[int]:
        if word.isalpha() and unicodedata.is_normalized("NFC", word) and word.islower():
            return self._plain(word)
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def lookup(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if word[-1] in ".," and word[:-1].isalpha():
                ids = self.lookup(word[:-1]) + self.lookup(word[-1])
            else:
                ids = np.array(self._ids(word), "<u4").tobytes()
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        # Python lower-cases a final sigma by its place in the word; the tokenizer doesn't.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        words = SPACED.findall(text) if any(c in text for c in JOINING) else text.split()
        known, lookup = self.known.get, self.lookup
        return b"".join([known(w) or lookup(w) for w in words])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    return WordTokenizer(path)
