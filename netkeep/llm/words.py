"""Splitting text into the pre-tokens of a word-level BPE vocabulary.

The vocabulary file's own rules decide what a word is: special tokens are cut
out first, then the text is NFC-normalised and lower-cased and split by the
file's pattern. Texts made of characters below U+0300 (Latin scripts) take a
compiled regular expression, which is many times faster; every other text goes
through the tokenizers library's own normaliser and splitter.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

# Below U+0300 there are no combining marks, so NFC changes nothing there.
_FIRST_COMBINING_MARK = 0x300
_SIMPLE = range(_FIRST_COMBINING_MARK)
_LETTERS = "".join(re.escape(chr(c)) for c in _SIMPLE if unicodedata.category(chr(c))[0] == "L")
_NUMBERS = "".join(re.escape(chr(c)) for c in _SIMPLE if unicodedata.category(chr(c))[0] == "N")
_SPACES = "\t-\r \x85\xa0"
# Some letters below it have lower-case forms beyond it.
_EXPANDS = "".join(chr(c) for c in _SIMPLE if max(map(ord, chr(c).lower())) >= _FIRST_COMBINING_MARK)
_BEYOND_SIMPLE = re.compile(f"[{_EXPANDS}{chr(_FIRST_COMBINING_MARK)}-{chr(sys.maxunicode)}]")
_SIMPLE_WORD = re.compile(f"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordSplitter:
    """Pre-tokens of a text, exactly as the vocabulary file's rules give them."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def split(self, text: str | None) -> list[str]:
        """Words in order; a special token found in the text is one word of its own."""
        if not text:
            return []
        if self._special is None or "<" not in text:
            return self._words(text)
        parts = self._special.split(text)
        if len(parts) == 1:
            return self._words(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._words(part))]

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not _BEYOND_SIMPLE.search(text):
            return _SIMPLE_WORD.findall(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def spelling(self, word: str) -> str:
        """The word as the vocabulary spells it: one printable character per UTF-8 byte."""
        return word if word.isascii() and word.isprintable() else "".join(map(_BYTE_SPELLING.__getitem__, word.encode()))


class WordIds:
    """Token ids of texts, encoding each distinct word once and remembering it.

    encode_words gives (spelling, ids) for distinct spellings; the tokenizers library does it by default.
    """

    # Words remembered by a task; beyond it the memory is emptied and refilled.
    REMEMBERED = 250_000

    def __init__(self, splitter: WordSplitter, encode_words: Callable[[list[str]], Iterable[tuple[str, list[int]]]] | None = None):
        self.splitter = splitter
        self._encode_words = encode_words or self._library
        self._known: dict[str, bytes] = {}  # ids as 32-bit integers, which join fast

    def _library(self, spellings: list[str]) -> Iterable[tuple[str, list[int]]]:
        model = self.splitter.tokenizer.model
        return ((s, [t.id for t in model.tokenize(s)]) for s in spellings)

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of ids (int32) per text; none for a null or empty text."""
        split, known, special = [self.splitter.split(t) for t in texts], self._known, self.splitter.special
        if len(known) > self.REMEMBERED:
            known.clear()
        new = set().union(*split) - known.keys()
        packed = lambda ids: np.array(ids, np.int32).tobytes()
        known.update((w, packed([special[w]])) for w in new & special.keys())
        spelled = {self.splitter.spelling(w): w for w in new - special.keys()}
        known.update((spelled[s], packed(ids)) for s, ids in self._encode_words(list(spelled)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]


def _byte_spelling() -> list[str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


_BYTE_SPELLING = _byte_spelling()
