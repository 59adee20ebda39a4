"""BPE encoding over a prefix tree of distinct words, and decoding.

Merging byte pairs word by word repeats the same work for every word that
starts alike. Here the distinct words of a batch form a prefix tree that is
walked depth first. Each node keeps one thing: the *last token* of the
encoding of the characters on the path to it. That is enough, because

* the encoding of a path is the encoding of a shorter path plus its last token;
* which token is last is decided locally: of the vocabulary entries that end
  the path, exactly one stays separate from the token before it under the merge
  order.

So the encoding of a shared prefix is found once, however many words continue
it, and a word costs time in proportion to its length. Sorting the words gives
the depth-first order of the tree, so only the current path is in memory.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netkeep.llm.words import WordIds, WordSplitter

# Texts whose distinct words form one tree.
TEXTS_AT_ONCE = 512
_NEVER = math.inf


class PrefixTreeEncoder:
    """Encodes sets of distinct words under a BPE vocabulary with word-end tokens."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.word_end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.merged: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(map(tuple, model["merges"])):
            self.merged[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.longest = max(len(t.removesuffix(self.word_end)) for t in self.ids)
        self._edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that successively stand at one edge of a token while it is merged together.

        Each comes with the rank of the merge that replaces it; side 0 is the left edge, 1 the right one.
        """
        known = self._edges.get((token, side))
        if known is None:
            known = [(token, _NEVER)]
            while (halves := self.parts.get(known[-1][0])) is not None:
                known.append((halves[side], self.merged[halves]))
            known.reverse()
            self._edges[token, side] = known
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens remain two tokens when their characters are encoded together."""
        known = self._apart.get((left, right))
        if known is not None:
            return known
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            rank = self.merged.get((a, b))
            # Of two merges with the same rule the leftmost goes first.
            if rank is not None and rank < a_until and rank <= b_until:
                apart = False
                break
            if a_until == b_until == _NEVER:
                apart = True
                break
            if a_until <= b_until:
                i += 1
            else:
                j += 1
        if len(self._apart) > 300_000:
            self._apart.clear()
        self._apart[left, right] = apart
        return apart

    def _last_token(self, path: str, depth: int, last: list[str], ending: str) -> str:
        """The vocabulary entry that ends path[:depth] (with ending appended) in its encoding."""
        ids, apart = self.ids, self._apart
        for start in range(depth - 1, max(0, depth - self.longest) - 1, -1):
            token = path[start:depth] + ending
            if token in ids:
                separate = start == 0 or apart.get((last[start], token))
                if separate is None:
                    separate = self.stay_apart(last[start], token)
                if separate:
                    return token
        raise ValueError(f"the vocabulary cannot spell {path[:depth]!r}")

    def encode_words(self, spellings: list[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, token ids) for every distinct non-empty word, in sorted order."""
        path, last = "", [""]
        for word in sorted(set(spellings)):
            stem = word[:-1]
            shared = 0
            for a, b in zip(path, stem):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for depth in range(shared + 1, len(stem) + 1):
                last.append(self._last_token(stem, depth, last, ""))
            path = stem
            token = self._last_token(word, len(word), last, self.word_end)
            at, ids = len(word) - len(token) + len(self.word_end), [self.ids[token]]
            while at:
                token = last[at]
                ids.append(self.ids[token])
                at -= len(token)
            ids.reverse()
            yield word, ids


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids (array<int>) of a text column, without added special tokens.

    vocabulary is a tokenizers JSON file with word-end tokens, readable by every
    executor. Special tokens written in a text become their ids. A null or
    empty text gives an empty array.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordIds(WordSplitter(vocabulary), PrefixTreeEncoder(vocabulary).encode_words)
        for batch in batches:
            pieces = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = words.of(batch.slice(at, TEXTS_AT_ONCE).to_pylist())
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                pieces.append(pa.ListArray.from_arrays(ends, np.concatenate(rows)))
            yield pa.concat_arrays(pieces) if pieces else pa.array([], pa.list_(pa.int32()))

    return encode_texts(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text (string) of an array<int> column of token ids, special tokens included.

    Vocabularies without a decoder of their own, like the word-level one, give
    their tokens joined by single spaces. A null or empty array gives an empty text.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordSplitter(vocabulary).tokenizer
        if tokenizer.decoder is not None:
            for batch in batches:
                yield pa.array([tokenizer.decode(row or [], skip_special_tokens=False) for row in batch.to_pylist()], pa.string())
            return
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for batch in batches:
            rows = batch.fill_null([]) if batch.null_count else batch
            spelled = pa.ListArray.from_arrays(
                pa.array(np.asarray(rows.offsets) - rows.offsets[0].as_py(), pa.int32()), tokens.take(rows.flatten())
            )
            yield pa.compute.binary_join(spelled, " ")

    return decode_ids(ids)
