"""Rearranging texts for fill-in-the-middle training.

A text is cut twice between tokens, into prefix, middle and suffix, and the middle moves to
the end behind markers. Cuts are numbers of tokens, which take a place in the text only once
its tokens are counted. So that a long text is not searched from its start for each cut, it
is divided into blocks of fixed size, and a Fenwick tree over the blocks adds up their tokens
and code points. Going down the tree by powers of two leads to the block that holds a cut;
only that block is then looked at closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096
# Percent of texts that stay as they are, and of the others that lead with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Kinds of UTF-8 bytes: letters A-Z and a-z, bytes inside a character, and the first byte of anything else.
_OTHER, _LETTER, _INSIDE = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KIND[0x80:0xC0] = _INSIDE


class BlockTree:
    """Fenwick tree over the blocks of one UTF-8 text, holding tokens and code points.

    A token is a run of the letters A-Z and a-z, or any other single character. It counts in
    the block in which it begins.
    """

    def __init__(self, data: np.ndarray):
        kind = _KIND[data]
        letter = kind == _LETTER
        self.points = kind != _INSIDE
        self.begins = self.points.copy()
        self.begins[1:] &= ~(letter[1:] & letter[:-1])
        edges = np.arange(0, len(data), BLOCK_BYTES)
        counts = [np.add.reduceat(flags, edges, dtype=np.int64).tolist() if len(data) else [] for flags in (self.begins, self.points)]
        self.tokens, self.characters = ([0, *c] for c in counts)
        self.n_tokens, self.n_characters = map(sum, counts)
        for at in range(1, len(self.tokens)):
            above = at + (at & -at)
            if above < len(self.tokens):
                self.tokens[above] += self.tokens[at]
                self.characters[above] += self.characters[at]

    def characters_before(self, token: int) -> int:
        """Number of code points in front of a token, counted from 0; all of them for the token behind the last."""
        block, left, characters = 0, token, 0
        step = 1 << len(self.tokens).bit_length()
        while step := step >> 1:
            if block + step < len(self.tokens) and self.tokens[block + step] <= left:
                block += step
                left -= self.tokens[block]
                characters += self.characters[block]
        if block == len(self.tokens) - 1:
            return characters
        own = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
        place = np.flatnonzero(self.begins[own])[left]
        return characters + int(np.count_nonzero(self.points[own][:place]))


def cut(text: Column, first: Column, second: Column) -> Column:
    """struct<n, low, high>: the text's number of tokens and its two cuts in code points.

    first and second are non-negative integers; their remainders modulo n + 1 are the number
    of tokens before each cut, and low is the smaller cut.
    """
    kind = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])

    @F.arrow_udf("struct<n:long,low:long,high:long>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, seconds in batches:
            rows = []
            for value, a, b in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
                tree = BlockTree(np.frombuffer(value.as_buffer() or b"", np.uint8))
                ends = sorted((a % (tree.n_tokens + 1), b % (tree.n_tokens + 1)))
                rows.append((tree.n_tokens, *map(tree.characters_before, ends)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return cuts(F.coalesce(text, F.lit("")), first, second)


def draws(document: Column, seed: int = 1) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the document's id alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(document.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(text: Column, draw: list[Column]) -> Column:
    """struct<n, form, prefix_chars, middle_chars, output> for a text column and four draws of its row.

    form is ``psm`` for prefix, suffix, middle; ``spm`` for suffix, prefix, middle; or ``plain``
    where the text stays as it is: by draw, or because it is empty (as null is) or holds a
    marker. Lengths are in code points and null for plain texts; n is the number of tokens.
    """
    whole = F.coalesce(text, F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (draw[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draw[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )

    def built(at: Column, form: Column) -> Column:
        prefix = F.left(whole, at["low"].cast("int"))
        middle = F.substring(whole, (at["low"] + 1).cast("int"), (at["high"] - at["low"]).cast("int"))
        suffix = F.substring(whole, (at["high"] + 1).cast("int"), F.char_length(whole))
        parts = lambda *p: F.concat(*[F.lit(x) if isinstance(x, str) else x for x in p])
        moved = F.when(form == "psm", parts(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)).when(
            form == "spm", parts(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
        )
        return F.struct(
            at["n"].alias("n"), form.alias("form"),
            F.when(form != "plain", at["low"]).alias("prefix_chars"),
            F.when(form != "plain", at["high"] - at["low"]).alias("middle_chars"),
            F.coalesce(moved, whole).alias("output"),
        )

    # A one-element array names the cuts, so that they are computed once.
    return F.get(F.transform(F.array(F.struct(cut(text, draw[0], draw[1]).alias("at"), form.alias("form"))), lambda x: built(x["at"], x["form"])), F.lit(0))


def restore(output: Column, form: Column) -> Column:
    """The text that rearrange started from; exact, as a marker occurs once in an output that isn't plain."""

    def between(lead: str, then: str) -> tuple[Column, Column, Column]:
        """The three parts of an output that begins with lead, has then in between, and the middle last."""
        rest = F.substring_index(output, then, -1)
        return (
            F.substring(F.substring_index(output, then, 1), len(lead) + 1, F.char_length(output)),
            F.substring_index(rest, MIDDLE, 1),
            F.substring_index(rest, MIDDLE, -1),
        )

    prefix, suffix, middle = between(PREFIX, SUFFIX)
    suffix_first, prefix_then, middle_last = between(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(prefix_then, middle_last, suffix_first))
        .otherwise(output)
    )
