"""Language identification that labels spans of mixed-language text.

Every word is scored for every language by its letter triples. Scripts narrow the choice
first: a language is a candidate for a word only if its own texts use the word's script.
Neighbouring words then decide together: the most likely sequence of languages is found
with a penalty for each switch, so a name or a loan word does not break a span, while a
quoted sentence does. A document's language is the one that covers most of its letters.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic
# scripts, Thai and Lao, Tibetan and Myanmar, Georgian, Hangul letters, others, Latin and
# Greek additions, kana, CJK ideographs, Hangul syllables, and the rest.
SCRIPT_STARTS = np.array(
    [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0]
)
# Additions to Latin and Greek count as Latin.
_SAME_SCRIPT = {12: 0}
BUCKETS = 1 << 16
# Log-likelihood that a switch of language costs.
SWITCH_PENALTY = 20.0
# Share of a language's letters that makes a script one of its own.
SCRIPT_SHARE = 0.01
_LETTERS_AT_ONCE = 2_000_000
_WORDS_AT_ONCE = 100_000
_PLANES = 0x40000  # there are no letters beyond


@functools.cache
def _lower_letters() -> np.ndarray:
    """Lower-case code point of each character, zero for all that aren't letters."""
    lower = np.zeros(_PLANES, np.uint32)
    for c in range(_PLANES):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    return lower


@dataclass
class _Letters:
    """The letters of some texts in one row: triple bucket and script, word starts, and words per text."""

    triples: np.ndarray
    scripts: np.ndarray
    places: np.ndarray
    word_starts: np.ndarray
    words: np.ndarray


class _Reader:
    def __init__(self):
        self.lower = _lower_letters()

    def read(self, texts: list[str]) -> _Letters:
        """Texts are kept apart by a character that is no letter; places count from each text's start."""
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32)
        letters = self.lower[np.minimum(points, _PLANES - 1)]
        at = np.flatnonzero(letters)
        own = letters[at]
        before = np.where(at > 0, letters[at - 1], 0).astype(np.uint32)
        mixed = before * np.uint32(0x9E3779B1) + own * np.uint32(0x85EBCA77) + letters[at + 1] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        triples = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        starts = np.flatnonzero(before == 0)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        scripts = np.searchsorted(SCRIPT_STARTS, own[starts], "right") - 1
        for addition, script in _SAME_SCRIPT.items():
            scripts[scripts == addition] = script
        text_of = np.searchsorted(begins, at[starts], "right") - 1
        return _Letters(triples, scripts, at - begins[np.searchsorted(begins, at, "right") - 1], starts, np.bincount(text_of, minlength=len(texts)))


@dataclass(frozen=True)
class Model:
    """Languages, log-probability of each letter triple per language, and the scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learns from all rows with a label and a text.

    What reaches the driver is one count per language and bucket, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = _Reader(), {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch["lang"], language))["text"].to_pylist()
                own = counts.setdefault(language, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                for part in _parts(texts):
                    letters = reader.read(part)
                    own[:BUCKETS] += np.bincount(letters.triples, minlength=BUCKETS)
                    lengths = np.diff(np.append(letters.word_starts, len(letters.triples)))
                    own[BUCKETS:] += np.bincount(letters.scripts, lengths, len(SCRIPT_STARTS)).astype(np.int64)
        for language, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch([pa.array([language] * len(seen)), pa.array(seen), pa.array(own[seen])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums.lang.unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_STARTS)))
    counts[np.searchsorted(languages, sums.lang), sums.bucket] = sums.n
    triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    return Model(languages, np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32).copy(), (share >= SCRIPT_SHARE).T.copy())


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of limited total length; a longer text is a group of its own."""
    part, length = [], 0
    for t in texts:
        if part and length + len(t) > _LETTERS_AT_ONCE:
            yield part
            part, length = [], 0
        part.append(t)
        length += len(t)
    if part:
        yield part


def _word_scores(letters: _Letters, triples: np.ndarray) -> np.ndarray:
    """Sum of each word's triples per language; letters are looked up some words at a time, so a long text needs little memory."""
    starts, scores = letters.word_starts, []
    for a in range(0, len(starts), _WORDS_AT_ONCE):
        own = starts[a : a + _WORDS_AT_ONCE]
        end = starts[a + _WORDS_AT_ONCE] if a + _WORDS_AT_ONCE < len(starts) else len(letters.triples)
        scores.append(np.add.reduceat(triples[letters.triples[own[0] : end]], own - own[0], axis=0))
    return np.concatenate(scores)


def _best_sequence(scores: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Language of each word on the most likely path through each text; all texts take a step at once."""
    starts = np.cumsum(words) - words
    order = np.argsort(-words, kind="stable")
    starts, left = starts[order], words[order]
    active = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), "left")
    total = np.zeros((len(words), scores.shape[1]), np.float32)
    came_from = np.empty(len(scores), np.int32)
    stayed = np.empty(scores.shape, bool)
    for step, n in enumerate(active):
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(1)
        top = now[np.arange(n), best][:, None] - np.float32(SWITCH_PENALTY)
        came_from[at] = best
        stayed[at] = now >= top
        np.maximum(now, top, out=now)
        now += scores[at] - (top + np.float32(SWITCH_PENALTY))  # only differences matter
    path = np.empty(len(scores), np.int32)
    state = total.argmax(1).astype(np.int32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(stayed[at, state[:n]], state[:n], came_from[at])
    return path


def label(text: Column, model: Model) -> Column:
    """struct<lang, score, spans array<struct<lang, start, end>>> for a text column.

    lang covers the most letters (the first by name on a tie) and score is its share of
    them. Spans run from the first letter to behind the last one of neighbouring words of
    one language, in code points. A null text, or one without letters, is ``und`` with score
    0 and no spans.
    """
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    def of(reader: _Reader, texts: list[str]) -> list[dict]:
        letters = reader.read(texts)
        if not len(letters.word_starts) or not model.languages:
            return [{"lang": "und", "score": 0.0, "spans": []} for _ in texts]
        scores = _word_scores(letters, model.triples)
        candidates = model.scripts[letters.scripts]
        scores[~candidates & candidates.any(1, keepdims=True)] = -1e4
        scores[~candidates.any(1)] = 0
        path = _best_sequence(scores, letters.words)
        lengths = np.diff(np.append(letters.word_starts, len(letters.triples)))
        first = letters.places[letters.word_starts]
        out, begin = [], 0
        for words in letters.words:
            end = begin + words
            if not words:
                out.append({"lang": "und", "score": 0.0, "spans": []})
                continue
            own = path[begin:end]
            covered = np.bincount(own, lengths[begin:end], len(model.languages))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [words]])
            spans = [
                {"lang": model.languages[own[a]], "start": int(first[begin + a]), "end": int(first[begin + b - 1] + lengths[begin + b - 1])}
                for a, b in zip(edges, edges[1:])
            ]
            out.append({"lang": model.languages[covered.argmax()], "score": float(covered.max() / covered.sum()), "spans": spans})
            begin = end
        return out

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>")
    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader()
        for texts in batches:
            yield pa.array([row for part in _parts([t or "" for t in texts.to_pylist()]) for row in of(reader, part)], kind)

    return labels(text)
