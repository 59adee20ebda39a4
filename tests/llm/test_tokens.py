from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkeep.llm import bpe, packed_ids, token_counts
from netkeep.llm.words import WordIds, WordSplitter, default_vocabulary


@pytest.fixture(scope="module")
def library():
    return WordSplitter(default_vocabulary()).tokenizer


def test_prefix_tree_encodes_like_merging_pairs(library):
    draw = random.Random(5)
    words = {"".join(draw.choices(["a", "aa", "b", "the", "ing", "er", "n", "th", "ss", "lo", "l"], k=draw.randint(1, 12))) for _ in range(3000)}
    for word, ids in bpe.PrefixTreeEncoder(default_vocabulary()).encode_words(list(words)):
        assert ids == [t.id for t in library.model.tokenize(word)]


def test_encode_and_decode_match_the_library(odd_documents, library):
    v = default_vocabulary()
    coded = odd_documents.withColumn("ids", bpe.encode(F.col("text"), v)).withColumn("decoded", bpe.decode(F.col("ids"), v))
    for r in coded.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_split_like_the_library_for_all_letters_below_combining_marks(library):
    splitter, draw = WordSplitter(default_vocabulary()), random.Random(9)
    ids = WordIds(splitter)
    for _ in range(3000):
        text = "".join(chr(draw.choice([0x130, 0x23A, 0x23E, 0x41, 0x20, draw.randrange(1, 0x300)])) for _ in range(8))
        assert ids.of([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (packed_ids.unpack(packed, bits, 1000) == ids).all()


def test_packed_files_hold_all_documents_in_order(odd_documents, library):
    files = packed_ids.write_packed(odd_documents, default_vocabulary(), end_id=2)
    rows = sorted(packed_ids.read_packed(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6]
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    at = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.start == at and ids.tolist() == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        at += len(ids)


def test_token_totals_follow_signed_batches_and_ignore_replays(spark, odd_documents, scratch):
    v, store = default_vocabulary(), f"{scratch}/totals"
    total = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}
    token_counts.commit(token_counts.signed(odd_documents, 1, v), store, "load")
    loaded = total()
    assert loaded["a", "en"] == (3, 8) and loaded[None, None] == (1, 0)
    token_counts.commit(token_counts.signed(odd_documents, 1, v), store, "load")
    assert total() == loaded
    first = odd_documents.where("doc_id = 1").limit(1)
    revised = token_counts.signed(first, -1, v).union(token_counts.signed(first.withColumn("text", F.lit("alpha")), 1, v))
    token_counts.commit(revised, store, "revision")
    assert total()["a", "en"] == (3, 5)
    token_counts.commit(token_counts.signed(odd_documents.where("source = 'b'"), -1, v), store, "removal")
    assert ("b", "en") not in total()


def test_compacted_totals_stay_the_same_and_still_know_their_batches(spark, scratch):
    store, schema = f"{scratch}/totals", "source string, lang string, tokenizer string, documents long, tokens long"
    changes = lambda *rows: spark.createDataFrame(list(rows), schema)
    total = lambda: sorted(map(tuple, token_counts.totals(spark, store).collect()), key=str)
    load, removal = changes(("a", "en", "v1", 1, 10), (None, "de", "v1", 1, 7)), changes(("a", "en", "v1", -1, -10))
    token_counts.commit(load, store, "load")
    token_counts.commit(removal, store, "removal")
    assert total() == [(None, "de", "v1", 1, 7)]
    for _ in range(2):
        token_counts.compact(spark, store)
        token_counts.commit(load, store, "load")
        token_counts.commit(removal, store, "removal")
        assert total() == [(None, "de", "v1", 1, 7)]
    token_counts.commit(changes(("a", "en", "v1", 1, 4)), store, "more")
    token_counts.compact(spark, store)
    assert total() == [("a", "en", "v1", 1, 4), (None, "de", "v1", 1, 7)]
    # A compaction that was stopped has left no complete file.
    os.makedirs(f"{store}/_compacted/v9999/_temporary")
    assert len(total()) == 2
