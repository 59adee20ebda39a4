"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. Cut into ``bits + 2`` segments, two fingerprints that
differ in at most ``bits`` bits agree on at least two of them, so they meet in
the block of some pair of segments. Fingerprints are joined block by block and
each meeting is verified by its Hamming distance.

Copies share a fingerprint and are one row here. A crowded block (a family of
near copies) would still give a quadratic number of pairs. Its members are
instead linked through points halfway between them, which costs a fixed number of
rows per member and yields the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.components import connected_components
from netkeep.llm.rows import join_counted
from netkeep.sources.storage import stored

BITS = 64
SHINGLE_SEED = 42
# Blocks with more members than this link them through halfway points: a pair
# join would give more rows than the points do.
CROWDED = 64


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash (long) of a text's word shingles.

    A-Z is lower-cased and words end at ASCII white space. Every shingle counts as
    often as it occurs; a text with fewer words is one shingle. A bit is set if it
    is set in more than half of the shingles' XXH64 values. Null texts and texts
    without words have fingerprint zero.
    """

    def of(text: str | None) -> int:
        words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
        if not words:
            return 0
        shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
        counts, total = np.zeros(BITS, np.int64), 0
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SHINGLE_SEED) for s in shingles), np.uint64)
        for at in range(0, len(hashes), 65536):
            part = hashes[at : at + 65536]
            counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(part)
        return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([of(t.as_py()) for t in texts], pa.int64())

    return fingerprints(text)


def _blocks(fp: Column, bits: int) -> Column:
    """One block key per pair of segments: which pair, and the bits of both."""
    edges = [round(k * BITS / (bits + 2)) for k in range(bits + 3)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return F.array(*[
        F.struct(F.lit(k).cast("byte").alias("pair"), fp.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for k, (a, b) in enumerate(combinations(masks, 2))
    ])


def _halfway(fp: Column, bits: int) -> Column:
    """All points within bits/2 of a fingerprint (rounded down), for an even number of bits."""
    points = F.array(fp)
    for _ in range(bits // 2):
        flips = F.transform(points, lambda p: F.array(p, *[p.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(BITS)]))
        points = F.array_distinct(F.flatten(flips))
    return points


def linked_fingerprints(fingerprints: DataFrame, bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """(a, b): links whose components are those of all pairs of fingerprints at most ``bits`` bits apart.

    fingerprints has one distinct non-null long column ``fp``. In blocks of up to
    ``crowded`` members every close pair is a link. In larger blocks, two members
    are close exactly if some point lies within half the distance of both; each
    point links its members to the smallest of them.
    """
    if bits % 2:
        raise ValueError("bits must be even")
    members = fingerprints.select("fp", F.explode(_blocks(F.col("fp"), bits)).alias("block"))
    sizes = members.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    sizes = stored(sizes, "simhash_blocks")
    small = members.join(sizes.where(F.col("n") <= crowded), "block")
    pairs = (
        small.select("block", F.col("fp").alias("a"))
        .join(small.select("block", F.col("fp").alias("b")), "block")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits))
        .select("a", "b")
    )
    many = members.join(sizes.where(F.col("n") > crowded), "block").select("fp").distinct()
    near = many.select("fp", F.explode(_halfway(F.col("fp"), bits)).alias("point"))
    first = near.groupBy("point").agg(F.min("fp").alias("a"), F.max("fp").alias("last")).where("a < last")
    through = near.join(first, "point").where("a < fp").select("a", F.col("fp").alias("b"))
    return pairs.union(through).distinct()


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, bits: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    fingerprint is 16 lower-case hex digits. component_id is the smallest doc_id
    that can be reached over fingerprints at most ``bits`` bits apart, the
    document's own included; texts without words link with each other. Rows with a
    null doc_id stay and never name a component that has another id. Repeated rows
    are returned as often as they come; other columns of docs are not read.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp")), "simhash_documents")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "simhash_fingerprints")
    groups = connected_components(linked_fingerprints(distinct.select("fp"), bits))
    # Only fingerprints that link with another one need more than their own smallest id.
    joined = distinct.join(groups.withColumnRenamed("node", "fp"), "fp")
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = distinct.join(joined.select("fp", "component").join(least, "component").select("fp", "component_id"), "fp", "left")
    labels = stored(labels.select("fp", F.coalesce("component_id", "least").alias("component_id"), "n"), "simhash_labels")
    return join_counted(rows, labels, "fp", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )
