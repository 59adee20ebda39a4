"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates are dealt into blocks, and in each block Fagin's threshold algorithm finds an
anchor's best rows. A block keeps one sorted list per dimension. For an anchor the lists are
read from the end where its own component would score highest, all to the same depth; each
new row is looked up and scored in full. The last values read bound the score of every row
not yet seen, so reading stops once that threshold is strictly below what each wanted list
still accepts. Rows with equal scores are thus all seen, and ties are settled exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkeep.sources.storage import stored

SCALE = 256
# A block holds about as many candidates as there are anchors, within these bounds, so that
# sending the anchors to every block costs no more than the candidates themselves.
LEAST_ROWS = 2048
MOST_COMPONENTS = 4_000_000
# Doubles hold integers exactly up to this.
_EXACT = 2**53
_FIRST_DEPTH = 16


class SortedLists:
    """Candidates with one sorted list of row numbers per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(vectors, axis=0).T

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int, skip: np.ndarray | None = None) -> list[np.ndarray]:
        """Per window (lowest and highest score), its k best rows as (id, score): highest first, then the smaller id.

        Rows flagged in skip take no part.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(n, bool) if skip is None else skip.copy()
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        depth, step = 0, _FIRST_DEPTH
        while depth < n:
            until = min(n, depth + step)
            met = np.zeros(n, bool)
            if len(up) + len(down):
                met[self.order[up, n - until : n - depth]] = True
                met[self.order[down, depth:until]] = True
                bound = anchor[up] @ self.values[up, n - until] + anchor[down] @ self.values[down, until - 1]
            else:  # every row scores zero
                met[:], bound = True, -math.inf
            fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            rows, scores = np.append(rows, fresh), np.append(scores, self.vectors[fresh] @ anchor)
            depth, step = until, step * 2
            if all(bound < self._least_accepted(scores, window, k) for window in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]
            found.append(np.column_stack([self.ids[rows[first]], scores[first].astype(np.int64)]))
        return found

    @staticmethod
    def _least_accepted(scores: np.ndarray, window: tuple[float, float], k: int) -> float:
        """The kth best score in the window so far, or its lower end while it holds fewer."""
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else window[0]


@dataclass(frozen=True)
class _Rows:
    """One block's rows out of Arrow: ids, labels, and vectors in a matrix of the given width (shorter ones end in zeros)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, width: int) -> _Rows:
        lists = table["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(lists), width))
        vectors[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)


def quantised(embeddings: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(256 x).

    Rows with a null id, label or vector, or a null or non-finite component, are left out. Of
    rows that share an id, the one with the smallest label, then the smallest vector, stays.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != math.inf))
    rows = embeddings.select(
        F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("long").alias("label"),
        F.when(finite, F.transform(x, lambda v: F.rint(F.floor(v * SCALE).cast("double")))).alias("vector"),
    ).where("vec_id is not null and label is not null and vector is not null")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives for each anchor and positive.

    Scores are inner products of vectors quantised to integers. The rows of an anchor's label
    that score highest are its positives; for each of them, the highest-scoring rows of other
    labels within percent (lowest, highest) of the positive's score are the negatives, ranked
    from 1. Equal scores go by the smaller id. is_anchor is a condition on a column vec_id.
    A shorter vector counts as ending in zeros. An anchor or positive without a match gives no
    row. Scores beyond 2^53 can't be told apart exactly and raise an error.
    """
    rows = stored(quantised(embeddings, vec_id, vector, label), "quantised_vectors")
    size = rows.agg(
        F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width"),
        F.max(F.array_max(F.transform("vector", lambda v: F.abs(v)))).alias("largest"),
    ).first()
    width = max(1, size.width or 0)
    if width * (size.largest or 0) ** 2 >= _EXACT:
        raise ValueError(f"components of up to {size.largest / SCALE:g} in {width} dimensions give scores beyond 2^53")
    most = max(1, MOST_COMPONENTS // width)
    per_block = min(most, max(LEAST_ROWS, size.anchors))
    blocks, parts = max(1, -(-size.rows // per_block)), max(1, -(-size.anchors // most))

    # Candidates and anchors meet in a grid: each block of candidates with each part of the anchors.
    deal = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("*", deal("block", blocks).alias("block")).select("*", every(parts).alias("part"))
    anchors = rows.where(is_anchor)
    in_grid = lambda df: df.select("*", deal("part", parts).alias("part")).select("*", every(blocks).alias("block"))
    met = lambda own: candidates.groupBy("block", "part").cogroup(in_grid(own).groupBy("block", "part"))

    def near(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        """Best rows of each anchor's own label in one block."""
        own, asked, lists, found = _Rows.read(candidates, width), _Rows.read(anchors, width), {}, []
        for anchor, label, vector in zip(asked.ids, asked.labels, asked.vectors):
            if label not in lists:
                members = own.labels == label
                lists[label] = SortedLists(own.ids[members], own.vectors[members])
            best = lists[label].best(vector, [(-math.inf, math.inf)], positives, lists[label].ids == anchor)[0]
            found.append(np.insert(best, 0, anchor, axis=1))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def hard(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        """Best rows of other labels in one block, within the window of each positive."""
        own, asked, found = _Rows.read(candidates, width), _Rows.read(anchors, width), []
        lists = SortedLists(own.ids, own.vectors) if len(asked.ids) else None
        for anchor, label, vector, pairs in zip(asked.ids, asked.labels, asked.vectors, anchors["positives"].to_pylist()):
            # Whole scores within the percentages; the window is empty below a score of zero.
            windows = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in pairs]
            for p, best in zip(pairs, lists.best(vector, windows, negatives, own.labels == label)):
                found.append(np.insert(best, 0, [[anchor], [p["id"]], [p["score"]]], axis=1))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    first = lambda df, k, keys, score, other: df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    ).where(F.col("rank") <= k)
    close = met(anchors).applyInArrow(near, "anchor_id long, positive_id long, positive_score long")
    close = first(close, positives, ["anchor_id"], "positive_score", "positive_id")
    close = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = stored(anchors.join(close, "vec_id"), "anchors_with_positives")
    pairs = met(asked).applyInArrow(
        hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return first(pairs, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(found: list[np.ndarray], names: list[str]) -> pa.Table:
    rows = np.concatenate([np.zeros((0, len(names)), np.int64), *found])
    return pa.table({name: rows[:, k] for k, name in enumerate(names)})
