"""Joins that stay balanced when one key carries a large share of the rows.

Balance activity is heavily skewed on ``charge_id``: a single platform bulk
charge can own a tenth or more of all events, and payout-level fees carry a
null charge id. A plain shuffle join sends every row of such a key to one
task. ``attach_dimension`` splits the work instead:

* hot keys are found with Spark's one-pass frequent-items sketch, whose result
  holds at most ``1 / min_share`` values, so the matching dimension rows (one
  per key) have a proven size bound and are broadcast;
* every other row takes a normal shuffle join, where hot and null keys are
  replaced by a deterministic salt drawn from the row itself, so they spread
  over all partitions and can never match there.

The result equals a plain left outer join on the key; only the physical work
is divided differently. Salts are deterministic so a recomputed partition
after an executor loss lands rows in the same shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01
# The hot-key list never holds more than the inverse of this.
LEAST_SHARE = 1e-4


def partition_share(spark: SparkSession) -> float:
    """Share of the rows from which a key would fill a shuffle partition of its own."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(DEFAULT_MIN_SHARE, max(LEAST_SHARE, 1 / partitions))


def heavy_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> list:
    """Non-null values of key that may hold at least min_share of df's rows.

    Uses ``DataFrame.stat.freqItems``, a single distributed pass with bounded
    per-task state. It may return false positives but never more than
    ``1 / min_share`` values, and every value above the share is included.
    """
    row = df.select(key).stat.freqItems([key], support=min_share).first()
    items = row[0] if row is not None else []
    return sorted(v for v in (items or []) if v is not None)


def attach_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    salt_from: Column | str,
    marker: str = "_matched",
    hot: list | None = None,
    min_share: float | None = None,
) -> DataFrame:
    """Left outer join of facts to dim on key, skew-safe.

    dim must hold at most one row per key (it is the "one" side), and its
    columns other than key must not share names with facts columns. The result
    has every facts column, every dim column except key, and a boolean
    ``marker`` column that is true where a dim row matched. salt_from names a
    column (or expression) of facts that varies between rows of one key, used
    to spread hot and null keys over the shuffle.
    """
    if hot is None:
        hot = heavy_keys(facts, key, min_share or partition_share(facts.sparkSession))
    dim_cols = [c for c in dim.columns if c != key]
    k = F.col(key)

    plain = k.isNotNull() & ~k.isin(hot) if hot else k.isNotNull()
    salt = F.concat(F.lit("\u0000salt"), F.xxhash64(salt_from).cast("string"))
    f = facts.withColumn("_jk", F.when(plain, k).otherwise(salt)).withColumn("_plain", plain)

    d = dim.select(F.col(key).alias("_dk"), *dim_cols, F.lit(True).alias("_m_main"))
    joined = f.join(d, (F.col("_jk") == F.col("_dk")) & F.col("_plain"), "left")

    if hot:
        h = dim.where(k.isin(hot)).select(
            F.col(key).alias("_hk"), *[F.col(c).alias(f"_h_{c}") for c in dim_cols], F.lit(True).alias("_m_hot")
        )
        joined = joined.join(F.broadcast(h), F.col(key) == F.col("_hk"), "left")
        out_dim = [F.coalesce(F.col(c), F.col(f"_h_{c}")).alias(c) for c in dim_cols]
        matched = F.coalesce(F.col("_m_main"), F.col("_m_hot"), F.lit(False))
    else:
        out_dim = [F.col(c) for c in dim_cols]
        matched = F.coalesce(F.col("_m_main"), F.lit(False))

    return joined.select(*[F.col(c) for c in facts.columns], *out_dim, matched.alias(marker))
