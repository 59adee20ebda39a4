"""Acting on whole rows of a corpus table that may have null or repeated ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.sources.storage import stored

# A table is broadcast only after it is written, up to this many rows and bytes of files.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 * 2**20

# Of keys that hold over one in this many rows there are fewer than this many, so they can be broadcast.
BUSY_KEYS = 1000


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of all columns: the same for rows that are equal everywhere.

    Maps can't be hashed and count as their JSON text.
    """
    text = lambda f: F.to_json(F.struct(F.col(f"`{f.name}`").alias("value")))
    return F.xxhash64(*[text(f) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in df.schema])


def sized(df: DataFrame, label: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df written to the shared folder, marked for broadcast if it has at most max_rows rows and is small."""
    table = stored(df, label)
    files = table.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    size = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    return F.broadcast(table) if size.rows <= max_rows and size.bytes <= BROADCAST_BYTES else table


def without(docs: DataFrame, hashes: DataFrame, label: str) -> DataFrame:
    """docs without the rows whose row_hash is in the one column of hashes."""
    gone = sized(hashes.toDF("_row_hash").distinct(), label)
    held = docs.select(F.struct("*").alias("row"), row_hash(docs).alias("_row_hash"))
    return held.join(gone, "_row_hash", "left_anti").select("row.*")


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, n: str) -> DataFrame:
    """rows joined with keyed, a written table with one row per key whose column n counts the key's rows.

    The rows of a busy key would all meet in one task, so they stay where they are and the
    few busy keys come to them.
    """
    total = keyed.agg(F.sum(n)).first()[0] or 0
    busy = F.col(n) * BUSY_KEYS > total
    few = F.broadcast(keyed.where(busy).drop(n))
    rest = rows.join(few.select(key), key, "left_anti").join(keyed.where(~busy).drop(n), key)
    return rows.join(few, key).unionByName(rest)
