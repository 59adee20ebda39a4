"""Splitting a corpus into shards of nearly equal size by histogram sort.

Rows have a 63-bit sort key. The shard boundaries are keys below which an exact share of
all bytes lies. They are found by counting: each round divides the range that still
holds a boundary into many cells, sums the bytes in each cell over all partitions, and
goes on with the one cell that holds the boundary. Only these sums reach the driver, a
fixed number per round. When every boundary is within tolerance, the rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep.llm.rows import sized
from netkeep.sources.storage import stored

KEY_BITS = 63
# Low bits of the key that tell rows of one group apart.
ROW_BITS = 24
CELL_BITS = 10
# Accepted error of a boundary, as a share of one shard's bytes.
TOLERANCE = 0.002
# Rows numbered by one task.
ROWS_PER_SLICE = 200_000


@dataclass
class _Boundary:
    """Keys below ``low`` hold ``below`` bytes; the wanted boundary lies in [low, low + 2**bits)."""

    wanted: float
    low: int = 0
    bits: int = KEY_BITS
    below: int = 0
    found: int | None = None


def sort_key(group: Column, row: Column) -> Column:
    """A key under which equal groups are neighbours and still can be divided by row."""
    low = (1 << ROW_BITS) - 1
    high = (1 << KEY_BITS) - 1 - low
    return F.xxhash64(group).bitwiseAND(F.lit(high)).bitwiseOR(F.xxhash64(row).bitwiseAND(F.lit(low)))


def find_boundaries(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """shards - 1 ascending keys that divide rows (key, size) into parts of nearly equal total size.

    A boundary between two groups is taken where one lies within tolerance; otherwise the
    nearest boundary between two keys is.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    boundaries = [_Boundary(total * k / shards) for k in range(1, shards)]
    while open_ones := [b for b in boundaries if b.found is None]:
        ranges = {(b.low, b.bits): min(CELL_BITS, b.bits) for b in open_ones}
        sums: dict[tuple[int, int], dict[int, int]] = {r: {} for r in ranges}
        which = [
            F.when((F.col("key") >= low) & (F.col("key") <= low + (1 << bits) - 1),
                   F.struct(F.lit(k).alias("range"), F.shiftright(F.col("key") - low, bits - cell_bits).alias("cell")))
            for k, ((low, bits), cell_bits) in enumerate(ranges.items())
        ]
        # Ranges never overlap: they are cells of the same grid.
        counted = rows.select(F.coalesce(*which).alias("at"), "size").where("at is not null").groupBy("at").agg(F.sum("size").alias("size"))
        names = list(ranges)
        for row in counted.collect():  # at most 2**CELL_BITS sums per boundary
            sums[names[row["at"]["range"]]][row["at"]["cell"]] = row["size"]
        for b in open_ones:
            _narrow(b, sums[b.low, b.bits], ranges[b.low, b.bits], allowed)
    return [b.found for b in boundaries]


def _narrow(b: _Boundary, cells: dict[int, int], cell_bits: int, allowed: float) -> None:
    """Moves a boundary into the cell that holds it, or settles it on the better edge of that cell."""
    cell_size = b.bits - cell_bits
    below, at = b.below, 0
    for cell in sorted(cells):
        at = cell
        if below + cells[cell] >= b.wanted:
            break
        below += cells[cell]
    within = cells.get(at, 0)
    before, after = b.wanted - below, below + within - b.wanted
    low = b.low + (at << cell_size)
    # Inside a group (cells smaller than the row bits) no edge is better than another.
    if min(before, after) <= allowed or cell_size == 0:
        b.found = low if before <= after else low + (1 << cell_size)
    else:
        b.low, b.bits, b.below = low, cell_size, below


def balance(docs: DataFrame, shards: int, size: Column, group: Column, keep: dict[str, Column]) -> DataFrame:
    """One row per row of docs: the columns in keep, size, shard (from 0) and slot (gapless from 0 in each shard).

    Shards have nearly the same total size. Equal groups stay together unless a boundary
    must divide them to keep the balance. Null groups are one group. An empty table gives
    an empty result.
    """
    keyed = docs.select(F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"), size.cast("long").alias("size"),
                        group.alias("group"), F.monotonically_increasing_id().alias("row"))
    rows = stored(keyed.select("kept", "size", "row", sort_key(F.col("group"), F.col("row")).alias("key")), "shard_keys")
    boundaries = find_boundaries(rows, shards)
    shard = sum(((F.col("key") >= b).cast("int") for b in boundaries), F.lit(0))
    slices = max(1, -(-rows.count() // (ROWS_PER_SLICE * shards)))
    placed = rows.select("kept", "size", "row", shard.alias("shard"), F.pmod(F.xxhash64("row"), F.lit(slices)).alias("slice"))
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = "sum(n) over (partition by shard order by slice rows between unbounded preceding and 1 preceding)"
    starts = counts.select("shard", "slice", F.coalesce(F.expr(before), F.lit(0)).alias("start"))
    numbered = placed.withColumn("place", F.expr("row_number() over (partition by shard, slice order by row) - 1"))
    return numbered.join(sized(starts, "shard_slices"), ["shard", "slice"]).select(
        "kept.*", "size", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot")
    )
