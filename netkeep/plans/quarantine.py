"""Splitting landed tables into rows that meet their declared checks and rows set aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkeep.operators.checks import DECLARED_ASSERTIONS, Assertion
from netkeep.sources.storage import ensure_namespace, new_version, point_table

LAYER = "seed"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def failed_checks(df: DataFrame, checks: list[Assertion]) -> DataFrame:
    """df with a column failed_checks: each row's failures as 'column:test', sorted and joined with ','.

    Of rows that share a unique value, all but one fail; the one that passes fails the fewest
    other checks. Nulls are not compared for uniqueness.
    """

    def failures(cases: list[tuple[Assertion, Column]]) -> Column:
        return F.array_compact(F.array(*[F.when(failed, F.lit(f"{c.column}:{c.test}")) for c, failed in cases]).cast("array<string>"))

    single = [(c, F.col(c.column).isNull() if c.test == "not_null" else ~F.col(c.column).isin(*c.values)) for c in checks if c.test != "unique"]
    df, columns = df.withColumn("_failed", failures(single)), df.columns
    row = F.xxhash64(*columns)
    copies = []
    for c in (c for c in checks if c.test == "unique"):
        # Rows without a value would otherwise all meet in one task.
        value = F.coalesce(F.col(c.column).cast("string"), F.concat(F.char(F.lit(0)), row.cast("string")))
        place = F.row_number().over(Window.partitionBy(value).orderBy(F.size("_failed"), row))
        df = df.withColumn(f"_copy_{c.column}", place)
        copies.append((c, F.col(c.column).isNotNull() & (F.col(f"_copy_{c.column}") > 1)))
    return df.select(*columns, F.array_join(F.sort_array(F.concat("_failed", failures(copies))), ",").alias("failed_checks"))


def quarantine_sources(
    spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, root: str, checks: tuple[Assertion, ...] = DECLARED_ASSERTIONS
) -> DataFrame:
    """Store each table's rows as <name>_accepted and <name>_quarantined, unchanged, in place of earlier ones.

    Both together hold every row of the table. Returns (table_name, row_id, failed_checks) for
    the quarantined rows; row_id is the value of the column declared unique first. A table is
    split and written in one pass, into a folder for either outcome.
    """
    ns, found = ensure_namespace(spark, namespace, root), []
    for name, df in tables.items():
        own = [c for c in checks if c.layer == LAYER and c.relation == name]
        location = f"{root}/{ns}.db/{name}_screened/{new_version()}"
        outcome = F.when(F.col("failed_checks") == "", ACCEPTED).otherwise(QUARANTINED)
        routed = failed_checks(df, own).withColumn("outcome", outcome)
        routed.write.partitionBy("outcome").parquet(location)
        for kind in (ACCEPTED, QUARANTINED):
            point_table(spark, ns, f"{name}_{kind}", df.schema, f"{location}/outcome={kind}")
        row_id = next(c.column for c in own if c.test == "unique")
        stored = spark.read.schema(routed.schema).parquet(location).where(F.col("outcome") == QUARANTINED)
        found.append(stored.select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), "failed_checks"))
    return reduce(DataFrame.unionByName, found)
