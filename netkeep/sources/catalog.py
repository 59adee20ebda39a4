"""Publishing relations: live views and namespaced mart tables."""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.sources.storage import checked_name, read_table, replace_table


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def publish_views(spark: SparkSession, texts: Mapping[str, str], namespace: str | Mapping[str, str] | None = None) -> DataFrame:
    """Create or replace a catalog view per name in the namespace (created if missing; default: the current one).

    Texts are SQL in which ``{name}`` stands for an earlier view of the same call. A mapping
    gives each view a namespace of its own. Views store no rows, and every session of the
    catalog can query them. Returns one row per view with the number of rows it returns now.
    """
    spaces = namespace if isinstance(namespace, Mapping) else dict.fromkeys(texts, namespace or spark.catalog.currentDatabase())
    for ns in set(spaces.values()):
        spark.sql(f"create database if not exists `{checked_name(ns)}`")
    full = {name: f"`{checked_name(spaces[name])}`.`{checked_name(name)}`" for name in texts}
    for name, text in texts.items():
        spark.sql(f"create or replace view {full[name]} as {text.format(**full)}")
    return reduce(DataFrame.unionByName, [_count_row(spark.table(full[n]), view_name=n) for n in texts])


def publish_marts(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    namespace: str,
    root: str,
    source: str = "",
) -> DataFrame:
    """Replace each frame as a table in namespace (created if missing); source says what they were made from.

    Each table is swapped to its new version on its own. Returns one row per
    table with the row count read back from the written table.
    """
    ns = checked_name(namespace)
    parts = []
    for table, df in frames.items():
        replace_table(spark, df, ns, table, root, source)
        parts.append(_count_row(read_table(spark, ns, table), namespace=ns, table_name=table))
    return reduce(DataFrame.unionByName, parts)


def query(spark: SparkSession, namespace: str, sql: str) -> DataFrame:
    """Run SQL whose unqualified table names are those of the namespace."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(checked_name(namespace))
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
