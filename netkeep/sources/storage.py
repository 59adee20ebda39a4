"""Where jobs keep the tables they write, and how a table is replaced.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session whose executors run inside the driver
process may do without one. Each write goes to a fresh version folder and the catalog
entry is then pointed at it, so a reader sees either the old or the new
table, never a half-written one.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder, which it keeps as its
    checkpoint folder; any other session must name a folder its executors share.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="netkeep-"))
        root = context.getCheckpointDir()
    return re.sub("^file:/+", "/", root).rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to a new folder below the shared root and return the written table.

    Cuts the lineage of a relation that several later steps read: a lost
    executor costs its running tasks, not the steps before the write.
    """
    spark = df.sparkSession
    location = f"{shared_root(spark)}/{checked_name(label)}/{new_version()}"
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def checked_name(name: str) -> str:
    """A namespace or table name, trimmed of surrounding spaces and validated."""
    n = name.strip()
    if not _NAME.match(n):
        raise ValueError(f"invalid name {name!r}")
    return n


def new_version() -> str:
    """A version folder name unique to this write."""
    return datetime.now(timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> str:
    """Create the namespace in the catalog if missing, located under root."""
    ns = checked_name(namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{root}/{ns}.db'")
    return ns


# Catalog property of tables that this module points at versions; it names what they were made from.
MADE_FROM = "netkeep.made_from"


def made_from(spark: SparkSession, namespace: str, table: str) -> str | None:
    """What a versioned table was made from, as its writer named it; None if there is no such table."""
    full = f"`{checked_name(namespace)}`.`{checked_name(table)}`"
    if not spark.catalog.tableExists(full):
        return None
    return {r.key: r.value for r in spark.sql(f"show tblproperties {full}").collect()}.get(MADE_FROM)


def point_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType, location: str, source: str = "") -> None:
    """Make namespace.table show the Parquet files at location with the columns of schema.

    A table that an earlier call made with the same columns is switched over, so readers see
    the old or the new rows at any time. Any other table or view of that name is first taken
    out of the way, and readers find no table for a moment: an external table leaves the
    catalog but keeps its files; a view, or a table whose files the catalog owns, gets a new
    name that ends in its time of replacement.
    """
    full = f"`{checked_name(namespace)}`.`{checked_name(table)}`"
    label = source.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(full):
        if made_from(spark, namespace, table) is not None and spark.table(full).dtypes == [(f.name, f.dataType.simpleString()) for f in schema]:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{MADE_FROM}' = '{label}')")
            spark.sql(f"REFRESH TABLE {full}")
            return
        kind = spark.catalog.getTable(full).tableType
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE {full}")
        else:
            aside = f"`{checked_name(namespace)}`.`{table.strip()}_{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}`"
            spark.sql(f"ALTER {'VIEW' if kind == 'VIEW' else 'TABLE'} {full} RENAME TO {aside}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{location}' TBLPROPERTIES ('{MADE_FROM}' = '{label}')")


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, table: str, root: str, source: str = "") -> str:
    """Write df as a new version of namespace.table and point the table at it (see point_table).

    Reading the table back gives exactly df's columns and rows, whatever the earlier table
    looked like. source says what df was made from. Returns the written location. Earlier
    versions are left for readers still using them; their retention is the storage owner's
    policy.
    """
    ns = ensure_namespace(spark, namespace, root)
    location = f"{root}/{ns}.db/{checked_name(table)}/{new_version()}"
    df.write.mode("errorifexists").parquet(location)
    point_table(spark, ns, table, df.schema, location, source)
    return location


def read_table(spark: SparkSession, namespace: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a published table, optionally in a given column order."""
    df = spark.table(f"`{checked_name(namespace)}`.`{checked_name(table)}`")
    return df.select(*columns) if columns else df
