"""CSV delivery and export with declared types.

Quoting follows RFC 4180: fields with commas, quotes or line breaks are
double-quoted and inner quotes doubled. An empty unquoted field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkeep.sources.storage import new_version, stored

# The reader's null marker is a control character that never occurs in the
# data, so the parser's own rule applies: an unquoted empty field is null and
# a quoted empty field ("") is an empty string.
_READ_NULL_MARKER = "\u0001"

# Folder in an export's target that lists the complete versions.
_COMPLETE = "exports"

# Timestamp layout of delivered CSV files.
DELIVERY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = DELIVERY_TIMESTAMP_FORMAT
) -> DataFrame:
    """Load CSV files with a header using the declared types, never inferring them.

    The files are parsed once, in full, into a stored table that is returned: the
    reader skips columns that a query leaves out, so only a complete load finds
    every value that does not parse.

    FAILFAST makes a field that does not parse as its declared type fail the
    load rather than become null; the header must name the declared columns.
    Quoted fields may span lines, so each file is parsed by one
    task: deliver files of at most a few hundred megabytes.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _READ_NULL_MARKER)
        .option("encoding", "UTF-8")
    )
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    return stored(reader.csv(path), "typed_csv")


def _timestamp_text(col: str) -> F.Column:
    # A zone-less timestamp cast to text gives 'yyyy-MM-dd HH:mm:ss' for whole
    # seconds and appends only the significant fraction otherwise.
    return F.col(col).cast("string").alias(col)


def export_csv(df: DataFrame, target_dir: str) -> str:
    """Write df as CSV files with a header into a new version folder of target_dir.

    Returns the folder written. Once it is complete, its name is added to the list in
    target_dir/exports, where read_exported_csv finds the newest one. Nothing that existed
    before is deleted.
    """
    version = new_version()
    path = f"{target_dir.rstrip('/')}/{version}"
    cols = [
        _timestamp_text(f.name) if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    df.sparkSession.range(1).select(F.lit(version)).write.mode("append").text(f"{target_dir.rstrip('/')}/{_COMPLETE}")
    return path


def read_exported_csv(spark: SparkSession, target_dir: str, schema: T.StructType) -> DataFrame:
    """Read the newest complete export in target_dir back with the mart's column types."""
    newest = spark.read.text(f"{target_dir.rstrip('/')}/{_COMPLETE}").agg(F.max("value")).first()[0]
    return read_typed_csv(spark, f"{target_dir.rstrip('/')}/{newest}", schema, timestamp_format=None)
