"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netkeep import schemas as S


class SchemaMismatch(ValueError):
    """A declared column is missing or has a type the data cannot be read as."""


_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


def _holds(wanted: T.DataType, given: T.DataType) -> bool:
    """Whether every value of the given type is unchanged in the wanted one."""
    if wanted == given:
        return True
    if isinstance(wanted, T.DecimalType) and isinstance(given, T.DecimalType):
        return wanted.scale >= given.scale and wanted.precision - wanted.scale >= given.precision - given.scale
    if wanted in _WHOLE and given in _WHOLE:
        return _WHOLE.index(wanted) > _WHOLE.index(given)
    return isinstance(wanted, T.DoubleType) and isinstance(given, T.FloatType)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reconcile df to schema by column name: reorder, drop extras, widen types.

    Only the file schema is read to check it: a missing column is an error, and so
    is a type whose values would change, such as a double for a decimal amount, a
    number for a text id, or a time with a zone for one without.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {missing}")
    changed = {f.name: have[f.name].simpleString() for f in schema.fields if not _holds(f.dataType, have[f.name])}
    if changed:
        raise SchemaMismatch(f"incompatible types: {changed}")
    return df.to(schema)


def read_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet files at location and conform them to the declared schema."""
    return conform(spark.read.parquet(location), schema)


@dataclass(frozen=True)
class Sources:
    """The three landed tables, addressed by logical name under one folder."""

    root: str

    def path(self, name: str) -> str:
        if name not in S.RAW_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}; known: {sorted(S.RAW_SCHEMAS)}")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def raw(self, spark: SparkSession, name: str) -> DataFrame:
        """The landed table with loader columns, in its declared types."""
        return read_source(spark, self.path(name), S.RAW_SCHEMAS[name])

    def source(self, spark: SparkSession, name: str) -> DataFrame:
        """The table as the revenue models see it: the declared source columns only."""
        return read_source(spark, self.path(name), S.SOURCE_SCHEMAS[name])

    def all_raw(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(charges, balance_activity, journal_entries)."""
        return (self.raw(spark, "charges"), self.raw(spark, "balance_activity"), self.raw(spark, "journal_entries"))


def scan_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table by logical name, conformed to its declared source schema."""
    return Sources(tables_dir).source(spark, name)
