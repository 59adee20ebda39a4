"""Distributed data checks: uniqueness, completeness, accepted values, freshness.

Each check is an aggregation that runs where the data lives and returns only
violations or one summary row per column; no table is brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import ntz_literal

# Columns declared unique (and not null) per landed table.
UNIQUE_COLUMNS = (
    ("charges", "charge_id"),
    ("balance_activity", "balance_transaction_id"),
    ("journal_entries", "journalentry_id"),
    ("journal_entries", "charge_id"),
)

# Columns declared not null per landed table; amount_original_currency is
# watched too because a null there means a failed conversion.
NOT_NULL_COLUMNS = (
    ("charges", "charge_id"),
    ("charges", "charge_amount"),
    ("charges", "charge_status"),
    ("charges", "created_at"),
    ("balance_activity", "balance_transaction_id"),
    ("balance_activity", "event_at"),
    ("balance_activity", "event_type"),
    ("balance_activity", "amount_original_currency"),
    ("journal_entries", "journalentry_id"),
    ("journal_entries", "tenant_id"),
    ("journal_entries", "addon_type"),
)

# Declared vocabularies per enumerated column.
ACCEPTED_VALUES = (
    ("charges", "charge_status", S.CHARGE_STATUSES),
    ("balance_activity", "event_type", S.EVENT_TYPES),
    ("balance_activity", "flow_direction", S.FLOW_DIRECTIONS),
    ("balance_activity", "event_subtype", S.EVENT_SUBTYPES),
    ("journal_entries", "addon_type", S.ADDON_TYPES),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: dict[str, DataFrame], columns=UNIQUE_COLUMNS) -> DataFrame:
    """Non-null values that occur in two or more rows, with their counts."""
    parts = []
    for table, column in columns:
        c = F.col(column)
        parts.append(
            tables[table]
            .where(c.isNotNull())
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
        )
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame], columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per checked column: null rows, total rows and whether it passed.

    All columns of one table are counted in a single pass over that table.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        agg = tables[table].agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(cols)])
        )
        parts.append(
            agg.select("total_rows", stacked.alias("s")).select(
                F.lit(table).alias("table_name"),
                "s.column_name",
                "s.null_rows",
                "total_rows",
                (F.col("s.null_rows") == 0).alias("passed"),
            )
        )
    return _union(parts)


def check_accepted_values(tables: dict[str, DataFrame], columns=ACCEPTED_VALUES) -> DataFrame:
    """Non-null values outside each vocabulary, compared exactly, with row counts."""
    parts = []
    for table, column, values in columns:
        c = F.col(column)
        parts.append(
            tables[table]
            .where(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union(parts)


def hours_between(start, end):
    """(end - start) in hours as double, computed on zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def check_freshness(
    sources: list[tuple[str, DataFrame, str]], as_of, warn_hours: float = 24.0, error_hours: float = 48.0
) -> DataFrame:
    """Per source: newest value of its load-time column and its age at as_of.

    sources lists (source_name, frame, column). as_of is a zone-less
    timestamp (a Python datetime or a Column).
    """
    as_of_col = ntz_literal(as_of)
    parts = []
    for name, df, column in sources:
        agg = df.agg(F.max(column).alias("max_loaded_at"))
        age = hours_between(F.col("max_loaded_at"), as_of_col)
        parts.append(
            agg.select(F.lit(name).alias("source_name"), "max_loaded_at", age.alias("age_hours")).withColumn(
                "status",
                F.when(F.col("age_hours") > error_hours, "error")
                .when(F.col("age_hours") > warn_hours, "warn")
                .otherwise("pass"),
            )
        )
    return _union(parts)


@dataclass(frozen=True)
class Assertion:
    layer: str
    relation: str
    column: str
    test: str  # 'unique' | 'not_null' | 'accepted_values'
    values: tuple = ()


def _assertions() -> list[Assertion]:
    out: list[Assertion] = []

    def add(layer, relation, column, *tests, values=()):
        for t in tests:
            out.append(Assertion(layer, relation, column, t, values if t == "accepted_values" else ()))

    U, N, A = "unique", "not_null", "accepted_values"
    # Landed tables as seeded.
    add("seed", "charges", "charge_id", U, N)
    for c in ("charge_amount", "charge_status", "created_at"):
        add("seed", "charges", c, N)
    add("seed", "charges", "charge_status", A, values=S.CHARGE_STATUSES)
    add("seed", "balance_activity", "balance_transaction_id", U, N)
    for c in ("event_at", "event_type"):
        add("seed", "balance_activity", c, N)
    add("seed", "balance_activity", "event_type", A, values=S.EVENT_TYPES)
    add("seed", "balance_activity", "flow_direction", A, values=S.FLOW_DIRECTIONS)
    add("seed", "journal_entries", "journalentry_id", U, N)
    for c in ("tenant_id", "addon_type"):
        add("seed", "journal_entries", c, N)
    add("seed", "journal_entries", "addon_type", A, values=S.ADDON_TYPES)
    # Landed tables as declared sources.
    add("source", "charges", "charge_id", U, N)
    add("source", "balance_activity", "balance_transaction_id", U, N)
    add("source", "journal_entries", "journalentry_id", U, N)
    add("source", "charges", "created_at", N)
    add("source", "balance_activity", "event_at", N)
    add("source", "journal_entries", "tenant_id", N)
    add("source", "journal_entries", "addon_type", N)
    add("source", "journal_entries", "addon_type", A, values=S.ADDON_TYPES)
    # Staging.
    add("staging", "stage_charges", "charge_id", U, N)
    add("staging", "stage_charges", "charged_at", N)
    add("staging", "stage_charges", "charge_status", A, values=S.CHARGE_STATUSES)
    add("staging", "stage_activity", "balance_transaction_id", U, N)
    add("staging", "stage_activity", "event_at", N)
    add("staging", "stage_journal", "journalentry_id", U, N)
    for c in ("tenant_id", "addon_type"):
        add("staging", "stage_journal", c, N)
    add("staging", "stage_journal", "addon_type", A, values=S.ADDON_TYPES)
    # Intermediate and marts.
    add("intermediate", "enrich_charges", "charge_id", U, N)
    add("intermediate", "classify_activity", "balance_transaction_id", U, N)
    add("mart", "revenue_events", "balance_transaction_id", U, N)
    add("mart", "revenue_events", "event_at", N)
    add("mart", "charge_pnl", "charge_id", U, N)
    return out


DECLARED_ASSERTIONS = tuple(_assertions())


# Relations that only rename columns of another one: where their values are checked, and under what name.
SAME_VALUES = {
    **{("source", t): (("seed", t), {}) for t in ("charges", "balance_activity", "journal_entries")},
    ("staging", "stage_charges"): (("seed", "charges"), {"charged_at": "created_at"}),
    ("staging", "stage_activity"): (("seed", "balance_activity"), {}),
    ("staging", "stage_journal"): (("seed", "journal_entries"), {}),
    ("mart", "revenue_events"): (("intermediate", "classify_activity"), {}),
}


def _failing_values(df: DataFrame, checks: dict[int, tuple]) -> DataFrame:
    """(check, value) for every value that a check has to count; nulls count under an empty value."""

    def value(column: str, test: str, values: tuple) -> Column:
        c = F.col(column)
        if test == "unique":
            return c.cast("string")
        if test == "not_null":
            return F.when(c.isNull(), F.lit(""))
        if test == "accepted_values":
            return F.when(~c.isin(*values), c.cast("string"))
        raise ValueError(f"unknown test {test!r}")

    pairs = F.array(*[F.struct(F.lit(i).alias("check"), value(*check).alias("value")) for i, check in checks.items()])
    return df.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null")


def check_report(
    relations: dict[tuple[str, str], DataFrame], assertions=DECLARED_ASSERTIONS, same_values: dict = SAME_VALUES
) -> DataFrame:
    """One row per declared assertion with its failure count and pass/fail status.

    relations maps (layer, relation) to its rows; relations named in same_values are
    checked where their values come from. Each distinct check runs once, and all of them
    share one grouping of (check, value) pairs.
    """
    found: dict[tuple, int] = {}
    labels = []
    for a in assertions:
        place, renamed = same_values.get((a.layer, a.relation), ((a.layer, a.relation), {}))
        check = found.setdefault((place, renamed.get(a.column, a.column), a.test, a.values), len(found))
        labels.append((a.layer, a.relation, a.column, a.test, check))
    by_place: dict[tuple, dict[int, tuple]] = {}
    for (place, *check), i in found.items():
        by_place.setdefault(place, {})[i] = tuple(check)
    counted = (
        _union([_failing_values(relations[place], checks) for place, checks in by_place.items()])
        .groupBy("check", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("check").agg(F.count_if(F.col("n") > 1).alias("repeated"), F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows"))
    )
    failures = F.when(F.col("test") == "unique", F.col("repeated")).when(F.col("test") == "not_null", F.col("rows")).otherwise(F.col("values"))
    declared = relations[next(iter(by_place))].sparkSession.createDataFrame(
        labels, "layer string, relation string, column_name string, test string, check int"
    )
    return (
        declared.join(counted, "check", "left")
        .select("layer", "relation", "column_name", "test", F.coalesce(failures, F.lit(0)).cast("long").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )


# Reference SQL (DuckDB) for the single-check queries.
CHECK_UNIQUE_SQL = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
    f"from {t} where {c} is not null group by {c} having count(*) > 1"
    for t, c in UNIQUE_COLUMNS
)

CHECK_NOT_NULL_SQL = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as null_rows, "
    f"count(*) as total_rows, count(*) filter (where {c} is null) = 0 as passed from {t}"
    for t, c in NOT_NULL_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, {c} as value, count(*) as rows from {t} "
    f"where {c} is not null and {c} not in ({', '.join(repr(v) for v in vals)}) group by {c}"
    for t, c, vals in ACCEPTED_VALUES
)

_DATA_NOW_SQL = "(select max(s) from (select synced_at as s from charges union all select synced_at from balance_activity))"

CHECK_FRESHNESS_SQL = " union all ".join(
    f"select '{name}' as source_name, max({col}) as max_loaded_at, "
    f"date_diff('microsecond', max({col}), {_DATA_NOW_SQL}) / 3600000000.0 as age_hours, "
    f"case when date_diff('microsecond', max({col}), {_DATA_NOW_SQL}) / 3600000000.0 > 48 then 'error' "
    f"when date_diff('microsecond', max({col}), {_DATA_NOW_SQL}) / 3600000000.0 > 24 then 'warn' else 'pass' end as status "
    f"from {name}"
    for name, col in (("charges", "created_at"), ("balance_activity", "event_at"))
)
