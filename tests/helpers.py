"""Builders for small input tables and result comparison used by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from netkeep import schemas as S

TABLES = ("charges", "balance_activity", "journal_entries")


def ts(s: str) -> dt.datetime:
    """'2024-03-10 09:00' or with seconds, as a naive datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if s.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(s, fmt)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def charge(charge_id, created_at, amount, expected=None, status="succeeded", **kw) -> dict:
    created = ts(created_at)
    return {
        "charge_id": charge_id,
        "customer_id": kw.get("customer_id", f"cus_{charge_id}"),
        "tenant_customer_id": kw.get("tenant_customer_id", f"acct_{charge_id}"),
        "charge_amount": money(amount),
        "charge_status": status,
        "created_at": created,
        "journalentry_id": kw.get("journalentry_id"),
        "expected_transfer_amount": money(expected),
        "synced_at": ts(kw["synced_at"]) if "synced_at" in kw else created + dt.timedelta(minutes=1),
    }


def event(txn_id, charge_id, event_at, subtype, amount, currency="USD", **kw) -> dict:
    at = ts(event_at)
    event_type = {
        "charge": "charge",
        "connect_transfer": "transfer",
        "processing_fee": "fee",
        "interchange": "fee",
        "dispute_fee": "dispute",
        "refund": "refund",
        "reversal": "reversal",
    }.get(subtype, "adjustment")
    amt = money(amount)
    return {
        "balance_transaction_id": txn_id,
        "charge_id": charge_id,
        "event_at": at,
        "event_type": kw.get("event_type", event_type),
        "event_subtype": subtype,
        "amount": amt,
        "flow_direction": kw.get("flow_direction", "inflow" if subtype == "charge" else "outflow"),
        "currency": currency,
        "amount_original_currency": kw.get("original", None if amt is None else float(amt)),
        "description": kw.get("description"),
        "synced_at": ts(kw["synced_at"]) if "synced_at" in kw else at + dt.timedelta(minutes=1),
    }


def journal(je_id, charge_id, tenant_id, addon_type) -> dict:
    return {"journalentry_id": je_id, "charge_id": charge_id, "tenant_id": tenant_id, "addon_type": addon_type}


def frames(spark: SparkSession, charges=(), activity=(), journals=()) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(_rows(S.CHARGES, charges), S.CHARGES),
        spark.createDataFrame(_rows(S.ACTIVITY, activity), S.ACTIVITY),
        spark.createDataFrame(_rows(S.JOURNAL, journals), S.JOURNAL),
    )


def write_tables(tmp_dir: str, charges, activity, journal_df) -> str:
    """Write the three frames as the landed Parquet tables under tmp_dir."""
    for name, df in zip(TABLES, (charges, activity, journal_df)):
        df.coalesce(1).write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("n", round(f, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    # Generated tables have no status changes.
    for t in filter(lambda t: os.path.exists(f"{tables_dir}/{t}.parquet"), (*TABLES, "charge_status_changes")):
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same_bag(df: DataFrame, cols: list[str], rows: list) -> None:
    assert df.columns == cols, (df.columns, cols)
    got, want = as_bag(df.collect()), as_bag(rows)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; unexpected {extra}; missing {missing}")
