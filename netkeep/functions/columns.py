"""Scalar and aggregate column expressions.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netkeep import schemas as S


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_money(col: Column | str) -> Column:
    """Cast to the project's money type, decimal(18,2)."""
    return _c(col).cast(S.MONEY)


def flow_direction(subtype: Column | str) -> Column:
    """'inflow' for the charge subtype, 'outflow' for everything else, null included."""
    return F.when(_c(subtype) == S.INFLOW_SUBTYPE, F.lit("inflow")).otherwise(F.lit("outflow"))


def conversion_failed(currency: Column | str, original: Column | str) -> Column:
    """Non-base currency without an original-currency amount (three-valued)."""
    return (_c(currency) != S.BASE_CURRENCY) & _c(original).isNull()


def signed_amount(direction: Column | str, amount: Column | str) -> Column:
    """+amount for inflows, -amount for outflows, 0 for any other direction."""
    d, a = _c(direction), _c(amount)
    return as_money(F.when(d == "inflow", a).when(d == "outflow", -a).otherwise(F.lit(0)))


def revenue_category(subtype: Column | str) -> Column:
    """Map an event subtype to its revenue category; unknown and null give 'other'."""
    s = _c(subtype)
    expr = None
    for sub, cat in S.REVENUE_CATEGORIES:
        expr = (F.when(s == sub, F.lit(cat)) if expr is None else expr.when(s == sub, F.lit(cat)))
    return expr.otherwise(F.lit(S.OTHER_CATEGORY))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, date or 'yyyy-MM-dd HH:mm:ss[.f]' text.

    Goes through text, so neither the Python process's nor the session's
    time zone can shift the value.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") and hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, as a zone-less timestamp."""
    return F.trunc(_c(ts), "month").cast("timestamp_ntz")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Signed count of calendar-day boundaries from start to end."""
    return F.datediff(_c(end), _c(start)).cast("long")


def months_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of calendar-month boundaries from start to end."""
    s, e = _c(start), _c(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double when den > 0, else null (never raises on zero)."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def sorted_distinct_list(col: Column | str, sep: str = ",") -> Column:
    """Aggregate: the group's distinct non-null values, sorted by code point, joined with sep."""
    return F.array_join(F.sort_array(F.collect_set(_c(col))), sep)


def sum_when(cond: Column, value: Column | str, otherwise=0) -> Column:
    """Aggregate: sum of value where cond holds, with a literal for the other rows.

    With the default of 0 a group with no matching row sums to 0, not null;
    a matching row with a null value is skipped by the sum.
    """
    return F.sum(F.when(cond, _c(value)).otherwise(F.lit(otherwise)))
