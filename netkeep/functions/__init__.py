"""Column expressions shared by the operators; all are built-in Spark expressions."""

from netkeep.functions.columns import (
    as_money,
    conversion_failed,
    day_diff,
    flow_direction,
    guarded_ratio,
    month_start,
    months_between,
    ntz_literal,
    revenue_category,
    signed_amount,
    sorted_distinct_list,
    sum_when,
)

__all__ = [
    "as_money",
    "conversion_failed",
    "day_diff",
    "flow_direction",
    "guarded_ratio",
    "month_start",
    "months_between",
    "ntz_literal",
    "revenue_category",
    "signed_amount",
    "sorted_distinct_list",
    "sum_when",
]
