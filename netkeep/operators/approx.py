"""Approximate aggregates: quantile sketches, HyperLogLog distinct counts, heavy hitters.

All run as ordinary partial/final aggregations with bounded per-group state
(Greenwald-Khanna summaries, HLL++ registers, frequent-items counters), so
no group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.functions import month_start
from netkeep.operators.attribution import succeeded
from netkeep.operators.skew import heavy_keys

# Quantile sketch accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_settlement_lag_percentiles(pnl: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days to first transfer per charge month."""
    q = F.percentile_approx("days_to_first_transfer", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = pnl.where(F.col("is_settled")).groupBy("charge_month").agg(
        F.count(F.lit(1)).alias("charge_count"), q.alias("q")
    )
    return agg.select(
        "charge_month",
        "charge_count",
        F.col("q")[0].cast("long").alias("p50_days"),
        F.col("q")[1].cast("long").alias("p90_days"),
        F.col("q")[2].cast("long").alias("p99_days"),
    )


def approx_charge_amount_quantiles(enriched: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of gross per (creation month, add-on label)."""
    q = F.percentile_approx("charge_amount", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = enriched.groupBy(month_start("charged_at").alias("charge_month"), "addon_types").agg(
        F.count(F.lit(1)).alias("charge_count"), q.alias("q")
    )
    money = "decimal(18,2)"
    return agg.select(
        "charge_month",
        "addon_types",
        "charge_count",
        *[F.col("q")[i].cast(money).alias(n) for i, n in enumerate(("p25_amount", "p50_amount", "p75_amount", "p95_amount"))],
    )


def approx_distinct_tenants_monthly(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Approximate distinct tenants per (creation month, add-on value) over succeeded charges."""
    ch = succeeded(charges).select("charge_id", "created_at")
    j = journal.where(F.col("tenant_id").isNotNull()).select("charge_id", "tenant_id", "addon_type")
    joined = ch.join(j, "charge_id", "inner")
    return joined.groupBy(month_start("created_at").alias("created_month"), "addon_type").agg(
        F.count(F.lit(1)).alias("journal_rows"),
        F.approx_count_distinct("tenant_id", DISTINCT_RSD).alias("approx_tenants"),
    )


def approx_distinct_customers_monthly(charges: DataFrame) -> DataFrame:
    """Approximate distinct customers and connected accounts per (creation month, status)."""
    return charges.groupBy(month_start("created_at").alias("created_month"), "charge_status").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"),
        F.approx_count_distinct("tenant_customer_id", DISTINCT_RSD).alias("approx_accounts"),
    )


def approx_heavy_charge_ids(activity: DataFrame, min_share: float = 0.01, sketch_share: float = 0.005) -> DataFrame:
    """Charge ids (null counted as one value) holding at least min_share of activity rows.

    A frequent-items sketch at sketch_share proposes at most 1 / sketch_share
    candidates (every value above that share is among them); a second pass
    counts the candidates exactly, restricted by a bounded literal filter.
    """
    totals = activity.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("charge_id").isNull()).alias("nulls")).first()
    n = int(totals["n"])
    candidates = heavy_keys(activity, "charge_id", sketch_share)
    cid = F.col("charge_id")
    cond = cid.isNull() | cid.isin(candidates) if candidates else cid.isNull()
    counts = activity.where(cond).groupBy("charge_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share * n)).select(
        "charge_id",
        "approx_rows",
        (F.col("approx_rows").cast("double") / F.lit(float(n) if n else 1.0)).alias("share"),
    )
