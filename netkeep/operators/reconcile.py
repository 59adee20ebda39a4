"""Comparing what should agree: charges with the processor's ledger, and stored marts with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import as_money


def reconcile_charge_ledger(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Charges whose gross differs from what the ledger booked for them, with the kind of difference.

    issue is 'no_ledger_event' for a succeeded charge without a charge event, 'no_charge' for
    events that name no charge (a null id is one such name), or 'amount_differs'. Events
    delivered twice count once; charges that agree give no row.
    """
    booked = activity.where(F.col("event_subtype") == S.INFLOW_SUBTYPE).select("balance_transaction_id", "charge_id", "amount").distinct()
    ledger = booked.groupBy(F.col("charge_id").alias("ledger_id")).agg(
        F.count("*").alias("ledger_event_count"), as_money(F.sum("amount")).alias("ledger_amount")
    )
    both = charges.select("charge_id", "charge_status", "charge_amount").join(ledger, F.col("charge_id") == F.col("ledger_id"), "full")
    booked_some, difference = F.col("ledger_event_count").isNotNull(), as_money(F.col("ledger_amount") - F.col("charge_amount"))
    issue = (
        F.when(F.col("charge_id").isNull(), "no_charge")
        .when(~booked_some & (F.col("charge_status") == S.ATTRIBUTED_STATUS), "no_ledger_event")
        .when(booked_some & ~F.coalesce(difference == 0, F.lit(False)), "amount_differs")
    )
    return both.withColumn("issue", issue).where("issue is not null").select(
        F.coalesce("charge_id", "ledger_id").alias("charge_id"), "issue", "charge_status", "charge_amount",
        F.coalesce("ledger_event_count", F.lit(0)).alias("ledger_event_count"), "ledger_amount", difference.alias("difference"),
    )


def reconcile_marts(events: DataFrame, pnl: DataFrame, monthly: DataFrame, alerts: DataFrame, activity: DataFrame) -> DataFrame:
    """Six controls that tie the four marts to each other and to the raw activity; passed where both sides are equal.

    Each relation is read once and adds its terms to the sides of the controls.
    """
    orphan, settled, one = F.col("is_orphan_activity"), F.col("is_settled"), F.lit(1)
    gross, expected = F.col("gross_charge_amount"), F.col("expected_transfer_amount")

    def terms(df: DataFrame, left: dict[str, Column], right: dict[str, Column]) -> DataFrame:
        wide = [(control, side, value) for side, values in (("left", left), ("right", right)) for control, value in values.items()]
        sums = df.agg(*[F.sum(value).cast("decimal(38,2)").alias(f"s{i}") for i, (_, _, value) in enumerate(wide)])
        rows = [F.struct(F.lit(c).alias("control"), F.lit(side).alias("side"), F.col(f"s{i}").alias("value")) for i, (c, side, _) in enumerate(wide)]
        return sums.select(F.inline(F.array(*rows)))

    parts = [
        terms(
            events,
            {"events": one, "event_split": F.when(orphan, 1)},
            {"event_split": one, "settled_net": F.when(orphan, -F.col("amount")), "orphan_alerts": F.when(orphan, 1)},
        ),
        terms(activity, {}, {"events": one}),
        terms(
            pnl,
            {"event_split": F.col("event_count")},
            {"gross": gross, "settled_net": F.when(settled, F.col("net_revenue")), "in_flight": F.when(~settled, gross - expected)},
        ),
        terms(
            monthly,
            {"gross": F.col("gross_charges"), "settled_net": F.col("net_revenue_settled"), "in_flight": F.col("net_revenue_in_flight")},
            {},
        ),
        terms(alerts, {"orphan_alerts": F.when(F.col("alert_type") == "orphan_activity", 1)}, {}),
    ]
    side = lambda s: as_money(F.coalesce(F.sum(F.when(F.col("side") == s, F.col("value"))), F.lit(0))).alias(f"{s}_value")
    return (
        reduce(DataFrame.union, parts).groupBy("control").agg(side("left"), side("right"))
        .withColumn("difference", as_money(F.col("left_value") - F.col("right_value")))
        .withColumn("passed", F.col("difference") == 0)
    )


RECONCILE_CHARGE_LEDGER_SQL = """
with ledger as (
  select charge_id, count(*) as n, sum(amount) as amount
  from (select distinct balance_transaction_id, charge_id, amount from balance_activity where event_subtype = 'charge')
  group by charge_id
),
both_sides as (
  select coalesce(c.charge_id, l.charge_id) as charge_id,
         case when c.charge_id is null then 'no_charge'
              when l.n is null then case when c.charge_status = 'succeeded' then 'no_ledger_event' end
              when l.amount is distinct from c.charge_amount then 'amount_differs' end as issue,
         c.charge_status, c.charge_amount, coalesce(l.n, 0) as ledger_event_count,
         l.amount::decimal(18,2) as ledger_amount, (l.amount - c.charge_amount)::decimal(18,2) as difference
  from charges c full join ledger l on c.charge_id = l.charge_id
)
select * from both_sides where issue is not null
"""
