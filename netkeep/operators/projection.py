"""Projecting what a charge month will finally cost from how earlier months developed.

Fees, refunds and transfers of a month's charges keep landing for months. Laid out by charge
month and age, their running totals form a triangle: old months are known to a high age,
young ones only to a low age. How much the old months grew from one age to the next tells how
much the young ones have left to grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import as_money, month_start, months_between, ntz_literal, revenue_category
from netkeep.operators.attribution import succeeded

COST_CATEGORIES = tuple(category for subtype, category in S.REVENUE_CATEGORIES if subtype != S.INFLOW_SUBTYPE)


def cost_triangle(activity: DataFrame, charges: DataFrame, as_of) -> DataFrame:
    """(charge_month, revenue_category, age, last_age, total): costs of succeeded charges landed up to each age.

    Ages count calendar months from the charge's month to the event's; an event before its
    charge has age 0. Only charges and events before as_of's month count, so a month is known
    up to last_age, its age in the month before. Every age from 0 to last_age has a row.
    """
    closed = month_start(ntz_literal(as_of))
    per_charge = (
        activity.where((F.col("event_at") < closed) & revenue_category("event_subtype").isin(*COST_CATEGORIES))
        .groupBy("charge_id", month_start("event_at").alias("event_month"), revenue_category("event_subtype").alias("revenue_category"))
        .agg(F.sum("amount").alias("amount"))
    )
    months = succeeded(charges).where(F.col("created_at") < closed).select("charge_id", month_start("created_at").alias("charge_month"))
    age = F.greatest(F.lit(0), months_between("charge_month", "event_month"))
    landed = per_charge.join(months, "charge_id").groupBy("charge_month", "revenue_category", age.alias("age")).agg(F.sum("amount").alias("amount"))
    # From here on there is one row per month, category and age.
    known = landed.groupBy("charge_month", "revenue_category").agg(F.map_from_entries(F.collect_list(F.struct("age", "amount"))).alias("amounts"))
    last_age = (months_between("charge_month", closed) - 1).cast("int")
    ages = known.withColumn("last_age", last_age).select("*", F.explode(F.sequence(F.lit(0), "last_age")).alias("age"))
    so_far = Window.partitionBy("charge_month", "revenue_category").orderBy("age")
    return ages.select(
        "charge_month", "revenue_category", "age", "last_age", F.coalesce(F.sum(F.element_at("amounts", F.col("age"))).over(so_far), F.lit(0)).alias("total"),
    )


def project_final_costs(activity: DataFrame, charges: DataFrame, as_of) -> DataFrame:
    """Per (charge_month, revenue_category): the landed cost, how much it will still grow, and the projected final cost.

    The growth from an age to the next is the months' total at the next age over their total
    at this one, taken over all months known at both; it is 1 where nothing had landed.
    development_factor multiplies the growth of all ages that the month has still to reach.
    """
    triangle = cost_triangle(activity, charges, as_of)
    own = Window.partitionBy("charge_month", "revenue_category").orderBy("age")
    grown = triangle.withColumn("next", F.lead("total").over(own)).where("next is not null")
    growth = grown.groupBy("revenue_category", "age").agg(F.sum("total").alias("total"), F.sum("next").alias("next"))
    growth = growth.select(
        "revenue_category", F.struct("age", F.when(F.col("total") > 0, F.col("next").cast("double") / F.col("total").cast("double")).otherwise(1.0).alias("factor")).alias("g")
    )
    by_age = growth.groupBy("revenue_category").agg(F.sort_array(F.collect_list("g")).alias("growth"))
    ahead = F.filter(F.coalesce("growth", F.array().cast("array<struct<age:int,factor:double>>")), lambda g: g["age"] >= F.col("age"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda product, g: product * g["factor"])
    return (
        triangle.where("age = last_age").join(by_age, "revenue_category", "left")
        .select("charge_month", "revenue_category", as_money("total").alias("landed_amount"), factor.alias("development_factor"))
        .withColumn("projected_amount", F.col("landed_amount").cast("double") * F.col("development_factor"))
    )


PROJECT_FINAL_COSTS_SQL = """
with events as (
  select date_trunc('month', c.created_at) as charge_month,
         case a.event_subtype when 'interchange' then 'interchange_fee' else a.event_subtype end as revenue_category,
         greatest(0, date_diff('month', c.created_at, a.event_at)) as age, a.amount
  from balance_activity a join charges c using (charge_id)
  where c.charge_status = 'succeeded' and a.event_at < timestamp '2025-01-01' and c.created_at < timestamp '2025-01-01'
    and a.event_subtype in ('connect_transfer', 'processing_fee', 'interchange', 'dispute_fee', 'refund', 'reversal')
),
cells as (select charge_month, revenue_category, date_diff('month', charge_month, timestamp '2024-12-01') as last_age
          from events group by all),
triangle as (
  select m.charge_month, m.revenue_category, m.last_age, a.age,
         coalesce((select sum(e.amount) from events e where e.charge_month = m.charge_month
                   and e.revenue_category = m.revenue_category and e.age <= a.age), 0) as total
  from cells m, (select unnest(range(0, 240)) as age) a where a.age <= m.last_age
),
growth as (
  select n.revenue_category, t.age, case when sum(t.total) > 0 then sum(n.total)::double / sum(t.total)::double else 1 end as factor
  from triangle t join triangle n on n.charge_month = t.charge_month and n.revenue_category = t.revenue_category and n.age = t.age + 1
  group by all
)
select t.charge_month::timestamp as charge_month, t.revenue_category, t.total::decimal(18,2) as landed_amount,
       coalesce(product(g.factor), 1) as development_factor, t.total::double * coalesce(product(g.factor), 1) as projected_amount
from triangle t left join growth g on g.revenue_category = t.revenue_category and g.age >= t.age
where t.age = t.last_age group by t.charge_month, t.revenue_category, t.total
"""
