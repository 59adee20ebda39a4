"""Charges collected but not yet transferred: what is owed to connected accounts, and when it will be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import as_money, day_diff, month_start, ntz_literal
from netkeep.operators.attribution import succeeded


def first_transfers(activity: DataFrame) -> DataFrame:
    """(charge_id, transferred_at): when each charge's first transfer took place."""
    transfers = activity.where((F.col("event_subtype") == S.TRANSFER_SUBTYPE) & F.col("charge_id").isNotNull())
    return transfers.groupBy("charge_id").agg(F.min("event_at").alias("transferred_at"))


def transfer_liability_rollforward(charges: DataFrame, activity: DataFrame, last_month) -> DataFrame:
    """What each connected account was owed at a month's start, what came and went in it, and what stayed open.

    The estimated transfer of a succeeded charge is owed from its creation to its first
    transfer. An account has a row for each month up to last_month's in which it was owed
    anything; accounts without an id are one account.

    Charges are first summed per account and month, so all that follows grows with accounts
    and months.
    """
    last = month_start(ntz_literal(last_month))
    account, nothing = "tenant_customer_id", F.lit(0).cast(S.MONEY)
    expected = F.coalesce("expected_transfer_amount", nothing)
    paid_at = F.greatest("created_at", "transferred_at")
    moves = F.array(
        F.struct(month_start("created_at").alias("month"), expected.alias("added"), nothing.alias("released"), F.lit(1).alias("opened")),
        F.struct(
            # greatest() skips nulls, but a charge without a transfer is not paid.
            F.when(F.col("transferred_at").isNotNull(), month_start(paid_at)).alias("month"),
            nothing.alias("added"), expected.alias("released"), F.lit(-1).alias("opened"),
        ),
    )
    owed = succeeded(charges).select("charge_id", account, "created_at", "expected_transfer_amount")
    months = (
        owed.join(first_transfers(activity), "charge_id", "left").select(account, F.inline(moves)).where(F.col("month") <= last)
        .groupBy(account, "month").agg(F.sum("added").alias("added"), F.sum("released").alias("released"), F.sum("opened").alias("opened"))
    )
    own = Window.partitionBy(account).orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.select(
        "*", F.sum(F.col("added") - F.col("released")).over(so_far).alias("closing"), F.sum("opened").over(so_far).alias("open_charge_count"),
        F.coalesce(F.add_months(F.lead("month").over(own), -1), last.cast("date")).alias("until"),
    )
    # While charges stay open, the months without a move have rows too.
    until = F.when(F.col("open_charge_count") > 0, F.col("until")).otherwise(F.col("month").cast("date"))
    spread = months.withColumn("shown", F.explode(F.sequence(F.col("month").cast("date"), until, F.expr("interval 1 month"))))
    moved = F.col("shown") == F.col("month").cast("date")
    added, released = F.when(moved, F.col("added")).otherwise(0), F.when(moved, F.col("released")).otherwise(0)
    return spread.select(
        F.col("shown").cast("timestamp_ntz").alias("month"), account,
        as_money(F.col("closing") - added + released).alias("opening_owed"), as_money(added).alias("added"), as_money(released).alias("released"),
        as_money("closing").alias("closing_owed"), F.col("open_charge_count").cast("long").alias("open_charge_count"),
    )


def forecast_settlements(charges: DataFrame, activity: DataFrame, as_of, horizon: int = 14) -> DataFrame:
    """Per day from as_of on: how many waiting charges will be transferred, and how much cash that takes.

    The chance that a charge which has waited some days is transferred on the next one is the
    share of past charges that were, among all that had waited as long; charges still waiting
    count among those. Only what happened before as_of's day is used.

    Charges are first counted per day of age, so the two windows, which need all ages in one
    place, see one row per day of history.
    """
    today = F.to_date(ntz_literal(as_of))
    start = today.cast("timestamp_ntz")
    made = succeeded(charges).where(F.col("created_at") < start).select("charge_id", "created_at", "expected_transfer_amount")
    known = made.join(first_transfers(activity.where(F.col("event_at") < start)), "charge_id", "left")
    waits = F.isnull("transferred_at")
    age = F.when(waits, day_diff(today, "created_at")).otherwise(F.greatest(F.lit(0), day_diff("transferred_at", "created_at")))
    ages = known.groupBy(age.alias("age")).agg(
        F.count_if(~waits).alias("paid"), F.count_if(waits).alias("waiting"), F.sum(F.when(waits, F.col("expected_transfer_amount"))).cast("double").alias("amount")
    )
    oldest_first = Window.orderBy(F.desc("age"))
    reached = F.sum("paid").over(oldest_first) + F.coalesce(F.sum("waiting").over(oldest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chance = F.when(F.col("paid") > 0, F.col("paid") / reached).otherwise(0.0)
    ahead = F.collect_list(F.struct("age", "chance")).over(Window.orderBy("age").rangeBetween(0, horizon - 1))
    waiting = ages.withColumn("chance", chance).withColumn("ahead", ahead).where("waiting > 0")
    # Walk through the coming days: those transferred on a day no longer wait on the next.
    begin = F.struct(F.lit(1.0).alias("left"), F.array().cast("array<struct<day:bigint,share:double>>").alias("days"))
    walk = lambda state, day: F.struct(
        (state["left"] * (1 - day["chance"])).alias("left"),
        F.concat(state["days"], F.array(F.struct((day["age"] - F.col("age")).alias("day"), (state["left"] * day["chance"]).alias("share")))).alias("days"),
    )
    shares = waiting.select("waiting", "amount", F.inline(F.aggregate(F.sort_array("ahead"), begin, walk, lambda state: state["days"])))
    due = shares.groupBy("day").agg(F.sum(F.col("share") * F.col("waiting")).alias("n"), F.sum(F.col("share") * F.col("amount")).alias("amount"))
    days = charges.sparkSession.range(horizon).withColumnRenamed("id", "day")
    return days.join(due, "day", "left").select(
        F.date_add(today, F.col("day").cast("int")).alias("due_date"),
        F.coalesce("n", F.lit(0.0)).alias("expected_count"), F.coalesce("amount", F.lit(0.0)).alias("expected_amount"),
    )


TRANSFER_LIABILITY_ROLLFORWARD_SQL = """
with transfers as (select charge_id, min(event_at) as at from balance_activity where event_subtype = 'connect_transfer' group by charge_id),
owed as (
  select c.tenant_customer_id, coalesce(c.expected_transfer_amount, 0) as amount, date_trunc('month', c.created_at) as made,
         case when t.at is not null then date_trunc('month', greatest(t.at, c.created_at)) end as paid
  from charges c left join transfers t using (charge_id) where c.charge_status = 'succeeded'
),
months as (select unnest(generate_series((select min(made) from owed), timestamp '2024-12-01', interval 1 month)) as month)
select m.month::timestamp as month, o.tenant_customer_id,
       coalesce(sum(amount) filter (where made < month), 0) as opening_owed, coalesce(sum(amount) filter (where made = month), 0) as added,
       coalesce(sum(amount) filter (where paid = month), 0) as released,
       coalesce(sum(amount) filter (where paid is null or paid > month), 0) as closing_owed,
       count(*) filter (where paid is null or paid > month) as open_charge_count
from months m join owed o on o.made <= m.month and (o.paid is null or o.paid >= m.month)
group by m.month, o.tenant_customer_id
"""

FORECAST_SETTLEMENTS_SQL = """
with recursive transfers as (
  select charge_id, min(event_at) as at from balance_activity
  where event_subtype = 'connect_transfer' and event_at < timestamp '2024-12-15' group by charge_id
),
known as (
  select coalesce(c.expected_transfer_amount, 0)::double as amount, t.at is null as waits,
         case when t.at is null then date_diff('day', c.created_at, timestamp '2024-12-15') else greatest(0, date_diff('day', c.created_at, t.at)) end as age
  from charges c left join transfers t using (charge_id) where c.charge_status = 'succeeded' and c.created_at < timestamp '2024-12-15'
),
chances as (
  select d.age, (select count(*) from known k where not waits and k.age = d.age)
         / (select count(*) from known k where (not waits and k.age >= d.age) or (waits and k.age > d.age)) as chance
  from (select distinct age from known where not waits) d
),
waiting as (select age, count(*) as n, sum(amount) as amount from known where waits group by age),
walk as (
  select 0 as k, age, n, amount, 1.0::double as remaining from waiting
  union all
  select k + 1, w.age, n, amount, remaining * (1 - coalesce(c.chance, 0)) from walk w left join chances c on c.age = w.age + w.k where k < 13
),
days as (select unnest(range(0, 14)) as k)
select (date '2024-12-15' + d.k::int)::date as due_date, coalesce(sum(w.remaining * c.chance * w.n), 0) as expected_count,
       coalesce(sum(w.remaining * c.chance * w.amount), 0) as expected_amount
from days d left join walk w on w.k = d.k left join chances c on c.age = w.age + w.k
group by d.k
"""
