"""Operational and finance reports built on the revenue layers.

Reports that need only a charge attribute per event (its date, tenant
account) aggregate the activity per charge first and join afterwards, so
the join sees one row per (charge, group) instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import as_money, day_diff, flow_direction, guarded_ratio, month_start, months_between, ntz_literal, revenue_category, signed_amount, sum_when
from netkeep.operators.attribution import journal_summary, succeeded, unclaimed
from netkeep.operators.checks import hours_between


def cash_flow_by_category(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Event counts and signed amounts per (event month, revenue category), orphans included.

    Events are summed per charge before the charges are looked up; the lookup only
    tells which of them are orphans.
    """
    net = signed_amount(flow_direction("event_subtype"), "amount")
    per_charge = activity.groupBy(
        "charge_id", month_start("event_at").alias("event_month"), revenue_category("event_subtype").alias("revenue_category")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"), F.sum(net).alias("net"))
    claimed = succeeded(charges).select("charge_id", F.lit(True).alias("_claimed"))
    return (
        per_charge.join(claimed, "charge_id", "left")
        .groupBy("event_month", "revenue_category")
        .agg(
            F.sum("n").cast("long").alias("event_count"),
            F.sum(F.when(F.col("_claimed"), 0).otherwise(F.col("n"))).cast("long").alias("orphan_event_count"),
            as_money(F.sum("amt")).alias("amount_total"),
            as_money(F.sum("net")).alias("net_amount_total"),
        )
    )


def event_lag_by_subtype(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Attributed events per (subtype, calendar-day lag after the charge)."""
    per_day = (
        activity.where(F.col("charge_id").isNotNull())
        .groupBy("charge_id", "event_subtype", F.to_date("event_at").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    ch = succeeded(charges).select("charge_id", "created_at")
    j = per_day.join(ch, "charge_id", "inner")
    return j.groupBy("event_subtype", day_diff("event_date", "created_at").alias("days_since_charge")).agg(
        F.sum("n").cast("long").alias("event_count"),
        as_money(F.sum("amt")).alias("amount_total"),
    )


SYNC_BUCKETS = (("negative", 0.0), ("under_1h", 1.0), ("1h_to_1d", 24.0), ("1d_to_7d", 168.0))
SYNC_LAST_BUCKET = "over_7d"


def sync_delay_profile(activity: DataFrame) -> DataFrame:
    """Rows and worst landing delay per (event month, delay bucket)."""
    delay_h = F.col("delay_h")
    bucket = None
    for name, upper in SYNC_BUCKETS:
        cond = delay_h < F.lit(upper)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit(SYNC_LAST_BUCKET))
    rows = activity.select(
        month_start("event_at").alias("event_month"),
        hours_between(F.col("event_at"), F.col("synced_at")).alias("delay_h"),
    )
    return rows.groupBy("event_month", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("delay_h").alias("max_delay_hours")
    )


AGE_BANDS = (("0_7", 7), ("8_30", 30), ("31_90", 90))
AGE_LAST_BAND = "over_90"


def unsettled_charge_aging(pnl: DataFrame, as_of) -> DataFrame:
    """Unsettled P&L charges at as_of per (add-on label, age band)."""
    as_of_col = ntz_literal(as_of)
    age = day_diff(as_of_col, "charged_at")
    band = None
    for name, upper in AGE_BANDS:
        band = F.when(age <= upper, F.lit(name)) if band is None else band.when(age <= upper, F.lit(name))
    band = band.otherwise(F.lit(AGE_LAST_BAND))
    return (
        pnl.where(~F.col("is_settled") & (F.col("charged_at") <= as_of_col))
        .groupBy("addon_types", band.alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("charge_count"),
            as_money(F.sum("gross_charge_amount")).alias("gross_charges"),
            as_money(F.sum(F.col("gross_charge_amount") - F.col("expected_transfer_amount"))).alias("in_flight"),
        )
    )


def orphan_summary_by_charge(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Orphan activity per named charge id, with that charge's status when it exists."""
    agg = activity.groupBy("charge_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        as_money(F.sum("amount")).alias("amount_total"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )
    known = charges.select("charge_id", "charge_status", F.lit(True).alias("_known"))
    return (
        agg.join(known, "charge_id", "left")
        .where(~F.col("charge_status").eqNullSafe(S.ATTRIBUTED_STATUS))
        .select(*agg.columns, F.coalesce("_known", F.lit(False)).alias("charge_known"), "charge_status")
    )


def orphan_reasons_monthly(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Unattributed activity per (event month, reason): why no succeeded charge claims it.

    reason is 'null_charge_id', 'unknown_charge' (the id names no loaded
    charge) or the status of the non-succeeded charge it names. Activity is summed
    per charge and month before one join decides both attribution and reason.
    """
    per_charge = activity.groupBy("charge_id", month_start("event_at").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    known = charges.select("charge_id", "charge_status", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("charge_id").isNull(), F.lit("null_charge_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_charge"))
        .otherwise(F.col("charge_status"))
    )
    return (
        per_charge.join(known, "charge_id", "left")
        .where(~F.col("charge_status").eqNullSafe(S.ATTRIBUTED_STATUS))
        .groupBy("event_month", reason.alias("reason"))
        .agg(
            F.sum("n").cast("long").alias("event_count"),
            as_money(F.sum("amt")).alias("amount_total"),
            # One row per charge and month came out of the first aggregate.
            F.count("charge_id").alias("distinct_charges"),
        )
    )


def late_cost_exposure(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Per charge month: landed costs, and those that landed in a later calendar month.

    Costs are the six P&L components on succeeded charges. A cost whose event
    month is after its charge month restates a month that may already have
    been reported. Activity is pre-aggregated per (charge, event month) before
    the join, so the bulk charge reaches it as a few rows.
    """
    cost_subtypes = [sub for sub, _ in S.COST_COMPONENTS]
    per = (
        activity.where(F.col("charge_id").isNotNull() & F.col("event_subtype").isin(*cost_subtypes))
        .groupBy("charge_id", month_start("event_at").alias("event_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    ch = succeeded(charges).select("charge_id", month_start("created_at").alias("charge_month"))
    j = per.join(ch, "charge_id", "inner")
    late = F.col("event_month") > F.col("charge_month")
    agg = j.groupBy("charge_month").agg(
        F.sum("n").cast("long").alias("cost_event_count"),
        as_money(F.sum("amt")).alias("costs_total"),
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).cast("long").alias("late_cost_event_count"),
        as_money(F.sum(F.when(late, F.col("amt")).otherwise(F.lit(0)))).alias("late_costs_total"),
        F.count_distinct(F.when(late, F.col("charge_id"))).alias("charges_with_late_costs"),
    )
    return agg.withColumn("late_cost_share", guarded_ratio("late_costs_total", "costs_total"))


def tenant_take_rate_trend(pnl: DataFrame) -> DataFrame:
    """Settled take rate per (tenant label, charge month) and its change since the calendar month before.

    The change is null if the label had no settled charge in that month. The window runs per tenant label over its months only, so each window
    partition holds at most one row per calendar month.
    """
    settled = pnl.where(F.col("is_settled") & F.col("tenant_ids").isNotNull())
    agg = settled.groupBy("tenant_ids", "charge_month").agg(
        F.count(F.lit(1)).alias("settled_charge_count"),
        as_money(F.sum("gross_charge_amount")).alias("gross_charges_settled"),
        as_money(F.sum("net_revenue")).alias("net_revenue_settled"),
    )
    rate = guarded_ratio("net_revenue_settled", "gross_charges_settled")
    w = Window.partitionBy("tenant_ids").orderBy("charge_month")
    with_rate = agg.withColumn("net_take_rate_settled", rate)
    follows = months_between(F.lag("charge_month").over(w), "charge_month") == 1
    prev = F.when(follows, F.lag("net_take_rate_settled").over(w))
    return with_rate.select(
        "tenant_ids",
        "charge_month",
        "settled_charge_count",
        "gross_charges_settled",
        "net_revenue_settled",
        "net_take_rate_settled",
        prev.alias("previous_take_rate"),
        (F.col("net_take_rate_settled") - prev).alias("take_rate_change"),
    )


def transfer_variance(pnl: DataFrame) -> DataFrame:
    """Landed transfers against the creation-time estimate per (charge month, add-on label)."""
    settled = pnl.where(
        F.col("is_settled") & F.col("expected_transfer_amount").isNotNull() & F.col("connect_transfer_amount").isNotNull()
    )
    agg = settled.groupBy("charge_month", "addon_types").agg(
        F.count(F.lit(1)).alias("charge_count"),
        as_money(F.sum("expected_transfer_amount")).alias("expected_total"),
        as_money(F.sum("connect_transfer_amount")).alias("actual_total"),
        F.count_if(F.col("connect_transfer_amount") > F.col("expected_transfer_amount")).alias("over_count"),
    )
    return agg.select(
        "charge_month",
        "addon_types",
        "charge_count",
        "expected_total",
        "actual_total",
        as_money(F.col("actual_total") - F.col("expected_total")).alias("variance"),
        "over_count",
    )


def currency_mix_monthly(staged_activity: DataFrame) -> DataFrame:
    """Events, USD and original totals and failed conversions per (event month, currency)."""
    flag = F.col("is_currency_conversion_failed")
    return staged_activity.groupBy(month_start("event_at").alias("event_month"), "currency").agg(
        F.count(F.lit(1)).alias("event_count"),
        as_money(F.sum("amount")).alias("usd_total"),
        F.sum(F.col("amount_original_currency").cast("double")).alias("original_total"),
        F.count_if(flag).alias("failed_count"),
        F.count_if(flag.isNull()).alias("null_flag_count"),
    )


def charge_status_monthly(charges: DataFrame) -> DataFrame:
    """Charge volume per (creation month, status), unknown statuses included."""
    return charges.groupBy(month_start("created_at").alias("created_month"), "charge_status").agg(
        F.count(F.lit(1)).alias("charge_count"),
        as_money(F.sum("charge_amount")).alias("gross_total"),
        as_money(F.sum("expected_transfer_amount")).alias("expected_total"),
        F.count_if(F.col("charge_amount") <= 0).alias("zero_or_negative_count"),
    )


def refund_dispute_rates_monthly(pnl: DataFrame) -> DataFrame:
    """Share of P&L charges per charge month with a landed refund or dispute fee."""
    agg = pnl.groupBy("charge_month").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.count_if(F.col("refund_amount") > 0).alias("refunded_count"),
        F.count_if(F.col("dispute_fee_amount") > 0).alias("disputed_count"),
        as_money(F.sum("refund_amount")).alias("refund_total"),
        as_money(F.sum("dispute_fee_amount")).alias("dispute_fee_total"),
    )
    return agg.select(
        "*",
        guarded_ratio("refunded_count", "charge_count").alias("refund_rate"),
        guarded_ratio("disputed_count", "charge_count").alias("dispute_rate"),
    )


def connected_account_transfers(activity: DataFrame, charges: DataFrame) -> DataFrame:
    """Transfers and reversals on attributed charges per (connected account, event month)."""
    s = F.col("event_subtype")
    is_t = s == S.TRANSFER_SUBTYPE
    is_r = s == "reversal"
    per_charge = (
        activity.where(F.col("charge_id").isNotNull() & (is_t | is_r))
        .groupBy("charge_id", month_start("event_at").alias("event_month"))
        .agg(
            F.count_if(is_t).alias("n_t"),
            F.sum(F.when(is_t, F.col("amount"))).alias("amt_t"),
            F.sum(F.when(is_r, F.col("amount"))).alias("amt_r"),
        )
    )
    ch = succeeded(charges).select("charge_id", "tenant_customer_id")
    agg = per_charge.join(ch, "charge_id", "inner").groupBy("tenant_customer_id", "event_month").agg(
        F.sum("n_t").cast("long").alias("transfer_count"),
        as_money(F.coalesce(F.sum("amt_t"), F.lit(0))).alias("transfers_total"),
        as_money(F.coalesce(F.sum("amt_r"), F.lit(0))).alias("reversals_total"),
    )
    return agg.withColumn("net_transferred", as_money(F.col("transfers_total") - F.col("reversals_total")))


def _losses() -> list:
    """Sums of dispute fees and refunds, zero where there are none."""
    return [as_money(sum_when(F.col("event_subtype") == subtype, F.col("amount"))).alias(name) for subtype, name in (("dispute_fee", "dispute_fees"), ("refund", "refunds"))]


def dispute_exposure_by_tenant(activity: DataFrame, pnl: DataFrame, journal: DataFrame) -> DataFrame:
    """Dispute fees and refunds per tenant label against the label's settled gross, highest loss rate first.

    A charge's label comes from its journal entries whatever its status, since disputed and
    refunded charges are not in the P&L. Charges without an entry, and fees without a charge,
    share a null label. Labels of several tenants are not split.
    """
    lost = activity.where(F.col("event_subtype").isin("dispute_fee", "refund")).groupBy("charge_id").agg(*_losses())
    labels = journal_summary(journal).where("charge_id is not null").select("charge_id", "tenant_ids")
    losses = lost.join(labels, "charge_id", "left").groupBy("tenant_ids").agg(
        F.count("charge_id").alias("affected_charge_count"), F.sum("dispute_fees").alias("dispute_fees"), F.sum("refunds").alias("refunds")
    )
    settled = pnl.where("is_settled").groupBy("tenant_ids").agg(F.sum("gross_charge_amount").alias("settled_gross"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    both = losses.unionByName(settled, allowMissingColumns=True).groupBy("tenant_ids").agg(
        total("affected_charge_count").alias("affected_charge_count"), *[as_money(total(c)).alias(c) for c in ("dispute_fees", "refunds", "settled_gross")]
    )
    rate = guarded_ratio(F.col("dispute_fees") + F.col("refunds"), "settled_gross")
    return both.withColumn("loss_rate", rate).orderBy(F.desc_nulls_last("loss_rate"))


def attribute_orphans_by_journal(activity: DataFrame, charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Unattributed activity per event month and the tenants and add-ons that the journal names for its charge.

    The journal also knows charges that failed, were refunded or never loaded. Events without
    a charge id or a journal entry keep null labels.
    """
    per_charge = activity.groupBy("charge_id", month_start("event_at").alias("event_month")).agg(
        F.count("*").alias("event_count"), *_losses(), F.sum("amount").alias("amount_total")
    )
    labels = journal_summary(journal).where("charge_id is not null").select("charge_id", "tenant_ids", "addon_types")
    named = unclaimed(per_charge, succeeded(charges)).join(labels, "charge_id", "left")
    money = [as_money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("dispute_fees", "refunds", "amount_total")]
    return named.groupBy("event_month", "tenant_ids", "addon_types").agg(
        F.sum("event_count").alias("event_count"), F.count("charge_id").alias("charge_count"), *money
    )


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """One row per balance transaction id.

    Rows that share a transaction id are re-deliveries, identical in every
    column, so whole-row distinct gives one row per id. It plans as a
    hash aggregate with map-side de-duplication; keeping one row per id with
    first() over string columns would force a sort-based aggregate.
    """
    return activity.distinct()


def settlement_lag_histogram(pnl: DataFrame) -> DataFrame:
    """Exact count and gross of settled charges per (charge month, days to first transfer)."""
    return (
        pnl.where(F.col("is_settled"))
        .groupBy("charge_month", "days_to_first_transfer")
        .agg(F.count(F.lit(1)).alias("charge_count"), as_money(F.sum("gross_charge_amount")).alias("gross_charges"))
    )


def implied_fx_rates_monthly(activity: DataFrame) -> DataFrame:
    """Conversion rate implied by USD and original amounts per (event month, currency)."""
    orig = F.col("amount_original_currency")
    rows = activity.where(
        F.col("currency").isNotNull() & F.col("amount").isNotNull() & orig.isNotNull() & (orig != 0)
    ).select(
        month_start("event_at").alias("event_month"),
        "currency",
        "amount",
        orig.alias("orig"),
        (F.col("amount").cast("double") / orig).alias("rate"),
    )
    agg = rows.groupBy("event_month", "currency").agg(
        F.count(F.lit(1)).alias("event_count"),
        as_money(F.sum("amount")).alias("usd_total"),
        F.sum("orig").alias("original_total"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    implied = F.when(F.col("original_total") != 0, F.col("usd_total").cast("double") / F.col("original_total"))
    return agg.select(
        "event_month", "currency", "event_count", "usd_total", "original_total", implied.alias("implied_rate"), "min_rate", "max_rate"
    )


# Reference SQL (DuckDB) per report.


SYNC_DELAY_PROFILE_SQL = """
with d as (
  select cast(date_trunc('month', event_at) as timestamp) as event_month,
         date_diff('microsecond', event_at, synced_at) / 3600000000.0 as h
  from balance_activity
)
select event_month,
       case when h < 0 then 'negative' when h < 1 then 'under_1h' when h < 24 then '1h_to_1d'
            when h < 168 then '1d_to_7d' else 'over_7d' end as bucket,
       count(*) as row_count, max(h) as max_delay_hours
from d group by 1, 2"""


CURRENCY_MIX_MONTHLY_SQL = """
with s as (
  select *, (currency <> 'USD' and amount_original_currency is null) as f from balance_activity
)
select cast(date_trunc('month', event_at) as timestamp) as event_month, currency, count(*) as event_count,
       cast(sum(amount) as decimal(18,2)) as usd_total, sum(amount_original_currency) as original_total,
       count(*) filter (where f) as failed_count, count(*) filter (where f is null) as null_flag_count
from s group by 1, 2"""

CHARGE_STATUS_MONTHLY_SQL = """
select cast(date_trunc('month', created_at) as timestamp) as created_month, charge_status,
       count(*) as charge_count, cast(sum(charge_amount) as decimal(18,2)) as gross_total,
       cast(sum(expected_transfer_amount) as decimal(18,2)) as expected_total,
       count(*) filter (where charge_amount <= 0) as zero_or_negative_count
from charges group by 1, 2"""


ORPHAN_SUMMARY_BY_CHARGE_SQL = """
with o as (
  select a.* from balance_activity a
  where not exists (select 1 from charges c where c.charge_id = a.charge_id and c.charge_status = 'succeeded')
)
select o.charge_id, count(*) as event_count, cast(sum(o.amount) as decimal(18,2)) as amount_total,
       min(o.event_at) as first_event_at, max(o.event_at) as last_event_at,
       (select count(*) from charges c where c.charge_id = o.charge_id) > 0 as charge_known,
       (select min(c.charge_status) from charges c where c.charge_id = o.charge_id) as charge_status
from o group by o.charge_id"""

DEDUPE_ACTIVITY_SQL = "select distinct * from balance_activity"


IMPLIED_FX_RATES_MONTHLY_SQL = """
with r as (
  select cast(date_trunc('month', event_at) as timestamp) as event_month, currency, amount,
         amount_original_currency as orig, cast(amount as double) / amount_original_currency as rate
  from balance_activity
  where currency is not null and amount is not null and amount_original_currency is not null
    and amount_original_currency <> 0
)
select event_month, currency, count(*) as event_count, cast(sum(amount) as decimal(18,2)) as usd_total,
       sum(orig) as original_total,
       case when sum(orig) <> 0 then cast(sum(amount) as double) / sum(orig) end as implied_rate,
       min(rate) as min_rate, max(rate) as max_rate
from r group by 1, 2"""

# The data's own "now": the latest landing time over charges and activity.


ORPHAN_REASONS_MONTHLY_SQL = """
select cast(date_trunc('month', a.event_at) as timestamp) as event_month,
       case when a.charge_id is null then 'null_charge_id' when c.charge_id is null then 'unknown_charge'
            else c.charge_status end as reason,
       count(*) as event_count, cast(sum(a.amount) as decimal(18,2)) as amount_total,
       count(distinct a.charge_id) as distinct_charges
from balance_activity a left join charges c on a.charge_id = c.charge_id
where c.charge_id is null or c.charge_status <> 'succeeded'
group by 1, 2"""

LATE_COST_EXPOSURE_SQL = """
with per as (
  select a.charge_id, cast(date_trunc('month', a.event_at) as timestamp) as event_month,
         count(*) as n, sum(a.amount) as amt
  from balance_activity a
  where a.charge_id is not null
    and a.event_subtype in ('connect_transfer', 'processing_fee', 'interchange', 'dispute_fee', 'refund', 'reversal')
  group by 1, 2
),
j as (
  select p.*, cast(date_trunc('month', c.created_at) as timestamp) as charge_month
  from per p join charges c on p.charge_id = c.charge_id and c.charge_status = 'succeeded'
)
select charge_month, cast(sum(n) as bigint) as cost_event_count, cast(sum(amt) as decimal(18,2)) as costs_total,
       cast(sum(case when event_month > charge_month then n else 0 end) as bigint) as late_cost_event_count,
       cast(sum(case when event_month > charge_month then amt else 0 end) as decimal(18,2)) as late_costs_total,
       count(distinct case when event_month > charge_month then charge_id end) as charges_with_late_costs,
       case when sum(amt) > 0
            then cast(cast(sum(case when event_month > charge_month then amt else 0 end) as decimal(18,2)) as double)
                 / cast(cast(sum(amt) as decimal(18,2)) as double) end as late_cost_share
from j group by charge_month"""

DISPUTE_EXPOSURE_BY_TENANT_SQL = """
with labels as (
  select charge_id, coalesce(string_agg(distinct tenant_id, ',' order by tenant_id), '') as tenant_ids
  from journal_entries where charge_id is not null group by charge_id
),
lost as (
  select l.tenant_ids, count(distinct a.charge_id) as affected_charge_count,
         coalesce(sum(amount) filter (where event_subtype = 'dispute_fee'), 0) as dispute_fees,
         coalesce(sum(amount) filter (where event_subtype = 'refund'), 0) as refunds, 0 as settled_gross
  from balance_activity a left join labels l using (charge_id)
  where event_subtype in ('dispute_fee', 'refund') group by l.tenant_ids
),
settled as (
  select l.tenant_ids, 0, 0, 0, sum(c.charge_amount) from charges c left join labels l using (charge_id)
  where c.charge_status = 'succeeded'
    and exists (select 1 from balance_activity a where a.charge_id = c.charge_id and a.event_subtype = 'connect_transfer')
  group by l.tenant_ids
)
select tenant_ids, sum(affected_charge_count)::bigint as affected_charge_count, sum(dispute_fees)::decimal(18,2) as dispute_fees,
       sum(refunds)::decimal(18,2) as refunds, coalesce(sum(settled_gross), 0)::decimal(18,2) as settled_gross,
       case when sum(settled_gross) > 0 then (sum(dispute_fees) + sum(refunds))::double / sum(settled_gross)::double end as loss_rate
from (select * from lost union all select * from settled) group by tenant_ids
"""

ATTRIBUTE_ORPHANS_BY_JOURNAL_SQL = """
with labels as (
  select charge_id, coalesce(string_agg(distinct tenant_id, ',' order by tenant_id), '') as tenant_ids,
         coalesce(string_agg(distinct addon_type, ',' order by addon_type), '') as addon_types
  from journal_entries where charge_id is not null group by charge_id
)
select date_trunc('month', a.event_at)::timestamp as event_month, l.tenant_ids, l.addon_types, count(*) as event_count,
       count(distinct a.charge_id) as charge_count,
       coalesce(sum(amount) filter (where event_subtype = 'dispute_fee'), 0)::decimal(18,2) as dispute_fees,
       coalesce(sum(amount) filter (where event_subtype = 'refund'), 0)::decimal(18,2) as refunds,
       coalesce(sum(amount), 0)::decimal(18,2) as amount_total
from balance_activity a left join labels l using (charge_id)
where not exists (select 1 from charges c where c.charge_id = a.charge_id and c.charge_status = 'succeeded')
group by 1, 2, 3
"""
