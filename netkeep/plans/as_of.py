"""Late data: builds as of a landing time, restatement diffs and restatement history.

Rows carry ``synced_at``, the time the loader landed them. A build "as of t"
sees charges and activity landed by t and the whole journal (which carries
no landing time).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.functions import as_money, ntz_literal, sum_when
from netkeep.operators import attribution as AT
from netkeep.operators import monthly as M
from netkeep.operators import revenue as R
from netkeep.operators import staging as ST


def landed_by(df: DataFrame, as_of) -> DataFrame:
    """Rows landed at or before as_of."""
    return df.where(F.col("synced_at") <= ntz_literal(as_of))


def monthly_build(charges: DataFrame, activity: DataFrame, journal: DataFrame) -> DataFrame:
    """The monthly mart built from the given tables, in no set order."""
    pnl = R.charge_pnl(ST.stage_activity(activity), AT.enrich_charges(charges, journal))
    return M.monthly_revenue(pnl, M.orphan_sums(activity, charges))


def monthly_revenue_as_of(charges: DataFrame, activity: DataFrame, journal: DataFrame, as_of) -> DataFrame:
    """The monthly mart as a build from rows landed by as_of would have produced it."""
    return M.order_monthly(monthly_build(landed_by(charges, as_of), landed_by(activity, as_of), journal))


RESTATED_MEASURES = ("charge_count", "gross_charges", "net_revenue_settled", "net_revenue_in_flight")


def restate_late_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly rows whose headline measures differ between two builds.

    Rows are matched null-safely on (recognized_month, addon_type); a row on
    one side only shows nulls on the other. Null equals null; null differs
    from a value.
    """
    keys = ("recognized_month", "addon_type")
    b = before.select(*keys, *[F.col(m).alias(f"{m}_before") for m in RESTATED_MEASURES], F.lit(True).alias("_b"))
    a = after.select(
        *[F.col(k).alias(f"_a_{k}") for k in keys],
        *[F.col(m).alias(f"{m}_after") for m in RESTATED_MEASURES],
        F.lit(True).alias("_a"),
    )
    cond = (F.col("recognized_month").eqNullSafe(F.col("_a_recognized_month"))) & (
        F.col("addon_type").eqNullSafe(F.col("_a_addon_type"))
    )
    j = b.join(a, cond, "full_outer")
    changed = None
    for m in RESTATED_MEASURES:
        d = ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
        changed = d if changed is None else changed | d
    changed = changed | F.col("_a").isNull() | F.col("_b").isNull()
    return j.where(changed).select(
        F.coalesce("recognized_month", "_a_recognized_month").alias("recognized_month"),
        F.when(F.col("_b").isNotNull(), F.col("addon_type")).otherwise(F.col("_a_addon_type")).alias("addon_type"),
        "charge_count_before",
        "charge_count_after",
        "gross_charges_before",
        "gross_charges_after",
        "net_revenue_settled_before",
        "net_revenue_settled_after",
        "net_revenue_in_flight_before",
        "net_revenue_in_flight_after",
    )


def landing_bounds(charges: DataFrame, activity: DataFrame) -> tuple[datetime, datetime]:
    """Earliest and latest landing time over charges and activity (one small aggregate)."""
    s = charges.select("synced_at").unionByName(activity.select("synced_at"))
    row = s.agg(F.min("synced_at").alias("lo"), F.max("synced_at").alias("hi")).first()
    return row["lo"], row["hi"]


def _first_cutoff_at_or_after(ts, first):
    """Smallest month start >= ts, but not before the first cut-off (dates)."""
    m = F.trunc(ts, "month")
    c = F.when(ts == m.cast("timestamp_ntz"), m).otherwise(F.add_months(m, 1))
    return F.greatest(c, first)


def restatement_history(charges: DataFrame, activity: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Per month-start cut-off, the monthly totals a build from rows landed by then would show.

    Rather than rebuilding once per cut-off, each row is dated by the first
    cut-off that sees it. A charge's P&L changes only at the cut-offs where
    one of its rows lands, so it is aggregated per (charge, cut-off), turned
    into running totals and then into deltas of its month's totals; orphan
    events add their amount when they land and take it back at the cut-off
    where their charge becomes visible. Summing deltas per (cut-off, month)
    and accumulating them over cut-offs yields every build's totals, with
    work proportional to the rows plus (charges x cut-offs where they change).
    The journal does not affect totals over all labels, so it is not read.
    """
    first = F.add_months(F.trunc(ntz_literal(lo), "month"), 1)
    last = F.add_months(F.trunc(ntz_literal(hi), "month"), 1)
    s = F.col("event_subtype")

    succ = AT.succeeded(charges).select(
        "charge_id",
        F.trunc("created_at", "month").alias("charge_month"),
        "charge_amount",
        "expected_transfer_amount",
        _first_cutoff_at_or_after(F.col("synced_at"), first).alias("v_ch"),
        F.lit(True).alias("_succ"),
    )

    # A charge's net is null while all its events are of one cost component and lack an
    # amount. Each such component has a bit of its own, any other event the last one.
    components = [sub for sub, _ in S.COST_COMPONENTS]
    kind = F.lit(1 << len(components))
    for bit, sub in enumerate(components):
        kind = F.when((s == sub) & F.col("amount").isNull(), F.lit(1 << bit)).otherwise(kind)

    # Activity pre-aggregated per (charge, landing cut-off, event month): the bulk
    # charge collapses to a few rows before any join. One sum holds all six costs, as
    # nearly every event has a row here and tasks keep many of them in memory.
    per = (
        activity.select(
            "charge_id",
            "event_subtype",
            "amount",
            _first_cutoff_at_or_after(F.col("synced_at"), first).alias("v_e"),
            F.trunc("event_at", "month").alias("event_month"),
        )
        .groupBy("charge_id", "v_e", "event_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(s == S.TRANSFER_SUBTYPE).alias("n_t"),
            F.sum("amount").alias("amt"),
            F.count("amount").alias("amt_nn"),
            F.coalesce(sum_when(s.isin(components), F.col("amount")), F.lit(0)).alias("cost"),
            F.bit_or(kind).alias("kinds"),
        )
    )
    # All session partitions are used: merged into fewer, as adaptive execution would do, each
    # task had to sort and join a share of the charges that grows with the input.
    tasks = int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    j = per.repartition(tasks, "charge_id").join(succ, "charge_id", "left")
    attributed_at = F.greatest(F.col("v_e"), F.col("v_ch"))

    # Orphan deltas: + when the event lands, - when its succeeded charge becomes visible.
    orphan_src = j.where(F.col("_succ").isNull() | (F.col("v_ch") > F.col("v_e")))
    orphan_cols = ("d_orphans", "d_amt", "d_amt_nn")
    landed = F.struct(F.col("v_e").alias("v"), F.col("n").alias("d_orphans"), F.col("amt").alias("d_amt"), F.col("amt_nn").alias("d_amt_nn"))
    claimed = F.struct(F.col("v_ch").alias("v"), (-F.col("n")).alias("d_orphans"), (-F.col("amt")).alias("d_amt"), (-F.col("amt_nn")).alias("d_amt_nn"))
    orphans = orphan_src.select(F.col("event_month").alias("month"), F.inline(F.array(landed, claimed))).where("v is not null")

    # Attributed: per (charge, cut-off) partial sums, then running state per charge.
    per_cut = (
        j.where(F.col("_succ").isNotNull())
        .groupBy("charge_id", "charge_month", "charge_amount", "expected_transfer_amount", attributed_at.alias("v"))
        .agg(
            F.sum("n_t").alias("n_t"),
            F.sum("cost").alias("cost"),
            F.bit_or("kinds").alias("kinds"),
        )
    )
    w = Window.partitionBy("charge_id").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_cut.select(
        "charge_id",
        "charge_month",
        "v",
        "charge_amount",
        "expected_transfer_amount",
        (F.sum("n_t").over(w) > 0).alias("settled"),
        F.sum("cost").over(w).alias("cost"),
        F.bit_or("kinds").over(w).alias("kinds"),
    )
    net = F.col("charge_amount") - F.col("cost")
    net_null = F.col("kinds").isin([1 << bit for bit in range(len(components))])
    gross = F.col("charge_amount")
    in_flight = gross - F.col("expected_transfer_amount")
    state = running.select(
        "charge_id",
        "charge_month",
        "v",
        gross.alias("gross"),
        # Settled net: the charge's net once settled (no term while net is null),
        # 0 before settlement. In flight: gross - expected before settlement, then 0.
        F.when(F.col("settled") & ~net_null, net).otherwise(F.lit(0)).alias("ns_val"),
        F.when(F.col("settled") & net_null, F.lit(0)).otherwise(F.lit(1)).alias("ns_nn"),
        F.when(F.col("settled"), F.lit(0)).otherwise(F.coalesce(in_flight, F.lit(0))).alias("if_val"),
        F.when(~F.col("settled") & in_flight.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("if_nn"),
    )
    wl = Window.partitionBy("charge_id").orderBy("v")
    first_state = F.lag("v").over(wl).isNull()

    def delta(c):
        return F.when(first_state, F.col(c)).otherwise(F.col(c) - F.lag(c).over(wl))

    att = state.select(
        "v",
        F.col("charge_month").alias("month"),
        F.when(first_state, F.lit(1)).otherwise(F.lit(0)).alias("d_cc"),
        F.when(first_state, F.col("gross")).otherwise(F.lit(0)).alias("d_gross"),
        delta("ns_val").alias("d_ns"),
        delta("ns_nn").alias("d_ns_nn"),
        delta("if_val").alias("d_if"),
        delta("if_nn").alias("d_if_nn"),
    )

    zero = F.lit(0)
    att_full = att.select(*att.columns, *[zero.alias(c) for c in orphan_cols])
    orph_full = orphans.select(
        "v",
        "month",
        zero.alias("d_cc"),
        zero.alias("d_gross"),
        (-F.coalesce(F.col("d_amt"), zero)).alias("d_ns"),
        F.col("d_amt_nn").alias("d_ns_nn"),
        zero.alias("d_if"),
        zero.alias("d_if_nn"),
        "d_orphans",
        F.coalesce(F.col("d_amt"), zero).alias("d_amt"),
        "d_amt_nn",
    )
    deltas = att_full.unionByName(orph_full)
    sums = ("d_cc", "d_gross", "d_ns", "d_ns_nn", "d_if", "d_if_nn", "d_orphans")
    per_v = deltas.groupBy("v", "month").agg(*[F.sum(c).alias(c) for c in sums])
    wm = Window.partitionBy("month").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_v.select("v", "month", *[F.sum(c).over(wm).alias(c[2:]) for c in sums])
    nxt = F.lead("v").over(Window.partitionBy("month").orderBy("v"))
    spans = totals.withColumn("_end", F.coalesce(F.add_months(nxt, -1), last))
    rows = spans.select(
        F.explode(F.sequence(F.col("v"), F.col("_end"), F.expr("interval 1 month"))).alias("as_of"), "*"
    ).where((F.col("cc") + F.col("orphans")) > 0)
    return rows.select(
        F.col("as_of").cast("timestamp_ntz").alias("as_of"),
        F.col("month").cast("timestamp_ntz").alias("recognized_month"),
        F.col("cc").cast("long").alias("charge_count"),
        as_money("gross").alias("gross_charges"),
        as_money(F.when(F.col("ns_nn") > 0, F.col("ns"))).alias("net_revenue_settled"),
        as_money(F.when((F.col("if_nn") > 0) | (F.col("orphans") > 0), F.col("if"))).alias("net_revenue_in_flight"),
    )


# Reference SQL (DuckDB). The reporting cut-off is the start of the month
# before the latest landing time over charges and activity.
_DATA_NOW = "(select max(s) from (select synced_at as s from charges union all select synced_at from balance_activity))"


# Brute force: one full set of monthly totals per cut-off.
RESTATEMENT_HISTORY_SQL = """
with bounds as (
  select min(s) as lo, max(s) as hi
  from (select synced_at as s from charges union all select synced_at from balance_activity)
),
cutoffs as (
  select unnest(generate_series(cast(date_trunc('month', lo) as timestamp) + interval 1 month,
                                cast(date_trunc('month', hi) as timestamp) + interval 1 month,
                                interval 1 month)) as c
  from bounds
),
lc as (select k.c, ch.* from cutoffs k join charges ch on ch.synced_at <= k.c and ch.charge_status = 'succeeded'),
la as (select k.c, a.* from cutoffs k join balance_activity a on a.synced_at <= k.c),
att as (
  select la.c, lc.charge_id, cast(date_trunc('month', lc.created_at) as timestamp) as m,
         lc.charge_amount as g, lc.expected_transfer_amount as x,
         count(*) filter (where la.event_subtype = 'connect_transfer') > 0 as settled,
         sum(case when la.event_subtype = 'connect_transfer' then la.amount else 0 end) as t1,
         sum(case when la.event_subtype = 'processing_fee' then la.amount else 0 end) as t2,
         sum(case when la.event_subtype = 'interchange' then la.amount else 0 end) as t3,
         sum(case when la.event_subtype = 'dispute_fee' then la.amount else 0 end) as t4,
         sum(case when la.event_subtype = 'refund' then la.amount else 0 end) as t5,
         sum(case when la.event_subtype = 'reversal' then la.amount else 0 end) as t6
  from la join lc on la.c = lc.c and la.charge_id = lc.charge_id
  group by la.c, lc.charge_id, m, g, x
),
orph as (
  select la.c, cast(date_trunc('month', la.event_at) as timestamp) as m, sum(la.amount) as amt
  from la where not exists (select 1 from lc where lc.c = la.c and lc.charge_id = la.charge_id)
  group by 1, 2
),
rows as (
  select c, m, count(*) as cc, sum(g) as gross,
         sum(case when settled then g - t1 - t2 - t3 - t4 - t5 - t6 else 0 end) as ns,
         sum(case when not settled then g - x else 0 end) as inflight
  from att group by c, m
  union all
  select c, m, 0, 0, -amt, 0 from orph
)
select c as as_of, m as recognized_month, cast(sum(cc) as bigint) as charge_count,
       cast(sum(gross) as decimal(18,2)) as gross_charges, cast(sum(ns) as decimal(18,2)) as net_revenue_settled,
       cast(sum(inflight) as decimal(18,2)) as net_revenue_in_flight
from rows group by c, m
"""
