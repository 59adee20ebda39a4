"""Projections, histories, retention, quarantine and controls on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import as_bag, charge, event, frames, journal, write_tables
from pyspark.sql import functions as F

from netkeep import jobs
from netkeep import schemas as S
from netkeep.operators import lifecycle as L
from netkeep.operators import projection as P
from netkeep.operators import reconcile as RC
from netkeep.operators.checks import DECLARED_ASSERTIONS, check_report
from netkeep.sources import storage


def test_costs_are_projected_along_a_triangle_worked_by_hand(spark):
    # Running totals of processing fees by age: January 10, 15, 15; February 20, 40; March 6.
    charges = [charge("J", "2024-01-05 09:00", 500), charge("F", "2024-02-05 09:00", 500), charge("M", "2024-03-05 09:00", 500), charge("X", "2024-01-05 09:00", 9, status="failed")]
    activity = [
        event("1", "J", "2024-01-06 09:00", "processing_fee", 10), event("2", "J", "2024-02-06 09:00", "processing_fee", 5),
        event("3", "F", "2024-01-31 23:00", "processing_fee", 20), event("4", "F", "2024-03-06 09:00", "processing_fee", 20),
        event("5", "M", "2024-03-06 09:00", "processing_fee", 6), event("6", "M", "2024-04-01 00:00", "processing_fee", 100),
        event("7", "X", "2024-01-06 09:00", "processing_fee", 100), event("8", "J", "2024-01-06 09:00", "charge", 500),
        # Nothing had landed at age 0, so the growth from there is 1.
        event("9", "J", "2024-02-06 09:00", "refund", 8), event("10", "M", "2024-03-06 09:00", "refund", None),
    ]
    ch, act, _ = frames(spark, charges, activity, [])
    got = {(r.charge_month.month, r.revenue_category): tuple(r)[2:] for r in P.project_final_costs(act, ch, dt.datetime(2024, 4, 15)).collect()}
    first, second = (15 + 40) / (10 + 20), 15 / 15
    assert got == {
        (1, "processing_fee"): (Decimal("15.00"), 1.0, 15.0),
        (2, "processing_fee"): (Decimal("40.00"), second, 40.0),
        (3, "processing_fee"): (Decimal("6.00"), first * second, 6 * first * second),
        (1, "refund"): (Decimal("8.00"), 1.0, 8.0),
        (3, "refund"): (Decimal("0.00"), 1.0, 0.0),
    }


def _notice(key, charge_id, status, at):
    return (key, charge_id, status, dt.datetime(2024, 1, 1) + dt.timedelta(hours=at), None)


def test_status_paths_with_ties_copies_and_charges_without_history(spark):
    charges = [charge(c, "2024-01-01 00:00", 10) for c in "ABCDEN"]
    notices = [
        _notice("a2", "A", "succeeded", 3), _notice("a1", "A", "pending", 1), _notice("a1", "A", "pending", 1), _notice("a3", "A", "succeeded", 9),
        _notice("b1", "B", "pending", 0), _notice("b2", "B", "succeeded", 1),
        _notice("c2", "C", "succeeded", 5), _notice("c1", "C", "pending", 5),  # the same time: the smaller id comes first
        _notice("d1", "D", "pending", 2), _notice("e1", "E", "failed", 2), _notice("z1", "Z", "pending", 2),
    ]
    ch, _, _ = frames(spark, charges, [], [])
    got = {r.path: tuple(r)[2:] for r in L.charge_status_transitions(ch, spark.createDataFrame(notices, S.STATUS_CHANGES)).collect()}
    assert got == {
        "pending>succeeded": ("succeeded", 3, 1.0, 1.0, 2.0),
        "pending": ("pending", 1, None, None, None),
        "failed": ("failed", 1, None, None, None),
        None: (None, 1, None, None, None),
    }


@pytest.mark.parametrize("n", [1, 2, 9, 10])
def test_lower_median_at_its_rank(spark, n):
    rows = [("a", 7 * k % 10) for k in range(n)] + [("a", None), (None, 5), (None, 5), (None, 900)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in L.lower_medians(df, ["k"], "v", 3).collect()}
    assert got == {"a": sorted(7 * k % 10 for k in range(n))[(n + 1) // 2 - 1], None: 5}


def test_retention_counts_tenants_that_return_after_a_gap(spark):
    charges = [charge(c, f"2024-0{m}-10 09:00", 10) for c, m in (("A", 1), ("B", 1), ("C", 3), ("D", 2))] + [charge("F", "2024-02-10 09:00", 10, status="failed")]
    entries = [
        journal("1", "A", "t1", "payments"), journal("2", "A", "t1", "payments"), journal("3", "B", "t2", "payments"), journal("4", "C", "t1", "payments"),
        journal("5", "F", "t2", "payments"), journal("6", "D", "t1", None), journal("7", "D", None, "payments"),
    ]
    ch, _, jr = frames(spark, charges, [], entries)
    got = {(r.addon_type, r.cohort_month.month, r.months_since): tuple(r)[3:] for r in L.tenant_addon_retention(ch, jr).collect()}
    assert got == {("payments", 1, 0): (2, 2, 1.0), ("payments", 1, 2): (1, 2, 0.5), (None, 2, 0): (1, 1, 1.0)}


def test_ledger_differences_of_each_kind(spark):
    charges = [charge("ok", "2024-01-01 09:00", 10), charge("none", "2024-01-01 09:00", 10), charge("failed", "2024-01-01 09:00", 10, status="failed"), charge("diff", "2024-01-01 09:00", 10, status="refunded"), charge("null", "2024-01-01 09:00", 10)]
    booked = lambda key, charge_id, amount: event(key, charge_id, "2024-01-01 09:00", "charge", amount)
    activity = [booked("1", "ok", 10), booked("1", "ok", 10), booked("2", "diff", 9), booked("3", "null", None), booked("4", None, 1), booked("5", None, 2), booked("6", "gone", 4)]
    activity.append(event("7", "none", "2024-01-01 09:00", "refund", 10))
    ch, act, _ = frames(spark, charges, activity, [])
    money = Decimal
    got = {r.charge_id: tuple(r)[1:] for r in RC.reconcile_charge_ledger(ch, act).collect()}
    assert got == {
        "none": ("no_ledger_event", "succeeded", money("10.00"), 0, None, None),
        "diff": ("amount_differs", "refunded", money("10.00"), 1, money("9.00"), money("-1.00")),
        "null": ("amount_differs", "succeeded", money("10.00"), 1, None, None),
        None: ("no_charge", None, None, 2, money("3.00"), None),
        "gone": ("no_charge", None, None, 1, money("4.00"), None),
    }


def test_quarantine_and_accepted_rows_are_the_input(spark, scratch, data_root):
    # sf0.001 has copies and dirty values; the charges here have none, so nothing of them is set aside.
    landed = frames(spark, [charge("A", "2024-01-01 09:00", 10)], [], [])[0]
    source = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    tables = write_tables(scratch, landed, source("balance_activity"), source("journal_entries"))
    for _ in range(2):  # the second run replaces the first
        found = as_bag(jobs.quarantine_sources(spark, tables, "screened_test").collect())
    accepted = {}
    for name in ("charges", "balance_activity", "journal_entries"):
        kept, aside, whole = (spark.table(f"screened_test.{name}_accepted"), spark.table(f"screened_test.{name}_quarantined"), spark.read.parquet(f"{tables}/{name}.parquet"))
        assert as_bag(kept.union(aside).collect()) == as_bag(whole.collect())
        assert sum(r[0] == name for r in found) == aside.count()
        accepted["seed", name] = kept
    assert spark.table("screened_test.charges_quarantined").count() == 0 and found
    report = check_report(accepted, [a for a in DECLARED_ASSERTIONS if a.layer == "seed"])
    assert report.where("status = 'fail'").count() == 0


def test_reasons_for_quarantine(spark, scratch):
    entries = [journal("1", "A", "t", "payments"), journal("1", "A", "t", "payments"), journal("2", "A", None, "insurance"), journal(None, "A", "t", "screening"), journal(None, "A", "t", None)]
    tables = write_tables(scratch, *frames(spark, [], [], entries))
    got = [tuple(r)[1:] for r in jobs.quarantine_sources(spark, tables, "reasons_test").collect()]
    want = [("1", "journalentry_id:unique"), ("2", "addon_type:accepted_values,tenant_id:not_null"), (None, "addon_type:not_null,journalentry_id:not_null"), (None, "journalentry_id:not_null")]
    assert as_bag(got) == as_bag(want)


def test_warehouse_is_built_checked_and_rebuilt(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = as_bag(jobs.build_warehouse(spark, tables).collect())
    assert len(rows) == 9 and rows == as_bag(jobs.build_warehouse(spark, tables).collect())
    other = spark.newSession()
    report = jobs.check_report(spark, tables).collect()
    for r in jobs.build_warehouse(spark, tables).collect():
        name = f"{r.layer}.{r.relation}"
        assert other.table(name).count() == r.row_count, name
        own = [c for c in report if c.relation == r.relation and c.layer in ("staging", "intermediate", "mart")]
        assert (r.check_count, r.failed_check_count) == (len(own), sum(c.status == "fail" for c in own)), name


def test_controls_pass_on_published_marts_and_show_a_damaged_one(spark, data_root):
    tables, ns = f"{data_root}/sf0.001", "controlled"
    jobs.publish_marts(spark, tables, ns)
    before = spark.sql(f"describe extended {ns}.charge_pnl").where("col_name = 'Location'").first().data_type
    controls = jobs.reconcile_published_marts(spark, tables, ns).collect()
    assert len(controls) == 6 and all(r.passed for r in controls)
    assert spark.sql(f"describe extended {ns}.charge_pnl").where("col_name = 'Location'").first().data_type == before  # nothing was rebuilt
    # Damaged on purpose: one charge is missing from the stored P&L.
    pnl = spark.table(f"{ns}.charge_pnl")
    lost = pnl.where("is_settled").orderBy("charge_id").first()
    storage.replace_table(spark, pnl.where(F.col("charge_id") != lost.charge_id), ns, "charge_pnl", storage.shared_root(spark), tables)
    got = {r.control: r.difference for r in jobs.reconcile_published_marts(spark, tables, ns).collect() if not r.passed}
    assert got == {"event_split": -lost.event_count, "gross": lost.gross_charge_amount, "settled_net": lost.net_revenue}
