"""One spring of a small landlord portfolio, with every figure worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import charge, event, frames, journal, write_tables

from netkeep import jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    charges = [
        charge("lake", "2024-03-30 10:00", 400, expected=280),
        charge("reef", "2024-03-31 18:30", 90, expected=60),
        charge("dune", "2024-04-02 08:00", 55, expected=40, status="failed"),
    ]
    journals = [
        journal("j1", "lake", "t9", "screening"),
        journal("j2", "lake", "t9", "payments"),
        journal("j3", "reef", "t4", "screening"),
        journal("j4", "dune", "t4", "payments"),
    ]
    activity = [
        event("e1", "lake", "2024-03-30 10:05", "charge", 400),
        event("e2", "lake", "2024-04-01 00:10", "connect_transfer", 275.5),
        event("e3", "lake", "2024-03-30 10:06", "processing_fee", 12.25),
        event("e4", "reef", "2024-03-31 18:31", "charge", 90),
        event("e5", "reef", "2024-04-12 09:00", "refund", 15),
        event("e6", "dune", "2024-04-02 08:01", "charge", 55),
        event("e7", None, "2024-04-20 12:00", "dispute_fee", 7.5),
    ]
    return write_tables(str(tmp_path_factory.mktemp("spring")), *frames(spark, charges, activity, journals))


def test_profit_and_loss_per_charge(spark, tables):
    rows = {r.charge_id: r for r in jobs.charge_pnl(spark, tables).collect()}
    assert set(rows) == {"lake", "reef"}  # the failed charge earns nothing
    lake, reef = rows["lake"], rows["reef"]
    assert (lake.tenant_ids, lake.addon_types) == ("t9", "payments,screening")
    assert lake.net_revenue == Decimal("112.25")  # 400 - 275.50 - 12.25
    assert (lake.is_settled, lake.days_to_first_transfer, lake.event_count) == (True, 2, 3)
    assert reef.net_revenue == Decimal("75.00")  # 90 - 15
    assert (reef.is_settled, reef.days_to_first_transfer) == (False, None)


def test_months_separate_settled_in_flight_and_unattributed(spark, tables):
    rows = {r.addon_type: r for r in jobs.monthly_revenue(spark, tables).collect()}
    assert rows["payments,screening"].net_revenue_settled == Decimal("112.25")
    assert rows["screening"].net_revenue_in_flight == Decimal("30.00")  # 90 - 60 expected
    assert {r.recognized_month.month for k, r in rows.items() if k != "unattributed"} == {3}
    # The failed charge's 55.00 and the dispute fee of 7.50 belong to nobody.
    other = rows["unattributed"]
    assert (other.recognized_month.month, other.dispute_fees, other.net_revenue_settled) == (4, Decimal("7.50"), Decimal("-62.50"))


def test_events_carry_their_charge(spark, tables):
    rows = {r.balance_transaction_id: r for r in jobs.revenue_events(spark, tables).collect()}
    assert len(rows) == 7
    assert {k for k, r in rows.items() if r.is_orphan_activity} == {"e6", "e7"}
    assert rows["e5"].net_amount == Decimal("-15.00")
    assert rows["e5"].charged_at == dt.datetime(2024, 3, 31, 18, 30)


def test_alerts(spark, tables):
    assert {r.charge_id for r in jobs.alert_multi_addon(spark, tables).collect()} == {"lake"}
    assert jobs.alert_orphan_activity(spark, tables).count() == 2
    assert jobs.alert_missing_journal(spark, tables).count() == 0
