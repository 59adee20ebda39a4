"""Figures of the reports worked out by hand from eleven events of four charges, all made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from helpers import as_bag, charge, event, frames, journal, ts, write_tables

from netkeep import jobs

CHARGES = [
    charge("A", "2024-01-10 09:00", 100, 70, customer_id="c1"), charge("B", "2024-01-20 09:00", 50, 35, customer_id="c1"),
    charge("C", "2024-03-05 09:00", 200, 140, customer_id="c2"), charge("D", "2024-04-05 09:00", 100, 70, customer_id="c2"),
]
ACTIVITY = [
    event("a1", "A", "2024-01-10 09:00", "charge", 100), event("a2", "A", "2024-01-12 09:00", "connect_transfer", 70), event("a3", "A", "2024-01-10 10:00", "processing_fee", 3),
    event("b1", "B", "2024-01-20 09:00", "charge", 50), event("b2", "B", "2024-02-01 09:00", "refund", 5),
    event("c1", "C", "2024-03-05 09:00", "charge", 200), event("c2", "C", "2024-03-15 09:00", "connect_transfer", 150), event("c3", "C", "2024-04-01 09:00", "dispute_fee", 15),
    event("d1", "D", "2024-04-05 09:00", "charge", 100), event("d2", "D", "2024-04-06 09:00", "connect_transfer", 80),
    event("n1", None, "2024-01-15 09:00", "processing_fee", 2), event("n0", None, "2024-01-14 09:00", "processing_fee", 1),
]
JOURNAL = [journal(str(k), *row) for k, row in enumerate([("A", "t1", "payments"), ("B", "t1", "payments"), ("B", "t2", "screening"), ("C", "t1", "payments"), ("D", "t1", "payments")])]

JAN, FEB, MAR, APR = (dt.datetime(2024, m, 1) for m in range(1, 5))
BOTH, MIXED = "t1,t2", "payments,screening"
WANT = {
    "monthly_revenue_totals": [(JAN, 2, 150, 100, 24, 15, 0.24), (MAR, 1, 200, 200, 35, 0, 0.175), (APR, 1, 100, 100, 20, 0, 0.2)],
    "tenant_monthly_revenue": [(JAN, "t1", 1, 100, 27, 0), (JAN, BOTH, 1, 50, 0, 15), (MAR, "t1", 1, 200, 35, 0), (APR, "t1", 1, 100, 20, 0)],
    "customer_net_revenue": [("c1", 2, 1, 150, 72, ts("2024-01-10 09:00"), ts("2024-01-20 09:00")), ("c2", 2, 2, 300, 55, ts("2024-03-05 09:00"), ts("2024-04-05 09:00"))],
    "top_costliest_charges": [
        (JAN, 1, "A", "payments", 100, 73, 0.27), (JAN, 2, "B", MIXED, 50, 5, 0.9), (MAR, 1, "C", "payments", 200, 165, 0.175), (APR, 1, "D", "payments", 100, 80, 0.2),
    ],
    "event_lag_by_subtype": [
        ("charge", 0, 4, 450), ("connect_transfer", 1, 1, 80), ("connect_transfer", 2, 1, 70), ("connect_transfer", 10, 1, 150), ("processing_fee", 0, 1, 3),
        ("refund", 12, 1, 5), ("dispute_fee", 27, 1, 15),
    ],
    # February has no settled charge, so March has nothing to compare with.
    "tenant_take_rate_trend": [("t1", JAN, 1, 100, 27, 0.27, None, None), ("t1", MAR, 1, 200, 35, 0.175, None, None), ("t1", APR, 1, 100, 20, 0.2, 0.175, 0.025)],
    "transfer_variance": [(JAN, "payments", 1, 70, 70, 0, 0), (MAR, "payments", 1, 140, 150, 10, 1), (APR, "payments", 1, 70, 80, 10, 1)],
    "refund_dispute_rates_monthly": [(JAN, 2, 1, 0, 5, 0, 0.5, 0), (MAR, 1, 0, 1, 0, 15, 0, 1), (APR, 1, 0, 0, 0, 0, 0, 0)],
    "multi_tenant_charges": [("B", BOTH, MIXED, 2, True)],
    "top_tenants_by_revenue": [(1, "t1", 82, 400, 3)],
    "settlement_lag_histogram": [(JAN, 2, 1, 100), (MAR, 10, 1, 200), (APR, 1, 1, 100)],
    "approx_settlement_lag_percentiles": [(JAN, 1, 2, 2, 2), (MAR, 1, 10, 10, 10), (APR, 1, 1, 1, 1)],
    "approx_charge_amount_quantiles": [(JAN, "payments", 1, *[100] * 4), (JAN, MIXED, 1, *[50] * 4), (MAR, "payments", 1, *[200] * 4), (APR, "payments", 1, *[100] * 4)],
    "approx_distinct_tenants_monthly": [(JAN, "payments", 2, 1), (JAN, "screening", 1, 1), (MAR, "payments", 1, 1), (APR, "payments", 1, 1)],
    "cash_flow_by_category": [
        (JAN, "gross_charge", 2, 0, 150, 150), (JAN, "connect_transfer", 1, 0, 70, -70), (JAN, "processing_fee", 3, 2, 6, -6), (FEB, "refund", 1, 0, 5, -5),
        (MAR, "gross_charge", 1, 0, 200, 200), (MAR, "connect_transfer", 1, 0, 150, -150), (APR, "gross_charge", 1, 0, 100, 100),
        (APR, "connect_transfer", 1, 0, 80, -80), (APR, "dispute_fee", 1, 0, 15, -15),
    ],
    "alert_counts_monthly": [(JAN, "orphan_activity", "warning", 2, 3, 0), (JAN, "multi_addon_charge", "info", 1, 50, 1), (JAN, "pending_settlement", "info", 1, 50, 1)],
    "cost_components": [("A", 70, 3, 0, 0, 0, 0), ("B", 0, 0, 0, 0, 5, 0), ("C", 150, 0, 0, 15, 0, 0), ("D", 80, 0, 0, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(tempfile.mkdtemp(prefix="run-", dir="/tmp"), *frames(spark, CHARGES, ACTIVITY, JOURNAL))


@pytest.mark.parametrize("name", sorted(WANT))
def test_report(spark, tables, name):
    assert as_bag(getattr(jobs, name)(spark, tables).collect()) == as_bag(WANT[name])


def test_attributed_events_carry_their_charge(spark, tables):
    got = {r.balance_transaction_id: r for r in jobs.attributed_events(spark, tables).collect()}
    assert len(got) == 10
    assert as_bag([got["c3"]]) == as_bag([("c3", "C", ts("2024-04-01 09:00"), ts("2024-03-05 09:00"), "dispute_fee", 15, 27, "t1", "payments")])
