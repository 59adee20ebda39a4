"""Boundaries of the reports and checks, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import charge, event, frames, journal, ts

from netkeep.operators import checks as C
from netkeep.operators import reports as RP
from netkeep.plans.marts import Layers


def test_freshness_thresholds(spark):
    ch, act, _ = frames(spark, [charge("A", "2024-03-10 00:00", 10)], [event("e", "A", "2024-03-10 00:00", "charge", 10)], [])
    newest = ts("2024-03-10 00:00")
    got = {}
    for hours in (1, 30, 60, 24):
        rows = C.check_freshness([("charges", ch, "created_at")], newest + dt.timedelta(hours=hours)).collect()
        got[hours] = (rows[0]["age_hours"], rows[0]["status"])
    assert got == {1: (1.0, "pass"), 30: (30.0, "warn"), 60: (60.0, "error"), 24: (24.0, "pass")}
    ahead = C.check_freshness([("charges", ch, "created_at")], newest - dt.timedelta(hours=2)).first()
    assert ahead["age_hours"] == -2.0 and ahead["status"] == "pass"


def test_unsettled_aging_bands(spark):
    charges = [charge(f"C{d}", (ts("2024-06-30 12:00") - dt.timedelta(days=d)).strftime("%Y-%m-%d %H:%M"), 10, 7) for d in (0, 7, 8, 30, 31, 90, 91)]
    activity = [event(f"e{c['charge_id']}", c["charge_id"], c["created_at"].strftime("%Y-%m-%d %H:%M"), "charge", 10) for c in charges]
    lay = Layers(*frames(spark, charges, activity, []))
    got = {r["age_band"]: r["charge_count"] for r in RP.unsettled_charge_aging(lay.pnl, dt.datetime(2024, 6, 30, 23, 0)).collect()}
    assert got == {"0_7": 2, "8_30": 2, "31_90": 2, "over_90": 1}


def test_sync_delay_buckets(spark):
    at = "2024-03-10 12:00"
    delays = {"n": -1, "a": 0, "b": 59, "c": 60, "d": 24 * 60, "e": 7 * 24 * 60 - 1, "f": 7 * 24 * 60}
    rows = [
        event(k, "A", at, "charge", 1, synced_at=(ts(at) + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M"))
        for k, m in delays.items()
    ]
    _, act, _ = frames(spark, [], rows, [])
    got = {r["bucket"]: r["row_count"] for r in RP.sync_delay_profile(act).collect()}
    assert got == {"negative": 1, "under_1h": 2, "1h_to_1d": 1, "1d_to_7d": 2, "over_7d": 1}


def test_orphan_reasons(spark):
    charges = [charge("A", "2024-03-10 09:00", 10), charge("F", "2024-03-10 09:00", 10, status="failed")]
    activity = [
        event("e1", "A", "2024-03-10 09:00", "charge", 10),
        event("e2", "F", "2024-03-10 09:00", "charge", 10),
        event("e3", None, "2024-03-11 09:00", "processing_fee", 1),
        event("e4", "Z", "2024-03-12 09:00", "refund", 2),
    ]
    ch, act, _ = frames(spark, charges, activity, [])
    got = {r["reason"]: (r["event_count"], r["amount_total"]) for r in RP.orphan_reasons_monthly(act, ch).collect()}
    assert got == {"failed": (1, Decimal("10.00")), "null_charge_id": (1, Decimal("1.00")), "unknown_charge": (1, Decimal("2.00"))}


def test_connected_account_transfers_zero_when_no_amount(spark):
    charges = [charge("A", "2024-03-10 09:00", 100, 70, tenant_customer_id="acct_1")]
    activity = [
        event("e1", "A", "2024-03-11 09:00", "connect_transfer", None),
        event("e2", "A", "2024-03-12 09:00", "reversal", 5),
    ]
    ch, act, _ = frames(spark, charges, activity, [])
    r = RP.connected_account_transfers(act, ch).first()
    assert (r["transfer_count"], r["transfers_total"], r["reversals_total"], r["net_transferred"]) == (
        1,
        Decimal("0.00"),
        Decimal("5.00"),
        Decimal("-5.00"),
    )
