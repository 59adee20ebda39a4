"""One case per business rule, each a small change to a base case.

Base case (made up for the test): one succeeded 'payments' charge of 100 with
an expected transfer of 70, a charge event of 100 and a transfer of 70,
giving net revenue 30.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import charge, event, frames, journal
from netkeep.operators import checks as C
from netkeep.plans import as_of as AO
from netkeep.plans.marts import Layers


def base(**over):
    ch = [charge("C1", "2024-03-10 09:00", over.pop("gross", 100), over.pop("expected", 70), status=over.pop("status", "succeeded"))]
    ev = [
        event("e0", "C1", "2024-03-10 09:00", "charge", over.pop("charge_event", 100)),
        event("e1", "C1", "2024-03-11 09:00", "connect_transfer", 70),
    ]
    jr = [journal("j1", "C1", "t_1", "payments")]
    return ch, ev, jr


def build(spark, ch, ev, jr):
    return Layers(*frames(spark, ch, ev, jr))


def pnl_row(lay):
    rows = lay.pnl.collect()
    assert len(rows) == 1
    return rows[0]


def test_base_case(spark):
    r = pnl_row(build(spark, *base()))
    assert r["net_revenue"] == Decimal("30.00") and r["is_settled"] is True


def test_r1_r2_non_succeeded_charge_makes_orphans(spark):
    lay = build(spark, *base(status="refunded"))
    assert lay.pnl.count() == 0
    alerts = [r["alert_type"] for r in lay.alerts.collect()]
    assert alerts.count("orphan_activity") == 2
    un = [r for r in lay.monthly.collect() if r["addon_type"] == "unattributed"]
    assert len(un) == 1 and un[0]["net_revenue_settled"] == Decimal("-170.00")


def test_r3_orphan_fee_lowers_net_only(spark):
    ch, ev, jr = base()
    ev.append(event("e2", "UNKNOWN", "2024-03-12 09:00", "processing_fee", 3))
    un = [r for r in build(spark, ch, ev, jr).monthly.collect() if r["addon_type"] == "unattributed"][0]
    assert un["net_revenue_settled"] == Decimal("-3.00") and un["processing_fees"] == Decimal("0.00")


def test_r4_charge_without_events(spark):
    ch, _, jr = base()
    lay = build(spark, ch, [], jr)
    assert lay.pnl.count() == 0 and lay.monthly.count() == 0 and lay.alerts.count() == 0
    lay = build(spark, ch, [], [])
    assert [r["alert_type"] for r in lay.alerts.collect()] == ["missing_journal_entry"]


def test_r6_second_tenant_same_addon(spark):
    ch, ev, jr = base()
    jr.append(journal("j2", "C1", "t_2", "payments"))
    lay = build(spark, ch, ev, jr)
    e = lay.enriched.collect()[0]
    assert e["tenant_ids"] == "t_1,t_2" and e["journal_entry_count"] == 2 and e["has_multiple_addon_types"] is False
    assert pnl_row(lay)["net_revenue"] == Decimal("30.00")


def test_r7_reversal_is_a_cost(spark):
    ch, ev, jr = base()
    ev.append(event("e2", "C1", "2024-03-12 09:00", "reversal", 10))
    assert pnl_row(build(spark, ch, ev, jr))["net_revenue"] == Decimal("20.00")


def test_r8_unknown_subtype(spark):
    ch, ev, jr = base()
    ev.append(event("e2", "C1", "2024-03-12 09:00", "adjustment", 5))
    lay = build(spark, ch, ev, jr)
    e2 = [r for r in lay.events.collect() if r["balance_transaction_id"] == "e2"][0]
    assert e2["revenue_category"] == "other" and e2["net_amount"] == Decimal("-5.00")
    r = pnl_row(lay)
    assert r["event_count"] == 3 and r["net_revenue"] == Decimal("30.00")


def test_r9_gross_comes_from_the_charge(spark):
    r = pnl_row(build(spark, *base(charge_event=90)))
    assert r["gross_charge_amount"] == Decimal("100.00") and r["net_revenue"] == Decimal("30.00")


def test_r10_unsettled_costs(spark):
    ch, ev, jr = base()
    ev[1] = event("e1", "C1", "2024-03-11 09:00", "processing_fee", 3)
    lay = build(spark, ch, ev, jr)
    assert pnl_row(lay)["net_revenue"] == Decimal("97.00")
    m = lay.monthly.collect()[0]
    assert m["processing_fees"] == Decimal("3.00") and m["net_revenue_settled"] == Decimal("0.00")
    assert m["net_revenue_in_flight"] == Decimal("30.00")


def test_r11_null_expected_transfer(spark):
    ch, ev, jr = base(expected=None)
    m = build(spark, ch, ev[:1], jr).monthly.collect()[0]
    assert m["net_revenue_in_flight"] is None


def test_r12_null_currency_flag(spark):
    ch, ev, jr = base()
    ev[1] = event("e1", "C1", "2024-03-11 09:00", "connect_transfer", 70, currency=None, original=None)
    lay = build(spark, ch, ev, jr)
    e1 = [r for r in lay.events.collect() if r["balance_transaction_id"] == "e1"][0]
    assert e1["is_currency_conversion_failed"] is None
    assert lay.alerts.where("alert_type = 'currency_conversion_failed'").count() == 0


@pytest.mark.parametrize("gross", [0, -100])
def test_r13_take_rate_null_for_non_positive_gross(spark, gross):
    assert pnl_row(build(spark, *base(gross=gross)))["net_take_rate"] is None


def test_r14_calendar_day_lag(spark):
    ch = [charge("C1", "2024-03-10 23:00", 100, 70)]
    ev = [
        event("e1", "C1", "2024-03-11 01:00", "connect_transfer", 70),
        event("e2", "C1", "2024-03-09 01:00", "processing_fee", 1),
    ]
    lay = build(spark, ch, ev, [journal("j1", "C1", "t", "payments")])
    lags = {r["balance_transaction_id"]: r["days_since_charge"] for r in lay.events.collect()}
    assert lags == {"e1": 1, "e2": -1}


def test_r15_session_time_zone_does_not_matter(spark):
    ch, ev, jr = base()
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(tuple, build(spark, ch, ev, jr).events.collect())))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_r16_repeated_row_double_counts_and_is_reported(spark):
    ch, ev, jr = base()
    ev.append(dict(ev[1]))
    lay = build(spark, ch, ev, jr)
    assert pnl_row(lay)["net_revenue"] == Decimal("-40.00")
    dup = C.check_unique({"balance_activity": lay.activity}, [("balance_activity", "balance_transaction_id")]).collect()
    assert [(r["value"], r["occurrences"]) for r in dup] == [("e1", 2)]


def test_r17_flagged_amount_still_counts(spark):
    ch, ev, jr = base()
    ev[0] = event("e0", "C1", "2024-03-10 09:00", "charge", 100, currency="CAD", original=None)
    lay = build(spark, ch, ev, jr)
    assert lay.alerts.where("alert_type = 'currency_conversion_failed'").count() == 1
    assert pnl_row(lay)["net_revenue"] == Decimal("30.00")


def test_l1_late_fee_restates_the_charge_month(spark):
    ch, ev, jr = base()
    ev.append(event("e2", "C1", "2024-04-05 09:00", "processing_fee", 3, synced_at="2024-04-05 10:00"))
    c, a, j = frames(spark, ch, ev, jr)
    before = AO.monthly_revenue_as_of(c, a, j, "2024-04-01 00:00:00")
    after = Layers(c, a, j).monthly
    diff = AO.restate_late_events(before, after).collect()
    assert len(diff) == 1
    assert diff[0]["net_revenue_settled_before"] == Decimal("30.00")
    assert diff[0]["net_revenue_settled_after"] == Decimal("27.00")
