"""Liabilities, settlement forecasts, fee schedules and causes of restatements on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest
from helpers import charge, event, frames, journal, money, ts

from netkeep import schemas as S
from netkeep.operators import fees as FE
from netkeep.operators import settlement as SE
from netkeep.plans.restatement_causes import explain_restatements, journal_as_of


def test_liability_rolls_over_months_without_moves(spark):
    charges = [
        charge("A", "2024-01-31 23:59", 100, 70, tenant_customer_id="t"), charge("B", "2024-02-10 09:00", 50, None, tenant_customer_id="t"),
        charge("C", "2024-01-05 09:00", 10, 7, tenant_customer_id=None), charge("F", "2024-01-05 09:00", 10, 7, status="failed", tenant_customer_id="t"),
    ]
    activity = [
        event("1", "A", "2024-04-02 09:00", "connect_transfer", 70), event("2", "A", "2024-05-02 09:00", "connect_transfer", 1),
        # Paid before it was made: owed for no time at all.
        event("3", "C", "2023-12-31 09:00", "connect_transfer", None), event("4", "B", "2024-06-01 00:00", "connect_transfer", 1),
    ]
    ch, act, _ = frames(spark, charges, activity, [])
    got = {(r.tenant_customer_id, r.month.month): tuple(float(v) for v in r[2:]) for r in SE.transfer_liability_rollforward(ch, act, dt.datetime(2024, 5, 1)).collect()}
    assert got == {
        ("t", 1): (0, 70, 0, 70, 1), ("t", 2): (70, 0, 0, 70, 2), ("t", 3): (70, 0, 0, 70, 2), ("t", 4): (70, 0, 70, 0, 1), ("t", 5): (0, 0, 0, 0, 1),
        (None, 1): (0, 7, 7, 0, 0),
    }


def test_forecast_worked_by_hand(spark):
    # Past charges were paid after 1, 2 and 2 days. One has waited 1 day, one 9 days.
    charges = [charge(c, f"2024-03-{d:02} 20:00", 10, 8) for c, d in (("A", 1), ("B", 1), ("C", 2), ("W", 9), ("O", 1), ("N", 10))]
    activity = [event("1", "A", "2024-03-02 01:00", "connect_transfer", 8), event("2", "B", "2024-03-03 01:00", "connect_transfer", 8)]
    activity += [event("3", "C", "2024-03-04 01:00", "connect_transfer", 8), event("4", "W", "2024-03-10 00:00", "connect_transfer", 8)]
    ch, act, _ = frames(spark, charges, activity * 2, [])
    got = [tuple(r) for r in SE.forecast_settlements(ch, act, dt.datetime(2024, 3, 10, 15), 3).orderBy("due_date").collect()]
    # After 1 day: 1 of A, B, C and O; W itself has not lived through day 1 yet. After 2 days: 2 of B, C and O.
    first, second = 1 / 4, 3 / 4 * 2 / 3
    assert got == [
        (dt.date(2024, 3, 10), pytest.approx(first), pytest.approx(8 * first)),
        (dt.date(2024, 3, 11), pytest.approx(second), pytest.approx(8 * second)),
        (dt.date(2024, 3, 12), 0.0, 0.0),
    ]


def test_no_charges_no_settlements(spark):
    ch, act, _ = frames(spark)
    assert [tuple(r)[1:] for r in SE.forecast_settlements(ch, act, dt.datetime(2024, 3, 10), 2).collect()] == [(0.0, 0.0)] * 2
    assert SE.transfer_liability_rollforward(ch, act, dt.datetime(2024, 3, 10)).count() == 0
    assert FE.estimate_fee_schedule(ch, act).count() == 0


def _least_deviation(pairs):
    """The best of all lines through two of the points; one of them is always a best schedule."""
    lines = [(0.0, f) for _, f in pairs] + [(f / a, 0.0) for a, f in pairs]
    for (a, f), (b, g) in combinations(set(pairs), 2):
        if a != b:
            rate = (f - g) / (a - b)
            lines.append((rate, f - rate * a))
    return min(sum(abs(f - r * a - c) / a for a, f in pairs) / len(pairs) for r, c in lines)


def test_fee_schedules_are_as_good_as_the_best_line_through_two_charges(spark):
    rng = random.Random(5)
    months = {
        # On schedule to the cent, but for some fees.
        1: [(a := rng.randint(500, 200000) / 100, round(0.029 * a + 0.3 + (rng.random() < 0.2) * rng.uniform(-2, 5), 2)) for _ in range(80)],
        2: [(rng.randint(1, 90000) / 100, rng.randint(-300, 3000) / 100) for _ in range(40)],
        3: [(100.0, 3.2)],
        4: [(100.0, 3.0), (100.01, 5.0)],
        5: [(20.0, 1.0), (20.0, 2.0), (20.0, 9.0)],
        6: [(float(a), 0.0) for a in range(1, 9)],
        7: [(0.01, 0.3), (1000.0, 29.3), (5000.0, 145.3), (9.0, 0.56)],
    }
    rows = [(dt.datetime(2024, m, 1), a, f, 1) for m, pairs in months.items() for a, f in pairs]
    points = spark.createDataFrame(rows, "charge_month timestamp_ntz, amount double, fee double, n long")
    found = {r.charge_month.month: (r.rate, r.fixed_fee) for r in FE.fit_schedules(points).collect()}
    for m, pairs in months.items():
        rate, fixed = found[m]
        deviation, least = sum(abs(f - rate * a - fixed) / a for a, f in pairs) / len(pairs), _least_deviation(pairs)
        assert deviation <= max(least * 1.001, least + 1e-9), (m, deviation, least)


def test_fees_off_schedule(spark):
    charges = [charge(f"c{n}", "2024-01-05 09:00", 100 * (n + 1)) for n in range(9)] + [charge("Z", "2024-01-05 09:00", 0), charge("N", "2024-01-05 09:00", 5)]
    activity = [event(f"t{n}", f"c{n}", "2024-01-06 09:00", "processing_fee", 2 * (n + 1) + 0.5 + (5 if n == 4 else 0)) for n in range(9)]
    activity += [event("z", "Z", "2024-01-06 09:00", "processing_fee", 1), event("n", "N", "2024-01-06 09:00", "processing_fee", None), activity[0]]
    ch, act, _ = frames(spark, charges, activity, [])
    (r,) = FE.estimate_fee_schedule(ch, act).collect()
    assert (r.charge_count, r.off_schedule_count) == (9, 1)
    assert (r.rate, r.fixed_fee, r.off_schedule_amount) == (pytest.approx(0.02, abs=1e-4), pytest.approx(0.5, abs=0.02), pytest.approx(5, abs=0.05))


def _version(key, entry, version, charge_id, addon, landed):
    return (key, entry, version, charge_id, "t", addon, ts(landed))


def test_each_cause_of_a_restatement_shows_in_its_own_column(spark):
    charges = [
        charge("late_fee", "2024-01-05 09:00", 100, 70), charge("disputed", "2024-01-05 09:00", 40, 30, status="disputed"),
        charge("moved", "2024-01-05 09:00", 10, 7), charge("open_month", "2024-03-05 09:00", 10, 7),
    ]
    activity = [
        event("1", "late_fee", "2024-01-06 09:00", "connect_transfer", 70), event("2", "late_fee", "2024-01-20 09:00", "processing_fee", 3, synced_at="2024-03-02 09:00"),
        event("3", "disputed", "2024-01-06 09:00", "connect_transfer", 30), event("4", "moved", "2024-01-06 09:00", "connect_transfer", 7),
        event("5", "open_month", "2024-03-06 09:00", "connect_transfer", 7),
    ]
    journals = [journal("a", "late_fee", "t", "payments"), journal("b", "disputed", "t", "payments"), journal("c", "moved", "t", "screening")]
    changes = [
        ("s1", "disputed", "pending", ts("2024-01-05 09:00"), ts("2024-01-05 09:00")), ("s2", "disputed", "succeeded", ts("2024-01-05 10:00"), ts("2024-01-05 10:00")),
        ("s3", "disputed", "disputed", ts("2024-02-20 10:00"), ts("2024-03-20 10:00")),
    ]
    versions = [
        _version("v1", "a", 1, "late_fee", "payments", "2024-01-05 10:00"), _version("v2", "b", 1, "disputed", "payments", "2024-01-05 10:00"),
        _version("v3", "c", 1, "moved", "payments", "2024-01-05 10:00"), _version("v4", "c", 2, "moved", "screening", "2024-03-05 10:00"),
    ]
    ch, act, j = frames(spark, charges, activity, journals)
    versions = spark.createDataFrame(versions, S.JOURNAL_VERSIONS)
    rows = explain_restatements(ch, act, j, spark.createDataFrame(changes, S.STATUS_CHANGES), versions, dt.datetime(2024, 3, 1)).collect()
    assert {r.recognized_month for r in rows} == {dt.datetime(2024, 1, 1)}
    got = {(r.addon_type, r.measure): tuple(r)[3:] for r in rows}
    figures = lambda *values: tuple(money(v) for v in values)
    assert got[("payments", "gross_charges")] == figures(150, 0, -40, -10, 100)
    assert got[("payments", "net_revenue_settled")] == figures(30 + 10 + 3, -3, -10, -3, 27)
    assert got[("screening", "gross_charges")] == figures(0, 0, 0, 10, 10)
    # No longer succeeded, the disputed charge leaves its transfer unattributed.
    assert got[("unattributed", "net_revenue_settled")] == figures(0, 0, -30, 0, -30)
    assert all(sum(v[:4], Decimal(0)) == v[4] for v in got.values())


def test_highest_version_counts_whenever_it_landed(spark):
    rows = [
        _version("v2", "a", 2, "C", "screening", "2024-01-01 09:00"), _version("v1", "a", 1, "C", "payments", "2024-01-02 09:00"),
        _version("w1", "b", 1, "C", "payments", "2024-01-01 09:00"), _version("w9", "b", 1, None, None, "2024-01-01 09:00"), _version("x", "d", 1, "C", "payments", "2024-02-01 09:00"),
    ]
    versions = spark.createDataFrame(rows, S.JOURNAL_VERSIONS)
    assert {tuple(r) for r in journal_as_of(versions, dt.datetime(2024, 1, 31)).collect()} == {("a", "C", "t", "screening"), ("b", None, "t", None)}
    assert journal_as_of(versions).count() == 3
