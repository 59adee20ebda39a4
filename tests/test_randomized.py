"""Random small tables against the reference SQL, and results independent of partitioning.

The generated rows are made up for the test. They mix nulls, repeated
deliveries, a hot charge, unknown subtypes and statuses, lower-case
currencies, untrimmed add-on labels and events that land before their charge.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from helpers import assert_same_bag, charge, duck_rows, event, frames, journal, write_tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from netkeep import jobs
from netkeep.plans import as_of

BASE = dt.datetime(2024, 1, 1)
SUBTYPES = ["charge", "connect_transfer", "processing_fee", "interchange", "dispute_fee", "refund", "reversal", "adjustment", None]
STATUSES = ["succeeded", "succeeded", "succeeded", "failed", "refunded", "canceled"]
ADDONS = ["payments", "screening", "Payments", "screening ", None]
CURRENCIES = ["USD", "USD", "USD", "CAD", "usd", None]


def _fmt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


@st.composite
def tables(draw):
    n_ch = draw(st.integers(1, 12))
    charges, journals, activity = [], [], []
    for i in range(n_ch):
        created = BASE + dt.timedelta(hours=draw(st.integers(0, 24 * 120)))
        gross = draw(st.sampled_from([0, 25, 80, 150.55, -10]))
        expected = draw(st.sampled_from([None, 10, 55.25, 100]))
        lag = dt.timedelta(minutes=draw(st.integers(1, 60 * 24 * 40)))
        charges.append(
            charge(f"ch{i}", _fmt(created), gross, expected, status=draw(st.sampled_from(STATUSES)), synced_at=_fmt(created + lag))
        )
        for k in range(draw(st.integers(0, 3))):
            journals.append(journal(f"je{i}_{k}", f"ch{i}", draw(st.sampled_from(["t1", "t2", "t1 ", None])), draw(st.sampled_from(ADDONS))))
    n_ev = draw(st.integers(0, 40))
    for j in range(n_ev):
        cid = draw(st.sampled_from([f"ch{i}" for i in range(n_ch)] + ["ch0"] * 4 + [None, "unknown"]))
        at = BASE + dt.timedelta(hours=draw(st.integers(-48, 24 * 150)))
        amount = draw(st.sampled_from([None, 0, 1.5, 20, 99.99]))
        currency = draw(st.sampled_from(CURRENCIES))
        original = None if currency is None or draw(st.booleans()) else (None if amount is None else float(amount))
        synced = at + dt.timedelta(minutes=draw(st.integers(0, 60 * 24 * 30)))
        row = event(f"tx{j}", cid, _fmt(at), draw(st.sampled_from(SUBTYPES)), amount, currency=currency, original=original, synced_at=_fmt(synced))
        activity.append(row)
        if draw(st.integers(0, 9)) == 0:
            activity.append(dict(row))
    return charges, activity, journals


QUERIES = {
    "restatement_history": as_of.RESTATEMENT_HISTORY_SQL,
}


@settings(max_examples=int(os.environ.get("RANDOM_EXAMPLES", "6")), deadline=None, suppress_health_check=list(HealthCheck))
@given(tables())
def test_random_tables_match_reference_sql(spark, data):
    charges, activity, journals = data
    d = write_tables(tempfile.mkdtemp(prefix="run-", dir="/tmp"), *frames(spark, charges, activity, journals))
    for name, sql in QUERIES.items():
        if name == "restatement_history" and not activity and not charges:
            continue
        cols, rows = duck_rows(d, sql)
        assert_same_bag(getattr(jobs, name)(spark, d), cols, rows)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/sf0.01"
    original = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        for parts, aqe in (("3", "false"), ("17", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
            results.append({n: sorted(map(repr, getattr(jobs, n)(spark, d).collect())) for n in ("charge_pnl", "monthly_revenue")})
    finally:
        for k, v in original.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]
