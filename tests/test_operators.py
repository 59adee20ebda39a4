"""Skew-safe joins, restatement history, approximate aggregates, I/O and plan shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import as_bag, charge, event, frames, journal
from pyspark.sql import functions as F

from netkeep import jobs
from netkeep import schemas as S
from netkeep.operators import skew
from netkeep.plans import as_of as AO
from netkeep.sources import csv
from netkeep.sources.tables import read_source


def test_attach_dimension_equals_plain_left_join(spark):
    # Made-up facts: one hot key with most rows, null keys, unmatched keys.
    facts = spark.createDataFrame(
        [(f"r{i}", "hot" if i % 3 else (None if i % 5 == 0 else f"k{i % 7}")) for i in range(600)],
        "rid string, key string",
    )
    dim = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("zz", 4)], "key string, v int")
    hot = skew.heavy_keys(facts, "key", 0.05)
    # The sketch may add false positives but always holds the hot key and at most 1 / share values.
    assert "hot" in hot and len(hot) <= 20
    got = skew.attach_dimension(facts, dim, "key", salt_from="rid").select("rid", "key", "v", "_matched")
    want = facts.join(dim.withColumn("_m", F.lit(True)), "key", "left").select(
        "rid", "key", "v", F.coalesce("_m", F.lit(False)).alias("_matched")
    )
    assert as_bag(got.collect()) == as_bag(want.collect())
    without_hot = skew.attach_dimension(facts, dim, "key", salt_from="rid", hot=[]).select("rid", "key", "v", "_matched")
    assert as_bag(without_hot.collect()) == as_bag(want.collect())


def test_restatement_history_equals_a_build_per_cutoff(spark):
    # Made-up rows landing across three months, including a charge that lands
    # after its events, a late transfer and a late fee.
    charges = [
        charge("A", "2024-01-10 09:00", 100, 70),
        charge("B", "2024-01-20 09:00", 50, None, synced_at="2024-02-15 00:00"),
        charge("C", "2024-02-03 09:00", 80, 56, status="failed"),
    ]
    activity = [
        event("a0", "A", "2024-01-10 09:00", "charge", 100),
        event("a1", "A", "2024-02-20 09:00", "connect_transfer", 70),
        event("a2", "A", "2024-03-05 09:00", "processing_fee", 3, synced_at="2024-03-06 00:00"),
        event("b0", "B", "2024-01-20 09:00", "charge", 50),
        event("b1", "B", "2024-01-25 09:00", "refund", None),
        event("c0", "C", "2024-02-03 09:00", "charge", 80),
        event("x0", None, "2024-02-10 09:00", "processing_fee", 2),
    ]
    c, a, j = frames(spark, charges, activity, [journal("j", "A", "t", "payments")])
    lo, hi = AO.landing_bounds(c, a)
    got = AO.restatement_history(c, a, lo, hi)
    cuts = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)]
    want = []
    for cut in cuts:
        m = AO.monthly_revenue_as_of(c, a, j, cut)
        for r in m.groupBy("recognized_month").agg(
            F.sum("charge_count"), F.sum("gross_charges"), F.sum("net_revenue_settled"), F.sum("net_revenue_in_flight")
        ).collect():
            want.append((cut, *r))
    assert as_bag(got.collect()) == as_bag(want)


def test_approx_aggregates_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    ch = spark.read.parquet(f"{d}/charges.parquet")
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in ch.groupBy(F.trunc("created_at", "month").cast("timestamp_ntz"), "charge_status")
        .agg(F.count_distinct("customer_id"), F.count_distinct("tenant_customer_id"))
        .collect()
    }
    for r in jobs.approx_distinct_customers_monthly(spark, d).collect():
        ec, ea = exact[(r["created_month"], r["charge_status"])]
        assert abs(r["approx_customers"] - ec) <= 0.05 * ec
        assert abs(r["approx_accounts"] - ea) <= 0.05 * ea
    pnl = jobs.charge_pnl(spark, d).where("is_settled")
    lags = {}
    for r in pnl.select("charge_month", "days_to_first_transfer").collect():
        lags.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_settlement_lag_percentiles(spark, d).collect():
        vals = sorted(lags[r["charge_month"]])
        n = len(vals)
        assert r["charge_count"] == n
        for p, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_charge_ids(spark, data_root):
    d = f"{data_root}/sf0.01"
    act = spark.read.parquet(f"{d}/balance_activity.parquet")
    n = act.count()
    exact = {r[0]: r[1] for r in act.groupBy("charge_id").count().collect()}
    got = {r["charge_id"]: r["approx_rows"] for r in jobs.approx_heavy_charge_ids(spark, d).collect()}
    for k, v in exact.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.009 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, empty strings and trailing spaces.
    rows = [
        event("t1", "c,1", "2024-03-10 09:00:00", "charge", 1, description='say "hi", then\nleave '),
        event("t2", None, "2024-03-10 09:00:00", "refund", None, currency=None, description=""),
        event("t3", "c3", "2024-03-10 09:00:01", "screening ", 2.5, description=None),
    ]
    _, act, _ = frames(spark, [], rows, [])
    act = act.withColumn("event_at", F.col("event_at") + F.expr("interval 250 milliseconds"))
    csv.export_csv(act, f"{scratch}/export")
    back = csv.read_exported_csv(spark, f"{scratch}/export", S.ACTIVITY)
    assert as_bag(back.collect()) == as_bag(act.collect())
    assert back.where(F.col("description") == "").count() == 1


def test_csv_load_fails_on_bad_value(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("balance_transaction_id,charge_id,event_at,event_type,event_subtype,amount,flow_direction,currency,"
                 "amount_original_currency,description,synced_at\n")
        fh.write("t1,c1,2024-03-10 09:00:00.000000,charge,charge,not-a-number,inflow,USD,1.0,,2024-03-10 09:01:00.000000\n")
    with pytest.raises(Exception):
        csv.read_typed_csv(spark, f"{scratch}/bad.csv", S.ACTIVITY).collect()


def test_restatement_history_spreads_charges_and_counts_events_without_a_subtype(spark):
    # Made-up rows: a transfer and an event of no subtype, both without an amount. The net is the gross.
    c, a, j = frames(
        spark, [charge("A", "2024-01-10 09:00", 100, 70)],
        [event("a0", "A", "2024-01-11 09:00", "connect_transfer", None), event("a1", "A", "2024-01-12 09:00", None, None)],
    )
    got = AO.restatement_history(c, a, *AO.landing_bounds(c, a))
    want = AO.monthly_revenue_as_of(c, a, j, dt.datetime(2024, 2, 1)).first()
    assert got.first()["net_revenue_settled"] == want["net_revenue_settled"] == 100
    # Adaptive execution may not merge these partitions, so a task's share of the charges stays small.
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()


def test_source_schema_is_enforced(spark, scratch):
    df = spark.createDataFrame([("t1", "c1")], "balance_transaction_id string, charge_id string")
    df.write.parquet(f"{scratch}/balance_activity.parquet")
    with pytest.raises(Exception):
        read_source(spark, f"{scratch}/balance_activity.parquet", S.ACTIVITY_SOURCE)


def test_plans_stay_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("revenue_events", "charge_pnl", "monthly_revenue", "restatement_history", "check_report"):
        plan = getattr(jobs, name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def _above(plan: str, leaf: str) -> list[list[str]]:
    """For every plan line that holds leaf: the names of the operators above it, nearest first."""
    lines = plan.split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    found = []
    for at, line in enumerate(lines):
        if leaf in line:
            level, names = depth(line), []
            for other in reversed(lines[:at]):
                if depth(other) < level:
                    level = depth(other)
                    names.append(other.lstrip(" :+-").split(" ")[0])
            found.append(names)
    return found


def test_monthly_figures_sum_events_before_any_join(spark, data_root):
    for name in ("monthly_revenue", "orphan_monthly", "cash_flow_by_category", "orphan_summary_by_charge", "alert_counts_monthly", "cost_components"):
        plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        scans = [names for names in _above(plan, "Relation [balance_transaction_id") if "Join" in names]
        assert scans, name
        assert all("Aggregate" in names[: names.index("Join")] for names in scans), name


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = jobs.charge_status_monthly(spark, d)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "synced_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    landed = AO.landed_by(spark.read.parquet(f"{d}/charges.parquet"), dt.datetime(2024, 1, 1)).select("charge_id")
    assert "PushedFilters: [IsNotNull(synced_at), LessThanOrEqual(synced_at" in landed._jdf.queryExecution().executedPlan().toString()


def test_decimal_money_types(spark, data_root):
    df = jobs.monthly_revenue(spark, f"{data_root}/sf0.001")
    types = dict(df.dtypes)
    assert types["gross_charges"] == "decimal(18,2)" and types["net_take_rate_settled"] == "double"
    assert isinstance(df.first()["gross_charges"], Decimal)
