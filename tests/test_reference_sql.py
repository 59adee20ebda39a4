"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_bag, duck_rows

from netkeep import jobs
from netkeep.operators import  reports, settlement

WRITERS = {
    "dedupe_activity": reports.DEDUPE_ACTIVITY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_writers_match_reference_sql(spark, tables_dir, name):
    cols, rows = duck_rows(tables_dir, WRITERS[name])
    assert_same_bag(getattr(jobs, name)(spark, tables_dir), cols, rows)


def test_rerun_replaces_marts(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = sorted(map(tuple, jobs.build_revenue_marts(spark, d, namespace="rerun_check").collect()))
    second = sorted(map(tuple, jobs.build_revenue_marts(spark, d, namespace="rerun_check").collect()))
    assert first == second
    stored = spark.table("rerun_check.monthly_revenue").count()
    assert stored == dict(first)["monthly_revenue"]


def test_monthly_gross_equals_pnl_gross(spark, data_root):
    d = f"{data_root}/sf0.01"
    pnl = jobs.charge_pnl(spark, d).agg({"gross_charge_amount": "sum"}).first()[0]
    mon = jobs.monthly_revenue(spark, d).agg({"gross_charges": "sum"}).first()[0]
    assert pnl == mon


def test_event_mart_keeps_every_activity_row(spark, data_root):
    d = f"{data_root}/sf0.01"
    n_act = spark.read.parquet(f"{d}/balance_activity.parquet").count()
    ev = jobs.revenue_events(spark, d)
    assert ev.count() == n_act
    orphans = ev.where("is_orphan_activity").count()
    counted = jobs.charge_pnl(spark, d).agg({"event_count": "sum"}).first()[0]
    assert counted + orphans == n_act
