"""Stored tables, source types and CSV loads fail early or return exactly what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import as_bag, charge, event, frames, journal, write_tables

from netkeep import jobs
from netkeep.sources.csv import export_csv, read_exported_csv, read_typed_csv
from netkeep.sources.storage import read_table, replace_table, shared_root
from netkeep.sources.tables import SchemaMismatch, conform


def test_replaced_table_has_only_the_new_columns_and_rows(spark):
    root = shared_root(spark)
    replace_table(spark, spark.createDataFrame([(1,)], "a int"), "replaced", "t", root)
    replace_table(spark, spark.createDataFrame([("x", 2.5), ("y", None)], "b string, c double"), "replaced", "t", root)
    stored = read_table(spark, "replaced", "t")
    assert stored.columns == ["b", "c"]
    assert sorted(map(tuple, stored.collect())) == [("x", 2.5), ("y", None)]


@pytest.mark.parametrize("made", ["external csv", "managed csv", "managed parquet", "partitioned", "view"])
def test_any_table_of_the_name_is_replaced_and_loses_no_files(spark, scratch, made):
    root, ns = shared_root(spark), "replaced_formats"
    spark.sql(f"create database if not exists {ns}")
    name = f"{ns}.t_{made.replace(' ', '_')}"
    old = spark.createDataFrame([(1, "old")], "a int, b string")
    if made == "view":
        spark.sql(f"create or replace view {name} as select 1 as a, 'old' as b")
    else:
        writer = old.write.format("csv" if "csv" in made else "parquet")
        writer = writer.option("path", f"{scratch}/old") if "external" in made or made == "partitioned" else writer
        (writer.partitionBy("b") if made == "partitioned" else writer).saveAsTable(name)
    for value in ("new", "newer"):
        replace_table(spark, spark.createDataFrame([(2, value)], "a int, b string"), ns, name.split(".")[1], root)
        assert [tuple(r) for r in spark.newSession().table(name).collect()] == [(2, value)]
    if "managed" in made or made == "view":
        aside = [t.name for t in spark.catalog.listTables(ns) if t.name.startswith(name.split(".")[1] + "_2")]
        assert [tuple(r) for r in spark.table(f"{ns}.{aside[0]}").collect()] == [(1, "old")]
    else:
        assert spark.read.format("csv" if "csv" in made else "parquet").load(f"{scratch}/old").count() == 1


def test_readers_of_an_export_find_the_newest(spark, scratch):
    for text in ('a, "quoted"', "", None):
        df = spark.createDataFrame([(text, 1)], "t string, n int")
        export_csv(df, f"{scratch}/out")
        assert [tuple(r) for r in read_exported_csv(spark, f"{scratch}/out", df.schema).collect()] == [(text, 1)]


@pytest.mark.parametrize(
    "given, wanted", [("double", "decimal(18,2)"), ("bigint", "string"), ("timestamp", "timestamp_ntz"), ("decimal(18,4)", "decimal(18,2)")]
)
def test_types_that_would_change_values_are_refused(spark, given, wanted):
    df = spark.range(1).select(F.lit(None).cast(given).alias("v"))
    with pytest.raises(SchemaMismatch):
        conform(df, T.StructType.fromDDL(f"v {wanted}"))


def test_lossless_widening_is_accepted(spark):
    df = spark.createDataFrame([(7,)], "n int")
    assert conform(df, T.StructType.fromDDL("n bigint")).first().n == 7


def test_bad_csv_value_fails_the_load_itself(spark, scratch):
    # Deliberately corrupted for the test: the second amount is no number.
    spark.createDataFrame([("1", "2.50"), ("2", "oops")], "id string, amount string").coalesce(1).write.option("header", True).csv(f"{scratch}/in")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|parse"):
        read_typed_csv(spark, f"{scratch}/in", T.StructType.fromDDL("id string, amount decimal(18,2)"))


VIEWS = ("stage_charges", "stage_activity", "stage_journal", "enrich_charges", "classify_activity")


def test_views_show_rows_that_land_later(spark, scratch):
    charges = [charge("A", "2024-03-10 09:00", 100, 70), charge("B", "2024-03-10 09:00", 5, status="failed"), charge("C", "2024-03-11 09:00", 8)]
    activity = [
        event("a", "A", "2024-03-10 09:00", "charge", 100),
        event("f", "A", "2024-03-11 09:00", "processing_fee", None),
        event("b", "B", "2024-03-10 09:00", "charge", 5, currency="EUR", original=None),
        event("n", None, "2024-03-12 09:00", None, 2),
    ]
    entries = [journal("1", "A", "t2", "screening"), journal("2", "A", "t1", "payments"), journal("3", None, "t1", None)]
    tables = write_tables(scratch, *frames(spark, charges, activity, entries))
    counts = dict(map(tuple, jobs.publish_views(spark, tables, "live_views").collect()))
    assert counts == {"stage_charges": 3, "stage_activity": 4, "stage_journal": 3, "enrich_charges": 2, "classify_activity": 4}

    _, late, _ = frames(spark, [], [event("late", "C", "2024-04-01 09:00", "charge", 8)], [])
    late.write.mode("append").parquet(f"{tables}/balance_activity.parquet")
    for name in VIEWS:
        view, query = spark.newSession().table(f"live_views.{name}"), getattr(jobs, name)(spark, tables)
        assert view.dtypes == query.dtypes, name
        assert as_bag(view.collect()) == as_bag(query.collect()), name
    assert spark.table("live_views.classify_activity").count() == 5


def test_event_view_joins_busy_charges_apart(spark, scratch):
    events = [event(f"e{k}", "busy" if k % 2 else f"C{k}", "2024-03-10 09:00", "charge", k) for k in range(1200)] + [event("n", None, "2024-03-10 09:00", "refund", 1)]
    for known in (True, False):
        charges = [charge(f"C{k}", "2024-03-10 09:00", k) for k in range(0, 1200, 4)] + [charge("busy", "2024-03-10 09:00", 9)] * known
        tables = write_tables(f"{scratch}/{known}", *frames(spark, charges, events, [journal("1", "busy", "t", "payments")]))
        jobs.publish_views(spark, tables, "busy_views")
        assert as_bag(spark.table("busy_views.classify_activity").collect()) == as_bag(jobs.classify_activity(spark, tables).collect())


def test_published_marts_hold_the_rows_of_their_queries(spark, data_root):
    tables = f"{data_root}/sf0.001"
    jobs.publish_marts(spark, tables, "stored_marts")
    for name in ("revenue_events", "charge_pnl", "monthly_revenue"):
        assert as_bag(spark.table(f"stored_marts.{name}").collect()) == as_bag(getattr(jobs, name)(spark, tables).collect()), name
    by_label = jobs.query_marts(spark, tables, "select addon_type, count(*) as n from monthly_revenue group by addon_type", "stored_marts")
    assert sum(r.n for r in by_label.collect()) == spark.table("stored_marts.monthly_revenue").count()
