"""How charges and tenants develop over time: status histories and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkeep.functions import month_start, months_between
from netkeep.operators.attribution import succeeded
from netkeep.sources.storage import stored

PENDING = "pending"
_MINUTE = 60_000_000
_HOUR = 3_600_000_000.0


def status_histories(changes: DataFrame) -> DataFrame:
    """(charge_id, path, final_status, duration): each charge's statuses in order, repeats in a row shown once.

    changes may hold the same notice several times. Notices are ordered by changed_at, then
    by status_change_id. duration, in microseconds, runs from the first pending to the last
    change; it is null without a pending, or if the charge is pending still.
    """
    notice = F.struct("changed_at", "status_change_id", "charge_status")
    histories = changes.groupBy("charge_id").agg(F.sort_array(F.collect_set(notice)).alias("all"))
    # Where a run of one status begins.
    runs = F.filter("all", lambda n, i: (i == 0) | (n["charge_status"] != F.get("all", i - 1)["charge_status"]))
    histories = histories.select("charge_id", runs.alias("runs"))
    final = F.element_at("runs", -1)
    began = F.get(F.filter("runs", lambda n: n["charge_status"] == PENDING), F.lit(0))["changed_at"]
    return histories.select(
        "charge_id",
        F.array_join(F.transform("runs", lambda n: n["charge_status"]), ">").alias("path"),
        final["charge_status"].alias("final_status"),
        F.when(final["charge_status"] != PENDING, F.timestamp_diff("MICROSECOND", began, final["changed_at"])).alias("duration"),
    )


def lower_medians(df: DataFrame, keys: list[str], value: str, unit: int) -> DataFrame:
    """keys and median: the value at rank ceil(n/2) among a group's n non-null values, for whole numbers.

    Values are first counted by how often they hold the unit, which shows where the median
    lies; only values of that part are then counted one by one. So a group of any size is
    summed up where its rows are, and never sorted in one task.
    """
    part = F.floor(F.col(value) / unit)
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("group"), F.col(value).alias("value"), part.alias("part"))

    def holding(counts: DataFrame, by: str) -> DataFrame:
        """The row of each group in which the wanted rank falls; rank becomes the rank within it."""
        before = F.sum("n").over(Window.partitionBy("group").orderBy(by)) - F.col("n")
        return counts.withColumn("before", before).where("before < rank and rank <= before + n").withColumn("rank", F.col("rank") - F.col("before"))

    counts = rows.groupBy("group", "part").agg(F.count("*").alias("n"))
    counts = counts.withColumn("rank", F.ceil(F.sum("n").over(Window.partitionBy("group")) / 2))
    where = holding(counts, "part").select(F.struct("group", "part").alias("at"), "rank")
    inside = rows.groupBy(F.struct("group", "part").alias("at"), "value").agg(F.count("*").alias("n")).join(where, "at")
    return holding(inside.select("at.group", "value", "n", "rank"), "value").select("group.*", F.col("value").alias("median"))


def charge_status_transitions(charges: DataFrame, changes: DataFrame) -> DataFrame:
    """Charges per creation month and path through their statuses, with the hours from pending to the final status.

    path and final_status are null for charges without a notice. Notices of unknown charges
    don't count.
    """
    keys = ["created_month", "path", "final_status"]
    months = charges.select("charge_id", month_start("created_at").alias("created_month"))
    moved = stored(months.join(status_histories(changes), "charge_id", "left").drop("charge_id"), "status_histories")
    groups = moved.groupBy(*keys).agg(
        F.count("*").alias("charge_count"), F.sum("duration").alias("total"), F.count("duration").alias("n"), F.max("duration").alias("longest")
    )
    medians = lower_medians(moved, keys, "duration", _MINUTE)
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    hours = lambda c: (F.col(c) / F.lit(_HOUR))
    return groups.alias("g").join(medians.alias("m"), same, "left").select(
        *[f"g.{k}" for k in keys], "charge_count",
        F.when(F.col("n") > 0, hours("total") / F.col("n")).alias("avg_hours"), hours("median").alias("median_hours"), hours("longest").alias("max_hours"),
    )


def tenant_addon_retention(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Per add-on and month in which tenants began to collect charges with it: how many still did so months later.

    A tenant is active in a month if a journal entry ties it and the add-on to a succeeded
    charge created then. A null add-on is a value of its own; a tenant may pause and return.
    """
    months = succeeded(charges).select("charge_id", month_start("created_at").alias("month"))
    named = journal.where("tenant_id is not null and charge_id is not null").select("charge_id", "tenant_id", "addon_type")
    active = named.join(months, "charge_id").select("tenant_id", "addon_type", "month").distinct()
    first = F.min("month").over(Window.partitionBy("tenant_id", "addon_type"))
    cohorts = active.withColumn("cohort_month", first).groupBy(
        "addon_type", "cohort_month", months_between("cohort_month", "month").cast("long").alias("months_since")
    ).agg(F.count("*").alias("active_tenants"))
    # Every tenant of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_tenants"))).over(Window.partitionBy("addon_type", "cohort_month"))
    return cohorts.withColumn("cohort_size", size).withColumn("retention_rate", F.col("active_tenants") / F.col("cohort_size"))


CHARGE_STATUS_TRANSITIONS_SQL = """
with notices as (select distinct status_change_id, charge_id, charge_status, changed_at from charge_status_changes),
marked as (
  select *, lag(charge_status) over h as before from notices window h as (partition by charge_id order by changed_at, status_change_id)
),
histories as (
  select charge_id, string_agg(charge_status, '>' order by changed_at, status_change_id) as path,
         last(charge_status order by changed_at, status_change_id) as final_status,
         min(changed_at) filter (where charge_status = 'pending') as began, max(changed_at) as ended
  from marked where before is null or before <> charge_status group by charge_id
),
moved as (
  select date_trunc('month', c.created_at)::timestamp as created_month, h.path, h.final_status,
         case when final_status <> 'pending' then date_diff('microsecond', began, ended) / 3600000000.0 end as hours
  from charges c left join histories h using (charge_id)
)
select created_month, path, final_status, count(*) as charge_count, avg(hours) as avg_hours,
       quantile_disc(hours, 0.5) as median_hours, max(hours) as max_hours
from moved group by all
"""

TENANT_ADDON_RETENTION_SQL = """
with active as (
  select distinct j.tenant_id, j.addon_type, date_trunc('month', c.created_at)::timestamp as month
  from charges c join journal_entries j using (charge_id) where c.charge_status = 'succeeded' and j.tenant_id is not null
),
cohorts as (select *, min(month) over (partition by tenant_id, addon_type) as cohort_month from active),
sizes as (select addon_type, cohort_month, count(distinct tenant_id) as cohort_size from cohorts group by all)
select c.addon_type, c.cohort_month, date_diff('month', c.cohort_month, c.month) as months_since, count(*) as active_tenants,
       s.cohort_size, count(*) / s.cohort_size as retention_rate
from cohorts c join sizes s on s.cohort_month = c.cohort_month and s.addon_type is not distinct from c.addon_type
group by c.addon_type, c.cohort_month, c.month, s.cohort_size
"""
