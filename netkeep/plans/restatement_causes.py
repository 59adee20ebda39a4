"""Why closed months no longer show what was reported when they were closed.

The monthly mart is built four times, each time with one more thing as it is today: first
all as it was known at the close, then with the rows that landed later, then with today's
charge statuses, then with today's journal. What a step changes is the effect of its cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.functions import as_money, month_start, ntz_literal
from netkeep.plans.as_of import landed_by, monthly_build

MEASURES = ("gross_charges", "net_revenue_settled", "net_revenue_in_flight")


def journal_as_of(versions: DataFrame, as_of=None) -> DataFrame:
    """The journal from its entries' versions: each entry as its highest version landed by as_of has it.

    Of equal versions the one with the larger version_id counts. Without as_of all versions do.
    """
    landed = versions if as_of is None else landed_by(versions, as_of)
    last = F.max_by(F.struct("charge_id", "tenant_id", "addon_type"), F.struct("version", "version_id"))
    return landed.groupBy("journalentry_id").agg(last.alias("entry")).select("journalentry_id", "entry.*")


def charges_with_status_as_of(charges: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Charges with the status of their latest change landed by as_of; those without one keep their own."""
    last = F.max_by("charge_status", F.struct("changed_at", "status_change_id"))
    known = landed_by(changes, as_of).groupBy("charge_id").agg(last.alias("_known_status"))
    joined = charges.join(known, "charge_id", "left").withColumn("charge_status", F.coalesce("_known_status", "charge_status"))
    return joined.select(*charges.columns)


def explain_restatements(charges: DataFrame, activity: DataFrame, journal: DataFrame, changes: DataFrame, versions: DataFrame, closed_at) -> DataFrame:
    """Per month closed before closed_at, add-on label and measure: the reported value, what changed it, today's value.

    reported_value and the three effects add up to current_value. A label that a build lacks
    counts as 0 in it.
    """
    old_journal = journal_as_of(versions, closed_at)
    old_status = charges_with_status_as_of(charges, changes, closed_at)
    builds = [
        monthly_build(landed_by(old_status, closed_at), landed_by(activity, closed_at), old_journal),
        monthly_build(old_status, activity, old_journal),
        monthly_build(charges, activity, old_journal),
        monthly_build(charges, activity, journal),
    ]
    values = None
    for n, build in enumerate(builds):
        closed = build.where(F.col("recognized_month") < month_start(ntz_literal(closed_at)))
        measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
        rows = closed.select("recognized_month", "addon_type", F.lit(n).alias("build"), F.inline(measures))
        values = rows if values is None else values.union(rows)
    value = [F.sum(F.when(F.col("build") == n, F.coalesce("value", F.lit(0))).otherwise(0)).alias(f"v{n}") for n in range(len(builds))]
    return values.groupBy("recognized_month", "addon_type", "measure").agg(*value).select(
        "recognized_month", "addon_type", "measure",
        as_money("v0").alias("reported_value"),
        as_money(F.col("v1") - F.col("v0")).alias("late_rows_effect"),
        as_money(F.col("v2") - F.col("v1")).alias("status_effect"),
        as_money(F.col("v3") - F.col("v2")).alias("journal_effect"),
        as_money("v3").alias("current_value"),
    )
