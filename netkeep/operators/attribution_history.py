"""Which tenants and add-ons each charge was attributed to, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LABELS = ("tenant_ids", "addon_types")


def entry_periods(versions: DataFrame) -> DataFrame:
    """(journalentry_id, charge_id, tenant_id, addon_type, since, until): what each entry said in which period.

    At any time an entry counts with its highest version landed by then (of equal versions the
    one with the larger version_id). until is null for what still counts.
    """
    entry = F.struct("version", "version_id", "charge_id", "tenant_id", "addon_type")
    # Versions that land together take effect together.
    landed = versions.groupBy("journalentry_id", F.col("synced_at").alias("since")).agg(F.max(entry).alias("entry"))
    own = Window.partitionBy("journalentry_id").orderBy("since")
    return landed.select(
        "journalentry_id", F.max("entry").over(own).alias("entry"), "since", F.lead("since").over(own).alias("until")
    ).select("journalentry_id", "entry.charge_id", "entry.tenant_id", "entry.addon_type", "since", "until")


def attribution_history(versions: DataFrame) -> DataFrame:
    """(charge_id, valid_from, valid_to, tenant_ids, addon_types): a charge's labels and the period they held.

    Labels are those of journal_summary over the entries that counted in the period, and null
    while no entry did. A charge's periods start when it first had an entry and leave no gap;
    the last has no end. Neither repeated rows nor their order matter. Entries without a charge
    are ignored. The few entries that name one charge are compared within its row.
    """
    period = F.struct("since", "until", "tenant_id", "addon_type")
    charges = entry_periods(versions).where("charge_id is not null").groupBy("charge_id").agg(F.collect_set(period).alias("periods"))
    turns = F.array_sort(F.array_compact(F.array_union(F.transform("periods", lambda p: p["since"]), F.transform("periods", lambda p: p["until"]))))

    def labels(at):
        counting = F.filter("periods", lambda p: (p["since"] <= at) & (p["until"].isNull() | (p["until"] > at)))
        text = lambda field: F.when(
            F.size(counting) > 0, F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.transform(counting, lambda p: p[field])))), ",")
        )
        return F.struct(at.alias("valid_from"), text("tenant_id").alias("tenant_ids"), text("addon_type").alias("addon_types"))

    states = charges.select("charge_id", F.transform(turns, labels).alias("states"))
    same = lambda state, before: state["tenant_ids"].eqNullSafe(before["tenant_ids"]) & state["addon_types"].eqNullSafe(before["addon_types"])
    changes = F.filter("states", lambda state, i: (i == 0) | ~same(state, F.get("states", i - 1)))
    rows = states.select("charge_id", changes.alias("rows")).select("charge_id", "rows", F.posexplode("rows").alias("n", "row"))
    return rows.select("charge_id", "row.valid_from", F.get("rows", F.col("n") + 1)["valid_from"].alias("valid_to"), *[f"row.{c}" for c in _LABELS])
