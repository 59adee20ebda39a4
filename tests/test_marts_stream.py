"""Four marts kept from three feeds equal a full build, whatever lands when. All rows are made up."""

from __future__ import annotations

import pytest
from helpers import as_bag, charge, event, frames, journal, ts

from netkeep import schemas as S
from netkeep.plans.marts import MARTS, Layers
from netkeep.streaming.marts_stream import MartsStream

CHARGES = [
    charge("A", "2024-01-10 09:00", 100, 70),
    charge("B", "2024-02-20 09:00", 60, 40),
    charge("C", "2024-02-21 09:00", 30, 20),
    charge("F", "2024-01-12 09:00", 40, 28, status="failed"),
]
EVENTS = [
    event("a0", "A", "2024-01-10 09:00", "charge", 100),
    event("a1", "A", "2024-03-02 09:00", "connect_transfer", 70),
    event("b0", "B", "2024-02-20 09:00", "charge", 60),
    event("b1", "B", "2024-02-25 09:00", "processing_fee", 1.8),
    event("b1", "B", "2024-02-25 09:00", "processing_fee", 1.8),
    event("f0", "F", "2024-01-12 09:00", "dispute_fee", 15),
    event("x0", None, "2024-01-15 09:00", "refund", 2),
]


def version(entry, number, charge_id, tenant, addon, tie=""):
    at = ts(f"2024-0{number}-05 00:00")
    return {"version_id": f"{entry}-{number}{tie}", "journalentry_id": entry, "version": number, "charge_id": charge_id,
            "tenant_id": tenant, "addon_type": addon, "synced_at": at}


# The entry of A is corrected twice, that of B moves to C, and two versions of j3 tie.
VERSIONS = [
    version("j1", 1, "A", "t1", "payments"), version("j1", 3, "A", "t1", "screening"), version("j1", 2, "A", "t9", None),
    version("j2", 1, "B", "t2", "payments"), version("j2", 2, "C", "t2", "payments"),
    version("j3", 1, "B", "t3", "payments", "a"), version("j3", 1, "B", "t3", "screening", "b"),
]
ENTRIES = [journal("j1", "A", "t1", "screening"), journal("j2", "C", "t2", "payments"), journal("j3", "B", "t3", "screening")]


@pytest.mark.parametrize("order", ["activity first", "charges first"])
def test_marts_equal_a_full_build_whatever_lands_first(spark, scratch, order):
    marts, landing = MartsStream(f"{scratch}/state"), f"{scratch}/landing"
    early = order == "charges first"
    waves = [
        (CHARGES if early else CHARGES[:1], EVENTS[:1] if early else EVENTS, VERSIONS[3:] if early else VERSIONS[:2]),
        ([] if early else CHARGES[1:], EVENTS[1:] if early else [], VERSIONS[:3] if early else VERSIONS[2:]),
    ]
    for n, (charges, events, versions) in enumerate(waves):
        names = S.JOURNAL_VERSIONS.names
        rows = spark.createDataFrame([tuple(v[c] for c in names) for v in versions], S.JOURNAL_VERSIONS)
        landed = {"charges": frames(spark, charges)[0], "balance_activity": frames(spark, [], events)[1], "journal_entry_versions": rows}
        for feed, df in landed.items():
            df.coalesce(1).write.parquet(f"{landing}/{feed}/{n}")
        marts.run(spark, landing)
    full = Layers(*frames(spark, CHARGES, EVENTS, ENTRIES))
    for mart, expected in zip(MARTS, (full.events, full.pnl, full.monthly, full.alerts), strict=True):
        assert as_bag(marts.read(spark, mart).collect()) == as_bag(expected.collect()), mart
