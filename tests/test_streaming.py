"""Streaming maintenance of the marts equals a full rebuild, across restarts and late charges.

All rows are made up for the test: charge B lands only after its events,
charge A's transfer lands a month late, one event has no charge id, one
delivery is repeated, and C is a failed charge.
"""

from __future__ import annotations

from helpers import as_bag, charge, event, frames, journal

from netkeep.plans.marts import Layers
from netkeep.sources.storage import new_version
from netkeep.sources.tables import Sources
from netkeep.streaming import revenue_stream as RS
from netkeep.streaming.store import PartTable

CHARGES_EARLY = [
    charge("A", "2024-01-10 09:00", 100, 70),
    charge("C", "2024-01-12 09:00", 40, 28, status="failed"),
]
CHARGES_LATE = [charge("B", "2024-01-20 09:00", 60, None, synced_at="2024-02-20 00:00")]
JOURNAL = [journal("j1", "A", "t1", "payments"), journal("j2", "B", "t2", "screening"), journal("j3", "B", "t2", "payments")]
WAVES = [
    [
        event("a0", "A", "2024-01-10 09:00", "charge", 100),
        event("b0", "B", "2024-01-20 09:00", "charge", 60),
        event("c0", "C", "2024-01-12 09:00", "charge", 40),
        event("x0", None, "2024-01-15 09:00", "processing_fee", 2),
    ],
    [
        event("b1", "B", "2024-01-25 09:00", "processing_fee", 1.8),
        event("b1", "B", "2024-01-25 09:00", "processing_fee", 1.8),
    ],
    [
        event("a1", "A", "2024-02-15 09:00", "connect_transfer", 70, synced_at="2024-03-01 00:00"),
        event("a2", "A", "2024-03-02 09:00", "refund", 5),
    ],
]


def _land(spark, landing, i, rows):
    _, act, _ = frames(spark, [], rows, [])
    act.coalesce(1).write.parquet(f"{landing}/{i:04d}")


def _write_table(df, path, mode):
    df.coalesce(1).write.mode(mode).parquet(path)


def test_streams_match_full_rebuild(spark, scratch):
    tables, landing, root = f"{scratch}/tables", f"{scratch}/landing", f"{scratch}/state"
    ch_early, _, jr = frames(spark, CHARGES_EARLY, [], JOURNAL)
    _write_table(ch_early, f"{tables}/charges.parquet", "errorifexists")
    _write_table(jr, f"{tables}/journal_entries.parquet", "errorifexists")

    # First run: two waves land while B is still missing, so B's events are orphans.
    _land(spark, landing, 0, WAVES[0])
    _land(spark, landing, 1, WAVES[1])
    first = RS.stream_revenue_events(spark, f"{landing}/*", tables, root)
    assert {r["balance_transaction_id"] for r in first.where("is_orphan_activity").collect()} == {"b0", "b1", "c0", "x0"}
    RS.stream_charge_state(spark, f"{landing}/*", tables, root)

    # B lands and the last wave arrives; both streams resume from their checkpoints.
    ch_late, _, _ = frames(spark, CHARGES_LATE, [], [])
    _write_table(ch_late, f"{tables}/charges.parquet", "append")
    _land(spark, landing, 2, WAVES[2])
    events = RS.stream_revenue_events(spark, f"{landing}/*", tables, root)
    state = RS.stream_charge_state(spark, f"{landing}/*", tables, root)
    alerts = RS.stream_quality_alerts(spark, f"{landing}/*", tables, root)

    full = Layers(*frames(spark, CHARGES_EARLY + CHARGES_LATE, [r for w in WAVES for r in w], JOURNAL))
    assert as_bag(events.collect()) == as_bag(full.events.collect())
    assert as_bag(state.monthly(spark).collect()) == as_bag(full.monthly.collect())
    assert as_bag(state.settlement(spark).collect()) == as_bag(
        full.pnl.select("charge_id", "is_settled", "days_to_first_transfer").collect()
    )
    assert as_bag(alerts.drop("description").collect()) == as_bag(full.alerts.drop("description").collect())

    # B's events now carry its context; A is settled, so no pending alert remains for it.
    b = {r["balance_transaction_id"]: r for r in events.collect() if r["charge_id"] == "B"}
    assert all(not r["is_orphan_activity"] and r["addon_types"] == "payments,screening" for r in b.values())
    assert not [r for r in alerts.collect() if r["alert_type"] == "pending_settlement" and r["charge_id"] == "A"]

    # A run with nothing new leaves the stored marts as they are.
    again = RS.stream_revenue_events(spark, f"{landing}/*", tables, root)
    assert as_bag(again.collect()) == as_bag(events.collect())


def test_a_stop_during_any_write_leaves_the_result_of_a_full_rebuild(spark, scratch, monkeypatch):
    tables = f"{scratch}/tables"
    ch_early, _, jr = frames(spark, CHARGES_EARLY, [], JOURNAL)
    _write_table(ch_early, f"{tables}/charges.parquet", "errorifexists")
    _write_table(jr, f"{tables}/journal_entries.parquet", "errorifexists")
    layout, sources, whole, stopped = RS.StreamLayout(f"{scratch}/state"), Sources(tables), PartTable.replace, set()

    class Stopped(Exception):
        pass

    def cut_off(table, df, parts):
        """In the second batch, each table's first write stops after its files, before they are listed."""
        if step == 1 and table.path not in stopped:
            stopped.add(table.path)
            df.limit(1).write.parquet(f"{table.path}/{new_version()}")
            raise Stopped
        whole(table, df, parts)

    monkeypatch.setattr(PartTable, "replace", cut_off)
    for step, rows in enumerate([WAVES[0] + WAVES[1], WAVES[2]]):
        if step == 1:
            _write_table(frames(spark, CHARGES_LATE, [], [])[0], f"{tables}/charges.parquet", "append")
        for stream in (RS.EventMartStream(layout, sources), RS.ChargeStateStream(layout, sources)):
            while True:
                try:
                    stream.process(frames(spark, [], rows, [])[1], step)
                    break
                except Stopped:
                    pass
    assert len(stopped) == 7
    full = Layers(*frames(spark, CHARGES_EARLY + CHARGES_LATE, [r for w in WAVES for r in w], JOURNAL))
    assert as_bag(RS.EventMartStream(layout, sources).read(spark).collect()) == as_bag(full.events.collect())
    state = RS.ChargeStateStream(layout, sources)
    assert as_bag(state.monthly(spark).collect()) == as_bag(full.monthly.collect())
    # A batch that runs once more, and merging its sums with others, change nothing.
    monkeypatch.setattr(PartTable, "replace", whole)
    state.process(frames(spark, [], WAVES[2], [])[1], 1)
    state.sums.compact(spark, RS.merge_months, before=2, most=1)
    assert as_bag(state.pnl(spark).collect()) == as_bag(full.pnl.collect())


def test_charges_are_compared_once_per_run_however_many_batches_land(spark, scratch, monkeypatch):
    tables, landing, compared, compare = f"{scratch}/tables", f"{scratch}/landing", [], RS.changed_context
    charges, _, entries = frames(spark, CHARGES_EARLY, [], JOURNAL)
    _write_table(charges, f"{tables}/charges.parquet", "errorifexists")
    _write_table(entries, f"{tables}/journal_entries.parquet", "errorifexists")
    for i, rows in enumerate(WAVES):
        _land(spark, landing, i, rows)
    monkeypatch.setattr(RS, "changed_context", lambda *args: compared.append(args) or compare(*args))
    # A stopped run stored the first batch but did not bring it into the mart.
    state = RS.ChargeStateStream(RS.StreamLayout(f"{scratch}/state"), Sources(tables))
    state.take(frames(spark, [], WAVES[0], [])[1], 0)
    monthly = RS.stream_monthly_revenue(spark, f"{landing}/*", tables, f"{scratch}/state")
    assert len(compared) == 1
    full = Layers(*frames(spark, CHARGES_EARLY, [r for w in WAVES for r in w], JOURNAL))
    assert as_bag(monthly.collect()) == as_bag(full.monthly.collect())


def test_alerts_join_charges_and_journal_once_per_run(spark, scratch, monkeypatch):
    tables, landing, joined, join = f"{scratch}/tables", f"{scratch}/landing", [], RS.AT.enrich_charges
    charges, _, entries = frames(spark, CHARGES_EARLY + CHARGES_LATE, [], JOURNAL)
    _write_table(charges, f"{tables}/charges.parquet", "errorifexists")
    _write_table(entries, f"{tables}/journal_entries.parquet", "errorifexists")
    monkeypatch.setattr(RS.AT, "enrich_charges", lambda *args: joined.append(args) or join(*args))
    for runs, waves in enumerate((WAVES[:2], WAVES[2:]), 1):
        for i, rows in enumerate(waves):
            _land(spark, landing, 10 * runs + i, rows)
        alerts = RS.stream_quality_alerts(spark, f"{landing}/*", tables, f"{scratch}/state")
        assert len(joined) == runs
    monkeypatch.undo()
    full = Layers(*frames(spark, CHARGES_EARLY + CHARGES_LATE, [r for w in WAVES for r in w], JOURNAL))
    assert as_bag(alerts.drop("description").collect()) == as_bag(full.alerts.drop("description").collect())
