"""Attribution histories against a replay of every moment, in one go and as a stream that is stopped. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import as_bag

from netkeep import schemas as S
from netkeep.operators.attribution_history import attribution_history
from netkeep.streaming import attribution_stream as AS
from netkeep.streaming.store import PartTable


def _rows(seed: int, entries: int = 25) -> list:
    rng, rows = random.Random(seed), []
    for e in range(entries):
        for version in range(1, rng.randint(2, 5)):
            landed = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 9))
            names = rng.choice(["A", "B", "C", "D", None]), rng.choice(["t1", "t2", None]), rng.choice(["payments", "screening", None])
            rows += [(f"v{e}-{version}-{rng.random()}", f"e{e}", max(1, version - rng.randint(0, 1)), *names, landed)] * rng.randint(1, 2)
    return rows


def _replay(rows: list) -> list:
    """Builds the labels afresh at every landing time."""
    history: dict = {}
    for at in sorted({r[6] for r in rows}):
        entries: dict = {}
        for r in sorted((r for r in rows if r[6] <= at), key=lambda r: (r[2], r[0])):
            entries[r[1]] = r
        for charge in {r[3] for r in entries.values()} | set(history):
            named = [r for r in entries.values() if r[3] == charge]
            labels = tuple(",".join(sorted({r[n] for r in named if r[n] is not None})) if named else None for n in (4, 5))
            periods = history.setdefault(charge, [])
            if not periods or periods[-1][1:] != labels:
                periods.append((at, *labels))
    return [
        (charge, p[0], periods[n + 1][0] if n + 1 < len(periods) else None, p[1], p[2])
        for charge, periods in history.items() if charge is not None for n, p in enumerate(periods)
    ]


@pytest.mark.parametrize(("seed", "entries"), [(1, 25), (2, 6), (3, 0)])
def test_history_equals_a_replay(spark, seed, entries):
    rows = _rows(seed, entries)
    assert as_bag(attribution_history(spark.createDataFrame(rows, S.JOURNAL_VERSIONS)).collect()) == as_bag(_replay(rows))


def test_stream_stopped_during_a_write_ends_with_the_same_history(spark, scratch, monkeypatch):
    rows = _rows(4, 12)
    random.Random(0).shuffle(rows)
    land = lambda n, part: spark.createDataFrame(part, S.JOURNAL_VERSIONS).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
    land(0, rows[::3])
    first = AS.stream_charge_attribution(spark, f"{scratch}/landing/*", f"{scratch}/state")
    assert as_bag(first.collect()) == as_bag(_replay(rows[::3]))

    land(1, rows[1::3])
    write = PartTable.replace

    def cut_off(table, df, parts):
        if table.path.endswith("charge_attribution"):
            raise RuntimeError("stopped")
        write(table, df, parts)

    monkeypatch.setattr(PartTable, "replace", cut_off)
    with pytest.raises(Exception, match="stopped"):
        AS.stream_charge_attribution(spark, f"{scratch}/landing/*", f"{scratch}/state")
    monkeypatch.undo()
    land(2, rows[2::3])
    assert as_bag(AS.stream_charge_attribution(spark, f"{scratch}/landing/*", f"{scratch}/state").collect()) == as_bag(_replay(rows))
