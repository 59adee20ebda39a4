"""End-to-end builds of the four marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.operators import alerts as A
from netkeep.operators import attribution as AT
from netkeep.operators import monthly as M
from netkeep.operators import revenue as R
from netkeep.operators import staging as ST
from netkeep.sources.catalog import publish_marts
from netkeep.sources.storage import read_table

MARTS = ("revenue_events", "charge_pnl", "monthly_revenue", "quality_alerts")


@dataclass
class Layers:
    """Lazily composed relations of one build, from staging to the marts."""

    charges: DataFrame
    activity: DataFrame
    journal: DataFrame

    def __post_init__(self):
        self.staged_charges = ST.stage_charges(self.charges)
        self.staged_activity = ST.stage_activity(self.activity)
        self.staged_journal = ST.stage_journal(self.journal)
        self.enriched = AT.enrich_charges(self.charges, self.journal)
        self._classified = None

    @property
    def classified(self) -> DataFrame:
        if self._classified is None:
            self._classified = AT.classify_activity(self.staged_activity, self.enriched)
        return self._classified

    @property
    def events(self) -> DataFrame:
        return R.revenue_events(self.classified)

    @property
    def pnl(self) -> DataFrame:
        return R.charge_pnl(self.staged_activity, self.enriched)

    @property
    def orphans(self) -> DataFrame:
        return AT.orphan_events(self.activity, self.charges)

    @property
    def monthly(self) -> DataFrame:
        return M.monthly_revenue(self.pnl, M.orphan_sums(self.activity, self.charges))

    @property
    def alerts(self) -> DataFrame:
        return A.quality_alerts(self.events, self.pnl, self.enriched, orphans=self.orphans)


def build_and_publish_marts(
    spark: SparkSession, charges: DataFrame, activity: DataFrame, journal: DataFrame, namespace: str, root: str, source: str = ""
) -> DataFrame:
    """Full rebuild: write the event mart, derive the rest from the stored copy, replace all four.

    The event mart has three consumers and the P&L two, so each is written
    once and read back: downstream marts start from stored files, which also
    cuts the lineage an executor loss would otherwise recompute. Returns one row
    per mart: namespace, table_name and row_count.
    """
    layers = Layers(charges, activity, journal)

    def publish(name: str, mart: DataFrame) -> DataFrame:
        counts.append(publish_marts(spark, {name: mart}, namespace, root, source))
        return read_table(spark, namespace, name)

    counts: list[DataFrame] = []
    events = publish("revenue_events", layers.events)
    orphan = F.col("is_orphan_activity")
    pnl = publish("charge_pnl", R.charge_pnl(events.where(~orphan), layers.enriched))
    publish("monthly_revenue", M.monthly_revenue(pnl, M.event_sums(events.where(orphan))))
    publish("quality_alerts", A.quality_alerts(events, pnl, layers.enriched))
    return reduce(DataFrame.unionByName, counts)
