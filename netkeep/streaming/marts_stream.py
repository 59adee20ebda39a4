"""Keeps all four marts current while charges, activity and journal entries land independently.

Charges and journal entry versions are stored as they land. Activity then runs through the
event and charge-state streams, which compare each charge's context with the one they noted
last. So whatever lands later, a charge or a corrected entry, restates the stored rows of the
charges it concerns, and the order of arrival leaves no trace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.operators import alerts as A
from netkeep.plans.marts import MARTS, Layers
from netkeep.sources.storage import stored
from netkeep.streaming.revenue_stream import ChargeStateStream, EventMartStream, StreamLayout, run_to_end
from netkeep.streaming.store import MERGED, PART


def counting_entries(versions: DataFrame) -> DataFrame:
    """Each journal entry as its highest version states it (of equal versions, the larger version_id)."""
    columns = [f.name for f in S.RAW_SCHEMAS["journal_entries"] if f.name != "journalentry_id"]
    last = F.max_by(F.struct(*columns), F.struct("version", "version_id")).alias("last")
    return versions.groupBy("journalentry_id").agg(last).select("journalentry_id", "last.*").select(*S.RAW_SCHEMAS["journal_entries"].names)


@dataclass(frozen=True)
class LandedTables:
    """Charges and journal entries as landed so far; read like the source tables."""

    layout: StreamLayout

    def add(self, feed: str, batch: DataFrame, batch_id: int) -> None:
        table = self.layout.table(f"landed_{feed}")
        table.replace(batch.withColumn(PART, F.lit(batch_id).cast("long")), [batch_id])
        table.compact(batch.sparkSession, lambda old: old.drop(PART).distinct(), before=batch_id)

    def raw(self, spark: SparkSession, name: str) -> DataFrame:
        feed = "journal_entry_versions" if name == "journal_entries" else name
        landed = self.layout.table(f"landed_{feed}").read(spark)
        rows = spark.createDataFrame([], S.RAW_SCHEMAS[feed]) if landed is None else landed.drop(PART)
        return counting_entries(rows) if name == "journal_entries" else rows


class MartsStream:
    """The feeds and the four stored marts below one folder."""

    def __init__(self, root: str):
        self.layout = StreamLayout(root)
        self.tables = LandedTables(self.layout)
        self.events, self.state = EventMartStream(self.layout, self.tables), ChargeStateStream(self.layout, self.tables)

    def _follow(self, spark: SparkSession, feed: str, landing: str, files_per_batch: int, process) -> None:
        landed = spark.readStream.schema(S.RAW_SCHEMAS[feed]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        progress = self.layout.checkpoint(f"marts_{feed}")
        run_to_end(landed.writeStream.foreachBatch(process).option("checkpointLocation", progress).trigger(availableNow=True).start())

    def _add_activity(self, batch: DataFrame, batch_id: int) -> None:
        self.events.take(batch, batch_id)
        self.state.take(batch, batch_id)

    def run(self, spark: SparkSession, landing: str, files_per_batch: int = 1) -> None:
        """Take in all that has landed in the feeds' folders below landing, then store the marts.

        Each feed has its own progress. A run that stops anywhere is made good by the next one.
        """
        for feed in ("charges", "journal_entry_versions"):
            add = lambda batch, batch_id, feed=feed: self.tables.add(feed, batch, batch_id)
            self._follow(spark, feed, f"{landing}/{feed}/*", files_per_batch, add)
        self._follow(spark, "balance_activity", f"{landing}/balance_activity/*", files_per_batch, self._add_activity)
        # All marts show the same context, so it is worked out once.
        enriched = stored(self.state.enriched(spark), "enriched_charges")
        self.events.restate(spark, enriched=enriched)
        self.state.restate(spark, enriched=enriched)
        self._store("charge_pnl", self._pnl(spark, enriched))
        self._store("quality_alerts", A.quality_alerts(self.read(spark, "revenue_events"), self.read(spark, "charge_pnl"), enriched))

    def _pnl(self, spark: SparkSession, enriched: DataFrame) -> DataFrame:
        return self._without_activity(spark).pnl if self.state.sums.read(spark) is None else self.state.pnl(spark, enriched)

    def _store(self, mart: str, rows: DataFrame) -> None:
        self.layout.table(mart).replace(rows.withColumn(PART, F.lit(MERGED).cast("long")), [MERGED])

    def _without_activity(self, spark: SparkSession) -> Layers:
        return Layers(self.tables.raw(spark, "charges"), spark.createDataFrame([], S.ACTIVITY), self.tables.raw(spark, "journal_entries"))

    def read(self, spark: SparkSession, mart: str) -> DataFrame:
        """A stored mart: revenue_events, charge_pnl, monthly_revenue or quality_alerts."""
        like = dict(zip(MARTS, ("events", "pnl", "monthly", "alerts"), strict=True))[mart]
        columns, stored = getattr(self._without_activity(spark), like), self.layout.table(mart).read(spark)
        return columns.limit(0) if stored is None else stored.select(*columns.columns)


def stream_revenue_marts(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process what has landed since the last run into the four stored marts; returns the charge P&L."""
    marts = MartsStream(root)
    marts.run(spark, landing, files_per_batch)
    return marts.read(spark, "charge_pnl")
