"""Keeps the history of charge attributions current as journal entry versions land.

Each micro-batch stores its versions, finds the charges they may concern and writes those
charges' histories anew. Both writes are the batch's own parts (see PartTable), so a batch that
was stopped and runs again leaves the same tables, and versions may land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.operators.attribution_history import attribution_history
from netkeep.streaming.revenue_stream import StreamLayout, run_to_end
from netkeep.streaming.store import PART

HISTORY_COLUMNS = ("charge_id", "valid_from", "valid_to", "tenant_ids", "addon_types")


def latest_histories(parts: DataFrame) -> DataFrame:
    """Each charge's history as the newest part that has the charge tells it.

    A charge that lost its history, because a higher version had landed before the one that
    named it, has a row without valid_from there.
    """
    newest = F.max(PART).over(Window.partitionBy("charge_id"))
    return parts.withColumn("_newest", newest).where((F.col(PART) == F.col("_newest")) & F.col("valid_from").isNotNull()).select(*HISTORY_COLUMNS)


class AttributionStream:
    """The stored versions and histories below one folder."""

    def __init__(self, layout: StreamLayout):
        self.layout = layout
        self.versions, self.histories = layout.table("journal_entry_versions"), layout.table("charge_attribution")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.versions.replace(batch.distinct().withColumn(PART, F.lit(batch_id).cast("long")), [batch_id])
        stored = self.versions.read(spark)
        touched = self.versions.read(spark, [batch_id])
        if touched is None:
            return
        # A new version may also take its entry away from the charges that earlier ones named.
        of_entries = lambda ids: stored.join(ids.select("journalentry_id").distinct(), "journalentry_id", "left_semi")
        charges = of_entries(touched).where("charge_id is not null").select("charge_id").distinct()
        concerned = of_entries(stored.join(charges, "charge_id", "left_semi"))
        fresh = charges.join(attribution_history(concerned), "charge_id", "left").select(*HISTORY_COLUMNS)
        self.histories.replace(fresh.withColumn(PART, F.lit(batch_id).cast("long")), [batch_id])
        self.versions.compact(spark, lambda old: old.drop(PART).distinct(), before=batch_id)
        self.histories.compact(spark, latest_histories, before=batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        parts = self.histories.read(spark)
        return attribution_history(spark.createDataFrame([], S.JOURNAL_VERSIONS)) if parts is None else latest_histories(parts)


def stream_charge_attribution(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process all versions landed since the last run and return the stored history."""
    stream = AttributionStream(StreamLayout(root))
    landed = spark.readStream.schema(S.JOURNAL_VERSIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    run_to_end(
        landed.writeStream.foreachBatch(stream.process)
        .option("checkpointLocation", stream.layout.checkpoint("attribution")).trigger(availableNow=True).start()
    )
    return stream.read(spark)
