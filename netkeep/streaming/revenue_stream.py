"""Incremental maintenance of the marts as balance activity lands.

Activity is read as a file stream in landing order. Late rows have no bound
(a fee can land weeks after its charge), so there is no watermark: nothing is
dropped, and every run restates exactly what its rows change.

A micro-batch only stores its own rows, so its work grows with them alone. The
charges and the journal, which grow too, are joined once per run, when all that
has landed is stored; every later step of the run reads the joined copy.

Two streaming queries share the landed folder:

* the **event stream** stores each micro-batch's raw rows and then its event-mart
  rows as that batch's parts. When a charge's context changes (it lands, or
  its journal entries change), the batches holding events of that charge are
  recomputed from their stored raw rows, so an event first stored as an orphan
  ends with its charge's context;
* the **charge-state stream** stores each batch's sums per charge and event
  month, which add up over batches and are merged from time to time. From them
  the monthly mart is rewritten for the months the new batches affect (the changed
  charges' months and the orphan months their events leave or join), and
  settlement and charge-level alerts are evaluated.

Progress lives in each query's checkpoint, and all tables are PartTables: a run
may stop during any write, and the batch that runs again leaves the same tables.
Restated rows are written before the context they show, so a change of context is
never noted before the stored rows follow it. Batches that a stopped run stored but
did not bring into the marts are brought in by the next one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkeep import schemas as S
from netkeep.functions import as_money, month_start, sum_when
from netkeep.operators import alerts as A
from netkeep.operators import attribution as AT
from netkeep.operators import monthly as M
from netkeep.operators import revenue as R
from netkeep.operators import staging as ST
from netkeep.sources.storage import stored
from netkeep.sources.tables import Sources
from netkeep.streaming.store import MERGED, PART, PartTable

EVENT_COLUMNS = (
    "balance_transaction_id", "charge_id", "event_at", "charged_at", "event_month", "charge_month",
    "days_since_charge", "event_type", "event_subtype", "flow_direction", "revenue_category", "amount",
    "net_amount", "amount_original_currency", "has_original_currency_amount", "tenant_ids", "addon_types",
    "charge_amount", "expected_transfer_amount", "charge_status", "is_currency_conversion_failed",
    "has_multiple_addon_types", "is_orphan_activity",
)
CONTEXT_COLUMNS = ("charge_id",) + AT.CHARGE_CONTEXT
# Whether the context store held the charge before this batch.
KNOWN_BEFORE = "_known_before"
# When the charge was made, as the context store held it before this batch.
CHARGED_BEFORE = "_charged_before"


@dataclass(frozen=True)
class StreamLayout:
    """Where one pipeline keeps its stored tables and stream checkpoints."""

    root: str

    def table(self, name: str) -> PartTable:
        return PartTable(f"{self.root}/{name}")

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_progress/{stream}"


def activity_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landed activity files as a stream, read with the declared schema."""
    return spark.readStream.schema(S.ACTIVITY).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _months_frame(spark: SparkSession, months: list) -> DataFrame:
    schema = T.StructType([T.StructField("recognized_month", T.TimestampNTZType(), True)])
    return spark.createDataFrame([(m,) for m in months], schema)


def latest_context(log: DataFrame) -> DataFrame:
    """The last context noted for each charge."""
    last = F.max_by(F.struct(*CONTEXT_COLUMNS), PART)
    return log.groupBy("charge_id").agg(last.alias("c")).select("c.*")


def changed_context(spark: SparkSession, noted: PartTable, enriched: DataFrame) -> DataFrame:
    """Charges whose attributed context differs from the one noted last.

    Compared column by column, null-safely; a charge that left the
    succeeded set comes back with null context columns. ``_known_before``
    tells a charge seen for the first time from one whose context changed.
    """
    now, log = enriched.select(*CONTEXT_COLUMNS), noted.read(spark)
    if log is None:
        return now.withColumn(KNOWN_BEFORE, F.lit(False)).withColumn(CHARGED_BEFORE, F.lit(None).cast("timestamp_ntz"))
    # A stored context without a status is one that left the succeeded set: nothing is left to change.
    prev = latest_context(log).where("charge_status is not null").select(*[F.col(c).alias(f"_p_{c}") for c in CONTEXT_COLUMNS])
    j = now.join(prev, F.col("charge_id") == F.col("_p_charge_id"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in CONTEXT_COLUMNS])
    return j.where(~same).select(
        F.coalesce("charge_id", "_p_charge_id").alias("charge_id"),
        *[F.when(F.col("charge_id").isNotNull(), F.col(c)).alias(c) for c in AT.CHARGE_CONTEXT],
        F.col("_p_charge_id").isNotNull().alias(KNOWN_BEFORE),
        F.col("_p_charged_at").alias(CHARGED_BEFORE),
    )


def _note_context(noted: PartTable, changed: DataFrame) -> None:
    noted.add(changed.select(*CONTEXT_COLUMNS))
    # Parts are numbered as they are added, and none is written twice.
    noted.compact(changed.sparkSession, latest_context, before=sys.maxsize)


class EventMartStream:
    """Keeps the event mart equal to a full rebuild as rows and charges land."""

    def __init__(self, layout: StreamLayout, tables: Sources):
        self.tables = tables
        self.layout = layout
        self.landed, self.events = layout.table("landed_activity"), layout.table("revenue_events")
        self.orphan_batches, self.noted = layout.table("orphan_charge_batches"), layout.table("charge_context_events")

    def _enriched(self, spark: SparkSession) -> DataFrame:
        return AT.enrich_charges(self.tables.raw(spark, "charges"), self.tables.raw(spark, "journal_entries"))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's rows; restate brings them into the mart."""
        self.landed.replace(batch.withColumn(PART, F.lit(batch_id).cast("long")), [batch_id])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch, batch_id)
        self.restate(batch.sparkSession, batch_id)

    def restate(self, spark: SparkSession, batch_id: int | None = None, enriched: DataFrame | None = None) -> None:
        """Bring new batches (and batch_id's) into the mart, and stored ones whose charges' context changed."""
        landed = self.landed.read(spark)
        if landed is None:
            return
        enriched = enriched or stored(self._enriched(spark), "enriched_charges")
        changed = stored(changed_context(spark, self.noted, enriched), "context_changes")
        any_changed = not changed.isEmpty()
        # The index is written last, so a batch that it lacks is not wholly in the mart.
        redo = self.landed.parts(spark) - self.orphan_batches.parts(spark) | ({batch_id} if batch_id is not None else set())
        if any_changed:
            # A charge seen for the first time can only have stored events that
            # were orphans, which a small index lists per batch; only a known
            # charge whose context changed needs the landed rows searched.
            first_seen = changed.where(~F.col(KNOWN_BEFORE)).select("charge_id")
            revised = changed.where(F.col(KNOWN_BEFORE)).select("charge_id")
            searched = [(self.orphan_batches.read(spark), first_seen)]
            searched += [] if revised.isEmpty() else [(landed, revised)]
            for rows, charges in searched:
                if rows is not None:
                    hits = rows.select(PART, "charge_id").join(charges, "charge_id", "left_semi")
                    redo |= {r[0] for r in hits.select(PART).distinct().collect()}
        if redo:
            parts = sorted(redo)
            staged = ST.stage_activity(self.landed.read(spark, parts) or landed.limit(0), carry=(PART,))
            self.events.replace(R.revenue_events(AT.classify_activity(staged, enriched, carry=(PART,)), carry=(PART,)), parts)
            events = self.events.read(spark, parts)
            if events is not None:
                # Every batch has a row here, if only one without a charge.
                orphans = F.when(F.col("is_orphan_activity"), F.col("charge_id")).alias("charge_id")
                self.orphan_batches.replace(events.select(orphans, PART).distinct(), parts)
        if any_changed:
            _note_context(self.noted, changed)

    def start(self, spark: SparkSession, landing: str, files_per_batch: int = 1):
        return (
            activity_stream(spark, landing, files_per_batch)
            .writeStream.foreachBatch(self.take)
            .option("checkpointLocation", self.layout.checkpoint("events"))
            .trigger(availableNow=True)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.events.read(spark).select(*EVENT_COLUMNS)


def charge_month_partials(activity: DataFrame) -> DataFrame:
    """Per (charge, event month) partial sums that merge by summing, min and or."""
    s = F.col("event_subtype")
    is_t = s == S.TRANSFER_SUBTYPE
    flag = (F.col("currency") != S.BASE_CURRENCY) & F.col("amount_original_currency").isNull()
    return activity.groupBy("charge_id", month_start("event_at").alias("event_month")).agg(
        *[as_money(sum_when(s == sub, F.col("amount"))).alias(name) for sub, name in S.COST_COMPONENTS],
        F.count_if(is_t).alias("_transfer_events"),
        F.min(F.when(is_t, F.to_date("event_at"))).alias("_first_transfer_date"),
        F.count("balance_transaction_id").alias("event_count"),
        F.bool_or(flag).alias("is_original_currency_amount_missing"),
        as_money(F.sum("amount")).alias("amount_total"),
    )


def _added(keys: list[str], *sums: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up partial sums by keys."""
    return lambda df: df.groupBy(*keys).agg(
        *[as_money(F.sum(c)).alias(c) for c in (*R.COMPONENT_COLUMNS, *sums)],
        F.sum("_transfer_events").alias("_transfer_events"),
        F.min("_first_transfer_date").alias("_first_transfer_date"),
        F.sum("event_count").cast("long").alias("event_count"),
        F.bool_or("is_original_currency_amount_missing").alias("is_original_currency_amount_missing"),
    )


merge_months = _added(["charge_id", "event_month"], "amount_total")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Per-charge totals in the shape ``charge_pnl_from_totals`` expects."""
    return _added(["charge_id"])(partials.where(F.col("charge_id").isNotNull()))


class ChargeStateStream:
    """Sums per charge and month, added up over batches; monthly mart rewritten per affected month."""

    def __init__(self, layout: StreamLayout, tables: Sources):
        self.tables = tables
        self.layout = layout
        self.sums, self.months = layout.table("charge_month_sums"), layout.table("monthly_revenue")
        self.noted = layout.table("charge_context_state")

    def enriched(self, spark: SparkSession) -> DataFrame:
        return AT.enrich_charges(self.tables.raw(spark, "charges"), self.tables.raw(spark, "journal_entries"))

    def charges(self, spark: SparkSession) -> DataFrame:
        """charge_id and charged_at of the succeeded charges, which needs no journal."""
        return AT.succeeded(self.tables.raw(spark, "charges")).select("charge_id", F.col("created_at").alias("charged_at"))

    def monthly_for(self, spark: SparkSession, months: DataFrame, enriched: DataFrame) -> DataFrame:
        """Monthly rows of the given months, recomputed from stored state."""
        st = self.sums.read(spark)
        m = F.broadcast(months)
        enr = enriched.join(m, month_start("charged_at") == F.col("recognized_month"), "left_semi")
        attributed = M.attributed_monthly(R.charge_pnl_from_totals(merge_partials(st), enr))
        orphan_parts = st.join(m, F.col("event_month") == F.col("recognized_month"), "left_semi").join(
            self.charges(spark), "charge_id", "left_anti"
        )
        orphans = M.orphan_monthly_rows(
            orphan_parts.groupBy(F.col("event_month").alias("recognized_month")).agg(
                as_money(F.sum("dispute_fee_amount")).alias("dispute_fees"),
                as_money(F.sum("refund_amount")).alias("refunds"),
                as_money(-F.sum("amount_total")).alias("net_revenue_settled"),
            )
        )
        return attributed.unionByName(orphans)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's sums; restate brings them into the monthly mart."""
        self.sums.replace(charge_month_partials(batch).withColumn(PART, F.lit(batch_id).cast("long")), [batch_id])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch, batch_id)
        self.restate(batch.sparkSession, batch_id)

    def restate(self, spark: SparkSession, batch_id: int | None = None, enriched: DataFrame | None = None) -> None:
        """Rewrite the months that new batches (and batch_id's) or charges with a changed context affect."""
        st = self.sums.read(spark)
        if st is None:
            return
        # The monthly mart is one part, numbered as the last batch that is in it.
        shown = self.months.parts(spark)
        new = {p for p in self.sums.parts(spark) if p > max(shown, default=MERGED) or p == batch_id or not shown}
        enriched = enriched or stored(self.enriched(spark), "enriched_charges")
        changed = stored(changed_context(spark, self.noted, enriched), "context_changes")
        any_changed = not changed.isEmpty()
        month_sets = []
        if any_changed:
            month_sets += [
                st.join(changed.select("charge_id"), "charge_id", "left_semi").select(F.col("event_month").alias("m")),
                changed.select(month_start("charged_at").alias("m")),
                # The month a charge counted in before, which it may have left.
                changed.select(month_start(CHARGED_BEFORE).alias("m")),
            ]
        if new:
            updates = self.sums.read(spark, sorted(new))
            month_sets.append(updates.select(F.col("event_month").alias("m")))
            month_sets.append(self.charges(spark).join(updates, "charge_id", "left_semi").select(month_start("charged_at").alias("m")))
        months = (
            sorted(r[0] for r in reduce(DataFrame.unionByName, month_sets).where(F.col("m").isNotNull()).distinct().collect())
            if month_sets
            else []
        )
        if months:
            mf = _months_frame(spark, months)
            fresh, earlier = self.monthly_for(spark, mf, enriched), self.months.read(spark)
            if earlier is not None:
                fresh = fresh.unionByName(earlier.drop(PART).join(F.broadcast(mf), "recognized_month", "left_anti"))
            last = max({MERGED} | shown | new)
            self.months.replace(fresh.withColumn(PART, F.lit(last).cast("long")), sorted(shown | {last}))
        if any_changed:
            _note_context(self.noted, changed)
        # Without a batch that runs, all stored ones have been committed.
        self.sums.compact(spark, merge_months, before=sys.maxsize if batch_id is None else batch_id)

    def start(self, spark: SparkSession, landing: str, files_per_batch: int = 1):
        return (
            activity_stream(spark, landing, files_per_batch)
            .writeStream.foreachBatch(self.take)
            .option("checkpointLocation", self.layout.checkpoint("state"))
            .trigger(availableNow=True)
            .start()
        )

    def monthly(self, spark: SparkSession) -> DataFrame:
        return M.order_monthly(self.months.read(spark).select(*M.MONTHLY_COLUMNS))

    def settlement(self, spark: SparkSession) -> DataFrame:
        totals = merge_partials(self.sums.read(spark))
        return totals.join(self.charges(spark), "charge_id", "inner").select(
            "charge_id",
            (F.col("_transfer_events") > 0).alias("is_settled"),
            F.datediff("_first_transfer_date", "charged_at").cast("long").alias("days_to_first_transfer"),
        )

    def pnl(self, spark: SparkSession, enriched: DataFrame | None = None) -> DataFrame:
        return R.charge_pnl_from_totals(merge_partials(self.sums.read(spark)), enriched or self.enriched(spark))


def run_to_end(*queries) -> None:
    """Wait for availableNow queries to process everything landed so far; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


def stream_revenue_events(spark: SparkSession, landing: str, tables_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process all landed activity into the stored event mart and return it."""
    lay = StreamLayout(root)
    es = EventMartStream(lay, Sources(tables_dir))
    run_to_end(es.start(spark, landing, files_per_batch))
    es.restate(spark)
    return es.read(spark)


def stream_charge_state(spark: SparkSession, landing: str, tables_dir: str, root: str, files_per_batch: int = 1) -> ChargeStateStream:
    lay = StreamLayout(root)
    cs = ChargeStateStream(lay, Sources(tables_dir))
    run_to_end(cs.start(spark, landing, files_per_batch))
    cs.restate(spark)
    return cs


def stream_monthly_revenue(spark: SparkSession, landing: str, tables_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process all landed activity and return the stored monthly mart."""
    return stream_charge_state(spark, landing, tables_dir, root, files_per_batch).monthly(spark)


def stream_settlement_status(spark: SparkSession, landing: str, tables_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process all landed activity and return settlement per succeeded charge with events."""
    return stream_charge_state(spark, landing, tables_dir, root, files_per_batch).settlement(spark)


def stream_quality_alerts(spark: SparkSession, landing: str, tables_dir: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Process all landed activity and store the alert feed it implies.

    Event rules read the stored event mart, whose rows are restated when
    their charge changes; charge rules read the stored per-charge state, so a
    landed transfer retracts its pending_settlement alert and a landed
    charge retracts its events' orphan alerts. Each run stores the current
    feed as a new version folder of the alert table and returns it.
    """
    lay, tables = StreamLayout(root), Sources(tables_dir)
    es, cs = EventMartStream(lay, tables), ChargeStateStream(lay, tables)
    # The two write different tables, so they take in the landed rows side by side.
    run_to_end(*[stream.start(spark, landing, files_per_batch) for stream in (es, cs)])
    enriched = stored(cs.enriched(spark), "enriched_charges")
    es.restate(spark, enriched=enriched)
    cs.restate(spark, enriched=enriched)
    # Two rules read the charge P&L; charges that neither can name are not kept for them.
    pnl = stored(cs.pnl(spark, enriched).where("has_multiple_addon_types or not is_settled"), "alerted_charges")
    alerts = A.quality_alerts(es.read(spark), pnl, enriched)
    feed = lay.table("quality_alerts")
    feed.replace(alerts.withColumn(PART, F.lit(MERGED).cast("long")), [MERGED])
    current = feed.read(spark)
    return A.order_alerts((alerts if current is None else current).select(*A.ALERT_COLUMNS))
