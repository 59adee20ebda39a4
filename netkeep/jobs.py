"""Runnable jobs: one function per query, taking (spark, tables_dir).

``tables_dir`` is the folder holding ``charges.parquet``,
``balance_activity.parquet`` and ``journal_entries.parquet``. Each job reads
the tables with their declared schemas and returns a lazy DataFrame, except
the publishing jobs, which write first and return what they wrote.
Jobs with a time parameter take it from the data itself (see
``data_now`` and ``reporting_cutoff``) unless the caller passes one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep import schemas as S
from netkeep.operators import alerts as A
from netkeep.operators import approx as AP
from netkeep.operators import attribution as AT
from netkeep.operators import checks as C
from netkeep.operators import fees as FE
from netkeep.operators import lifecycle as L
from netkeep.operators import monthly as M
from netkeep.operators import projection as P
from netkeep.operators import reconcile as RC
from netkeep.operators import reports as RP
from netkeep.operators import revenue as R
from netkeep.operators import settlement as SE
from netkeep.operators import staging as ST
from netkeep.plans import as_of as AO
from netkeep.plans.marts import MARTS, Layers, build_and_publish_marts
from netkeep.plans.quarantine import quarantine_sources as _quarantine_sources
from netkeep.plans.restatement_causes import explain_restatements as _explain_restatements
from netkeep.plans.views import view_texts
from netkeep.plans.warehouse import build_warehouse as _build_warehouse
from netkeep.sources import catalog, csv, storage
from netkeep.sources.tables import Sources, scan_source as _scan_source

# Namespace the publishing jobs write to.
MARTS_NAMESPACE = "revenue_marts"


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return Sources(tables_dir).all_raw(spark)


def _layers(spark: SparkSession, tables_dir: str) -> Layers:
    return Layers(*_tables(spark, tables_dir))


def data_now(charges: DataFrame, activity: DataFrame) -> datetime:
    """The latest landing time in the data: the moment the tables describe."""
    return AO.landing_bounds(charges, activity)[1]


def reporting_cutoff(charges: DataFrame, activity: DataFrame) -> datetime:
    """Start of the month before the latest landing: the last closed reporting build."""
    now = data_now(charges, activity)
    year, month = (now.year, now.month - 1) if now.month > 1 else (now.year - 1, 12)
    return datetime(year, month, 1)


# Staging and attribution.


def stage_charges(spark, tables_dir):
    return ST.stage_charges(_tables(spark, tables_dir)[0])


def stage_activity(spark, tables_dir):
    return ST.stage_activity(_tables(spark, tables_dir)[1])


def stage_journal(spark, tables_dir):
    return ST.stage_journal(_tables(spark, tables_dir)[2])


def journal_summary(spark, tables_dir):
    return AT.journal_summary(_tables(spark, tables_dir)[2])


def enrich_charges(spark, tables_dir):
    return _layers(spark, tables_dir).enriched


def classify_activity(spark, tables_dir):
    return _layers(spark, tables_dir).classified


def revenue_events(spark, tables_dir):
    return _layers(spark, tables_dir).events


def orphan_events(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return AT.orphan_events(act, ch)


def unmatched_charges(spark, tables_dir):
    ch, _, j = _tables(spark, tables_dir)
    return AT.unmatched_charges(ch, j)


def attributed_events(spark, tables_dir):
    return R.attributed_events(_layers(spark, tables_dir).events)


def multi_tenant_charges(spark, tables_dir):
    lay = _layers(spark, tables_dir)
    return AT.multi_tenant_charges(lay.enriched, lay.journal)


def journal_reference_mismatch(spark, tables_dir):
    ch, _, j = _tables(spark, tables_dir)
    return AT.journal_reference_mismatch(ch, j)


def orphan_journal_entries(spark, tables_dir):
    ch, _, j = _tables(spark, tables_dir)
    return AT.orphan_journal_entries(j, ch)


# Revenue and P&L.


def cost_components(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return R.cost_components(act, ch)


def settlement_status(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return R.settlement_status(act, ch)


def charge_pnl(spark, tables_dir):
    return _layers(spark, tables_dir).pnl


def attributed_monthly(spark, tables_dir):
    return M.attributed_monthly(_layers(spark, tables_dir).pnl)


def orphan_monthly(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return M.orphan_monthly(M.orphan_sums(act, ch))


def monthly_revenue(spark, tables_dir):
    return M.order_monthly(_layers(spark, tables_dir).monthly)


def monthly_revenue_totals(spark, tables_dir):
    return M.monthly_revenue_totals(_layers(spark, tables_dir).monthly)


def tenant_monthly_revenue(spark, tables_dir):
    return M.tenant_monthly_revenue(_layers(spark, tables_dir).pnl)


def customer_net_revenue(spark, tables_dir):
    lay = _layers(spark, tables_dir)
    pnl = R.charge_pnl_from_totals(R.charge_event_totals(lay.staged_activity), lay.enriched, extra=("customer_id",))
    return M.customer_net_revenue(pnl)


def top_costliest_charges(spark, tables_dir):
    return M.top_costliest_charges(_layers(spark, tables_dir).pnl, k=100)


def top_tenants_by_revenue(spark, tables_dir):
    return M.top_tenants_by_revenue(_layers(spark, tables_dir).pnl, k=20)


# Alerts.


def alert_orphan_activity(spark, tables_dir):
    return A.alert_orphan_activity(_layers(spark, tables_dir).orphans)


def alert_currency_conversion(spark, tables_dir):
    return A.alert_currency_conversion(_layers(spark, tables_dir).events)


def alert_multi_addon(spark, tables_dir):
    return A.alert_multi_addon(_layers(spark, tables_dir).pnl)


def alert_missing_journal(spark, tables_dir):
    return A.alert_missing_journal(_layers(spark, tables_dir).enriched)


def alert_pending_settlement(spark, tables_dir):
    return A.alert_pending_settlement(_layers(spark, tables_dir).pnl)


def quality_alerts(spark, tables_dir, namespace: str = MARTS_NAMESPACE):
    """Build the alert feed, replace the stored alerts table and return it, ordered."""
    lay = _layers(spark, tables_dir)
    catalog.publish_marts(spark, {"quality_alerts": lay.alerts}, namespace, storage.shared_root(spark), tables_dir.rstrip("/"))
    return A.order_alerts(storage.read_table(spark, namespace, "quality_alerts", list(A.ALERT_COLUMNS)))


def alert_counts_monthly(spark, tables_dir):
    lay = _layers(spark, tables_dir)
    return A.alert_counts_monthly(lay.staged_activity, lay.pnl, lay.enriched)


# Checks.


def _raw_by_name(spark, tables_dir) -> dict[str, DataFrame]:
    ch, act, j = _tables(spark, tables_dir)
    return {"charges": ch, "balance_activity": act, "journal_entries": j}


def check_unique(spark, tables_dir):
    return C.check_unique(_raw_by_name(spark, tables_dir))


def check_not_null(spark, tables_dir):
    return C.check_not_null(_raw_by_name(spark, tables_dir))


def check_accepted_values(spark, tables_dir):
    return C.check_accepted_values(_raw_by_name(spark, tables_dir))


def check_freshness(spark, tables_dir, as_of: datetime | None = None):
    ch, act, _ = _tables(spark, tables_dir)
    as_of = as_of or data_now(ch, act)
    return C.check_freshness([("charges", ch, "created_at"), ("balance_activity", act, "event_at")], as_of)


def check_report(spark, tables_dir):
    lay = _layers(spark, tables_dir)
    return C.check_report(
        {
            ("seed", "charges"): lay.charges,
            ("seed", "balance_activity"): lay.activity,
            ("seed", "journal_entries"): lay.journal,
            ("intermediate", "enrich_charges"): lay.enriched,
            ("intermediate", "classify_activity"): lay.classified,
            ("mart", "charge_pnl"): lay.pnl,
        }
    )


# Sources, publishing and export.


def scan_source(spark, tables_dir):
    return _scan_source(spark, tables_dir, "balance_activity")


def publish_views(spark, tables_dir, namespace: str | None = None):
    _tables(spark, tables_dir)  # refuses landed types that the views' casts would change
    return catalog.publish_views(spark, view_texts(Sources(tables_dir)), namespace)


def publish_marts(spark, tables_dir, namespace: str = MARTS_NAMESPACE):
    """Build all marts and replace their stored tables; one row per table."""
    return build_and_publish_marts(spark, *_tables(spark, tables_dir), namespace, storage.shared_root(spark), tables_dir.rstrip("/"))


def stored_marts(spark, tables_dir, namespace: str = MARTS_NAMESPACE) -> dict[str, DataFrame]:
    """The four marts as last published from these tables; they are published first only if they never were."""
    if any(storage.made_from(spark, namespace, mart) != tables_dir.rstrip("/") for mart in MARTS):
        publish_marts(spark, tables_dir, namespace)
    return {mart: storage.read_table(spark, namespace, mart) for mart in MARTS}


def build_revenue_marts(spark, tables_dir, namespace: str = MARTS_NAMESPACE):
    """The full build, reported by mart."""
    return publish_marts(spark, tables_dir, namespace).select(F.col("table_name").alias("mart_name"), "row_count")


def export_csv(spark, tables_dir):
    """Export the alert feed as CSV under the shared folder and read the newest export back."""
    alerts = A.order_alerts(_layers(spark, tables_dir).alerts)
    target = f"{storage.shared_root(spark)}/exports/quality_alerts"
    csv.export_csv(alerts, target)
    return csv.read_exported_csv(spark, target, alerts.schema)


# Analyst query over the stored marts: settled and
# in-flight revenue per calendar year and add-on label. Written in SQL that
# Spark and DuckDB read alike.
QUERY_MARTS_SQL = """
select cast(year(recognized_month) as bigint) as year, addon_type,
       cast(sum(charge_count) as bigint) as charges,
       cast(sum(net_revenue_settled) as decimal(18,2)) as net_revenue_settled,
       cast(sum(net_revenue_in_flight) as decimal(18,2)) as net_revenue_in_flight,
       case when sum(gross_charges_settled) > 0
            then cast(sum(net_revenue_settled) as double) / cast(sum(gross_charges_settled) as double) end
         as net_take_rate_settled
from monthly_revenue
group by year(recognized_month), addon_type
order by year, addon_type nulls last
"""


def query_marts(spark, tables_dir, sql: str = QUERY_MARTS_SQL, namespace: str = MARTS_NAMESPACE):
    """Run an analyst's SQL over the stored marts."""
    stored_marts(spark, tables_dir, namespace)
    return catalog.query(spark, namespace, sql)


def reconcile_published_marts(spark, tables_dir, namespace: str = MARTS_NAMESPACE):
    """Controls over the marts as stored, against each other and the raw activity of today."""
    marts = stored_marts(spark, tables_dir, namespace)
    return RC.reconcile_marts(*[marts[m] for m in MARTS], _tables(spark, tables_dir)[1])


def quarantine_sources(spark, tables_dir, namespace: str = "screened_sources"):
    """Store each raw table as accepted and quarantined rows; returns the quarantined ones with their reasons."""
    return _quarantine_sources(spark, _raw_by_name(spark, tables_dir), namespace, storage.shared_root(spark))


def build_warehouse(spark, tables_dir):
    """Build and check all layers in the schemas staging, intermediate and marts; one row per relation."""
    publish = lambda namespace: publish_marts(spark, tables_dir, namespace)
    return _build_warehouse(spark, view_texts(Sources(tables_dir)), publish)


# Late data.


def monthly_revenue_as_of(spark, tables_dir, as_of: datetime | None = None):
    ch, act, j = _tables(spark, tables_dir)
    as_of = as_of or reporting_cutoff(ch, act)
    return AO.monthly_revenue_as_of(ch, act, j, as_of)


def restate_late_events(spark, tables_dir, cutoff: datetime | None = None):
    ch, act, j = _tables(spark, tables_dir)
    cutoff = cutoff or reporting_cutoff(ch, act)
    before = AO.monthly_revenue_as_of(ch, act, j, cutoff)
    after = Layers(ch, act, j).monthly
    return AO.restate_late_events(before, after)


def restatement_history(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    lo, hi = AO.landing_bounds(ch, act)
    return AO.restatement_history(ch, act, lo, hi)


# Over time.

# The month start up to which costs are projected by default.
PROJECTION_DATE = datetime(2025, 1, 1)


def project_final_costs(spark, tables_dir, as_of: datetime = PROJECTION_DATE):
    ch, act, _ = _tables(spark, tables_dir)
    return P.project_final_costs(act, ch, as_of)


def charge_status_transitions(spark, tables_dir):
    return L.charge_status_transitions(_tables(spark, tables_dir)[0], Sources(tables_dir).raw(spark, "charge_status_changes"))


def tenant_addon_retention(spark, tables_dir):
    ch, _, j = _tables(spark, tables_dir)
    return L.tenant_addon_retention(ch, j)


def reconcile_charge_ledger(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RC.reconcile_charge_ledger(ch, act)


# The last month of the liability roll-forward, the day settlements are forecast from, and the close that restatements are explained for.
LIABILITY_MONTH = datetime(2024, 12, 1)
FORECAST_DATE = datetime(2024, 12, 15)
CLOSED_AT = datetime(2024, 7, 1)


def transfer_liability_rollforward(spark, tables_dir, last_month: datetime = LIABILITY_MONTH):
    ch, act, _ = _tables(spark, tables_dir)
    return SE.transfer_liability_rollforward(ch, act, last_month)


def forecast_settlements(spark, tables_dir, as_of: datetime = FORECAST_DATE, horizon: int = 14):
    ch, act, _ = _tables(spark, tables_dir)
    return SE.forecast_settlements(ch, act, as_of, horizon)


def explain_restatements(spark, tables_dir, closed_at: datetime = CLOSED_AT):
    ch, act, j = _tables(spark, tables_dir)
    sources = Sources(tables_dir)
    return _explain_restatements(ch, act, j, sources.raw(spark, "charge_status_changes"), sources.raw(spark, "journal_entry_versions"), closed_at)


# Reports.


def estimate_fee_schedule(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return FE.estimate_fee_schedule(ch, act)


def addon_revenue_range(spark, tables_dir):
    lay = _layers(spark, tables_dir)
    return M.addon_revenue_range(lay.pnl, lay.journal)


def dispute_exposure_by_tenant(spark, tables_dir):
    ch, act, j = _tables(spark, tables_dir)
    return RP.dispute_exposure_by_tenant(act, _layers(spark, tables_dir).pnl, j)


def attribute_orphans_by_journal(spark, tables_dir):
    ch, act, j = _tables(spark, tables_dir)
    return RP.attribute_orphans_by_journal(act, ch, j)


def cash_flow_by_category(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.cash_flow_by_category(act, ch)


def event_lag_by_subtype(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.event_lag_by_subtype(act, ch)


def sync_delay_profile(spark, tables_dir):
    return RP.sync_delay_profile(_tables(spark, tables_dir)[1])


def unsettled_charge_aging(spark, tables_dir, as_of: datetime | None = None):
    lay = _layers(spark, tables_dir)
    as_of = as_of or data_now(lay.charges, lay.activity)
    return RP.unsettled_charge_aging(lay.pnl, as_of)


def orphan_summary_by_charge(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.orphan_summary_by_charge(act, ch)


def orphan_reasons_monthly(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.orphan_reasons_monthly(act, ch)


def late_cost_exposure(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.late_cost_exposure(act, ch)


def tenant_take_rate_trend(spark, tables_dir):
    return RP.tenant_take_rate_trend(_layers(spark, tables_dir).pnl)


def transfer_variance(spark, tables_dir):
    return RP.transfer_variance(_layers(spark, tables_dir).pnl)


def currency_mix_monthly(spark, tables_dir):
    return RP.currency_mix_monthly(_layers(spark, tables_dir).staged_activity)


def charge_status_monthly(spark, tables_dir):
    return RP.charge_status_monthly(_tables(spark, tables_dir)[0])


def refund_dispute_rates_monthly(spark, tables_dir):
    return RP.refund_dispute_rates_monthly(_layers(spark, tables_dir).pnl)


def connected_account_transfers(spark, tables_dir):
    ch, act, _ = _tables(spark, tables_dir)
    return RP.connected_account_transfers(act, ch)


def dedupe_activity(spark, tables_dir, namespace: str = MARTS_NAMESPACE):
    """De-duplicate re-delivered activity, replace the stored table and return it."""
    deduped = RP.dedupe_activity(_tables(spark, tables_dir)[1])
    catalog.publish_marts(spark, {"balance_activity_deduped": deduped}, namespace, storage.shared_root(spark))
    return storage.read_table(spark, namespace, "balance_activity_deduped", [f.name for f in S.ACTIVITY.fields])


def settlement_lag_histogram(spark, tables_dir):
    return RP.settlement_lag_histogram(_layers(spark, tables_dir).pnl)


def implied_fx_rates_monthly(spark, tables_dir):
    return RP.implied_fx_rates_monthly(_tables(spark, tables_dir)[1])


# Approximate aggregates.


def approx_settlement_lag_percentiles(spark, tables_dir):
    return AP.approx_settlement_lag_percentiles(_layers(spark, tables_dir).pnl)


def approx_charge_amount_quantiles(spark, tables_dir):
    return AP.approx_charge_amount_quantiles(_layers(spark, tables_dir).enriched)


def approx_distinct_tenants_monthly(spark, tables_dir):
    ch, _, j = _tables(spark, tables_dir)
    return AP.approx_distinct_tenants_monthly(ch, j)


def approx_distinct_customers_monthly(spark, tables_dir):
    return AP.approx_distinct_customers_monthly(_tables(spark, tables_dir)[0])


def approx_heavy_charge_ids(spark, tables_dir):
    return AP.approx_heavy_charge_ids(_tables(spark, tables_dir)[1])


# Reference SQL (DuckDB) for the publishing jobs: what they return.


SCAN_SOURCE_SQL = (
    "select balance_transaction_id, charge_id, event_at, event_type, event_subtype, amount, flow_direction, "
    "currency, amount_original_currency from balance_activity"
)
