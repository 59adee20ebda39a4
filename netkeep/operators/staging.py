"""Staging: light, row-preserving clean-up of the three landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.functions import conversion_failed, flow_direction


def stage_charges(charges: DataFrame) -> DataFrame:
    """One row per charge; creation time and creation-time journal id renamed."""
    return charges.select(
        "charge_id",
        "customer_id",
        "tenant_customer_id",
        "charge_amount",
        "charge_status",
        F.col("created_at").alias("charged_at"),
        F.col("journalentry_id").alias("journalentry_id_at_creation"),
        "expected_transfer_amount",
    )


def stage_activity(activity: DataFrame, carry: tuple = ()) -> DataFrame:
    """One row per delivered event; direction recomputed, failed conversion flagged.

    The delivered flow_direction is unreliable and is replaced by the one the
    subtype implies. The conversion flag is three-valued: a null currency with
    a missing original amount gives null, not true. ``carry`` names extra
    columns to pass through unchanged.
    """
    return activity.select(
        "balance_transaction_id",
        "charge_id",
        "event_at",
        "event_type",
        "event_subtype",
        "amount",
        flow_direction("event_subtype").alias("flow_direction"),
        "currency",
        "amount_original_currency",
        conversion_failed("currency", "amount_original_currency").alias("is_currency_conversion_failed"),
        *carry,
    )


def stage_journal(journal: DataFrame) -> DataFrame:
    """Journal entries as delivered: no de-duplication, trimming or case folding."""
    return journal.select("journalentry_id", "charge_id", "tenant_id", "addon_type")


STAGE_CHARGES_SQL = """
select charge_id, customer_id, tenant_customer_id, charge_amount, charge_status,
       created_at as charged_at, journalentry_id as journalentry_id_at_creation,
       expected_transfer_amount
from charges
"""

STAGE_ACTIVITY_SQL = """
select balance_transaction_id, charge_id, event_at, event_type, event_subtype, amount,
       case when event_subtype = 'charge' then 'inflow' else 'outflow' end as flow_direction,
       currency, amount_original_currency,
       (currency <> 'USD' and amount_original_currency is null) as is_currency_conversion_failed
from balance_activity
"""

STAGE_JOURNAL_SQL = """
select journalentry_id, charge_id, tenant_id, addon_type from journal_entries
"""
