"""Declared schemas of the landed tables and the project's vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed tables as the loader writes them (loader columns included).
CHARGES = _struct(
    ("charge_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("tenant_customer_id", T.StringType()),
    ("charge_amount", MONEY),
    ("charge_status", T.StringType()),
    ("created_at", TS),
    ("journalentry_id", T.StringType()),
    ("expected_transfer_amount", MONEY),
    ("synced_at", TS),
)

ACTIVITY = _struct(
    ("balance_transaction_id", T.StringType()),
    ("charge_id", T.StringType()),
    ("event_at", TS),
    ("event_type", T.StringType()),
    ("event_subtype", T.StringType()),
    ("amount", MONEY),
    ("flow_direction", T.StringType()),
    ("currency", T.StringType()),
    ("amount_original_currency", T.DoubleType()),
    ("description", T.StringType()),
    ("synced_at", TS),
)

JOURNAL = _struct(
    ("journalentry_id", T.StringType()),
    ("charge_id", T.StringType()),
    ("tenant_id", T.StringType()),
    ("addon_type", T.StringType()),
)

STATUS_CHANGES = _struct(
    ("status_change_id", T.StringType()),
    ("charge_id", T.StringType()),
    ("charge_status", T.StringType()),
    ("changed_at", TS),
    ("synced_at", TS),
)

JOURNAL_VERSIONS = _struct(
    ("version_id", T.StringType()),
    ("journalentry_id", T.StringType()),
    ("version", T.LongType()),
    ("charge_id", T.StringType()),
    ("tenant_id", T.StringType()),
    ("addon_type", T.StringType()),
    ("synced_at", TS),
)

# Source schema of the activity table: what the revenue models consume.
# Loader columns (description, synced_at) are not part of it.
ACTIVITY_SOURCE = T.StructType([f for f in ACTIVITY.fields if f.name not in ("description", "synced_at")])
CHARGES_SOURCE = T.StructType([f for f in CHARGES.fields if f.name != "synced_at"])
JOURNAL_SOURCE = JOURNAL

RAW_SCHEMAS = {
    "charges": CHARGES,
    "balance_activity": ACTIVITY,
    "journal_entries": JOURNAL,
    "charge_status_changes": STATUS_CHANGES,
    "journal_entry_versions": JOURNAL_VERSIONS,
}
SOURCE_SCHEMAS = {
    "charges": CHARGES_SOURCE,
    "balance_activity": ACTIVITY_SOURCE,
    "journal_entries": JOURNAL_SOURCE,
}

# Accepted vocabularies of the enumerated columns.
CHARGE_STATUSES = ("succeeded", "failed", "pending", "refunded", "disputed")
EVENT_TYPES = ("charge", "fee", "transfer", "refund", "dispute", "reversal")
FLOW_DIRECTIONS = ("inflow", "outflow")
EVENT_SUBTYPES = ("charge", "processing_fee", "interchange", "connect_transfer", "dispute_fee", "refund", "reversal")
ADDON_TYPES = ("payments", "screening")

# Only charges with this status are attributed revenue.
ATTRIBUTED_STATUS = "succeeded"
# Currency that amounts are booked in.
BASE_CURRENCY = "USD"
# The subtype whose events are money flowing in; every other subtype flows out.
INFLOW_SUBTYPE = "charge"
# The subtype that settles a charge.
TRANSFER_SUBTYPE = "connect_transfer"

# Cost subtypes subtracted from gross, in reporting order, with their column names.
COST_COMPONENTS = (
    ("connect_transfer", "connect_transfer_amount"),
    ("processing_fee", "processing_fee_amount"),
    ("interchange", "interchange_fee_amount"),
    ("dispute_fee", "dispute_fee_amount"),
    ("refund", "refund_amount"),
    ("reversal", "reversal_amount"),
)

# Revenue category per event subtype; subtypes not listed (and null) are 'other'.
REVENUE_CATEGORIES = (
    ("charge", "gross_charge"),
    ("interchange", "interchange_fee"),
    ("processing_fee", "processing_fee"),
    ("connect_transfer", "connect_transfer"),
    ("dispute_fee", "dispute_fee"),
    ("refund", "refund"),
    ("reversal", "reversal"),
)
OTHER_CATEGORY = "other"

# Label of the monthly bucket that holds events no succeeded charge claims.
UNATTRIBUTED = "unattributed"
