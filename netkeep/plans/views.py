"""The staging and attribution relations as SQL views over the landed files.

A view's text names the files' folder, so each query lists it anew and sees what has
landed since. Rows are those of the DataFrame operators of the same names.
"""

from __future__ import annotations

from netkeep import schemas as S
from netkeep.operators import staging
from netkeep.sources.tables import Sources

ENRICH_CHARGES_VIEW = f"""
with entries as (
  select charge_id, array_sort(collect_set(tenant_id)) as tenants, array_sort(collect_set(addon_type)) as addons, count(*) as n
  from {{stage_journal}} where charge_id is not null group by charge_id
)
select charge_id, customer_id, tenant_customer_id, charge_amount, charge_status, charged_at, expected_transfer_amount,
       array_join(tenants, ',') as tenant_ids, array_join(addons, ',') as addon_types, n as journal_entry_count,
       n is not null and cardinality(addons) > 1 as has_multiple_addon_types, n is null as is_unmatched_charge
from {{stage_charges}} left join entries using (charge_id)
where charge_status = '{S.ATTRIBUTED_STATUS}'
"""

# A charge with more than one in this many events is joined apart, so that its events don't meet in one task.
BUSY_SHARE = 500

# Busy charges, at most BUSY_SHARE rows, are sent to the events. Their events and those without
# a charge id then take a join id that matches nothing and differs from event to event.
CLASSIFY_ACTIVITY_VIEW = f"""
with charges as (
  select charge_id, struct(charged_at, charge_amount, expected_transfer_amount, charge_status, tenant_ids, addon_types,
                           has_multiple_addon_types) as charge
  from {{enrich_charges}}
),
busy as (
  select charge_id from {{stage_activity}} where charge_id is not null
  group by charge_id having count(*) * {BUSY_SHARE} > (select count(*) from {{stage_activity}})
),
busy_charges as (select b.charge_id, c.charge from busy b left join charges c on c.charge_id = b.charge_id),
events as (
  select /*+ broadcast(b) */ a.*, b.charge as busy_charge,
         if(a.charge_id is null or b.charge_id is not null, concat(char(0), a.balance_transaction_id), a.charge_id) as join_id
  from {{stage_activity}} a left join busy_charges b on b.charge_id = a.charge_id
),
joined as (select e.*, coalesce(e.busy_charge, c.charge) as charge from events e left join charges c on c.charge_id = e.join_id)
select balance_transaction_id, charge_id, event_at, charge.charged_at, event_type, event_subtype, flow_direction,
       amount, if(flow_direction = 'inflow', amount, -amount) as net_amount, currency, amount_original_currency,
       charge.charge_amount, charge.expected_transfer_amount, charge.charge_status, charge.tenant_ids, charge.addon_types,
       charge.has_multiple_addon_types, is_currency_conversion_failed, charge is null as is_orphan_activity
from joined
"""


def view_texts(tables: Sources) -> dict[str, str]:
    """SQL of each view by name; braces hold the name of an earlier view."""

    def landed(name: str, select: str) -> str:
        columns = ", ".join(f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in S.RAW_SCHEMAS[name])
        return f"with {name} as (select {columns} from parquet.`{tables.path(name)}`) {select}"

    return {
        "stage_charges": landed("charges", staging.STAGE_CHARGES_SQL),
        "stage_activity": landed("balance_activity", staging.STAGE_ACTIVITY_SQL),
        "stage_journal": landed("journal_entries", staging.STAGE_JOURNAL_SQL),
        "enrich_charges": ENRICH_CHARGES_VIEW,
        "classify_activity": CLASSIFY_ACTIVITY_VIEW,
    }
