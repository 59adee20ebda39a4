"""Payment revenue analytics on Spark.

Builds an event-level revenue ledger, a per-charge profit and loss, a monthly
roll-up and a data-quality alert feed from three landed tables (charges,
balance activity and journal entries), plus distributed data checks,
late-data restatement and incremental streaming maintenance of the marts.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schemas"]
