"""Payment-driven subscription reactivation on Spark.

When a payment arrives for a subscriber parked on an "insufficient funds"
tariff, decide whether the account can now afford a working tariff, on which
billing period, and produce activation records, batch documents, change sets,
audit events and the next state of the payment queue.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can push filters into the Parquet
scans, prune columns, and plan the account-keyed joins as co-partitioned
shuffles.
"""

from tariffwake.policy import DEFAULT_AS_OF, Policy

__all__ = ["Policy", "DEFAULT_AS_OF"]
