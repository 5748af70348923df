"""Readers for the billing tables and the shared work folder."""

from tariffwake.sources.tables import BILLING_SCHEMAS, BillingTables, read_billing_table

__all__ = ["BILLING_SCHEMAS", "BillingTables", "read_billing_table"]
