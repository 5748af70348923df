"""Money expressions: exact decimals throughout, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BALANCE = T.DecimalType(19, 2)
COST = T.DecimalType(38, 10)
MONEY = T.DecimalType(18, 2)


def available_balance(balance: Column, credit: Column) -> Column:
    """Money an account can spend: balance plus credit; NULL if either is NULL."""
    return (balance + credit).cast(BALANCE)


def taxed(base: Column, vat_rate: Column, sale_tax_rate: Column) -> Column:
    """``base × (1 + VAT) × (1 + sales tax)``, exact; the taxes compound."""
    one = F.lit(1)
    return (base * (one + vat_rate) * (one + sale_tax_rate)).cast(COST)


def difference(more: Column, less: Column) -> Column:
    """``more - less`` with all ten decimals, which Spark would cut to nine for operands of full width."""
    return (more.cast("decimal(37,10)") - less.cast("decimal(37,10)")).cast(COST)


def affordable(balance: Column, cost: Column) -> Column:
    """``balance >= cost`` with both present; equality is affordable."""
    return F.coalesce(balance >= cost, F.lit(False))
