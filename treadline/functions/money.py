"""Exact decimal arithmetic for monetary amounts, and order pricing rules."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from treadline.sources.schemas import MONEY, MONEY_TOTAL

ORDER_AMOUNTS = ["subtotal", "discount", "tax", "shipping", "total"]


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to the nearest cent, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


@dataclass(frozen=True)
class PriceRules:
    """Discount, tax and shipping applied to an order's subtotal. The defaults are the seller's standard terms."""

    discount_rate: Decimal = Decimal("0.05")
    tax_rate: Decimal = Decimal("0.07")
    shipping: Decimal = Decimal("9.99")

    def discount(self, subtotal: Column) -> Column:
        return round_to_cents(subtotal * lit(self.discount_rate))

    def tax(self, subtotal: Column) -> Column:
        return round_to_cents((subtotal - self.discount(subtotal)) * lit(self.tax_rate))

    def amounts(self, subtotal: Column) -> dict[str, Column]:
        """Return the five order header amounts by name. If the subtotal is null, all but shipping are null."""
        net = subtotal - self.discount(subtotal)
        total = round_to_cents(net * lit(1 + self.tax_rate) + lit(self.shipping))
        amounts = (
            subtotal,
            self.discount(subtotal),
            self.tax(subtotal),
            lit(self.shipping),
            total,
        )
        return {
            name: amount.cast(MONEY) for name, amount in zip(ORDER_AMOUNTS, amounts)
        }


STANDARD_PRICES = PriceRules()
