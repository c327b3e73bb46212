"""Quantity and monetary expressions. Decimal arithmetic keeps 3 times 1/3 at exactly one unit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    try_divide,
    try_multiply,
    when,
)

SAME_UNIT = "same_unit"
RATIO = "ratio"
FALLBACK = "fallback"


@dataclass(frozen=True)
class UnitConversion:
    """Converts a quantity from sales units to whole base units. Fields hold column names."""

    quantity: str = "order_qty"
    sales_uom: str = "sales_uom"
    base_uom: str = "base_uom"
    numerator: str = "numerator"
    denominator: str = "denominator"

    def base_quantity(self) -> Column:
        """Return the base quantity truncated toward zero, skipping conversion without a valid ratio."""
        converted = coalesce(self._by_ratio(), self.quantity)
        return (
            when(self._same_unit(), col(self.quantity))
            .otherwise(converted)
            .cast("bigint")
        )

    def rule(self) -> Column:
        """Return the conversion rule applied: `same_unit`, `ratio` or `fallback`."""
        return (
            when(self._same_unit(), SAME_UNIT)
            .when(self._by_ratio().isNotNull(), RATIO)
            .otherwise(FALLBACK)
        )

    def _same_unit(self) -> Column:
        return col(self.sales_uom) == col(self.base_uom)

    def _by_ratio(self) -> Column:
        # Round to three decimal places before truncation, so 0.9996 counts as one unit.
        ratio = try_divide(self.numerator, self.denominator).try_cast("decimal(38,20)")
        product = try_multiply(self.quantity, ratio).try_cast("decimal(38,6)")
        return product.try_cast("decimal(18,3)")


def line_value(price: Column, quantity: Column) -> Column:
    """Return an order item's value, rounded half to even to two decimal places."""
    return bround(price * quantity, 2).cast("decimal(38,2)")


def demand_value(
    quantity: str = "quantity_base_uom", price: str = "unit_price"
) -> Column:
    """Return the exact product of whole base units and unit price, or null if either is null."""
    return col(quantity).cast("decimal(19,0)") * col(price)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
