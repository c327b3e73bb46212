"""Mappings from ERP source columns to business names and types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from orderlake.functions.parsing import parse_compact_date, parse_decimal

# Decimal scale for each kind of numeric field.
MONEY, QUANTITY, PRICE, RATIO_TERM = 2, 3, 4, 6


@dataclass(frozen=True)
class TextField:
    """A string column, with empty strings converted to null."""

    source: str

    def value(self) -> Column:
        return expr(f"nullif({self.source}, '')")


@dataclass(frozen=True)
class DateField:
    """A column parsed as a `yyyyMMdd` date."""

    source: str

    def value(self) -> Column:
        return parse_compact_date(col(self.source))


@dataclass(frozen=True)
class DecimalField:
    """A column parsed as a decimal with the given scale."""

    source: str
    scale: int

    def value(self) -> Column:
        return parse_decimal(col(self.source), self.scale)


# For each extract, maps output column names to their ERP source columns.
FIELDS: dict[str, dict[str, TextField | DateField | DecimalField]] = {
    "vbak": {
        "order_number": TextField("vbeln"),
        "order_date": DateField("erdat"),
        "order_type": TextField("auart"),
        "sales_org": TextField("vkorg"),
        "distribution_channel": TextField("vtweg"),
        "division": TextField("spart"),
        "header_net_value": DecimalField("netwr", MONEY),
        "currency": TextField("waerk"),
        "customer_number": TextField("kunnr"),
        "customer_po": TextField("bstnk"),
    },
    "vbap": {
        "order_number": TextField("vbeln"),
        "order_item": TextField("posnr"),
        "material_number": TextField("matnr"),
        "plant": TextField("werks"),
        "item_category": TextField("pstyv"),
        "order_qty": DecimalField("kwmeng", QUANTITY),
        "sales_uom_vbap": TextField("vrkme"),
        "item_base_uom": TextField("meins"),
        "net_price": DecimalField("netpr", MONEY),
        "net_value": DecimalField("netwr", MONEY),
        "item_currency": TextField("waerk"),
        "profit_center": TextField("prctr"),
        "item_description": TextField("arktx"),
        "purchasing_group": TextField("ekgrp"),
    },
    "vbep": {
        "order_number": TextField("vbeln"),
        "order_item": TextField("posnr"),
        "schedule_line": TextField("etenr"),
        "delivery_date": DateField("edatu"),
        "scheduled_qty": DecimalField("wmeng", QUANTITY),
        "confirmed_qty": DecimalField("bmeng", QUANTITY),
        "sales_uom": TextField("vrkme"),
        "line_base_uom": TextField("meins"),
    },
    "mara": {
        "material_number": TextField("matnr"),
        "base_uom": TextField("meins"),
        "material_group": TextField("matkl"),
        "material_type": TextField("mtart"),
    },
    "marc": {
        "material_number": TextField("matnr"),
        "plant": TextField("werks"),
        "mrp_controller": TextField("dispo"),
        "profit_center": TextField("prctr"),
        "purchasing_group": TextField("ekgrp"),
        "mrp_type": TextField("dismm"),
    },
    "makt": {
        "material_number": TextField("matnr"),
        "material_description": TextField("maktx"),
    },
    "mbew": {
        "material_number": TextField("matnr"),
        "plant": TextField("bwkey"),
        "moving_avg_price": DecimalField("verpr", PRICE),
        "standard_price": DecimalField("stprs", PRICE),
        "valuation_class": TextField("bklas"),
        "price_control": TextField("vprsv"),
    },
    "mvke": {
        "material_number": TextField("matnr"),
        "plant": TextField("dwerk"),
        "sales_uom": TextField("vrkme"),
    },
    "marm": {
        "material_number": TextField("matnr"),
        "alt_uom": TextField("meinh"),
        "numerator": DecimalField("umrez", RATIO_TERM),
        "denominator": DecimalField("umren", RATIO_TERM),
    },
    "cepc": {
        "profit_center": TextField("prctr"),
        "segment_profit_center": TextField("nprctr"),
        "department": TextField("abtei"),
        "valid_from": DateField("datab"),
        "valid_to": DateField("datbi"),
    },
}


def fields(table_name: str, *field_names: str) -> list[Column]:
    """Return typed column expressions for the given fields of an extract (all by default)."""
    return [
        FIELDS[table_name][name].value().alias(name)
        for name in field_names or FIELDS[table_name]
    ]


def conform(df: DataFrame, table_name: str, *field_names: str) -> DataFrame:
    """Rename and cast the columns of a raw extract to their business names and types.

    Filter on the raw columns before calling this, so predicates can be pushed down to the file scan.
    """
    return df.select(*fields(table_name, *field_names))
