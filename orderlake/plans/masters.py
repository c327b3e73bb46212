"""Master data lookup tables, deduplicated by key so that joins never fan out order lines.

MRP controller, unit, description, price and organisation are joined here, on the smaller master
tables. Enriching order lines then takes two joins, or one if the master data is precomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from orderlake.operators.dedupe import deduplicate_by_key
from orderlake.operators.joins import lookup_join, measured
from orderlake.plans import silver
from orderlake.plans.fields import conform
from orderlake.plans.silver import MATERIAL_KEY, MATERIAL_PLANT_KEY
from orderlake.sources.delivery import TableProvider

RATIO_KEY = ["material_number", "sales_uom"]

ATTRIBUTE_COLUMNS = """
    material_number plant mrp_controller profit_center purchasing_group base_uom
    material_description unit_price valuation_class segment_profit_center department
""".split()


def unique_materials(materials: DataFrame) -> DataFrame:
    """Deduplicate by material and plant, dropping rows where either is null."""
    return deduplicate_by_key(
        materials.dropna(subset=MATERIAL_PLANT_KEY), MATERIAL_PLANT_KEY
    )


def unique_materials_from_extracts(tables: TableProvider) -> DataFrame:
    """Compute `unique_materials(silver.materials(tables))` without join fan-out from duplicates.

    Keeping each table's first row before the joins is equivalent to keeping the first joined row.
    Deduplicating all three tables removes key skew, so regular joins can reuse their shuffles.
    """
    plant_data, general_data, descriptions = silver.conform_material_tables(tables)
    plant_materials = unique_materials(plant_data)
    for lookup_df in (general_data, descriptions):
        plant_materials = plant_materials.join(
            deduplicate_by_key(lookup_df, MATERIAL_KEY), MATERIAL_KEY, "left"
        )
    return plant_materials


def material_groups(mara: DataFrame) -> DataFrame:
    """Return one `material_group` per material. Materials in a group share seasonality and lead times."""
    return deduplicate_by_key(
        conform(mara, "mara", *MATERIAL_KEY, "material_group"), MATERIAL_KEY
    )


def unique_ratios(uom_conversion: DataFrame) -> DataFrame:
    """Keep one ratio per material and sales unit, preferring the smallest numerator, then denominator."""
    return deduplicate_by_key(
        uom_conversion.withColumnRenamed("alt_uom", "sales_uom"), RATIO_KEY
    )


def unique_prices(valuation: DataFrame) -> DataFrame:
    """Return one `unit_price` (always the moving average) and `valuation_class` per material and plant."""
    prices = deduplicate_by_key(valuation.drop("price_control"), MATERIAL_PLANT_KEY)
    return prices.select(
        *MATERIAL_PLANT_KEY,
        col("moving_avg_price").alias("unit_price"),
        "valuation_class",
    )


def with_price(rows: DataFrame, valuation: DataFrame) -> DataFrame:
    """Add the price and the valuation class of each row's material and plant."""
    return lookup_join(rows, unique_prices(valuation), MATERIAL_PLANT_KEY)


def with_organisation(rows: DataFrame, profit_centers: DataFrame) -> DataFrame:
    """Add the `segment_profit_center` and `department` of each row's profit center."""
    organisation = profit_centers.select(
        "profit_center", "segment_profit_center", "department"
    )
    return lookup_join(rows, organisation, ["profit_center"])


def plant_attributes(
    plant_materials: DataFrame, valuation: DataFrame, profit_centers: DataFrame
) -> DataFrame:
    """Enrich deduplicated materials with price and organisation. Unmatched rows get nulls."""
    priced_materials = plant_materials.join(
        unique_prices(valuation), MATERIAL_PLANT_KEY, "left"
    )
    return with_organisation(priced_materials, profit_centers).select(
        *ATTRIBUTE_COLUMNS
    )


def with_unit_ratios(attributes: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add `unit_ratios`, a map from each sales unit of the material to its unique ratio."""
    map_entry = struct("sales_uom", struct("numerator", "denominator"))
    ratio_map = map_from_entries(collect_list(map_entry)).alias("unit_ratios")
    ratios_by_material = (
        ratios.dropna(subset=RATIO_KEY).groupBy(MATERIAL_KEY).agg(ratio_map)
    )
    return attributes.join(ratios_by_material, MATERIAL_KEY, "left")


@dataclass(frozen=True)
class MasterData:
    """Report lookup tables: `attributes` by material and plant, `ratios` by material and sales unit.

    `computed()` returns a copy where `combined` holds both, keyed by material and plant.
    """

    attributes: DataFrame
    ratios: DataFrame
    combined: DataFrame | None = None

    @classmethod
    def from_silver(cls, silver_tables: TableProvider) -> MasterData:
        """Build the lookups from the silver tables."""
        plant_materials = unique_materials(silver_tables["materials"])
        attributes = plant_attributes(
            plant_materials, silver_tables["valuation"], silver_tables["profit_centers"]
        )
        return cls(attributes, unique_ratios(silver_tables["uom_conversion"]))

    @classmethod
    def from_extracts(cls, tables: TableProvider, day: date) -> MasterData:
        """Build the lookups directly from the extracts, using the organisation as of `day`."""
        ratios = unique_ratios(silver.uom_conversion(tables))
        return cls(attributes_from_extracts(tables, day), ratios)

    def at_plants(self, plants: Sequence[str]) -> MasterData:
        """Return the lookups with `attributes` filtered to the given plants."""
        return MasterData(
            self.attributes.filter(col("plant").isin(*plants)), self.ratios
        )

    def computed(self) -> MasterData:
        """Materialize one combined lookup, so order lines shuffle once, or not at all if it is small."""
        return replace(
            self, combined=measured(with_unit_ratios(self.attributes, self.ratios))
        )


def attributes_from_extracts(tables: TableProvider, day: date) -> DataFrame:
    """Build the report's master data attributes, with one row per material and plant."""
    plant_materials = unique_materials_from_extracts(tables)
    return plant_attributes(
        plant_materials, silver.valuation(tables), silver.profit_centers(tables, day)
    )
