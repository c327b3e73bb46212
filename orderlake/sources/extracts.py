"""Declared schemas and logical keys of the tables exported by the ERP system."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Extract:
    """An exported table. All columns are strings, and the export does not enforce the key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The declared columns as a Spark DDL schema string."""
        return ", ".join(f"{column} string" for column in self.columns)


def _define_extract(name: str, key_cols: str, value_cols: str) -> Extract:
    return Extract(
        name, ("mandt", *key_cols.split(), *value_cols.split()), tuple(key_cols.split())
    )


# Table and column names match the ERP. Column order is client, key columns, then value columns.
EXTRACTS = {
    extract.name: extract
    for extract in (
        _define_extract(
            "vbak", "vbeln", "erdat auart vkorg vtweg spart netwr waerk kunnr bstnk"
        ),
        _define_extract(
            "vbap",
            "vbeln posnr",
            "matnr werks pstyv abgru kwmeng vrkme meins netpr netwr waerk prctr arktx ekgrp",
        ),
        _define_extract("vbep", "vbeln posnr etenr", "edatu wmeng bmeng vrkme meins"),
        _define_extract("mara", "matnr", "meins matkl mtart spart"),
        _define_extract("marc", "matnr werks", "dispo prctr ekgrp dismm"),
        _define_extract("makt", "matnr spras", "maktx"),
        _define_extract("mbew", "matnr bwkey", "verpr stprs bklas vprsv"),
        _define_extract("mvke", "matnr vkorg vtweg", "dwerk vrkme mvgr2"),
        _define_extract("marm", "matnr meinh", "umrez umren"),
        _define_extract("cepc", "prctr datbi kokrs", "datab abtei nprctr spras"),
    )
}

# Order headers, items and schedule lines.
ORDER_TABLES = ("vbak", "vbap", "vbep")
# Materials, plant data, descriptions, valuation, sales data, unit conversions and profit centers.
MASTER_TABLES = ("mara", "marc", "makt", "mbew", "mvke", "marm", "cepc")

# Incremental feeds that follow an extract: order item CDC events and whole order header CSV files.
FEED_SCHEMAS = {
    "vbap_changes": (
        "change_id bigint, change_type string, changed_at timestamp_ntz, "
        f"exported_at timestamp_ntz, {EXTRACTS['vbap'].schema}"
    ),
    "vbak_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
}


def declared_schema(name: str) -> str:
    """Return the DDL schema of an extract or feed."""
    return FEED_SCHEMAS[name] if name in FEED_SCHEMAS else EXTRACTS[name].schema
