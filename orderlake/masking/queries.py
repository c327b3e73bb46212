"""Masking and synthetic order queries over a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import Delivery, ParquetDelivery
from orderlake.sources.extracts import ORDER_TABLES
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import fresh_folder

SYNTHETIC_COLUMNS = """
    order_number order_item schedule_line order_date order_type customer_number sales_org
    material_number plant profit_center sales_uom base_uom order_qty unit_price net_value
    delivery_date
""".split()
