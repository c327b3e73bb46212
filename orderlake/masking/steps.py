"""Individual masking rules and synthetic tables, as queries over a directory of Parquet extracts.

These let a privacy officer review each rule's effect before the full dataset is released.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from orderlake.functions.parsing import format_compact_date, parse_compact_date
from orderlake.masking import dictionary, policy, stand_ins
from orderlake.masking.policy import MASTER_POLICY, Unmapped
from orderlake.masking.queries import pseudonym_dictionary
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.delivery import ParquetDelivery

# Inclusive bounds for the order date shift, in weeks.
SHIFT_WEEKS_RANGE = (1, 520)


def order_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequential, zero-padded token to every order and customer."""
    values = dictionary.domain_values(
        ParquetDelivery(spark, data_dir), dictionary.ORDER_SOURCES
    )
    return dictionary.assign_tokens(values)


def tokenized_plant_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the identifiers in the plant material table, leaving other columns unchanged."""
    marc = ParquetDelivery(spark, data_dir)["marc"]
    tokens = pseudonym_dictionary(spark, data_dir)
    return policy.replace_by_tokens(marc, tokens, MASTER_POLICY.tokens)


def hashed_planners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the planner column of the plant material table."""
    return policy.hash_columns(
        ParquetDelivery(spark, data_dir)["marc"], MASTER_POLICY.hashed
    )


def nameless_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the created-by and last-changed-by usernames in the material master."""
    materials = ParquetDelivery(spark, data_dir).whole("mara")
    return policy.clear_columns(materials, MASTER_POLICY.cleared)


def generic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the material number and product name in the material texts with the material's token."""
    descriptions = ParquetDelivery(spark, data_dir).whole("makt")
    tokens = pseudonym_dictionary(spark, data_dir)
    masked = policy.replace_by_tokens(
        descriptions, tokens, MASTER_POLICY.tokens, Unmapped.NULL
    )
    return policy.describe_by_material(masked, MASTER_POLICY.described)


def sample_shift_days(seed: int) -> int:
    """Return a seeded date offset in days, using whole weeks to preserve weekdays and intervals."""
    return 7 * random.Random(f"shift:{seed}").randint(*SHIFT_WEEKS_RANGE)


def shifted_order_dates(
    spark: SparkSession, data_dir: str, seed: int = stand_ins.DEFAULT_SEED
) -> DataFrame:
    """Shift all order dates by a random number of weeks; a secret seed hides the real period."""
    shifted_date = date_add(parse_compact_date(col("erdat")), sample_shift_days(seed))
    headers = ParquetDelivery(spark, data_dir)["vbak"]
    return headers.select("vbeln", format_compact_date(shifted_date).alias("shifted"))


def _generate_synthetic_extract(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    tables = ParquetDelivery(spark, data_dir)
    tokens = pseudonym_dictionary(spark, data_dir)
    orders = stand_ins.invent_orders(
        tables, tokens, tables["vbak"].count(), DEFAULT_RUN.day
    )
    return orders.as_extracts()[table]


def invented_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic order headers in the ERP export format, matching the source row count."""
    tables = ParquetDelivery(spark, data_dir)
    num_orgs = dictionary.domain_values(
        tables, {"mvke": {"vkorg": "sales_org"}}
    ).count()
    num_orders = tables["vbak"].count()
    seed = stand_ins.DEFAULT_SEED
    return stand_ins.as_extract(
        stand_ins.invent_headers(spark, num_orders, num_orgs, seed), "vbak"
    )


def invented_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate items for the synthetic order headers in the ERP export format."""
    return _generate_synthetic_extract(spark, data_dir, "vbap")


def invented_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate schedule lines for the synthetic order items in the ERP export format."""
    return _generate_synthetic_extract(spark, data_dir, "vbep")
