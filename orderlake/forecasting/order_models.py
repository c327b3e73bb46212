"""Item-level models that predict rejection risk and delivery lead time.

Both are linear models over a few categorical features. Items are pre-aggregated by feature values,
so the optimizer iterates over weighted combinations and the items are scanned only once. Feature
hashing avoids the need for a vocabulary; null or unseen categories contribute nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    median,
    rint,
    when,
)

from orderlake.functions.amounts import total
from orderlake.functions.parsing import is_blank
from orderlake.operators.dedupe import filter_unique_keys
from orderlake.operators.joins import lookup_join
from orderlake.plans import silver
from orderlake.plans.fields import conform, fields
from orderlake.plans.masters import material_groups
from orderlake.plans.silver import ITEM, MATERIAL_KEY, ORDER_KEY, MATERIAL_PLANT_KEY
from orderlake.sources.delivery import TableProvider
from orderlake.sources.workspace import checkpoint

REJECTION_CODES = (
    "order_type",
    "distribution_channel",
    "sales_org",
    "plant",
    "material_group",
)
LEAD_TIME_CODES = ("order_type", "plant", "material_group")
MAX_LEAD_DAYS = 365

_NUM_HASH_FEATURES = 1 << 14
# L2 (ridge) penalties, relative to the loss summed over all items.
_REJECTION_PENALTY, _LEAD_TIME_PENALTY = 10.0, 1.0
# Number of lines at which a material's residual correction gets 50% weight.
_MATERIAL_PRIOR_LINES = 10


def predict_rejection_risk(tables: TableProvider, cutoff_date: date) -> DataFrame:
    """Predict rejection `risk` for items ordered on or after `cutoff_date`, training on earlier ones.

    Items and headers with duplicate keys are excluded because their outcome is ambiguous.
    """
    is_rejected = (~is_blank(col("abgru"))).alias("rejected")
    items = filter_unique_keys(
        tables["vbap"].select(*fields("vbap", *ITEM, *MATERIAL_PLANT_KEY), is_rejected),
        ITEM,
    )
    headers = _get_unique_headers(
        tables, "order_type", "distribution_channel", "sales_org"
    )
    train_df, scoring_df = _split_by_order_date(
        lookup_join(items, headers, ORDER_KEY, "inner"), tables["mara"], cutoff_date
    )

    grouped = train_df.groupBy(
        *REJECTION_CODES, col("rejected").cast("double").alias("label")
    )
    training_set, num_samples = _build_training_set(
        grouped.agg(count("*").alias("weight")), REJECTION_CODES
    )
    if num_samples:
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=_REJECTION_PENALTY / num_samples,
            standardization=False,
        )
        predictions = estimator.fit(training_set).transform(
            _hash_features(scoring_df, REJECTION_CODES)
        )
        risk = vector_to_array("probability")[1]
    else:
        predictions, risk = scoring_df, lit(0.0)
    return predictions.select(*ITEM, "rejected", risk.alias("risk"))


def predict_lead_times(tables: TableProvider, cutoff_date: date) -> DataFrame:
    """Predict `estimated_days` to delivery for lines ordered on or after `cutoff_date`.

    Lines without a delivery date are scored too. Each material's median residual is added to the
    linear prediction through a lookup join, since a coefficient per material would make the model
    too large. Both stages train on medians, which are robust to standing orders with far-future
    deliveries. An exact median of whole days needs only a count per distinct value.
    """
    train_df, scoring_df = _split_by_order_date(
        _get_unique_order_lines(tables), tables["mara"], cutoff_date
    )
    train_df = train_df.dropna(subset="actual_days")

    aggregated = train_df.groupBy(*LEAD_TIME_CODES).agg(
        median("actual_days").alias("label"), count("*").alias("weight")
    )
    training_set, num_samples = _build_training_set(aggregated, LEAD_TIME_CODES)
    if num_samples:
        estimator = LinearRegression(
            weightCol="weight",
            regParam=_LEAD_TIME_PENALTY / num_samples,
            standardization=False,
        )
        model = estimator.fit(training_set)
        median_residual = median(col("actual_days") - rint("prediction"))
        shrinkage_factor = count("*") / (count("*") + _MATERIAL_PRIOR_LINES)
        corrections = (
            model.transform(_hash_features(train_df, LEAD_TIME_CODES))
            .groupBy(*MATERIAL_KEY)
            .agg((median_residual * shrinkage_factor).alias("deviation"))
        )
        predictions = model.transform(
            _hash_features(
                lookup_join(scoring_df, corrections, MATERIAL_KEY), LEAD_TIME_CODES
            )
        )
        estimate = col("prediction") + coalesce("deviation", lit(0.0))
    else:
        predictions, estimate = scoring_df, lit(0.0)
    clipped = least(greatest(estimate, lit(0.0)), lit(float(MAX_LEAD_DAYS)))
    return predictions.select(*ITEM, "actual_days", clipped.alias("estimated_days"))


def _get_unique_headers(tables: TableProvider, *feature_columns: str) -> DataFrame:
    """Return the headers whose order key occurs exactly once and whose order date is not null."""
    headers = conform(
        tables["vbak"], "vbak", *ORDER_KEY, "order_date", *feature_columns
    )
    return filter_unique_keys(headers, ORDER_KEY).dropna(subset="order_date")


def _get_unique_order_lines(tables: TableProvider) -> DataFrame:
    """Return order lines that occur exactly once, with `actual_days` to delivery (null if out of range).

    A line is duplicated if and only if its header, item or schedule line is, so duplicate keys are
    filtered out before the joins to avoid fan-out.
    """
    _, items, schedule_lines = silver.order_pieces(tables)
    unique_items = filter_unique_keys(items.select(*ITEM, *MATERIAL_PLANT_KEY), ITEM)
    unique_schedule_lines = filter_unique_keys(
        schedule_lines.select(*ITEM, "delivery_date"), ITEM
    )
    headers = _get_unique_headers(tables, "order_type")
    lead_days = datediff("delivery_date", "order_date")
    return lookup_join(
        unique_items.join(unique_schedule_lines, ITEM), headers, ORDER_KEY, "inner"
    ).withColumn("actual_days", when(lead_days.between(0, MAX_LEAD_DAYS), lead_days))


def _split_by_order_date(
    df: DataFrame, mara: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Join material groups, then split into rows ordered before `cutoff_date` and on or after it."""
    enriched = checkpoint(lookup_join(df, material_groups(mara), MATERIAL_KEY))
    is_before_cutoff = col("order_date") < lit(cutoff_date)
    return enriched.filter(is_before_cutoff), enriched.filter(~is_before_cutoff)


def _build_training_set(
    aggregated: DataFrame, feature_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the weighted rows with hashed features, in deterministic order, and their item count."""
    sorted_df = checkpoint(aggregated.sortWithinPartitions(*aggregated.columns))
    return (
        _hash_features(sorted_df, feature_columns),
        sorted_df.agg(total("weight")).first()[0],
    )


def _hash_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(feature_columns),
        outputCol="features",
    )
    return hasher.transform(df)
