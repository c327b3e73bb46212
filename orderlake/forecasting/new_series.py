"""Cold-start forecasts for materials that a plant lists but has never delivered.

Each such material-plant pair is estimated from peers with sales, adjusted for its plant's activity
level. Pairs without history are not typical, though: most stay inactive. The same peer estimate is
therefore computed for pairs that were inactive at earlier origins, and the fraction they went on
to sell, the *uptake*, scales the forecast. The longer a pair is inactive, the lower its forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from orderlake.forecasting.history import DemandHistory
from orderlake.forecasting.smoothing import (
    HORIZON,
    MONTHS_PER_YEAR,
    get_seasonal_factor,
    compute_seasonal_factors,
)
from orderlake.functions.amounts import safe_divide, total
from orderlake.functions.keys import business_key
from orderlake.operators.joins import lookup_join
from orderlake.plans import gold
from orderlake.plans.silver import MATERIAL_KEY, MATERIAL_PLANT_KEY
from orderlake.settings import Scope
from orderlake.sources.workspace import checkpoint

# Join keys for each peer group, from most to least specific. Units of measure are never mixed.
PEER_GROUP_KEYS = {
    "other_plants": MATERIAL_KEY,
    "material_group": ["material_group", "base_uom"],
    "base_uom": ["base_uom"],
}
NO_PEER_GROUP = "none"


def forecast_new_series(
    history: DemandHistory, attributes: DataFrame, scope: Scope, origin: int
) -> DataFrame:
    """Forecast the months after `origin` for reportable pairs with no order lines up to then.

    `basis` names the peer group used, and `peer_demand` is the demand the pair would have if it
    sold at its peers' rate.
    """
    key = business_key("segment_profit_center", "plant", *MATERIAL_KEY).alias(
        "business_key"
    )
    reportable = attributes.filter(
        col("plant").isin(*scope.plants) & gold.has_organisation()
    )
    pairs = lookup_join(
        reportable.select(*MATERIAL_PLANT_KEY, "base_uom", key),
        history.groups,
        MATERIAL_KEY,
    )
    inactive = checkpoint(
        _with_peer_rate(checkpoint(_build_origin_snapshots(pairs, history, origin)))
    )

    # Assuming unknown constant order rates, n months without an order imply a rate of about 1/n.
    adjusted_peer_demand = col("peer_rate") * HORIZON * origin / col("origin")
    # Add a pseudo-observation at the peer rate so a few inactive pairs cannot force uptake to 0.
    actual_demand = total("demand_after")
    prior_demand = avg(adjusted_peer_demand)
    uptake_by_basis = broadcast(
        inactive.filter(col("origin") < origin)
        .groupBy("basis")
        .agg(
            safe_divide(
                actual_demand + prior_demand, F.sum(adjusted_peer_demand) + prior_demand
            ).alias("uptake")
        )
    )
    seasonal_factors = compute_seasonal_factors(history.series_at(origin), origin)
    current = inactive.filter(col("origin") == origin).withColumnRenamed(
        "material_group", "pool"
    )
    peer_demand = col("peer_rate") * get_seasonal_factor(col("month"))
    return (
        lookup_join(
            current.join(uptake_by_basis, "basis", "left"),
            seasonal_factors,
            ["pool"],
            nulls_match=True,
        )
        .withColumn("month", explode(sequence(lit(origin + 1), lit(origin + HORIZON))))
        .select(
            "business_key",
            *MATERIAL_PLANT_KEY,
            "month",
            "basis",
            peer_demand.alias("peer_demand"),
            (peer_demand * coalesce("uptake", lit(1.0))).alias("forecast"),
        )
    )


def _build_origin_snapshots(
    pairs: DataFrame, history: DemandHistory, origin: int
) -> DataFrame:
    """Snapshot each pair's sales at `origin` and at quarterly origins over the preceding year."""
    origins = explode(
        lit(list(range(origin, max(origin - MONTHS_PER_YEAR - 1, 0), -HORIZON)))
    )
    month_offset = col("month") - col("origin")

    def sum_between(column: str, start_offset: int, end_offset: int) -> Column:
        return total(when(month_offset.between(start_offset, end_offset), col(column)))

    sales = (
        history.activity.filter(col("month") <= origin)
        .withColumn("origin", origins)
        .groupBy(*MATERIAL_PLANT_KEY, "origin")
        .agg(
            bool_or(month_offset <= 0).alias("established"),
            sum_between("line_count", 1 - MONTHS_PER_YEAR, 0).alias("lines"),
            sum_between("demand", 1 - MONTHS_PER_YEAR, 0).alias("demand"),
            sum_between("demand", 1, HORIZON).alias("demand_after"),
        )
    )
    snapshots = pairs.withColumn("origin", origins).join(
        sales, [*MATERIAL_PLANT_KEY, "origin"], "left"
    )
    return snapshots.fillna({"established": False, "lines": 0})


def _with_peer_rate(pairs: DataFrame) -> DataFrame:
    """Return inactive pairs with their closest peer group's monthly demand, scaled by plant activity."""
    # Add-one smoothing keeps the activity level above 0 for plants without sales.
    plant_activity = ((F.sum("lines") + 1) / count("*")).alias("pace")
    enriched = lookup_join(
        pairs, pairs.groupBy("origin", "plant").agg(plant_activity), ["origin", "plant"]
    )
    peers = enriched.filter("established")
    inactive = enriched.filter(~col("established"))

    def build_estimate(basis: str, rate: Column) -> Column:
        return struct(lit(basis).alias("basis"), rate.alias("rate"))

    rate = safe_divide(F.sum("demand"), F.sum("pace") * MONTHS_PER_YEAR)
    for basis, join_keys in PEER_GROUP_KEYS.items():
        estimate = when(rate > 0, build_estimate(basis, rate)).alias(f"by_{basis}")
        inactive = lookup_join(
            inactive,
            peers.groupBy("origin", *join_keys).agg(estimate),
            ["origin", *join_keys],
        )
    candidates = [f"by_{basis}" for basis in PEER_GROUP_KEYS]
    best_match = coalesce(*candidates, build_estimate(NO_PEER_GROUP, lit(0.0)))
    peer_rate = best_match["rate"] * col("pace")
    return inactive.withColumns({"basis": best_match["basis"], "peer_rate": peer_rate})
