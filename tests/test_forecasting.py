"""Tests for model accuracy on holdout data and for data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlake.analytics.sql import MONTHLY_DEMAND_SERIES_SQL
from orderlake.forecasting import model, queries
from orderlake.forecasting.consumption import consume_forecast
from orderlake.forecasting.hierarchy import forecast_hierarchy
from orderlake.forecasting.history import DemandHistory
from orderlake.forecasting.new_series import forecast_new_series
from orderlake.plans.queries import material_plant_attributes, unique_demand_lines
from orderlake.plans.sql import SILVER_ORDERS_SQL
from orderlake.settings import DEFAULT_RUN, Scope
from orderlake.sources.delivery import ParquetDelivery
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.deliveries import (
    SCHEMAS,
    header,
    item,
    line,
    make_single_order_delivery,
    read_table,
)

SEPTEMBER = 33

MODEL_BASED_QUERIES = [
    queries.demand_forecast,
    queries.demand_outlook,
    queries.demand_plan,
    queries.coherent_forecast_hierarchy,
    queries.new_series_forecast,
    queries.seasonal_profile_clusters,
    queries.item_rejection_risk,
    queries.delivery_lead_time_estimate,
]


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    mara = ParquetDelivery(spark, medium_dir)["mara"]
    return DemandHistory.of(
        unique_demand_lines(spark, medium_dir), mara, DEFAULT_RUN.history
    )


@pytest.fixture(scope="module")
def other_future(history):
    """The same history, repartitioned and with all demand after September scaled up."""
    factor = when(col("month") > SEPTEMBER, 7).otherwise(1)
    scaled_columns = {
        name: col(name) * factor for name in ("line_count", "quantity", "demand")
    }
    return replace(
        history, activity=history.activity.withColumns(scaled_columns).repartition(5)
    )


@pytest.fixture(scope="module")
def quantities(medium_dir) -> pd.DataFrame:
    """Quantities with one row per series and one column per month, null before a series starts."""
    connection = connect_duckdb(medium_dir)
    series = connection.sql(MONTHLY_DEMAND_SERIES_SQL).df()
    return series.pivot(index="business_key", columns="month_start", values="quantity")


def pivot_by_series(df: pd.DataFrame, value_column: str) -> np.ndarray:
    return df.pivot(
        index="business_key", columns="month_start", values=value_column
    ).to_numpy()


def begun(quantities: pd.DataFrame) -> np.ndarray:
    return (
        quantities[quantities.iloc[:, SEPTEMBER - 1].notna()].fillna(0).to_numpy(float)
    )


def test_forecast_outperforms_naive_baseline(spark, medium_dir, quantities):
    backtest = queries.demand_forecast(spark, medium_dir).toPandas()
    observed = begun(quantities)
    forecast = pivot_by_series(backtest, "forecast")
    actual = observed[:, SEPTEMBER:]
    assert (pivot_by_series(backtest, "actual") == actual).all() and (
        forecast >= 0
    ).all()
    assert (
        abs(forecast - actual).sum()
        < 0.8 * abs(observed[:, [SEPTEMBER - 1]] - actual).sum()
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_upper_forecast_has_90_percent_coverage(spark, medium_dir, quantities):
    upper = pivot_by_series(
        queries.demand_upper_forecast(spark, medium_dir).toPandas(), "upper_forecast"
    )
    train, actual = np.hsplit(begun(quantities), [SEPTEMBER])

    def pinball_loss(forecast):
        return np.maximum(0.9 * (actual - forecast), 0.1 * (forecast - actual)).sum()

    assert 0.87 <= (actual <= upper).mean() <= 0.95
    assert pinball_loss(upper) < 0.85 * pinball_loss(
        train[:, -12:].mean(axis=1, keepdims=True)
    )


def test_forecast_is_independent_of_holdout_data_and_partitioning(
    history, other_future
):
    baseline, perturbed = (
        collect_sorted(model.backtest(variant).drop("actual"))
        for variant in (history, other_future)
    )
    assert baseline == perturbed


def test_forecast_is_robust_to_quantity_outlier(history):
    month_counts = history.activity.groupBy("business_key").count()
    key = (
        month_counts.where("count BETWEEN 20 AND 30")
        .agg(F.min("business_key"))
        .first()[0]
    )
    in_series = col("business_key") == key
    last_month = (
        history.known_at(SEPTEMBER).where(in_series).agg(F.max("month")).first()[0]
    )
    demand = when(in_series & (col("month") == last_month), 10**12).otherwise(
        col("demand")
    )
    with_outlier = replace(
        history, activity=history.activity.withColumn("demand", demand)
    )
    baseline_total, outlier_total = (
        model.backtest(variant).toPandas().forecast.sum()
        for variant in (history, with_outlier)
    )
    assert outlier_total == pytest.approx(baseline_total, rel=0.05)


def test_short_volatile_series_margin_is_wide_and_stable_under_duplication(spark):
    observations = [
        (30 + offset, 1, demand)
        for offset, demand in enumerate([5, 900, 20, 400, 10, 700, 60])
    ]
    month_type = "struct<month: int, line_count: long, demand: long>"
    schema = f"business_key string, pool string, past array<{month_type}>"
    baseline, with_duplicate = (
        model.forecast_series(
            spark.createDataFrame([(key, "G", observations) for key in keys], schema),
            36,
        )
        .where("business_key = 'a' AND month = 37")
        .first()
        for keys in ("a", "ab")
    )
    assert baseline.upper_forecast > 2 * baseline.expected > 0
    assert with_duplicate.upper_forecast == pytest.approx(
        baseline.upper_forecast, rel=0.15
    )


def test_plan_covers_expected_demand_for_slow_movers(history):
    outlook = model.forecast_demand(history)
    plan = consume_forecast(outlook, history).drop("forecast")
    joined_df = plan.join(outlook, ["business_key", "month_start"])
    slow_movers = joined_df.where("forecast < expected / 10").toPandas()
    assert (
        slow_movers.expected.sum() > 0
        and (slow_movers.planned_demand >= slow_movers.expected).all()
    )


def test_hierarchical_forecast_is_coherent_and_accurate_without_leakage(
    history, other_future
):
    nodes = forecast_hierarchy(history, SEPTEMBER).toPandas()
    levels = ("series", "segment", "total")
    series, segments, total = (nodes[nodes.node_level == name] for name in levels)
    segment_by_key = dict(
        collect_sorted(history.activity, "business_key", "segment_profit_center")
    )
    series_rollup = series.groupby(
        [series.node.map(segment_by_key), "month"]
    ).forecast.sum()
    by_segment = segments.set_index(["node", "month"]).forecast
    assert series_rollup.to_dict() == pytest.approx(by_segment.to_dict())
    by_month = segments.groupby("month").forecast.sum().to_dict()
    assert by_month == pytest.approx(total.set_index("month").forecast.to_dict())
    assert total.forecast.sum() == pytest.approx(total.actual.sum(), rel=0.15)

    perturbed_df = forecast_hierarchy(other_future, SEPTEMBER).drop("actual")
    assert_same_rows(
        perturbed_df.collect(), nodes.drop(columns="actual").itertuples(index=False)
    )


def test_new_series_forecast_outperforms_peer_baseline(spark, medium_dir, history):
    attributes = material_plant_attributes(spark, medium_dir)
    backtest = pd.concat(
        history.with_actuals(
            forecast_new_series(history, attributes, Scope(), origin)
        ).toPandas()
        for origin in (27, 30, SEPTEMBER)
    )
    assert backtest.actual.sum() > 0 and (backtest.forecast >= 0).all()
    assert 0.5 < backtest.forecast.sum() / backtest.actual.sum() < 2
    mse = (
        backtest[["forecast", "peer_demand"]].sub(backtest.actual, axis=0) ** 2
    ).mean()
    assert mse["forecast"] < 0.7 * mse["peer_demand"]


def test_new_series_forecast_uses_other_plants_then_material_group(spark, deliver):
    tables = make_single_order_delivery()
    pairs_without_orders = [
        ("M1", "PLNT-02"),
        ("M2", "PLNT-01"),
        ("M3", "PLNT-01"),
        ("M1", "X"),
    ]
    tables["marc"] += [
        dict(matnr=material, werks=plant, prctr="P1")
        for material, plant in pairs_without_orders
    ]
    tables["mara"] += [
        dict(matnr="M2", meins="ST", matkl="G1"),
        dict(matnr="M3", meins="KG"),
    ]
    forecasts = queries.new_series_forecast(spark, deliver(**tables).folder)
    assert set(
        collect_sorted(forecasts.selectExpr("business_key", "basis", "forecast > 0"))
    ) == {
        ("S1PLNT-02M1", "other_plants", True),
        ("S1PLNT-01M2", "material_group", True),
        ("S1PLNT-01M3", "none", False),
    }


def test_bookings_consume_forecast_and_are_fully_planned(spark, deliver):
    past_orders = {f"2025{month:02d}15": ("M1", "100") for month in range(1, 13)}
    orders = past_orders | {
        "20260115": ("M1", "5"),
        "20260215": ("M1", "900"),
        "20260315": ("M2", "7"),
    }
    tables = make_single_order_delivery(
        vbak=[header(day) for day in orders],
        vbap=[
            item(day, matnr=material, kwmeng=quantity)
            for day, (material, quantity) in orders.items()
        ],
        vbep=[line(day, edatu=day) for day in orders],
    )
    tables["marc"] += [dict(matnr="M2", werks="PLNT-01", prctr="P1")]
    plan = queries.demand_plan(spark, deliver(**tables).folder)
    january, february, march, new_series = (row[2:] for row in collect_sorted(plan))
    assert (
        january == (january[0], 5, january[0] - 5, january[0]) and 5 < january[0] < 200
    )
    assert february[1:] == (900, 0, 900)
    assert march == (march[0], 0, march[0], march[0]) and march[0] > 0
    assert new_series == (0, 7, 0, 7)


def test_within_cluster_variance_is_below_total_variance(spark, medium_dir, quantities):
    clusters_df = queries.seasonal_profile_clusters(spark, medium_dir)
    clusters = clusters_df.toPandas().set_index("business_key")
    demand = quantities[(quantities > 0).sum(axis=1) >= 12].clip(lower=0).astype(float)
    profiles = (
        demand.T.groupby(demand.columns.month).sum().T.div(demand.sum(axis=1), axis=0)
    )
    centroids = profiles.groupby(clusters.cluster_id).transform("mean")
    distances = ((profiles - centroids) ** 2).sum(axis=1) ** 0.5
    assert clusters.distance.to_dict() == pytest.approx(distances.to_dict())
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    assert (distances**2).sum() < 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_rejection_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    items = queries.item_rejection_risk(spark, medium_dir).toPandas()
    num_rejected = items.rejected.sum()
    u_statistic = (
        items.risk.rank()[items.rejected].sum() - num_rejected * (num_rejected + 1) / 2
    )
    assert u_statistic / (num_rejected * (len(items) - num_rejected)) > 0.7
    assert items.risk.mean() == pytest.approx(items.rejected.mean(), abs=0.01)


def test_lead_time_estimate_outperforms_median_baseline(spark, medium_dir):
    lines = queries.delivery_lead_time_estimate(spark, medium_dir).toPandas()
    connection = connect_duckdb(medium_dir)
    ((median,),) = connection.sql(f"""
        SELECT median(delivery_date - order_date) FROM ({SILVER_ORDERS_SQL})
        WHERE year(order_date) < 2025 AND delivery_date - order_date BETWEEN 0 AND 365
    """).fetchall()
    assert lines.actual_days.isna().any() and lines.estimated_days.between(0, 365).all()
    mae = (lines.actual_days - lines.estimated_days).abs().mean()
    assert mae < 0.55 * (lines.actual_days - median).abs().mean()


def test_standing_order_does_not_bias_lead_time_estimate(spark, deliver):
    regular_keys = [(f"O{number}", "000010") for number in range(40)]
    standing_keys = [("standing", f"{number:06d}") for number in range(20)]
    training_headers = [
        header(vbeln, erdat="20240101") for vbeln in dict(regular_keys + standing_keys)
    ]
    tables = make_single_order_delivery(
        vbak=[*training_headers, header("new")],
        vbap=[item(*key) for key in regular_keys + standing_keys] + [item("new")],
        vbep=[
            *(line(*key, edatu="20240111") for key in regular_keys),
            *(line(*key, edatu="20241201") for key in standing_keys),
            line("new", edatu=None),
        ],
    )
    (row,) = queries.delivery_lead_time_estimate(
        spark, deliver(**tables).folder
    ).collect()
    assert row.estimated_days == pytest.approx(10, abs=0.5)


def test_holdout_labels_do_not_leak_into_estimates(spark, rough_dir, deliver):
    tables = {name: read_table(rough_dir, name) for name in SCHEMAS}
    training_orders = {
        row["vbeln"] for row in tables["vbak"] if (row["erdat"] or "") < "2025"
    }
    cases = {
        queries.item_rejection_risk: ("vbap", dict(abgru="Z"), "rejected"),
        queries.delivery_lead_time_estimate: (
            "vbep",
            dict(edatu="20251231"),
            "actual_days",
        ),
    }
    for query, (table, overrides, label_column) in cases.items():
        rows = [
            row if row["vbeln"] in training_orders else row | overrides
            for row in tables[table]
        ]
        perturbed_dir = deliver(**tables | {table: rows}).folder
        estimates = (
            query(spark, folder).drop(label_column).collect()
            for folder in (rough_dir, perturbed_dir)
        )
        assert_same_rows(*estimates)


@pytest.mark.parametrize("query", MODEL_BASED_QUERIES)
def test_models_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in MODEL_BASED_QUERIES
        if query is not queries.new_series_forecast
    ],
)
def test_models_handle_single_series_and_missing_codes(spark, deliver, query):
    days = [
        f"{date(2024 + month // 12, month % 12 + 1, 9):%Y%m%d}"
        for month in range(6, 19)
    ]
    tables = make_single_order_delivery(
        vbak=[header(day, erdat=day) for day in days],
        vbap=[item(day) for day in days],
        vbep=[line(day, edatu=day) for day in days],
        mara=[],
    )
    estimates = query(spark, deliver(**tables).folder).toPandas().iloc[:, -1]
    assert len(estimates) and np.isfinite(estimates).all() and (estimates >= 0).all()
