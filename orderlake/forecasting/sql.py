"""Reference DuckDB SQL for the classical forecasts over the raw extracts, used to test the Spark plans."""

from orderlake.analytics.sql import MONTHLY_DEMAND_SERIES_SQL

CROSTON_FORECAST_SQL = f"""
WITH series AS ({MONTHLY_DEMAND_SERIES_SQL}),
demands AS (
    SELECT business_key, quantity,
           datediff('month', lag(month_start, 1, DATE '2022-12-01') OVER in_order, month_start)
               AS gap,
           if(row_number() OVER in_order = 1, 1, 0.1)
               * pow(0.9, count(*) OVER (PARTITION BY business_key) - row_number() OVER in_order)
               AS weight
    FROM series WHERE quantity > 0
    WINDOW in_order AS (PARTITION BY business_key ORDER BY month_start))
SELECT business_key, sum(weight * quantity) AS demand_size, sum(weight * gap) AS demand_interval,
       coalesce(demand_size / demand_interval, 0) AS forecast
FROM (SELECT DISTINCT business_key FROM series) LEFT JOIN demands USING (business_key)
GROUP BY business_key
"""

BASELINE_FORECAST_ACCURACY_SQL = f"""
WITH tested AS (
    SELECT business_key, quantity,
           list(quantity) OVER (PARTITION BY business_key ORDER BY month_start
                                ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS earlier
    FROM ({MONTHLY_DEMAND_SERIES_SQL}) QUALIFY year(month_start) = 2025 AND len(earlier) = 12)
SELECT business_key, method, count(*)::INT AS test_months, sum(quantity)::BIGINT AS actual_total,
       sum(abs(guess - quantity)) AS absolute_error,
       absolute_error / nullif(sum(abs(quantity)), 0) AS relative_error
FROM (SELECT *, unnest(['last_month', 'last_year', 'mean_12']) AS method,
             unnest([earlier[12], earlier[1], list_avg(earlier)]) AS guess
      FROM tested)
GROUP BY 1, 2
"""
