"""Reference SQL (DuckDB dialect) for the contract size that steadies spot costs."""

from gridspan.plans.ingest_sql import RESOLVED_PRICES_CTE, RESOLVED_READINGS_CTE

SPOT_HEDGE_COVER_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {RESOLVED_PRICES_CTE},
costs AS (
  SELECT r.icp, r.read_date, sum(r.kwh * p.price_mwh / 1000) AS cost
  FROM readings r JOIN icp_registry g ON g.icp = r.icp
  JOIN prices p ON p.node = g.node AND p.trading_date = r.read_date AND p.period = r.period
  WHERE r.kwh IS NOT NULL AND p.price_mwh IS NOT NULL GROUP BY ALL),
hub AS (
  SELECT trading_date, avg(price_mwh) AS hub FROM prices
  WHERE node = 'HUB2201' AND price_mwh IS NOT NULL GROUP BY trading_date),
sums AS (
  SELECT icp, CAST(year(read_date) AS INTEGER) AS year, count(*) AS days, avg(cost) AS mean_cost,
         stddev_pop(cost) AS cost_sd, count(*) >= 3 AND count(DISTINCT hub) > 1 AS line,
         covar_pop(cost, hub) AS both_, var_pop(hub) AS var_hub
  FROM costs JOIN hub ON hub.trading_date = costs.read_date GROUP BY ALL)
SELECT icp, year, days, mean_cost, cost_sd, CASE WHEN line THEN both_ / var_hub * 1000 / 24 END AS hedge_kw,
       CASE WHEN line THEN sqrt(greatest(cost_sd * cost_sd - both_ * both_ / var_hub, 0)) END AS hedged_sd
FROM sums
"""
