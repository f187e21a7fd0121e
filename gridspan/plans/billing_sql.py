"""Reference SQL (DuckDB dialect) for bills with all charges, plan margins and completed readings."""

from gridspan.plans.ingest_sql import (
    RESOLVED_PRICES_CTE,
    RESOLVED_READINGS_CTE,
    TARIFF_RATES_CTE,
    nan_null,
    periods_in,
)
from gridspan.plans.usage_sql import season, weekend

CHARGES_CTE = f"""
charges AS (
  SELECT plan_id, {nan_null('daily_charge')} AS daily_charge, {nan_null('demand_charge')} AS demand_charge,
         coalesce({nan_null('rate_scale')}, 1) AS rate_scale
  FROM plan_charges)
"""

TARIFF_BILL_WITH_FIXED_CHARGES_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {TARIFF_RATES_CTE}, {CHARGES_CTE},
spans AS (
  SELECT r.icp, g.plan_id, min(read_date) AS first_date, max(read_date) AS last_date
  FROM readings r JOIN icp_registry g ON g.icp = r.icp AND g.plan_id IS NOT NULL GROUP BY ALL),
years AS (
  SELECT *, CAST(unnest(generate_series(year(first_date), year(last_date))) AS INTEGER) AS year FROM spans),
energy AS (
  SELECT s.icp, year(r.read_date) AS year, sum(r.kwh * t.rate_kwh) AS cost,
         sum(r.kwh) FILTER (WHERE t.rate_kwh IS NULL) AS unpriced
  FROM readings r JOIN spans s ON s.icp = r.icp
  LEFT JOIN rates t ON t.plan_id = s.plan_id AND t.is_weekend = {weekend('r.read_date')} AND t.period = r.period
  GROUP BY ALL),
peaks AS (
  SELECT icp, year, sum(greatest(peak, 0)) AS kw FROM (
    SELECT icp, year(read_date) AS year, month(read_date), max(kwh) * 2 AS peak FROM readings GROUP BY ALL)
  GROUP BY ALL),
billed AS (
  SELECT y.icp, y.year, y.plan_id, coalesce(e.cost, 0) * coalesce(c.rate_scale, 1) AS energy_cost,
         coalesce(e.unpriced, 0.0) AS unpriced_kwh,
         date_diff('day', greatest(y.first_date, make_date(y.year, 1, 1)),
                   least(y.last_date, make_date(y.year, 12, 31))) + 1 AS billed_days,
         c.daily_charge, coalesce(p.kw, 0) * coalesce(c.demand_charge, 0) AS demand_cost
  FROM years y LEFT JOIN energy e ON e.icp = y.icp AND e.year = y.year
  LEFT JOIN peaks p ON p.icp = y.icp AND p.year = y.year LEFT JOIN charges c ON c.plan_id = y.plan_id)
SELECT icp, year, plan_id, energy_cost, unpriced_kwh, billed_days, billed_days * daily_charge AS fixed_cost,
       demand_cost, energy_cost + billed_days * daily_charge + demand_cost AS total_cost
FROM billed
"""

RETAIL_PLAN_MARGIN_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {RESOLVED_PRICES_CTE}, {TARIFF_RATES_CTE}, {CHARGES_CTE},
priced AS (
  SELECT g.plan_id, CAST(year(r.read_date) AS INTEGER) AS year, CAST(month(r.read_date) AS INTEGER) AS month,
         r.icp, r.kwh, t.rate_kwh * coalesce(c.rate_scale, 1) AS rate, p.price_mwh AS price,
         r.kwh IS NOT NULL AND t.rate_kwh IS NOT NULL AND p.price_mwh IS NOT NULL AS ok
  FROM readings r JOIN icp_registry g ON g.icp = r.icp AND g.plan_id IS NOT NULL
  LEFT JOIN rates t ON t.plan_id = g.plan_id AND t.is_weekend = {weekend('r.read_date')} AND t.period = r.period
  LEFT JOIN charges c ON c.plan_id = g.plan_id
  LEFT JOIN prices p ON p.node = g.node AND p.trading_date = r.read_date AND p.period = r.period),
sums AS (
  SELECT plan_id, year, month, count(DISTINCT icp) FILTER (WHERE ok) AS connections,
         coalesce(sum(kwh) FILTER (WHERE ok), 0.0) AS kwh,
         coalesce(sum(kwh * rate) FILTER (WHERE ok), 0.0) AS revenue,
         coalesce(sum(kwh * price / 1000) FILTER (WHERE ok), 0.0) AS spot_cost,
         coalesce(sum(kwh) FILTER (WHERE NOT ok), 0.0) AS unpriced_kwh
  FROM priced GROUP BY ALL)
SELECT plan_id, year, month, connections, kwh, revenue, spot_cost, revenue - spot_cost AS margin,
       CASE WHEN kwh <> 0 THEN 100 * (revenue - spot_cost) / kwh END AS margin_c_kwh, unpriced_kwh
FROM sums
"""

COMPLETE_INTERVAL_READS_SQL = f"""
WITH {RESOLVED_READINGS_CTE},
days AS (
  SELECT icp, CAST(unnest(generate_series(min(read_date), max(read_date), INTERVAL 1 DAY)) AS DATE) AS read_date
  FROM readings GROUP BY icp),
slots AS (
  SELECT icp, read_date, CAST(unnest(generate_series(1, {periods_in('read_date')})) AS INTEGER) AS period FROM days),
usual AS (
  SELECT icp, period, {season('read_date')} AS season, {weekend('read_date')} AS we, median(kwh) AS m
  FROM readings GROUP BY ALL),
any_day AS (SELECT icp, period, median(kwh) AS m FROM readings GROUP BY ALL),
rows_ AS (
  SELECT s.icp, s.read_date, s.period, r.kwh AS raw_kwh, coalesce(u.m, a.m) AS typical
  FROM slots s LEFT JOIN readings r USING (icp, read_date, period)
  LEFT JOIN usual u ON u.icp = s.icp AND u.period = s.period AND u.season = {season('s.read_date')}
                   AND u.we = {weekend('s.read_date')}
  LEFT JOIN any_day a ON a.icp = s.icp AND a.period = s.period),
marked AS (
  SELECT *, CASE WHEN raw_kwh IS NULL THEN 'filled' WHEN typical > 0 AND raw_kwh > 30 * typical THEN 'spike'
            ELSE 'read' END AS status FROM rows_)
SELECT icp, read_date, period, raw_kwh, CASE WHEN status = 'read' THEN raw_kwh ELSE typical END AS kwh, status
FROM marked
"""
