"""Reference SQL (DuckDB dialect) for shares in network peaks and for moving controlled load."""

from gridspan.plans.billing_sql import CHARGES_CTE, COMPLETE_INTERVAL_READS_SQL
from gridspan.plans.ingest_sql import LONG_CARBON_CTE, RESOLVED_READINGS_CTE, TARIFF_RATES_CTE
from gridspan.plans.usage_sql import weekend

COINCIDENT_PEAK_SHARE_SQL = f"""
WITH completed AS ({COMPLETE_INTERVAL_READS_SQL}),
at_node AS (
  SELECT c.icp, g.node, CAST(year(c.read_date) AS INTEGER) AS year, c.read_date, c.period, c.kwh
  FROM completed c JOIN icp_registry g ON g.icp = c.icp AND g.node IS NOT NULL),
loads AS (
  SELECT node, year, read_date, period, round(sum(kwh), 6) AS load
  FROM at_node WHERE kwh IS NOT NULL GROUP BY ALL),
peaks AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (PARTITION BY node, year ORDER BY load DESC, read_date, period) <= 100),
counts AS (SELECT node, year, count(*) AS n FROM peaks GROUP BY ALL),
sums AS (
  SELECT a.icp, a.year, a.node, coalesce(sum(a.kwh) FILTER (WHERE p.node IS NOT NULL), 0) AS kwh
  FROM at_node a LEFT JOIN peaks p ON p.node = a.node AND p.read_date = a.read_date AND p.period = a.period
  GROUP BY ALL)
SELECT s.icp, s.year, s.node, 2 * s.kwh / c.n AS coincident_kw,
       s.kwh / nullif(sum(s.kwh) OVER (PARTITION BY s.node, s.year), 0) AS share
FROM sums s JOIN counts c ON c.node = s.node AND c.year = s.year
"""

CONTROLLED_LOAD_SHIFT_SQL = f"""
WITH {RESOLVED_READINGS_CTE.replace('FROM interval_reads', "FROM interval_reads WHERE register = 'CN'")},
{TARIFF_RATES_CTE}, {CHARGES_CTE}, {LONG_CARBON_CTE},
slots AS (
  SELECT r.icp, r.read_date, r.kwh, t.rate_kwh * coalesce(c.rate_scale, 1) AS rate, l.g_per_kwh AS g
  FROM readings r JOIN icp_registry i ON i.icp = r.icp
  JOIN rates t ON t.plan_id = i.plan_id AND t.is_weekend = {weekend('r.read_date')} AND t.period = r.period
  LEFT JOIN charges c ON c.plan_id = i.plan_id
  JOIN long_carbon l ON l.trading_date = r.read_date AND l.period = r.period
  WHERE r.kwh >= 0 AND t.rate_kwh IS NOT NULL AND l.g_per_kwh IS NOT NULL),
placed AS (
  SELECT *, sum(kwh) OVER day AS energy, max(kwh) OVER day AS largest,
         row_number() OVER (PARTITION BY icp, read_date ORDER BY rate) - 1 AS by_rate,
         row_number() OVER (PARTITION BY icp, read_date ORDER BY g) - 1 AS by_g
  FROM slots WINDOW day AS (PARTITION BY icp, read_date))
SELECT icp, CAST(year(read_date) AS INTEGER) AS year, sum(kwh) AS controlled_kwh, sum(kwh * rate) AS cost,
       sum(rate * greatest(0, least(largest, energy - by_rate * largest))) AS best_cost,
       sum(kwh * g) / 1000 AS kg, sum(g * greatest(0, least(largest, energy - by_g * largest))) / 1000 AS best_kg
FROM placed GROUP BY ALL
"""
