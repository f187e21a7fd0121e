"""Reference SQL (DuckDB dialect) for the grid rollups and price statistics."""

from gridspan.plans.ingest_sql import (
    FUELS_VALUES,
    LONG_CARBON_CTE,
    LONG_GENERATION_CTE,
    RESOLVED_PRICES_CTE,
    WEATHER_LINES_CTE,
)

_FUEL_COLS = """
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Wind'), 0.0) / 1000 AS wind_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Hydro'), 0.0) / 1000 AS hydro_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Geo'), 0.0) / 1000 AS geo_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Gas'), 0.0) / 1000 AS gas_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Diesel'), 0.0) / 1000 AS diesel_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Coal'), 0.0) / 1000 AS coal_gwh,
  coalesce(sum(mwh) FILTER (WHERE fuel = 'Co-Gen'), 0.0) / 1000 AS cogen_gwh"""

_TOTAL = "wind_gwh + hydro_gwh + geo_gwh + gas_gwh + diesel_gwh + coal_gwh + cogen_gwh AS total_gwh"

GENERATION_BY_FUEL_DAILY_SQL = f"""
WITH {LONG_GENERATION_CTE},
g AS (SELECT trading_date, {_FUEL_COLS} FROM long_gen GROUP BY trading_date)
SELECT *, {_TOTAL} FROM g
"""

GENERATION_BY_FUEL_YEARLY_SQL = f"""
WITH {LONG_GENERATION_CTE},
g AS (SELECT CAST(year(trading_date) AS INTEGER) AS year, {_FUEL_COLS} FROM long_gen GROUP BY 1)
SELECT *, {_TOTAL} FROM g
"""


def _emission_rollup(key: str, key_name: str) -> str:
    return f"""
WITH {LONG_GENERATION_CTE}, {LONG_CARBON_CTE},
c AS (SELECT {key} AS {key_name}, coalesce(sum(emission_t), 0.0) AS t FROM long_carbon GROUP BY 1),
g AS (SELECT {key} AS {key_name}, coalesce(sum(mwh), 0.0) AS m FROM long_gen GROUP BY 1)
SELECT {key_name}, t / 1000 AS emission_kt, m / 1000 AS generation_gwh,
       CASE WHEN m <> 0 THEN 1000.0 * t / m END AS intensity_g_per_kwh
FROM c FULL JOIN g USING ({key_name})
"""


EMISSION_ROLLUP_DAILY_SQL = _emission_rollup("trading_date", "trading_date")
EMISSION_ROLLUP_YEARLY_SQL = _emission_rollup("CAST(year(trading_date) AS INTEGER)", "year")

DAILY_SPOT_AVERAGE_SQL = f"""
WITH {RESOLVED_PRICES_CTE}
SELECT node, trading_date, avg(price_mwh) AS avg_price_mwh, count(price_mwh) AS periods
FROM prices GROUP BY ALL
"""

DAILY_MEDIAN_PRICE_SQL = f"""
WITH {RESOLVED_PRICES_CTE},
m AS (SELECT node, trading_date, median(price_mwh) AS median_mwh FROM prices GROUP BY ALL)
SELECT node, trading_date, median_mwh, round_even(median_mwh / 10 * 100, 0) / 100 AS median_c_kwh FROM m
"""

FUEL_SHARE_SQL = f"""
WITH y AS ({GENERATION_BY_FUEL_YEARLY_SQL}),
u AS (
  SELECT year, total_gwh, f.fuel,
         CASE f.fuel WHEN 'Wind' THEN wind_gwh WHEN 'Hydro' THEN hydro_gwh WHEN 'Geo' THEN geo_gwh
                     WHEN 'Gas' THEN gas_gwh WHEN 'Diesel' THEN diesel_gwh WHEN 'Coal' THEN coal_gwh
                     ELSE cogen_gwh END AS gwh
  FROM y CROSS JOIN {FUELS_VALUES})
SELECT year, fuel, gwh, CASE WHEN total_gwh <> 0 THEN 100.0 * gwh / total_gwh END AS share_pct FROM u
"""

GENERATION_STACK_SQL = f"""
WITH {LONG_GENERATION_CTE}
SELECT trading_date, period, l.fuel, mwh,
       sum(coalesce(mwh, 0.0)) OVER (PARTITION BY trading_date, period ORDER BY f.fuel_rank
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked_mwh
FROM long_gen l JOIN {FUELS_VALUES} USING (fuel)
"""

GRID_OVERVIEW_SQL = f"""
WITH s AS ({FUEL_SHARE_SQL}),
y AS ({GENERATION_BY_FUEL_YEARLY_SQL}),
c AS (WITH {LONG_CARBON_CTE}
      SELECT CAST(year(trading_date) AS INTEGER) AS year, coalesce(sum(emission_t), 0.0) / 1000 AS kt
      FROM long_carbon GROUP BY 1)
SELECT s.year, s.fuel, s.gwh, s.share_pct, y.total_gwh AS year_total_gwh, c.kt AS year_emission_kt
FROM s JOIN y USING (year) LEFT JOIN c USING (year)
"""

MATERIALISE_GRID_ROLLUPS_SQL = f"""
WITH y AS ({GENERATION_BY_FUEL_YEARLY_SQL}),
e AS ({EMISSION_ROLLUP_YEARLY_SQL}),
c AS (WITH {LONG_CARBON_CTE}
      SELECT CAST(year(trading_date) AS INTEGER) AS year, sum(emission_t) AS t FROM long_carbon GROUP BY 1),
years AS (SELECT year FROM y UNION SELECT year FROM c)
SELECT years.year,
       coalesce(wind_gwh, 0.0) AS wind_gwh, coalesce(hydro_gwh, 0.0) AS hydro_gwh,
       coalesce(geo_gwh, 0.0) AS geo_gwh, coalesce(gas_gwh, 0.0) AS gas_gwh,
       coalesce(diesel_gwh, 0.0) AS diesel_gwh, coalesce(coal_gwh, 0.0) AS coal_gwh,
       coalesce(cogen_gwh, 0.0) AS cogen_gwh, coalesce(total_gwh, 0.0) AS total_gwh,
       c.t / 1000 AS emission_kt, e.intensity_g_per_kwh
FROM years LEFT JOIN y USING (year) LEFT JOIN c USING (year) LEFT JOIN e USING (year)
"""

GRID_DAY_PANEL_SQL = f"""
WITH {LONG_GENERATION_CTE}, {LONG_CARBON_CTE}, {RESOLVED_PRICES_CTE},
g AS (SELECT * FROM long_gen WHERE trading_date = DATE '2022-01-01'),
c AS (SELECT * FROM long_carbon WHERE trading_date = DATE '2022-01-01'),
p AS (SELECT * FROM prices WHERE trading_date = DATE '2022-01-01' AND node IN ('HUA2201', 'HUB2201')),
periods AS (
  SELECT period FROM g UNION SELECT period FROM c UNION SELECT period FROM p),
fm AS (
  SELECT period,
    any_value(mwh) FILTER (WHERE fuel = 'Wind') AS wind_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Hydro') AS hydro_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Geo') AS geo_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Gas') AS gas_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Diesel') AS diesel_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Coal') AS coal_mwh,
    any_value(mwh) FILTER (WHERE fuel = 'Co-Gen') AS cogen_mwh
  FROM g GROUP BY period)
SELECT pr.period, n.node,
       CASE WHEN pr.period <= 48
            THEN printf('%02d:%02d', (pr.period - 1) * 30 // 60, (pr.period - 1) * 30 % 60)
            ELSE 'TP' || pr.period END AS period_label,
       c.g_per_kwh, c.emission_t, fm.wind_mwh, fm.hydro_mwh, fm.geo_mwh, fm.gas_mwh, fm.diesel_mwh,
       fm.coal_mwh, fm.cogen_mwh, p.price_mwh
FROM periods pr CROSS JOIN (VALUES ('HUA2201'), ('HUB2201')) n(node)
LEFT JOIN c ON c.period = pr.period
LEFT JOIN fm ON fm.period = pr.period
LEFT JOIN p ON p.period = pr.period AND p.node = n.node
WHERE pr.period BETWEEN 1 AND 50
"""

GRID_YEAR_PANEL_SQL = f"""
WITH {LONG_GENERATION_CTE}, {LONG_CARBON_CTE}, {RESOLVED_PRICES_CTE}, {WEATHER_LINES_CTE},
weather AS (
  SELECT obs_date AS trading_date,
         round_even(avg(tmax_c) * 100, 0) / 100 AS tmax_c,
         round_even(avg(tmin_c) * 100, 0) / 100 AS tmin_c,
         round_even(coalesce((avg(tmax_c) + avg(tmin_c)) / 2, avg(tmax_c), avg(tmin_c)) * 100, 0) / 100
           AS tavg_c
  FROM weather_data WHERE year(obs_date) = 2022 GROUP BY obs_date),
g AS (SELECT * FROM long_gen WHERE year(trading_date) = 2022),
c AS (SELECT * FROM long_carbon WHERE year(trading_date) = 2022),
p AS (SELECT * FROM prices WHERE year(trading_date) = 2022 AND node IN ('HUA2201', 'HUB2201')),
gd AS (SELECT trading_date, {_FUEL_COLS} FROM g GROUP BY trading_date),
gdt AS (SELECT *, {_TOTAL}, wind_gwh AS _w FROM gd),
cd AS (SELECT trading_date, coalesce(sum(emission_t), 0.0) AS t FROM c GROUP BY trading_date),
gm AS (SELECT trading_date, coalesce(sum(mwh), 0.0) AS m FROM g GROUP BY trading_date),
pa AS (SELECT node, trading_date, avg(price_mwh) AS avg_price_mwh FROM p GROUP BY ALL),
dates AS (
  SELECT trading_date FROM g UNION SELECT trading_date FROM c
  UNION SELECT trading_date FROM weather UNION SELECT trading_date FROM p)
SELECT d.trading_date, n.node, w.tmax_c, w.tmin_c, w.tavg_c,
       cd.t / 1000 AS emission_kt,
       CASE WHEN gm.m <> 0 THEN 1000.0 * cd.t / gm.m END AS intensity_g_per_kwh,
       gdt.wind_gwh, gdt.hydro_gwh, gdt.geo_gwh, gdt.gas_gwh, gdt.diesel_gwh, gdt.coal_gwh, gdt.cogen_gwh,
       gdt.total_gwh, pa.avg_price_mwh
FROM dates d CROSS JOIN (VALUES ('HUA2201'), ('HUB2201')) n(node)
LEFT JOIN weather w USING (trading_date)
LEFT JOIN cd USING (trading_date)
LEFT JOIN gm USING (trading_date)
LEFT JOIN gdt USING (trading_date)
LEFT JOIN pa ON pa.trading_date = d.trading_date AND pa.node = n.node
"""

GRID_SQL_EXTRACT_SQL = f"""
SELECT *, 2022 AS year FROM ({GENERATION_BY_FUEL_DAILY_SQL}) g
WHERE trading_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""
