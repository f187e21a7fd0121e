"""Reference SQL (DuckDB dialect) for the solar jobs with their default parameters.

Default systems: 'ew_north' = East 850, West 850, North 250 and 'tilt31' =
A31 250; plan amba_1; export priced at node HUA2201.
"""

from gridspan.plans.ingest_sql import (
    LONG_CARBON_CTE,
    RESOLVED_PRICES_CTE,
    RESOLVED_READINGS_CTE,
    TARIFF_RATES_CTE,
    nan_null,
    period_of,
)
from gridspan.plans.usage_sql import round3, weekend

DEFAULT_SCENARIOS_VALUES = (
    "(VALUES ('ew_north', 'East', 850.0), ('ew_north', 'West', 850.0), "
    "('ew_north', 'North', 250.0), ('tilt31', 'A31', 250.0)) sc(scenario_id, arr, size)"
)


def floor0(x: str) -> str:
    return f"(CASE WHEN ({x}) < 0 THEN 0.0 ELSE ({x}) END)"


YIELDS_CTE = f"""
yields AS (
  SELECT station, CAST("array" AS VARCHAR) AS arr, trading_date,
         {period_of('trading_period')} AS period, {nan_null('yield_kw_m2')} AS unit_yield
  FROM solar_yield WHERE {period_of('trading_period')} IS NOT NULL)
"""


def generation_cte(scenarios_values: str) -> str:
    return f"""
{YIELDS_CTE},
scen AS (
  SELECT s.*, count(*) OVER (PARTITION BY scenario_id) AS n_arrays FROM (SELECT * FROM {scenarios_values}) s),
generation AS (
  SELECT y.station, s.scenario_id, y.trading_date, y.period,
         CASE WHEN count(y.unit_yield) = count(*) THEN sum(y.unit_yield * s.size) END AS generation_kwh
  FROM yields y JOIN scen s ON s.arr = y.arr
  GROUP BY y.station, s.scenario_id, y.trading_date, y.period
  HAVING count(*) = max(s.n_arrays))
"""


NET_LOAD_TAIL = """,
site_load AS (
  SELECT g.site_id, r.read_date AS trading_date, r.period,
         CASE WHEN count(r.kwh) = count(*) THEN sum(r.kwh) END AS load_kwh
  FROM readings r JOIN icp_registry g ON g.icp = r.icp
  GROUP BY g.site_id, r.read_date, r.period),
locations AS (
  SELECT site_id, min(station) AS station FROM icp_registry GROUP BY site_id HAVING min(station) IS NOT NULL),
intervals AS (
  SELECT l.site_id, gn.scenario_id, l.trading_date, l.period, l.load_kwh, gn.generation_kwh,
         l.load_kwh - gn.generation_kwh AS net_kwh
  FROM site_load l JOIN locations loc USING (site_id)
  JOIN generation gn ON gn.station = loc.station AND gn.trading_date = l.trading_date
                     AND gn.period = l.period)
"""


def measured_cte(scenarios_values: str, first: str | None = None, last: str | None = None) -> str:
    where = ""
    if first is not None:
        where = f"WHERE i.trading_date BETWEEN DATE '{first}' AND DATE '{last}'"
    return f"""
{RESOLVED_READINGS_CTE}, {generation_cte(scenarios_values)}{NET_LOAD_TAIL},
{RESOLVED_PRICES_CTE}, {TARIFF_RATES_CTE}, {LONG_CARBON_CTE},
billed AS (
  SELECT i.*, t.rate_kwh, p.price_mwh,
         {round3('i.load_kwh * t.rate_kwh')} AS baseline_cost,
         {floor0('i.net_kwh * t.rate_kwh')} AS solar_cost,
         {floor0('-i.net_kwh / 1000 * p.price_mwh')} AS export_revenue
  FROM intervals i
  JOIN rates t ON t.plan_id = 'amba_1' AND t.is_weekend = {weekend('i.trading_date')} AND t.period = i.period
  JOIN prices p ON p.node = 'HUA2201' AND p.trading_date = i.trading_date AND p.period = i.period
  {where}),
measured AS (
  SELECT b.*, c.g_per_kwh,
         {round3('b.load_kwh * c.g_per_kwh / 1000')} AS kg_without,
         {floor0(round3('b.net_kwh * c.g_per_kwh / 1000'))} AS kg_with,
         {round3('b.load_kwh * c.g_per_kwh / 1000000')} AS t_without,
         {floor0(round3('b.net_kwh * c.g_per_kwh / 1000000'))} AS t_with
  FROM billed b JOIN long_carbon c ON c.trading_date = b.trading_date AND c.period = b.period)
"""


SOLAR_GENERATION_SQL = f"WITH {generation_cte(DEFAULT_SCENARIOS_VALUES)} SELECT * FROM generation"

NET_LOAD_SQL = (
    f"WITH {RESOLVED_READINGS_CTE}, {generation_cte(DEFAULT_SCENARIOS_VALUES)}{NET_LOAD_TAIL} "
    "SELECT * FROM intervals"
)

SOLAR_BILLING_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {generation_cte(DEFAULT_SCENARIOS_VALUES)}{NET_LOAD_TAIL},
{RESOLVED_PRICES_CTE}, {TARIFF_RATES_CTE}
SELECT i.site_id, i.scenario_id, i.trading_date, i.period, t.rate_kwh, p.price_mwh,
       {round3('i.load_kwh * t.rate_kwh')} AS baseline_cost,
       {floor0('i.net_kwh * t.rate_kwh')} AS solar_cost,
       {floor0('-i.net_kwh / 1000 * p.price_mwh')} AS export_revenue
FROM intervals i
JOIN rates t ON t.plan_id = 'amba_1' AND t.is_weekend = {weekend('i.trading_date')} AND t.period = i.period
JOIN prices p ON p.node = 'HUA2201' AND p.trading_date = i.trading_date AND p.period = i.period
"""

SOLAR_EMISSIONS_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {generation_cte(DEFAULT_SCENARIOS_VALUES)}{NET_LOAD_TAIL}, {LONG_CARBON_CTE}
SELECT i.site_id, i.scenario_id, i.trading_date, i.period, c.g_per_kwh,
       {round3('i.load_kwh * c.g_per_kwh / 1000')} AS kg_without,
       {floor0(round3('i.net_kwh * c.g_per_kwh / 1000'))} AS kg_with,
       {round3('i.load_kwh * c.g_per_kwh / 1000000')} AS t_without,
       {floor0(round3('i.net_kwh * c.g_per_kwh / 1000000'))} AS t_with
FROM intervals i JOIN long_carbon c ON c.trading_date = i.trading_date AND c.period = i.period
"""

SOLAR_DAILY_SQL = f"""
WITH {measured_cte(DEFAULT_SCENARIOS_VALUES)},
med AS (
  SELECT trading_date, round_even(median(price_mwh) / 10 * 100, 0) / 100 AS median_spot_c_kwh
  FROM prices WHERE node = 'HUA2201' GROUP BY trading_date)
SELECT m.site_id, m.scenario_id, m.trading_date,
       coalesce(sum(load_kwh), 0.0) AS load_kwh, coalesce(sum(generation_kwh), 0.0) AS generation_kwh,
       coalesce(sum(baseline_cost), 0.0) AS baseline_cost, coalesce(sum(solar_cost), 0.0) AS solar_cost,
       coalesce(sum(export_revenue), 0.0) AS export_revenue,
       coalesce(sum(kg_without), 0.0) AS kg_without, coalesce(sum(kg_with), 0.0) AS kg_with,
       avg(rate_kwh) AS mean_rate_kwh, avg(g_per_kwh) AS mean_g_per_kwh,
       any_value(med.median_spot_c_kwh) AS median_spot_c_kwh
FROM measured m LEFT JOIN med USING (trading_date)
GROUP BY m.site_id, m.scenario_id, m.trading_date
"""

_SUMMARY = """
SELECT site_id, scenario_id,
       coalesce(sum(load_kwh), 0.0) AS load_kwh, coalesce(sum(generation_kwh), 0.0) AS generation_kwh,
       coalesce(sum(baseline_cost), 0.0) AS baseline_cost, coalesce(sum(solar_cost), 0.0) AS solar_cost,
       coalesce(sum(export_revenue), 0.0) AS export_revenue,
       coalesce(sum(solar_cost), 0.0) - coalesce(sum(export_revenue), 0.0) AS final_cost,
       coalesce(sum(t_without), 0.0) AS t_without, coalesce(sum(t_with), 0.0) AS t_with
FROM measured GROUP BY site_id, scenario_id
"""

SOLAR_SAVINGS_SUMMARY_SQL = (
    f"WITH {measured_cte(DEFAULT_SCENARIOS_VALUES, '2022-01-01', '2022-12-31')} {_SUMMARY}"
)

# Every array of the yields as a single-array system of size 250.
_ALL_ARRAYS_250 = '(SELECT DISTINCT CAST("array" AS VARCHAR) AS scenario_id, CAST("array" AS VARCHAR) AS arr, 250.0 AS size FROM solar_yield)'

SOLAR_SYSTEM_COMPARISON_SQL = f"""
WITH {measured_cte(_ALL_ARRAYS_250, '2022-01-01', '2022-12-31')}, s AS ({_SUMMARY})
SELECT site_id, scenario_id AS "array", generation_kwh, baseline_cost, solar_cost, export_revenue,
       final_cost, t_without, t_with
FROM s
"""

SOLAR_SUMMARY_TEXT_SQL = f"""
WITH c AS ({SOLAR_SYSTEM_COMPARISON_SQL})
SELECT site_id, "array",
       format('{{:,.2f}}', generation_kwh) || ' kWh' AS generation_text,
       '$' || format('{{:,.2f}}', baseline_cost) AS baseline_text,
       '$' || format('{{:,.2f}}', solar_cost) AS solar_cost_text,
       '$' || format('{{:,.2f}}', export_revenue) AS revenue_text,
       '$' || format('{{:,.2f}}', final_cost) AS final_cost_text,
       format('{{:,.3f}}', t_without) || ' ton' AS t_without_text,
       format('{{:,.3f}}', t_with) || ' ton' AS t_with_text
FROM c
"""

SOLAR_DAY_DETAIL_SQL = f"""
WITH {measured_cte(DEFAULT_SCENARIOS_VALUES, '2022-02-01', '2022-02-01')}
SELECT site_id, scenario_id, period, load_kwh, generation_kwh, net_kwh, rate_kwh * 100 AS rate_c_kwh,
       price_mwh / 10 AS spot_c_kwh, baseline_cost, solar_cost, export_revenue, kg_without, kg_with
FROM measured
"""

_NORTH_SIZES = (
    "(SELECT CAST(s AS VARCHAR) AS scenario_id, 'North' AS arr, CAST(s AS DOUBLE) AS size "
    "FROM (VALUES (8), (16), (24), (32), (40), (48), (56), (64)) v(s))"
)

SOLAR_SIZE_SWEEP_SQL = f"""
WITH {measured_cte(_NORTH_SIZES, '2022-01-01', '2022-12-31')}, s AS ({_SUMMARY})
SELECT site_id, CAST(scenario_id AS INTEGER) AS size, generation_kwh, baseline_cost, export_revenue,
       final_cost, baseline_cost - final_cost AS saving
FROM s
"""

SOLAR_SELF_CONSUMPTION_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {generation_cte(DEFAULT_SCENARIOS_VALUES)}{NET_LOAD_TAIL},
s AS (
  SELECT site_id, scenario_id, CAST(year(trading_date) AS INTEGER) AS year,
         sum(load_kwh) AS load_kwh, sum(generation_kwh) AS generation_kwh,
         sum(least(greatest(load_kwh, 0.0), generation_kwh)) AS self_used_kwh
  FROM intervals
  WHERE load_kwh IS NOT NULL AND generation_kwh IS NOT NULL
  GROUP BY ALL)
SELECT *, CASE WHEN generation_kwh <> 0 THEN self_used_kwh / generation_kwh END AS self_consumption_share,
          CASE WHEN load_kwh <> 0 THEN self_used_kwh / load_kwh END AS self_sufficiency_share
FROM s
"""

SOLAR_METER_DAY_DETAIL_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {generation_cte(DEFAULT_SCENARIOS_VALUES)}{NET_LOAD_TAIL},
chosen AS (
  SELECT site_id, scenario_id, trading_date, period FROM intervals
  QUALIFY trading_date = min(trading_date) OVER (PARTITION BY site_id, scenario_id))
SELECT c.*, 'meter' AS part, r.icp AS source, r.kwh
FROM chosen c JOIN icp_registry g ON g.site_id = c.site_id
JOIN readings r ON r.icp = g.icp AND r.read_date = c.trading_date AND r.period = c.period
UNION ALL
SELECT c.*, 'array', s.arr, y.unit_yield * s.size
FROM chosen c JOIN locations l ON l.site_id = c.site_id JOIN scen s ON s.scenario_id = c.scenario_id
JOIN yields y ON y.station = l.station AND y.arr = s.arr AND y.trading_date = c.trading_date AND y.period = c.period
"""
