"""Reference SQL (DuckDB dialect) for household usage, patterns, tariffs and bills.

Quantiles are written with the linear interpolation the Spark jobs use: for
sorted values v[0..n-1] and pos = (n-1)q, v[lo] when v[lo] = v[hi], else
(hi - pos) v[lo] + (pos - lo) v[hi].  Rounding to 3 places is half to even.
"""

from gridspan.plans.ingest_sql import (
    LONG_CARBON_CTE,
    RESOLVED_PRICES_CTE,
    RESOLVED_READINGS_CTE,
    TARIFF_RATES_CTE,
    WEATHER_LINES_CTE,
)


def quantile(values: str, q: float) -> str:
    """Interpolated quantile of a list column (sorted inside)."""
    v = f"list_sort({values})"
    n = f"len({values})"
    pos = f"(({n} - 1) * CAST({q!r} AS DOUBLE))"
    lo = f"CAST(floor({pos}) AS BIGINT)"
    hi = f"CAST(ceil({pos}) AS BIGINT)"
    return (
        f"(CASE WHEN {v}[{lo} + 1] = {v}[{hi} + 1] THEN {v}[{lo} + 1] "
        f"ELSE ({hi} - {pos}) * {v}[{lo} + 1] + ({pos} - {lo}) * {v}[{hi} + 1] END)"
    )


def round3(x: str) -> str:
    return f"(round_even(({x}) * 1000, 0) / 1000)"


SEASON = "(CASE WHEN month({d}) BETWEEN 5 AND 10 THEN 'high' ELSE 'low' END)"
WEEKEND = "(dayofweek({d}) IN (0, 6))"


def season(d: str) -> str:
    return SEASON.format(d=d)


def weekend(d: str) -> str:
    return WEEKEND.format(d=d)


DAILY_USAGE_CTE = f"""
{RESOLVED_READINGS_CTE},
daily AS (
  SELECT icp, read_date, coalesce(sum(kwh), 0.0) AS daily_kwh FROM readings GROUP BY icp, read_date),
daily_w AS (SELECT *, max(read_date) OVER (PARTITION BY icp) AS last_date FROM daily),
daily_usage AS (
  SELECT icp, read_date, daily_kwh, dayname(read_date) AS day_name,
         {weekend('read_date')} AS is_weekend
  FROM daily_w WHERE read_date >= last_date - 364)
"""

TYPICAL_DAYS_CTE = f"""
{DAILY_USAGE_CTE},
du_season AS (SELECT *, {season('read_date')} AS season FROM daily_usage),
bounds AS (
  SELECT icp, season, {quantile('list(daily_kwh)', 0.25)} AS q1, {quantile('list(daily_kwh)', 0.75)} AS q3
  FROM du_season GROUP BY icp, season),
kept AS (
  SELECT d.icp, d.read_date, d.season, d.is_weekend
  FROM du_season d JOIN bounds b USING (icp, season) WHERE d.daily_kwh BETWEEN b.q1 AND b.q3),
typical AS (
  SELECT r.icp, k.season, k.is_weekend, r.read_date, r.period, r.kwh
  FROM readings r JOIN kept k USING (icp, read_date))
"""

LOAD_PATTERN_CTE = f"""
{TYPICAL_DAYS_CTE},
slots AS (
  SELECT icp, season, is_weekend, period,
         {round3(quantile('list(kwh)', 0.6))} AS pattern_kwh,
         {round3('min(kwh)')} AS min_kwh, {round3('max(kwh)')} AS max_kwh
  FROM typical WHERE kwh IS NOT NULL AND period BETWEEN 1 AND 48
  GROUP BY icp, season, is_weekend, period),
load_pattern AS (
  SELECT *, sum(pattern_kwh) OVER (PARTITION BY icp, season, is_weekend) AS day_total_kwh FROM slots)
"""

CARBON_PATTERN_CTE = f"""
{LONG_CARBON_CTE},
carbon_pattern AS (
  SELECT {season('trading_date')} AS season, {weekend('trading_date')} AS is_weekend, period,
         {round3(quantile('list(g_per_kwh)', 0.35))} AS ci_p35,
         {round3('min(g_per_kwh)')} AS ci_min, {round3('max(g_per_kwh)')} AS ci_max
  FROM long_carbon
  WHERE trading_date >= DATE '2022-01-01' AND period BETWEEN 1 AND 48 AND g_per_kwh IS NOT NULL
  GROUP BY ALL)
"""

PRICED_PATTERN_CTE = f"""
{LOAD_PATTERN_CTE}, {CARBON_PATTERN_CTE}, {TARIFF_RATES_CTE},
plans AS (SELECT DISTINCT plan_id FROM rates),
priced AS (
  SELECT lp.icp, pl.plan_id, lp.season, lp.is_weekend, lp.period, lp.pattern_kwh, r.rate_kwh,
         cp.ci_p35 AS ci_g_per_kwh, lp.pattern_kwh AS proposal_kwh
  FROM load_pattern lp CROSS JOIN plans pl
  LEFT JOIN rates r ON r.plan_id = pl.plan_id AND r.is_weekend = lp.is_weekend AND r.period = lp.period
  LEFT JOIN carbon_pattern cp ON cp.season = lp.season AND cp.is_weekend = lp.is_weekend
                              AND cp.period = lp.period)
"""

PROPOSED_CTE = f"""
{PRICED_PATTERN_CTE},
edits AS (
  SELECT icp, season, is_weekend, period, proposal_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY icp, season, is_weekend, period
                                 ORDER BY edited_at DESC,
                                          CASE WHEN isnan(proposal_kwh) THEN NULL ELSE proposal_kwh END
                                            DESC NULLS LAST) AS rn
    FROM shift_requests) WHERE rn = 1),
proposed AS (
  SELECT p.icp, p.plan_id, p.season, p.is_weekend, p.period, p.pattern_kwh,
         coalesce(CASE WHEN isnan(e.proposal_kwh) THEN NULL ELSE e.proposal_kwh END, p.pattern_kwh)
           AS proposal_kwh,
         p.rate_kwh, p.ci_g_per_kwh, 1 AS billable
  FROM priced p LEFT JOIN edits e
    ON e.icp = p.icp AND e.season = p.season AND e.is_weekend = p.is_weekend AND e.period = p.period)
"""

DAY_COST_CTE = f"""
{PROPOSED_CTE},
day_cost AS (
  SELECT icp, plan_id, season, is_weekend,
    coalesce(sum(rate_kwh * pattern_kwh * billable), 0.0) AS pattern_cost,
    coalesce(sum(rate_kwh * proposal_kwh * billable), 0.0) AS proposal_cost,
    coalesce(sum(ci_g_per_kwh * pattern_kwh / 1000), 0.0) AS pattern_kg,
    coalesce(sum(ci_g_per_kwh * proposal_kwh / 1000), 0.0) AS proposal_kg,
    coalesce(sum(pattern_kwh), 0.0) - coalesce(sum(proposal_kwh), 0.0) AS unallocated_kwh
  FROM proposed GROUP BY icp, plan_id, season, is_weekend)
"""

# Days of 2022 per season and day type.
DAY_COUNTS_2022 = "(VALUES ('high', false, 131), ('high', true, 53), ('low', false, 129), ('low', true, 52)) dc(season, is_weekend, days)"

PROJECTION_CTE = f"""
{DAY_COST_CTE},
projection AS (
  SELECT icp, plan_id,
    sum(pattern_cost * days) AS annual_pattern_cost,
    sum(proposal_cost * days) AS annual_proposal_cost,
    sum(pattern_kg * days) AS annual_pattern_kg,
    sum(proposal_kg * days) AS annual_proposal_kg,
    CAST(count(*) AS INTEGER) AS day_types
  FROM day_cost JOIN {DAY_COUNTS_2022} USING (season, is_weekend)
  GROUP BY icp, plan_id)
"""

DAILY_USAGE_SQL = f"WITH {DAILY_USAGE_CTE} SELECT * FROM daily_usage"
TYPICAL_DAYS_SQL = f"WITH {TYPICAL_DAYS_CTE} SELECT * FROM typical"
LOAD_PATTERN_SQL = f"WITH {LOAD_PATTERN_CTE} SELECT * FROM load_pattern"
APPROX_LOAD_PATTERN_SQL = LOAD_PATTERN_SQL
CARBON_PATTERN_SQL = f"WITH {CARBON_PATTERN_CTE} SELECT * FROM carbon_pattern"
PRICED_PATTERN_SQL = f"WITH {PRICED_PATTERN_CTE} SELECT * FROM priced"
APPLY_PROPOSAL_SQL = f"WITH {PROPOSED_CTE} SELECT * FROM proposed"
TYPICAL_DAY_COST_SQL = f"WITH {DAY_COST_CTE} SELECT * FROM day_cost"
HOUSEHOLD_BILL_PROJECTION_SQL = f"WITH {PROJECTION_CTE} SELECT * FROM projection"

CHEAPEST_PLAN_SQL = f"""
WITH {PROJECTION_CTE},
eligible AS (
  SELECT icp, plan_id FROM priced GROUP BY icp, plan_id HAVING count(*) FILTER (WHERE rate_kwh IS NULL) = 0),
costs AS (
  SELECT p.icp, p.plan_id, p.annual_pattern_cost FROM projection p JOIN eligible USING (icp, plan_id)),
best AS (
  SELECT icp, plan_id AS best_plan_id, annual_pattern_cost AS best_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY icp ORDER BY annual_pattern_cost, plan_id) AS rn FROM costs)
  WHERE rn = 1)
SELECT b.icp, b.best_plan_id, b.best_cost, r.plan_id AS own_plan_id, c.annual_pattern_cost AS own_cost,
       c.annual_pattern_cost - b.best_cost AS saving
FROM best b LEFT JOIN icp_registry r ON r.icp = b.icp
LEFT JOIN costs c ON c.icp = b.icp AND c.plan_id = r.plan_id
"""

CALENDAR_DAY_COUNTS_SQL = f"""
WITH years AS (SELECT DISTINCT CAST(year(read_date) AS INTEGER) AS year FROM interval_reads
               WHERE read_date IS NOT NULL),
dates AS (
  SELECT year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM years)
SELECT year, {season('d')} AS season, {weekend('d')} AS is_weekend, count(*) AS days FROM dates GROUP BY ALL
"""

DAY_INTERVAL_STATS_SQL = f"""
WITH {RESOLVED_READINGS_CTE}
SELECT icp, read_date, coalesce(sum(kwh), 0.0) AS total_kwh, max(kwh) AS max_kwh, min(kwh) AS min_kwh,
       count(kwh) AS periods
FROM readings GROUP BY icp, read_date
"""

SERIES_EXTENT_SQL = f"""
WITH {RESOLVED_READINGS_CTE}
SELECT icp, min(read_date) AS first_date, max(read_date) AS last_date,
       min(kwh) FILTER (WHERE kwh > 0) AS min_positive_kwh, max(kwh) AS max_kwh
FROM readings GROUP BY icp
"""

METER_EMISSIONS_FOOTPRINT_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {LONG_CARBON_CTE}
SELECT r.icp, CAST(year(r.read_date) AS INTEGER) AS year,
       coalesce(sum(r.kwh), 0.0) AS kwh_total,
       coalesce(sum(r.kwh * c.g_per_kwh / 1000) FILTER (WHERE c.g_per_kwh IS NOT NULL), 0.0) AS kg,
       coalesce(sum(r.kwh) FILTER (WHERE c.g_per_kwh IS NULL), 0.0) AS unmatched_kwh
FROM readings r LEFT JOIN long_carbon c ON c.trading_date = r.read_date AND c.period = r.period
GROUP BY ALL
"""

ACTUAL_BILL_ON_TARIFF_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {TARIFF_RATES_CTE}
SELECT r.icp, CAST(year(r.read_date) AS INTEGER) AS year, g.plan_id,
       coalesce(sum(r.kwh), 0.0) AS kwh_total,
       coalesce(sum(r.kwh * t.rate_kwh) FILTER (WHERE t.rate_kwh IS NOT NULL), 0.0) AS cost,
       coalesce(sum(r.kwh) FILTER (WHERE t.rate_kwh IS NULL), 0.0) AS unpriced_kwh
FROM readings r JOIN icp_registry g ON g.icp = r.icp AND g.plan_id IS NOT NULL
LEFT JOIN rates t ON t.plan_id = g.plan_id AND t.is_weekend = {weekend('r.read_date')} AND t.period = r.period
GROUP BY ALL
"""

SPOT_EXPOSURE_COST_SQL = f"""
WITH {RESOLVED_READINGS_CTE}, {RESOLVED_PRICES_CTE},
s AS (
  SELECT r.icp, CAST(year(r.read_date) AS INTEGER) AS year, g.node,
         coalesce(sum(r.kwh), 0.0) AS kwh_total,
         coalesce(sum(r.kwh * p.price_mwh / 1000) FILTER (WHERE p.price_mwh IS NOT NULL), 0.0) AS spot_cost,
         coalesce(sum(r.kwh) FILTER (WHERE p.price_mwh IS NULL), 0.0) AS unpriced_kwh,
         sum(r.kwh) FILTER (WHERE p.price_mwh IS NOT NULL) AS priced_kwh
  FROM readings r JOIN icp_registry g ON g.icp = r.icp AND g.node IS NOT NULL
  LEFT JOIN prices p ON p.node = g.node AND p.trading_date = r.read_date AND p.period = r.period
  GROUP BY ALL)
SELECT icp, year, node, kwh_total, spot_cost, unpriced_kwh,
       CASE WHEN priced_kwh <> 0 THEN 1000.0 * spot_cost / priced_kwh END AS avg_price_mwh
FROM s
"""

USAGE_WITH_WEATHER_SQL = f"""
WITH {DAILY_USAGE_CTE}, {WEATHER_LINES_CTE},
weather AS (
  SELECT station, obs_date,
         round_even(avg(tmax_c) * 100, 0) / 100 AS tmax_c,
         round_even(avg(tmin_c) * 100, 0) / 100 AS tmin_c,
         round_even(coalesce((avg(tmax_c) + avg(tmin_c)) / 2, avg(tmax_c), avg(tmin_c)) * 100, 0) / 100
           AS tavg_c
  FROM weather_data GROUP BY station, obs_date),
spans AS (
  SELECT u.icp, g.station, max(u.read_date) AS last_date
  FROM daily_usage u LEFT JOIN icp_registry g ON g.icp = u.icp GROUP BY u.icp, g.station),
days AS (
  SELECT icp, station,
         CAST(unnest(generate_series(last_date - 364, last_date, INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM spans)
SELECT d.icp, d.obs_date, u.daily_kwh, w.tmin_c, w.tavg_c, w.tmax_c
FROM days d
LEFT JOIN daily_usage u ON u.icp = d.icp AND u.read_date = d.obs_date
LEFT JOIN weather w ON w.station = d.station AND w.obs_date = d.obs_date
WHERE u.icp IS NOT NULL OR w.station IS NOT NULL
"""

WEATHER_NORMALISED_USAGE_SQL = f"""
WITH daily AS ({USAGE_WITH_WEATHER_SQL}), {WEATHER_LINES_CTE},
normals AS (
  SELECT station, avg(tavg) AS normal_tavg_c FROM (
    SELECT station, obs_date,
           round_even(coalesce((avg(tmax_c) + avg(tmin_c)) / 2, avg(tmax_c), avg(tmin_c)) * 100, 0) / 100 AS tavg
    FROM weather_data GROUP BY station, obs_date)
  GROUP BY station),
lines AS (
  SELECT icp, count(*) FILTER (WHERE daily_kwh IS NOT NULL AND tavg_c IS NOT NULL) AS days,
         avg(daily_kwh) FILTER (WHERE tavg_c IS NOT NULL) AS mean_daily_kwh,
         count(DISTINCT tavg_c) FILTER (WHERE daily_kwh IS NOT NULL) AS warmths,
         count(DISTINCT daily_kwh) FILTER (WHERE tavg_c IS NOT NULL) AS energies,
         regr_slope(daily_kwh, tavg_c) AS slope, regr_intercept(daily_kwh, tavg_c) AS start,
         regr_r2(daily_kwh, tavg_c) AS r2
  FROM daily GROUP BY icp)
SELECT l.icp, l.days, l.mean_daily_kwh, CASE WHEN days >= 3 AND warmths > 1 THEN slope END AS kwh_per_degree,
       CASE WHEN days >= 3 AND warmths > 1 AND energies > 1 THEN r2 END AS r_squared, n.normal_tavg_c,
       CASE WHEN days >= 3 AND warmths > 1 THEN start + slope * n.normal_tavg_c END AS normal_daily_kwh
FROM lines l LEFT JOIN icp_registry g ON g.icp = l.icp LEFT JOIN normals n ON n.station = g.station
"""


MONTHLY_PEAK_DEMAND_SQL = f"""
WITH {RESOLVED_READINGS_CTE},
ranked AS (
  SELECT *, CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
         row_number() OVER (PARTITION BY icp, year(read_date), month(read_date)
                            ORDER BY kwh DESC, read_date, period) AS rn
  FROM readings WHERE kwh IS NOT NULL)
SELECT icp, year, month, max(kwh) * 2 AS peak_kw,
       any_value(read_date) FILTER (WHERE rn = 1) AS peak_date,
       any_value(period) FILTER (WHERE rn = 1) AS peak_period,
       avg(kwh) * 2 AS avg_kw,
       CASE WHEN max(kwh) * 2 > 0 THEN avg(kwh) * 2 / (max(kwh) * 2) END AS load_factor,
       count(*) AS periods
FROM ranked GROUP BY icp, year, month
"""
