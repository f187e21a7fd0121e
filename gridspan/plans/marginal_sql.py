"""Reference SQL (DuckDB dialect) for the fuels and carbon that follow a change in demand."""

from gridspan.plans.ingest_sql import LONG_CARBON_CTE, LONG_GENERATION_CTE, periods_in
from gridspan.plans.marginal import FUEL_COLUMNS
from gridspan.plans.usage_sql import season, weekend

_FUELS = ", ".join(f"max(mwh) FILTER (WHERE fuel = '{fuel}') AS {c}" for fuel, c in FUEL_COLUMNS.items())
_CHANGES = ", ".join(f"b.{c} - a.{c} AS {c}" for c in (*FUEL_COLUMNS.values(), "emission_t", "total"))


def _slope(measure: str) -> str:
    return f"CASE WHEN line THEN covar_{measure} / var_total END"


MARGINAL_GRID_RESPONSE_SQL = f"""
WITH {LONG_GENERATION_CTE}, {LONG_CARBON_CTE},
wide AS (SELECT trading_date, period, {_FUELS} FROM long_gen GROUP BY ALL),
complete AS (
  SELECT w.*, l.emission_t, {" + ".join(f"w.{c}" for c in FUEL_COLUMNS.values())} AS total
  FROM wide w JOIN long_carbon l USING (trading_date, period)
  WHERE period <= {periods_in('trading_date')}),
known AS (SELECT * FROM complete WHERE total IS NOT NULL AND emission_t IS NOT NULL),
steps AS (
  SELECT b.trading_date, b.period, {_CHANGES} FROM known a JOIN known b
    ON (b.trading_date = a.trading_date AND b.period = a.period + 1)
    OR (b.trading_date = a.trading_date + 1 AND b.period = 1 AND a.period = {periods_in('a.trading_date')})
  WHERE b.period <= 48),
sums AS (
  SELECT {season('trading_date')} AS season, {weekend('trading_date')} AS is_weekend, period, count(*) AS steps,
         count(*) >= 3 AND count(DISTINCT round(total, 9)) > 1 AS line, var_pop(total) AS var_total,
         {", ".join(f"covar_pop({c}, total) AS covar_{c}" for c in (*FUEL_COLUMNS.values(), "emission_t"))}
  FROM steps GROUP BY ALL)
SELECT season, is_weekend, period, steps, {", ".join(f"{_slope(c)} AS {c}" for c in FUEL_COLUMNS.values())},
       1000 * {_slope("emission_t")} AS marginal_g_per_kwh
FROM sums
"""
