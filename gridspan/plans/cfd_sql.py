"""Reference SQL (DuckDB dialect) for the battery and contract back-tests.

Written directly from the definitions with the standard scenario: asset node
HUA2201, hedge node HUB2201, cap 0.2 MWh, windows of three periods starting at
3/15 (phase 1) and 23/37 (phase 2), strikes 100/200 and 200/270, cycle cost 0,
365 days for always-run cycles.
"""

from gridspan.plans.ingest_sql import RESOLVED_PRICES_CTE

PHASES_VALUES = "(VALUES (1, 3, 15, 100.0, 200.0), (2, 23, 37, 200.0, 270.0)) ph(phase, c, d, buy, sell)"


def _daily_legs(first: str, last: str) -> str:
    return f"""
WITH {RESOLVED_PRICES_CTE},
days AS (
  SELECT DISTINCT trading_date FROM prices
  WHERE node IN ('HUA2201', 'HUB2201') AND trading_date BETWEEN DATE '{first}' AND DATE '{last}'),
sums AS (
  SELECT d.trading_date, ph.phase, ph.buy, ph.sell,
    coalesce(sum(CASE WHEN x.node = 'HUA2201' AND x.period BETWEEN ph.c AND ph.c + 2 THEN x.price_mwh END), 0.0) AS a_c,
    coalesce(sum(CASE WHEN x.node = 'HUA2201' AND x.period BETWEEN ph.d AND ph.d + 2 THEN x.price_mwh END), 0.0) AS a_d,
    coalesce(sum(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN ph.c AND ph.c + 2 THEN x.price_mwh END), 0.0) AS h_c,
    coalesce(sum(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN ph.d AND ph.d + 2 THEN x.price_mwh END), 0.0) AS h_d,
    count(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN ph.c AND ph.c + 2 THEN 1 END) AS n_c,
    count(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN ph.d AND ph.d + 2 THEN 1 END) AS n_d
  FROM days d CROSS JOIN {PHASES_VALUES}
  LEFT JOIN prices x ON x.trading_date = d.trading_date AND x.node IN ('HUA2201', 'HUB2201')
  GROUP BY d.trading_date, ph.phase, ph.buy, ph.sell),
legs AS (
  SELECT trading_date, phase,
    a_c AS charge_price_sum, a_d AS discharge_price_sum,
    0.2 * (a_d - a_c) AS asset_value,
    0.2 * h_c AS buy_spot_leg, 0.2 * buy * n_c AS buy_strike_leg,
    0.2 * sell * n_d AS sell_strike_leg, 0.2 * h_d AS sell_spot_leg
  FROM sums),
two_sided AS (
  SELECT *, buy_spot_leg - buy_strike_leg + sell_strike_leg - sell_spot_leg AS cfd_value FROM legs),
ledger AS (
  SELECT trading_date, phase, asset_value, cfd_value,
         CASE WHEN asset_value > 0.0 THEN 1 ELSE 0 END AS run,
         CASE WHEN asset_value > 0.0 THEN cfd_value + asset_value ELSE cfd_value END AS revenue
  FROM two_sided)
"""


_YEAR_2022 = _daily_legs("2022-01-01", "2022-12-31")

BATTERY_ARBITRAGE_SQL = _YEAR_2022 + """
SELECT trading_date, phase, charge_price_sum, discharge_price_sum, asset_value FROM legs
"""

CFD_TWO_SIDED_SQL = _YEAR_2022 + """
SELECT trading_date, phase, buy_spot_leg, buy_strike_leg, sell_strike_leg, sell_spot_leg, cfd_value
FROM two_sided
"""

CFD_SELL_ONLY_SQL = _YEAR_2022 + """
SELECT trading_date, phase, sell_strike_leg, sell_spot_leg, sell_strike_leg - sell_spot_leg AS cfd_value
FROM legs
"""

CFD_LEDGER_SQL = _YEAR_2022 + "SELECT * FROM ledger"

_PHASE_TOTALS = """,
per_phase AS (
  SELECT CAST(phase AS VARCHAR) AS phase, sum(asset_value) AS asset, sum(cfd_value) AS cfd,
         sum(run) AS runs, sum(revenue) AS revenue, 365 AS cycles
  FROM ledger GROUP BY phase),
phases AS (
  SELECT * FROM per_phase
  UNION ALL
  SELECT 'total', sum(asset), sum(cfd), sum(runs), sum(revenue), 730 FROM per_phase)
"""

ALWAYS_RUN_SUMMARY_SQL = _YEAR_2022 + _PHASE_TOTALS + """
SELECT phase, asset AS revenue, cycles * 0.0 AS cost, asset - cycles * 0.0 AS profit,
       CAST(cycles AS BIGINT) AS cycles
FROM phases
"""

CFD_ONLY_SUMMARY_SQL = _YEAR_2022 + _PHASE_TOTALS + "SELECT phase, cfd AS profit FROM phases"

COMBINED_SUMMARY_SQL = _YEAR_2022 + _PHASE_TOTALS + """
SELECT phase, cfd + (asset - cycles * 0.0) AS profit FROM phases
"""

OPTIMISED_SUMMARY_SQL = _YEAR_2022 + _PHASE_TOTALS + """
SELECT phase, CAST(runs AS BIGINT) AS cycles, revenue, runs * 0.0 AS cost, revenue - runs * 0.0 AS profit
FROM phases
"""

CFD_BACKTEST_SQL = _daily_legs("2020-01-01", "2022-12-31") + """,
per_phase AS (
  SELECT year(trading_date) AS year, CAST(phase AS VARCHAR) AS phase, sum(asset_value) AS asset,
         sum(cfd_value) AS cfd, sum(run) AS runs, sum(revenue) AS revenue
  FROM ledger GROUP BY ALL),
with_total AS (
  SELECT * FROM per_phase
  UNION ALL
  SELECT year, 'total', sum(asset), sum(cfd), sum(runs), sum(revenue) FROM per_phase GROUP BY year),
spine AS (
  SELECT y.year, p.phase FROM (VALUES (2020), (2021), (2022)) y(year)
  CROSS JOIN (VALUES ('1'), ('2'), ('total')) p(phase))
SELECT CAST(s.year AS INTEGER) AS year, s.phase,
       coalesce(asset, 0.0) - (CASE WHEN s.phase = 'total' THEN 730 ELSE 365 END) * 0.0 AS always_run_profit,
       coalesce(cfd, 0.0) AS cfd_only_profit,
       coalesce(cfd, 0.0) + (coalesce(asset, 0.0) - (CASE WHEN s.phase = 'total' THEN 730 ELSE 365 END) * 0.0)
         AS combined_profit,
       coalesce(revenue, 0.0) - coalesce(runs, 0) * 0.0 AS optimised_profit,
       CAST(coalesce(runs, 0) AS BIGINT) AS optimised_cycles
FROM spine s LEFT JOIN with_total w ON w.year = s.year AND w.phase = s.phase
"""


def _sweep(option: str, c1: tuple[int, int], c2: tuple[int, int]) -> str:
    """All window pairs per phase, summed per year, combined across phases."""
    cfd = (
        "0.2 * h_c - 0.2 * buy * n_c + 0.2 * sell * n_d - 0.2 * h_d"
        if option == "two_sided"
        else "0.2 * sell * n_d - 0.2 * h_d"
    )
    return f"""
WITH {RESOLVED_PRICES_CTE},
days AS (
  SELECT DISTINCT trading_date FROM prices
  WHERE node IN ('HUA2201', 'HUB2201') AND trading_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'),
pairs AS (
  SELECT 1 AS phase, c.range AS c, d.range AS d, 100.0 AS buy, 200.0 AS sell
  FROM range({c1[0]}, {c1[1] + 1}) c CROSS JOIN range(15, 19) d
  UNION ALL
  SELECT 2, c.range, d.range, 200.0, 270.0
  FROM range({c2[0]}, {c2[1] + 1}) c CROSS JOIN range(37, 41) d),
sums AS (
  SELECT dd.trading_date, pr.phase, pr.c, pr.d, pr.buy, pr.sell,
    coalesce(sum(CASE WHEN x.node = 'HUA2201' AND x.period BETWEEN pr.c AND pr.c + 2 THEN x.price_mwh END), 0.0) AS a_c,
    coalesce(sum(CASE WHEN x.node = 'HUA2201' AND x.period BETWEEN pr.d AND pr.d + 2 THEN x.price_mwh END), 0.0) AS a_d,
    coalesce(sum(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN pr.c AND pr.c + 2 THEN x.price_mwh END), 0.0) AS h_c,
    coalesce(sum(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN pr.d AND pr.d + 2 THEN x.price_mwh END), 0.0) AS h_d,
    count(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN pr.c AND pr.c + 2 THEN 1 END) AS n_c,
    count(CASE WHEN x.node = 'HUB2201' AND x.period BETWEEN pr.d AND pr.d + 2 THEN 1 END) AS n_d
  FROM days dd CROSS JOIN pairs pr
  LEFT JOIN prices x ON x.trading_date = dd.trading_date AND x.node IN ('HUA2201', 'HUB2201')
  GROUP BY ALL),
daily AS (
  SELECT trading_date, phase, c, d, 0.2 * (a_d - a_c) AS asset, {cfd} AS cfd FROM sums),
yearly AS (
  SELECT year(trading_date) AS year, phase, c, d, sum(asset) AS asset, sum(cfd) AS cfd,
         sum(CASE WHEN asset > 0.0 THEN cfd + asset ELSE cfd END)
           - sum(CASE WHEN asset > 0.0 THEN 1 ELSE 0 END) * 0.0 AS opt
  FROM daily GROUP BY ALL),
spine AS (
  SELECT y.year, pr.phase, pr.c, pr.d FROM (VALUES (2020), (2021), (2022)) y(year) CROSS JOIN pairs pr),
per_pair AS (
  SELECT s.year, s.phase, s.c, s.d, coalesce(asset, 0.0) AS asset, coalesce(cfd, 0.0) AS cfd,
         coalesce(opt, 0.0) AS opt
  FROM spine s LEFT JOIN yearly USING (year, phase, c, d))
SELECT CAST(p1.year AS INTEGER) AS year, CAST(p1.c AS INTEGER) AS c1, CAST(p1.d AS INTEGER) AS d1,
       CAST(p2.c AS INTEGER) AS c2, CAST(p2.d AS INTEGER) AS d2,
       p1.opt AS optimised_profit_1, p2.opt AS optimised_profit_2, p1.opt + p2.opt AS optimised_profit_total,
       p1.cfd + p2.cfd AS cfd_only_total, (p1.asset + p2.asset) - 730 * 0.0 AS always_run_total,
       (p1.cfd + p2.cfd) + ((p1.asset + p2.asset) - 730 * 0.0) AS combined_total
FROM per_pair p1 JOIN per_pair p2 ON p1.year = p2.year AND p1.phase = 1 AND p2.phase = 2
"""


CFD_SCENARIO_SWEEP_SQL = _sweep("two_sided", (3, 6), (23, 26))
CFD_SELL_ONLY_SWEEP_SQL = _sweep("sell_only", (1, 12), (21, 34))

NODE_PRICE_SPREAD_SQL = f"""
WITH {RESOLVED_PRICES_CTE},
p AS (SELECT * FROM prices WHERE node IN ('HUA2201', 'HUB2201')
      AND trading_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'),
days AS (SELECT DISTINCT trading_date FROM p),
a AS (SELECT trading_date, avg(price_mwh) AS asset_avg_mwh FROM p WHERE node = 'HUA2201' GROUP BY 1),
h AS (SELECT trading_date, avg(price_mwh) AS hedge_avg_mwh FROM p WHERE node = 'HUB2201' GROUP BY 1),
g AS (
  SELECT x.trading_date, avg(x.price_mwh - y.price_mwh) AS avg_gap_mwh,
         max(abs(x.price_mwh - y.price_mwh)) AS max_abs_gap_mwh,
         count(x.price_mwh - y.price_mwh) AS matched_periods
  FROM p x JOIN p y ON x.trading_date = y.trading_date AND x.period = y.period
                    AND x.node = 'HUA2201' AND y.node = 'HUB2201'
  GROUP BY 1)
SELECT d.trading_date, a.asset_avg_mwh, h.hedge_avg_mwh, g.avg_gap_mwh, g.max_abs_gap_mwh,
       coalesce(g.matched_periods, 0) AS matched_periods
FROM days d LEFT JOIN a USING (trading_date) LEFT JOIN h USING (trading_date) LEFT JOIN g USING (trading_date)
"""
