"""Reference SQL (DuckDB dialect) for the ingest steps, written from their definitions.

Tests run these over the raw tables, registered as views under their own
names, and compare the results with the Spark jobs.  The CTE fragments are
shared by the SQL of later steps.
"""

PERIOD_OF_LABEL = """(CASE
  WHEN regexp_full_match({label}, '[0-9]{{1,2}}:(00|30)')
    THEN CAST(split_part({label}, ':', 1) AS INTEGER) * 2
         + CAST(split_part({label}, ':', 2) AS INTEGER) // 30 + 1
  WHEN regexp_full_match({label}, 'TP[0-9]{{1,3}}') THEN CAST(substr({label}, 3) AS INTEGER)
END)"""

PERIODS_IN_DAY = """(CASE
  WHEN month({d}) = 4 AND dayofweek({d}) = 0 AND day({d}) <= 7 THEN 50
  WHEN month({d}) = 9 AND dayofweek({d}) = 0 AND day({d}) >= 24 THEN 46
  ELSE 48 END)"""


def period_of(label: str) -> str:
    return PERIOD_OF_LABEL.format(label=label)


def periods_in(d: str) -> str:
    return PERIODS_IN_DAY.format(d=d)


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


RESOLVED_READINGS_CTE = f"""
reads_parsed AS (
  SELECT icp, meter_serial, register, read_date, {period_of('trading_period')} AS period,
         {nan_null('kwh')} AS kwh, read_type, loaded_at
  FROM interval_reads),
reads_good AS (
  SELECT * FROM reads_parsed WHERE period >= 1 AND period <= {periods_in('read_date')}),
reads_win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY icp, meter_serial, register, read_date, period
      ORDER BY loaded_at DESC, (read_type = 'A') DESC, kwh DESC NULLS LAST) AS rn
    FROM reads_good) WHERE rn = 1),
readings AS (
  SELECT icp, read_date, CAST(period AS INTEGER) AS period, sum(kwh) AS kwh
  FROM reads_win GROUP BY icp, read_date, period)
"""

RESOLVED_PRICES_CTE = f"""
prices AS (
  SELECT node, trading_date, period, price_mwh, is_final FROM (
    SELECT node, trading_date, CAST(trading_period AS INTEGER) AS period,
           {nan_null('price_mwh')} AS price_mwh, price_type = 'F' AS is_final,
           row_number() OVER (
             PARTITION BY node, trading_date, trading_period
             ORDER BY (price_type = 'F') DESC, published_at DESC,
                      {nan_null('price_mwh')} DESC NULLS LAST) AS rn
    FROM node_prices) WHERE rn = 1)
"""

FUELS_VALUES = "(VALUES ('Wind', 1), ('Hydro', 2), ('Geo', 3), ('Gas', 4), ('Diesel', 5), ('Coal', 6), ('Co-Gen', 7)) f(fuel, fuel_rank)"

LONG_GENERATION_CTE = f"""
gen_units AS (
  SELECT DISTINCT ON (gen_code, trading_date) * FROM generation_detail),
gen_known AS (
  SELECT g.*, f.fuel FROM gen_units g JOIN {FUELS_VALUES}
    ON lower(trim(g.fuel_code)) = lower(f.fuel)),
gen_cells AS (
  SELECT fuel, trading_date, CAST(regexp_extract(col, '[0-9]+') AS INTEGER) AS period, value
  FROM (UNPIVOT (SELECT fuel, trading_date, COLUMNS('^tp[0-9]+$') FROM gen_known)
        ON COLUMNS('^tp[0-9]+$') INTO NAME col VALUE value)),
gen_sums AS (
  SELECT fuel, trading_date, period, sum(value) AS mwh FROM gen_cells GROUP BY ALL),
gen_present AS (SELECT DISTINCT fuel, trading_date FROM gen_known),
gen_dates AS (SELECT DISTINCT trading_date FROM generation_detail),
long_gen AS (
  SELECT f.fuel, d.trading_date, p.period,
         CASE WHEN gp.fuel IS NULL THEN 0.0 ELSE gs.mwh END AS mwh
  FROM gen_dates d
  CROSS JOIN {FUELS_VALUES}
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS period FROM range(1, 51)) p
  LEFT JOIN gen_present gp ON gp.fuel = f.fuel AND gp.trading_date = d.trading_date
  LEFT JOIN gen_sums gs ON gs.fuel = f.fuel AND gs.trading_date = d.trading_date
                        AND gs.period = p.period)
"""

LONG_CARBON_CTE = """
carbon_days AS (SELECT DISTINCT ON (trading_date) * FROM carbon_intensity),
c_int AS (
  SELECT trading_date, CAST(regexp_extract(col, '[0-9]+') AS INTEGER) AS period, value AS g_per_kwh
  FROM (SELECT trading_date, COLUMNS('^c_int[0-9]+$') FROM carbon_days)
       UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^c_int[0-9]+$')))),
c_etp AS (
  SELECT trading_date, CAST(regexp_extract(col, '[0-9]+') AS INTEGER) AS period, value AS emission_t
  FROM (SELECT trading_date, COLUMNS('^etp[0-9]+$') FROM carbon_days)
       UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^etp[0-9]+$')))),
long_carbon AS (
  SELECT trading_date, period,
         CASE WHEN isnan(g_per_kwh) THEN NULL ELSE g_per_kwh END AS g_per_kwh,
         CASE WHEN isnan(emission_t) THEN NULL ELSE emission_t END AS emission_t
  FROM c_int FULL JOIN c_etp USING (trading_date, period))
"""

TARIFF_RATES_CTE = f"""
tariff_long AS (
  FROM tariff_sheet
  UNPIVOT INCLUDE NULLS (rate_kwh FOR plan_id IN (COLUMNS(* EXCLUDE (is_we, trading_period))))),
rates AS (
  SELECT plan_id,
         CASE upper(trim(is_we)) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_weekend,
         {period_of('trading_period')} AS period,
         CAST(rate_kwh AS DOUBLE) AS rate_kwh
  FROM tariff_long
  WHERE upper(trim(is_we)) IN ('TRUE', 'FALSE') AND {period_of('trading_period')} IS NOT NULL)
"""

DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

WEATHER_LINES_CTE = f"""
wl AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rk,
         count(*) OVER (PARTITION BY file_name) AS n_lines
  FROM weather_lines),
wl_header AS (
  SELECT file_name, list_transform(string_split(line, ','), lambda x: trim(x)) AS h
  FROM wl WHERE rk = 16),
wl_body AS (
  SELECT string_split(line, ',') AS f, h
  FROM wl JOIN wl_header USING (file_name)
  WHERE rk > 16 AND rk <= n_lines - 7 AND trim(line) <> ''),
wl_fields AS (
  SELECT trim(f[list_position(h, 'Station')]) AS st, trim(f[list_position(h, 'Date(NZST)')]) AS dt,
         trim(f[list_position(h, 'Tmax(C)')]) AS tx, trim(f[list_position(h, 'Tmin(C)')]) AS tn
  FROM wl_body),
wl_typed AS (
  SELECT
    CASE WHEN regexp_full_match(st, '[0-9]+') THEN CAST(st AS INTEGER) END AS station,
    CASE WHEN regexp_full_match(dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN
      CAST(try_strptime(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(dt, '/', 3) AS INTEGER) >= 69
             THEN 1900 + CAST(split_part(dt, '/', 3) AS INTEGER)
             ELSE 2000 + CAST(split_part(dt, '/', 3) AS INTEGER) END,
        CAST(split_part(dt, '/', 2) AS INTEGER), CAST(split_part(dt, '/', 1) AS INTEGER)),
        '%Y-%m-%d') AS DATE) END AS obs_date,
    tx, tn
  FROM wl_fields),
weather_data AS (
  SELECT station, obs_date,
         CASE WHEN tx IS NULL OR tx IN ('', '-') THEN NULL ELSE CAST(tx AS DOUBLE) END AS tmax_c,
         CASE WHEN tn IS NULL OR tn IN ('', '-') THEN NULL ELSE CAST(tn AS DOUBLE) END AS tmin_c
  FROM wl_typed
  WHERE station IS NOT NULL AND obs_date IS NOT NULL
    AND (tx IS NULL OR tx IN ('', '-') OR regexp_full_match(tx, {DECIMAL_RE}))
    AND (tn IS NULL OR tn IN ('', '-') OR regexp_full_match(tn, {DECIMAL_RE})))
"""


def temperature_summary_sql(keys: str) -> str:
    return f"""
SELECT {keys},
       round_even(avg(tmax_c) * 100, 0) / 100 AS tmax_c,
       round_even(avg(tmin_c) * 100, 0) / 100 AS tmin_c,
       round_even(coalesce((avg(tmax_c) + avg(tmin_c)) / 2, avg(tmax_c), avg(tmin_c)) * 100, 0) / 100
         AS tavg_c
FROM weather_data GROUP BY {keys}
"""


INGEST_INTERVAL_READS_SQL = f"WITH {RESOLVED_READINGS_CTE} SELECT icp, read_date, period, kwh FROM readings"

INGEST_NODE_PRICES_SQL = f"WITH {RESOLVED_PRICES_CTE} SELECT * FROM prices"

INGEST_GENERATION_DETAIL_SQL = f"WITH {LONG_GENERATION_CTE} SELECT fuel, trading_date, period, mwh FROM long_gen"

INGEST_CARBON_INTENSITY_SQL = f"WITH {LONG_CARBON_CTE} SELECT * FROM long_carbon"

INGEST_TARIFF_SHEET_SQL = f"WITH {TARIFF_RATES_CTE} SELECT * FROM rates"

INGEST_WEATHER_REPORTS_SQL = f"WITH {WEATHER_LINES_CTE} " + temperature_summary_sql(
    "station, obs_date"
)

REGIONAL_DAILY_WEATHER_SQL = f"WITH {WEATHER_LINES_CTE} " + temperature_summary_sql("obs_date")

INGEST_SOLAR_YIELD_SQL = f"""
SELECT station, CAST("array" AS VARCHAR) AS "array", trading_date,
       {period_of('trading_period')} AS period, {nan_null('yield_kw_m2')} AS unit_yield
FROM solar_yield WHERE {period_of('trading_period')} IS NOT NULL
"""
