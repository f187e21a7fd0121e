"""Reference SQL (DuckDB dialect) for the meter read validation report."""

from gridspan.plans.ingest_sql import nan_null, period_of, periods_in

INTERVAL_READ_QUALITY_SQL = f"""
WITH parsed AS (
  SELECT *, {period_of('trading_period')} AS period, {nan_null('kwh')} AS kwh_clean
  FROM interval_reads),
flagged AS (
  SELECT *, coalesce(period >= 1 AND period <= {periods_in('read_date')}, false) AS good_label FROM parsed),
counts AS (
  SELECT icp, min(read_date) AS first_date, max(read_date) AS last_date,
         count(*) FILTER (WHERE kwh_clean IS NULL) AS null_rows,
         count(*) FILTER (WHERE read_type = 'E') AS estimate_rows,
         count(*) FILTER (WHERE NOT good_label) AS bad_label_rows,
         count(*) AS n_rows
  FROM flagged GROUP BY icp),
distinct_rows AS (
  SELECT icp, count(*) AS n_distinct FROM (SELECT DISTINCT icp, meter_serial, register, read_date,
    trading_period, kwh, read_type, source_file, loaded_at FROM interval_reads) GROUP BY icp),
present AS (
  SELECT icp, count(*) AS present_slots FROM (SELECT DISTINCT icp, read_date, period FROM flagged
  WHERE good_label) GROUP BY icp),
revised AS (
  SELECT icp, count(*) AS revised_keys FROM (
    SELECT icp, meter_serial, register, read_date, period
    FROM (SELECT DISTINCT icp, meter_serial, register, read_date, period, kwh_clean, read_type
          FROM flagged WHERE good_label)
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY icp),
spans AS (
  SELECT icp, sum({periods_in('d')}) AS expected_slots FROM (
    SELECT icp, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS d
    FROM counts) GROUP BY icp)
SELECT c.icp, c.first_date, c.last_date, CAST(s.expected_slots AS BIGINT) AS expected_slots,
       CAST(coalesce(p.present_slots, 0) AS BIGINT) AS present_slots,
       CAST(s.expected_slots - coalesce(p.present_slots, 0) AS BIGINT) AS missing_slots,
       c.null_rows, c.estimate_rows, c.n_rows - d.n_distinct AS repeated_rows,
       CAST(coalesce(r.revised_keys, 0) AS BIGINT) AS revised_keys, c.bad_label_rows,
       c.icp IN (SELECT icp FROM icp_registry) AS in_registry
FROM counts c JOIN spans s USING (icp) JOIN distinct_rows d USING (icp)
LEFT JOIN present p USING (icp) LEFT JOIN revised r USING (icp)
"""
