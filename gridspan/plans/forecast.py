"""Forecasts: each connection's coming daily energy, and future contract value.

Both are built from Spark aggregates so that every connection or phase is a
group of one distributed job; no history is collected to the driver.

* Daily energy: for each connection, the last week's median scaled by the
  weekly shape of its last ``weeks`` weeks, all by default (each weekday's median relative to
  those weeks' median), for each of the ``horizon`` days after its last
  reading; ``forecast_accuracy`` scores it on held-out days.
* Contract value: per phase, monthly contract-for-difference value over the
  back-test years is fitted with a linear trend in month number
  (``regr_slope`` / ``regr_intercept``) plus a calendar-month offset (the
  mean residual of that month); the fit is projected ``months`` ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.plans import cfd
from gridspan.plans.ingest import resolve_readings
from gridspan.plans.usage import daily_usage_of
from gridspan.sources.raw import RawTables


def weekday_forecast(daily: DataFrame, horizon: int = 28, weeks: int | None = None) -> DataFrame:
    """Forecast ``daily`` (icp, read_date, daily_kwh) ``horizon`` days past each series.

    The level is the median of the last seven days; the weekly shape is each
    weekday's median over the last ``weeks`` weeks (all by default) relative to those weeks'
    median.  Medians keep the rare metering spikes from moving the forecast.
    Forecast = level x shape of the target's weekday.
    """
    last = daily.groupBy("icp").agg(F.max("read_date").alias("last_date"))
    recent = daily.join(last, "icp")
    if weeks is not None:
        recent = recent.where(F.col("read_date") > F.date_sub("last_date", 7 * weeks))
    by_weekday = recent.groupBy("icp", F.dayofweek("read_date").alias("dow")).agg(
        F.median("daily_kwh").alias("weekday_kwh")
    )
    level = recent.groupBy("icp").agg(
        F.median("daily_kwh").alias("period_kwh"),
        F.median(F.when(F.col("read_date") > F.date_sub("last_date", 7), F.col("daily_kwh"))).alias(
            "week_kwh"
        ),
        F.count(F.lit(1)).alias("basis_days"),
    )
    future = last.select(
        "icp",
        "last_date",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias(
            "forecast_date"
        ),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    shape = F.coalesce(F.try_divide(F.col("weekday_kwh"), F.col("period_kwh")), F.lit(1.0))
    return (
        future.join(by_weekday, ["icp", "dow"], "left")
        .join(level, "icp")
        .select(
            "icp",
            "forecast_date",
            F.datediff("forecast_date", "last_date").alias("horizon_days"),
            (F.coalesce("week_kwh", "period_kwh") * shape).alias("forecast_kwh"),
            F.col("basis_days").cast("long").alias("basis_days"),
        )
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 28, weeks: int | None = None
) -> DataFrame:
    """Daily energy forecast per connection for the days after its last reading."""
    readings = resolve_readings(RawTables(spark, data_dir).interval_reads).rows
    daily = daily_usage_of(readings).select("icp", "read_date", "daily_kwh")
    return weekday_forecast(daily, horizon, weeks)


def monthly_trend_forecast(
    monthly: DataFrame, keys: list[str], value: str, months: int = 12
) -> DataFrame:
    """Trend plus calendar-month offset per ``keys`` over (month_start, value) rows."""
    t = F.year("month_start") * 12 + F.month("month_start")
    m = monthly.withColumn("t", t.cast("double"))
    fit = m.groupBy(*keys).agg(
        F.regr_slope(value, "t").alias("slope"),
        F.regr_intercept(value, "t").alias("intercept"),
        F.max("month_start").alias("last_month"),
        F.count(F.lit(1)).alias("history_months"),
    )
    resid = (
        m.join(fit, keys)
        .withColumn(
            "resid",
            F.col(value) - (F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * F.col("t")),
        )
        .groupBy(*keys, F.month("month_start").alias("cal_month"))
        .agg(F.avg("resid").alias("offset"))
    )
    future = fit.select(
        *keys,
        "slope",
        "intercept",
        "history_months",
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"),
        "last_month",
    ).withColumn("month_start", F.add_months("last_month", F.col("ahead")))
    future = future.withColumn("cal_month", F.month("month_start")).withColumn(
        "t", (F.year("month_start") * 12 + F.month("month_start")).cast("double")
    )
    return future.join(resid, [*keys, "cal_month"], "left").select(
        *keys,
        "month_start",
        "ahead",
        (
            F.coalesce("intercept", F.lit(0.0))
            + F.coalesce("slope", F.lit(0.0)) * F.col("t")
            + F.coalesce("offset", F.lit(0.0))
        ).alias("forecast"),
        F.col("history_months").cast("long").alias("history_months"),
    )


def cfd_value_forecast(
    spark: SparkSession,
    data_dir: str,
    params: cfd.CfdParams = cfd.CfdParams(),
    months: int = 12,
) -> DataFrame:
    """Monthly contract value per phase for the months after the last one with prices."""
    prices = cfd.resolved_prices(RawTables(spark, data_dir))
    daily = cfd.ledger(prices, params)
    monthly = daily.groupBy(
        F.col("phase").cast("int").alias("phase"),
        F.trunc("trading_date", "month").alias("month_start"),
    ).agg(F.sum("cfd_value").alias("cfd_value"))
    out = monthly_trend_forecast(monthly, ["phase"], "cfd_value", months)
    return out.select(
        "phase", "month_start", "ahead", F.col("forecast").alias("forecast_cfd_value"), "history_months"
    )


def forecast_accuracy(daily: DataFrame, holdout: int = 28, weeks: int | None = None) -> DataFrame:
    """Held-out accuracy per connection: forecast the last ``holdout`` days from the rest.

    Returns the mean absolute error of the weekday forecast, that of carrying
    the last observed day forward, and the skill 1 - mae / naive_mae.
    """
    last = daily.groupBy("icp").agg(F.max("read_date").alias("_last"))
    marked = daily.join(last, "icp").withColumn(
        "_cut", F.date_sub("_last", holdout)
    )
    train = marked.where(F.col("read_date") <= F.col("_cut")).select("icp", "read_date", "daily_kwh")
    test = marked.where(F.col("read_date") > F.col("_cut")).select(
        "icp", F.col("read_date").alias("forecast_date"), F.col("daily_kwh").alias("actual_kwh")
    )
    fc = weekday_forecast(train, holdout, weeks)
    last_seen = train.groupBy("icp").agg(F.max_by("daily_kwh", "read_date").alias("naive_kwh"))
    scored = fc.join(test, ["icp", "forecast_date"]).join(last_seen, "icp")
    agg = scored.groupBy("icp").agg(
        F.avg(F.abs(F.col("forecast_kwh") - F.col("actual_kwh"))).alias("mae_kwh"),
        F.avg(F.abs(F.col("naive_kwh") - F.col("actual_kwh"))).alias("naive_mae_kwh"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.withColumn(
        "skill", F.lit(1.0) - F.try_divide(F.col("mae_kwh"), F.col("naive_mae_kwh"))
    )


def demand_forecast_accuracy(spark: SparkSession, data_dir: str, holdout: int = 28) -> DataFrame:
    """Held-out accuracy of the daily energy forecast per connection."""
    readings = resolve_readings(RawTables(spark, data_dir).interval_reads).rows
    daily = daily_usage_of(readings).select("icp", "read_date", "daily_kwh")
    return forecast_accuracy(daily, holdout)
