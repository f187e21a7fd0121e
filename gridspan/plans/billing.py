"""What connections pay on their retail plans, and what the plans earn.

Readings are summed per month, day type and half-hour before plans and rates are
joined, so the joins see a fraction of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions import is_weekend, nan_to_null
from gridspan.plans.ingest import readings_at_nodes, resolve_readings, resolved_prices, tariff_rates, with_spot_price
from gridspan.sources.raw import RawTables


def scaled_rates(sheet: DataFrame, charges: DataFrame) -> DataFrame:
    """Rates in $/kWh per plan, day type and period: the sheet's times the plan's scale (1 if unknown)."""
    scale = charges.select("plan_id", nan_to_null("rate_scale").alias("_scale"))
    joined = tariff_rates(sheet).rows.join(F.broadcast(scale), "plan_id", "left")
    rate = F.col("rate_kwh") * F.coalesce("_scale", F.lit(1.0))
    return joined.select("plan_id", "is_weekend", "period", rate.alias("rate_kwh"))


def _sum0(value):
    return F.coalesce(F.sum(value), F.lit(0.0))


def monthly_slots(readings: DataFrame) -> DataFrame:
    """Per connection, month, day type and period: energy, largest reading, first and last date."""
    return readings.groupBy(
        "icp", F.trunc("read_date", "month").alias("month"), is_weekend("read_date").alias("is_weekend"), "period"
    ).agg(
        F.sum("kwh").alias("kwh"),
        F.max("kwh").alias("max_kwh"),
        F.min("read_date").alias("first_date"),
        F.max("read_date").alias("last_date"),
    )


def yearly_bills(readings: DataFrame, plans: DataFrame, rates: DataFrame, charges: DataFrame) -> DataFrame:
    """Energy, daily and demand charges per connection and calendar year of its span.

    ``plans`` has icp and plan_id; ``rates`` are in $/kWh.  Years between a
    connection's first and last date count even without readings.  An unknown daily
    charge leaves the fixed and total cost unknown; without a demand charge there is
    no demand cost.
    """
    rate = F.col("rate_kwh")
    months = (
        monthly_slots(readings)
        .join(plans, "icp")
        .join(F.broadcast(rates), ["plan_id", "is_weekend", "period"], "left")
        .groupBy("icp", "plan_id", "month")
        .agg(
            _sum0(F.col("kwh") * rate).alias("energy_cost"),
            _sum0(F.when(rate.isNull(), F.col("kwh"))).alias("unpriced_kwh"),
            F.greatest(F.max("max_kwh") * 2, F.lit(0.0)).alias("peak_kw"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    # A connection's months stay on one row, so years without readings need no join.
    spans = months.groupBy("icp", "plan_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.collect_list(F.struct(F.year("month").alias("year"), "energy_cost", "unpriced_kwh", "peak_kw")).alias("months"),
    )
    years = spans.withColumn("year", F.explode(F.sequence(F.year("first_date"), F.year("last_date"))))

    def total(field: str):
        of_year = F.filter("months", lambda m: m["year"] == F.col("year"))
        return F.aggregate(of_year, F.lit(0.0), lambda s, m: s + m[field])

    first = F.greatest("first_date", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least("last_date", F.make_date("year", F.lit(12), F.lit(31)))
    fixed = charges.select(
        "plan_id", nan_to_null("daily_charge").alias("daily_charge"), nan_to_null("demand_charge").alias("demand_charge")
    )
    billed = years.join(F.broadcast(fixed), "plan_id", "left").select(
        "icp",
        "year",
        "plan_id",
        total("energy_cost").alias("energy_cost"),
        total("unpriced_kwh").alias("unpriced_kwh"),
        (F.datediff(last, first) + 1).cast("long").alias("billed_days"),
        "daily_charge",
        (total("peak_kw") * F.coalesce("demand_charge", F.lit(0.0))).alias("demand_cost"),
    )
    fixed_cost = F.col("billed_days") * F.col("daily_charge")
    return billed.select(
        "icp",
        "year",
        "plan_id",
        "energy_cost",
        "unpriced_kwh",
        "billed_days",
        fixed_cost.alias("fixed_cost"),
        "demand_cost",
        (F.col("energy_cost") + fixed_cost + F.col("demand_cost")).alias("total_cost"),
    )


def tariff_bill_with_fixed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly bill of each connection on its own plan, fixed and demand charges included."""
    t = RawTables(spark, data_dir)
    plans = t.icp_registry.where(F.col("plan_id").isNotNull()).select("icp", "plan_id")
    rates = scaled_rates(t.tariff_sheet, t.plan_charges)
    # Clustered by connection, the readings need not move again to be summed by month.
    readings = resolve_readings(t.interval_reads, together=("icp",)).rows
    return yearly_bills(readings, plans, rates, t.plan_charges)


def plan_margins(readings: DataFrame, registry: DataFrame, rates: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue less spot cost per plan and month.

    A reading counts if its energy, rate and spot price are known; the energy of the
    others is ``unpriced_kwh``.  Sums go by connection first, so connections are
    counted without a second pass over the readings.  ``readings`` may have their node
    already.
    """
    plans = registry.where(F.col("plan_id").isNotNull()).select("icp", "plan_id", "node")
    located = readings.join(plans.drop("node") if "node" in readings.columns else plans, "icp")
    kwh, rate, price = F.col("kwh"), F.col("rate_kwh"), F.col("price_mwh")
    priced = kwh.isNotNull() & rate.isNotNull() & price.isNotNull()
    joined = (
        with_spot_price(located, prices)
        .withColumn("is_weekend", is_weekend("read_date"))
        .join(F.broadcast(rates), ["plan_id", "is_weekend", "period"], "left")
    )
    by_connection = joined.groupBy("plan_id", F.trunc("read_date", "month").alias("month"), "icp").agg(
        F.count(F.when(priced, 1)).alias("priced"),
        _sum0(F.when(priced, kwh)).alias("kwh"),
        _sum0(F.when(priced, kwh * rate)).alias("revenue"),
        _sum0(F.when(priced, kwh * price / 1000)).alias("spot_cost"),
        _sum0(F.when(~priced, kwh)).alias("unpriced_kwh"),
    )
    sums = by_connection.groupBy("plan_id", "month").agg(
        F.count(F.when(F.col("priced") > 0, 1)).alias("connections"),
        *(F.sum(c).alias(c) for c in ("kwh", "revenue", "spot_cost", "unpriced_kwh")),
    )
    margin = F.col("revenue") - F.col("spot_cost")
    return sums.select(
        "plan_id",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        "connections",
        "kwh",
        "revenue",
        "spot_cost",
        margin.alias("margin"),
        F.try_divide(100 * margin, "kwh").alias("margin_c_kwh"),
        "unpriced_kwh",
    )


def retail_plan_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy margin of each retail plan at actual load and spot prices."""
    t = RawTables(spark, data_dir)
    rates = scaled_rates(t.tariff_sheet, t.plan_charges)
    return plan_margins(readings_at_nodes(t.interval_reads, t.icp_registry), t.icp_registry, rates, resolved_prices(t))
