"""How much of a connection's spot price risk a contract for difference would take away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.plans.cfd import CfdParams
from gridspan.plans.ingest import readings_at_nodes, resolved_prices, with_spot_price
from gridspan.sources.raw import RawTables

#: Energy in MWh that a contract of 1 kW settles per day.
MWH_PER_KW_DAY = 24 / 1000


def daily_spot_costs(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost per connection and day of its priced readings at its node's spot price.

    ``readings`` have their node; grouping by it too keeps them where they lie.
    """
    priced = with_spot_price(readings.where(F.col("kwh").isNotNull()), prices).where(F.col("price_mwh").isNotNull())
    cost = F.sum(F.col("kwh") * F.col("price_mwh") / 1000).alias("daily_cost")
    return priced.groupBy("node", "icp", "read_date").agg(cost).drop("node")


def hedge_cover(costs: DataFrame, hub: DataFrame) -> DataFrame:
    """Per connection and year, the contract size that steadies the daily cost best.

    ``costs`` has icp, read_date and daily_cost, ``hub`` the hedge node's mean price
    per read_date.  A contract pays in proportion to that price, so the best size is
    the slope of cost on price, and what the line leaves over is the remaining risk.
    Below three days or with one price there is no line.
    """
    cost, price = F.col("daily_cost"), F.col("hub")
    years = (
        costs.join(F.broadcast(hub), "read_date")
        .groupBy("icp", F.year("read_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(cost).alias("mean_cost"),
            F.var_pop(cost).alias("_cost"),
            F.var_pop(price).alias("_hub"),
            F.covar_pop(cost, price).alias("_both"),
            (F.min(price) < F.max(price)).alias("_varied"),
        )
    )
    slope = F.when((F.col("days") >= 3) & F.col("_varied"), F.try_divide("_both", "_hub"))
    return years.select(
        "icp",
        "year",
        "days",
        "mean_cost",
        F.sqrt("_cost").alias("cost_sd"),
        (slope / MWH_PER_KW_DAY).alias("hedge_kw"),
        F.when(slope.isNotNull(), F.sqrt(F.greatest(F.col("_cost") - slope * F.col("_both"), F.lit(0.0)))).alias("hedged_sd"),
    )


def spot_hedge_cover(spark: SparkSession, data_dir: str, hedge_node: str = CfdParams.hedge_node) -> DataFrame:
    """Best contract size per connection and year, and its daily cost's deviation without and with it."""
    t = RawTables(spark, data_dir)
    prices = resolved_prices(t)
    at_hub = prices.where((F.col("node") == hedge_node) & F.col("price_mwh").isNotNull())
    hub = at_hub.groupBy(F.col("trading_date").alias("read_date")).agg(F.avg("price_mwh").alias("hub"))
    return hedge_cover(daily_spot_costs(readings_at_nodes(t.interval_reads, t.icp_registry), prices), hub)
