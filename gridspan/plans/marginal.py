"""Which fuels follow when demand moves, and how much carbon the next kilowatt-hour brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions import is_weekend, periods_in_day, season, valid_period
from gridspan.plans.ingest import FUELS, long_carbon, long_generation
from gridspan.sources.raw import RawTables

#: Column of each fuel.
FUEL_COLUMNS = {fuel: fuel.lower().replace("-", "") for fuel in FUELS}
LEAST_STEPS = 3


def complete_halfhours(generation: DataFrame, carbon: DataFrame) -> DataFrame:
    """One row per half-hour with energy of every fuel, their ``total`` and emissions, where none is unknown."""
    by_fuel = (F.max(F.when(F.col("fuel") == fuel, F.col("mwh"))).alias(c) for fuel, c in FUEL_COLUMNS.items())
    wide = generation.where(valid_period("period", "trading_date")).groupBy("trading_date", "period").agg(*by_fuel)
    return (
        wide.join(carbon.select("trading_date", "period", "emission_t"), ["trading_date", "period"])
        .dropna(subset=[*FUEL_COLUMNS.values(), "emission_t"])
        .withColumn("total", sum((F.col(c) for c in FUEL_COLUMNS.values()), F.lit(0.0)))
    )


def steps_of(halfhours: DataFrame, measures: list[str]) -> DataFrame:
    """Change of each measure from one half-hour to the next, also over midnight, where both exist.

    Each half-hour goes to its own place in time and, with its sign changed, to the
    next one.  Both meet in a sum there, so time needs no order across the cluster.
    """
    last = F.col("period") == periods_in_day("trading_date")
    own = F.struct("trading_date", "period", F.lit(1).alias("sign"))
    following = F.struct(
        F.when(last, F.date_add("trading_date", 1)).otherwise(F.col("trading_date")).alias("trading_date"),
        F.when(last, 1).otherwise(F.col("period") + 1).alias("period"),
        F.lit(-1).alias("sign"),
    )
    placed = halfhours.select(F.explode(F.array(own, following)).alias("at"), *measures)
    changes = (F.sum(F.col("at.sign") * F.col(m)).alias(m) for m in measures)
    met = placed.groupBy("at.trading_date", "at.period").agg(F.count("*").alias("_met"), *changes)
    return met.where(F.col("_met") == 2).drop("_met")


def marginal_response(halfhours: DataFrame) -> DataFrame:
    """Slope of every fuel's change, and of emissions, on the change in total generation.

    One row per season, day type and period of the later half-hour, up to period 48.
    Slopes are null with fewer than ``LEAST_STEPS`` steps, or if the total always changes equally.
    """
    fuels = list(FUEL_COLUMNS.values())
    changes = steps_of(halfhours, [*fuels, "emission_t", "total"]).where(F.col("period") <= 48)
    # The last bits of a sum are no change in demand.
    change = F.round("total", 9)
    groups = changes.groupBy(
        season("trading_date").alias("season"), is_weekend("trading_date").alias("is_weekend"), "period"
    ).agg(
        F.count("*").alias("steps"),
        (F.min(change) < F.max(change)).alias("_varied"),
        F.var_pop("total").alias("_total"),
        *(F.covar_pop(m, "total").alias(m) for m in (*fuels, "emission_t")),
    )
    line = (F.col("steps") >= LEAST_STEPS) & F.col("_varied")

    def slope(measure: str):
        return F.when(line, F.try_divide(measure, "_total"))

    return groups.select(
        "season",
        "is_weekend",
        "period",
        "steps",
        *(slope(f).alias(f) for f in fuels),
        (1000 * slope("emission_t")).alias("marginal_g_per_kwh"),
    )


def marginal_grid_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuels and carbon that follow a change in demand, by season, day type and half-hour."""
    t = RawTables(spark, data_dir)
    return marginal_response(complete_halfhours(long_generation(t.generation_detail).rows, long_carbon(t.carbon_intensity)))
