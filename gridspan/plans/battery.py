"""Batteries that keep a charge: storing surplus solar, deciding on a cycle before prices are known, and choosing a site.

A battery's charge depends on everything before, yet no series is walked through
step by step.  Charging or discharging for a half-hour moves the charge by a fixed
amount within the battery's limits, and any number of such steps in a row is again
one move within limits.  So each day is first summed up by itself; then the days'
moves give the charge at the start of every day, and the days are settled by
themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspan.functions import floor_zero
from gridspan.plans import cfd
from gridspan.plans.ingest import resolved_prices
from gridspan.plans.solar import (
    DEFAULT_NODE,
    DEFAULT_PLAN,
    DEFAULT_SCENARIOS,
    SolarInputs,
    billing_of,
    node_prices_of,
    plan_rates_of,
)
from gridspan.sources.raw import RawTables

SERIES = ["site_id", "scenario_id"]
BILLED = ["net_kwh", "rate_kwh", "price_mwh"]


@dataclass(frozen=True)
class SiteBattery:
    """Energy it can take or give in a half-hour and hold in all, and the share of the energy taken that is stored."""

    limit_kwh: float = 200.0
    capacity_kwh: float = 600.0
    efficiency: float = 0.9

    def within(self, charge: Column) -> Column:
        return F.least(F.greatest(charge, F.lit(0.0)), F.lit(float(self.capacity_kwh)))


def day_move(net_kwh: Column, battery: SiteBattery) -> Column:
    """What a day does to the charge: add ``shift``, but stay from ``low`` to ``high``."""

    def step(so_far: Column, net: Column) -> Column:
        net = F.coalesce(net, F.lit(0.0))
        limit = F.lit(float(battery.limit_kwh))
        shift = F.when(net < 0, F.least(-net, limit) * battery.efficiency).otherwise(-F.least(net, limit))
        return F.struct(
            (so_far["shift"] + shift).alias("shift"),
            battery.within(so_far["low"] + shift).alias("low"),
            battery.within(so_far["high"] + shift).alias("high"),
        )

    nothing = F.struct(
        F.lit(0.0).alias("shift"), F.lit(0.0).alias("low"), F.lit(float(battery.capacity_kwh)).alias("high")
    )
    return F.aggregate(net_kwh, nothing, step)


def charge_at_starts(moves: Column) -> Column:
    """Charge at the start of each day, from an empty battery on, and after the last one."""

    def after(charges: Column, move: Column) -> Column:
        moved = F.element_at(charges, -1) + move["shift"]
        return F.concat(charges, F.array(F.least(F.greatest(moved, move["low"]), move["high"])))

    return F.aggregate(moves, F.array(F.lit(0.0)), after)


def settle_day(halfhours: Column, start: Column, battery: SiteBattery) -> Column:
    """Energy charged and discharged on a day that starts with ``start``, and its cost without and with the battery."""

    def cost(net: Column, halfhour: Column) -> Column:
        imported = floor_zero(net * halfhour["rate_kwh"])
        exported = floor_zero(-net / 1000 * halfhour["price_mwh"])
        return F.coalesce(imported, F.lit(0.0)) - F.coalesce(exported, F.lit(0.0))

    def step(so_far: Column, halfhour: Column) -> Column:
        net, limit, charge = halfhour["net_kwh"], F.lit(float(battery.limit_kwh)), so_far["charge"]
        room = (F.lit(float(battery.capacity_kwh)) - charge) / battery.efficiency
        charged = F.when(net < 0, F.least(-net, limit, room)).otherwise(0.0)
        discharged = F.when(net > 0, F.least(net, limit, charge)).otherwise(0.0)
        return F.struct(
            battery.within(charge + charged * battery.efficiency - discharged).alias("charge"),
            (so_far["charged_kwh"] + charged).alias("charged_kwh"),
            (so_far["discharged_kwh"] + discharged).alias("discharged_kwh"),
            (so_far["cost_without"] + cost(net, halfhour)).alias("cost_without"),
            (so_far["cost_with"] + cost(net + charged - discharged, halfhour)).alias("cost_with"),
        )

    sums = ("charged_kwh", "discharged_kwh", "cost_without", "cost_with")
    return F.aggregate(halfhours, F.struct(start.alias("charge"), *(F.lit(0.0).alias(s) for s in sums)), step)


def battery_savings_of(
    billed: DataFrame, battery: SiteBattery = SiteBattery(), located: Sequence[str] = ()
) -> DataFrame:
    """Yearly energy through the battery and saving per site and scenario.

    ``billed`` has one row per site_id, scenario_id, trading_date and period with
    net_kwh, rate_kwh and price_mwh.  Each day becomes one row with a list per
    measure, which compresses far better than its half-hours.  All days of a series
    are then brought together once and stay there; the calendar bounds their number.
    ``located`` names columns that a site has one value of; if rows lie together by
    these and the date, days are made up where they lie.
    """
    halfhours = F.array_sort(F.collect_list(F.struct("period", *BILLED)))
    days = (
        billed.groupBy(*SERIES, *located, "trading_date")
        .agg(halfhours.alias("halfhours"))
        .select(*SERIES, "trading_date", *(F.col("halfhours")[c].alias(c) for c in BILLED))
        .repartition(*SERIES)
        .withColumn("move", day_move(F.col("net_kwh"), battery))
    )
    series = days.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("trading_date", "move", *BILLED))).alias("days")
    )
    started = series.withColumn("start", charge_at_starts(F.col("days.move"))).select(
        *SERIES, F.inline(F.arrays_zip(*(F.col(f"days.{c}") for c in ["trading_date", *BILLED]), "start"))
    )
    settled = started.where(F.col("trading_date").isNotNull()).select(
        *SERIES,
        F.year("trading_date").alias("year"),
        settle_day(F.arrays_zip(*BILLED), F.col("start"), battery).alias("day"),
    )
    sums = ("charged_kwh", "discharged_kwh", "cost_without", "cost_with")
    yearly = settled.groupBy(*SERIES, "year").agg(*(F.sum(f"day.{s}").alias(s) for s in sums))
    return yearly.withColumn("saving", F.col("cost_without") - F.col("cost_with"))


def solar_battery_savings(
    spark: SparkSession,
    data_dir: str,
    scenarios=DEFAULT_SCENARIOS,
    plan: str = DEFAULT_PLAN,
    node: str = DEFAULT_NODE,
    battery: SiteBattery = SiteBattery(),
) -> DataFrame:
    """What a battery that keeps surplus solar for later load saves each site per year."""
    s = SolarInputs(RawTables(spark, data_dir))
    intervals = s.intervals(s.generation(scenarios))
    billed = billing_of(intervals, plan_rates_of(s.rates, plan), node_prices_of(s.prices, node))
    return battery_savings_of(billed, battery, located=["station"])


# --------------------------------------------------------------------------
# Deciding on tomorrow's cycle
# --------------------------------------------------------------------------

#: Rows before a day over which the forecasts' errors are compared.
TRIAL_ROWS = 90


def walk_forward_forecast(values: DataFrame, series: str = "phase", date: str = "trading_date", value: str = "asset_value"
                          ) -> DataFrame:
    """Add ``forecast_value``: each row's ``value`` as earlier rows of its series suggest it.

    Several simple forecasts run side by side: the row before, medians of the last
    week, month and quarter, and the month's median moved halfway to the row before.
    Each row takes the one that was nearest on average over the ``TRIAL_ROWS`` rows
    before it.  Every window ends one row earlier, so no later price is seen; the
    first row has no forecast.  A series has one row per day.
    """
    ordered = Window.partitionBy(series).orderBy(date)

    def last(rows: int):
        return ordered.rowsBetween(-rows, -1)

    def median(rows: int) -> Column:
        values = F.array_sort(F.collect_list(value).over(last(rows)))
        n = F.size(values)
        return (F.get(values, F.floor((n - 1) / 2)) + F.get(values, F.floor(n / 2))) / 2

    before, month = F.lag(value).over(ordered), median(28)
    ways = {
        "_month": month,
        "_quarter": median(91),
        "_blend": (month + before) / 2,
        "_week": median(7),
        "_before": before,
    }
    guessed = values.withColumns(ways)
    errors = {f"{w}_error": F.avg(F.abs(F.col(w) - F.col(value))).over(last(TRIAL_ROWS)) for w in ways}
    scored = guessed.withColumns(errors)
    least = F.least(*errors)
    chosen = F.coalesce(*(F.when(F.col(f"{w}_error") == least, F.col(w)) for w in ways), F.col("_before"))
    return scored.withColumn("forecast_value", chosen).drop(*ways, *errors)


def forecast_dispatch_of(prices: DataFrame, params: cfd.CfdParams = cfd.CfdParams()) -> DataFrame:
    """Daily profit per phase of cycling when the forecast beats the cycle cost, beside the best in hindsight."""
    values = cfd.ledger(prices, params).select("trading_date", F.col("phase").cast("int").alias("phase"), "asset_value")
    forecast = walk_forward_forecast(values)
    run = F.coalesce((F.col("forecast_value") > params.cycle_cost).cast("int"), F.lit(0))
    gain = F.col("asset_value") - params.cycle_cost
    return forecast.select(
        "trading_date",
        "phase",
        "asset_value",
        "forecast_value",
        run.alias("run"),
        (run * gain).alias("profit"),
        floor_zero(gain).alias("best_profit"),
    )


def battery_forecast_dispatch(spark: SparkSession, data_dir: str, params: cfd.CfdParams = cfd.CfdParams()) -> DataFrame:
    """Back-test of a battery whose daily cycle is decided from earlier days' prices only."""
    return forecast_dispatch_of(resolved_prices(RawTables(spark, data_dir)), params)


# --------------------------------------------------------------------------
# Where a battery earns most
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class TradingBattery:
    """A battery that moves ``cap_mwh`` per half-hour, holds ``slots`` times that and buys more than it stores."""

    cap_mwh: float = 0.2
    slots: int = 3
    efficiency: float = 0.9


def best_schedule_value(prices: Column, battery: TradingBattery) -> Column:
    """Most that any schedule earns over ``prices`` in their order, from an empty battery on.

    The charge is always a whole number of half-hours' energy, so it is enough to
    keep the best earnings that lead to each of these few levels.
    """
    levels = range(battery.slots + 1)

    def step(best: Column, price: Column) -> Column:
        sale = price * float(battery.cap_mwh)
        purchase = sale / float(battery.efficiency)

        def reach(level: int) -> Column:
            ways = [best[level]]
            if level + 1 in levels:
                ways.append(best[level + 1] + sale)
            if level - 1 in levels:
                ways.append(best[level - 1] - purchase)
            return F.greatest(*ways) if len(ways) > 1 else ways[0]

        return F.array(*map(reach, levels))

    start = F.array(*(F.lit(0.0 if level == 0 else float("-inf")) for level in levels))
    return F.aggregate(prices, start, step, F.array_max)


def site_values_of(prices: DataFrame, battery: TradingBattery = TradingBattery()) -> DataFrame:
    """Best yearly earnings of a battery at each node, and the node's rank in that year.

    ``prices`` has one row per node, trading_date and period.  Unknown prices are
    passed over, and a year with no others is worth 0.  The calendar bounds the
    prices of a node and year, which are brought together.
    """
    known = F.when(F.col("price_mwh").isNotNull(), F.struct("trading_date", "period", "price_mwh"))
    years = prices.groupBy("node", F.year("trading_date").alias("year")).agg(
        F.array_sort(F.collect_list(known)).alias("known")
    )
    valued = years.select("node", "year", best_schedule_value(F.col("known.price_mwh"), battery).alias("best_value"))
    place = F.rank().over(Window.partitionBy("year").orderBy(F.desc("best_value")))
    return valued.withColumn("site_rank", place.cast("long"))


def battery_site_value(spark: SparkSession, data_dir: str, battery: TradingBattery = TradingBattery()) -> DataFrame:
    """Where to put a battery: the most it could have earned at each pricing node each year."""
    return site_values_of(resolved_prices(RawTables(spark, data_dir)), battery)
