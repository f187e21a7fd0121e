"""Battery arbitrage and contract-for-difference back-tests at spot prices.

A day has two phases.  In each, a battery charges in one window of three
consecutive periods and discharges in a later one, trading ``cap`` MWh per
period at the asset node.  A contract for difference settles strike prices
against the hedge node's spot price over the same windows: two-sided contracts
settle a buy strike on the charge window and a sell strike on the discharge
window, sell-only contracts only the latter.  The battery runs on a day when
its value beats the cycle cost.

Plan shape: resolved prices of the two nodes are grouped once per date into a
period -> price map for each node (at most 50 entries each, bounded by the
calendar).  Every window sum a scenario needs is then a map lookup, so one
scenario and thousands of window combinations cost the same single shuffle;
the scenario grid is exploded per date from a literal array, never joined.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.functions.calendar import in_years
from gridspan.plans.ingest import resolved_prices
from gridspan.session import write_table
from gridspan.sources.raw import RawTables

TWO_SIDED = "two_sided"
SELL_ONLY = "sell_only"


@dataclass(frozen=True)
class Phase:
    charge_start: int
    discharge_start: int
    buy_strike: float
    sell_strike: float


@dataclass(frozen=True)
class CfdParams:
    """Scenario of a battery with a contract; defaults are the standard case."""

    asset_node: str = "HUA2201"
    hedge_node: str = "HUB2201"
    cap_mwh: float = 0.2
    window: int = 3
    phases: tuple[Phase, ...] = field(
        default=(Phase(3, 15, 100.0, 200.0), Phase(23, 37, 200.0, 270.0))
    )
    option: str = TWO_SIDED
    cycle_cost: float = 0.0
    days: int = 365


# Window starts a user may pick, per phase: (charge starts, discharge starts).
TWO_SIDED_GRID = ((range(3, 7), range(15, 19)), (range(23, 27), range(37, 41)))
SELL_ONLY_GRID = ((range(1, 13), range(15, 19)), (range(21, 35), range(37, 41)))


# --------------------------------------------------------------------------
# Daily price maps and window sums
# --------------------------------------------------------------------------


def daily_price_maps(prices: DataFrame, params: CfdParams, first: int | None, last: int | None) -> DataFrame:
    """Per date with a resolved row at either node: period -> price maps of both."""
    nodes = prices.where(
        F.col("node").isin(params.asset_node, params.hedge_node)
        & in_years("trading_date", first, last)
    )

    def node_map(node: str) -> Column:
        entry = F.when(F.col("node") == node, F.struct("period", "price_mwh"))
        return F.map_from_entries(F.collect_list(entry))

    return nodes.groupBy("trading_date").agg(
        node_map(params.asset_node).alias("asset"),
        node_map(params.hedge_node).alias("hedge"),
    )


def _window_sum(price_map: Column, start: Column, length: int) -> Column:
    """Sum of the non-null prices of periods start .. start+length-1 (0 if none)."""
    terms = [F.coalesce(F.try_element_at(price_map, start + k), F.lit(0.0)) for k in range(length)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _window_rows(price_map: Column, start: Column, length: int) -> Column:
    """Number of periods in the window that have a resolved row (null price included)."""
    terms = [F.map_contains_key(price_map, start + k).cast("int") for k in range(length)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _grid_literal(pairs: list[tuple[int, int, int, float, float]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(p).alias("phase"),
                F.lit(c).alias("c"),
                F.lit(d).alias("d"),
                F.lit(float(buy)).alias("buy"),
                F.lit(float(sell)).alias("sell"),
            )
            for p, c, d, buy, sell in pairs
        ]
    )


def phase_days(maps: DataFrame, pairs, params: CfdParams) -> DataFrame:
    """One row per date and (phase, charge start, discharge start) of ``pairs``.

    Columns: window sums of both nodes, asset value, the four contract legs,
    contract value under ``params.option``, run flag and revenue.
    """
    cap = F.lit(params.cap_mwh)
    L = params.window
    exploded = maps.select("trading_date", "asset", "hedge", F.inline(_grid_literal(pairs)))
    c, d = F.col("c"), F.col("d")
    charge_sum = _window_sum(F.col("asset"), c, L)
    discharge_sum = _window_sum(F.col("asset"), d, L)
    legs = exploded.select(
        "trading_date",
        "phase",
        "c",
        "d",
        charge_sum.alias("charge_price_sum"),
        discharge_sum.alias("discharge_price_sum"),
        (cap * _window_sum(F.col("hedge"), c, L)).alias("buy_spot_leg"),
        (cap * F.col("buy") * _window_rows(F.col("hedge"), c, L)).alias("buy_strike_leg"),
        (cap * F.col("sell") * _window_rows(F.col("hedge"), d, L)).alias("sell_strike_leg"),
        (cap * _window_sum(F.col("hedge"), d, L)).alias("sell_spot_leg"),
    ).withColumn(
        "asset_value", cap * (F.col("discharge_price_sum") - F.col("charge_price_sum"))
    )
    if params.option == SELL_ONLY:
        cfd = F.col("sell_strike_leg") - F.col("sell_spot_leg")
    elif params.option == TWO_SIDED:
        cfd = (
            F.col("buy_spot_leg")
            - F.col("buy_strike_leg")
            + F.col("sell_strike_leg")
            - F.col("sell_spot_leg")
        )
    else:
        raise ValueError(f"unknown contract option {params.option!r}")
    run = (F.col("asset_value") > F.lit(params.cycle_cost)).cast("int")
    return legs.withColumn("cfd_value", cfd).withColumns(
        {
            "run": run,
            "revenue": F.when(run == 1, F.col("cfd_value") + F.col("asset_value")).otherwise(
                F.col("cfd_value")
            ),
        }
    )


def scenario_pairs(params: CfdParams) -> list[tuple[int, int, int, float, float]]:
    return [
        (i + 1, ph.charge_start, ph.discharge_start, ph.buy_strike, ph.sell_strike)
        for i, ph in enumerate(params.phases)
    ]


def ledger(prices: DataFrame, params: CfdParams, first: int | None = None, last: int | None = None) -> DataFrame:
    """Daily ledger of one scenario for the years ``first`` .. ``last``; all without them."""
    last = first if last is None else last
    maps = daily_price_maps(prices, params, first, last)
    return phase_days(maps, scenario_pairs(params), params)


# --------------------------------------------------------------------------
# Summaries
# --------------------------------------------------------------------------


def _with_total(per_phase: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Append a 'total' phase that sums both phases per ``keys``."""
    total = per_phase.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums])
    return per_phase.unionByName(total.withColumn("phase", F.lit("total")))


def phase_sums(ledger_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and phase: sums of asset value, contract value, runs and revenue."""
    return ledger_rows.groupBy(*keys, F.col("phase").cast("string").alias("phase")).agg(
        F.sum("asset_value").alias("asset_sum"),
        F.sum("cfd_value").alias("cfd_sum"),
        F.sum("run").cast("long").alias("runs"),
        F.sum("revenue").alias("revenue_sum"),
    )


def summaries(sums: DataFrame, keys: list[str], params: CfdParams) -> DataFrame:
    """The four operating modes from phase sums (phases '1', '2' and 'total').

    Always-run counts ``days`` cycles per phase; the optimised mode runs only
    on days the battery beats the cycle cost.
    """
    filled = sums.select(
        *keys,
        "phase",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("asset_sum", "cfd_sum", "revenue_sum")],
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.when(F.col("phase") == "total", F.lit(2 * params.days))
        .otherwise(F.lit(params.days))
        .cast("long")
        .alias("always_cycles"),
    )
    cost = F.lit(params.cycle_cost)
    return filled.select(
        *keys,
        "phase",
        F.col("asset_sum").alias("always_run_revenue"),
        (F.col("always_cycles") * cost).alias("always_run_cost"),
        (F.col("asset_sum") - F.col("always_cycles") * cost).alias("always_run_profit"),
        F.col("always_cycles"),
        F.col("cfd_sum").alias("cfd_only_profit"),
        (F.col("cfd_sum") + (F.col("asset_sum") - F.col("always_cycles") * cost)).alias(
            "combined_profit"
        ),
        F.col("runs").alias("optimised_cycles"),
        F.col("revenue_sum").alias("optimised_revenue"),
        (F.col("runs") * cost).alias("optimised_cost"),
        (F.col("revenue_sum") - F.col("runs") * cost).alias("optimised_profit"),
    )


def _phase_spine(spark: SparkSession, years: list[int], n_phases: int) -> DataFrame:
    phases = [str(i + 1) for i in range(n_phases)] + ["total"]
    return (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
        .select("year", F.explode(F.array(*[F.lit(p) for p in phases])).alias("phase"))
    )


def yearly_summaries(
    ledger_rows: DataFrame, params: CfdParams, years: list[int]
) -> DataFrame:
    """Four-mode summaries per year and phase; years without data give zeros."""
    keyed = ledger_rows.withColumn("year", F.year("trading_date"))
    sums = _with_total(
        phase_sums(keyed, ["year"]), ["year"], ["asset_sum", "cfd_sum", "runs", "revenue_sum"]
    )
    spine = _phase_spine(keyed.sparkSession, years, len(params.phases))
    return summaries(spine.join(sums, ["year", "phase"], "left"), ["year"], params)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_prices(RawTables(spark, data_dir))


def battery_arbitrage(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    """Daily charge and discharge price sums and battery value per phase."""
    rows = ledger(_prices(spark, data_dir), params, year)
    return rows.select(
        "trading_date",
        F.col("phase").cast("int").alias("phase"),
        "charge_price_sum",
        "discharge_price_sum",
        "asset_value",
    )


def cfd_two_sided(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    """Daily legs and value of a two-sided contract per phase."""
    rows = ledger(_prices(spark, data_dir), replace(params, option=TWO_SIDED), year)
    return rows.select(
        "trading_date",
        F.col("phase").cast("int").alias("phase"),
        "buy_spot_leg",
        "buy_strike_leg",
        "sell_strike_leg",
        "sell_spot_leg",
        "cfd_value",
    )


def cfd_sell_only(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    """Daily legs and value of a sell-only contract per phase."""
    rows = ledger(_prices(spark, data_dir), replace(params, option=SELL_ONLY), year)
    return rows.select(
        "trading_date",
        F.col("phase").cast("int").alias("phase"),
        "sell_strike_leg",
        "sell_spot_leg",
        "cfd_value",
    )


LEDGER_COLUMNS = ["trading_date", "phase", "asset_value", "cfd_value", "run", "revenue"]


def cfd_ledger(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    """Daily ledger per phase; written as a table."""
    rows = ledger(_prices(spark, data_dir), params, year).select(
        "trading_date",
        F.col("phase").cast("int").alias("phase"),
        "asset_value",
        "cfd_value",
        "run",
        "revenue",
    )
    return write_table(rows, "cfd_ledger")


def _single_year_summary(spark, data_dir, params, year) -> DataFrame:
    rows = ledger(_prices(spark, data_dir), params, year)
    return yearly_summaries(rows, params, [year])


def always_run_summary(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    s = _single_year_summary(spark, data_dir, params, year)
    return s.select(
        "phase",
        F.col("always_run_revenue").alias("revenue"),
        F.col("always_run_cost").alias("cost"),
        F.col("always_run_profit").alias("profit"),
        F.col("always_cycles").alias("cycles"),
    )


def cfd_only_summary(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    s = _single_year_summary(spark, data_dir, params, year)
    return s.select("phase", F.col("cfd_only_profit").alias("profit"))


def combined_summary(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    s = _single_year_summary(spark, data_dir, params, year)
    return s.select("phase", F.col("combined_profit").alias("profit"))


def optimised_summary(
    spark: SparkSession, data_dir: str, params: CfdParams = CfdParams(), year: int = 2022
) -> DataFrame:
    s = _single_year_summary(spark, data_dir, params, year)
    return s.select(
        "phase",
        F.col("optimised_cycles").alias("cycles"),
        F.col("optimised_revenue").alias("revenue"),
        F.col("optimised_cost").alias("cost"),
        F.col("optimised_profit").alias("profit"),
    )


BACKTEST_YEARS = [2020, 2021, 2022]


def cfd_backtest(
    spark: SparkSession,
    data_dir: str,
    params: CfdParams = CfdParams(),
    years: list[int] = BACKTEST_YEARS,
) -> DataFrame:
    """Per year and phase: profit of the four operating modes, from raw prices.

    Resolved prices and the daily ledger (partitioned by year) are written,
    then the summary table is built from the stored ledger.
    """
    prices = write_table(
        _prices(spark, data_dir).withColumn("year", F.year("trading_date")),
        "cfd_backtest_prices",
        partition_by=("year",),
    )
    daily = ledger(prices, params, min(years), max(years)).withColumn(
        "year", F.year("trading_date")
    )
    stored = write_table(daily, "cfd_backtest_ledger", partition_by=("year",))
    summary = yearly_summaries(stored, params, years).select(
        F.col("year").cast("int").alias("year"),
        "phase",
        "always_run_profit",
        "cfd_only_profit",
        "combined_profit",
        "optimised_profit",
        "optimised_cycles",
    )
    return write_table(summary, "cfd_backtest_summary")


# --------------------------------------------------------------------------
# Scenario sweeps
# --------------------------------------------------------------------------


def _sweep_pairs(grid, params: CfdParams, window: int):
    """(phase, charge start, discharge start, buy, sell) for every pair of a grid.

    Windows that would overlap within a phase are skipped.
    """
    pairs = []
    for i, (charges, discharges) in enumerate(grid):
        ph = params.phases[i]
        for c, d in itertools.product(charges, discharges):
            if c + window - 1 < d:
                pairs.append((i + 1, c, d, ph.buy_strike, ph.sell_strike))
    return pairs


def sweep(
    prices: DataFrame,
    params: CfdParams,
    grid,
    years: list[int],
) -> DataFrame:
    """Back-test every window combination of ``grid`` per year in one job.

    Phases are independent, so each phase's (charge, discharge) pairs are
    summed per year once and the combinations are an equi-join of the two
    phase tables on year: ``|pairs_1| x |pairs_2|`` rows per year, which is the
    requested output itself.
    """
    pairs = _sweep_pairs(grid, params, params.window)
    maps = daily_price_maps(prices, params, min(years), max(years))
    days = phase_days(maps, pairs, params).withColumn("year", F.year("trading_date"))
    sums = days.groupBy("year", "phase", "c", "d").agg(
        F.sum("asset_value").alias("asset_sum"),
        F.sum("cfd_value").alias("cfd_sum"),
        F.sum("run").cast("long").alias("runs"),
        F.sum("revenue").alias("revenue_sum"),
    )
    spark = prices.sparkSession
    spine = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
        .select(
            "year",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(p).alias("phase"), F.lit(c).alias("c"), F.lit(d).alias("d"))
                        for p, c, d, _, _ in pairs
                    ]
                )
            ),
        )
    )
    cost = F.lit(params.cycle_cost)
    per_pair = spine.join(sums, ["year", "phase", "c", "d"], "left").select(
        "year",
        "phase",
        "c",
        "d",
        F.coalesce("asset_sum", F.lit(0.0)).alias("asset_sum"),
        F.coalesce("cfd_sum", F.lit(0.0)).alias("cfd_sum"),
        (F.coalesce("revenue_sum", F.lit(0.0)) - F.coalesce("runs", F.lit(0)) * cost).alias(
            "optimised_profit"
        ),
    )
    p1 = per_pair.where(F.col("phase") == 1).select(
        "year",
        F.col("c").alias("c1"),
        F.col("d").alias("d1"),
        F.col("asset_sum").alias("asset_1"),
        F.col("cfd_sum").alias("cfd_1"),
        F.col("optimised_profit").alias("optimised_profit_1"),
    )
    p2 = per_pair.where(F.col("phase") == 2).select(
        "year",
        F.col("c").alias("c2"),
        F.col("d").alias("d2"),
        F.col("asset_sum").alias("asset_2"),
        F.col("cfd_sum").alias("cfd_2"),
        F.col("optimised_profit").alias("optimised_profit_2"),
    )
    always_cost = F.lit(2 * params.days) * cost
    combos = p1.join(p2, "year")
    always_total = (F.col("asset_1") + F.col("asset_2")) - always_cost
    cfd_total = F.col("cfd_1") + F.col("cfd_2")
    return combos.select(
        F.col("year").cast("int").alias("year"),
        F.col("c1").cast("int").alias("c1"),
        F.col("d1").cast("int").alias("d1"),
        F.col("c2").cast("int").alias("c2"),
        F.col("d2").cast("int").alias("d2"),
        "optimised_profit_1",
        "optimised_profit_2",
        (F.col("optimised_profit_1") + F.col("optimised_profit_2")).alias("optimised_profit_total"),
        cfd_total.alias("cfd_only_total"),
        always_total.alias("always_run_total"),
        (cfd_total + always_total).alias("combined_total"),
    )


def cfd_scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    params: CfdParams = CfdParams(),
    years: list[int] = BACKTEST_YEARS,
) -> DataFrame:
    """All 256 two-sided window combinations, back-tested per year."""
    return sweep(_prices(spark, data_dir), replace(params, option=TWO_SIDED), TWO_SIDED_GRID, years)


def cfd_sell_only_sweep(
    spark: SparkSession,
    data_dir: str,
    params: CfdParams = CfdParams(),
    years: list[int] = BACKTEST_YEARS,
) -> DataFrame:
    """All 2,688 sell-only window combinations, back-tested per year."""
    return sweep(_prices(spark, data_dir), replace(params, option=SELL_ONLY), SELL_ONLY_GRID, years)


def node_spread_of(maps: DataFrame) -> DataFrame:
    """Per date: each node's mean price and the half-hourly gap between them.

    Works on the per-date period maps, so the two nodes are aligned without a
    join; gaps count periods priced at both nodes.
    """
    asset_vals = F.filter(F.map_values("asset"), lambda x: x.isNotNull())
    hedge_vals = F.filter(F.map_values("hedge"), lambda x: x.isNotNull())
    gaps = F.filter(
        F.transform(
            F.map_keys("asset"), lambda p: F.col("asset")[p] - F.try_element_at(F.col("hedge"), p)
        ),
        lambda x: x.isNotNull(),
    )

    def mean(arr):
        return F.when(
            F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr)
        )

    return maps.select(
        "trading_date",
        mean(asset_vals).alias("asset_avg_mwh"),
        mean(hedge_vals).alias("hedge_avg_mwh"),
        mean(gaps).alias("avg_gap_mwh"),
        F.array_max(F.transform(gaps, F.abs)).alias("max_abs_gap_mwh"),
        F.size(gaps).cast("long").alias("matched_periods"),
    )


def node_price_spread(
    spark: SparkSession,
    data_dir: str,
    params: CfdParams = CfdParams(),
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Daily basis between the battery node and the hedge node, over all years unless bounded."""
    maps = daily_price_maps(_prices(spark, data_dir), params, first, last)
    return node_spread_of(maps)
