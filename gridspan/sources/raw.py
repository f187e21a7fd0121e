"""The raw feeds as delivered, one Parquet dataset per feed.

``RawTables(spark, root)`` reads ``<root>/<feed>.parquet`` (a file or a folder
of files).  Readers only name the columns they need, so Parquet scans prune
columns and take pushed-down filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "interval_reads",
    "icp_registry",
    "node_prices",
    "generation_detail",
    "carbon_intensity",
    "tariff_sheet",
    "plan_charges",
    "weather_lines",
    "solar_yield",
    "shift_requests",
)


class RawTables:
    """Lazy readers of the raw feeds under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def interval_reads(self) -> DataFrame:
        return self.read("interval_reads")

    @cached_property
    def icp_registry(self) -> DataFrame:
        return self.read("icp_registry")

    @cached_property
    def node_prices(self) -> DataFrame:
        return self.read("node_prices")

    @cached_property
    def generation_detail(self) -> DataFrame:
        return self.read("generation_detail")

    @cached_property
    def carbon_intensity(self) -> DataFrame:
        return self.read("carbon_intensity")

    @cached_property
    def tariff_sheet(self) -> DataFrame:
        return self.read("tariff_sheet")

    @cached_property
    def plan_charges(self) -> DataFrame:
        return self.read("plan_charges")

    @cached_property
    def weather_lines(self) -> DataFrame:
        return self.read("weather_lines")

    @cached_property
    def solar_yield(self) -> DataFrame:
        return self.read("solar_yield")

    @cached_property
    def shift_requests(self) -> DataFrame:
        return self.read("shift_requests")
