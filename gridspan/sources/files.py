"""Text feeds: half-hourly CSV exports, per-meter files, station reports.

These cover feeds that arrive as files rather than Parquet.  Every reader is a
plain ``spark.read`` with a declared schema, so it runs in parallel across files
and never infers types from a sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_interval_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    date_column: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read a half-hourly CSV export with a header; parse its date column."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    if date_column:
        parsed = (
            F.to_date(F.col(date_column).cast("string"), date_format)
            if date_format
            else F.to_date(F.col(date_column).cast("string"))
        )
        df = df.withColumn(date_column, parsed)
    return df


def _percent_decoded(name: Column) -> Column:
    """The name that ``name`` encodes, or itself if it is no valid encoding."""
    # The decoder takes a plus sign for a space; in names it is itself.
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def read_meter_profiles(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    pattern: str = r"(?s)^icp(.*)\.csv$",
) -> DataFrame:
    """Read a folder holding one CSV per meter; the meter id comes from the file name.

    All meters are read by one scan; ``_metadata.file_name`` carries the id.  Ids may
    hold characters that file names can't: these are percent-encoded there.  A name
    that is no valid encoding stands for itself.
    """
    df = spark.read.schema(schema).option("header", True).csv(folder)
    # Spark reports names as they stand in addresses, which encodes them once more.
    name = F.regexp_extract(_percent_decoded(F.col("_metadata.file_name")), pattern, 1)
    return df.withColumn("meter_id", _percent_decoded(name))


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text reports as ``(file_name, line_no, line)``, line numbers from 1.

    Each file is read whole, split on line breaks and exploded with positions,
    so line numbers are exact however Spark splits the input across tasks.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias(
            "pos", "line"
        ),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_tariff_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide tariff sheet exported as CSV (plan columns as doubles)."""
    head = spark.read.option("header", True).csv(path)
    plans = head.columns[2:]
    return head.select(
        F.col(head.columns[0]).alias("is_we"),
        F.col(head.columns[1]).alias("trading_period"),
        *[F.col(p).cast("double").alias(p) for p in plans],
    )


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a result table as Parquet, JSON or CSV, optionally partitioned."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_report_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    skip_head: int = 15,
    skip_foot: int = 7,
) -> DataFrame:
    """Read reports whose CSV table sits between a preamble and a footer.

    Per file, the first ``skip_head`` lines and the last ``skip_foot`` are
    dropped, the next line is the header and the rest are parsed with
    ``schema`` (columns in file order).  Files are read in parallel; a file's
    lines stay together because each file is read whole.
    """
    from pyspark.sql import Window

    lines = read_report_lines(spark, path)
    per_file = Window.partitionBy("file_name")
    ranked = lines.select(
        "file_name",
        "line",
        F.row_number().over(per_file.orderBy("line_no")).alias("rank"),
        F.count(F.lit(1)).over(per_file).alias("n"),
    )
    body = ranked.where(
        (F.col("rank") > skip_head + 1)
        & (F.col("rank") <= F.col("n") - skip_foot)
        & (F.trim("line") != "")
    )
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = body.select("file_name", F.from_csv("line", ddl).alias("r"))
    return parsed.select("file_name", "r.*")


def read_tariffs(spark: SparkSession, path: str, plans: list[str] | None = None) -> DataFrame:
    """Read a wide tariff sheet CSV as rates per plan, day type and period."""
    from gridspan.plans.ingest import tariff_rates

    sheet = read_tariff_csv(spark, path)
    if plans is not None:
        sheet = sheet.select("is_we", "trading_period", *plans)
    return tariff_rates(sheet).rows
