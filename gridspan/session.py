"""Where jobs keep their written tables and checkpoints.

A cluster names one shared folder in ``spark.checkpoint.dir``; results and
lineage cuts go below it unless ``gridspan.table.root`` names another place.
Without that setting the session's SQL warehouse folder is used, which a
cluster configures as shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_ROOT_CONF = "gridspan.table.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` names it; without that setting the session's SQL
    warehouse folder (the cluster's shared table storage) holds checkpoints.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_gridspan_checkpoints"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the configured shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def table_root(spark: SparkSession) -> str:
    """Folder that holds the tables the jobs write."""
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/gridspan_tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/{name}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
    by_name: bool = False,
) -> DataFrame:
    """Write ``df`` as a version of the Parquet table ``name`` and return a reader of it.

    A job run again with the same inputs and options replaces its version; other
    options get their own, so earlier results stay readable.  With ``by_name``
    there is one version, which other programs find under the table's name.
    Reading the written files back cuts the lineage, so later steps start from
    stored data rather than recomputing.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    if not by_name:
        path += f"/{df.semanticHash() & 0xFFFFFFFF:08x}"
    if partition_by:
        # One partition's rows come together; large ones are split again.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    # Partition columns come back last; keep the column order of the input.
    return out.select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
