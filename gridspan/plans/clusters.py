"""Group connections by the shape of their typical-day load.

Each connection's load pattern (season x day type x 48 periods) becomes a
192-value vector divided by its total, so connections cluster by when they
use energy rather than how much.  Spark ML's k-means clusters the vectors; the
driver only holds the k centres.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspan.plans.ingest import resolve_readings
from gridspan.plans.usage import load_pattern_of, typical_days_of
from gridspan.session import cut_lineage
from gridspan.sources.raw import RawTables

SLOTS = 192


def slot_index():
    season_i = F.when(F.col("season") == "high", 0).otherwise(1)
    return season_i * 96 + F.col("is_weekend").cast("int") * 48 + (F.col("period") - 1)


def shape_vectors(pattern: DataFrame) -> DataFrame:
    """Per connection: normalised 192-slot shape, mean daily kWh and peak period."""
    slots = pattern.select("icp", slot_index().alias("slot"), "period", "pattern_kwh")
    per_icp = slots.groupBy("icp").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "pattern_kwh"))).alias("m"),
        F.sum("pattern_kwh").alias("total"),
        F.max(F.struct("pattern_kwh", "period")).alias("peak"),
        F.count(F.lit(1)).alias("slots"),
    )
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda s: F.coalesce(F.try_element_at(F.col("m"), s), F.lit(0.0))
        / F.when(F.col("total") > 0, F.col("total")).otherwise(F.lit(1.0)),
    )
    return per_icp.select(
        "icp",
        shape.alias("shape"),
        array_to_vector(shape).alias("features"),
        (F.col("total") / F.greatest(F.lit(1), F.col("slots") / 48)).alias("mean_day_kwh"),
        F.col("peak.period").alias("peak_period"),
        F.col("slots").cast("long").alias("slots"),
    )


def cluster_shapes(vectors: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means on the shape vectors.

    The vectors (one per connection) are checkpointed first, so the
    iterations of k-means re-read them instead of re-running the pattern
    pipeline from the raw reads.  With fewer vectors than ``k`` there is a cluster
    for each; one vector, which has nothing to be compared with, is cluster 0.
    """
    stored = cut_lineage(vectors)
    k = min(k, stored.count())
    if k < 2:
        return stored.withColumn("cluster", F.lit(0))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(stored)
    return model.transform(stored)


def load_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster id per connection from the shape of its typical-day load pattern."""
    readings = resolve_readings(RawTables(spark, data_dir).interval_reads).rows
    vectors = shape_vectors(load_pattern_of(typical_days_of(readings)))
    clustered = cluster_shapes(vectors, k)
    return clustered.select(
        "icp", F.col("cluster").cast("int").alias("cluster"), "mean_day_kwh", "peak_period", "slots"
    )
