"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
)

from tallyhouse.sources.scratch import materialize_counted

_RFM_FEATURES = ("recency_days", "order_count", "spend")


def segment_buyers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``segment`` using k-means on standardised log features. Segment 0 has the lowest spend."""
    profiles, num_buyers = materialize_counted(profiles)
    if num_buyers == 0:
        return profiles.withColumn("segment", lit(0))
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_FEATURES
    }
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="logs")
    vectors = assembler.transform(profiles.withColumns(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(scaled)
    centroid_spend = [
        centroid[_RFM_FEATURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(scaled).select(*profiles.columns, segment.alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``buyers`` and its centroid in the original feature units."""
    centroid = [
        expm1(avg(log1p(greatest(name, lit(0))))).alias(name) for name in _RFM_FEATURES
    ]
    return segmented.groupBy("segment").agg(count("*").alias("buyers"), *centroid)
