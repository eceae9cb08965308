"""Unsupervised segmentation of addresses by usage, using k-means clustering."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import ratio
from cointrail.ledger import Ledger
from cointrail.operators import coins


def compute_address_usage(ledger: Ledger) -> DataFrame:
    """Return `(address, receipt_count, received_btc, spent_share)` for every address."""
    return (
        coins.with_spent_flag(ledger)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            F.count("*").alias("receipt_count"),
            F.sum("value_btc").alias("received_btc"),
            ratio(F.count_if("is_spent"), F.count("*")).alias("spent_share"),
        )
    )


def fit(usage: DataFrame, segment_count: int = 8) -> PipelineModel:
    """Fit a scaler and k-means pipeline on `compute_address_usage` output, which must be non-empty."""
    scaler = StandardScaler(inputCol="point", outputCol="scaled", withMean=True)
    kmeans = KMeans(
        featuresCol="scaled", predictionCol="segment_no", k=segment_count, seed=0
    ).setParams(maxIter=50, tol=0.01)
    return Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(usage))


def assign_segments(usage: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `segment_no` of the nearest centroid, including for addresses not seen in training."""
    return model.transform(_with_feature_vector(usage)).select(
        *usage.columns, "segment_no"
    )


def _with_feature_vector(usage: DataFrame) -> DataFrame:
    features = F.expr(
        "array(log1p(receipt_count), log1p(greatest(received_btc, 0)), spent_share)"
    )
    return usage.withColumn("point", array_to_vector(features))
