"""Sender segmentation using k-means on shipment count, mean cost and mean distance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import Scratch

_FEATURE_COLUMNS = ("shipments", "mean_cost_usd", "mean_distance_km")

# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-9


def sender_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster the senders into segments.

    Features are log-transformed, since a few senders ship thousands of times more than most,
    and then standardised so that they carry equal weight.
    """
    senders = (
        Inputs(spark, data_dir)
        .distinct(
            FACT_SHIPMENTS, "sender_customer_key", "shipping_cost_usd", "distance_km"
        )
        .groupBy("sender_customer_key")
        .agg(
            F.count("*").alias("shipments"),
            F.avg("shipping_cost_usd").alias("mean_cost_usd"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
    )
    log_features = {
        feature: F.log1p(F.greatest(feature, F.lit(0))) for feature in _FEATURE_COLUMNS
    }
    materialised = Scratch(spark).pin(
        senders,
        **{f"mean_{feature}": F.avg(value) for feature, value in log_features.items()},
        **{
            f"spread_{feature}": F.stddev_pop(value)
            for feature, value in log_features.items()
        },
    )
    scaled_features = [
        (value - materialised.totals[f"mean_{feature}"]) / stddev
        for feature, value in log_features.items()
        if (stddev := materialised.totals[f"spread_{feature}"] or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return materialised.rows.withColumn("segment", F.lit(0))
    features_df = materialised.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=1, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
