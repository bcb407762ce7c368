"""Predict a shipment's transit time and late-delivery probability at booking time.

Both are generalised linear models on service, carrier, weekday, month and distance. Shipments
with identical features are equivalent to the model, so the fact table is aggregated in one pass to
a weighted row per combination, and the cost of each training iteration does not grow with it.

Each categorical level is target-encoded by its smoothed mean and its slope over distance. The
encodings are joined as a lookup table, so high-cardinality features are supported.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import date_from_key, day_literal
from parcelvault.model.star import FACT_SHIPMENTS
from parcelvault.operators.joins import lookup
from parcelvault.sources.inputs import Inputs
from parcelvault.sources.scratch import Scratch, pin

TRAINING_END = date(2025, 1, 1)

_CATEGORICAL_FEATURES = ("service_type_key", "carrier_key", "weekday", "month")

# Pseudo-count added to each level, which shrinks rare levels towards the global mean.
_SMOOTHING_WEIGHT = 10

_L2_PENALTY = 1e-4
_REMOTENESS_MIDPOINT_KM = 4000

# The link function and variance function of each GLM family.
_GLM_FAMILIES = {
    "binomial": (lambda mean: F.log(mean / (1 - mean)), lambda mean: mean * (1 - mean)),
    "poisson": (F.log, lambda mean: mean),
}


def _prepare_shipments(inputs: Inputs) -> DataFrame:
    columns = (
        "carrier_key",
        "service_type_key",
        "transit_days_planned",
        "transit_days_actual",
    )
    shipments = inputs.distinct(
        FACT_SHIPMENTS, "ship_date_key", "distance_km", *columns
    )
    distance = F.col("distance_km")
    return shipments.withColumn(
        "ship_date", date_from_key(F.col("ship_date_key"))
    ).withColumns(
        {
            "weekday": F.weekday("ship_date"),
            "month": F.month("ship_date"),
            # Saturates towards 1, so extreme distances cannot make a prediction overflow.
            "remoteness": F.rint(
                distance / (F.abs(distance) + _REMOTENESS_MIDPOINT_KM) * 50
            )
            / 50,
        }
    )


def _fit_target_encodings(
    weighted_df: DataFrame, global_mean: float, family: str
) -> DataFrame:
    """Compute the ``effect``, ``slope`` and slope ``centre`` of each ``category`` and ``level``."""
    link, variance = _GLM_FAMILIES[family]
    weight = F.col("weight")
    label = F.col("label")
    remoteness = F.col("remoteness")
    weight_sum = F.sum(weight)
    label_sum = F.sum(weight * label)
    smoothed_mean = (label_sum + _SMOOTHING_WEIGHT * global_mean) / (
        weight_sum + _SMOOTHING_WEIGHT
    )
    centre = F.sum(weight * remoteness) / weight_sum
    sum_of_squares = (
        F.sum(weight * remoteness * remoteness) - weight_sum * centre * centre
    )
    sum_of_products = F.sum(weight * label * remoteness) - label_sum * centre
    levels = weighted_df.unpivot(
        ["weight", "label", "remoteness"], _CATEGORICAL_FEATURES, "category", "level"
    )
    return levels.groupBy("category", "level").agg(
        (link(smoothed_mean) - link(F.lit(global_mean))).alias("effect"),
        (
            sum_of_products
            / (variance(smoothed_mean) * sum_of_squares + 1 / _SMOOTHING_WEIGHT)
        ).alias("slope"),
        centre.alias("centre"),
    )


def _with_features(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Levels unseen in training get zero effect and zero slope."""
    features = []
    for category in _CATEGORICAL_FEATURES:
        encoding_col = f"{category}_code"
        encoding_struct = F.struct("effect", "slope", "centre")
        category_encodings = encodings.where(F.col("category") == category).select(
            "level", encoding_struct
        )
        df = lookup(df, category_encodings.toDF(category, encoding_col), category)
        encoding = F.col(encoding_col)
        features += [
            encoding["effect"],
            encoding["slope"] * (F.col("remoteness") - encoding["centre"]),
        ]
    imputed_features = (F.coalesce(feature, F.lit(0.0)) for feature in features)
    return df.withColumn("features", array_to_vector(F.array(*imputed_features)))


def predict(
    train_df: DataFrame,
    label: Column,
    family: str,
    test_df: DataFrame,
    untrained: Column,
) -> DataFrame:
    """Fit a GLM on the labelled rows of ``train_df`` and add its ``prediction`` to ``test_df``.

    ``family`` is ``binomial`` or ``poisson``. Falls back to ``untrained`` if no rows are labelled.
    """
    weighted_df = (
        train_df.where(label.isNotNull())
        .groupBy(*_CATEGORICAL_FEATURES, "remoteness")
        .agg(F.avg(label.cast("double")).alias("label"), F.count("*").alias("weight"))
    )
    global_mean = F.sum(F.col("weight") * F.col("label")) / F.sum("weight")
    with Scratch(train_df.sparkSession) as scratch:
        materialized = scratch.pin(
            weighted_df, lowest=F.min("label"), highest=F.max("label"), mean=global_mean
        )
        if materialized.totals["lowest"] == materialized.totals["highest"]:
            fallback = F.coalesce(F.lit(materialized.totals["lowest"]), untrained)
            return test_df.withColumn("prediction", fallback.cast("double"))
        encodings = pin(
            _fit_target_encodings(
                materialized.rows, materialized.totals["mean"], family
            )
        )
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_L2_PENALTY, tol=1e-3
        )
        examples = _with_features(materialized.rows, encodings).select(
            "features", "label", "weight"
        )
        model = regression.fit(scratch.pin(examples).rows)
    return model.transform(_with_features(test_df, encodings))


def _train_test_split(
    shipments: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("ship_date") < day_literal(training_end)
    return shipments.where(is_train), shipments.where(~is_train)


def late_delivery_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on shipments before ``training_end`` and predict late probability for later ones."""
    is_late = F.col("transit_days_actual") > F.col("transit_days_planned")
    train_df, test_df = _train_test_split(
        _prepare_shipments(Inputs(spark, data_dir)), training_end
    )
    return predict(train_df, is_late, "binomial", test_df, untrained=F.lit(0.5)).select(
        "shipment_key",
        is_late.alias("is_late"),
        F.col("prediction").alias("late_probability"),
    )


def transit_days_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on shipments before ``training_end`` and predict transit days for later ones."""
    actual_days = F.when(F.col("transit_days_actual") < 0, 0).otherwise(
        F.col("transit_days_actual")
    )
    planned_days = F.greatest("transit_days_planned", F.lit(0))
    train_df, test_df = _train_test_split(
        _prepare_shipments(Inputs(spark, data_dir)), training_end
    )
    return predict(
        train_df, actual_days, "poisson", test_df, untrained=planned_days
    ).select(
        "shipment_key",
        "transit_days_actual",
        F.col("prediction").alias("predicted_days"),
    )
