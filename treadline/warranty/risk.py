"""Predict each tire set's warranty claim probability using logistic regression on its sensor history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, log1p, when

from treadline.functions.dates import midnight
from treadline.functions.stats import safe_divide, sensor_mean, share
from treadline.operators.keyed import filter_not_null
from treadline.plans.star import Star
from treadline.sources.schemas import TIRE_SET_KEY
from treadline.sources.scratch import materialize
from treadline.telemetry.sensors import (
    DEPTH,
    LOW_PRESSURE_PSI,
    PRESSURE,
    is_plausible_depth,
    is_plausible_pressure,
)

_PRODUCT_ATTRIBUTES = ["category", "model_name"]
_NUM_HASH_FEATURES = 256
_RIDGE_PENALTY = 0.02


def score_claim_risk(star: Star, cutoff: date) -> DataFrame:
    """Train on tire sets whose first reading is before ``cutoff`` and predict ``risk`` for the rest."""
    features = _build_sensor_features()
    claim_counts = star["warranty_claims"].groupBy(TIRE_SET_KEY).count()
    tire_sets = materialize(
        filter_not_null(star["tire_telemetry"], *TIRE_SET_KEY, "reading_ts")
        .groupBy(TIRE_SET_KEY)
        .agg(
            (F.min("reading_ts") < midnight(cutoff)).alias("is_old"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .join(claim_counts, TIRE_SET_KEY, "left")
        .join(
            star["products"].select("product_id", *_PRODUCT_ATTRIBUTES),
            "product_id",
            "left",
        )
        .withColumn("claimed", col("count").isNotNull())
        .withColumn("label", col("claimed").cast("double"))
    )
    train_means = (
        tire_sets.where("is_old")
        .agg(*[avg(name).alias(name) for name in ("label", *features)])
        .first()
    )
    if train_means.label in (None, 0.0, 1.0):
        # Fall back to a constant prediction when the training set is empty or contains only one class.
        baseline_risk = lit(0.5 if train_means.label is None else train_means.label)
        return tire_sets.where("NOT is_old").select(
            *TIRE_SET_KEY, "claimed", baseline_risk.alias("risk")
        )

    imputed_df = tire_sets.fillna({name: train_means[name] or 0.0 for name in features})
    hasher = FeatureHasher(
        inputCols=_PRODUCT_ATTRIBUTES,
        outputCol="product",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(inputCols=[*features, "product"], outputCol="features")
    assembled_df = assembler.transform(hasher.transform(imputed_df))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
        assembled_df.where("is_old")
    )
    predictions = model.transform(assembled_df.where("NOT is_old"))
    return predictions.select(
        *TIRE_SET_KEY, "claimed", vector_to_array(col("probability"))[1].alias("risk")
    )


def _build_sensor_features() -> dict[str, Column]:
    pressure = when(is_plausible_pressure(), col(PRESSURE))
    return {
        "pressure": sensor_mean(pressure),
        "underinflated": safe_divide(
            count_if(pressure < LOW_PRESSURE_PSI), count(pressure)
        ),
        "depth": sensor_mean(when(is_plausible_depth(), col(DEPTH))),
        "speed": sensor_mean("avg_speed_mph"),
        "temperature": sensor_mean("ambient_temp_f"),
        "off_road": share(col("road_condition") == "Off-road"),
        "log_miles": log1p(F.sum(greatest("miles", lit(0)))),
    }
