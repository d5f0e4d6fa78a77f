"""A multilayer perceptron digit classifier, trained with MLlib's distributed L-BFGS."""

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from tallymill.operators.partitioning import repartition_small_scan
from tallymill.plans.digits import normalise
from tallymill.sources.digits import CLASS_COUNT, PIXEL_COUNT


def fit(
    examples: DataFrame, hidden_units: int, iterations: int, seed: int
) -> MultilayerPerceptronClassificationModel:
    """Fit a network with one hidden layer to complete, labelled images."""
    layers = [PIXEL_COUNT, hidden_units, CLASS_COUNT]
    return MultilayerPerceptronClassifier(
        layers=layers, maxIter=iterations, seed=seed
    ).fit(_to_feature_vectors(examples))


def predict(
    model: MultilayerPerceptronClassificationModel, images: DataFrame
) -> DataFrame:
    """Return ``image_id``, ``label``, the most probable digit (``predicted``) and its probability (``confidence``)."""
    return model.transform(_to_feature_vectors(images)).select(
        "image_id",
        "label",
        col("prediction").cast("int").alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _to_feature_vectors(images: DataFrame) -> DataFrame:
    return normalise(repartition_small_scan(images, "image_id")).withColumn(
        "features", array_to_vector("features")
    )
