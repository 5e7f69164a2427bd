"""Helpers to train and save a classifier, then load it for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit

from pingloom import files

MODEL_DIR = "model"


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into a Spark ML feature vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
    )


def train_and_save(
    estimator: LogisticRegression, train_df: DataFrame, output: str
) -> None:
    """Fit a model on the ``features`` and ``label`` columns and save it to ``output/model``."""
    estimator.fit(train_df).write().overwrite().save(files.join(output, MODEL_DIR))


def load_model(output: str) -> LogisticRegressionModel:
    """Load the model saved in a job's output directory."""
    return LogisticRegressionModel.load(files.join(output, MODEL_DIR))
