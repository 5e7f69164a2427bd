"""Predict whether a broadband line will fail in the next hour."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from pingloom import scratch
from pingloom.functions.clock import HOUR, first_second
from pingloom.plans.learning.classifiers import (
    build_feature_vector,
    load_model,
    train_and_save,
)
from pingloom.plans.panel.hourly import is_down, is_observed, unit_hours
from pingloom.plans.panel.loading import is_valid_report
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.exports import export_json
from pingloom.sources.panel import read_reports
from pingloom.sources.tables import get_table_path

FIRST_TEST_DAY = date(2013, 1, 2)

_FEATURES = ("previous_failed", "warning_loss", "onset_rate")
# Smoothing prior for a unit's onset rate: one outage onset per this many up hours.
_PRIOR_HOURS = 48


def build_hourly_examples(hourly_loss: DataFrame) -> DataFrame:
    """Build an example for each observed hour directly after another, with features from the unit's past only.

    Outage continuation has little to do with outage onset, so the early-warning features (loss
    below the failure threshold and historical onset rate) are only set if the previous hour was up.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("hour_start")
    history = unit_window.rowsBetween(Window.unboundedPreceding, -1)
    was_up = ~col("previous_failed")
    onsets = count_if(was_up & col("failed")).over(history)
    at_risk_hours = count_if(was_up).over(history)
    features_df = (
        hourly_loss.filter(is_observed())
        .withColumn("failed", is_down())
        .withColumn("previous_failed", lag("failed").over(unit_window))
        .withColumns(
            {
                "previous_hour": lag("hour_start").over(unit_window),
                "warning_loss": when(was_up, sqrt(lag("loss_rate").over(unit_window))),
                "onset_rate": when(
                    was_up, log((onsets + 1) / (at_risk_hours + _PRIOR_HOURS))
                ),
            }
        )
    )
    is_consecutive = col("previous_hour") == col("hour_start") - HOUR
    return features_df.filter(is_consecutive).select(
        "unit_id", "hour_start", "failed", *_FEATURES
    )


def score_hours(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted failure ``probability`` to each hourly example."""
    scored = model.transform(_with_features(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    features = build_feature_vector([col(name) for name in _FEATURES])
    return examples.withColumns(
        {"features": features, "label": col("failed").cast("double")}
    )


@job
def run_failure_forecast(
    spark: SparkSession,
    reports: str,
    output: str,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on hours before ``first_test_day``; write the ``model``, test ``predictions`` and ``errors.json``.

    The error metrics compare the model with a baseline that only uses whether the previous hour failed.
    Unless the training set contains both classes, no model is trained and the baseline is used instead.
    """
    is_train = col("hour_start") < first_second(lit(first_test_day))
    label = col("failed").cast("double")
    prev_failed = col("previous_failed")
    examples, rates = scratch.materialize_with_metrics(
        build_hourly_examples(
            unit_hours(read_reports(spark, reports).filter(is_valid_report()))
        ),
        overall=zeroifnull(avg(when(is_train, label))),
        after_failure=avg(when(is_train & prev_failed, label)),
        after_success=avg(when(is_train & ~prev_failed, label)),
    )
    conditional_rate = when(prev_failed, lit(rates["after_failure"])).otherwise(
        lit(rates["after_success"])
    )
    baseline = coalesce(conditional_rate, prev_failed.cast("double"))

    test_df = examples.filter(~is_train)
    if 0 < rates["overall"] < 1:
        estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
        train_and_save(estimator, _with_features(examples.filter(is_train)), output)
        scored = score_hours(test_df, load_model(output))
    else:
        scored = test_df.withColumn("probability", baseline)

    columns = ("unit_id", "hour_start", "failed", "previous_failed", "probability")
    predictions = write_dataset(scored.select(*columns), output, "predictions")
    error_metrics = predictions.agg(
        count("*").alias("examples"),
        avg((col("probability") - label) ** 2).alias("model_mean_squared_error"),
        avg((baseline - label) ** 2).alias("baseline_mean_squared_error"),
    )
    export_json(error_metrics, output, "errors.json")
    return predictions


@query
def predict_next_hour_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each broadband line's failure probability for each held-out hour from its earlier hours."""
    return run_failure_forecast(
        spark,
        get_table_path(data_dir, "udp_latency"),
        scratch.create_scratch_dir(spark),
    )
