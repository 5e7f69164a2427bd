"""Classify a broadband line's access technology from its latency and packet loss."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    log,
    when,
)

from pingloom import scratch
from pingloom.plans.learning.classifiers import (
    build_feature_vector,
    load_model,
    train_and_save,
)
from pingloom.plans.panel.loading import get_latest_profiles, is_valid_report
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.exports import export_json
from pingloom.sources.panel import read_reports, read_unit_entries
from pingloom.sources.tables import get_table_paths

# Hold out one in every N labelled units as the test set.
HOLD_OUT_EVERY = 4

_FEATURES = ("base_delay", "mean_delay", "peak_delay", "jitter", "loss")


def compute_line_features(valid_reports: DataFrame) -> DataFrame:
    """Compute latency and loss features per unit, averaging in log space to reduce the impact of spikes."""

    def mean_log(col_name: str) -> Column:
        return avg(log(when(col(col_name) > 0, col(col_name))))

    return valid_reports.groupBy("unit_id").agg(
        mean_log("rtt_min").alias("base_delay"),
        mean_log("rtt_avg").alias("mean_delay"),
        mean_log("rtt_max").alias("peak_delay"),
        mean_log("rtt_std").alias("jitter"),
        avg(
            log((col("failures") + 0.5) / (col("failures") + col("successes") + 1))
        ).alias("loss"),
    )


def predict_technology(
    df: DataFrame, model: LogisticRegressionModel, technologies: Sequence[str]
) -> DataFrame:
    """Add the ``predicted`` technology; the model's class labels are indices into ``technologies``."""
    predicted = lit(list(technologies))[col("prediction").cast("int")]
    return model.transform(_with_features(df)).select(
        *df.columns, predicted.alias("predicted")
    )


def _with_features(df: DataFrame) -> DataFrame:
    base, mean, peak, jitter, loss = map(col, _FEATURES)
    # Absolute latency depends on distance, so ratios (log differences) are better predictors of technology.
    return df.withColumn(
        "features",
        build_feature_vector(
            [coalesce(base, mean), mean - base, peak - mean, jitter - mean, loss]
        ),
    )


@job
def run_technology_classifier(
    spark: SparkSession, reports: str, units: str, output: str
) -> DataFrame:
    """Learn from labelled units; write the ``model``, ``predictions`` for all units and ``accuracy.json``.

    The report also lists the technologies in the order of the model's classes. With fewer than two
    of them there is nothing to learn and no model.
    """
    technology = col("technology")
    split = col("split_name")
    is_holdout = col("unit_id") % HOLD_OUT_EVERY == 0
    features_df = scratch.materialize(
        compute_line_features(read_reports(spark, reports).filter(is_valid_report()))
        .join(
            get_latest_profiles(read_unit_entries(spark, units)).select(
                "unit_id", "technology"
            ),
            "unit_id",
            "left",
        )
        .withColumn(
            "split_name",
            when(technology.isNull(), "unlabelled")
            .when(is_holdout, "test")
            .otherwise("train"),
        )
    )
    train_df = features_df.filter(split == "train")
    technologies = sorted(train_df.agg(collect_set(technology)).first()[0])

    if len(technologies) > 1:
        examples = _with_features(train_df).withColumn(
            "label", array_position(lit(technologies), technology) - 1
        )
        train_and_save(
            LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4),
            examples,
            output,
        )
        scored = predict_technology(features_df, load_model(output), technologies)
    else:
        scored = features_df.withColumn(
            "predicted", lit(technologies[0] if technologies else None).cast("string")
        )

    predictions = write_dataset(
        scored.select("unit_id", "technology", "split_name", "predicted"),
        output,
        "predictions",
    )
    accuracy = predictions.filter(split == "test").agg(
        count("*").alias("test_units"),
        avg((col("predicted") == technology).cast("double")).alias("test_accuracy"),
        lit(technologies).cast("array<string>").alias("technologies"),
    )
    export_json(accuracy, output, "accuracy.json")
    return predictions


@query
def classify_access_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's access technology predicted from its measurements, alongside its profile label."""
    reports_path, units_path = get_table_paths(data_dir, "udp_latency", "unit_info")
    return run_technology_classifier(
        spark, reports_path, units_path, scratch.create_scratch_dir(spark)
    )
