"""Jobs that evaluate stored predictions against actual outcomes for the train and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.domain import HIST, SEVERITY_LABELS
from latecast.functions.delivery import severity_from_hours
from latecast.operators import metrics
from latecast.sources.tables import read_predictions

DATASET_KEYS = ["dataset"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC for the delay flag."""
    metrics_df = metrics.binary_metrics(
        _read_delay_flag_predictions(spark, data_dir).where("predicted IN (0, 1)"),
        DATASET_KEYS,
    )
    metric_columns = [
        f"{prefix}_{metric}"
        for prefix in ("delayed", "weighted")
        for metric in ("precision", "recall", "f1")
    ]
    return metrics_df.select(
        "dataset", "n_rows", "accuracy", *metric_columns, "macro_f1", "roc_auc"
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve from the delay probabilities."""
    return metrics.compute_roc_curve(
        _read_delay_flag_predictions(spark, data_dir), DATASET_KEYS
    )


def severity_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted severity."""
    matrix_df = metrics.compute_confusion_matrix(
        _read_severity_predictions(spark, data_dir), DATASET_KEYS, len(SEVERITY_LABELS)
    )
    return matrix_df.withColumnsRenamed(
        {"actual": "actual_severity", "predicted": "predicted_severity"}
    )


def severity_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per severity, with macro and weighted averages."""
    return metrics.build_classification_report(
        _read_severity_predictions(spark, data_dir), DATASET_KEYS, SEVERITY_LABELS
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression error metrics for the predicted delay hours."""
    return metrics.error_metrics(
        _read_delay_hour_predictions(spark, data_dir), DATASET_KEYS
    )


def delay_hours_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise residuals per bin of predicted delay hours to show over- and underprediction."""
    return metrics.profile_residuals(
        _read_delay_hour_predictions(spark, data_dir), DATASET_KEYS
    )


def _read_history_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir, HIST).where("dataset IS NOT NULL")


def _read_delay_hour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_history_predictions(spark, data_dir)
        .selectExpr(
            "dataset",
            "actual_delay_hours AS actual",
            "predict_delay_hours AS predicted",
        )
        .dropna()
    )


def _read_delay_flag_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = _read_history_predictions(spark, data_dir).where(
        "actual_delayed IN (0, 1)"
    )
    return labelled_df.selectExpr(
        "dataset",
        "actual_delayed AS actual",
        "predict_delay AS predicted",
        "delay_probability AS score",
    )


def _read_severity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = _read_history_predictions(spark, data_dir).where(
        "actual_delay_hours IS NOT NULL AND predict_severity BETWEEN 0 AND 3"
    )
    return labelled_df.select(
        "dataset",
        severity_from_hours(col("actual_delay_hours")).alias("actual"),
        col("predict_severity").alias("predicted"),
    )
