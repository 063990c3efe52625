"""Exact model metrics for any number of groups at once, such as the train and test splits.

Each function takes a DataFrame with non-null grouping columns and `actual`, `predicted` or `score`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, lit

from latecast.functions.delivery import map_lookup
from latecast.functions.numbers import bin_edge, equal_width_bin
from latecast.functions.shapes import sql_columns
from latecast.operators.profiling import BINS, compute_value_ranges
from latecast.operators.ranking import running_totals
from latecast.operators.score_bands import count_concordant_pairs_by_band
from latecast.session import BLOCK_ROWS

CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def _divide_or_zero(part: str, total: str) -> Column:
    return expr(f"ifnull(try_divide({part}, {total}), 0D)")


def _score_ladder(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    counts = rows.where("score IS NOT NULL").groupBy(*groups, "score")
    counts = counts.agg(
        expr("count_if(actual = 1) AS positives"),
        expr("count_if(actual = 0) AS negatives"),
    )
    return running_totals(counts, groups, [desc("score")], ["positives", "negatives"])


def compute_roc_curve(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve, using every distinct score as a threshold."""
    return _score_ladder(rows, groups).selectExpr(
        *groups,
        "score AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def roc_auc(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    if (row_count := rows.count()) > BLOCK_ROWS.of(rows.sparkSession):
        cumulative_df = running_totals(
            count_concordant_pairs_by_band(rows, groups, row_count),
            groups,
            [desc("band")],
            ["positives", "negatives"],
        )
        concordant_sql = (
            "sum(wins + double(negatives) * (running_positives - positives))"
        )
    else:
        cumulative_df = _score_ladder(rows, groups)
        concordant_sql = "sum(negatives * (running_positives - positives / 2))"
    auc = expr(
        f"try_divide({concordant_sql}, max(double(total_positives) * total_negatives)) AS roc_auc"
    )
    return cumulative_df.groupBy(*groups).agg(auc)


def compute_confusion_metrics(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts and derived metrics for 0/1 predictions. A zero denominator gives 0."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = rows.groupBy(*groups).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(actual = 1) AS n_delayed"),
        *[
            expr(f"count_if(actual = {actual} AND predicted = {predicted}) AS {name}")
            for name, (actual, predicted) in cells.items()
        ],
    )
    class_metrics = {
        "accuracy": _divide_or_zero("tp + tn", "n_rows"),
        "delayed_precision": _divide_or_zero("tp", "tp + fp"),
        "delayed_recall": _divide_or_zero("tp", "tp + fn"),
        "delayed_f1": _divide_or_zero("2 * tp", "2 * tp + fp + fn"),
        "on_time_precision": _divide_or_zero("tn", "tn + fn"),
        "on_time_recall": _divide_or_zero("tn", "tn + fp"),
        "on_time_f1": _divide_or_zero("2 * tn", "2 * tn + fp + fn"),
    }
    averages = {
        f"weighted_{name}": expr(
            f"(delayed_{name} * n_delayed + on_time_{name} * (n_rows - n_delayed)) / n_rows"
        )
        for name in ("precision", "recall", "f1")
    }
    return counts_df.withColumns(class_metrics).withColumns(
        averages | {"macro_f1": expr("(delayed_f1 + on_time_f1) / 2")}
    )


def binary_metrics(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Join the results of `compute_confusion_metrics` and `roc_auc` for each group."""
    return compute_confusion_metrics(rows, groups).join(
        roc_auc(rows, groups), list(groups), "left"
    )


def compute_confusion_matrix(
    rows: DataFrame, groups: Sequence[str], n_classes: int
) -> DataFrame:
    """Count rows for every pair of `actual` and `predicted` labels below `n_classes`, including zero counts."""
    cells_sql = ", ".join(
        f"struct({actual} AS actual, {predicted} AS predicted, count_if(actual = {actual} AND predicted = {predicted}) AS n_rows)"
        for actual in range(n_classes)
        for predicted in range(n_classes)
    )
    return (
        rows.groupBy(*groups)
        .agg(expr(f"array({cells_sql}) AS cells"))
        .select(*groups, inline("cells"))
    )


def build_classification_report(
    rows: DataFrame, groups: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed class, plus macro and weighted averages."""
    confusion_df = rows.groupBy(*groups, "actual", "predicted").agg(
        count("*").alias("n")
    )
    unpivot_sql = "stack(2, actual, n, 0L, if(actual = predicted, n, 0L), predicted, 0L, n, 0L) AS (code, support, said, hits)"
    class_metrics_df = (
        confusion_df.selectExpr(*groups, unpivot_sql)
        .groupBy(*groups, "code")
        .agg(
            _divide_or_zero("sum(hits)", "sum(said)").alias("precision_score"),
            _divide_or_zero("sum(hits)", "sum(support)").alias("recall_score"),
            _divide_or_zero("2 * sum(hits)", "sum(said + support)").alias("f1_score"),
            F.sum("support").alias("support"),
        )
    )
    named_df = class_metrics_df.withColumn(
        "name", map_lookup(col("code"), dict(enumerate(class_names)))
    )
    report_df = named_df.selectExpr(
        "*",
        "stack(3, name, 1L, 'macro avg', 1L, 'weighted avg', support) AS (class_name, weight)",
    )
    means = [
        expr(f"sum({metric} * weight) / sum(weight) AS {metric}")
        for metric in CLASS_METRICS
    ]
    return report_df.groupBy(*groups, "class_name").agg(
        *means, F.sum("support").alias("support")
    )


def compute_multiclass_metrics(
    rows: DataFrame, groups: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Compute accuracy (equal to weighted recall), weighted precision and weighted F1."""
    return (
        build_classification_report(rows, groups, class_names)
        .where("class_name = 'weighted avg'")
        .selectExpr(
            *groups,
            "support AS n_rows",
            "recall_score AS accuracy",
            "precision_score AS weighted_precision",
            "f1_score AS weighted_f1",
        )
    )


def error_metrics(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute regression error metrics, with summary statistics of the actual values as a baseline."""
    has_variance = "int(min(actual) < max(actual))"
    metric_exprs = {
        "n_rows": "count(*)",
        "mae": "avg(abs(error))",
        "mse": "avg(error * error)",
        "rmse": "sqrt(avg(error * error))",
        "r2": f"1 - try_divide(avg(error * error), var_pop(actual) * {has_variance})",
        "mape": "100 * avg(abs(try_divide(error, actual)))",
        "mean_actual": "avg(actual)",
        "var_actual": f"var_samp(actual) * {has_variance}",
        "std_actual": f"stddev_samp(actual) * {has_variance}",
    }
    errors_df = rows.withColumn("error", expr("predicted - actual"))
    return errors_df.groupBy(*groups).agg(*sql_columns(metric_exprs))


def profile_residuals(
    rows: DataFrame, groups: Sequence[str], n_bins: int = BINS
) -> DataFrame:
    """Aggregate actual values and residuals by predicted value, using equal-width bins shared by all groups."""
    value_range = compute_value_ranges(rows, ["predicted"]).first()
    low, high = (
        lit(bound).cast("double") for bound in (value_range.low, value_range.high)
    )
    bin_number = col("bin")
    binned_df = rows.withColumn(
        "bin", equal_width_bin(col("predicted"), low, high, n_bins)
    )
    return binned_df.groupBy(*groups, "bin").agg(
        bin_edge(bin_number - 1, low, high, n_bins).alias("bin_low"),
        bin_edge(bin_number, low, high, n_bins).alias("bin_high"),
        expr("count(*) AS n_rows"),
        expr("avg(actual) AS mean_actual"),
        expr("avg(actual - predicted) AS mean_residual"),
        expr("stddev_samp(actual - predicted) AS std_residual"),
    )
