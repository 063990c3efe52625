"""Target variables for model training: the delay flag, the delay in hours and the severity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    ifnull,
    lit,
    sort_array,
    when,
)

from latecast.errors import require_columns
from latecast.functions.delivery import delayed_flag, severity_from_hours
from latecast.functions.numbers import percent
from latecast.functions.shapes import compute_once, explode_variants
from latecast.functions.times import parse_duration_hours
from latecast.operators.joins import lookup_join
from latecast.operators.quantiles import MEDIAN, quantiles_from_counts
from latecast.operators.ranking import top_k
from latecast.sources.scratch import Sized

IMPUTATION_KEYS = ["delivery_mode", "weather_condition"]
# Each combination of duration-based timing and `delayed` label, mapped to whether the two agree.
CONSISTENCY_CASES = {
    "late_yes": True,
    "late_no": False,
    "punctual_yes": False,
    "punctual_no": True,
}


def with_hours(deliveries: DataFrame) -> DataFrame:
    """Add `actual_hours`, `expected_hours` and `slack_time`, which is negative for a late delivery."""
    require_columns(deliveries, ["delivery_time_hours", "expected_time_hours"])
    hour_cols = {
        "actual_hours": parse_duration_hours(col("delivery_time_hours")),
        "expected_hours": parse_duration_hours(col("expected_time_hours")),
    }
    return deliveries.select("*", explode_variants([hour_cols])).withColumn(
        "slack_time", expr("expected_hours - actual_hours")
    )


def with_targets(deliveries: DataFrame) -> DataFrame:
    """Add the `with_hours` columns, `delayed_flag`, `delay_hours`, `severity` and `repair`.

    If a delivery is labelled delayed but its durations show no delay, the delay is imputed with the
    median for its mode and weather, falling back to the overall median. `repair` records which median
    was used, and is null for other rows.
    """
    require_columns(deliveries, ["delayed", *IMPUTATION_KEYS])
    delay_hours = expr("CASE WHEN slack_time >= 0 THEN 0D ELSE -slack_time END")
    df = with_hours(deliveries).withColumns(
        {"delayed_flag": delayed_flag(), "delay_hours": delay_hours}
    )
    group_medians, overall_median = _compute_median_delays(df)

    median = ifnull("_group_median", lit(overall_median))
    should_impute = expr("delay_hours = 0 AND delayed_flag = 1") & median.isNotNull()
    imputation_cols = {
        "repair": when(
            should_impute, expr("nvl2(_group_median, 'group_median', 'overall_median')")
        ),
        "delay_hours": when(should_impute, median).otherwise(col("delay_hours")),
    }
    imputed = (
        lookup_join(df, group_medians, IMPUTATION_KEYS)
        .withColumns(imputation_cols)
        .drop("_group_median")
    )
    return imputed.withColumn("severity", severity_from_hours(col("delay_hours")))


def _compute_median_delays(df: DataFrame) -> tuple[Sized, float | None]:
    """Compute the median positive delay per imputation group and overall, in a single scan."""
    delays = df.selectExpr(*IMPUTATION_KEYS, "delay_hours AS hours").where("hours > 0")
    group_cols = ["overall", *IMPUTATION_KEYS]
    stacked = delays.selectExpr(
        "hours",
        f"stack(2, false, {', '.join(IMPUTATION_KEYS)}, true, NULL, NULL) AS ({', '.join(group_cols)})",
    )
    counts = stacked.groupBy(*group_cols, "hours").agg(count("*").alias("n"))
    medians = Sized.of(quantiles_from_counts(counts, group_cols, "hours", MEDIAN))
    overall_row = medians.rows.where("overall").first()
    group_medians = medians.where("NOT overall").select(
        *IMPUTATION_KEYS, "median AS _group_median"
    )
    return group_medians, overall_row and overall_row["median"]


def count_imputed_delays(targets: DataFrame) -> DataFrame:
    """Count the rows that `with_targets` imputed with a group median and with the overall median."""
    return targets.selectExpr(
        "count(*) AS n_rows",
        "count_if(repair = 'group_median') AS took_group_median",
        "count_if(repair = 'overall_median') AS took_overall_median",
    )


def check_label_consistency(deliveries: DataFrame, max_examples: int = 10) -> DataFrame:
    """Count the four combinations of timing and label, listing the smallest ids of each as examples."""
    timing = expr(
        "CASE sign(slack_time) WHEN -1 THEN 'late_' WHEN 0 THEN 'punctual_' WHEN 1 THEN 'punctual_' END"
    )
    label = get(array(lit("no"), lit("yes")), delayed_flag())
    cases = with_hours(deliveries).select(
        "delivery_id", compute_once(concat(timing, label)).alias("case_name")
    )

    totals = cases.selectExpr(
        "count(*) AS total",
        *[f"count_if(case_name = '{name}') AS {name}" for name in CONSISTENCY_CASES],
    )
    counts = totals.select(
        explode_variants(
            {
                "case_name": name,
                "consistent": is_consistent,
                "n_rows": col(name),
                "pct": percent(col(name), "total"),
            }
            for name, is_consistent in CONSISTENCY_CASES.items()
        )
    )
    smallest_ids = top_k(
        cases.where("case_name IS NOT NULL").distinct(),
        ["case_name"],
        ["delivery_id"],
        max_examples,
    )
    samples = smallest_ids.groupBy("case_name").agg(
        sort_array(collect_list("delivery_id")).alias("sample_ids")
    )
    return counts.join(samples, "case_name", "left").withColumn(
        "sample_ids", expr("ifnull(sample_ids, array())")
    )
