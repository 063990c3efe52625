"""Delay summaries of a prediction table, per epoch.

`summary_cells` scans the predictions once and returns additive aggregates (cells) for any set of summaries.
All other functions here, the diagnosis and the what-if lookup read those cells instead of the raw rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, grouping, lit

from latecast.domain import CATEGORICAL_COLUMNS, DELAY_SEVERITIES, HIST
from latecast.functions import delivery
from latecast.functions.shapes import explode_variants, sql_columns
from latecast.operators.ranking import number_rows

DIMENSIONS = (*CATEGORICAL_COLUMNS, "distance_category")
# Pair summaries treat an unknown distance as long; the single-dimension summary excludes it.
DIMENSION_PAIRS = {
    "mode_weather": ("delivery_mode", "weather_condition"),
    "mode_distance": ("delivery_mode", "distance_category"),
    "weather_vehicle": ("weather_condition", "vehicle_type"),
}
OVERALL = "overall"
SUMMARY_KEYS = {
    **{name: (name,) for name in DIMENSIONS},
    **DIMENSION_PAIRS,
    OVERALL: (),
}

SEVERITY_COUNT_COLUMNS = tuple(f"severity_{name}_count" for name in DELAY_SEVERITIES)
COUNT_COLUMNS = (
    "total_deliveries",
    "delayed_count",
    "on_time_count",
    "delay_rate",
    *SEVERITY_COUNT_COLUMNS,
)
# Columns to average, mapped to the decimal places of their means in stored tables.
MEAN_DECIMALS = {"distance_km": 2, "package_weight_kg": 2, "schedule_risk": 4}
MEAN_COLUMNS = tuple(f"avg_{name}" for name in MEAN_DECIMALS)
PAIR_MEAN_COLUMNS = ("avg_distance_km", "avg_schedule_risk")
# A cell's additive measures, as SQL aggregates over predictions.
ADDITIVE_AGGREGATES = {
    "total_deliveries": "count(*)",
    "delayed_count": "count_if(outcome = 1)",
    "on_time_count": "count_if(outcome = 0)",
    **{
        f"severity_{name}_count": f"count_if(predict_severity = {code})"
        for name, code in DELAY_SEVERITIES.items()
    },
    **{
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in MEAN_DECIMALS
        for agg_func in ("sum", "count")
    },
}
PATTERN_COLUMNS = (
    "pattern_type",
    "pattern_description",
    "total_deliveries",
    "delayed_count",
    "delay_rate",
    "risk_level",
)

# Metric id -> (source column in the cells, display name, description).
OVERALL_METRICS = {
    "total_deliveries": (
        "total_deliveries",
        "Deliveries",
        "All deliveries of the epoch",
    ),
    "delayed_count": (
        "delayed_count",
        "Delayed",
        "Deliveries that were late, or are predicted to be",
    ),
    "on_time_count": (
        "on_time_count",
        "On time",
        "Deliveries that were punctual, or are predicted to be",
    ),
    "delay_rate": (
        "delay_rate",
        "Delay rate",
        "Delayed deliveries as a fraction of all",
    ),
    "severity_short": (
        "severity_short_count",
        "Short delays",
        "Deliveries with a predicted delay of 1 to 2 hours",
    ),
    "severity_medium": (
        "severity_medium_count",
        "Medium delays",
        "Deliveries with a predicted delay of 3 to 5 hours",
    ),
    "severity_long": (
        "severity_long_count",
        "Long delays",
        "Deliveries with a predicted delay of 6 hours or more",
    ),
    "avg_distance_km": (
        "avg_distance_km",
        "Mean distance",
        "Mean of the known distances, in kilometres",
    ),
    "avg_package_weight_kg": (
        "avg_package_weight_kg",
        "Mean weight",
        "Mean of the known weights, in kilograms",
    ),
}


def outcome(predictions: DataFrame) -> Column:
    """Return the delay flag: the actual value for historical deliveries and the prediction for open orders."""
    if "actual_delayed" not in predictions.columns:
        return col("predict_delay")
    return expr(f"if(epoch = '{HIST}', actual_delayed, predict_delay)")


def summary_cells(
    predictions: DataFrame, summaries: Iterable[str] = tuple(SUMMARY_KEYS)
) -> DataFrame:
    """Compute counts, delay rate and unrounded means per `epoch`, `summary`, `value_a` and `value_b`.

    Rows are pre-aggregated by at most two grouping sets: the dimensions that occur in pairs, and the
    remaining dimensions. The summaries are then rolled up from those aggregates. Rows with a null
    first key are excluded from a summary; a null second key forms its own group.
    """
    summaries = {name: SUMMARY_KEYS[name] for name in summaries}
    required_dims = [
        name for name in DIMENSIONS if any(name in keys for keys in summaries.values())
    ]
    paired_dims = [
        name
        for name in required_dims
        if any(name in pair for pair in DIMENSION_PAIRS.values())
    ]
    grains = [
        grain
        for grain in (
            paired_dims,
            [name for name in required_dims if name not in paired_dims],
        )
        if grain
    ] or [[]]

    derived_cols = {
        "outcome": outcome(predictions),
        "distance_category": delivery.distance_band(col("distance_km")),
        "schedule_risk": delivery.weather_severity() * delivery.mode_urgency(),
    }
    grain_index = grouping(grains[0][0]) if len(grains) > 1 else lit(0)
    base_agg = predictions.withColumns(derived_cols).groupingSets(
        [["epoch", *grain] for grain in grains], "epoch", *required_dims
    )
    base_agg = base_agg.agg(
        grain_index.alias("grain"), *sql_columns(ADDITIVE_AGGREGATES)
    )

    rollup_sql = ", ".join(
        _build_rollup_sql(name, keys, grains) for name, keys in summaries.items()
    )
    stacked = base_agg.selectExpr(
        "*",
        f"stack({len(summaries)}, {rollup_sql}) AS (source_grain, summary, value_a, value_b)",
    )
    stacked = stacked.where(
        f"source_grain = grain AND (value_a IS NOT NULL OR summary = '{OVERALL}')"
    )
    return merge_aggregates(stacked)


def merge_aggregates(cells: DataFrame) -> DataFrame:
    """Sum the cells of several sets of predictions and recompute the delay rate and means."""
    merged = cells.groupBy("epoch", "summary", "value_a", "value_b").agg(
        *[expr(f"sum({name}) AS {name}") for name in ADDITIVE_AGGREGATES],
        *[
            expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS avg_{name}")
            for name in MEAN_DECIMALS
        ],
    )
    return merged.withColumn(
        "delay_rate", delivery.delay_rate("delayed_count", "total_deliveries")
    )


def _build_rollup_sql(
    summary: str, keys: tuple[str, ...], grains: list[list[str]]
) -> str:
    """Build a summary's SQL `stack` arguments: its source grain index, its name and its two key expressions."""
    grain_index = next(
        i for i, columns in enumerate(grains) if set(keys) <= set(columns)
    )
    first_key, second_key = (*keys, "string(NULL)", "string(NULL)")[:2]
    if second_key == "distance_category":
        second_key = "ifnull(distance_category, 'long')"
    return f"{grain_index}, '{summary}', {first_key}, {second_key}"


def build_dimension_summaries(cells: DataFrame) -> DataFrame:
    """Return the single-dimension summaries in long format."""
    dimension_cells = cells.where(col("summary").isin(*DIMENSIONS))
    return dimension_cells.selectExpr(
        "epoch",
        "summary AS dimension",
        "value_a AS category",
        *COUNT_COLUMNS,
        *MEAN_COLUMNS,
    )


def build_pair_summaries(cells: DataFrame) -> DataFrame:
    """Return the two-dimension summaries in long format."""
    pair_cells = cells.where(col("summary").isin(*DIMENSION_PAIRS))
    return pair_cells.selectExpr(
        "epoch",
        "summary AS pair",
        "value_a",
        "value_b",
        *COUNT_COLUMNS,
        *PAIR_MEAN_COLUMNS,
    )


def get_overall_metrics(cells: DataFrame) -> DataFrame:
    """Return each epoch's overall metrics as key-value rows."""
    metrics = explode_variants(
        {
            "stat_id": stat_id,
            "stat_name": name,
            "stat_value": expr(f"double({column})"),
            "description": description,
        }
        for stat_id, (column, name, description) in OVERALL_METRICS.items()
    )
    return cells.where(col("summary") == OVERALL).select("epoch", metrics)


def find_risk_patterns(cells: DataFrame) -> DataFrame:
    """Return the value pairs whose delay rate reaches a risk level, with no minimum delivery count."""
    pairs = build_pair_summaries(cells).withColumn(
        "risk_level", delivery.risk_level(col("delay_rate"))
    )
    patterns = pairs.selectExpr(
        "*",
        "pair AS pattern_type",
        "concat(value_a, ' + ', value_b) AS pattern_description",
    )
    return patterns.where("risk_level IS NOT NULL").select(
        "epoch", *PATTERN_COLUMNS, "value_a", "value_b"
    )


def rank_risk_patterns(cells: DataFrame) -> DataFrame:
    """Rank each epoch's risk patterns by descending delay rate."""
    order_by = [
        desc("delay_rate"),
        "pattern_type",
        "value_a",
        asc_nulls_last("value_b"),
    ]
    return number_rows(find_risk_patterns(cells), ["epoch"], order_by).selectExpr(
        "epoch", "int(position) AS risk_rank", *PATTERN_COLUMNS
    )


def get_summary_tables(cells: DataFrame, epoch: str) -> dict[str, DataFrame]:
    """Return an epoch's twelve published summary tables, keyed by name, with rounded means."""
    rounded_means = {
        f"avg_{name}": F.round(F.round(f"avg_{name}", 10), scale)
        for name, scale in MEAN_DECIMALS.items()
    }
    epoch_cells = cells.where(col("epoch") == epoch).withColumns(rounded_means)
    tables = {}
    for summary in (*DIMENSIONS, *DIMENSION_PAIRS):
        keys = [
            expr(f"{value} AS {name}")
            for value, name in zip(("value_a", "value_b"), SUMMARY_KEYS[summary])
        ]
        if summary == "distance_category":
            keys.append(
                delivery.map_lookup(col("value_a"), delivery.DISTANCE_RANGES).alias(
                    "distance_range"
                )
            )
        mean_cols = PAIR_MEAN_COLUMNS if summary in DIMENSION_PAIRS else MEAN_COLUMNS
        tables[f"{epoch}_summary_by_{summary}"] = epoch_cells.where(
            f"summary = '{summary}'"
        ).select(*keys, *COUNT_COLUMNS, *mean_cols)
    tables[f"{epoch}_summary_overall"] = get_overall_metrics(epoch_cells).drop("epoch")
    tables[f"{epoch}_summary_high_risk_patterns"] = find_risk_patterns(
        epoch_cells
    ).select(*PATTERN_COLUMNS)
    return tables
