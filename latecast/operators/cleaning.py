"""Cleaning of raw orders: standardise column names, parse durations and handle missing values by null rate."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    ifnull,
    inline,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from latecast.errors import UnusableInput, require_columns
from latecast.functions.numbers import percent
from latecast.functions.shapes import explode_variants
from latecast.functions.times import parse_duration_hours
from latecast.operators.joins import lookup_join
from latecast.operators.quantiles import MEDIAN, quantiles_from_counts
from latecast.operators.ranking import first_per_key
from latecast.session import create_small_dataframe
from latecast.sources.scratch import Sized

log = logging.getLogger(__name__)

# Maps each duration string column to the column that holds its parsed hours.
DURATION_COLUMNS = {
    "delivery_time_hours": "delivery_time_hrs_num",
    "expected_time_hours": "expected_time_hrs_num",
}


@dataclass(frozen=True)
class MissingValuePolicy:
    """Rules for handling a column's nulls, based on the percentage of values missing.

    Strings are imputed with the mode and numbers with the median, unless listed in a `fill_with_*` field.
    """

    drop_rows: bool
    drop_rows_up_to: int = 5
    impute_up_to: int = 20
    keep_up_to: int = 40
    target: str = "delayed"
    fill_with_mode: tuple[str, ...] = ("delivery_rating",)
    fill_with_mean: tuple[str, ...] = ("slack_time",)

    def strategy(self) -> Column:
        """Return an expression that selects the strategy for each row of `profile_missing_values`."""
        scaled_missing = col("missing_count") * 100
        total = col("n_rows")
        return (
            when(scaled_missing == 0, "complete")
            .when(col("column_name") == self.target, "skipped")
            .when(scaled_missing > total * self.keep_up_to, "drop_column")
            .when(
                scaled_missing > total * self.impute_up_to, "manual_analysis_required"
            )
            .when(scaled_missing > total * self.drop_rows_up_to, "impute")
            .otherwise("drop_rows" if self.drop_rows else "impute")
        )


HISTORY_POLICY = MissingValuePolicy(drop_rows=True)
SCORING_POLICY = MissingValuePolicy(drop_rows=False)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows and a report of the strategy applied to each column. Dropped columns remain, set to null."""

    rows: DataFrame
    strategies: DataFrame

    def columns_where(self, condition: str) -> set[str]:
        """Return the columns whose report row matches a SQL condition in any batch."""
        return _get_matching_columns(self.strategies, condition)


def get_column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return (
        "datetime"
        if isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
        else "categorical"
    )


def standardise_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    return rows.toDF(*[name.strip().lower().replace(" ", "_") for name in rows.columns])


def drop_columns(rows: DataFrame, columns_to_drop: Iterable[str]) -> DataFrame:
    """Drop columns, logging a warning for any that are not in the schema."""
    columns_to_drop = set(columns_to_drop)
    if missing_columns := sorted(columns_to_drop - set(rows.columns)):
        log.warning("cannot drop absent columns: %s", ", ".join(missing_columns))
    return rows.drop(*columns_to_drop)


def parse_durations(rows: DataFrame) -> DataFrame:
    """Replace duration strings with numeric hours and add `slack_time` (expected minus actual hours)."""
    require_columns(rows, DURATION_COLUMNS)
    parsed = rows.select(
        "*",
        explode_variants(
            [
                {
                    hours_column: parse_duration_hours(col(raw_column))
                    for raw_column, hours_column in DURATION_COLUMNS.items()
                }
            ]
        ),
    )
    return parsed.drop(*DURATION_COLUMNS).withColumn(
        "slack_time", expr("expected_time_hrs_num - delivery_time_hrs_num")
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, distinct delivery IDs and null-free rows, and the columns by kind."""
    columns_by_kind = [
        lit(
            [
                field.name
                for field in rows.schema
                if get_column_kind(field.dataType) == kind
            ]
        )
        .cast("array<string>")
        .alias(f"{kind}_columns")
        for kind in ("numeric", "categorical", "datetime")
    ]
    complete_count = expr(
        f"count({', '.join(f'`{name}`' for name in rows.columns)}) AS complete_rows"
    )
    return rows.agg(
        count("*").alias("n_rows"),
        count_distinct("delivery_id").alias("distinct_ids"),
        complete_count,
        *columns_by_kind,
    )


def profile_missing_values(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and column with its data type, kind, null count and null percentage."""
    column_structs = ", ".join(
        f"""struct('{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
                   '{get_column_kind(field.dataType)}' AS kind, count(*) - count(`{field.name}`) AS missing_count)"""
        for field in rows.schema
        if field.name not in groups
    )
    counts = rows.groupBy(*groups).agg(
        expr("count(*) AS n_rows"), expr(f"array({column_structs}) AS columns")
    )
    profile = counts.select(*groups, inline("columns"), "n_rows")
    return profile.withColumn("missing_pct", percent(col("missing_count"), "n_rows"))


def fill_values(
    rows: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    policy: MissingValuePolicy,
) -> DataFrame:
    """Return the imputation `method` and exact `fill_text` or `fill_number` per group and column with non-null values.

    A single scan computes value counts for all columns; modes, medians and means are derived from those counts.
    Ties for the mode go to the smallest value.
    """
    numeric_columns = [
        name
        for name in columns
        if get_column_kind(rows.schema[name].dataType) == "numeric"
    ]
    mean_columns = [name for name in numeric_columns if name in policy.fill_with_mean]
    median_columns = [
        name
        for name in numeric_columns
        if name not in policy.fill_with_mean + policy.fill_with_mode
    ]
    stack_args = ", ".join(
        (
            f"'{name}', string(NULL), double(`{name}`)"
            if name in numeric_columns
            else f"'{name}', string(`{name}`), double(NULL)"
        )
        for name in columns
    )
    keys = [*groups, "column_name"]
    column = col("column_name")
    values = rows.select(
        *groups,
        expr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, fill_text, fill_number)"
        ),
    )
    values = values.where("fill_text IS NOT NULL OR fill_number IS NOT NULL")
    counts = values.groupBy(*keys, "fill_text", "fill_number").agg(
        count("*").alias("n")
    )
    # Few values repeat within small groups, so there may be several count rows per input row.
    counts = Sized.compressed(counts) if groups else Sized.of(counts)

    modes = counts.rows.where(~column.isin(mean_columns + median_columns))
    modes = first_per_key(modes, keys, [desc("n"), "fill_text", "fill_number"]).drop(
        "n"
    )
    means = (
        counts.rows.where(column.isin(mean_columns))
        .groupBy(*keys)
        .agg(expr("sum(fill_number * n) / sum(n) AS fill_number"))
    )
    medians = quantiles_from_counts(
        counts.where(column.isin(median_columns)), keys, "fill_number", MEDIAN
    )
    return (
        modes.withColumn("method", lit("mode"))
        .unionByName(means.withColumn("method", lit("mean")), allowMissingColumns=True)
        .unionByName(
            medians.selectExpr(*keys, "median AS fill_number", "'median' AS method"),
            allowMissingColumns=True,
        )
    )


def handle_missing_values(
    rows: DataFrame, policy: MissingValuePolicy
) -> CleaningResult:
    """Apply a missing-value policy to a whole table. Null rates and fill values are computed before dropping rows."""
    profile = profile_missing_values(rows).withColumn("strategy", policy.strategy())
    plan = _with_fill_values(
        create_small_dataframe(
            rows.sparkSession, profile.collect(), profile.schema.toDDL()
        ),
        rows,
        [],
        policy,
    )
    column_plans, replacements = plan.collect(), {}
    for column_plan in column_plans:
        if column_plan.strategy == "drop_column":
            replacements[column_plan.column_name] = lit(None).cast(
                column_plan.data_type
            )
        elif column_plan.strategy == "impute":
            fill_value = lit(column_plan[_get_fill_column_name(column_plan.kind)]).cast(
                column_plan.data_type
            )
            replacements[column_plan.column_name] = ifnull(
                column_plan.column_name, fill_value
            )
    required_columns = [
        column_plan.column_name
        for column_plan in column_plans
        if column_plan.strategy == "drop_rows"
    ]
    report = create_small_dataframe(
        rows.sparkSession, column_plans, plan.schema.toDDL()
    )
    return CleaningResult(
        rows.dropna(subset=required_columns).withColumns(replacements), report
    )


def handle_missing_values_per_batch(
    rows: DataFrame, batch_column: str, policy: MissingValuePolicy
) -> CleaningResult:
    """Impute or null out columns independently per batch, keeping all rows. `batch_column` must contain no nulls."""
    profile = Sized.of(
        profile_missing_values(rows, [batch_column]).withColumn(
            "strategy", replace(policy, drop_rows=False).strategy()
        )
    )
    plan = Sized.of(_with_fill_values(profile.rows, rows, [batch_column], policy))
    agg_exprs, select_exprs = [], []
    for i, field in enumerate(rows.drop(batch_column).schema):
        filter_clause = f"FILTER (WHERE column_name = '{field.name}')"
        fill_column = _get_fill_column_name(get_column_kind(field.dataType))
        agg_exprs += [
            f"CAST(max({fill_column}) {filter_clause} AS {field.dataType.simpleString()}) AS _fill{i}",
            f"every(strategy != 'drop_column') {filter_clause} AS _keep{i}",
        ]
        select_exprs.append(
            f"if(_keep{i}, coalesce(`{field.name}`, _fill{i}), NULL) AS `{field.name}`"
        )
    batch_plans = plan.reduced_to(
        plan.rows.groupBy(batch_column).agg(*map(expr, agg_exprs))
    )
    return CleaningResult(
        lookup_join(rows, batch_plans, [batch_column], "inner").selectExpr(
            batch_column, *select_exprs
        ),
        plan.rows,
    )


def clean_history(
    deliveries: DataFrame,
    columns_to_drop: Iterable[str] = (),
    policy: MissingValuePolicy = HISTORY_POLICY,
) -> CleaningResult:
    """Clean completed deliveries for training. Raise if the input is non-empty but no duration can be parsed."""
    cleaned = handle_missing_values(
        parse_durations(
            drop_columns(standardise_column_names(deliveries), columns_to_drop)
        ),
        policy,
    )
    if cleaned.columns_where("missing_count = n_rows AND n_rows > 0") >= set(
        DURATION_COLUMNS.values()
    ):
        raise UnusableInput(
            f"no duration can be read from {' or '.join(DURATION_COLUMNS)}"
        )
    return cleaned


def clean_batches(
    orders: DataFrame,
    batch_column: str = "batch_date",
    policy: MissingValuePolicy = SCORING_POLICY,
) -> CleaningResult:
    """Clean each batch of open orders independently, keeping every order."""
    return handle_missing_values_per_batch(
        parse_durations(standardise_column_names(orders)), batch_column, policy
    )


def _with_fill_values(
    profile: DataFrame, rows: DataFrame, groups: list[str], policy: MissingValuePolicy
) -> DataFrame:
    """Add fill values to a profile, computing them only for columns that need imputation."""
    columns = sorted(_get_matching_columns(profile, "strategy = 'impute'"))
    if not columns:
        return profile.selectExpr(
            "*",
            "string(NULL) AS fill_text",
            "double(NULL) AS fill_number",
            "string(NULL) AS method",
        )
    fills = fill_values(rows, groups, columns, policy).withColumn(
        "strategy", lit("impute")
    )
    return profile.join(fills, [*groups, "column_name", "strategy"], "left")


def _get_fill_column_name(kind: str) -> str:
    return "fill_number" if kind == "numeric" else "fill_text"


def _get_matching_columns(profile: DataFrame, condition: str) -> set[str]:
    return {
        name
        for (name,) in profile.where(condition)
        .select("column_name")
        .distinct()
        .collect()
    }
