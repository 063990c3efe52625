"""Encodings learned from history and applied to new orders: indicators and standard scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    nullifzero,
    when,
    zip_with,
)

from latecast import domain
from latecast.domain import CATEGORICAL_COLUMNS
from latecast.functions.delivery import map_lookup
from latecast.functions.shapes import compute_once
from latecast.functions.text import normalize_text, slugify
from latecast.operators.joins import lookup_join
from latecast.operators.profiling import moments, value_counts
from latecast.operators.ranking import number_rows
from latecast.session import DENSE_SLOTS, map_concurrently
from latecast.sources.scratch import Sized, materialize

# The columns that are turned into codes, each with the values that have a code of their own.
CODED_COLUMNS = {
    "delayed": domain.DELAYED_FLAG,
    "weather_condition": domain.WEATHER_SEVERITY,
    "delivery_mode": domain.MODE_URGENCY,
    "vehicle_type": domain.VEHICLE_CAPACITY,
}


def indicator_name(column: Column, value: Column | str) -> Column:
    """The name that all spellings of a category value share, such as `delivery_mode_two_day`."""
    return btrim(concat(column, lit("_"), slugify(value)), lit("_"))


def count_indicators(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the rows per group, `column_name` and `indicator`. Names are worked out once per spelling."""
    name = indicator_name(col("column_name"), "value").alias("indicator")
    return (
        value_counts(rows, CATEGORICAL_COLUMNS, groups)
        .groupBy(*groups, "column_name", name)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


@dataclass(frozen=True)
class Indicators:
    """The trained one-hot columns: a row per `column_name` and `indicator` with its `index`.

    `sizes` has their number per category. It is counted if left out, so a stored table is enough to encode.
    """

    table: Sized
    sizes: Mapping[str, int] | None = None

    def __post_init__(self):
        if self.sizes is None:
            counts = dict(self.table.rows.groupBy("column_name").count().collect())
            object.__setattr__(
                self,
                "sizes",
                {column: counts.get(column, 0) for column in CATEGORICAL_COLUMNS},
            )

    @classmethod
    def fit(cls, history: DataFrame, drop_first: bool = True) -> "Indicators":
        """Number the names from 0, column by column and ascending, without each column's first."""
        skipped = int(drop_first)
        names = Sized.of(count_indicators(history))
        counts = dict(names.rows.groupBy("column_name").count().collect())
        sizes = {
            column: max(counts.get(column, 0) - skipped, 0)
            for column in CATEGORICAL_COLUMNS
        }
        index = (
            map_lookup(col("column_name"), _compute_start_offsets(sizes))
            + col("position")
            - (1 + skipped)
        )
        numbered = number_rows(names, ["column_name"], ["indicator"]).where(
            col("position") > skipped
        )
        return cls(
            Sized.of(
                numbered.select(
                    "column_name", "indicator", index.cast("int").alias("index")
                )
            ),
            sizes,
        )

    @property
    def starts(self) -> dict[str, int]:
        """The index of each category's first indicator."""
        return _compute_start_offsets(self.sizes)

    def attach(self, orders: DataFrame) -> DataFrame:
        """Add `_<category>`, a struct of the value's index and indicator; null for a null or unseen value."""
        # One lambda for all categories: spelled out, the generated method is too long for the JVM to compile.
        names = zip_with(
            lit(list(CATEGORICAL_COLUMNS)), array(*CATEGORICAL_COLUMNS), indicator_name
        )
        rows = orders.withColumn("_names", compute_once(names))
        for number, column in enumerate(CATEGORICAL_COLUMNS):
            trained = self.table.select(
                "indicator AS _name", f"struct(index, indicator) AS _{column}"
            )
            rows = lookup_join(
                rows.withColumn("_name", col("_names")[number]), trained, ["_name"]
            )
        return rows.drop("_names", "_name")

    def with_codes(self, orders: DataFrame) -> DataFrame:
        """Add `_<category>`, the value's place among the category's indicators from 1; 0 if it is null or unseen."""
        if sum(self.sizes.values()) <= DENSE_SLOTS.of(orders.sparkSession):
            # Not from a generator: with a lambda in it, that would be interpreted row by row.
            return orders.withColumns(self._codes)
        places = {
            f"_{name}": expr(f"zeroifnull(_{name}.index - {start} + 1)")
            for name, start in self.starts.items()
        }
        return self.attach(orders).withColumns(places)

    @cached_property
    def _codes(self) -> dict[str, Column]:
        """Lookups in constant lists. A value that is spelled like its indicator is found without working out a name."""
        spelling = expr(
            "translate(substr(indicator, length(column_name) + 2), '_', ' ')"
        )
        plain = when(
            indicator_name(col("column_name"), spelling) == col("indicator"), spelling
        ).alias("plain")
        known = sorted(
            self.table.rows.select("index", "column_name", "indicator", plain).collect()
        )
        codes = {}
        for column in CATEGORICAL_COLUMNS:
            names, spellings = (
                lit([row[field] for row in known if row.column_name == column]).cast(
                    "array<string>"
                )
                for field in ("indicator", "plain")
            )
            as_spelled = nullifzero(
                array_position(spellings, col(column).cast("string"))
            )
            # In a lambda: spelled out, the generated method is too long for the JVM to compile.
            by_name = array_position(
                names, zip_with(lit([column]), array(column), indicator_name)[0]
            )
            codes[f"_{column}"] = coalesce(as_spelled, by_name, lit(0)).cast("int")
        return codes

    def encode(self, orders: DataFrame) -> DataFrame:
        """Add `n_indicators`, `active_indexes` and `active_names`. Null and unseen values set nothing."""
        active = array_compact(array(*[f"_{column}" for column in CATEGORICAL_COLUMNS]))
        return (
            self.attach(orders)
            .withColumn("_active", active)
            .select(
                *orders.columns,
                lit(sum(self.sizes.values())).alias("n_indicators"),
                col("_active.index").alias("active_indexes"),
                col("_active.indicator").alias("active_names"),
            )
        )


def _compute_start_offsets(sizes: Mapping[str, int]) -> dict[str, int]:
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def check_indicator_alignment(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, the trained indicators that no order has ('missing') and the untrained ones ('extra').

    The lists in between hold distinct days, so their length follows the calendar and not the rows.
    """
    counts = [count_indicators(history), count_indicators(orders, ["batch_date"])]
    trained, seen = map_concurrently(history.sparkSession, materialize, counts)
    extra = seen.join(trained, "indicator", "left_anti").selectExpr(
        "batch_date", "indicator", "'extra' AS status", "n_rows"
    )
    all_days = (
        orders.select("batch_date").distinct().agg(collect_list("batch_date")).scalar()
    )
    days_seen = seen.groupBy("indicator").agg(collect_list("batch_date").alias("days"))
    days_without = array_except(all_days, expr("ifnull(days, array())"))
    missing = trained.join(days_seen, "indicator", "left").select(
        "indicator", days_without.alias("days")
    )
    return extra.unionByName(
        missing.selectExpr(
            "explode(days) AS batch_date",
            "indicator",
            "'missing' AS status",
            "0L AS n_rows",
        )
    )


def find_unmapped_values(rows: DataFrame) -> DataFrame:
    """The stored spellings that have no code of their own and would silently get the default."""
    known = [
        f"{column}={value}"
        for column, values in CODED_COLUMNS.items()
        for value in values
    ]
    counts = value_counts(rows, list(CODED_COLUMNS))
    is_known = concat_ws("=", "column_name", normalize_text("value")).isin(known)
    return counts.where(~is_known).withColumnRenamed("value", "raw_value")


@dataclass(frozen=True)
class Standardiser:
    """Each column's mean and population deviation, the latter 1 for a constant column."""

    scales: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Standardiser":
        fitted = moments(rows, columns, only=["mean_value", "population_std"]).collect()
        return cls(
            {
                row.column_name: (row.mean_value, row.population_std or 1.0)
                for row in fitted
            }
        )

    def scaled(self, column: str) -> Column:
        mean, deviation = self.scales[column]
        return (col(column) - mean) / deviation
