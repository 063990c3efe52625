"""Encode raw orders as feature vectors, using only statistics fitted on the training data."""

import json
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, zeroifnull

from latecast.domain import CATEGORICAL_COLUMNS, ORDER_MEASURES
from latecast.errors import require_columns
from latecast.functions.numbers import finite_or_null
from latecast.ml.binned_rows import COLUMNS, LAYOUT
from latecast.ml.vectors import build_sparse_vector
from latecast.operators.cleaning import SCORING_POLICY, fill_values
from latecast.operators.encoding import Indicators, Standardiser
from latecast.operators.features import (
    ENGINEERED_FEATURES,
    KNOWN_CATEGORY_FLAGS,
    ROW_FEATURES,
    GroupMeans,
    with_expected_hours,
    with_row_features,
)
from latecast.session import (
    DENSE_SLOTS,
    TREE_ROWS,
    releasing_shuffles,
    run_concurrently,
)
from latecast.sources.files import Location
from latecast.sources.scratch import (
    UNCOMPRESSED_PARQUET_OPTIONS,
    Sized,
    releases_scratch,
)
from latecast.sources.tables import nullify_non_finite

# The only order columns a model may use. All are known before delivery, which prevents target leakage.
ORDER_INPUTS = (*CATEGORICAL_COLUMNS, *ORDER_MEASURES, "expected_time_hours")
IMPUTED_COLUMNS = (*CATEGORICAL_COLUMNS, *ORDER_MEASURES, "expected_hours")
DERIVED_INPUTS = tuple(name for name in ENGINEERED_FEATURES if name != "cost_per_km")
NUMERIC_INPUTS = ("distance_km", "package_weight_kg", *DERIVED_INPUTS)
CATEGORY_CODE_COLUMNS = tuple(f"_{name}" for name in CATEGORICAL_COLUMNS)
# Scalar columns that hold the same information as the feature vector, at a third of the size.
INPUT_COLUMNS = (*NUMERIC_INPUTS, *CATEGORY_CODE_COLUMNS)
# Sorting by these features makes adjacent rows follow the same paths through a tree, so fitting and
# scoring a forest is two to three times faster.
TREE_ORDER = ("mode_urgency", "weather_severity", "km_per_expected_hr")
# Features that can be recomputed arithmetically from the others, in dependency order.
REDUNDANT_INPUTS = ("weight_x_distance", "vehicle_load_strain")


@dataclass(frozen=True)
class OrderEncoder:
    """Fitted preprocessing: imputation values, group means, one-hot encoding and, for linear models, scaling."""

    fills: dict[str, str | float]
    means: GroupMeans
    indicators: Indicators
    scaler: Standardiser | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, scaled: bool = False) -> "OrderEncoder":
        df = with_expected_hours(train_df)
        require_columns(df, IMPUTED_COLUMNS)

        def fit_fills_and_means() -> tuple[dict, GroupMeans]:
            fill_rows = releases_scratch(fill_values)(
                df, [], IMPUTED_COLUMNS, SCORING_POLICY
            ).collect()
            fills = {
                name: "" if name in CATEGORICAL_COLUMNS else 0.0
                for name in IMPUTED_COLUMNS
            }
            fills |= {
                row.column_name: (
                    row.fill_text
                    if row.column_name in CATEGORICAL_COLUMNS
                    else row.fill_number
                )
                for row in fill_rows
            }
            return fills, GroupMeans.fit(with_row_features(df.fillna(fills)))

        with releasing_shuffles(train_df.sparkSession):
            (fills, means), indicators = run_concurrently(
                train_df.sparkSession,
                fit_fills_and_means,
                lambda: Indicators.fit(df, drop_first=False),
            )
        encoder = cls(fills, means, indicators)
        return (
            replace(
                encoder, scaler=Standardiser.fit(encoder.inputs(df), NUMERIC_INPUTS)
            )
            if scaled
            else encoder
        )

    @property
    def slot_inputs(self) -> list[str]:
        """The source column name for each slot of the feature vector."""
        return [
            *NUMERIC_INPUTS,
            *[
                name
                for name, size in self.indicators.sizes.items()
                for _ in range(size)
            ],
        ]

    @property
    def keeps_partitions(self) -> bool:
        """Whether both lookup tables can be broadcast, so that encoding needs no shuffle."""
        return self.means.table.fits_broadcast and self.indicators.table.fits_broadcast

    def inputs(self, orders_df: DataFrame) -> DataFrame:
        """Impute missing values and add the derived features."""
        df = with_expected_hours(nullify_non_finite(orders_df))
        require_columns(df, IMPUTED_COLUMNS)
        derived_df = self.means.serve(with_row_features(df.fillna(self.fills)))
        finite_cols = {
            name: zeroifnull(finite_or_null(col(name))) for name in DERIVED_INPUTS
        }
        return derived_df.withColumns(finite_cols).drop(
            "cost_per_km", *KNOWN_CATEGORY_FLAGS.values()
        )

    def coded(self, orders_df: DataFrame) -> DataFrame:
        """Apply `inputs`, category encoding and any numeric scaling to produce all of `INPUT_COLUMNS`."""
        df = self.indicators.with_codes(self.inputs(orders_df))
        return (
            df.withColumns({name: self.scaler.scaled(name) for name in NUMERIC_INPUTS})
            if self.scaler
            else df
        )

    def condensed(self, encoded_df: DataFrame) -> DataFrame:
        """Compress unscaled `coded` output to about half its size, since Spark's cache never compresses doubles.

        Redundant features are dropped and group means are dictionary-encoded.
        """
        if self.scaler:
            return encoded_df
        index_cols = {
            name: array_position(dictionary, col(name)).cast("int")
            for name, dictionary in self._known_means.items()
        }
        return encoded_df.drop(*REDUNDANT_INPUTS).withColumns(index_cols)

    def expanded(self, compressed_df: DataFrame) -> DataFrame:
        """Invert `condensed`, restoring the original values exactly."""
        if self.scaler:
            return compressed_df
        df = compressed_df.withColumns(
            {
                name: dictionary[col(name) - 1]
                for name, dictionary in self._known_means.items()
            }
        )
        for name in REDUNDANT_INPUTS:
            formula, source_cols = ROW_FEATURES[name]
            df = df.withColumn(name, zeroifnull(finite_or_null(formula(*source_cols))))
        return df

    def transform(self, orders_df: DataFrame) -> DataFrame:
        """Apply `inputs` and add a sparse `features` vector to every order, in the layout used for training."""
        return self._assembled(self.coded(orders_df)).drop(*CATEGORY_CODE_COLUMNS)

    def with_features(self, encoded_df: DataFrame) -> DataFrame:
        """Add `features` to a large `coded` DataFrame.

        The vectors are never built for consumers that read the scalar columns instead.
        """
        metadata = self._assembled(encoded_df).schema["features"].metadata | {
            COLUMNS: list(INPUT_COLUMNS)
        }
        vector_col = build_sparse_vector(
            NUMERIC_INPUTS,
            CATEGORY_CODE_COLUMNS,
            [self.indicators.sizes[name] for name in CATEGORICAL_COLUMNS],
        )
        return encoded_df.select("*", vector_col.alias("features", metadata=metadata))

    def save(self, directory: Location) -> None:
        for name, table in (
            ("group_means", self.means.table),
            ("indicators", self.indicators.table),
        ):
            table.rows.write.options(**UNCOMPRESSED_PARQUET_OPTIONS).parquet(
                (directory / name).path
            )
        settings = {
            "fills": self.fills,
            "sizes": self.indicators.sizes,
            "scales": self.scaler and self.scaler.scales,
        }
        (directory / "encoder.json").write_text(json.dumps(settings, indent=1))

    @classmethod
    def load(cls, directory: Location) -> "OrderEncoder":
        settings = json.loads((directory / "encoder.json").read_text())
        means, indicators = (
            Sized(directory.spark.read.parquet(table_dir.path), table_dir.size())
            for table_dir in (directory / "group_means", directory / "indicators")
        )
        scaler = settings["scales"] and Standardiser(settings["scales"])
        return cls(
            settings["fills"],
            GroupMeans(means),
            Indicators(indicators, settings["sizes"]),
            scaler,
        )

    @cached_property
    def _known_means(self) -> dict[str, Column]:
        """An array literal of the possible values of each group mean feature; empty if there are too many groups."""
        means_df = self.means.table.rows
        if means_df.count() > DENSE_SLOTS.of(means_df.sparkSession):
            return {}
        group_rows = means_df.select(
            *[zeroifnull(finite_or_null(col(name))) for name in self.means.features]
        ).collect()
        sql_literals = [
            "".join(f", double('{mean}')" for mean in sorted(set(means)))
            for means in zip(*group_rows)
        ]
        return {
            name: expr(f"array(0D{literals})")
            for name, literals in zip(self.means.features, sql_literals)
        }

    def _assembled(self, df: DataFrame) -> DataFrame:
        names = [name for name, size in self.indicators.sizes.items() if size]
        index_cols = [f"_{name}_place" for name in names]
        one_hot_cols = [f"_{name}_one_hot" for name in names]
        if names:
            df = df.select("*", *map(self._place, names))
            df = (
                OneHotEncoder(
                    inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
                )
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, *one_hot_cols], outputCol="features"
        ).transform(df)
        layout = {LAYOUT: [len(NUMERIC_INPUTS), *self.indicators.sizes.values()]}
        return df.drop(*index_cols, *one_hot_cols).withMetadata(
            "features", df.schema["features"].metadata | layout
        )

    def _place(self, col_name: str) -> Column:
        """Return the 0-based category index. Unseen values get the last index, which has no slot.

        The cardinality is declared in the column metadata, so fitting the one-hot encoder does not scan the data.
        """
        cardinality = self.indicators.sizes[col_name] + 1
        index_col = expr(f"double(pmod(_{col_name} - 1, {cardinality}))")
        return index_col.alias(
            f"_{col_name}_place",
            metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}},
        )


def is_large_dataset(orders_df: DataFrame) -> bool:
    """Return whether this is a batch DataFrame large enough to favour scalar columns over feature vectors."""
    return not orders_df.isStreaming and orders_df.count() > TREE_ROWS.of(
        orders_df.sparkSession
    )
