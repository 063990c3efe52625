"""Feature engineering for the delay models: interactions, ordinal risk scores, carrier and region means."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, try_divide

from latecast.functions.delivery import mode_urgency, vehicle_capacity, weather_severity
from latecast.functions.numbers import round_mean
from latecast.functions.shapes import explode_variants
from latecast.functions.times import parse_duration_hours
from latecast.operators.joins import lookup_join
from latecast.sources.scratch import Sized

log = logging.getLogger(__name__)

# Added to denominators so that ratios stay defined when distance, weight or expected duration is zero.
DIVISOR_OFFSET = 0.1


def _multiply(left: str, right: str) -> Column:
    return expr(f"{left} * {right}")


def _smoothed_ratio(amount: str, unit: str) -> Column:
    return try_divide(amount, col(unit) + DIVISOR_OFFSET)


# Row-level features: name -> (formula, source columns).
ROW_FEATURES: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "weight_x_distance": (_multiply, ("package_weight_kg", "distance_km")),
    "km_per_expected_hr": (_smoothed_ratio, ("distance_km", "expected_hours")),
    "cost_per_km": (_smoothed_ratio, ("delivery_cost", "distance_km")),
    "cost_per_kg": (_smoothed_ratio, ("delivery_cost", "package_weight_kg")),
    "weather_severity": (weather_severity, ("weather_condition",)),
    "mode_urgency": (mode_urgency, ("delivery_mode",)),
    "schedule_risk": (_multiply, ("weather_severity", "mode_urgency")),
    "vehicle_capacity": (vehicle_capacity, ("vehicle_type",)),
    "vehicle_load_strain": (try_divide, ("weight_x_distance", "vehicle_capacity")),
}
# Group mean features: name -> (grouping key, column to average).
GROUP_FEATURES = {
    "carrier_avg_schedule": ("delivery_partner", "km_per_expected_hr"),
    "carrier_avg_weight": ("delivery_partner", "package_weight_kg"),
    "region_avg_distance": ("region", "distance_km"),
}
KNOWN_CATEGORY_FLAGS = {"delivery_partner": "known_partner", "region": "known_region"}
ENGINEERED_FEATURES = (*ROW_FEATURES, *GROUP_FEATURES)


def with_expected_hours(orders_df: DataFrame) -> DataFrame:
    """Parse `expected_time_hours` into `expected_hours`, unless the target exists or the source is missing."""
    if (
        "expected_hours" in orders_df.columns
        or "expected_time_hours" not in orders_df.columns
    ):
        return orders_df
    return orders_df.withColumn(
        "expected_hours", parse_duration_hours(col("expected_time_hours"))
    )


def with_row_features(orders_df: DataFrame) -> DataFrame:
    """Add the row-level features. Features with a missing source column are skipped with a warning."""
    df = with_expected_hours(orders_df)
    available_cols = set(df.columns)
    for name, (formula, source_cols) in ROW_FEATURES.items():
        if _can_build(name, source_cols, available_cols):
            df = df.withColumn(name, formula(*source_cols))
            available_cols.add(name)
    return df


def with_features(deliveries_df: DataFrame) -> DataFrame:
    """Add all engineered features, fitting the group means on the input itself."""
    df = with_row_features(deliveries_df)
    return GroupMeans.fit(df).attach(df).drop(*KNOWN_CATEGORY_FLAGS.values())


@dataclass(frozen=True)
class GroupMeans:
    """Carrier, region and global means, with one row per `grouped_by` and `key` and one column per feature."""

    table: Sized

    @classmethod
    def fit(cls, df: DataFrame) -> "GroupMeans":
        """Compute all means in a single scan. `df` must already include the row-level features."""
        features = {
            name: cols
            for name, cols in GROUP_FEATURES.items()
            if _can_build(name, cols, set(df.columns))
        }
        keys = dict.fromkeys(key for key, _ in features.values())
        groupings = [{"grouped_by": "all", "key": "all"}] + [
            {"grouped_by": key, "key": col(key)} for key in keys
        ]
        means = [
            round_mean(avg(column), 4).alias(name)
            for name, (_, column) in features.items()
        ]
        exploded_df = df.select(
            *[column for _, column in features.values()], explode_variants(groupings)
        ).where("key IS NOT NULL")
        return cls(
            Sized.of(
                exploded_df.groupBy("grouped_by", "key").agg(
                    count("*").alias("n_rows"), *means
                )
            )
        )

    @cached_property
    def features(self) -> list[str]:
        return [name for name in GROUP_FEATURES if name in self.table.rows.columns]

    @cached_property
    def overall(self) -> dict[str, float]:
        row = self.table.rows.where("grouped_by = 'all'").first()
        return {
            name: row[name] for name in self.features if row and row[name] is not None
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the group means and known-category flags. Means are null for a null or unseen key."""
        for key, flag_col in KNOWN_CATEGORY_FLAGS.items():
            if feature_names := [
                name for name in self.features if GROUP_FEATURES[name][0] == key
            ]:
                df = lookup_join(df, self._lookup(key, feature_names), [key]).fillna(
                    {flag_col: False}
                )
        return df

    def serve(self, orders_df: DataFrame) -> DataFrame:
        """Apply `attach`, then impute missing group means with the global mean."""
        enriched_df = self.attach(orders_df)
        return enriched_df.fillna(self.overall) if self.overall else enriched_df

    def _lookup(self, key: str, feature_names: list[str]) -> Sized:
        columns = [
            f"key AS {key}",
            *feature_names,
            f"true AS {KNOWN_CATEGORY_FLAGS[key]}",
        ]
        return self.table.where(f"grouped_by = '{key}'").select(*columns)


def _can_build(
    feature: str, source_cols: tuple[str, ...], available_cols: set[str]
) -> bool:
    missing_cols = [column for column in source_cols if column not in available_cols]
    if missing_cols:
        log.warning(
            "skipping feature %s: no column %s", feature, ", ".join(missing_cols)
        )
    return not missing_cols
