"""Row-level business rules for deliveries."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    ifnull,
    lit,
    lower,
    nullif,
    try_divide,
    try_element_at,
    when,
)

from latecast import domain
from latecast.functions.numbers import format_fixed
from latecast.functions.text import normalize_text, render_template

# Distance bands with their display ranges.
DISTANCE_RANGES = {"short": "< 50 km", "medium": "50-200 km", "long": "> 200 km"}
# Minimum delay rate for each risk level.
RISK_LEVELS = {"critical": 0.5, "high": 0.4, "medium": 0.3}


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping; return null if it is not found."""
    return try_element_at(
        create_map(*[lit(part) for entry in mapping.items() for part in entry]), key
    )


def coded(column: str, codes: Mapping[str, int]) -> Column:
    """Encode a value, ignoring case and padding. Most values are already clean, so try an exact match first."""
    return coalesce(
        map_lookup(col(column), codes), map_lookup(normalize_text(column), codes)
    )


def delayed_flag(label: str = "delayed") -> Column:
    """Encode yes as 1 and no as 0, ignoring case and padding; any other value becomes null."""
    return coded(label, domain.DELAYED_FLAG)


def weather_severity(weather: str = "weather_condition") -> Column:
    """Encode weather severity from 0 to 4; unknown weather defaults to clear."""
    return ifnull(coded(weather, domain.WEATHER_SEVERITY), lit(0))


def mode_urgency(mode: str = "delivery_mode") -> Column:
    """Encode delivery urgency from 1 to 4; unknown modes default to standard."""
    return ifnull(coded(mode, domain.MODE_URGENCY), lit(1))


def vehicle_capacity(vehicle: str = "vehicle_type") -> Column:
    """Encode vehicle capacity from 1 to 4; unknown types default to a light vehicle, between bike and van."""
    return ifnull(coded(vehicle, domain.VEHICLE_CAPACITY), lit(2))


def distance_band(distance: Column) -> Column:
    return (
        when(distance < 50, "short")
        .when(distance < 200, "medium")
        .when(distance.isNotNull(), "long")
    )


def severity_from_hours(hours: Column) -> Column:
    """Map a delay in hours to its severity code, preserving nulls."""
    return (
        when(hours <= 0, 0)
        .when(hours < 3, 1)
        .when(hours < 6, 2)
        .when(hours.isNotNull(), 3)
    )


def severity_label(code: Column) -> Column:
    return map_lookup(code, dict(enumerate(domain.SEVERITY_LABELS)))


def delay_rate(delayed: Column | str, total: Column | str) -> Column:
    """Return `delayed / total`, rounded half up to 4 decimals, or null if there are no deliveries."""
    return F.round(try_divide(delayed, total), 4)


def risk_level(rate: Column) -> Column:
    """Return the highest risk level whose threshold the delay rate meets, or null if it meets none."""
    return coalesce(
        *[when(rate >= threshold, level) for level, threshold in RISK_LEVELS.items()]
    )


def delay_reason() -> Column:
    """Build a human-readable description of an order's risk factors."""
    weather = lower("weather_condition")
    mode = lower("delivery_mode")
    distance = col("distance_km")
    weight = col("package_weight_kg")
    distance_label = when(distance > 100, "long").otherwise("medium")
    factors = concat_ws(
        ", ",
        when(
            weather.isin("stormy", "rainy", "foggy"),
            render_template("{weather} weather", weather=weather),
        ),
        when(
            mode.isin("express", "same day"),
            render_template("{mode} delivery", mode=mode),
        ),
        when(
            distance > 50,
            render_template(
                "{reach} distance ({km} km)",
                reach=distance_label,
                km=format_fixed(distance, 0),
            ),
        ),
        when(
            weight > 15,
            render_template("heavy package ({kg} kg)", kg=format_fixed(weight, 1)),
        ),
    )
    return ifnull(nullif(factors, lit("")), lit("combination of moderate risk factors"))
