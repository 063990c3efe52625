"""Numeric expressions: parsing, ratios, rounding and binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    ceil,
    coalesce,
    format_string,
    greatest,
    ifnull,
    lit,
    regexp_replace,
    rint,
    try_divide,
    when,
)

from latecast.functions.text import trimmed

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def is_decimal(text: Column) -> Column:
    return text.rlike(rf"\A{DECIMAL_PATTERN}\z")


def parse_integer_id(text: Column | str) -> Column:
    """Parse an id such as `107`, ` 0107 ` or `107.0` as a bigint; return null unless it is a decimal number."""
    trimmed_text = trimmed(text)
    integer_part = regexp_replace(trimmed_text, r"\A([+-]?)([0-9]*).*", "$10$2")
    return when(is_decimal(trimmed_text), integer_part.try_cast("bigint"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return ifnull(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return an unrounded percentage, or 0 for a zero denominator. Dividing last preserves exact rounding ties."""
    return ratio_or_zero(numerator * 100, denominator)


def round_mean(mean: Column, decimals: int) -> Column:
    """Round half to even, first removing floating-point summation error that would break ties arbitrarily."""
    return bround(F.round(mean, 10), decimals)


def format_fixed(number: Column, decimals: int) -> Column:
    """Format a number with exactly `decimals` decimal places, rounding its decimal value half to even."""
    decimal_text = bround(number.try_cast("decimal(38,18)"), decimals).cast("string")
    overflow_fallback = format_string(f"%.{decimals}f", number)
    return when(number.isNotNull(), coalesce(decimal_text, overflow_fallback))


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the 1-based index of the value's right-closed bin, or 1 if the range has zero width."""
    position = rint(ratio_or_zero(bins * (value - low), high - low) * 1e9) / 1e9
    return greatest(ceil(position), lit(1)).cast("int")


def bin_edge(edge_index: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the upper edge of bin `edge_index`, or `low` for index 0."""
    return low + edge_index * (high - low) / bins


def scale_half_even(count: Column, numerator: Column, denominator: Column) -> Column:
    """Compute `count * numerator / denominator`, rounded half to even, in exact integer arithmetic."""
    product = numerator.cast("decimal(38,0)") * count
    quotient = call_function("div", product, denominator)
    twice_remainder = product % denominator * 2
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return quotient + rounds_up.cast("bigint")
