"""Column expressions for words and arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    ifnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from latecast.functions.text import null_to_empty

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, in order. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums. Doubling the stride keeps the cost near linear, unlike appending to an array."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda value, index: value + ifnull(get(sums, index - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, add_stride
        )

    return let(numbers.cast("array<int>"), scan)
