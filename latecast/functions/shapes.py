"""Expressions for building, reshaping and hashing rows."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, inline, lit, struct


def sql_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keys."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct from named fields; values that are not columns become literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per variant, so that a single scan can feed several groupings.

    With a single variant, this is the multi-column equivalent of `compute_once`.
    """
    return inline(array(*[record(variant) for variant in variants]))


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the given columns and their null flags."""
    return expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )


def compute_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator, so downstream filters reuse its value instead of recomputing it."""
    return explode(array(expression))
