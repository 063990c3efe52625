"""Exceptions that callers can handle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LatecastError(Exception):
    """Base class for all errors raised by this package."""


class InvalidSetting(LatecastError, ValueError):
    """An argument or a session setting has an invalid value."""


class UnusableInput(LatecastError, ValueError):
    """The input lacks the columns or rows that a job needs."""


class MissingUpstream(LatecastError, LookupError):
    """A table or model that an upstream job should have written is missing or empty."""


class AlreadyExistsError(LatecastError):
    """The save target already exists, and the caller did not allow overwriting it."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `UnusableInput` listing any required columns that are missing from `df`."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise UnusableInput(
            f"required columns are missing: {', '.join(missing_columns)}"
        )
