"""String expressions. Whitespace means space, tab, CR and LF throughout."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    concat,
    concat_ws,
    ifnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

WHITESPACE = " \t\r\n"
# Contents of regular-expression character classes.
SPACE_CHARS = r" \t\r\n"
WORD_CHARS = r"\p{L}\p{N}_"


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lower-case text, so that inconsistently formatted categories compare equal."""
    return lower(trimmed(text))


def null_to_empty(text: Column | str) -> Column:
    return ifnull(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(f"[^{SPACE_CHARS}]")


def contains_any(text: Column, phrases: tuple[str, ...]) -> Column:
    return text.rlike("|".join(rf"\Q{phrase}\E" for phrase in phrases))


def truncate_text(text: Column, length: int) -> Column:
    """Limit text to `length` characters, ending in '...' if it was truncated."""
    return when(
        F.length(text) > length, concat(substring(text, 1, length - 3), lit("..."))
    ).otherwise(text)


def strip_heading(text: Column | str) -> Column:
    """Trim Markdown and remove a leading '## ' or '### ' heading if content follows it; null becomes ''."""
    return trimmed(
        regexp_replace(trimmed(null_to_empty(text)), r"\A#{2,3} [^\n]*\n", "")
    )


def word_set(text: Column | str) -> Column:
    """Return the distinct lower-cased tokens of letters, digits and underscores; null gives an empty array."""
    return array_distinct(
        regexp_extract_all(lower(null_to_empty(text)), lit(f"[{WORD_CHARS}]+"), 0)
    )


def slugify(text: Column | str) -> Column:
    """Lower-case the text and join its runs of ASCII letters and digits with underscores."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def render_template(template: str, **fields: Column | str) -> Column:
    """Fill each `{name}` placeholder with the given field, falling back to the column of that name.

    Braces inside a value are never expanded, and a null value renders as an empty string.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            field = fields.get(name, name)
            parts.append(
                (col(field) if isinstance(field, str) else field).cast("string")
            )
    return concat_ws("", *parts)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
