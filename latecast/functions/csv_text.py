"""Parsing of CSV lines whose schema is unknown at query planning time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# The content of a quoted field. Possessive quantifiers avoid a stack overflow on long fields.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of field values. An unclosed quote extends to the end of the line."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{QUOTED_CONTENT_PATTERN})?[^,]*+)'), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",", -1)
    )


def _unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = regexp_replace(field, f'\\A"({QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
