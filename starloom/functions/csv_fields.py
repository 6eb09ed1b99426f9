"""Column expressions for parsing raw CSV lines into fields.

Spark's CSV reader applies one schema to all files in a directory and silently repairs bad quoting.
Deliveries vary in schema and malformed lines must be reported, so lines are split with these
expressions instead. The regex uses possessive quantifiers to keep matching linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    is_valid_utf8,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)

# Values parsed as null, whether quoted or not. Matches the pandas CSV reader's defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a comma followed by a field. Escaped quotes ("") match as adjacent quoted segments.
_FIELD_PATTERN = r',((?:"[^"]*+")++|(?!")[^,]*+)'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and skipping incorrectly quoted text."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)


def is_malformed_line(line: Column, fields: Column) -> Column:
    """Check whether a line has text not captured in ``fields``, a line break or invalid UTF-8."""
    has_invalid_quoting = array_join(fields, ",") != line
    return (
        has_invalid_quoting
        | line.contains("\r")
        | line.contains("\n")
        | ~is_valid_utf8(line)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def null_if_token(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_flag(text: Column) -> Column:
    """Parse the outcome flag as an integer, returning null if it cannot be parsed.

    Exporters write it as an integer, as a float such as ``1.0`` or as a boolean.
    """
    int_value = substring_index(text, ".", 1).try_cast("int")
    return (
        when(text.rlike(r"\A-?[0-9]{1,9}(?:\.0)?\z"), int_value)
        .when(text.rlike(r"(?i)\Atrue\z"), 1)
        .when(text.rlike(r"(?i)\Afalse\z"), 0)
    )
