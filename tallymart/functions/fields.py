"""Parse delimited lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)


def split_fields(line_col: str, separator: str) -> Column:
    """Split ``line_col`` into an array of unquoted fields. An empty line yields one field.

    Separators inside double quotes are treated as literals, and an unclosed quote extends to the
    end of the line. ``from_csv`` is unsuitable because it requires a single schema for all rows.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a quote: {separator!r}"
        )
    escaped_separator = rf"\x{{{ord(separator):x}}}"
    pattern = rf'{escaped_separator}((?:[^{escaped_separator}"]++|"[^"]*+"?)*+)'
    quoted_fields = regexp_extract_all(
        concat(lit(separator), line_col), lit(pattern), 1
    )
    plain_fields = split(
        line_col, separator if separator.isalnum() else f"\\{separator}"
    )
    fields = when(contains(line_col, lit('"')), transform(quoted_fields, _unquote))
    # A non-nullable result prevents the optimizer from re-evaluating the split in a filter.
    return coalesce(fields, plain_fields, array(lit("")))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
