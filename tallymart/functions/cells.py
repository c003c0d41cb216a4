"""Column expressions for parsing and validating cell values.

Ignoring leading and trailing spaces, a cell is a valid count if it is 1 to 12 ASCII digits, and
blank if it is null or empty. Anything else is rejected. Malformed input never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, octet_length, transform, trim, when

MAX_DIGITS = 12
COUNT_LIMIT = 10**MAX_DIGITS

COUNT_PATTERN = rf"\A *+[0-9]{{1,{MAX_DIGITS}}} *\z"
COUNT_OR_BLANK_PATTERN = rf"\A *+[0-9]{{0,{MAX_DIGITS}}} *\z"


def cell_count(cell: Column) -> Column:
    """Parse a cell as a count, returning null if it is blank or invalid."""
    return when(cell.rlike(COUNT_PATTERN), cell.cast("bigint"))


def contains_only_digits(cells: Column) -> Column:
    """Check whether the cells in an array contain only digits."""
    return concat_ws("", cells).rlike(r"\A[0-9]*+\z")


def parse_cell_counts(cells: Column) -> Column:
    """Apply :func:`cell_count` to each cell in an array.

    Digit-only arrays use a fast path that validates each cell by length, avoiding a regex match
    per cell.
    """

    def parse_digits(cell: Column) -> Column:
        return when(octet_length(cell).between(1, MAX_DIGITS), cell.cast("bigint"))

    fallback = transform(cells, cell_count)
    return when(contains_only_digits(cells), transform(cells, parse_digits)).otherwise(
        fallback
    )


def is_filled(cell: Column) -> Column:
    """Check whether a cell is non-empty after trimming spaces. Return null for a null cell."""
    return trim(cell) != ""


def is_rejected(cell: Column) -> Column:
    """Check whether a cell is neither a valid count nor blank."""
    return cell.isNotNull() & ~cell.rlike(COUNT_OR_BLANK_PATTERN)


def rejection_reason(cell: Column) -> Column:
    """Return the reason code for a rejected cell."""
    trimmed = trim(cell)
    return (
        when(trimmed.rlike(r"\A-[0-9]+\z"), "negative")
        .when(trimmed.rlike(r"\A[0-9]+\z"), "too_long")
        .otherwise("not_a_count")
    )
