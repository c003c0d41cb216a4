"""Date parsing and formatting for headers and text fields. Two-digit years map to 2000-2099."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, try_to_date, when

CENTURY = 2000

# Maps each pattern token to its date component and the regex that matches it.
PATTERN_FIELDS = {
    "yyyy": ("year", "[0-9]{4}"),
    "yy": ("year", "[0-9]{2}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
}


@dataclass(frozen=True)
class DateFormat:
    """A Spark date pattern made of ``M``, ``MM``, ``d``, ``dd``, ``yy``, ``yyyy`` and literal text.

    Input must fully match the pattern and be a valid calendar date. Use :meth:`parse` for column
    names and :meth:`to_date` for column values; both produce the same results.
    """

    pattern: str

    def __post_init__(self) -> None:
        if sorted(self._parts) != ["day", "month", "year"]:
            raise ValueError(
                f"{self.pattern!r} must hold a day, a month and a year, once each"
            )

    @cached_property
    def _tokens(self) -> list[str]:
        return re.findall("|".join(["'[^']*'", *PATTERN_FIELDS, "."]), self.pattern)

    @cached_property
    def _parts(self) -> list[str]:
        return [
            PATTERN_FIELDS[token][0]
            for token in self._tokens
            if token in PATTERN_FIELDS
        ]

    @cached_property
    def _regex(self) -> str:
        groups = {token: f"({regex})" for token, (_, regex) in PATTERN_FIELDS.items()}
        return "".join(
            groups.get(token, re.escape(token.strip("'"))) for token in self._tokens
        )

    def parse(self, text: str) -> date | None:
        """Parse ``text`` as a date, returning None if it is invalid."""
        match = re.fullmatch(self._regex, text)
        if not match:
            return None
        parts = dict(zip(self._parts, map(int, match.groups())))
        if "yy" in self._tokens:
            parts["year"] += CENTURY
        try:
            return date(**parts)
        except ValueError:
            return None

    def format(self, day: date) -> str:
        """Format ``day`` using this pattern."""
        token_values = {
            "yyyy": f"{day.year:04}",
            "yy": f"{day:%y}",
            "MM": f"{day:%m}",
            "M": str(day.month),
            "dd": f"{day:%d}",
            "d": str(day.day),
        }
        return "".join(
            token_values.get(token, token.strip("'")) for token in self._tokens
        )

    def to_date(self, text: Column) -> Column:
        """Parse a string column as dates. Invalid values become null, even in ANSI mode."""
        parsed_date = try_to_date(
            when(text.rlike(rf"\A{self._regex}\z"), text), self.pattern
        )
        return when(parsed_date >= expr("DATE'0001-01-01'"), parsed_date)


FILE_HEADER_FORMAT = DateFormat("M/d/yy")
TABLE_HEADER_FORMAT = DateFormat("'date_'M_d_yy")
ISO_DATE_FORMAT = DateFormat("yyyy-MM-dd")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def month_key(date_col: Column | str) -> Column:
    """Return the integer ``yyyyMM`` partition key for a date or timestamp, e.g. 202303."""
    return F.year(date_col) * 100 + month(date_col)


def day_key(date_col: Column | str) -> Column:
    """Return the integer ``yyyyMMdd`` partition key for a date or timestamp, e.g. 20230315."""
    return month_key(date_col) * 100 + F.day(date_col)


def date_to_month_key(day: date) -> int:
    """Return the :func:`month_key` for a Python date."""
    return day.year * 100 + day.month


def month_keys_for_year(year: int) -> range:
    """Return the :func:`month_key` for each month in ``year``."""
    return range(year * 100 + 1, year * 100 + 13)


def year_and_month(date_col: Column | str) -> tuple[Column, Column]:
    """Extract ``year`` and ``month`` columns from a date column."""
    return F.year(date_col).alias("year"), month(date_col).alias("month")
