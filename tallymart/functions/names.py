"""Helpers for normalizing place names and column identifiers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

COUNTRY = "country_region"
PROVINCE = "province_state"

# Natural key for places, which have no ID. Both columns are nullable and use null-safe equality.
PLACE_COLUMNS = (COUNTRY, PROVINCE)


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, slashes and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def to_snake_case(header: str) -> str:
    """The column name for a file header: ``Country/Region`` gives ``country_region``."""
    return re.sub(r"[\W_]+", "_", header.lower()).strip("_")


def checked_identifier(name: str) -> str:
    """Return ``name`` if it is safe to use unquoted in SQL or a path, else raise ValueError."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


def find_country_key(keys: Sequence[str]) -> str:
    """Return the key containing "country", or else the first key, as key names vary by file."""
    return next((name for name in keys if "country" in name), keys[0])


def standardize_place_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map the ``keys`` columns of ``df`` to the standard country and province columns.

    Multiple non-country keys are concatenated, e.g. ``East/Lake/Town``. Slashes and backslashes in
    their values are backslash-escaped to prevent collisions between distinct places.
    """
    if set(keys) == set(PLACE_COLUMNS):
        return df
    country_key = find_country_key(keys)
    parts = [col(quoted(key)) for key in keys if key != country_key]
    province = parts[0] if parts else lit(None).cast("string")
    if len(parts) > 1:
        escaped = [
            regexp_replace(coalesce(part, lit("")), r"[/\\]", r"\\$0") for part in parts
        ]
        province = when(coalesce(*parts).isNotNull(), concat_ws("/", *escaped))
    other_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.select(
        col(quoted(country_key)).alias(COUNTRY), province.alias(PROVINCE), *other_cols
    )


def clean_name(name: Column | str) -> Column:
    """Trim spaces from a place name, returning null if the result is empty."""
    return nullif(trim(name), lit(""))


def with_clean_place(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_name` to the country and province columns."""
    return df.withColumns({key: clean_name(key) for key in PLACE_COLUMNS})


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it and collapsing repeated spaces."""
    return regexp_replace(lower(name), " +", " ")


def place_hash(seed: int = 0) -> Column:
    """Return a 64-bit place key hash that distinguishes a null country from a null province."""
    return xxhash64(lit(seed), isnull(COUNTRY), *PLACE_COLUMNS)
