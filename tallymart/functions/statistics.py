"""Ratio and statistics expressions that return null instead of raising when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, covar_pop, expr, lit, stddev_pop, when


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def array_sum(array_col: Column | str) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(array_col, lit(0).cast("bigint"), lambda acc, x: acc + x)


def sorted_percentile(array_col: str, fraction: float) -> Column:
    """Compute the exact percentile of an array sorted ascending, using linear interpolation."""
    position = f"({fraction}D * (size({array_col}) - 1))"
    lower = f"get({array_col}, int(floor({position})))"
    upper = f"get({array_col}, int(ceil({position})))"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation as an aggregate, or null if either column is constant."""
    # Check min/max because floating-point error can give a constant column a nonzero stddev.
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, safe_divide(covar_pop(left, right), stddev_product))
