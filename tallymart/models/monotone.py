"""Isotonic regression: the least-squares non-decreasing fit to a series."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from tallymart.functions.names import PLACE_COLUMNS
from tallymart.models import pickle_module_by_value

pickle_module_by_value(__name__)


def fit_monotone_totals(series: DataFrame) -> DataFrame:
    """Fit an isotonic regression per place and return each total with its fitted value."""

    # An Arrow batch would load 10,000 full series into the worker at once; a pickled UDF receives
    # only 100 at a time.
    @udf("array<double>", useArrow=False)
    def fit(totals: list[int]) -> list[float]:
        return fit_isotonic_regression(np.array(totals, np.int64)).tolist()

    return (
        series.filter("size(totals) > 0")
        .withColumn("fitted", fit("totals"))
        .selectExpr("*", "posexplode(totals) AS (step, value)")
        .selectExpr(
            *PLACE_COLUMNS,
            "days[step] AS obs_date",
            "value",
            "fitted[step] AS fitted_value"
        )
    )


def fit_isotonic_regression(totals: np.ndarray) -> np.ndarray:
    """Run the pool adjacent violators algorithm (PAVA), comparing means with exact integer math.

    A total with no larger value before it and no smaller value after it is never pooled. That
    covers most totals, so the loop only processes the rest.
    """
    prefix_max = np.maximum.accumulate(totals)
    suffix_min = np.minimum.accumulate(totals[::-1])[::-1]
    needs_pooling = prefix_max > suffix_min
    pool_sums, pool_sizes = [], []
    for total in totals[needs_pooling].tolist():
        size = 1
        while pool_sums and pool_sums[-1] * size > total * pool_sizes[-1]:
            total, size = total + pool_sums.pop(), size + pool_sizes.pop()
        pool_sums.append(total)
        pool_sizes.append(size)
    fitted = totals.astype(float)
    fitted[needs_pooling] = np.repeat(
        [total / size for total, size in zip(pool_sums, pool_sizes)], pool_sizes
    )
    return fitted
