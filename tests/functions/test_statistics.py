import numpy as np
import pytest

from tallymart.functions.statistics import correlation, sorted_percentile


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_percentiles_use_linear_interpolation(spark, fraction):
    arrays = [[7], [-3, 4], [0, 0, 1, 10**12]]
    df = spark.createDataFrame(
        [(values,) for values in arrays], "ascending array<bigint>"
    )
    actual = [
        row[0] for row in df.select(sorted_percentile("ascending", fraction)).collect()
    ]
    assert actual == pytest.approx([np.quantile(values, fraction) for values in arrays])


def test_correlation_with_constant_column_is_null_across_partitions(spark):
    df = spark.range(0, 21, numPartitions=7).selectExpr(
        "id", "-id AS falling", "0.1D AS flat"
    )
    actual = df.select(correlation("id", "falling"), correlation("id", "flat")).first()
    assert tuple(actual) == (pytest.approx(-1), None)
