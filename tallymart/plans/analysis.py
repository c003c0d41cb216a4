"""Compute period statistics using only the loaded warehouse layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.names import COUNTRY
from tallymart.operators.series import compute_period_statistics
from tallymart.plans.layout import DEATHS, Measure
from tallymart.plans.totals import WarehouseTotals
from tallymart.sources.warehouse import Warehouse


def analyse_period(
    spark: SparkSession,
    root: str,
    first_day: date,
    last_day: date,
    country: str | None = None,
    measure: Measure = DEATHS,
) -> DataFrame:
    """Compute statistics for each place with a total in the period, from the warehouse at ``root``.

    Results include reloaded years and all stored reports. Months outside the period are pruned from
    the stage table, and the optional ``country`` filter is pushed down to the scans.
    """
    series = WarehouseTotals(
        Warehouse(spark, root).snapshot(), measure, first_day, last_day
    ).series()
    if country is not None:
        series = series.filter(col(COUNTRY) == country)
    return compute_period_statistics(series, first_day)
