"""Build the dashboard tables from the loaded warehouse layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min

from tallymart.operators import countries, marts, places, quality
from tallymart.operators.series import compute_increment_statistics
from tallymart.plans.layout import Measure
from tallymart.plans.totals import WarehouseTotals
from tallymart.session import map_concurrently
from tallymart.sources.warehouse import Table, Warehouse


def build_dashboard(warehouse: Warehouse, measure: Measure) -> list[Table]:
    """Overwrite all dashboard tables in a single commit and return them.

    The tables are computed as of the latest day with a total. The stage table is read and shuffled
    only once, regardless of how many tables are derived from it.
    """
    with warehouse.load() as load:
        totals = WarehouseTotals(load, measure)
        series = load.materialize(totals.series())
        place_mart = totals.months()
        date_range = series.select(F.min(array_min("days")), F.max(array_max("days")))
        first_day, last_day = date_range.first()
        if last_day is None:
            raise LookupError(f"{measure.stage} holds no total")

        builders: dict[str, Callable[[], DataFrame]] = {
            "snapshot": lambda: places.build_place_snapshots(series, last_day),
            "statistics": lambda: compute_increment_statistics(series),
            "quality": lambda: quality.compute_quality_scores(
                series, first_day, last_day
            ),
            "country_days": lambda: countries.daily_curves(series, last_day),
            "country_weeks": lambda: countries.weekly_growth(
                countries.country_weeks(series)
            ),
            "top_places": lambda: marts.top_places_by_month(place_mart),
            "year_over_year": lambda: marts.compare_year_over_year(place_mart),
        }

        def write_table(name: str) -> Table:
            table = measure.dashboard(name)
            load.replace(table, builders[name]())
            return table

        return map_concurrently(load.spark, write_table, builders)
