"""Export the cleaned series as wide yearly files or as a sample for notebooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymart.functions.dates import month_keys_for_year
from tallymart.functions.names import PLACE_COLUMNS
from tallymart.operators.places import sample_places_by_country
from tallymart.operators.relational import null_safe_join
from tallymart.operators.reshape import explode_blocks, pivot_to_wide
from tallymart.plans.layout import Measure
from tallymart.plans.stage import stage_keys
from tallymart.session import map_concurrently
from tallymart.sources.delimited import CsvFormat, write_csv
from tallymart.sources.warehouse import Warehouse
from tallymart.sources.yearly import YEARLY_CSV


def export_wide_files(
    stage: DataFrame, output_dir: str, csv_format: CsvFormat = YEARLY_CSV
) -> list[int]:
    """Write the stage table as ``raw_<year>.csv`` directories that round-trip to the same totals.

    Each year has one column per day from its first staged date to its last. ``output_dir`` must
    not already contain these years. Returns the years written.
    """

    def export_year(year: int) -> None:
        year_df = stage.filter(col("obs_month").isin(*month_keys_for_year(year)))
        wide_df = pivot_to_wide(year_df, *date_ranges[year], stage_keys(stage))
        write_csv(wide_df, f"{output_dir}/raw_{year}.csv", csv_format)

    ranges_df = stage.groupBy("source_year").agg(F.min("obs_date"), F.max("obs_date"))
    date_ranges = {year: (start, end) for year, start, end in ranges_df.collect()}
    map_concurrently(stage.sparkSession, export_year, date_ranges)
    return sorted(date_ranges)


def write_sample(
    warehouse: Warehouse,
    measure: Measure,
    blocks: DataFrame,
    one_in: int = 10,
    seed: int = 0,
) -> None:
    """Sample places from the monthly ``blocks``, stratified by country; write their full series."""
    with warehouse.load() as load:
        non_empty = load.materialize(blocks.filter("array_max(totals) IS NOT NULL"))
        sampled_places = load.materialize(
            sample_places_by_country(
                non_empty.select(*PLACE_COLUMNS).distinct(), one_in, seed
            )
        )
        daily_rows = explode_blocks(
            null_safe_join(non_empty, sampled_places, PLACE_COLUMNS),
            sampled_places.columns,
        )
        load.replace(measure.sample, daily_rows.filter("value IS NOT NULL"))
