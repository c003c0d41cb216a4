"""Warehouse table definitions for a measure."""

from dataclasses import dataclass

from tallymart.functions.names import checked_identifier
from tallymart.sources.warehouse import Table


@dataclass(frozen=True)
class Measure:
    """A cumulative metric, such as deaths or cases, and the tables named after it.

    With ``restart_yearly`` the totals reset on 1 January; otherwise they accumulate across years.
    """

    name: str
    restart_yearly: bool = False

    def __post_init__(self) -> None:
        checked_identifier(self.name)

    def raw(self, year: int) -> Table:
        """One yearly source file as string columns, with its lineage and any ``ragged_line``."""
        return Table("raw", f"{self.name}_{year}", wide=True)

    @property
    def stage(self) -> Table:
        """One row per place and day: ``obs_date``, ``value`` and any report's merge action."""
        return Table("stage", self.name, "obs_month")

    @property
    def rejected_cells(self) -> Table:
        """Cells of the yearly files that are not valid counts."""
        return Table("stage", f"{self.name}_rejected_cells", "source_year")

    @property
    def ragged_lines(self) -> Table:
        """Lines of the yearly files with too few or too many fields, including their raw text."""
        return Table("stage", f"{self.name}_ragged_lines", "source_year")

    @property
    def refused_files(self) -> Table:
        """Landing files rejected for an invalid header."""
        return Table("stage", f"{self.name}_refused_files", "batch_no")

    @property
    def rejected_lines(self) -> Table:
        """Rejected lines of landing files, including their raw text."""
        return Table("stage", f"{self.name}_rejected_lines", "batch_no")

    @property
    def rejected_fields(self) -> Table:
        """Cells of landing files that are not valid counts."""
        return Table("stage", f"{self.name}_rejected_fields", "batch_no")

    @property
    def reports(self) -> Table:
        """The effective daily report for each place and day, and the load that wrote it."""
        return Table("stage", f"{self.name}_reports", "obs_day")

    @property
    def rejected_reports(self) -> Table:
        """Daily reports without a valid date or count."""
        return Table("stage", f"{self.name}_rejected_reports", "report_month")

    @property
    def seen_reports(self) -> Table:
        """IDs of the messages already counted by the intake monitor, used for deduplication."""
        return Table("stage", f"{self.name}_seen_reports", "issue_day")

    @property
    def report_log(self) -> Table:
        """Valid reports, deduplicated by place, day and issue time."""
        return Table("stage", f"{self.name}_report_log", "obs_month")

    @property
    def reported_days(self) -> Table:
        """For each place, the ``days`` that have an effective report."""
        return Table("stage", f"{self.name}_reported_days")

    @property
    def current_reports(self) -> Table:
        """Each place's report for its latest day."""
        return Table("stage", f"{self.name}_current_reports", "country_bucket")

    @property
    def by_place(self) -> Table:
        """Month-end total and new count by place and month."""
        return Table("mart", f"{self.name}_by_place", "obs_month")

    @property
    def by_country(self) -> Table:
        """New count by country and month, with the yearly load run that wrote the row."""
        return Table("mart", f"{self.name}_by_country", "year")

    @property
    def monthly(self) -> Table:
        """New count by year and month."""
        return Table("mart", f"{self.name}_monthly")

    @property
    def changes(self) -> Table:
        """The rows of ``by_place`` that the latest reports changed, with their ``old_count``."""
        return Table("mart", f"{self.name}_changes")

    @property
    def sample(self) -> Table:
        """The full daily series for a sample of places."""
        return Table("mart", f"{self.name}_sample")

    @property
    def board(self) -> Table:
        """Country totals, aggregated from the latest report of each place."""
        return Table("mart", f"{self.name}_board")

    @property
    def alerts(self) -> Table:
        """Reported totals that are lower than the previous total."""
        return Table("mart", f"{self.name}_alerts", "obs_month")

    @property
    def intake(self) -> Table:
        """Message counts by country and issue date."""
        return Table("mart", f"{self.name}_intake", "report_month")

    @property
    def reporting_runs(self) -> Table:
        """Contiguous reporting periods for each place."""
        return Table("mart", f"{self.name}_reporting_runs", "end_month")

    @property
    def history(self) -> Table:
        """SCD Type 2 history of each reported total, with ``valid_from`` and ``valid_to``."""
        return Table("mart", f"{self.name}_history", "obs_month")

    @property
    def places(self) -> Table:
        """Star schema dimension table: each place with its ID, region and population."""
        return Table("mart", f"{self.name}_places")

    @property
    def facts(self) -> Table:
        """Star schema fact table: total and new count by ``place_id`` and day."""
        return Table("mart", f"{self.name}_facts", "obs_month")

    def dashboard(self, name: str) -> Table:
        """The dashboard table with the given name."""
        return Table("mart", f"{self.name}_{name}")


DEATHS = Measure("deaths")
CASES = Measure("cases", restart_yearly=True)
