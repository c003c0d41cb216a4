"""Pure Python reference time series, for checking results that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

type Place = tuple[str | None, str | None]


@cache
def totals(data_dir: str) -> dict[Place, dict[date, int]]:
    """Return each place's running totals in date order, omitting places with no valid totals."""
    by_place = defaultdict(dict)
    for path in Path(data_dir).glob("raw_20*.parquet"):
        table = pq.read_table(path).to_pydict()
        names = zip(table.pop("country_region"), table.pop("province_state"))
        places = [
            tuple((name or "").strip(" ") or None for name in pair) for pair in names
        ]
        for column, cells in table.items():
            day = datetime.strptime(column, "date_%m_%d_%y").date()
            for place, cell in zip(places, cells):
                if re.fullmatch(" *[0-9]{1,12} *", cell or ""):
                    by_place[place][day] = max(int(cell), by_place[place].get(day, 0))
    return {place: dict(sorted(series.items())) for place, series in by_place.items()}


def sum_increments_by_period(
    data_dir: str, period_key: Callable[[date], Hashable] = lambda day: day
) -> dict[Place, Counter]:
    """Sum each place's increments, grouped by ``period_key(day)``."""
    sums = defaultdict(Counter)
    for place, series in totals(data_dir).items():
        for (day, total), previous in zip(series.items(), [0, *series.values()]):
            sums[place][period_key(day)] += total - previous
    return dict(sums)


def monday(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(day.weekday())
