"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

A data folder holds the yearly deliveries of deaths (``raw_<year>.csv`` or ``.parquet``) and, for
the queries that need them, the Parquet tables ``daily_reports``, ``landing_lines``,
``populations``, ``countries``, ``raw_users`` and ``resent_<year>``. Queries that load layers do so
in a scratch warehouse and leave the folder as it is. Those with a parameter ``source`` need only
the totals, and also take the ``StoredTotals`` of a warehouse in place of the folder.

Where plain SQL can say what a query returns, it stands beside the query as a constant in DuckDB's
dialect. It is written for clarity, without regard to scale, and the tests hold the query to it.
"""

import inspect

from tallymart.queries import (
    countries,
    fits,
    landing,
    layers,
    marts,
    places,
    quality,
    reports,
)

# Every public function of these modules, by name.
QUERIES = {
    name: function
    for module in (marts, places, countries, reports, quality, fits, layers, landing)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
