"""Generate a small dataset of edge cases.

All names, people and figures are synthetic, and the text is deliberately corrupted.
"""

import csv
import io
import math
from datetime import date, datetime, time, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.functions.dates import date_range

# The gaps between these periods cover whole months, month ends and month starts.
DELIVERED_PERIODS = [
    ("2020-01-22", "2020-06-20"),
    ("2020-12-10", "2021-01-30"),
    ("2021-02-02", "2021-02-20"),
    ("2021-12-28", "2022-01-04"),
    ("2022-05-20", "2022-07-30"),
    ("2022-08-02", "2022-08-20"),
    ("2023-02-24", "2023-03-19"),
]
DELIVERED_DAYS = [
    day
    for period in DELIVERED_PERIODS
    for day in date_range(*map(date.fromisoformat, period))
]
ALL_DAYS = date_range(date(2020, 1, 1), date(2023, 5, 10))

# Skewed key: this place accounts for about a third of the rows in each yearly table.
HOT_PLACE = ("Tarvonesk", "Capital")
PLACES = [
    HOT_PLACE,
    (" Tarvonesk ", "North  Shore"),
    ("tarvonesk", "north shore"),
    ("Tarvonesk", "North Shore "),
    ("Tarvonesk", None),
    (None, "Tarvonesk"),
    (None, None),
    ("  ", ""),
    ("Sel d'Orvane", "a;b,c"),
    ("Sel d'Orvane", '"quoted" and "'),
    ("#Ardel", "back\\slash\\"),
    ("#Ardel", "\ttab\N{NO-BREAK SPACE}"),
    ("Вельград", "Север"),
    ("ВЕЛЬГРАД", "север"),
    ("\N{GLOBE WITH MERIDIANS}", "two\nlines"),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "long " * 200),
]

ODD_CELLS = [
    *(
        None,
        "",
        "   ",
        " 7 ",
        "007",
        "0",
        "n/a",
        "NULL",
        "-1",
        " -12 ",
        "+5",
        "12.0",
        "12,5",
    ),
    *(
        "1 204",
        "8.0E+00",
        "9" * 13,
        "9" * 21,
        "\t5",
        "1;2",
        '"3"',
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
]

USERS = [
    (1, "Ярослава", "Тестова", 30, "2023-01-15"),
    (1, "Ярослава", "Тестова", 30, "2023-01-15"),
    (1, "Ярослава", "Тестова", 31, "2023-01-15"),
    (1, "Older", "Row", 99, "2022-12-31"),
    (2, " padded ", 'say "hi", ok', -4, " 2023-01-15"),
    (2, "", "", None, ""),
    (-3, "two\nlines", "carriage\r\nreturn", 200, "2023-02-30"),
    (4, "back\\slash\\", '\\"', 1, "2023-1-5"),
    (4, "\N{GRINNING FACE}", "e\N{COMBINING ACUTE ACCENT}", 1, "15.01.2023"),
    (5, "#hash", "lone\rreturn", 0, "2024-02-29"),
    (2**40, "long " * 9000, None, 2**31 - 1, "1500-01-01"),
    (None, "No", "Id", 20, "2023-03-01"),
    (None, "No", "Id", 20, "2023-03-01"),
    (None, None, None, None, None),
]

TEXT = pa.string()
COUNT = pa.int64()
MOMENT = pa.timestamp("us")
PLACE_COLUMNS = {"country_region": TEXT, "province_state": TEXT}

type Totals = dict[tuple, dict[date, int]]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all edge-case tables to ``folder`` as Parquet files."""
    rng = Random(seed)
    totals = {place: _generate_running_totals(rng) for place in PLACES}

    def write_table(name: str, columns: dict[str, pa.DataType], rows: list) -> None:
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")

    for name in ("raw_2020", "raw_2021", "raw_2022", "raw_2023", "resent_2021"):
        days = [day for day in DELIVERED_DAYS if day.year == int(name[-4:])]
        date_cols = {f"date_{day.month}_{day.day}_{day:%y}": TEXT for day in days}
        write_table(
            name, PLACE_COLUMNS | date_cols, _generate_wide_rows(rng, totals, days)
        )

    report_cols = {
        "obs_date": pa.date32(),
        "cases": COUNT,
        "deaths": COUNT,
        "reported_at": MOMENT,
    }
    write_table(
        "daily_reports",
        {"report_id": COUNT} | PLACE_COLUMNS | report_cols,
        _generate_reports(rng, totals),
    )

    line_cols = {
        "file_path": TEXT,
        "line_no": COUNT,
        "line_text": TEXT,
        "arrived_at": MOMENT,
    }
    write_table("landing_lines", line_cols, _generate_landing_lines(rng, totals))

    estimates = [
        (*place, rng.choice([None, 0, -5, 900, 70_000])) for place in PLACES[:-2] * 2
    ]
    write_table("populations", PLACE_COLUMNS | {"population": COUNT}, estimates)

    regions = [
        ("Tarvonesk", "East"),
        ("Вельград", "East"),
        ("#Ardel", None),
        ("Unused", "West"),
    ]
    write_table("countries", {"country_region": TEXT, "world_region": TEXT}, regions)

    name_cols = {"first_name": TEXT, "last_name": TEXT}
    write_table(
        "raw_users",
        {"id": COUNT} | name_cols | {"age": pa.int32(), "created_date": TEXT},
        USERS,
    )


def _generate_running_totals(rng: Random) -> dict[date, int]:
    """Accumulate sinusoidal increments with occasional backlog spikes and downward corrections."""
    scale = rng.choice([1, 6, 40])
    period = rng.uniform(15, 40)
    increments = [
        round(scale * rng.random() * (1 + math.sin(day_index / period)))
        + rng.choices([0, 50 * scale, -3 * scale], [96, 2, 2])[0]
        for day_index in range(len(ALL_DAYS))
    ]
    return dict(
        zip(ALL_DAYS, accumulate(increments, lambda acc, x: max(acc + x, 0), initial=0))
    )


def _generate_wide_rows(rng: Random, totals: Totals, days: list[date]) -> list[list]:
    def make_row(place: tuple, offset: int = 0) -> list:
        counts = [str(max(totals[place][day] + offset, 0)) for day in days]
        return [
            *place,
            *(c if rng.random() < 0.9 else rng.choice(ODD_CELLS) for c in counts),
        ]

    rows = [make_row(place) for place in totals if rng.random() < 0.9]
    rows += rng.sample(rows, 2)
    rows += [make_row(HOT_PLACE, rng.randint(-2, 2)) for _ in range(len(rows) // 2)]
    rows.append([None] * (2 + len(days)))
    rows.append(["Silent", None, *[None] * len(days)])
    rows.append(["Flat", None, *["5"] * len(days)])
    rows.append(["Restarts", None, *map(str, range(len(days)))])
    rows.append(["Huge", None, "9" * 12, *[""] * (len(days) - 2), "1"])
    rows.append(["Once", str(days[0].year), *[None] * (len(days) - 1), "3"])
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: Random, totals: Totals) -> list[tuple]:
    """Generate reports on 12-hour boundaries to produce ties and gaps of exactly 72 hours."""
    recent_days = ALL_DAYS[-70:]
    keys = [
        (place, day) for place in PLACES for day in recent_days if rng.random() < 0.75
    ]
    keys += rng.choices(keys, k=150)
    keys += [(HOT_PLACE, day) for day in rng.choices(recent_days, k=len(keys) // 2)]
    keys += [(rng.choice(PLACES), day) for day in rng.sample(ALL_DAYS, 8)]
    keys += [(HOT_PLACE, date(2020, 12, 31)), ((None, None), date(2022, 7, 31))]

    def maybe_corrupt(value, *bad_values):
        return value if rng.random() < 0.96 else rng.choice(bad_values)

    reports = []
    for report_id, (place, day) in zip(rng.sample(range(10**6), len(keys)), keys):
        deaths = totals[place][day] + rng.choice([0, 0, 0, 0, -1, 2])
        delay = timedelta(hours=rng.choice([24, 24, 24, 24, 36, 48, 72, 480, -12]))
        counts = maybe_corrupt(40 * deaths + rng.randrange(9), None, -1), maybe_corrupt(
            deaths, None, -1
        )
        reported_at = datetime.combine(max(day, recent_days[0]), time()) + delay
        reports.append(
            (report_id, *place, maybe_corrupt(day, None), *counts, reported_at)
        )
    reports += rng.choices(reports, k=80)
    rng.shuffle(reports)
    return reports


def _generate_landing_lines(rng: Random, totals: Totals) -> list[tuple]:
    single_line = {
        place: days for place, days in totals.items() if "\n" not in str(place[1])
    }

    def make_table(start_date: date, end_date: date) -> list[list]:
        days = date_range(start_date, end_date)
        header = [
            "Country/Region",
            "Province/State",
            *(f"{d.month}/{d.day}/{d:%y}" for d in days),
        ]
        return [header, *_generate_wide_rows(rng, single_line, days)]

    def to_csv_lines(rows: list[list], separator: str = ";") -> list[str]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(rows)
        return buffer.getvalue().splitlines()

    base_table = make_table(date(2021, 1, 25), date(2021, 3, 3))
    header, first, *rest = to_csv_lines(base_table)
    swapped = [
        [b, a, "Note", *cells]
        for a, b, *cells in make_table(date(2021, 2, 1), date(2021, 2, 9))
    ]
    keys = "Country/Region;Province/State"
    files = {
        "a/raw_2021.csv": [
            header,
            first,
            first,
            "",
            header,
            f"{first};1",
            first[:20],
            *rest,
        ],
        "a/early/raw_2021.csv": to_csv_lines(swapped),
        "b/across_years.csv": to_csv_lines(
            make_table(date(2020, 12, 28), date(2021, 1, 4))
        ),
        "b/raw_2022.csv": [
            f'\N{BYTE ORDER MARK}{keys};"6/1/22"',
            "Flat;;4",
            'Flat;"open;5',
        ],
        "b/two_spellings.csv": [f"{keys};6/2/22;06/02/22;2/30/22", "Flat;;6;8;100"],
        "c/commas/raw_2021.csv": to_csv_lines(base_table, ","),
        "c/dotted/raw_2021.csv": [f"{keys};01.02.2021", "Flat;;1"],
        "c/twice/raw_2021.csv": [f"{keys};2/1/21;2/1/21", "Flat;;1;2"],
        "c/no_header/raw_2021.csv": rest,
        "c/lost_first_line.csv": [None, first],
        "c/raw_20211.csv": [header],
        "empty_header.txt": ["", "a note"],
    }
    return [
        (
            path,
            line_no,
            text,
            datetime(2022, 1, 1) + timedelta(minutes=rng.randrange(999)),
        )
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
