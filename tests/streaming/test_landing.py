from datetime import date

from tallymart.plans.layout import CASES
from tallymart.sources.landing import stream_text
from tallymart.streaming.landing import start_landing_merge
from tests.helpers import rows, write_text

# The stream is stopped between the two deliveries. The malformed file and line are synthetic.
DELIVERIES = [
    {
        "a/notes.txt": "no table\n",
        "a/raw_2021.csv": "Country/Region;Province/State;1/1/21;1/2/21\nArdel;;5;6\n",
    },
    {
        "b/raw_2021.csv": "Province/State;Country/Region;1/1/21;1/2/21;1/1/22\n;Ardel;4;7;1\ncut\n"
    },
]


def test_landing_files_are_merged_incrementally(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    for files in DELIVERIES:
        for name, text in files.items():
            write_text(landing_dir / name, text)
        lines_df = stream_text(spark, str(landing_dir), files_per_batch=1)
        start_landing_merge(lines_df, warehouse, CASES).awaitTermination()
    assert rows(warehouse.read(CASES.stage), "obs_date", "value") == [
        (date(2021, 1, 1), 5),
        (date(2021, 1, 2), 7),
        (date(2022, 1, 1), 1),
    ]
    assert rows(warehouse.read(CASES.rejected_lines), "line_text", "reason") == [
        ("cut", "too_few_fields"),
        ("no table", "wrong_separator"),
    ]
