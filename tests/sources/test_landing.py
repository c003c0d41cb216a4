import os
from datetime import UTC, datetime

from tallymart.sources.landing import list_files, read_lines
from tests.helpers import rows, setting, write_text


def test_files_are_listed_by_relative_path_with_size_and_utc_time(spark, tmp_path):
    path = write_text(tmp_path / "офис 1" / "a+b%20.csv", "12345")
    modified_at = datetime(2022, 1, 13, 8, 30)
    os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        assert rows(list_files(spark, str(tmp_path))) == [
            ("офис 1/a+b%20.csv", 5, modified_at)
        ]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    files = {
        "a/large.csv": [f"line {n}" if n % 7 else "" for n in range(1, 400)],
        "b.csv": ["one"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, "\n".join(lines) + "\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        actual = rows(
            read_lines(spark, str(tmp_path)), "file_path", "line_no", "line_text"
        )
    assert actual == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
