import pytest

from tallymart.plans.untidy import UntidyFiles
from tallymart.sources.landing import read_lines
from tests.helpers import rows, write_text


def test_malformed_files_are_read_back_with_valid_column_names(
    spark, warehouse, tmp_path
):
    # The malformed header and lines are synthetic test data.
    write_text(tmp_path / "in" / "a.csv", 'x|X|x_1|\n1|"a|b"\n\n1|2|3|4\n1|2|3|4|5\n')
    write_text(tmp_path / "in" / "b.csv", "only a header\n")
    files = UntidyFiles("notes")
    files.load(warehouse, read_lines(spark, str(tmp_path / "in")), "|")
    snapshot = warehouse.snapshot()
    df = files.read_file(snapshot, "a.csv")
    assert df.columns == ["x__1", "X__2", "x_1", "column__4"]
    assert rows(df) == [("1", "2", "3", "4")] * 2 + [("1", "a|b", "", "")]
    ragged_lines = rows(snapshot.read(files.ragged_lines))
    assert ragged_lines == [("a.csv", 2, '1|"a|b"'), ("a.csv", 5, "1|2|3|4|5")]
    assert rows(files.read_file(snapshot, "b.csv")) == []
    with pytest.raises(LookupError):
        files.read_file(snapshot, "c.csv")
