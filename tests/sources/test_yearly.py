from datetime import date

import pytest

from tallymart.errors import LayoutError
from tallymart.functions.dates import DateFormat
from tallymart.sources.delimited import CsvFormat
from tallymart.sources.yearly import YearlyFolder
from tests.helpers import write_text, make_yearly_folder


def test_non_date_headers_are_key_columns(spark, tmp_path):
    folder = make_yearly_folder(
        spark, tmp_path, {2020: "Country;Region;1/29/20;State;1/30/20\n"}
    )
    table = folder.read(2020)
    assert table.keys == {"country": "Country", "region": "Region", "state": "State"}
    assert table.days == {date(2020, 1, 29): "1/29/20", date(2020, 1, 30): "1/30/20"}


def test_separator_and_date_format_are_configurable(spark, tmp_path):
    write_text(tmp_path / "raw_1995.csv", "Land,29.01.1995\nArdel,4\n")
    folder = YearlyFolder(
        spark, str(tmp_path), CsvFormat(","), DateFormat("dd.MM.yyyy")
    )
    assert folder.read(1995).days == {date(1995, 1, 29): "29.01.1995"}


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("Country,1/1/20,1/2/20", "Check the separator"),
        ("1/1/20;1/2/20", "0 key"),
        ("Country;1/1/20;01/01/20", "two headers"),
        ("Country;1/1/20;1/1/21", "outside 2020"),
    ],
)
def test_invalid_header_raises_layout_error(spark, tmp_path, header, complaint):
    with pytest.raises(LayoutError, match=complaint):
        make_yearly_folder(spark, tmp_path, {2020: header}).read(2020)


def test_read_until_skips_files_after_cutoff_date(spark, tmp_path):
    files = {2020: "Country;1/1/20;1/2/20;1/3/20", 2021: "not a table"}
    (table,) = make_yearly_folder(spark, tmp_path, files).read_until(date(2020, 1, 2))
    assert list(table.days.values()) == ["1/1/20", "1/2/20"]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    write_text(tmp_path / "notes.csv", "no yearly file")
    with pytest.raises(FileNotFoundError, match="holds no raw_"):
        YearlyFolder(spark, str(tmp_path)).read_all()
    with pytest.raises(FileNotFoundError, match="no file for 2021"):
        make_yearly_folder(spark, tmp_path, {2020: "Country;1/1/20"}).read(2021)
    with pytest.raises(FileNotFoundError, match="No such folder"):
        YearlyFolder(spark, str(tmp_path / "absent")).read_all()
