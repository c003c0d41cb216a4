from datetime import datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tallymart.errors import LayoutError
from tallymart.sources.delimited import CsvFormat, read_csv, write_csv
from tallymart.sources.inferred import inferred_kinds, read_inferred
from tallymart.sources.tables import USER_SCHEMA
from tests.awkward_data import USERS
from tests.helpers import rows, setting, write_text


@pytest.mark.parametrize("separator", [",", ";"])
def test_typed_rows_round_trip(spark, tmp_path, separator):
    users_df = spark.createDataFrame(USERS, USER_SCHEMA)
    path = str(tmp_path / "users")
    csv_format = CsvFormat(separator, multi_line=True)
    write_csv(users_df, path, csv_format)
    assert rows(read_csv(spark, path, csv_format, USER_SCHEMA)) == rows(
        users_df.replace("", None)
    )


def test_special_character_combinations_round_trip(spark, tmp_path):
    special_chars = ',"\\\n\r\t #\0\N{BYTE ORDER MARK}'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    pairs = [
        pair
        for value in values
        for pair in [(value, value), (value, None), (None, value)]
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    path = str(tmp_path / "texts")
    write_csv(df, path, CsvFormat(multi_line=True))
    assert rows(read_csv(spark, path, CsvFormat(multi_line=True))) == rows(df)


def test_read_without_schema_uses_header_names_and_string_types(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", '\N{BYTE ORDER MARK}name,"1,5"\n x ,007\n,\n')
    df = read_csv(spark, path)
    assert df.dtypes == [("name", "string"), ("1,5", "string")]
    assert rows(df) == [(None, None), (" x ", "007")]


def test_header_is_skipped_once_across_input_splits(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", "n\n" + "".join(f"{n:04}\n" for n in range(500))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "256"):
        df = read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 5
        assert rows(df) == [(f"{n:04}",) for n in range(500)]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "place,1/1/20\nA,1\n")
    write_text(tmp_path / "b.csv", "place,1/1/21\nA,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_missing_fields_fail_only_in_strict_mode(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", "a,b\n1\n")
    assert rows(read_csv(spark, path, strict=False)) == [("1", None)]
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, path).collect()


@pytest.mark.parametrize(
    ("text", "complaint"), [("", "no header"), ("a,b,A\n", "more than once")]
)
def test_rejects_missing_or_duplicate_headers(spark, tmp_path, text, complaint):
    with pytest.raises(LayoutError, match=complaint):
        read_csv(spark, write_text(tmp_path / "a.csv", text))


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    lines = ["n,big,x,day,at,empty,text", "1,1,1,2020-01-02,2020-01-02,,1"]
    lines += ["-2,3000000000,0.5,,2020-01-02T03:04:05.000006,, 2"]
    inferred_df = read_inferred(spark, write_text(tmp_path / "a.csv", "\n".join(lines)))
    assert (
        inferred_kinds(inferred_df)
        == "integer integer number date timestamp text text".split()
    )
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 6)
    assert rows(inferred_df)[0] == (-2, 3 * 10**9, 0.5, None, timestamp, None, " 2")


def test_blank_and_duplicate_headers_get_unique_column_names(spark, tmp_path):
    inferred_df = read_inferred(
        spark, write_text(tmp_path / "a.csv", "x,X,x_1,,\n1,2\n1,2,3,4,5,6\n")
    )
    assert inferred_df.columns == ["x__1", "X_2", "x_1", "column_4", "column_5"]
    assert rows(inferred_df) == [(1, 2, None, None, None), (1, 2, 3, 4, 5)]
