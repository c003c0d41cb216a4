from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymart.functions.dates import (
    FILE_HEADER_FORMAT,
    ISO_DATE_FORMAT,
    TABLE_HEADER_FORMAT,
    DateFormat,
)

DOTTED_FORMAT = DateFormat("dd.MM.yyyy")

DATE_PARSE_CASES = {
    FILE_HEADER_FORMAT: {
        "1/29/20": date(2020, 1, 29),
        "02/09/21": date(2021, 2, 9),
        "1/5/95": date(2095, 1, 5),
        "2/29/00": date(2000, 2, 29),
        "2/29/21": None,
        "13/1/20": None,
        "1/9/2020": None,
        " 1/9/20": None,
        "1/9/20\n": None,
        "Country/Region": None,
    },
    TABLE_HEADER_FORMAT: {"date_12_31_22": date(2022, 12, 31), "date_of_birth": None},
    ISO_DATE_FORMAT: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2023-1-5": None,
        "0000-01-01": None,
        "2023-01-15T10:00": None,
        "": None,
    },
    DOTTED_FORMAT: {"29.01.2020": date(2020, 1, 29), "29x01x2020": None},
}


@pytest.mark.parametrize("form", DATE_PARSE_CASES, ids=lambda form: form.pattern)
def test_spark_and_python_date_parsing_agree(spark, form):
    texts_df = spark.createDataFrame(
        [(text,) for text in DATE_PARSE_CASES[form]], "text string"
    )
    assert (
        dict(texts_df.select("text", form.to_date(col("text"))).collect())
        == DATE_PARSE_CASES[form]
    )
    assert {
        text: form.parse(text) for text in DATE_PARSE_CASES[form]
    } == DATE_PARSE_CASES[form]


@given(
    st.sampled_from(list(DATE_PARSE_CASES)),
    st.dates(date(2000, 1, 1), date(2099, 12, 31)),
)
def test_format_and_parse_round_trip(date_format, day):
    assert date_format.parse(date_format.format(day)) == day


@pytest.mark.parametrize("pattern", ["M/yy", "d/d/yy", "MMM d yyyy"])
def test_pattern_requires_day_month_and_year_exactly_once(pattern):
    with pytest.raises(ValueError, match="once each"):
        DateFormat(pattern)
