import pytest

from tallymart.functions.names import (
    PLACE_COLUMNS,
    checked_identifier,
    place_hash,
    quoted,
    to_snake_case,
    with_clean_place,
)
from tests.helpers import rows


def test_trims_only_leading_and_trailing_spaces(spark):
    places_df = spark.createDataFrame([(" A  b ", "  "), ("\ta", "")], PLACE_COLUMNS)
    assert rows(with_clean_place(places_df)) == [("\ta", None), ("A  b", None)]


def test_place_hash_distinguishes_null_positions(spark):
    places_df = spark.createDataFrame([("Ardel", None), (None, "Ardel")], PLACE_COLUMNS)
    assert places_df.select(place_hash()).distinct().count() == 2


@pytest.mark.parametrize("name", ["29.01.2020", "1/29/20", "a`b"])
def test_quotes_column_names_with_special_characters(spark, name):
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_converts_headers_to_snake_case():
    assert to_snake_case("Country/Region") == "country_region"
    assert to_snake_case(" Штат (код) ") == "штат_код"


@pytest.mark.parametrize("name", ["", "a b", "../up", "x; DROP TABLE y", "1st"])
def test_rejects_invalid_identifiers(name):
    with pytest.raises(ValueError, match="plain name"):
        checked_identifier(name)
