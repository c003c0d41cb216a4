from itertools import product

import pytest

from tallymart.functions.fields import split_fields


def reference_split(line: str, separator: str) -> list[str]:
    fields = [""]
    for position, character in enumerate(line):
        if character == separator and line[:position].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    return [
        (
            field[1:-1].replace('""', '"')
            if len(field) > 1 and field[0] == field[-1] == '"'
            else field
        )
        for field in fields
    ]


@pytest.mark.parametrize("separator", [";", "|", "\t", "x"])
def test_split_matches_reference_for_all_short_lines(spark, separator):
    alphabet = ("я", '"', "\\", separator)
    lines = [
        "".join(line)
        for length in range(7)
        for line in product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = dict(df.select("line", split_fields("line", separator)).collect())
    assert actual == {line: reference_split(line, separator) for line in lines}


def test_very_long_quoted_field_is_not_split(spark):
    df = spark.createDataFrame([('a;"' + 'b;""' * 50_000 + '";c',)], "line string")
    assert df.select(split_fields("line", ";")).first()[0] == ["a", 'b;"' * 50_000, "c"]


@pytest.mark.parametrize("separator", ["", ";;", '"'])
def test_rejects_invalid_separators(separator):
    with pytest.raises(ValueError, match="separator"):
        split_fields("line", separator)
