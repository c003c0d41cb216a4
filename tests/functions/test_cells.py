import pytest
from pyspark.sql.functions import col, when

from tallymart.functions.cells import (
    cell_count,
    parse_cell_counts,
    is_rejected,
    rejection_reason,
)
from tests.helpers import setting

# Synthetic cell values mapped to the expected count or rejection reason. Blanks have neither.
CELL_PARSE_CASES = {
    "0": 0,
    "  42 ": 42,
    "007": 7,
    "9" * 12: 10**12 - 1,
    None: None,
    "": None,
    "   ": None,
    "-1": "negative",
    " -007 ": "negative",
    "0" * 13: "too_long",
    "9" * 40: "too_long",
    "NULL": "not_a_count",
    "+5": "not_a_count",
    "-": "not_a_count",
    "12.0": "not_a_count",
    "1 204": "not_a_count",
    "8E1": "not_a_count",
    "5\n": "not_a_count",
    "\t": "not_a_count",
    "\N{NO-BREAK SPACE}5": "not_a_count",
    "\N{ARABIC-INDIC DIGIT THREE}": "not_a_count",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_classifies_cells_as_count_blank_or_rejected(spark, ansi):
    cell = col("cell")
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        cells_df = spark.createDataFrame(
            [(text,) for text in CELL_PARSE_CASES], "cell string"
        )
        reason = when(is_rejected(cell), rejection_reason(cell))
        parsed_rows = cells_df.select(cell, cell_count(cell), reason).collect()
    assert {
        text: reason or count for text, count, reason in parsed_rows
    } == CELL_PARSE_CASES
    assert all(count is None for _, count, reason in parsed_rows if reason)


def test_array_parsing_matches_scalar_parsing(spark):
    df = spark.createDataFrame(
        [(["1", text, "2"],) for text in CELL_PARSE_CASES], "cells array<string>"
    )
    parsed_rows = df.select(col("cells")[1], parse_cell_counts(col("cells"))).collect()
    expected_counts = {
        text: value if isinstance(value, int) else None
        for text, value in CELL_PARSE_CASES.items()
    }
    assert dict(parsed_rows) == {
        text: [1, count, 2] for text, count in expected_counts.items()
    }
