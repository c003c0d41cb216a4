"""Queries must not merge places distinguished by key columns beyond country and province."""

import pytest

from tallymart.errors import LayoutError
from tallymart.queries import places, quality
from tests.helpers import rows, make_yearly_folder

# Each entry: key headers, key values for two places, and their expected subnational names.
KEY_LAYOUTS = {
    "three": ("Country/Region;Province/State;County", "A;N;x", "A;N;y", ["N/x", "N/y"]),
    "four": (
        "Region;Country;Province;State",
        "a/b;A;c;",
        "a;A;b/c;",
        [r"a\/b/c/", r"a/b\/c/"],
    ),
}


@pytest.fixture(params=KEY_LAYOUTS)
def layout(request):
    return KEY_LAYOUTS[request.param]


@pytest.fixture
def folder(spark, tmp_path, layout):
    header, first_key, second_key, _ = layout
    text = f"{header};1/30/20;1/31/20\n{first_key};1;10\n{second_key};2;7"
    return make_yearly_folder(spark, tmp_path / "files", {2020: text})


@pytest.mark.parametrize(
    "query", [quality.repeated_place_rows, quality.place_spelling_variants]
)
def test_queries_requiring_standard_keys_reject_other_layouts(spark, folder, query):
    with pytest.raises(LayoutError, match="have keys"):
        query(spark, folder.path)
