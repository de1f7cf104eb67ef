"""Round-trip tests for unknown feed fields with arbitrary names and values in the stored CSV listings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from setsearch.sources import extras
from tests.exhaustive import InputData
from tests.support import collect_sorted_tuples

# Synthetic edge-case field names and values.
EDGE_CASE_NAMES = [
    "price",
    "Price",
    "ID",
    "",
    "a.b",
    "two\nlines",
    "`tick`",
    "_x__41",
    "予備",
    "extras",
    'quo"te,',
]
EDGE_CASE_VALUES = ["", ' a "b",\\N\r\n\t\x00 δ\U0001f600 ', "\\", '"', "12", "null"]
EDGE_CASE_VALUES += [0, -1.5e300, 2**70, True, {}, [None, {"a": 1}]]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text(st.sampled_from("a1_A") | st.characters(codec="utf-8"), max_size=8))
def test_column_name_encoding_is_safe_and_reversible(field):
    assert (
        re.fullmatch("[a-z0-9_]+", extras.encode_column_name(field))
        and extras.decode_column_name(extras.encode_column_name(field)) == field
    )
