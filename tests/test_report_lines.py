"""Tests for strict report line parsing. All lines are synthetic, and most are deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.sources.report_lines import diagnose_invalid_lines, parse_reports
from tests.support import INT_MAX, INT_MIN, assert_rows, make_df

VALID_LINES = {
    "+1,2,95,4,-5,6,7,8": (1, 2, 95, 4, -5, 6, 7, 8),
    "1,2,95,4,5,6,7,8,9": (1, 2, 95, 4, 5, 6, 7, 8),
    "1,2,95,4,5,6,7,8,": (1, 2, 95, 4, 5, 6, 7, 8),
    "-0,0000000000002,95,4,5,6,-2147483648,2147483647": (
        0,
        2,
        95,
        4,
        5,
        6,
        INT_MIN,
        INT_MAX,
    ),
}
INVALID_LINES = {
    "": (1, "empty"),
    "1,2,95,4,5,6,7": (8, "missing"),
    "1,2,95,4,5,6,7,": (8, "empty"),
    "1,2,95,4,,x,7,8": (5, "empty"),
    "1,2,95,4,x,6,7": (5, "not_integer"),
    "1,2,95,4, 5,6,7,8": (5, "not_integer"),
    '1,2,95,4,"5",6,7,8': (5, "not_integer"),
    "1,2,95,4,5.0,6,7,8": (5, "not_integer"),
    "1,2,95,4,-,6,7,8": (5, "not_integer"),
    "1,2,95,4,٥,6,7,8": (5, "not_integer"),
    "1,2,95,4,5,6,7,8\x85": (8, "not_integer"),
    "1,2,95,4,2147483648,6,7,8": (5, "out_of_range"),
}


def make_lines_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "line string")


def test_each_line_is_either_parsed_or_diagnosed(spark):
    lines = make_lines_df(spark, [*VALID_LINES, *INVALID_LINES])
    assert_rows(parse_reports(lines), VALID_LINES.values())
    assert_rows(
        diagnose_invalid_lines(lines),
        [(text, *error) for text, error in INVALID_LINES.items()],
    )


@pytest.mark.parametrize("text", ["1,2,50,4,x,6,7,8", "1,2,50,4,2147483648,6,7,8", ""])
def test_strict_parsing_validates_pruned_columns_and_filtered_rows(spark, text):
    reports = parse_reports(make_lines_df(spark, [text]), strict=True)
    with pytest.raises(Exception, match="invalid report line"):
        reports.filter("spd > 90").select("vid").count()


def read_plainly(text):
    fields = text.split(",")[:8]
    if len(fields) == 8 and all(re.fullmatch("[+-]?[0-9]+", field) for field in fields):
        numbers = tuple(map(int, fields))
        if all(INT_MIN <= number <= INT_MAX for number in numbers):
            return numbers
    return None


@st.composite
def nearly_valid_line(draw):
    fields = draw(
        st.lists(st.integers(INT_MIN - 2, INT_MAX + 2).map(str), min_size=7, max_size=9)
    )
    index = draw(st.integers(0, len(fields) - 1))
    padding = st.text('+-0. e"\t٣', max_size=2)
    fields[index] = draw(padding) + fields[index] + draw(padding)
    return ",".join(fields)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(nearly_valid_line(), min_size=10, max_size=40))
def test_parsing_matches_python_reference_implementation(spark, texts):
    lines = make_lines_df(spark, texts)
    assert_rows(parse_reports(lines), filter(None, map(read_plainly, texts)))
    assert_rows(
        diagnose_invalid_lines(lines).dropna().select("line"),
        [(text,) for text in texts if not read_plainly(text)],
    )
