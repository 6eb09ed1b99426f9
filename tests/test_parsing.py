"""Test date, place and CSV parsing against character-by-character reference parsers.

The malformed text in this file is synthetic test data.
"""

from __future__ import annotations

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, transform, when

from starloom.functions.csv_fields import (
    is_malformed_line,
    parse_flag,
    split_fields,
    unquote,
)
from starloom.functions.dates import parse_date
from starloom.operators.attempts import normalize, uncountable_rows
from starloom.schema import DIMENSIONS
from tests.row_by_row import parse_day, split_line, typed
from tests.support import (
    assert_rows,
    attempt,
    make_df,
    make_log_df,
    add_row_numbers,
    collect_rows,
)

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_text_df(spark, texts):
    return make_df(spark, list(zip(texts)), "text string")


def test_csv_splitting_matches_reference_parser_for_all_short_lines(spark):
    lines = generate_all_strings('a," \r', 6)
    text_col = col("text")
    fields = split_fields(text_col)
    parsed = when(~is_malformed_line(text_col, fields), transform(fields, unquote))
    assert dict(collect_rows(make_text_df(spark, lines).select(text_col, parsed))) == {
        line: split_line(line) for line in lines
    }


def test_very_long_lines_do_not_overflow_regex_stack(spark):
    lines = ['"' + '""' * 200_000 + '"', "a," * 200_000]
    field_counts_df = make_text_df(spark, lines).select(size(split_fields(col("text"))))
    assert_rows(field_counts_df, [(1,), (200_001,)])


def test_parse_date_matches_reference_parser_for_edge_case_years(spark):
    years = "0000 0001 999 1582 1900 2000 2023 2024 9999 10000 +2024".split()
    months = [*map(str, range(14)), "02", "002", ""]
    days = [
        *map(str, range(33)),
        "05",
        "005",
        "5 ",
        "5\n",
        "5T",
        "5 10:00:00",
        "５",
        "",
    ]
    texts = ["-".join(parts) for parts in product(years, months, days)]
    parsed_df = make_text_df(spark, texts).select("text", parse_date(col("text")))
    assert_rows(parsed_df, [(text, parse_day(text)) for text in texts])


def test_parse_flag_returns_integer_or_null(spark):
    valid = {
        "1": 1,
        "0.0": 0,
        "-3": -3,
        "007": 7,
        "True": 1,
        "fALSE": 0,
        "999999999": 999999999,
    }
    invalid = [
        "x",
        "1.00",
        "1.",
        " 1",
        "+1",
        "1e0",
        "1234567890",
        "true ",
        "1\n",
        "falſe",
        "١",
    ]
    flags_df = make_text_df(spark, [*valid, *invalid]).select(
        "text", parse_flag(col("text"))
    )
    assert dict(collect_rows(flags_df)) == valid | dict.fromkeys(invalid)


_names = (
    st.none() | st.text(", aé", max_size=6) | st.sampled_from(["😀" * 255, "😀" * 256])
)
_places = _names | st.tuples(_names, _names).map(lambda parts: "{}, {}".format(*parts))
_days = st.none() | st.dates().map(str) | st.text("0129-", max_size=10)
_flags = st.none() | st.integers(-1, 2)


@few_large_examples
@given(
    st.lists(
        st.builds(attempt, _flags, _days, _places, _names, _names, _names), min_size=40
    )
)
def test_normalize_matches_row_by_row_parsing(spark, log_rows):
    columns = [name for dimension in DIMENSIONS for name in dimension.values]
    parsed_by_seq = {
        seq: typed(tuple(values)) for seq, _, *values in add_row_numbers(log_rows)
    }
    expected = [
        (seq, *map(row.get, columns)) for seq, row in parsed_by_seq.items() if row
    ]
    assert_rows(
        normalize(make_log_df(spark, log_rows)).select("seq", *columns), expected
    )


def test_uncountable_rows_reports_first_matching_reason(spark):
    cases = [
        ("bad_date", True, attempt(day="05/01/2024", place="a, b, c")),
        ("bad_place", True, attempt(place="a, b, c", system="x" * 256)),
        ("too_long", True, attempt(day=None, system="x" * 256)),
        ("no_date", False, attempt(day=None, place=None)),
        ("no_place", False, attempt(place="Rosario,Santa Fe", platform=None)),
        ("no_platform", False, attempt(platform=None, device=None)),
        ("no_device", False, attempt(None, device=None)),
        ("no_outcome", False, attempt(2)),
    ]
    valid_rows = [attempt(system=None), attempt(place=", ", platform="", device="")]
    log_df = make_log_df(spark, [case[2] for case in cases] + valid_rows)
    rejected_df = uncountable_rows(log_df).select("seq", "reason", "malformed")
    assert_rows(rejected_df, add_row_numbers(case[:2] for case in cases))
