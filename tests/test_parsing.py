"""Tests of parsing raw JSON lines into typed rows.

The malformed lines are synthetic and intentionally corrupted.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.operators import quality
from shelfloom.operators.parsing import (
    load_catalog,
    load_reviews,
    parse_catalog_lines,
    parse_review_lines,
)
from tests.builders import make_lines_df, collect_sorted_tuples

SPECIAL_CHARACTERS = "'\"\\{}[]:, nul$1\né\U0001f642"
NON_OBJECT_LINES = [
    "[1, 2]",
    '[{"user_id": "u"}]',
    "null",
    '""',
    '"text"',
    "7",
    "plain words",
    '{"user_id": "u", "rating":',
    '{"user_id": "u',
    '{"user_id": "u"} trailing',
    '{"user_id": "u"}{"user_id": "v"}',
    '{"user_id": "u"},{"user_id": "v"}',
    '{"user_id": "u"}]',
    '{"user_id":"u","parent_asin":"p","rating":5},null] junk',
    '{"user_id": "u"},{"asin":"0"}] junk',
    '{"user_id": "u",}',
    "{'user_id': 'u'}",
    '{"price": NaN}',
    '{"title": "bad \\q escape", "user_id": "u"}',
]


def parse_and_collect(spark, parser, lines, *columns):
    rows = (
        parser(make_lines_df(spark, lines), ["line_no"])
        .orderBy("line_no")
        .select(*columns)
        .collect()
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_field_parses(spark, parser, key, cases, column=None):
    lines = [f'{{"{key}": {literal}}}' for literal in cases]
    assert (
        dict(zip(cases, parse_and_collect(spark, parser, lines, column or key)))
        == cases
    )


@pytest.mark.parametrize("parser", [parse_review_lines, parse_catalog_lines])
def test_only_well_formed_json_objects_are_parsed(spark, parser):
    lines = ["", " \t", " {} \r", *NON_OBJECT_LINES]
    expected = ["blank", "blank", None] + ["malformed"] * len(NON_OBJECT_LINES)
    assert dict(zip(lines, parse_and_collect(spark, parser, lines, "fault"))) == dict(
        zip(lines, expected)
    )


def test_load_reviews_uses_defaults_for_malformed_lines_and_skips_blanks(spark):
    reviews_df = load_reviews(
        make_lines_df(spark, ["", "{", '{"rating": null, "title": null}'])
    )
    assert (
        collect_sorted_tuples(reviews_df)
        == [(0.0, "", "", None, None, None, 0, False, 0)] * 2
    )


def test_parses_review_numeric_fields(spark):
    ratings = {"4": 4.0, '"4.5"': 4.5, "45e-1": 4.5, "null": 0.0}
    ratings |= dict.fromkeys(['"five"', '""', '"NaN"', '"5f"', "true", "[4]", "1e39"])
    assert_field_parses(spark, parse_review_lines, "rating", ratings)

    votes = {
        "12.7": 12,
        '"12.5"': 12,
        "-3.9": -3,
        "1e2": 100,
        "2147483647.5": 2**31 - 1,
    }
    votes |= {'"1e-999999999"': 0} | dict.fromkeys(["2147483648", '"many"', '"1,000"'])
    assert_field_parses(spark, parse_review_lines, "helpful_vote", votes)

    timestamps = {"9007199254740993": 2**53 + 1, "1600000000000.9": 1600000000000}
    timestamps |= dict.fromkeys(
        ["9223372036854775808", "1e30", '"2020-01-01T00:00:00Z"']
    )
    assert_field_parses(spark, parse_review_lines, "timestamp", timestamps)


def test_parses_catalog_numeric_fields(spark):
    counts = {
        "12.7": 12,
        '"12"': 12,
        "null": 0,
        '"12.5"': None,
        '"12.0"': None,
        "3e9": None,
    }
    assert_field_parses(spark, parse_catalog_lines, "rating_number", counts)

    invalid_prices = ['"n/a"', '""', '"null"', '"1,299.00"', '{"a": 1, "a": 2}']
    prices = {"9.5": None, '"9.5"': None, "null": None} | dict.fromkeys(
        invalid_prices, "bad_price"
    )
    assert_field_parses(spark, parse_catalog_lines, "price", prices, "fault")


def test_fault_reports_first_invalid_numeric_field(spark):
    lines = [
        '{"price": "x", "rating_number": "x"}',
        '{"price": "x", "average_rating": "x"}',
    ]
    faults = parse_and_collect(spark, parse_catalog_lines, lines, "fault")
    assert faults == ["bad_rating_number", "bad_average_rating"]


def test_missing_string_fields_get_defaults_and_explicit_nulls_are_preserved(spark):
    lines = [
        '{"Title": "x"}',
        '{"main_category": null, "title": null, "store": "null"}',
    ]
    assert parse_and_collect(
        spark, parse_catalog_lines, lines, "main_category", "title", "store"
    ) == [
        ("Unknown", "Unknown Product", "Unknown Store"),
        (None, None, "null"),
    ]


def test_only_arrays_are_concatenated_into_text(spark):
    cases = {
        '["a", null, "", "b"]': "a  b",
        '["null", 3, {"k": "v"}]': 'null 3 {"k":"v"}',
        "[]": "",
        "null": "",
        '"[\\"a\\"]"': "",
        '{"a": {"b": 1, "b": 2}}': "",
    }
    assert_field_parses(spark, parse_catalog_lines, "features", cases, "features_text")


@pytest.mark.parametrize("parser", [parse_review_lines, parse_catalog_lines])
def test_duplicate_keys_resolve_to_last_top_level_value(spark, parser):
    lines = [
        '{"parent_asin": "a", "parent_asin": "b"}',
        '{"parent_asin": "a", "parent_asin": null}',
        '{"parent_asin": "a", "details": {"parent_asin": "b", "parent_asin": "c"}}',
        '{"parent\\u005fasin": "a", "PARENT_ASIN": "b"}',
    ]
    assert parse_and_collect(spark, parser, lines, "parent_asin") == [
        "b",
        None,
        "a",
        "a",
    ]


def test_long_text_is_not_truncated(spark):
    text = 'a "quoted" \\ word\n' * 20_000
    lines = [json.dumps({"description": [text]})]
    assert parse_and_collect(spark, parse_catalog_lines, lines, "description_text") == [
        text
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(SPECIAL_CHARACTERS), min_size=40, max_size=40), st.booleans())
def test_arbitrary_strings_round_trip_through_catalog_parser(
    spark, texts, ensure_ascii
):
    lines = [
        json.dumps({"title": t, "features": [t, t]}, ensure_ascii=ensure_ascii)
        for t in texts
    ]
    catalog_df = load_catalog(make_lines_df(spark, lines))
    assert collect_sorted_tuples(catalog_df, "title", "features_text") == sorted(
        [(text, f"{text} {text}") for text in texts], key=repr
    )


def test_review_rejects_report_first_failed_check(spark):
    id_fields = '"user_id": "", "parent_asin": ""'
    cases = {
        " ": "blank",
        "{": "malformed",
        '{"rating": "x"}': "missing_user",
        '{"user_id": "u"}': "missing_product",
        f'{{{id_fields}, "rating": null}}': "missing_rating",
        f'{{{id_fields}, "rating": ""}}': "bad_rating",
        f'{{{id_fields}, "rating": 0}}': "rating_out_of_range",
    }
    accepted_line = f'{{{id_fields}, "rating": "1", "timestamp": "x"}}'
    rejects_df = quality.review_rejects(make_lines_df(spark, [*cases, accepted_line]))
    assert dict(collect_sorted_tuples(rejects_df, "value", "reason")) == cases


def test_field_profile_counts_every_object_once(spark):
    lines = [
        "{}",
        "[1]",
        '{"a": 1, "a": "1", "": [], "A": {"x": 1, "x": 2}}',
        '{"a": true}',
    ]
    assert collect_sorted_tuples(
        quality.field_profile(make_lines_df(spark, lines))
    ) == [
        ("", 2, 0, 0, 0, 0, 1, 0),
        ("A", 2, 0, 0, 0, 0, 0, 1),
        ("a", 1, 0, 1, 0, 1, 0, 0),
    ]
