"""Tests for column functions, with ANSI mode on and off and in a non-UTC time zone."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import evaluate, create_df, rows
from trendweir.functions import labels, numbers, text, times

NAN, INF = float("nan"), float("inf")


@pytest.fixture(autouse=True, params=["default session", "foreign session"])
def any_session(request):
    if request.param == "foreign session":
        request.getfixturevalue("foreign_session")


def assert_cases(spark, function, input_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, input_type, cases), strict=True))
        == cases
    )


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_to_count_truncates_fractions_and_enforces_int32_range(spark):
    valid = {"12": 12, " 12\t": 12, "007": 7, "+3": 3, "12.7": 12, "-0.9": 0}
    limits = {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    invalid = dict.fromkeys(
        ["N/A", "", "2e3", "1,204", "1 2", "١٢", "\x0112", "12\xa0", None]
    )
    assert_cases(spark, numbers.to_count, "string", valid | limits | invalid)


def test_to_count_supports_int64(spark):
    cases = {"3000000000.5": 3_000_000_000, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert_cases(spark, lambda value: numbers.to_count(value, "long"), "string", cases)


def test_to_integer_rejects_decimals(spark):
    assert_cases(
        spark,
        numbers.to_integer,
        "string",
        {" -5 ": -5, "12.0": None, "": None, "9" * 20: None},
    )


def test_to_number_rejects_java_specific_formats(spark):
    invalid = dict.fromkeys(
        ["1d", "2f", "NaN", "Infinity", "0x10", "3.4K", "1,204", ".", "", None]
    )
    valid = {"2e3": 2000.0, " -1.5\n": -1.5, "007": 7.0, ".5": 0.5, "5.": 5.0}
    assert_cases(spark, numbers.to_number, "string", valid | invalid)


def test_valid_count_accepts_only_digits(spark):
    invalid = dict.fromkeys(["1" * 16, "12\n", " 12", "-1", "+1", "1.0", "", None])
    assert_cases(
        spark, numbers.valid_count, "string", {"007": 7, "9" * 15: 10**15 - 1} | invalid
    )


def test_first_number_stops_at_non_digit(spark):
    cases = {
        "100.9 m²": 100.0,
        "1 200 m²": 1.0,
        "m2: 80": 2.0,
        "١٢٠ m²": None,
        "on request": None,
    }
    assert_cases(spark, numbers.first_number, "string", cases)


def test_to_whole_truncates_toward_zero(spark):
    values = [1999.9, -3.9, 2147483647.5, 3e10, NAN, INF, None]
    expected = [1999, -3, 2**31 - 1, None, None, None, None]
    assert evaluate(spark, numbers.to_whole, "double", values) == expected


def test_division_by_zero_returns_null(spark):
    pairs_df = create_df(
        spark, "a double, b double", [(6.0, 3.0), (6.0, 0.0), (6.0, -3.0), (None, 3.0)]
    )
    a, b = col("a"), col("b")
    result = pairs_df.select(
        numbers.safe_divide(a, b), numbers.unit_price(a, b)
    ).collect()
    assert result == [(2.0, 2.0), (None, None), (-2.0, None), (None, None)]


def test_log_bucket_preserves_sort_order(spark):
    values = [
        -INF,
        -1e308,
        -2.0,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        1e-9,
        1.0,
        1.01,
        1e308,
        INF,
    ]
    buckets = evaluate(
        spark, lambda value: numbers.log_bucket(value, 2**10), "double", values
    )
    assert buckets == sorted(set(buckets))


def test_category_label_requires_exact_string_match(spark):
    unknown = dict.fromkeys(["99", "010", "10 ", "", None])
    assert_cases(
        spark, labels.category_label, "string", labels.CATEGORY_LABELS | unknown
    )
    assert (len(labels.CATEGORY_LABELS), len(set(labels.CATEGORY_LABELS.values()))) == (
        32,
        31,
    )


def test_fill_null_replaces_only_nulls(spark):
    assert_cases(
        spark,
        lambda value: labels.fill_null(value, "N/A"),
        "string",
        {None: "N/A", "": ""},
    )


def test_days_and_hours_use_utc(spark):
    timestamps = [
        utc(2025, 3, 2, 23, 59, 59, 999999),
        utc(2025, 3, 3),
        utc(1969, 12, 31, 23, 30),
    ]
    days = [date(2025, 3, 2), date(2025, 3, 3), date(1969, 12, 31)]
    assert evaluate(spark, times.utc_day, "timestamp", timestamps) == days
    assert evaluate(spark, times.utc_hour, "timestamp", timestamps) == [23, 0, 23]
    mondays = [date(2025, 2, 24), date(2025, 3, 3), date(1969, 12, 29)]
    assert evaluate(spark, times.week_start, "date", days) == mondays


def test_timestamps_round_trip_across_dst_transitions(spark):
    formatted = ["2025-03-09 02:30:00", "2025-11-02 04:45:00", "1969-12-31 23:59:59"]
    timestamps = [datetime.fromisoformat(f"{value}Z") for value in formatted]
    with_microseconds = [
        timestamp.replace(microsecond=999999) for timestamp in timestamps
    ]
    assert (
        evaluate(spark, times.format_time, "timestamp", with_microseconds) == formatted
    )
    assert evaluate(spark, times.parse_time, "string", formatted) == timestamps


def test_invalid_and_malformed_timestamps_parse_to_null(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 08:15:60",
        "2025-03-01",
        "",
    ]
    assert_cases(
        spark,
        times.parse_time,
        "string",
        dict.fromkeys([*invalid, "2025-03-01 08:15:00\n"]),
    )
    cases = {
        "2025-03-01T08:15:00.999Z": utc(2025, 3, 1, 8, 15),
        "2025-03-01T08:15:00": None,
    }
    assert_cases(spark, times.parse_iso_time, "string", cases)


def test_words_extracts_unicode_alphanumeric_tokens(spark):
    cases = {
        "Ünï-CODE x_y 42m² 猫😀Мир": ["ünï", "code", "x", "y", "42m", "猫", "мир"],
        "?!": [],
    }
    assert_cases(spark, text.words, "string", cases)


def test_hashtags_are_deduplicated_case_insensitively(spark):
    assert_cases(
        spark,
        text.hashtags,
        "string",
        {"#Fun #fun a#ÉTÉ_25! # ##x": ["fun", "été_25", "x"]},
    )


def test_linked_videos_extracts_concatenated_links(spark):
    link = text.VIDEO_LINK_PREFIX
    cases = {
        f"{link}a-B?t=1 {link}a-B {link}": ["a-B"],
        f"{link}x{link}y": ["xhttps", "y"],
    }
    assert_cases(spark, text.linked_videos, "string", cases)


def test_clean_post_text_strips_retweet_prefix_html_entities_and_urls(spark):
    post_df = create_df(
        spark, "text string", [("RT @me_2: cats &amp; dogs https://x.example/a ok",)]
    )
    assert rows(post_df.select(text.words(text.clean_post_text(col("text"))))) == [
        (["cats", "dogs", "ok"],)
    ]
