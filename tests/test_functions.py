from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from reelmart.functions.parsing import parse_count, parse_seconds, parse_time
from reelmart.functions.text import short_description, tag_set, words
from reelmart.functions.times import request_time, utc_day
from tests.tables import collect_sorted_rows, utc


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_func, values, data_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
        return [
            value
            for _, value in collect_sorted_rows(
                df.select("n", column_func(col("value")))
            )
        ]

    return apply_to_values


def test_parse_count_accepts_up_to_18_ascii_digits(evaluate):
    valid = {"0": 0, "012": 12, "3000000000": 3_000_000_000, "9" * 18: 10**18 - 1}
    invalid = [None, "", "many", "-1", "+1", "1.0", "1e3", " 1", "1\n", "١", "1" * 19]
    assert evaluate(parse_count, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_time_accepts_only_valid_utc_timestamps(evaluate):
    valid = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2023-05-01T00:00:00.5Z": datetime(2023, 5, 1, 0, 0, 0, 500_000),
        "2023-05-01T00:00:00.123456Z": datetime(2023, 5, 1, 0, 0, 0, 123_456),
    }
    invalid = [
        None,
        "2023-02-29T00:00:00Z",
        "2023-13-01T00:00:00Z",
        "2023-05-01T24:00:00Z",
        "2023-05-01T23:59:60Z",
        "2023-05-01T00:00:00",
        "2023-05-01T00:00:00+00:00",
        "2023-05-01T00:00:00.1234567Z",
        "0000-01-01T00:00:00Z",
    ]
    assert evaluate(parse_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_seconds_converts_iso_8601_durations(evaluate):
    valid = {
        "PT1H2M3S": 3723,
        "PT15M": 900,
        "PT45S": 45,
        "P1DT2H": 93600,
        "P0D": 0,
        "P1W": 604800,
    }
    valid["P999999W"] = 999_999 * 604_800
    invalid = [
        None,
        "P",
        "PT",
        "P1DT",
        "P1M",
        "P1Y",
        "PT1.5S",
        "PT1S1M",
        "pt1s",
        "PT1234567S",
    ]
    assert evaluate(parse_seconds, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_descriptions_are_truncated_by_code_point(evaluate):
    assert evaluate(short_description, ["🫖" * 300, "", None]) == ["🫖" * 250, "", None]


def test_datetime_expressions_ignore_session_time_zone(evaluate):
    timestamps = [utc("2023-05-01 23:59:59.999999"), utc("1969-12-31 23:59:59.5"), None]
    assert evaluate(utc_day, timestamps, "timestamp") == [
        date(2023, 5, 1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(request_time, timestamps, "timestamp") == [
        "2023-05-01T23:59:59Z",
        "1969-12-31T23:59:59Z",
        None,
    ]


def test_tags_are_normalized_deduplicated_and_sorted(evaluate):
    tag_lists = [[" B ", "ЧАЙ", "b", None, "", " ", "a"], [], None]
    assert evaluate(tag_set, tag_lists, "array<string>") == [
        ["a", "b", "чай"],
        [],
        None,
    ]


def test_tokenization_preserves_combining_marks_and_digits(evaluate):
    texts = ["Café #2: हिंदी_tea", "!!", None]
    assert evaluate(words, texts) == [["café", "2", "हिंदी", "tea"], [], []]
