"""Table-driven tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from seqlytics.functions import arrays, numeric, parsing, rules, text, times, urls
from seqlytics.ml.classifiers import signed_log
from tests.support import same, table

CASES = {
    "time": (
        parsing.parse_time,
        "string",
        {
            "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "2019-02-29 10:00:00": None,
            "2019-2-01 10:00:00": None,
            "2019-02-01 10:00:00\n": None,
        },
    ),
    "date": (
        parsing.parse_date,
        "string",
        {"2020-02-29": date(2020, 2, 29), "2020-02": None, None: None},
    ),
    "digits": (
        parsing.parse_digits,
        "string",
        {"007": 7, "-7": None, "": None, "٣": None, "9" * 30: None},
    ),
    "decimal": (
        parsing.parse_decimal,
        "string",
        {"2.0": 2.0, "-1": -1.0, "1e3": None, "NaN": None, "2d": None, "9" * 400: None},
    ),
    "json_number": (
        lambda value: parsing.json_number(
            parsing.parse_json_document(value, "a: variant"), "a"
        ),
        "string",
        {
            '{"a": 1e3}': 1000.0,
            '{"a": "2.5"}': 2.5,
            '{"a": "1e3"}': None,
            '{"a": true}': None,
            '{"a": 1': None,
            '{"a": 1}x': None,
            '{"a": 5},{"x": 1}': None,
            '{"a": 6}] junk': None,
            '{"a": 6}]} junk': None,
            '{"a": 7, "x": 1, "x": 2}': 7.0,
            '{"x": {"y": 1, "y": 2}, "a": "1e3"}': None,
            '{"x": 1, "x": 2, "a": 8} junk': None,
            '{"x": 1, "x": oops, "a": 9}': None,
            '{"a": 1e999}': None,
        },
    ),
    "file_marks": (parsing.strip_file_marks, "string", {'\ufeff" 12 "': "12"}),
    "finite": (
        numeric.finite,
        "double",
        {1.5: 1.5, float("nan"): None, float("-inf"): None},
    ),
    "over_zero": (
        lambda value: numeric.ratio_or_sentinel(value, F.lit(0), 99999),
        "int",
        {5: 99999.0, 0: None},
    ),
    "signed_log": (
        signed_log,
        "bigint",
        {0: 0.0, 3: math.log(4), -(2**63): -63 * math.log(2)},
    ),
    "half_even": (
        lambda value: numeric.divide_half_even(value, 10),
        "bigint",
        {5: 0, 15: 2, 25: 2, 26: 3, 14: 1},
    ),
    "days_between": (
        lambda value: times.days_between(
            F.lit("2020-01-02").cast("timestamp_ntz"), value
        ),
        "timestamp_ntz",
        {
            datetime(2020, 1, 2, 23, 59, 59): 0,
            datetime(2020, 1, 3): 1,
            datetime(2020, 1, 1, 23, 59, 59, 750_000): -1,
        },
    ),
    "local_time": (
        lambda value: times.from_epoch(value, 8),
        "bigint",
        {0: datetime(1970, 1, 1, 8), 1583605800: datetime(2020, 3, 8, 2, 30)},
    ),
    "keyword_class": (
        lambda value: rules.keyword_class(
            [value], {"shop": ["mart", "mall"], "rail": ["metro"]}, "other"
        ),
        "string",
        {"metro mall": "shop", "metro": "rail", "Mart": "other", None: "other"},
    ),
    "range_label": (
        lambda value: rules.range_label(value, {10: "low", 20: "mid"}, "high"),
        "int",
        {10: "low", 11: "mid", 21: "high", None: None},
    ),
    "pad_left": (
        lambda value: arrays.pad_left(value, 4, F.lit(0)),
        "array<int>",
        {(): [0] * 4, (1, 2): [0, 0, 1, 2], (1, 2, 3, 4, 5, 6): [3, 4, 5, 6]},
    ),
    "one_hot_rows": (
        lambda value: arrays.one_hot_rows(value, 3),
        "array<int>",
        {(2, 0): [[0, 0, 1], [1, 0, 0]]},
    ),
    "polynomial": (
        lambda value: F.array(*arrays.polynomial_terms([value[0], value[1]])),
        "array<int>",
        {(2, 3): [1, 2, 3, 4, 6, 9]},
    ),
    "plain_english": (
        text.plain_english,
        "string",
        {
            "Won't it's": "will not it is",
            "What's  hot? Don't - can't!": "what is hot do not cannot",
        },
    ),
    "words": (text.words, "string", {"A café, R2D2 中文": ["café", "中文"], None: []}),
    "sentences": (
        text.sentences,
        "string",
        {"One. Two? ! 三。": ["One. Two", "三"], "": []},
    ),
    "substring_count": (
        lambda value: text.substring_count(F.lit("aaa abab"), value),
        "string",
        {"aa": 1, "ab": 2, "": 0},
    ),
    "url_path": (
        urls.url_path,
        "string",
        {
            "https://a.example/%E4%B8%AD+x/100%?q=1#top": "/中+x/100%",
            "https://a.example": "",
        },
    ),
    "url_parameter": (
        lambda value: urls.url_parameter(value, "q"),
        "string",
        {"/s?aq=1&q=a+b%26c&q=2": "a b&c", "/s#?q=1": ""},
    ),
    "article_url": (
        urls.canonical_article_url,
        "string",
        {"https://a.example/m/x?ID=1&utm_source=y": "https://a.example/x?id=1"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, data_type, expected = CASES[name]
    input_df = table(
        spark, f"value {data_type}", ({"value": value} for value in expected)
    )
    actual = [
        result for (result,) in input_df.select(expression(F.col("value"))).collect()
    ]
    assert same(actual, list(expected.values())), actual
