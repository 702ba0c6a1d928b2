"""Tests for column expressions on boundary and missing values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions import aggregates, classes, finance, numeric, parsing, text
from tests.helpers import INF, NAN, make_df, to_sorted_tuples

CASES = {
    "finite": (
        numeric.finite,
        "double",
        [(1.5, 1.5), (NAN, None), (INF, None), (-INF, None), (None, None)],
    ),
    "clamp": (
        lambda value: numeric.clamp(value, -10.0, 10.0),
        "double",
        [(-11.0, -10.0), (3.0, 3.0), (55.0, 10.0), (None, None)],
    ),
    "whole_number": (
        numeric.whole_number,
        "double",
        [
            (1.9, 1),
            (-1.9, -1),
            (-(2.0**63), -(2**63)),
            (2.0**63, None),
            (NAN, None),
            (INF, None),
        ],
    ),
    "relative_change": (
        numeric.relative_change,
        "double double",
        [(3.0, 2.0, 0.5), (3.0, 0.0, None)],
    ),
    "parse_decimal": (
        parsing.parse_decimal,
        "string",
        [("4.10", 4.1), ("-.5", -0.5), ("1e2", 100.0), (" 7 ", 7.0)]
        + [
            (invalid, None)
            for invalid in (
                ".",
                "",
                "4,10",
                "NaN",
                "Infinity",
                "1.5d",
                "0x1p3",
                "1e999",
                None,
            )
        ],
    ),
    "parse_integer": (
        parsing.parse_integer,
        "string",
        [("-12", -12), ("1.5", None), (str(2**63), None)],
    ),
    "parse_date": (
        parsing.parse_date,
        "string",
        [("2024-02-29", date(2024, 2, 29))]
        + [
            (invalid, None)
            for invalid in (
                "2025-02-29",
                "2025-1-5",
                "2025",
                "2025-01-05T",
                "2025-01-05\n",
                "0000-01-01",
            )
        ],
    ),
    "parse_clock_time": (
        parsing.parse_clock_time,
        "string",
        [
            ("2025-06-01T23:30:00-05:00", datetime(2025, 6, 1, 23, 30)),
            ("2025-06-01T10:00:00.1234569Z", datetime(2025, 6, 1, 10, 0, 0, 123456)),
        ]
        + [
            (invalid, None)
            for invalid in (
                "2025-06-01",
                "2025-06-01 10:00:00",
                "2025-06-01T24:00:00",
                "last week",
            )
        ],
    ),
    "parse_json_object": (
        parsing.parse_json_object,
        "string",
        [('{"a": 1, "b": null}', {"a": "1", "b": None}), (" {} ", {})]
        + [
            (invalid, None)
            for invalid in (
                "",
                "null",
                "[{}]",
                "{} x",
                "{}{}",
                "{},{}",
                "{'a': 1}",
                '{"a": "cut',
                None,
            )
        ],
    ),
    "model_text": (
        text.model_text,
        "string string",
        [
            ("T", "D", "T. D"),
            ("T", "", "T"),
            ("T", None, "T"),
            ("T", " ", "T.  "),
            (None, "D", None),
        ]
        + [("📈" * 499, "D", "📈" * 499 + ".")],
    ),
    "tokens": (
        lambda value: text.tokens(value, text.WORD_PATTERN),
        "string",
        [
            ("ACME's Q3-beat", ["acme", "s", "q", "beat"]),
            ("\N{KELVIN SIGN}ing", ["ing"]),
            ("42", []),
        ],
    ),
    "true_range": (
        finance.true_range,
        "double double double",
        [
            (5.0, 4.0, 1.0, 4.0),
            (5.0, None, 7.0, 2.0),
            (4.0, 5.0, None, -1.0),
            (None, None, 3.0, 0.0),
        ],
    ),
    "dollar_index": (finance.dollar_index, "double", [(28.0, 130.0), (None, None)]),
    "market_regime": (
        finance.market_regime,
        "double double",
        [
            (25.0, 0.0, "Neutral"),
            (26.0, None, "Risk-Off"),
            (14.0, -0.6, "Risk-Off"),
            (14.0, -0.5, "Risk-On"),
        ]
        + [(15.0, 0.0, "Neutral"), (14.0, None, "Risk-On"), (None, None, "Neutral")],
    ),
    "iv_rank": (
        finance.iv_rank,
        "double",
        [(0.0, 0.0), (0.35, 84.375), (0.9, 100.0), (None, None)],
    ),
    "gamma_level": (
        finance.gamma_level,
        "double",
        [
            (0.51, "Extreme Long"),
            (0.5, "Long"),
            (0.1, "Neutral"),
            (-0.1, "Neutral"),
            (-0.5, "Short"),
        ]
        + [(-0.51, "Extreme Short")],
    ),
    "gamma_signal": (
        finance.gamma_signal,
        "double double",
        [
            (0.2, 0.8, "Bullish"),
            (0.2, 0.9, "Neutral"),
            (-0.2, 1.2, "Bearish"),
            (-0.2, 1.1, "Neutral"),
        ],
    ),
    "option_gamma": (
        finance.option_gamma,
        "double double double int",
        [(100.0, 100.0, 0.2, 365, 0.01984763), (100.0, 1.0, 0.2, 0, 0.0)],
    ),
    "encode_regime": (
        finance.encode_regime,
        "string",
        [("Risk-On", 1.0), ("Neutral", 0.0), ("risk-on", -1.0), (None, -1.0)],
    ),
    "encode_gamma_signal": (
        finance.encode_gamma_signal,
        "string",
        [("Bullish", 1.0), ("Bearish", -1.0)],
    ),
    "value_at_risk": (
        finance.value_at_risk,
        "double",
        [(0.02, -0.5222713), (-0.01, -0.2611357), (None, None)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    function, input_types, cases = CASES[name]
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(input_types.split())
    )
    df = make_df(spark, schema, [case[:-1] for case in cases])
    results = df.select(function(*map(F.col, df.columns))).collect()
    for (result,), (*inputs, expected) in zip(results, cases, strict=True):
        assert result == (
            pytest.approx(expected) if isinstance(expected, float) else expected
        ), inputs


def test_softmax_respects_class_order_and_is_numerically_stable(spark):
    df = make_df(
        spark,
        "logits array<double>",
        [([math.log(2), 0.0, 0.0],), ([-900.0, 900.0, 900.0],)],
    )
    probabilities = classes.class_probabilities(
        F.col("logits"), ["positive", "negative", "neutral"]
    )
    first, second = (
        df.withColumns(probabilities)
        .select(*classes.PROBABILITIES, classes.most_likely_class())
        .collect()
    )
    assert tuple(first) == pytest.approx((0.25, 0.25, 0.5, "Positive"))
    assert tuple(second) == (0.5, 0.5, 0.0, "Negative")


def test_rejects_unknown_class_labels(spark):
    with pytest.raises(ValueError, match="class order"):
        classes.class_probabilities(F.col("logits"), ["LABEL_0", "LABEL_1", "LABEL_2"])


def test_correlation_and_r2_are_null_for_constant_input(spark):
    rows = (
        [("flat", 0.1, y) for y in (1.0, 2.0, 4.0)]
        + [("line", x, x) for x in (1.0, 2.0)]
        + [("one", 1.0, 1.0)]
    )
    x, y = F.col("x"), F.col("y")
    grouped = make_df(spark, "name string, x double, y double", rows).groupBy("name")
    stats_df = grouped.agg(aggregates.correlation(x, y), aggregates.r2(x, y))
    assert to_sorted_tuples(stats_df) == [
        ("flat", None, None),
        ("line", 1.0, 1.0),
        ("one", None, None),
    ]
