"""Edge cases for scalar SQL expressions."""

import math
from datetime import UTC, date, datetime

import pytest

from forecourt.functions import numbers, text, times
from forecourt.functions.bands import Bands
from forecourt.functions.sql import literal
from forecourt.listings.bands import BASELINE_PRICE, SEGMENT_PRICE
from forecourt.operators.frames import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression for each given value of column ``x``."""

    def run(expression, values, data_type="string"):
        df = create_local_dataframe(spark, f"x {data_type}", zip(values)).selectExpr(
            expression
        )
        return [result for (result,) in df.collect()]

    return run


def test_literals_round_trip(spark):
    values = [
        "it's \\ ${x} \n",
        "",
        0.1,
        -1e-300,
        math.inf,
        2**40,
        True,
        date(2021, 1, 2),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_normalise_trims_unicode_whitespace(evaluate):
    values = ["\t\u00a0 Élan GT\u2003\n", "\u3000", "a\u00a0b", "\u200bx", None]
    assert evaluate(text.normalise("x"), values) == [
        "élan gt",
        "",
        "a\u00a0b",
        "\u200bx",
        None,
    ]


def test_vin_validation_rejects_short_and_placeholder_values(evaluate):
    # Synthetic VINs.
    values = [" q0000000000000001\t", "0" * 17, "xX" * 8 + "x", "Q1", ""]
    is_valid = text.is_valid_vin(text.canonical_vin("x"))
    assert evaluate(is_valid, values) == [True, False, False, False, False]


def test_phrases_match_at_end_of_long_text(evaluate):
    values = ["word " * 20_000 + "SHUTDOWN\u00a0\n payments", "downpayment", None]
    assert evaluate(text.contains_any_phrase("x", ["down payment"]), values) == [
        True,
        False,
        None,
    ]


def test_parse_posting_time_applies_utc_offset(evaluate):
    values = [
        "2021-01-09T08:30:00-0500",
        "2021-01-09T19:00:00+05:30",
        "2021-01-09T13:30:00Z",
    ]
    seconds = datetime(2021, 1, 9, 13, 30, tzinfo=UTC).timestamp()
    assert (
        evaluate(f"unix_seconds({times.parse_posting_time('x')})", values)
        == [seconds] * 3
    )


def test_parse_posting_time_returns_null_for_invalid_formats_and_dates(evaluate):
    values = [
        *(
            "2021-01-09T08:30:00",
            "2021-01-09 08:30:00Z",
            "2021-01-09T08:30:00.5Z",
            "2021-01-2",
        ),
        *(
            " 2021-01-09T08:30:00Z",
            "2021-01-09T08:30:00Z\n",
            "2021-01-09T08:30:00-05",
            "",
        ),
        *("2021-02-29T08:30:00Z", "2021-01-09T24:00:00Z", "2021-01-09T08:30:60Z"),
        *("0000-01-01T00:00:00Z", "2021-01-09T08:30:00+0560", None),
    ]
    assert set(evaluate(times.parse_posting_time("x"), values)) == {None}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_day, [date(2021, 1, 3), date(1969, 12, 31)]),
        (times.utc_week_start, [date(2020, 12, 28), date(1969, 12, 29)]),
        (times.utc_weekday_name, ["sunday", "wednesday"]),
        (
            times.utc_clock,
            [datetime(2021, 1, 3, 23, 59, 59), datetime(1969, 12, 31, 23)],
        ),
    ],
)
def test_calendar_fields_use_utc(evaluate, function, expected):
    values = ["2021-01-04T00:59:59+0100", "1969-12-31T23:00:00Z"]
    assert evaluate(function(times.parse_posting_time("x")), values) == expected


def test_bands_respect_edge_inclusivity(evaluate):
    values = [-1.0, 5_000.0, 50_000.0, 50_000.5, math.nan, math.inf, None]
    right_closed = ["Under $5k", "Under $5k", "$35k-$50k", "$50k+", None, None, None]
    left_closed = ["Under $5k", "$5k-$10k", "$50k+", "$50k+", None, None, None]
    assert evaluate(BASELINE_PRICE.label("x"), values, "double") == right_closed
    assert evaluate(SEGMENT_PRICE.label("x"), values, "double") == left_closed


def test_bands_require_increasing_edges():
    with pytest.raises(ValueError, match="rising"):
        Bands((2, 1), ("a", "b", "c"), edge_goes_below=True)


def test_magnitude_buckets_are_non_decreasing(evaluate):
    values = [
        -math.inf,
        -1e300,
        -2.5,
        -1e-300,
        0.0,
        1e-300,
        0.5,
        1e4,
        1e4 + 1e-9,
        1e300,
        math.inf,
    ]
    buckets = evaluate(numbers.magnitude_bucket("x"), values, "double")
    assert buckets == sorted(buckets)


def test_antipodal_distance_is_half_earth_circumference(evaluate):
    distance = numbers.great_circle_km("x", "10", "-x", "-170")
    expected = pytest.approx(math.pi * numbers.EARTH_RADIUS_KM)
    assert (
        evaluate(distance, [float(lat) for lat in range(90)], "double")
        == [expected] * 90
    )
