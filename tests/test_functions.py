"""Check column expressions against plain Python reference results."""

import csv
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, corr, struct

from riskloom.functions import clock, csv_fields, draws, geo, numbers, parsing, risk
from riskloom.session import create_small_df

few_examples = settings(max_examples=4, deadline=None, database=None)


@pytest.fixture(scope="module")
def x(spark):
    return col("x")


def evaluate_expression(spark, data_type, values, expression):
    """Load ``values`` into column ``x`` and return the expression's result for each row."""
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_epoch_seconds_round_down_and_ignore_daylight_saving(spark, x):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2019, 3, 10, 2, 30, 0, 999_999),
    ]

    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, clock.to_epoch_seconds(x)
    ) == [-1, 1_552_185_000]


def test_feed_seconds_are_truncated_toward_zero(spark, x):
    seconds = [-1.9, -0.9, 0.9, 3600.0, None, math.nan, 1e300]

    assert evaluate_expression(
        spark, "double", seconds, clock.feed_seconds_to_timestamp(x)
    ) == [
        datetime(2018, 12, 31, 23, 59, 59),
        datetime(2019, 1, 1),
        datetime(2019, 1, 1),
        datetime(2019, 1, 1, 1),
        *[None] * 3,
    ]


def test_out_of_range_feed_hours_become_null(spark, x):
    timestamps = evaluate_expression(
        spark, "int", [-1, 1634, 2**31 - 1], clock.feed_hours_to_timestamp(x)
    )

    assert timestamps == [datetime(2018, 12, 31, 23), datetime(2019, 3, 10, 2), None]


def test_week_starts_on_sunday(spark, x):
    timestamps = [
        datetime(2019, 3, 9, 23),
        datetime(2019, 3, 10, 2),
        datetime(2019, 3, 11),
        None,
    ]
    features = array(*clock.calendar_features(x).values())

    assert evaluate_expression(spark, "timestamp_ntz", timestamps, features) == [
        [23, 7, 1],
        [2, 1, 1],
        [0, 2, 0],
        [None, None, 0],
    ]


@few_examples
@example([1005, -1005, 2675, 5, -5, -1, 8345])
@given(st.lists(st.integers(-(10**12), 10**12), min_size=50))
def test_hundredths_match_decimal_half_up_rounding(spark, x, thousandths):
    values = [number / 1000 for number in thousandths]
    expected = [
        int((Decimal(n) / 10).quantize(Decimal(1), ROUND_HALF_UP)) for n in thousandths
    ]

    assert (
        evaluate_expression(spark, "double", values, numbers.to_int_hundredths(x))
        == expected
    )


def test_integer_division_rounds_down(spark, x):
    values = [-25, -24, -1, 0, 23, 24]

    assert evaluate_expression(spark, "long", values, numbers.floor_div(x, 24)) == [
        v // 24 for v in values
    ]


def test_parses_only_valid_complete_timestamps(spark, x):
    invalid = [
        "2019-02-29 00:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 00:00:60",
        "2019-01-01",
    ]
    invalid += [
        " 2019-01-01 00:00:00",
        "2019-01-01T00:00:00",
        "2019-01-01 00:00:00\n",
        "",
        None,
    ]

    timestamps = evaluate_expression(
        spark, "string", ["2020-02-29 23:59:59", *invalid], parsing.parse_timestamp(x)
    )

    assert timestamps == [datetime(2020, 2, 29, 23, 59, 59), *[None] * len(invalid)]


def test_parses_only_finite_decimal_numbers(spark, x):
    invalid = ["NaN", "Infinity", "1e999", "1d", " 1", "12,50", "$4.10", "0x10", ""]

    values = evaluate_expression(
        spark, "string", ["-1.5e2", "007", *invalid], parsing.parse_number(x)
    )

    assert values == [-150.0, 7.0, *[None] * len(invalid)]


@few_examples
@example([['"' * 20_000, "", "a,b"], [""]])
@given(st.lists(st.lists(st.text('a,"\\ é'), min_size=1), min_size=30))
def test_csv_fields_round_trip(spark, x, records):
    def quote_field(field):
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    lines = [",".join(map(quote_field, fields)) for fields in records]
    parsed = struct(
        csv_fields.has_valid_quoting(x),
        csv_fields.count_fields(x),
        csv_fields.split_fields(x),
    )

    assert [fields or [""] for fields in csv.reader(lines)] == records
    assert [
        list(row.values())
        for row in evaluate_expression(spark, "string", lines, parsed)
    ] == [[True, len(fields), fields] for fields in records]


def test_detects_invalid_quoting(spark, x):
    lines = ['"open', 'in"side', '"a"b', ' "a"', '"a""', 'a,"']

    assert not any(
        evaluate_expression(spark, "string", lines, csv_fields.has_valid_quoting(x))
    )


def test_distances_are_never_nan(spark, x):
    point_pairs = [
        [0, 0, 0, 90],
        [10, 20, 10, 20],
        [40.7, -74, -40.7, 106],
        [0, None, 0, 0],
    ]
    point_pairs = [
        [None if degrees is None else float(degrees) for degrees in pair]
        for pair in point_pairs
    ]
    quarter_circle_km = math.pi * geo.EARTH_RADIUS_KM / 2

    distances = evaluate_expression(
        spark,
        "array<double>",
        point_pairs,
        geo.great_circle_km((x[0], x[1]), (x[2], x[3])),
    )

    assert distances == [
        pytest.approx(quarter_circle_km),
        0.0,
        pytest.approx(2 * quarter_circle_km),
        None,
    ]


def test_outlier_threshold_is_exclusive(spark):
    df = create_small_df(spark, [(50_000.0,), (50_000.01,), (None,)], "amount double")

    assert [flag for (flag,) in df.select(risk.outlier_flag()).collect()] == [0, 1, 0]


def test_poisson_samples_match_expected_distribution(spark):
    poisson_expr = draws.poisson(draws.uniform(["id"], 42, "test"), 5)

    samples = spark.range(50_000).select(poisson_expr).toArrow().column(0).to_numpy()

    assert samples.mean() == pytest.approx(5, abs=0.05)
    assert samples.var() == pytest.approx(5, abs=0.2)
    assert np.mean(samples == 0) == pytest.approx(math.exp(-5), abs=0.002)


def test_uniform_samples_with_different_salts_are_uncorrelated(spark):
    first, second = (draws.uniform(["id"], 42, salt) for salt in ("one", "other"))

    assert abs(spark.range(20_000).agg(corr(first, second)).first()[0]) < 0.03
