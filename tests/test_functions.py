import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.functions import dates, numeric, text, vectors
from halfstar.storage.scratch import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_nearest_day_rounds_at_noon_before_and_after_epoch(apply):
    days = apply(dates.nearest_day, "long", [43199, 43200, -43200, -43201, None])
    assert days == [
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(1970, 1, 1),
        date(1969, 12, 31),
        None,
    ]


def test_utc_datetime_ignores_session_time_zone(apply):
    timestamps = apply(dates.utc_datetime, "long", [-1, 1_600_000_000, None])
    assert timestamps == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2020, 9, 13, 12, 26, 40),
        None,
    ]


def test_out_of_range_timestamps_return_null(apply):
    for column_fn in (dates.nearest_day, dates.utc_datetime):
        assert apply(column_fn, "long", [2**63 - 1, -(2**63)]) == [None, None]


def test_split_fixed_pads_and_keeps_remainder(apply):
    lines = ["2::Short", "3::T::A::B", "", '1::"Q": two:::x']
    assert apply(
        lambda line: F.array(text.split_fixed(line, "::", 3)), "string", lines
    ) == [
        ["2", "Short", ""],
        ["3", "T", "A::B"],
        ["", "", ""],
        ["1", '"Q": two', ":x"],
    ]


def test_only_one_carriage_return_is_dropped(apply):
    lines = ["a\r", "a\r\r", "\ra", "é\r", ""]
    assert apply(text.drop_carriage_return, "string", lines) == [
        "a",
        "a\r",
        "\ra",
        "é",
        "",
    ]


def test_integers_are_parsed_strictly(apply):
    valid = {"7": 7, " -007 ": -7, "9" * 18: 10**18 - 1}
    invalid = ["", "x", "+7", "7.0", "\t7", "7\n", "- 7", "１２", "9" * 19]
    assert apply(text.parse_integer, "string", valid) == list(valid.values())
    assert apply(text.parse_integer, "string", invalid) == [None] * len(invalid)


def test_decimals_are_parsed_strictly(apply):
    valid = {"3": 3.0, " -0.25 ": -0.25}
    invalid = ["3.", ".5", "3,5", "1e3", "NaN", "Infinity", "3d"]
    assert apply(text.parse_decimal, "string", valid) == list(valid.values())
    assert apply(text.parse_decimal, "string", invalid) == [None] * len(invalid)


def test_only_ascii_letters_are_lower_cased(apply):
    assert apply(text.ascii_lower, "string", ["ÉLAN Vital"]) == ["Élan vital"]


def test_is_finite_is_false_for_nan_and_infinity(apply):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf]
    assert apply(numeric.is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_log_frequency_of_100_ratings_is_one_half(apply):
    assert apply(numeric.log_frequency, "long", [1, 100]) == pytest.approx([0, 0.5])


def test_rmse_is_null_if_any_error_is_null(apply):
    assert apply(numeric.rmse, "double", [3.0, -4.0]) == pytest.approx(
        [math.sqrt(12.5)]
    )
    assert apply(numeric.rmse, "double", [3.0, None]) == [None]


def test_correlation_with_constant_is_null(spark):
    df = create_local_df(
        spark, [(0.1, float(y)) for y in range(50)], "x double, y double"
    )
    assert df.select(numeric.pearson("x", "y"), numeric.pearson("y", "y")).first() == (
        None,
        pytest.approx(1),
    )


def test_numeric_grid_includes_endpoint():
    grid = numeric.numeric_grid(0, 10, 0.25)
    assert (len(grid), grid[1], grid[-1]) == (41, 0.25, 10)
    assert len(numeric.numeric_grid(0, 0.3, 0.1)) == 4


def test_vector_arithmetic_matches_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5, 3))
    weights = rng.normal(size=(3, 2))
    df = create_local_df(spark, [(row,) for row in matrix], "v array<double>")
    np.testing.assert_allclose(
        vectors.gram_matrix(df.repartition(9), "v", 3), matrix.T @ matrix
    )
    products = df.select(
        vectors.multiply_by_matrix("v", weights), vectors.dot("v", "v", 3)
    ).collect()
    np.testing.assert_allclose([row[0] for row in products], matrix @ weights)
    np.testing.assert_allclose([row[1] for row in products], (matrix**2).sum(axis=1))
