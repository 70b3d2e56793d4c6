import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from fraudlens.functions.classification import predicted_class
from fraudlens.functions.numeric import finite_or_zero, is_finite, ratio_or_zero
from fraudlens.functions.statistics import chi_square_tail, mcnemar_statistic
from fraudlens.functions.timestamps import epoch_micros, from_epoch_micros, period_start
from tests.support import INF, NAN, as_tuples, create_df


def test_nan_and_infinity_are_not_finite(spark):
    df = create_df(spark, [(1.5,), (NAN,), (INF,), (-INF,), (None,)], "x double")
    assert (
        as_tuples(df.select(is_finite("x"), finite_or_zero("x")))
        == [(True, 1.5)] + [(False, 0.0)] * 4
    )


def test_ratio_is_zero_for_zero_denominator_or_null_numerator(spark):
    df = create_df(spark, [(1, 4), (1, 0), (None, 2)], "a int, b int")
    assert as_tuples(df.select(ratio_or_zero("a", "b"))) == [(0.25,), (0.0,), (0.0,)]


def test_inclusive_and_exclusive_predictions_differ_only_at_threshold(spark):
    scores_df = create_df(
        spark, [(0.49,), (0.5,), (0.51,), (NAN,), (-1.0,)], "p double"
    )
    predictions_df = scores_df.select(
        predicted_class("p"), predicted_class("p", inclusive=True)
    )
    assert as_tuples(predictions_df) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (None, None),
        (None, None),
    ]


def test_chi_square_tail_preserves_relative_precision(spark):
    statistics = [0.0, 1e-9, 0.5, 3.841, 4.499, 4.5, 10.0, 200.0, 1370.0]
    p_values_df = create_df(
        spark, [(value,) for value in [*statistics, 1400.0]], "s double"
    ).select(chi_square_tail(col("s")))
    expected = [math.erfc(math.sqrt(value / 2)) for value in statistics]
    assert [p_value for (p_value,) in as_tuples(p_values_df)] == pytest.approx(
        [*expected, 0.0], rel=1e-12, abs=0
    )


def test_mcnemar_statistic_is_zero_without_discordant_pairs(spark):
    counts_df = create_df(
        spark, [(0, 0), (3, 3), (10, 2), (4 * 10**9, 0)], "b bigint, c bigint"
    )
    statistics = [
        value
        for (value,) in as_tuples(
            counts_df.select(mcnemar_statistic(col("b"), col("c")))
        )
    ]
    assert statistics == pytest.approx([0.0, 1 / 6, 49 / 12, 4e9 - 2])


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ],
    ids=["skipped by summer time", "repeated by summer time", "before the epoch"],
)
def test_timestamp_functions_ignore_session_time_zone(spark, moment):
    df = create_df(spark, [(moment,)], "t timestamp_ntz")
    converted_df = df.select(
        from_epoch_micros(epoch_micros("t")), period_start("t", timedelta(hours=1))
    )
    assert as_tuples(converted_df) == [
        (moment, moment.replace(minute=0, second=0, microsecond=0))
    ]
