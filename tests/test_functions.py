import math
from datetime import UTC, date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyframe.functions import aggregates
from tallyframe.functions.columns import (
    any_of,
    clip,
    log_loss,
    map_lookup,
    as_double,
    is_in,
    round_half_even,
    to_utc_date,
)
from tallyframe.functions.hashing import row_fingerprint, uniform
from tallyframe.functions.tails import (
    chi_square_p_value,
    f_test_p_value,
    student_t_p_value,
)
from tallyframe.runtime import create_local_df


def evaluate(spark, expression, values, data_type="double"):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_predicates_are_false_for_missing_values(spark):
    out_of_range = any_of([as_double("x") > 1, as_double("x") < 0])
    assert evaluate(spark, out_of_range, [2.0, 0.5, None, math.nan]) == [
        True,
        False,
        False,
        False,
    ]
    assert evaluate(
        spark, is_in(col("x"), ["full"]), ["full", "Full", None], "string"
    ) == [True, False, False]


def test_clip_preserves_nulls(spark):
    assert evaluate(
        spark, clip(col("x"), lit(0.0), lit(1.0)), [-1.0, 0.5, 2.0, None]
    ) == [0.0, 0.5, 1.0, None]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 1.015, 0.135, -0.125, 2.675]
    assert (
        evaluate(spark, round_half_even(col("x")), values)
        == np.round(values, 2).tolist()
    )


def test_map_lookup_returns_null_for_unknown_keys(spark):
    assert evaluate(
        spark, map_lookup(col("x"), {"a": "A"}), ["a", "b", None], "string"
    ) == ["A", None, None]


def test_log_loss_does_not_overflow(spark):
    assert evaluate(spark, log_loss(col("x")), [0.0, 1000.0, -1000.0]) == pytest.approx(
        [math.log(2), 0, 1000]
    )


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2024, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
        None,
    ]
    assert evaluate(spark, to_utc_date(col("x")), timestamps, "timestamp") == [
        date(2024, 1, 1),
        date(1969, 12, 31),
        None,
    ]


def test_row_fingerprint_cardinality_matches_distinct_row_count(spark):
    rows = product([None, 0.0, -0.0, 1.0], [None, 1.0], [None, "", "a"], ["", "a"])
    df = create_local_df(spark, rows, "a double, b double, `c.d` string, `e``f` string")
    assert (
        df.select(row_fingerprint(df.columns)).distinct().count()
        == df.distinct().count()
        == 36
    )


def test_uniform_covers_unit_interval_and_depends_on_seed(spark):
    draws = (
        spark.range(20_000)
        .select(uniform(["id"], 1).alias("a"), uniform(["id"], 2).alias("b"))
        .toPandas()
    )
    assert np.histogram(draws.a, bins=10, range=(0, 1))[0] == pytest.approx(
        [2000] * 10, rel=0.1
    )
    assert abs(draws.a.corr(draws.b)) < 0.03


def test_constant_column_has_zero_stddev_and_skewness_across_partitions(spark):
    constant = lit(0.1) + col("id") * 0
    agg_exprs = [
        aggregates.mean(constant),
        aggregates.deviation(constant),
        aggregates.skewness(constant),
    ]
    assert tuple(spark.range(0, 1001, 1, 7).agg(*agg_exprs).first()) == (0.1, 0.0, 0.0)


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1.0, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2.0, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e13, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_t_p_value_matches_closed_forms(spark, dof, closed_form):
    statistics = [0.0, 0.01, -1.5, 6.0]
    actual = evaluate(spark, student_t_p_value(col("x"), lit(dof)), statistics)
    assert actual == pytest.approx([closed_form(t) for t in statistics], rel=1e-9)


def test_student_t_p_value_is_continuous_at_approximation_threshold(spark):
    below, above = evaluate(
        spark, student_t_p_value(lit(2.5), col("x")), [1e7, 1e7 + 1]
    )
    assert below == pytest.approx(above, rel=1e-8)


def test_f_test_p_value_is_continuous_at_approximation_threshold(spark):
    below, above = evaluate(
        spark, f_test_p_value(lit(2.5), lit(3.0), col("x")), [1e7, 1e7 + 1]
    )
    assert below == pytest.approx(above, rel=1e-5)


def test_chi_square_p_value_matches_closed_form_and_rounds_tiny_values_to_zero(spark):
    *actual, null_result = evaluate(
        spark, chi_square_p_value(col("x"), lit(2)), [0.0, 3.0, 50.0, 60.0, 1e12, None]
    )
    assert actual == pytest.approx(
        [1.0, math.exp(-1.5), math.exp(-25), 0.0, 0.0], rel=1e-12, abs=0
    )
    assert null_result is None
