import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyframe.operators.quantiles import column_quantiles, group_quantiles
from tallyframe.runtime import create_local_df
from tests.support import assert_rows_equal

QUANTILE_PROBABILITIES = {
    "low": 0.0,
    "q1": 0.25,
    "third": 1 / 3,
    "median": 0.5,
    "far": 0.999,
    "high": 1.0,
}


def test_column_quantiles_are_exact_for_edge_case_distributions(spark):
    rng, n = np.random.default_rng(1), 6000
    columns = {
        "normal": rng.normal(size=n),
        "all magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "far.from.zero": 1e12 + rng.random(n),
        "neighbouring_doubles": 1 + rng.integers(0, 50, n) * 2.0**-52,
        "subnormal": rng.integers(-50, 50, n) * 5e-324,
        "one_hot_value": np.where(rng.random(n) < 0.4, 0.5, rng.random(n)),
        "half_missing": np.where(rng.random(n) < 0.5, np.nan, rng.exponential(size=n)),
        "constant": np.full(n, 0.1),
        "whole_numbers": rng.integers(-(10**9), 10**9, n),
    }
    actual = column_quantiles(
        spark.createDataFrame(pa.table(columns)).repartition(5),
        list(columns),
        QUANTILE_PROBABILITIES,
    )
    for name, values in columns.items():
        expected = np.nanquantile(values, list(QUANTILE_PROBABILITIES.values()))
        assert list(actual[name].values()) == pytest.approx(
            expected, rel=1e-15, abs=0
        ), name


def test_quantiles_are_exact_when_oversized_buckets_are_split(spark):
    rng, n = np.random.default_rng(8), 100_000
    values = np.concatenate(
        [1 + rng.integers(0, 2**bits, n) * 2.0**-52 for bits in (4, 20, 39)]
    )
    df = spark.createDataFrame(pa.table({"value": values}))
    expected = np.quantile(values, list(QUANTILE_PROBABILITIES.values()))
    assert (
        list(column_quantiles(df, ["value"], QUANTILE_PROBABILITIES)["value"].values())
        == expected.tolist()
    )
    assert_rows_equal(
        group_quantiles(
            df.selectExpr("0 AS key", "value"), ["key"], QUANTILE_PROBABILITIES
        ),
        [(0, *expected)],
        rel=0,
        abs_=0,
    )


def test_quartiles_interpolate_and_skip_missing_values(spark):
    rows = [
        (1, None, 7.0),
        (2, None, None),
        (3, math.nan, None),
        (10, None, None),
        (None, None, None),
    ]
    actual = column_quantiles(
        create_local_df(spark, rows, "x long, none double, one double"),
        ["x", "none", "one"],
    )
    assert [list(quartiles.values()) for quartiles in actual.values()] == [
        [1.75, 2.5, 4.75],
        [None] * 3,
        [7.0] * 3,
    ]


def test_quantiles_include_infinite_values(spark):
    df = create_local_df(
        spark, [(-math.inf,), (1.0,), (1e300,), (1.7e308,), (math.inf,)], "x double"
    )
    actual = column_quantiles(
        df, ["x"], {"low": 0, "median": 0.5, "q3": 0.75, "high": 1}
    )
    assert list(actual["x"].values()) == [-math.inf, 1e300, 1.7e308, math.inf]


def test_group_quantiles_are_exact_with_skewed_and_null_keys(spark, either_size):
    rng, n = np.random.default_rng(2), 3000
    keys = [
        None if draw < 0.1 else "hot" if draw < 0.5 else str(rng.integers(400))
        for draw in rng.random(n)
    ]
    pdf = pd.DataFrame(
        {
            "key": keys,
            "value": np.where(
                rng.random(n) < 0.7, 1e6 + rng.random(n), rng.normal(size=n)
            ),
        }
    )
    expected = [
        (
            key if isinstance(key, str) else None,
            *np.quantile(values, list(QUANTILE_PROBABILITIES.values())),
        )
        for key, values in pdf.groupby("key", dropna=False)["value"]
    ]
    assert_rows_equal(
        group_quantiles(
            spark.createDataFrame(pa.table(pdf)), ["key"], QUANTILE_PROBABILITIES
        ),
        expected,
        rel=1e-14,
    )


def test_rejects_probability_greater_than_one(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        column_quantiles(spark.range(3), ["id"], {"percent": 50})
