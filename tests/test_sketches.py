"""Tests that approximate queries match exact results within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from forecourt.operators.frames import project
from forecourt.signals.conformal import calibrate_approximately


@pytest.fixture(params=["data_dir", "hostile_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_near_quantile(
    values: pd.Series, estimate: float, prob: float, rank_error: float
) -> bool:
    fraction_below = (values < estimate).mean()
    fraction_above = (values > estimate).mean()
    return (
        fraction_below <= prob + rank_error and fraction_above <= 1 - prob + rank_error
    )


@pytest.mark.parametrize("size", [1, 9, 499, 1_000, 300_000])
def test_approximate_half_widths_never_underestimate(spark, size):
    # The residuals are a permutation of 1..size, so each equals its own rank.
    scores_df = project(
        spark.range(size), price=f"double(id * 7919 % {size} + 1)", prediction="0D"
    )
    calibration = calibrate_approximately(scores_df)
    for level, rank, quantile in zip(
        calibration.levels, calibration.ranks, calibration.quantiles
    ):
        assert rank == min(size, math.ceil((size + 1) * level / 100) + 1)
        assert rank <= quantile <= rank + math.ceil(0.002 * size)
