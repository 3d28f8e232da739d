"""Tests for prediction intervals, pricing labels and the jobs that publish them."""

import logging
import math

import numpy as np
import pytest

from forecourt.errors import DataCheckError
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.signals import conformal, opportunities
from forecourt.sources.schemas import POSTING_DATE, SCORED_LISTING
from tests.made_up import ad, at, write


def scores(spark, rows):
    return create_local_dataframe(spark, "price double, prediction double", rows)


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str, str]:
    """Return paths to scores, calibration data (half-width 1,000) and dates; IDs 4-6 are invalid."""
    predictions = zip(
        (1, 2, 3, 4, 4, 5, 6), (14_000.0, 11_000.0, 6_000.0, 1.0, 1.0, 1.0, None)
    )
    scored_rows = [
        ad(listing_id, prediction=prediction) for listing_id, prediction in predictions
    ]
    date_rows = [{"id": i, "posting_date": at(i)} for i in (1, 2, 3, 4, 6)]
    return (
        write(tmp_path / "scored.parquet", scored_rows, SCORED_LISTING),
        write(
            tmp_path / "calibration.parquet",
            [ad(0, prediction=9_000.0)],
            SCORED_LISTING,
        ),
        write(tmp_path / "dates.parquet", date_rows, POSTING_DATE),
    )


@pytest.fixture
def labelled(spark, inputs):
    scored_df, calibration_df, dates_df = map(spark.read.parquet, inputs)
    matched_df = opportunities.match_dates(scored_df, dates_df)
    return opportunities.label_matched(matched_df, conformal.calibrate(calibration_df))


@pytest.mark.parametrize("size", [1, 5, 9, 10, 19, 20, 99, 100])
def test_half_widths_match_numpy_higher_quantiles(spark, size):
    residuals = [100.0 * (i // 2) + i % 3 for i in range(size)]
    calibration = conformal.calibrate(
        scores(spark, [(0.0, value) for value in residuals])
    )
    probs = [
        min(math.ceil((size + 1) * level / 100) / size, 1) for level in conformal.LEVELS
    ]
    assert (
        calibration.quantiles == np.quantile(residuals, probs, method="higher").tolist()
    )


@pytest.mark.parametrize(
    "calibrate", [conformal.calibrate, conformal.calibrate_approximately]
)
def test_calibration_requires_valid_level_and_at_least_one_valid_row(spark, calibrate):
    for level in (0, 100):
        with pytest.raises(ValueError, match="strictly between"):
            calibrate(scores(spark, [(1.0, 2.0)]), [level])
    with pytest.raises(DataCheckError, match="No calibration row"):
        calibrate(scores(spark, [(None, 1.0), (1.0, math.inf)]))


def test_strict_calibration_rejects_missing_residuals(spark):
    with pytest.raises(DataCheckError, match="1 calibration rows have no residual"):
        conformal.calibrate(scores(spark, [(1.0, 2.0), (1.0, math.nan)]), strict=True)


def test_interval_bounds_are_inclusive_and_only_lower_bound_is_clamped(spark):
    rows = [
        (9_000.0, 10_000.0),
        (11_000.0, 10_000.0),
        (8_000.0, 10_000.0),
        (450.0, -700.0),
    ]
    df = opportunities.with_labels(
        conformal.with_intervals(scores(spark, rows), {90: 1_000.0})
    )
    assert project(
        df, "lower_90", "upper_90", "relative_opportunity_gap_90"
    ).collect() == [
        (9_000.0, 11_000.0, 0.0),
        (9_000.0, 11_000.0, 0.0),
        (9_000.0, 11_000.0, 0.1),
        (500.0, 300.0, 0.1),
    ]


def test_intervals_reject_invalid_half_width_or_floor(spark):
    for half_width, floor in ((-1.0, 500.0), (math.nan, 500.0), (1.0, -1.0)):
        with pytest.raises(ValueError, match="negative"):
            conformal.with_intervals(scores(spark, []), {90: half_width}, floor)
