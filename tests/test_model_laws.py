"""Quality checks for boosted models with production settings on about 70,000 training rows."""

import pytest

from forecourt.functions.text import contains_any_phrase
from forecourt.listings.features import MODEL_SOURCE_COLUMNS
from forecourt.operators.frames import project
from forecourt.plans.inputs import materialize_splits
from forecourt.plans.preparation import read_splits
from forecourt.signals.evidence import CAUTION_PHRASES
from forecourt.signals.ranges import PriceRangeModel


@pytest.fixture(scope="module")
def splits_path(spark, large_dir) -> str:
    return materialize_splits(
        spark, large_dir, (*MODEL_SOURCE_COLUMNS, "description", "vin")
    )


def test_prediction_intervals_meet_coverage_and_widen_with_price(spark, splits_path):
    splits = read_splits(spark, splits_path)
    intervals_df = PriceRangeModel.fit(splits.train, splits.calibration).transform(
        splits.test
    )
    coverage_expr = "avg(int(price BETWEEN lower_90 AND upper_90))"
    coverage, width_corr = project(
        intervals_df, coverage_expr, "corr(prediction, upper_90 - lower_90)"
    ).first()
    assert 0.85 < coverage < 0.94 and width_corr > 0.5
