"""Distribution drift between the train split and the later splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.functions.numbers import magnitude_bucket
from forecourt.functions.sql import literal
from forecourt.listings.features import CATEGORICAL_INPUTS
from forecourt.listings.splits import (
    CALIBRATION,
    SPLITS,
    TEST,
    Splits,
    count_categories,
)
from forecourt.operators.frames import aggregate, derive, melt, project, stack
from forecourt.operators.ranks import running_totals
from forecourt.sources.scratch import materialize


def compute_category_shift(splits: Splits) -> DataFrame:
    """Compute train and test shares per category, and total variation distance per feature."""
    counts = materialize(count_categories(splits, CATEGORICAL_INPUTS))
    num_features = len(CATEGORICAL_INPUTS)
    train_size, test_size = project(
        counts,
        f"sum(train_rows) div {num_features}",
        f"sum(test_rows) div {num_features}",
    ).first()
    shares = derive(
        counts,
        train_share=f"try_divide(train_rows, {train_size or 0})",
        test_share=f"try_divide(test_rows, {test_size or 0})",
    )
    shifts = aggregate(
        shares, ["feature"], feature_shift="sum(abs(test_share - train_share)) / 2"
    )
    return shares.join(broadcast(shifts), "feature")


def compute_distribution_shift(
    splits: Splits, features: Sequence[str] = ("price", "odometer")
) -> DataFrame:
    """Compute medians and the exact Kolmogorov-Smirnov distance from train to each later split.

    All three empirical CDFs are derived from one table of cumulative counts per distinct value.
    """
    counts = aggregate(
        melt(splits.rows, {name: name for name in features}, "split").filter(
            "value IS NOT NULL"
        ),
        ["feature", "value"],
        **{split: f"count_if(split = '{split}')" for split in SPLITS},
    )
    cumulative = running_totals(
        counts, ["feature"], "value", magnitude_bucket("value"), SPLITS
    )

    def cdf_expr(split: str) -> str:
        return f"try_divide({split}_before + {split}, {split}_total)"

    def median_expr(split: str) -> str:
        is_middle = (
            f"{split} > 0 AND 2 * {split}_before <= {split}_total"
            f" AND 2 * ({split}_before + {split}) >= {split}_total"
        )
        return f"avg(value) FILTER (WHERE {is_middle})"

    later_splits = (CALIBRATION, TEST)
    stats = aggregate(
        cumulative,
        ["feature"],
        **{f"{split}_rows": f"sum({split})" for split in SPLITS},
        **{f"{split}_median": median_expr(split) for split in SPLITS},
        **{
            f"{s}_gap": f"max(abs({cdf_expr('train')} - {cdf_expr(s)}))"
            for s in later_splits
        },
    )
    row_exprs = (
        {
            "split": literal(split),
            "train_rows": "train_rows",
            "split_rows": f"{split}_rows",
            "train_median": "train_median",
            "split_median": f"{split}_median",
            "largest_gap": f"{split}_gap",
        }
        for split in later_splits
    )
    return stack(stats, row_exprs, "feature")
