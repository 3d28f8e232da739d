"""Point-in-time target encoding of categories, using only prices known when an ad was posted."""

from pyspark.sql import DataFrame

from forecourt.functions.times import SECONDS_PER_DAY
from forecourt.listings.features import CATEGORICAL_INPUTS
from forecourt.listings.splits import TRAIN, Splits
from forecourt.operators.frames import aggregate, derive, melt, project
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import running_totals
from forecourt.sources.scratch import materialize

# Model names are only unique per manufacturer; the length prefix prevents composite key collisions.
_CATEGORIES = {
    "manufacturer": "manufacturer",
    "model": "concat(length(manufacturer), ':', manufacturer, model)",
    "region": "region",
}

# Ads in later splits use the full training history, so they share a timestamp that sorts after it.
_AFTER_TRAIN_SENTINEL = f"{2**63 - 1}L"


def prior_prices(splits: Splits) -> DataFrame:
    """Return the count and mean price of strictly earlier training ads in each ad's categories.

    Ads are pre-aggregated by category and timestamp, so prices cannot leak between rows with the
    same timestamp, and the running totals process one row per timestamp rather than per ad.
    """
    is_train = f"split = '{TRAIN}'"
    ads = materialize(
        project(
            splits.rows,
            *("id", "split"),
            moment=f"if({is_train}, unix_micros(posting_date), {_AFTER_TRAIN_SENTINEL})",
            known_price=f"if({is_train}, price, NULL)",
            **{name: CATEGORICAL_INPUTS[name] for name in _CATEGORIES},
        )
    )
    timestamp_totals = aggregate(
        melt(ads, _CATEGORIES, "moment", "known_price"),
        ["feature", "value", "moment"],
        known="count(known_price)",
        dollars="sum(known_price)",
        demand="count(*)",
    )
    day_bucket = f"moment div {SECONDS_PER_DAY * 1_000_000}"
    cumulative = running_totals(
        timestamp_totals,
        ["feature", "value"],
        "moment",
        day_bucket,
        ["known", "dollars"],
    )
    history = materialize(
        cumulative.select(
            "feature", "value", "moment", "known_before", "dollars_before", "demand"
        )
    )

    encoded_columns = []
    for feature, category_expr in _CATEGORIES.items():
        encoding_exprs = {
            f"{feature}_rows": "known_before",
            f"{feature}_mean": "try_divide(dollars_before, known_before)",
        }
        lookup_df = derive(history.filter(f"feature = '{feature}'"), **encoding_exprs)
        ads = lookup(
            derive(ads, value=category_expr),
            lookup_df,
            ["value", "moment"],
            list(encoding_exprs),
            "demand",
        )
        encoded_columns += encoding_exprs
    return project(ads, "id", "split", *encoded_columns)
