"""Market metrics from mergeable sketches, with one scan, a small shuffle and bounded error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.text import canonical_vin, is_valid_vin
from forecourt.listings.features import POSTING_DAY, with_analysis_features
from forecourt.market.summaries import HEADLINE_COUNTS, HEADLINE_MEDIANS
from forecourt.operators.frames import project
from forecourt.operators.statistics import sketch

# The relative rank error of a median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2_500
# A HyperLogLog count with 2^14 registers has a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14


def approximate_kpis(listings: DataFrame) -> DataFrame:
    """Return the nine headline KPIs as one row; only the listing count and the mean are exact."""
    return sketch(
        with_analysis_features(listings),
        [],
        listing_count="count(*)",
        mean_asking_price="avg(price)",
        **{
            metric: f"approx_percentile({column}, 0.5, {MEDIAN_ACCURACY})"
            for metric, column in HEADLINE_MEDIANS.items()
        },
        **{
            f"{column}_count": f"hll_sketch_estimate({_distinct_sketch(column)})"
            for column in HEADLINE_COUNTS
        },
    )


def approximate_vehicle_counts(listings: DataFrame) -> DataFrame:
    """Count listings and estimate distinct VINs per state and day, per state, per day and overall.

    Only listings with a valid VIN are included. Sketches are built once per state and day, then
    merged for the coarser groupings.
    """
    listing_vins = project(
        listings, "state", posting_day=POSTING_DAY, vin=canonical_vin("vin")
    )
    state_day_sketches = sketch(
        listing_vins.filter(is_valid_vin("vin")),
        ["state", "posting_day"],
        ads="count(*)",
        vins=_distinct_sketch("vin"),
    )
    counts_by_scope = state_day_sketches.cube("state", "posting_day").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'state_day', 'state', 'day', 'all') AS scope"
        ),
        expr("sum(ads) AS listing_count"),
        expr("hll_sketch_estimate(hll_union_agg(vins)) AS estimate"),
    )
    return project(
        counts_by_scope.filter("listing_count > 0"),
        "scope",
        "state",
        "posting_day",
        "listing_count",
        vehicle_count="least(estimate, listing_count)",
    )


def _distinct_sketch(column: str) -> str:
    # Hash values first because the HLL sketch skips empty strings, which must be counted here.
    hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"hll_sketch_agg({hashed}, {DISTINCT_REGISTER_BITS})"
