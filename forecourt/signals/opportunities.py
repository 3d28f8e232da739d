"""Label scored listings as underpriced, consistent or overpriced against their 90% interval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from forecourt.functions.sql import first_matching_label, literal, position_in, quoted
from forecourt.listings.bands import SEGMENT_AGE, SEGMENT_MILEAGE, SEGMENT_PRICE
from forecourt.listings.features import VEHICLE_AGE
from forecourt.operators.frames import (
    aggregate,
    derive,
    project,
    require_columns,
    with_all_labels,
)
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import top_n, with_descending_rank
from forecourt.pricing.base import PRICE_FLOOR
from forecourt.signals.conformal import (
    IS_SCORED,
    SIGNAL_LEVEL,
    Calibration,
    with_intervals,
)
from forecourt.sources.schemas import POSTING_DATE, SCORED_LISTING
from forecourt.sources.scratch import materialize

UNDERPRICED, CONSISTENT, OVERPRICED = LABELS = (
    "potentially_underpriced",
    "market_consistent",
    "potentially_overpriced",
)
IS_UNDERPRICED, IS_CONSISTENT, IS_OVERPRICED = (
    f"opportunity_90 = '{label}'" for label in LABELS
)

# Denominator that normalises dollar amounts so cheap and expensive vehicles are comparable.
PRICE_SCALE = f"greatest(prediction, {literal(PRICE_FLOOR)})"

# Schema of a labelled listing.
LABELLED_LISTING = {
    **POSTING_DATE,
    **SCORED_LISTING,
    "vehicle_age": "double",
    "price_band": "string",
    "vehicle_age_band": "string",
    "mileage_band": "string",
    "absolute_error": "double",
    "lower_90": "double",
    "upper_90": "double",
    "width_90": "double",
    "opportunity_90": "string",
    "opportunity_gap_90": "double",
    "relative_opportunity_gap_90": "double",
    "covered_90": "boolean",
    "interval_width_ratio_90": "double",
}

# Ways an id can violate the one-to-one join. The first matching condition is reported.
_MATCH_PROBLEMS = {
    "repeated_score": "scored_rows > 1",
    "repeated_date": "date_rows > 1",
    "missing_date": "scored_rows = 1 AND posting_date IS NULL",
}


def find_match_problems(scored: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the ids that violate the one-to-one join between scores and posting dates."""
    return (
        _compute_match_status(scored, dates)
        .filter("problem IS NOT NULL")
        .drop("posting_date")
    )


def with_match_status(scored: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``posting_date`` and ``problem`` (null for valid rows) to each scored row.

    Both tables are first aggregated to one status per id, so duplicate ids cannot fan out the join.
    """
    require_columns(scored, SCORED_LISTING, "the scored listings")
    require_columns(dates, POSTING_DATE, "the posting dates")
    statuses = _compute_match_status(scored, dates)
    status_cols = ["posting_date", "problem"]
    joined = lookup(
        scored.drop(*status_cols), statuses, ["id"], status_cols, demand="scored_rows"
    )
    return derive(
        joined, problem=f"coalesce(problem, if({IS_SCORED}, NULL, 'unusable_score'))"
    )


def filter_valid_matches(listings: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_match_status` to valid rows."""
    return listings.filter("problem IS NULL").drop("problem")


def match_dates(scored: DataFrame, dates: DataFrame) -> DataFrame:
    """Join ``posting_date`` to valid scored listings whose id appears once in each table."""
    scored_cols = (quoted(name) for name in scored.columns if name not in POSTING_DATE)
    return project(
        filter_valid_matches(with_match_status(scored, dates)),
        *POSTING_DATE,
        *scored_cols,
    )


def find_duplicate_ids(listings: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count in ``copies``."""
    return aggregate(listings, ["id"], copies="count(*)").filter("copies > 1")


def with_segments(listings: DataFrame) -> DataFrame:
    """Add vehicle age and the price, age and mileage bands used to audit coverage."""
    require_columns(
        listings, ("price", "year", "odometer", "posting_date"), "the scored listings"
    )
    return derive(
        derive(listings, vehicle_age=VEHICLE_AGE),
        price_band=SEGMENT_PRICE.label("price"),
        vehicle_age_band=SEGMENT_AGE.label("vehicle_age"),
        mileage_band=SEGMENT_MILEAGE.label("odometer"),
    )


def with_labels(intervals: DataFrame) -> DataFrame:
    """Add the opportunity label, coverage flag and price gap outside the interval.

    Also adds the gap and the interval width relative to the predicted price.
    """
    required_cols = ("price", "prediction", "lower_90", "upper_90", "width_90")
    require_columns(intervals, required_cols, "the scored listings")
    is_below = "price < lower_90"
    is_above = "price > upper_90"
    labelled = derive(
        intervals,
        opportunity_90=first_matching_label(
            {UNDERPRICED: is_below, OVERPRICED: is_above}, CONSISTENT
        ),
        opportunity_gap_90=f"if({is_below}, lower_90 - price, if({is_above}, price - upper_90, 0D))",
    )
    return derive(
        labelled,
        relative_opportunity_gap_90=f"opportunity_gap_90 / {PRICE_SCALE}",
        covered_90=IS_CONSISTENT,
        interval_width_ratio_90=f"width_90 / {PRICE_SCALE}",
    )


def label_matched(matched: DataFrame, calibration: Calibration) -> DataFrame:
    """Add segments, the 90% interval and the label to the output of :func:`match_dates`."""
    half_widths = {SIGNAL_LEVEL: calibration.half_widths[SIGNAL_LEVEL]}
    labelled = with_labels(with_intervals(with_segments(matched), half_widths))
    extra_cols = (
        quoted(name) for name in matched.columns if name not in LABELLED_LISTING
    )
    return project(labelled, *LABELLED_LISTING, *extra_cols)


def label_counts(labelled: DataFrame) -> DataFrame:
    """Count listings per label, including labels with no listings."""
    counts = aggregate(labelled, ["opportunity_90"], listing_count="count(*)")
    zero_filled = with_all_labels(
        counts, {"opportunity_90": LABELS}, zeros=["listing_count"]
    )
    position = f"{position_in(LABELS, 'opportunity_90')} AS position"
    return project(zero_filled, "opportunity_90", position, "listing_count")


def largest_gaps(labelled: DataFrame, limit: int = 10) -> DataFrame:
    """Return the listings priced furthest below their interval, in dollars."""
    return project(
        top_n(
            labelled.filter(IS_UNDERPRICED), [desc("opportunity_gap_90"), "id"], limit
        ),
        *("position", "id", "manufacturer", "model"),
        *("price", "prediction", "lower_90", "opportunity_gap_90"),
    )


def rank_manufacturers(labelled: DataFrame) -> DataFrame:
    """Count signals per manufacturer and rank by underpriced count. Ties share a rank."""
    manufacturer_counts = aggregate(
        labelled,
        ["manufacturer"],
        listing_count="count(*)",
        underpriced_count=f"count_if({IS_UNDERPRICED})",
        overpriced_count=f"count_if({IS_OVERPRICED})",
        underpriced_rate=f"count_if({IS_UNDERPRICED}) / count(*)",
    )
    return with_descending_rank(
        materialize(manufacturer_counts), "underpriced_count", "signal_rank"
    )


def _compute_match_status(scored: DataFrame, dates: DataFrame) -> DataFrame:
    unioned = project(scored, "id", is_score="true").unionByName(
        project(dates, *POSTING_DATE, is_score="false"), allowMissingColumns=True
    )
    counts_by_id = aggregate(
        unioned,
        ["id"],
        scored_rows="count_if(is_score)",
        date_rows="count_if(NOT is_score)",
        posting_date="max(posting_date)",
    )
    return derive(counts_by_id, problem=first_matching_label(_MATCH_PROBLEMS))
