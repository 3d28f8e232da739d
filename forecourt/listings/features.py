"""Row-level features of an ad. No feature depends on the price, id or VIN."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.functions.numbers import finite_or_null, is_finite, nan_to_null
from forecourt.functions.sql import literal
from forecourt.functions.text import (
    UNKNOWN,
    empty_to_unknown,
    normalise,
    null_to_unknown,
)
from forecourt.functions.times import utc_day, utc_weekday_name
from forecourt.listings.bands import MARKET_AGE, MARKET_MILEAGE
from forecourt.listings.cleaning import CATEGORIES, OPTIONAL_CATEGORIES
from forecourt.listings.quality import with_posting_time
from forecourt.operators.frames import (
    derive,
    break_codegen_stage,
    project,
    require_columns,
)

POSTING_DAY = utc_day("posting_date")
VEHICLE_AGE = (
    f"if({is_finite('year')} AND posting_date IS NOT NULL,"
    f" greatest(year({POSTING_DAY}) - year, 0D), NULL)"
)
MILEAGE_PER_YEAR = f"odometer / if({VEHICLE_AGE} = 0, 1, {VEHICLE_AGE})"

_COMPLETENESS_CHECKS = [
    *(
        f"({name} NOT IN ('', {literal(UNKNOWN)})) IS TRUE"
        for name in OPTIONAL_CATEGORIES
    ),
    "lat IS NOT NULL",
    "long IS NOT NULL",
]

# SQL expressions for the boosted model's 21 features. They expect ads that are clean or have been
# passed through :func:`normalise_source_columns`.
NUMERIC_INPUTS = {
    "vehicle_age": VEHICLE_AGE,
    "odometer": "odometer",
    "mileage_per_year": MILEAGE_PER_YEAR,
    "lat": "lat",
    "long": "long",
    "listing_completeness": " + ".join(
        f"int({check})" for check in _COMPLETENESS_CHECKS
    ),
}
CATEGORICAL_INPUTS = {
    "manufacturer": empty_to_unknown("manufacturer"),
    "model": empty_to_unknown("model"),
    "manufacturer_model": (
        f"concat({null_to_unknown('manufacturer')}, '__', {null_to_unknown('model')})"
    ),
    **{
        name: empty_to_unknown(name)
        for name in (*OPTIONAL_CATEGORIES, "region", "state")
    },
    "posting_day_of_week": null_to_unknown(utc_weekday_name("posting_date")),
}
MODEL_INPUTS = NUMERIC_INPUTS | CATEGORICAL_INPUTS

# Source columns required by the feature expressions.
MODEL_SOURCE_COLUMNS = ("year", "odometer", "lat", "long", "posting_date", *CATEGORIES)

# The training target. Evaluating it on a null, NaN or non-positive price fails the job.
TARGET = (
    "if(price > 0 AND NOT isnan(price), double(price),"
    " raise_error('Every target price must be present and positive.'))"
)


def with_analysis_features(listings: DataFrame) -> DataFrame:
    """Add the age, yearly mileage, posting day and bands that market tables group by."""
    require_columns(listings, ("year", "odometer", "posting_date"), "the listings")
    enriched = derive(
        listings,
        vehicle_age=VEHICLE_AGE,
        mileage_per_year=MILEAGE_PER_YEAR,
        posting_day=POSTING_DAY,
    )
    return derive(
        enriched,
        vehicle_age_band=MARKET_AGE.label("vehicle_age"),
        mileage_band=MARKET_MILEAGE.label("odometer"),
    )


def normalise_source_columns(
    ads: DataFrame, clean_numeric: Callable[[str], str] = finite_or_null
) -> DataFrame:
    """Normalise the available model source columns as in cleaning, without dropping any rows.

    Categories are normalised, the posting time is parsed, and by default NaN and infinities
    become null.
    """
    exprs = {name: normalise(name) for name in CATEGORIES}
    exprs |= {name: clean_numeric(name) for name in ("year", "odometer", "lat", "long")}
    parsed_ads = with_posting_time(ads) if "posting_date" in ads.columns else ads
    applicable_exprs = {
        name: expr for name, expr in exprs.items() if name in ads.columns
    }
    return break_codegen_stage(derive(parsed_ads, **applicable_exprs))


def build_model_features(listings: DataFrame) -> DataFrame:
    """Return each ad's id, target price and 21 model features. Input text may be uncleaned."""
    require_columns(
        listings, ("id", "price", *MODEL_SOURCE_COLUMNS), "the feature input"
    )
    return project(
        normalise_source_columns(listings, nan_to_null),
        "id",
        price=TARGET,
        **MODEL_INPUTS,
    )
