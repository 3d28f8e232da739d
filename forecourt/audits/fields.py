"""Field-level audits: coordinates, mileage, descriptions, model names and missing values."""

from pyspark.sql import DataFrame

from forecourt.functions.numbers import great_circle_km, nan_to_null, format_integer
from forecourt.functions.sql import first_matching_label, literal, struct
from forecourt.functions.text import extract_dollar_amounts, is_blank, keep_alphanumeric
from forecourt.listings.features import POSTING_DAY, VEHICLE_AGE
from forecourt.listings.quality import with_posting_time
from forecourt.operators.frames import (
    aggregate,
    derive,
    project,
    require_columns,
    stack,
)
from forecourt.operators.lookups import lookup
from forecourt.operators.statistics import count, median, summarise
from forecourt.sources.schemas import LISTING, LISTING_EXTRAS

MAX_MARKET_DISTANCE_KM = 300

_HAS_COORDINATES = "(lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND (lat != 0 OR long != 0)) IS TRUE"
# The first matching rule sets the label. Nearly new vehicles are exempt from the low-mileage rule.
_ODOMETER_ANOMALIES = {
    "placeholder": r"string(bigint(odometer)) RLIKE r'\A(?:([1-9])\1{3,}|123456?)\z'",
    "too_low": "vehicle_age >= 3 AND odometer < typical_odometer / 50",
    "too_high": "odometer > 5 * typical_odometer + 50000",
}
_MARKET_KEYS = ("state", "region")


def validate_locations(
    listings: DataFrame, max_km: float = MAX_MARKET_DISTANCE_KM
) -> DataFrame:
    """Return each ad's distance from its market's median coordinates, with a validity flag."""
    locations = project(listings, "id", "lat", "long", *_MARKET_KEYS)
    centres = summarise(
        locations.dropna(subset=_MARKET_KEYS),
        _MARKET_KEYS,
        clustered=True,
        ads=count("1"),
        centre_lat=median(f"if({_HAS_COORDINATES}, lat, NULL)"),
        centre_long=median(f"if({_HAS_COORDINATES}, long, NULL)"),
    )
    joined = lookup(
        locations, centres, _MARKET_KEYS, ["centre_lat", "centre_long"], demand="ads"
    )
    distance = great_circle_km("lat", "long", "centre_lat", "centre_long")
    return project(
        derive(joined, distance_km=f"if({_HAS_COORDINATES}, {distance}, NULL)"),
        "id",
        "distance_km",
        location_valid=f"{_HAS_COORDINATES} AND (distance_km > {max_km}) IS NOT TRUE",
    )


def find_odometer_anomalies(listings: DataFrame) -> DataFrame:
    """Return clean ads with in-range but implausible mileage, plus the median for the vehicle age.

    An incorrect odometer reading distorts the predicted price and produces false signals.
    """
    ads = project(listings, "id", "odometer", vehicle_age=VEHICLE_AGE)
    age_stats = summarise(
        ads, ["vehicle_age"], typical_odometer=median("odometer"), ads=count("odometer")
    )
    joined = lookup(ads, age_stats, ["vehicle_age"], ["typical_odometer"], demand="ads")
    return derive(joined, anomaly=first_matching_label(_ODOMETER_ANOMALIES)).filter(
        "anomaly IS NOT NULL"
    )


def find_price_leaks(raw: DataFrame) -> DataFrame:
    """Return ads with dollar amounts in the description, flagging those that include the price."""
    require_columns(raw, ("id", "price", "description"), "the raw listings")
    # A cheap substring check for '$' skips the regex for most descriptions.
    with_amounts = project(
        raw.filter(r"contains(description, '$') AND description RLIKE r'\$[0-9]'"),
        "id",
        price=nan_to_null("price"),
        amounts=extract_dollar_amounts("description"),
    )
    digits = "regexp_replace(replace(amount, ','), '^0+(?=.)', '')"
    normalised_amounts = f"transform(amounts, amount -> {digits})"
    return project(
        with_amounts,
        "id",
        "price",
        amount_count="size(amounts)",
        leaks_price=f"array_contains({normalised_amounts}, {format_integer('price')}) IS TRUE",
    )


def map_model_spellings(listings: DataFrame) -> DataFrame:
    """Map each model spelling to the most common one per manufacturer and alphanumeric name."""
    spellings = derive(
        aggregate(listings, ["manufacturer", "model"], listing_count="count(*)"),
        name=keep_alphanumeric("model"),
    )
    canonical = aggregate(
        spellings,
        ["manufacturer", "name"],
        model_clean=f"min({struct(rarity='-listing_count', model='model')}).model",
        name_count="sum(listing_count)",
        variants="count(*)",
    )
    return lookup(
        spellings,
        canonical,
        ["manufacturer", "name"],
        ["model_clean", "name_count"],
        demand="variants",
    ).drop("name")


def compute_missing_rates(raw: DataFrame) -> DataFrame:
    """Compute each raw field's null-or-blank rate per posting day; undated ads get a null day."""
    field_types = {
        name: dtype
        for name, dtype in (LISTING | LISTING_EXTRAS).items()
        if name in raw.columns and name not in ("id", "posting_date")
    }
    count_exprs, row_exprs = {}, []
    for name, dtype in field_types.items():
        is_text = dtype == "string"
        count_exprs[f"{name}_null"] = (
            f"count_if({name if is_text else nan_to_null(name)} IS NULL)"
        )
        count_exprs[f"{name}_blank"] = (
            f"count_if({is_blank(name)})" if is_text else "0L"
        )
        row_exprs.append(
            {
                "column_name": literal(name),
                "row_count": "ads",
                "null_rows": f"{name}_null",
                "blank_rows": f"{name}_blank",
            }
        )
    with_day = derive(with_posting_time(raw), posting_day=POSTING_DAY)
    daily = aggregate(with_day, ["posting_day"], ads="count(*)", **count_exprs)
    return derive(
        stack(daily, row_exprs, "posting_day"),
        missing_rate="(null_rows + blank_rows) / row_count",
    )
