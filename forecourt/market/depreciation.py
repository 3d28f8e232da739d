"""Vehicle depreciation, with separate estimates for the effects of age and mileage."""

from pyspark.sql import DataFrame

from forecourt.listings.features import VEHICLE_AGE
from forecourt.operators.frames import aggregate, derive, project

MAX_AGE = 20
MIN_ADS = 20
# Above this squared correlation, age and mileage are too collinear to separate their effects.
MAX_SHARED_VARIANCE = 0.99


def depreciation_rates(listings: DataFrame, min_ads: int = MIN_ADS) -> DataFrame:
    """Estimate each common model's new price and value retention per year and per 10,000 miles.

    Regresses log price on age and mileage. The fit needs only means and covariances, so a single
    aggregation covers all models regardless of size. Estimates are null when age or mileage is
    constant, or when the two are collinear.
    """
    features = project(
        listings,
        "manufacturer",
        "model",
        age=VEHICLE_AGE,
        miles="odometer / 10000",
        y="ln(price)",
    )
    moments = aggregate(
        features.filter(f"age <= {MAX_AGE}"),
        ["manufacturer", "model"],
        listing_count="count(*)",
        both_vary="min(age) < max(age) AND min(miles) < max(miles)",
        **{f"mean_{name}": f"avg({name})" for name in ("age", "miles", "y")},
        age_age="var_pop(age)",
        miles_miles="var_pop(miles)",
        age_miles="covar_pop(age, miles)",
        age_y="covar_pop(age, y)",
        miles_y="covar_pop(miles, y)",
    )
    is_identifiable = f"both_vary AND age_miles * age_miles <= {MAX_SHARED_VARIANCE}D * age_age * miles_miles"
    determinant = (
        f"if({is_identifiable}, age_age * miles_miles - age_miles * age_miles, NULL)"
    )
    slopes = derive(
        moments.filter(f"listing_count >= {min_ads}"),
        per_year=f"try_divide(age_y * miles_miles - miles_y * age_miles, {determinant})",
        per_miles=f"try_divide(miles_y * age_age - age_y * age_miles, {determinant})",
    )
    return project(
        slopes,
        *("manufacturer", "model", "listing_count"),
        new_price="exp(mean_y - per_year * mean_age - per_miles * mean_miles)",
        yearly_retention="exp(per_year)",
        mileage_retention="exp(per_miles)",
    )
