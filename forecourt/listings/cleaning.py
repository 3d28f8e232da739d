"""Filter out invalid ads and normalise the rest."""

from pyspark.sql import DataFrame

from forecourt.functions.numbers import nan_to_null
from forecourt.functions.text import normalise, null_to_unknown
from forecourt.listings.quality import IS_VALID, with_posting_time, with_repeated_vin
from forecourt.operators.frames import derive, project
from forecourt.operators.lookups import semi_join
from forecourt.sources.schemas import LISTING

# Categorical columns that a seller may omit, followed by the full set of categorical columns.
OPTIONAL_CATEGORIES = (
    "condition",
    "cylinders",
    "fuel",
    "title_status",
    "transmission",
    "drive",
    "size",
    "type",
    "paint_color",
)
CATEGORIES = ("manufacturer", "model", *OPTIONAL_CATEGORIES, "region", "state")


def filter_valid_listings(raw: DataFrame) -> DataFrame:
    """Return ads that pass the core rules, with categories normalised and other columns kept.

    Rows are validated independently, so this needs no shuffle and also works on streams.
    """
    return _normalise_categories(with_posting_time(raw).filter(IS_VALID))


def clean_listings(raw: DataFrame, in_posting_order: bool = False) -> DataFrame:
    """Build the clean table from the ``LISTING`` columns of valid ads, plus ``repeated_vin``.

    Duplicate VINs are counted across all raw rows, so rejected ads also count toward the flag.
    ``in_posting_order`` sorts by posting time and id, so time filters can skip whole files once
    the table is written.
    """
    ads = project(raw, *LISTING)
    flagged_ads = with_repeated_vin(
        with_posting_time(ads).filter(IS_VALID), ads, sieve=True
    )
    if in_posting_order:
        flagged_ads = sort_by_posting_time(flagged_ads)
    # Normalise text last, because a global sort runs its upstream steps twice to sample its keys.
    return _normalise_categories(flagged_ads)


def sort_by_posting_time(ads: DataFrame) -> DataFrame:
    """Sort ads by posting time, then by id."""
    # Break ties by source partition id, so heavily duplicated keys can span several tasks.
    salted_ads = derive(ads, _origin="spark_partition_id()")
    return salted_ads.orderBy("posting_date", "id", "_origin").drop("_origin")


def clean_listings_for_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Return clean rows for the given ids, counting duplicate VINs across all raw rows."""
    ads = semi_join(project(raw, *LISTING), ids, "id")
    return with_repeated_vin(filter_valid_listings(ads), raw)


def _normalise_categories(ads: DataFrame) -> DataFrame:
    exprs = {name: normalise(name) for name in CATEGORIES}
    exprs |= {name: null_to_unknown(exprs[name]) for name in OPTIONAL_CATEGORIES}
    exprs |= {name: nan_to_null(name) for name in ("lat", "long")}
    return derive(ads, **exprs)
