"""Validation rules for raw ads and data quality reports for a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from forecourt.functions.sql import literal
from forecourt.functions.times import parse_posting_time
from forecourt.operators.frames import aggregate, derive, project, stack
from forecourt.operators.lookups import lookup, split_by_bloom_filter

# Validation predicates, keyed by the flag that is set on failure. NaN fails every range check.
CORE_RULES = {
    "invalid_price": "price BETWEEN 500 AND 250000",
    "invalid_year": "year BETWEEN 1900 AND 2022",
    "invalid_odometer": "odometer BETWEEN 0 AND 500000",
    "missing_manufacturer": "manufacturer IS NOT NULL",
    "missing_model": "model IS NOT NULL",
    "invalid_posting_date": "posting_date IS NOT NULL",
}
IS_VALID = " AND ".join(CORE_RULES.values())
FLAGS = (*CORE_RULES, "repeated_vin", "fails_core_validation")


def with_posting_time(ads: DataFrame) -> DataFrame:
    """Parse ``posting_date`` into a timestamp if it is a string column."""
    if not isinstance(ads.schema["posting_date"].dataType, StringType):
        return ads
    # Catalyst would inline a plain expression into every downstream filter; a generator runs once.
    return derive(
        ads, posting_date=f"explode(array({parse_posting_time('posting_date')}))"
    )


def with_core_flags(ads: DataFrame) -> DataFrame:
    """Add a failure flag per core rule, plus ``fails_core_validation``. Supports streaming."""
    flags = {flag: f"({rule}) IS NOT TRUE" for flag, rule in CORE_RULES.items()}
    return derive(
        with_posting_time(ads),
        **flags,
        fails_core_validation=f"({IS_VALID}) IS NOT TRUE",
    )


def with_repeated_vin(ads: DataFrame, raw: DataFrame, sieve: bool = False) -> DataFrame:
    """Add ``repeated_vin``, which is true if the exact VIN occurs more than once in ``raw``.

    Args:
        sieve: Prefilter with a Bloom filter. This scans ``ads`` twice but shuffles only the rows
            whose VIN may be a duplicate.
    """
    duplicate_vins = aggregate(
        raw.filter("vin IS NOT NULL"), ["vin"], copies="count(*)"
    ).filter("copies > 1")
    candidates, non_duplicates = (
        split_by_bloom_filter(ads, duplicate_vins, "vin") if sieve else (ads, None)
    )
    flagged_ads = lookup(
        candidates, duplicate_vins, ["vin"], ["copies"], demand="copies"
    )
    flagged_ads = derive(flagged_ads, repeated_vin="copies IS NOT NULL").drop("copies")
    return (
        flagged_ads.unionByName(derive(non_duplicates, repeated_vin="false"))
        if sieve
        else flagged_ads
    )


def compute_quality_flags(raw: DataFrame) -> DataFrame:
    """Return each raw ad's id and its eight quality flags."""
    return project(with_repeated_vin(with_core_flags(raw), raw), "id", *FLAGS)


def summarise_flags(raw: DataFrame) -> DataFrame:
    """Count the raw ads that have each quality flag set.

    Aggregating by VIN first counts duplicates in the same scan, avoiding a join back to the rows.
    """
    core_flags = [flag for flag in FLAGS if flag != "repeated_vin"]
    vin_counts = aggregate(
        with_core_flags(raw),
        ["vin"],
        copies="count(*)",
        **{flag: f"count_if({flag})" for flag in core_flags},
    )
    totals = aggregate(
        derive(
            vin_counts, repeated_vin="if(vin IS NOT NULL AND copies > 1, copies, 0)"
        ),
        [],
        **{column: f"coalesce(sum({column}), 0)" for column in ("copies", *FLAGS)},
    )
    summary_exprs = (
        {"flag": literal(flag), "flagged_rows": flag, "total_rows": "copies"}
        for flag in FLAGS
    )
    return derive(
        stack(totals, summary_exprs),
        percent="try_divide(100D * flagged_rows, total_rows)",
    )


def summarise_load(raw: DataFrame) -> DataFrame:
    """Summarise a crawl's row count, duplicate ids and posting date range before cleaning."""
    return aggregate(
        with_posting_time(raw),
        [],
        row_count="count(*)",
        duplicate_ids="count(id) - count(DISTINCT id)",
        missing_posting_dates="count_if(posting_date IS NULL)",
        earliest_posting="min(posting_date)",
        latest_posting="max(posting_date)",
    )


def summarise_retention(raw: DataFrame) -> DataFrame:
    """Count the raw ads removed and retained by cleaning."""
    valid_count = f"count_if({IS_VALID})"
    return aggregate(
        with_posting_time(raw),
        [],
        raw_rows="count(*)",
        removed_rows=f"count(*) - {valid_count}",
        clean_rows=valid_count,
        retained_percent=f"try_divide(100D * {valid_count}, count(*))",
    )
