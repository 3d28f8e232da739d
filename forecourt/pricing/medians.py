"""Interpretable baseline models: the global median price and the median price per segment."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import DataCheckError
from forecourt.functions.sql import first_matching_label, literal, struct
from forecourt.listings.bands import MARKET_AGE
from forecourt.listings.features import VEHICLE_AGE, normalise_source_columns
from forecourt.operators.expanding import medians_before
from forecourt.operators.frames import (
    derive,
    create_local_dataframe,
    project,
    require_columns,
    stack,
)
from forecourt.operators.lookups import SectionedTable
from forecourt.operators.statistics import count, median, sketch, summarise
from forecourt.pricing.base import PriceEstimator, PriceModel
from forecourt.sources.scratch import materialize
from forecourt.sources.store import publish_table, read_table

SEGMENT_KEYS = ("manufacturer", "model", "vehicle_age_band")

# Grouping keys for each segment level, ordered from the most specific to the final fallback.
SEGMENT_LEVELS = {
    "detailed": SEGMENT_KEYS,
    "manufacturer_age": ("manufacturer", "vehicle_age_band"),
    "manufacturer": ("manufacturer",),
    "global": (),
}

# Approximate percentiles have a relative rank error of at most 1 / RANGE_ACCURACY per segment.
RANGE_ACCURACY = 500

# The columns of a cleaned listing that determine its segment.
SOURCE_COLUMNS = ("manufacturer", "model", "year", "posting_date")


class GlobalMedian(PriceEstimator):
    """Predicts the median training price for every listing. Requires only the ``price`` column."""

    def _fit(self, dataset: DataFrame) -> "GlobalMedianModel":
        require_columns(dataset, ["price"], "the training data")
        (price,) = summarise(dataset, [], price=median("price")).first()
        if price is None:
            raise DataCheckError("A median price cannot be fitted on an empty table.")
        return GlobalMedianModel(dataset.sparkSession, price)


class GlobalMedianModel(PriceModel):
    """Adds the same ``prediction`` to every listing."""

    def __init__(self, spark: SparkSession, price: float) -> None:
        super().__init__()
        self.spark = spark
        self.price = price

    def save(self, path: str) -> None:
        publish_table(
            create_local_dataframe(self.spark, "price double", [[self.price]]), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark, read_table(spark, path).first().price)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive(dataset, prediction=literal(self.price))


class SegmentMedians(PriceEstimator):
    """Predicts the median training price of the most specific segment that has enough rows."""

    def __init__(
        self, min_detailed_rows: int = 5, min_manufacturer_age_rows: int = 20
    ) -> None:
        super().__init__()
        if min(min_detailed_rows, min_manufacturer_age_rows) < 1:
            raise ValueError("The minimum size of a group must be at least 1.")
        self._has_support = (
            f"train_rows >= CASE segment_level WHEN 'detailed' THEN {min_detailed_rows}"
            f" WHEN 'manufacturer_age' THEN {min_manufacturer_age_rows} ELSE 1 END"
        )

    def price_guide(self, banded_df: DataFrame) -> DataFrame:
        """Compute the row count and exact median price of every segment that has enough rows.

        The input must include the column added by :func:`with_age_band`.
        """
        return summarise(
            _expand_segment_levels(banded_df, "price"),
            ["segment_level", *SEGMENT_KEYS],
            train_rows=count("price"),
            median_price=median("price"),
        ).filter(self._has_support)

    def past_price_guides(self, banded_df: DataFrame, period_col: str) -> DataFrame:
        """Compute a price guide for each period's segments, using data from all earlier periods."""
        keys = ["segment_level", *SEGMENT_KEYS]
        medians_df = medians_before(
            _expand_segment_levels(banded_df, period_col, "price"),
            keys,
            period_col,
            "price",
        )
        renamed_df = medians_df.withColumnsRenamed(
            {"earlier_rows": "train_rows", "median": "median_price"}
        )
        return renamed_df.filter(self._has_support)

    def price_ranges(self, banded_df: DataFrame) -> DataFrame:
        """Compute approximate 10th, 50th and 90th price percentiles for the guide's segments."""
        percentiles_df = sketch(
            _expand_segment_levels(banded_df, "price"),
            ["segment_level", *SEGMENT_KEYS],
            train_rows="count(*)",
            prices=f"approx_percentile(price, array(0.1D, 0.5D, 0.9D), {RANGE_ACCURACY})",
        ).filter(self._has_support)
        return derive(
            percentiles_df,
            low_price="prices[0]",
            median_price="prices[1]",
            high_price="prices[2]",
        ).drop("prices")

    def _fit(self, dataset: DataFrame) -> "SegmentMedianModel":
        require_columns(dataset, ("price", *SOURCE_COLUMNS), "the training data")
        return SegmentMedianModel(
            materialize(
                self.price_guide(with_age_band(normalise_source_columns(dataset)))
            )
        )


class SegmentMedianModel(PriceModel):
    """Adds ``prediction``, the matched ``segment_level``, and ``global_prediction``."""

    def __init__(self, guide_df: DataFrame, per: Sequence[str] = ()) -> None:
        super().__init__()
        self.guide = guide_df
        self._keys = {
            level: struct(*per, **_segment_key_exprs(level, "_band"))
            for level in SEGMENT_LEVELS
        }
        self._medians = {level: f"_median_{level}" for level in SEGMENT_LEVELS}
        if not per:
            # A single global median has no join key, so inline it as a literal.
            global_rows = guide_df.filter("segment_level = 'global'").collect()
            if not global_rows:
                raise DataCheckError(
                    "Median prices cannot be fitted on an empty table."
                )
            self._medians["global"] = literal(global_rows[0].median_price)
            del self._keys["global"]
        join_key = struct(*per, *SEGMENT_KEYS)
        lookup_df = project(
            guide_df, section="segment_level", key=join_key, value="median_price"
        )
        self._prices = SectionedTable(lookup_df)

    def save(self, path: str) -> None:
        publish_table(self.guide, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(read_table(spark, path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        banded_df = with_age_band(normalise_source_columns(dataset), "_band")
        joined_df = self._prices.attach(banded_df, self._keys, "_median_")
        match_conditions = {
            level: f"{price} IS NOT NULL" for level, price in self._medians.items()
        }
        return derive(
            joined_df,
            prediction=f"coalesce({', '.join(self._medians.values())})",
            segment_level=first_matching_label(match_conditions),
            global_prediction=self._medians["global"],
        ).drop("_band", *(f"_median_{level}" for level in self._keys))


def with_age_band(
    listings_df: DataFrame, output_col: str = "vehicle_age_band"
) -> DataFrame:
    """Add the vehicle age band column used as a segment key."""
    require_columns(listings_df, SOURCE_COLUMNS, "the listings")
    with_age_df = derive(listings_df, _age=VEHICLE_AGE)
    return derive(with_age_df, **{output_col: MARKET_AGE.label("_age")}).drop("_age")


def _segment_key_exprs(
    level: str, band_col: str = "vehicle_age_band"
) -> dict[str, str]:
    """Return the segment key expressions for a level, with NULL for keys it does not group by."""
    sources = dict(zip(SEGMENT_KEYS, ("manufacturer", "model", band_col)))
    group_keys = SEGMENT_LEVELS[level]
    return {
        key: source if key in group_keys else "string(NULL)"
        for key, source in sources.items()
    }


def _expand_segment_levels(banded_df: DataFrame, *columns: str) -> DataFrame:
    projections = (
        {"segment_level": literal(level), **_segment_key_exprs(level)}
        for level in SEGMENT_LEVELS
    )
    return stack(banded_df, projections, *columns)
