"""Specialist price models for classic, luxury and rare vehicles.

A niche has too few ads to train a model from scratch, so each specialist is warm-started from the
base model and trains additional trees on its niche only.
"""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from forecourt.functions.sql import first_matching_label, literal, literals, struct
from forecourt.listings.features import VEHICLE_AGE
from forecourt.operators.frames import (
    aggregate,
    derive,
    project,
    stack,
    with_all_labels,
)
from forecourt.operators.lookups import SectionedTable
from forecourt.operators.statistics import median, summarise
from forecourt.pricing.boosting import (
    BoostedModel,
    BoostedTrees,
    Booster,
    train_together,
)
from forecourt.pricing.medians import GlobalMedian
from forecourt.pricing.selection import CANDIDATES
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize

CLASSIC_AGE = 25
# A luxury manufacturer's median training price is at least this multiple of the overall median.
LUXURY_PRICE_RATIO = 1.5
# A vehicle model is rare if it has fewer training ads than this.
COMMON_MODEL_ROWS = 5

NICHES = ("classic", "luxury", "rare")
MAINSTREAM, ALL_VEHICLES = "mainstream", "all"

_LIST_KEYS = {
    "luxury": struct("manufacturer", model="''"),
    "common": struct("manufacturer", "model"),
}


class NicheRouter:
    """Assigns an ad's niche from vehicle attributes and training data, never from its own price."""

    def __init__(self, train: DataFrame) -> None:
        luxury_threshold = LUXURY_PRICE_RATIO * GlobalMedian().fit(train).price
        manufacturer_medians = summarise(train, ["manufacturer"], price=median("price"))
        model_counts = aggregate(train, ["manufacturer", "model"], ads="count(*)")
        luxury_keys, common_keys = (
            project(df, section=literal(name), key=_LIST_KEYS[name], value="true")
            for name, df in (
                (
                    "luxury",
                    manufacturer_medians.filter(
                        f"price >= {literal(luxury_threshold)}"
                    ),
                ),
                ("common", model_counts.filter(f"ads >= {COMMON_MODEL_ROWS}")),
            )
        )
        self._lists = SectionedTable(materialize(luxury_keys.union(common_keys)))

    def assign(self, listings: DataFrame) -> DataFrame:
        """Add a ``niche`` column with the first matching niche, defaulting to mainstream."""
        conditions = (
            f"{VEHICLE_AGE} >= {CLASSIC_AGE}",
            "_is_luxury",
            "_is_common IS NULL",
        )
        flagged = self._lists.attach(listings, _LIST_KEYS, prefix="_is_")
        niche = first_matching_label(dict(zip(NICHES, conditions)), MAINSTREAM)
        return derive(flagged, niche=niche).drop("_is_luxury", "_is_common")


class RoutedModels(NamedTuple):
    """The base model (``single``), the specialists, and the niches routed to a specialist."""

    router: NicheRouter
    single: BoostedModel
    specialists: dict[str, BoostedModel]
    routed: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        calibration: DataFrame,
        booster: Booster = CANDIDATES["depth8_lr010"],
    ) -> Self:
        """Train a specialist for each niche that has training data.

        A niche is routed to its specialist only if that beats the base model on calibration MAE.
        """
        spark = train.sparkSession
        router, base_model = run_concurrently(
            spark,
            lambda: NicheRouter(train),
            lambda: BoostedTrees(booster, calibration).fit(train),
        )
        train_with_niche = router.assign(train)
        calibration_with_niche = router.assign(calibration)

        def fit_specialist(niche: str) -> BoostedModel | None:
            niche_train = materialize(train_with_niche.filter(f"niche = '{niche}'"))
            held_out = materialize(calibration_with_niche.filter(f"niche = '{niche}'"))
            if niche_train.isEmpty():
                return None
            eval_set = None if held_out.isEmpty() else held_out
            return train_together(
                [booster], niche_train, eval_set, start_from=base_model
            )[0].model

        fitted = run_concurrently(
            spark, *(partial(fit_specialist, niche) for niche in NICHES)
        )
        models = cls(
            router, base_model, {n: model for n, model in zip(NICHES, fitted) if model}
        )
        improved = (
            models.compare(calibration).filter("specialist_mae < single_mae").collect()
        )
        return models._replace(
            routed=tuple(row.niche for row in improved if row.niche in NICHES)
        )

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add ``niche``, ``single_price``, ``specialist_price`` and the routed ``prediction``.

        ``specialist_price`` is null for niches without a specialist.
        """
        encoded = self.single.encoder.encode(self.router.assign(listings))
        prices = self.single.prices_with(self.specialists, "_vector", "niche")
        scored = derive(
            encoded.withColumn("_prices", prices),
            single_price="_prices.own",
            specialist_price="_prices.chosen",
        )
        routed = derive(
            scored, prediction=f"if({self._is_routed}, specialist_price, single_price)"
        )
        return routed.drop("_vector", "_prices")

    def compare(self, listings: DataFrame) -> DataFrame:
        """Return the MAE of the base, specialist and routed predictions, by niche and overall.

        ``specialist_mae`` is null for groups without a dedicated specialist.
        """
        has_specialist = f"niche IN ({literals(self.specialists or [''])})"
        with_overall_group = stack(
            derive(self.transform(listings), is_routed=self._is_routed),
            [{"niche": "niche"}, {"niche": literal(ALL_VEHICLES)}],
            *("price", "single_price", "specialist_price", "prediction", "is_routed"),
        )
        errors = aggregate(
            with_overall_group,
            ["niche"],
            listing_count="count(*)",
            routed_count="count_if(is_routed)",
            single_mae="avg(abs(price - single_price))",
            specialist_mae=f"avg(abs(price - specialist_price)) FILTER (WHERE {has_specialist})",
            routed_mae="avg(abs(price - prediction))",
        )
        metrics = with_all_labels(
            derive(errors, mae_improvement="1 - try_divide(routed_mae, single_mae)"),
            {"niche": (*NICHES, MAINSTREAM, ALL_VEHICLES)},
            zeros=["listing_count", "routed_count"],
        )
        return derive(metrics, has_specialist=has_specialist)

    @property
    def _is_routed(self) -> str:
        return f"niche IN ({literals(self.routed or [None])})"
