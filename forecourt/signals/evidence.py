"""Evidence for reviewing signals: comparable ads, caution flags, explanations and outcomes."""

from pyspark.sql import DataFrame

from forecourt.functions.sql import literals, struct
from forecourt.functions.text import contains_any_phrase
from forecourt.listings.features import MODEL_INPUTS
from forecourt.listings.quality import CORE_RULES
from forecourt.listings.splits import CALIBRATION, Splits
from forecourt.listings.updates import IS_REMOVAL, get_latest_updates
from forecourt.operators import statistics
from forecourt.operators.frames import (
    aggregate,
    project,
    require_columns,
    with_all_labels,
)
from forecourt.operators.lookups import lookup, filter_to_key_range
from forecourt.operators.nearest import nearest_neighbours
from forecourt.pricing.boosting import BoostedModel
from forecourt.signals.opportunities import IS_CONSISTENT, IS_UNDERPRICED, LABELS
from forecourt.sources.scratch import materialize

# Phrases suggesting that a low price reflects financing or damage rather than a bargain.
CAUTION_PHRASES = {
    "financing_wording": ("down payment", "monthly payment", "call for actual price"),
    "damage_wording": (
        "needs transmission",
        "parts only",
        "does not run",
        "salvage title",
    ),
}


def find_comparable_ads(splits: Splits, k: int = 5) -> DataFrame:
    """Find the ``k`` training ads nearest in mileage to each test ad.

    Comparables must have the same manufacturer, model and year.
    """
    ad_struct = struct("price", "odometer", "year", "manufacturer", "model")
    deduplicated = aggregate(
        splits.rows.filter(f"split != '{CALIBRATION}'"),
        ["split", "id"],
        ad=f"min({ad_struct})",
    )
    ads = Splits(materialize(project(deduplicated, "split", "id", "ad.*")))
    # Fetch one extra neighbour, since the results may include an earlier row with the same id.
    matched = nearest_neighbours(
        ads.test,
        ads.train,
        keys=["manufacturer", "model", "year"],
        along="odometer",
        carry=["id", "price"],
        count=k + 1,
    )
    comparables = f"slice(filter(neighbours, neighbour -> neighbour.id != id), 1, {k})"
    return project(
        project(matched, "id", "price", f"posexplode({comparables}) AS (place, other)"),
        id="id",
        position="place + 1",
        price="price",
        comparable_id="other.id",
        comparable_price="other.price",
        odometer_distance="other.distance",
    )


def caution_flags(labelled: DataFrame, raw: DataFrame) -> DataFrame:
    """Return underpriced ads, flagged if any description for their id mentions financing or damage.

    Descriptions are searched map-side, so only ids and flags are shuffled.
    """
    require_columns(raw, ("id", "description"), "the raw listings")
    flags = list(CAUTION_PHRASES)
    flag_exprs = {
        flag: f"any({contains_any_phrase('description', phrases)})"
        for flag, phrases in CAUTION_PHRASES.items()
    }
    signals = project(
        labelled.filter(IS_UNDERPRICED), "id", "price", "opportunity_gap_90"
    )
    underpriced = materialize(signals)
    raw_in_range = filter_to_key_range(raw, underpriced, "id")
    flags_by_id = aggregate(raw_in_range, ["id"], copies="count(*)", **flag_exprs)
    flagged = lookup(
        underpriced, flags_by_id, ["id"], flags, "copies", matters=" OR ".join(flags)
    )
    return flagged.fillna(False, flags)


def explain_signals(
    labelled: DataFrame, model: BoostedModel, reasons: int = 3
) -> DataFrame:
    """Return the largest feature contributions for each ad priced outside its interval.

    ``typical_price`` is the model's baseline prediction before any feature effects. Each feature
    multiplies it by 1 + ``effect_percent`` / 100; ``effect_dollars`` is how much the prediction
    would drop without that factor. ``position`` 1 has the largest absolute effect.
    """
    signal_columns = (
        "id",
        "price",
        "prediction",
        "opportunity_90",
        "opportunity_gap_90",
        "typical_price",
    )
    explained = model.explain(labelled.filter(f"NOT {IS_CONSISTENT}"))
    effect_struct = struct(weakness="-abs(effect)", number="i + 1", effect="effect")
    sorted_effects = f"sort_array(transform(effects, (effect, i) -> {effect_struct}))"
    top_effects = f"posexplode(slice({sorted_effects}, 1, {reasons})) AS (place, cause)"
    feature_values = ", ".join(f"string({expr})" for expr in MODEL_INPUTS.values())
    return project(
        project(explained, "*", top_effects),
        *signal_columns,
        position="place + 1",
        feature=f"elt(cause.number, {literals(MODEL_INPUTS)})",
        feature_value=f"elt(cause.number, {feature_values})",
        effect_percent="100 * expm1(cause.effect)",
        effect_dollars="-prediction * expm1(-cause.effect)",
    )


def summarise_signal_outcomes(labelled: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarise, by label, how many ads were removed or repriced in the update feed.

    The feed has no sale prices, so this is the best available proxy for signal quality.
    An ad's outcome is determined by its latest update.
    """
    latest_status = project(
        get_latest_updates(updates),
        "id",
        is_removed=IS_REMOVAL,
        new_price=f"if(NOT {IS_REMOVAL} AND {CORE_RULES['invalid_price']}, price, NULL)",
    )
    ads = materialize(project(labelled, "id", "price", "opportunity_90"))
    outcomes = statistics.summarise(
        lookup(ads, latest_status, ["id"], ["is_removed", "new_price"]),
        ["opportunity_90"],
        listing_count=statistics.count("price"),
        removed_count=statistics.count_true("is_removed"),
        lowered_count=statistics.count_true("new_price < price"),
        raised_count=statistics.count_true("new_price > price"),
        median_price_change=statistics.median("nullif(new_price - price, 0)"),
    )
    count_columns = [name for name in outcomes.columns if name.endswith("_count")]
    return with_all_labels(outcomes, {"opportunity_90": LABELS}, zeros=count_columns)
