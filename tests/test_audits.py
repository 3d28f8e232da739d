"""Tests for the data quality audits, using small DataFrames with hand-computed results."""

import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from forecourt.audits import drift, fields, lookalikes, reposts
from forecourt.operators import lookups as joins
from tests.made_up import ad, make_clean_listings, make_df, collect_sorted, make_splits

# Synthetic VINs with the standard 17-character length.
VIN = "ABCDEFGH123456789"
OTHER_VIN = "ZYXWVUTS987654321"


def test_duplicate_rates(spark):
    ads = [
        ad(1, url="a", vin="V"),
        ad(1, url="b", vin="V", model=" Comet"),
        ad(2, vin="V", year=None),
    ]
    assert collect_sorted(reposts.compute_duplicate_rates(make_df(spark, ads))) == [
        ("attributes", 2, 1, 1, 1, 0.5, 2),
        ("id", 3, 2, 1, 1, approx(1 / 3), 2),
        ("url", 2, 2, 0, 0, 0.0, 1),
        ("vin", 3, 1, 1, 2, approx(2 / 3), 3),
    ]


def test_repost_history_normalizes_vins_and_ignores_placeholders(spark):
    ads = [
        *(
            ad(9, 0, vin=VIN),
            ad(2, 2, vin=f" {VIN.lower()}", price=9_500.0),
            ad(3, 2, vin=VIN),
        ),
        *(
            ad(4, vin="0" * 17),
            ad(5, vin="0" * 17),
            ad(6, vin=OTHER_VIN),
            ad(6, vin=OTHER_VIN),
        ),
    ]
    history_df = reposts.build_repost_history(make_clean_listings(spark, ads))
    columns = (
        "post_number",
        "id",
        "previous_id",
        "seconds_since_previous",
        "price_change",
    )
    assert collect_sorted(history_df, *columns) == [
        (1, 9, None, None, None),
        (2, 2, 9, 7_200, -500),
        (3, 3, 2, 0, 500),
    ]


def test_reposts_cluster_transitively_by_vin_and_photo_and_leak_across_splits(spark):
    first = ad(1, vin=VIN)
    second = ad(2, vin=VIN.lower(), image_url="p")
    test_ads = [
        ad(3, image_url="p"),
        ad(3, image_url="p"),
        ad(4, image_url=""),
        ad(5, image_url=""),
    ]
    raw_df = make_df(spark, [first, second, *test_ads])
    assert collect_sorted(reposts.cluster_reposts(raw_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]
    assert collect_sorted(
        reposts.compute_repost_leakage(
            make_splits(spark, train=[first], test=test_ads), raw_df
        )
    ) == [
        ("calibration", 0, 0, 0, 0, None),
        ("test", 4, 3, 2, 1, 0.5),
        ("train", 1, 1, 0, 0, 0.0),
    ]


def test_flags_photos_reused_across_vehicles_or_states(spark):
    ads = [
        *(ad(1, image_url="a", vin=VIN), ad(2, image_url="a", vin=OTHER_VIN)),
        *(ad(3, image_url="b"), ad(4, image_url="b", state="XB")),
        *(ad(5, image_url="c", vin=VIN), ad(6, image_url="c", vin="none", state=" XA")),
    ]
    assert collect_sorted(reposts.find_reused_photos(make_df(spark, ads))) == [
        ("a", 2, 2, 1),
        ("b", 2, 0, 2),
    ]


def test_odometer_anomalies(spark):
    miles = (1_199, 1_200, 60_000, 60_000, 60_000, 60_000, 99_999, 350_000, 350_001)
    ads_df = make_clean_listings(
        spark, [ad(n, odometer=float(reading)) for n, reading in enumerate(miles)]
    )
    actual = collect_sorted(
        fields.find_odometer_anomalies(ads_df), "id", "typical_odometer", "anomaly"
    )
    assert actual == [
        (0, 60_000, "too_low"),
        (6, 60_000, "placeholder"),
        (8, 60_000, "too_high"),
    ]


def test_location_is_valid_only_near_market_center(spark):
    coordinates = [(40.0, -100.0)] * 3 + [
        (42.0, -100.0),
        (37.0, -100.0),
        (0.0, 0.0),
        (91.0, 0.0),
        (None, 1.0),
    ]
    ads_df = make_clean_listings(
        spark, [ad(n, lat=lat, long=long) for n, (lat, long) in enumerate(coordinates)]
    )
    km_per_degree = 6_371 * math.pi / 180
    assert collect_sorted(fields.validate_locations(ads_df))[2:] == [
        *(
            (2, 0, True),
            (3, approx(2 * km_per_degree), True),
            (4, approx(3 * km_per_degree), False),
        ),
        *((5, None, False), (6, None, False), (7, None, False)),
    ]


def test_price_leak_detection_is_exact_for_amounts_of_any_length(spark):
    cases = [
        (12_500.5, "was $13,000, now $012,500.00", 2, True),
        (12_500.0, "$ 12500 or $125,000", 1, False),
        (0.0, "$000", 1, True),
        *((price, "$5", 1, False) for price in (None, math.nan, math.inf, -5.0)),
    ]
    for price in (2.0**60, 1e18, 1e40, 1.7e308):
        cases += [
            (price, f"${int(price):,}", 1, True),
            (price, f"${int(price) + 1}", 1, False),
        ]
    ads = [
        ad(n, price=price, description=text)
        for n, (price, text, _, _) in enumerate(cases)
    ]
    actual = collect_sorted(
        fields.find_price_leaks(
            make_df(spark, [*ads, ad(99, description="only $ signs")])
        )
    )
    assert [row[2:] for row in actual] == [case[2:] for case in cases]


def test_model_names_map_to_most_frequent_spelling_per_manufacturer(spark):
    ads = [
        ad(1, model=name) for name in ("f-150", "F-150", "f150", "f 150", "b c", "bc")
    ]
    mapping_df = fields.map_model_spellings(
        make_clean_listings(spark, [*ads, ad(2, manufacturer="bolt", model="f150")])
    )
    assert collect_sorted(
        mapping_df, "manufacturer", "model", "model_clean", "name_count"
    ) == [
        *(("acme", "b c", "b c", 2), ("acme", "bc", "b c", 2)),
        *(("acme", name, "f-150", 4) for name in ("f 150", "f-150", "f150")),
        ("bolt", "f150", "f150", 1),
    ]


def test_missing_rates_count_nulls_and_blanks_by_day(spark):
    ads = [
        ad(1, fuel="gas"),
        ad(2, fuel=" ", price=math.nan),
        ad(3),
        ad(4),
        ad(5, 24, fuel=""),
    ]
    rates_df = fields.compute_missing_rates(make_df(spark, ads)).filter(
        "column_name IN ('fuel', 'price')"
    )
    assert collect_sorted(rates_df) == [
        (date(2020, 12, 20), "fuel", 4, 2, 1, 0.75),
        (date(2020, 12, 20), "price", 4, 1, 0, 0.25),
        (date(2020, 12, 21), "fuel", 1, 0, 1, 1.0),
        (date(2020, 12, 21), "price", 1, 0, 0, 0.0),
    ]


def test_category_and_price_drift(spark):
    splits = make_splits(
        spark,
        train=[
            ad(n, price=1_000.0 * n, fuel="gas" if n > 1 else None)
            for n in (1, 2, 3, 4)
        ],
        test=[ad(5, price=3_000.0, fuel="gas"), ad(6, price=9_000.0, fuel="electric")],
    )
    fuel_shift_df = drift.compute_category_shift(splits).filter("feature = 'fuel'")
    assert collect_sorted(
        fuel_shift_df, "value", "train_share", "test_share", "feature_shift"
    ) == [
        ("electric", 0, 0.5, 0.5),
        ("gas", 0.75, 0.5, 0.5),
        ("unknown", 0.25, 0, 0.5),
    ]
    assert collect_sorted(drift.compute_distribution_shift(splits, ["price"])) == [
        ("price", "calibration", 4, 0, 2_500, None, None),
        ("price", "test", 4, 2, 2_500, 6_000, 0.5),
    ]


def test_near_duplicates_at_mileage_and_price_thresholds(spark):
    def make_pair(first_id: int, **overrides) -> list[dict]:
        return [
            ad(first_id, 0, model=str(first_id)),
            ad(first_id + 1, 1, model=str(first_id), **overrides),
        ]

    ads = [
        *make_pair(10, odometer=61_000.0, price=9_000.0, state="xb"),
        *make_pair(20, odometer=61_000.5),
        *make_pair(30, odometer=59_999.0),
        *make_pair(40, price=11_000.5),
        *make_pair(50, fuel="gas"),
        *make_pair(60, id=60),
        *(ad(73, 0), ad(71, 5), ad(72, 5, price=10_100.0), ad(72, 5), ad(72, 6)),
    ]
    assert collect_sorted(
        lookalikes.find_near_duplicate_reposts(make_clean_listings(spark, ads))
    ) == [
        (11, 10, 3_600, 1_000, -1_000),
        (71, 73, 18_000, 0, 0),
        (72, 71, 0, 0, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_search_has_unbounded_lookback(spark):
    intervening_ads = [ad(n, n, price=50_000.0) for n in range(1, 900)]
    actual = collect_sorted(
        lookalikes.find_near_duplicate_reposts(
            make_clean_listings(spark, [ad(0), *intervening_ads, ad(900, 900)])
        )
    )
    assert [row[:2] for row in actual] == [
        *((n, n - 1) for n in range(2, 900)),
        (900, 0),
    ]


def expected_latest_lookalikes(ads: list[dict]) -> list[tuple[int, int]]:
    """Pair each ad with its most recent earlier near-duplicate by brute force.

    Assumes all ads describe the same vehicle and each ID is the ad's chronological index.
    """
    miles, prices = (
        np.array([row[name] for row in ads]) for name in ("odometer", "price")
    )
    pairs = []
    for i in range(len(ads)):
        mileage_deltas = miles[i] - miles[:i]
        earlier_prices = prices[:i]
        is_match = (
            (mileage_deltas >= 0)
            & (mileage_deltas <= 1_000)
            & (10 * abs(prices[i] - earlier_prices) <= earlier_prices)
        )
        pairs += [(i, match) for match in np.flatnonzero(is_match)[-1:]]
    return pairs


@pytest.mark.parametrize(
    "odometer",
    [lambda n, total: (100.0, 1_900.0)[n % 2], lambda n, total: 999 * (1 - n / total)],
    ids=["two bands", "falling"],
)
def test_lookup_count_scales_roughly_linearly_with_ad_count(
    spark, monkeypatch, odometer
):
    lookup_counts = []
    original_lookup = lookalikes.lookup

    def lookup_spy(df, *args):
        lookup_counts[-1] += df.count()
        return original_lookup(df, *args)

    monkeypatch.setattr(lookalikes, "lookup", lookup_spy)
    for total in (1_500, 6_000):
        ads = [ad(n, n / 4, odometer=odometer(n, total)) for n in range(total)]
        lookup_counts.append(0)
        actual = collect_sorted(
            lookalikes.find_near_duplicate_reposts(make_clean_listings(spark, ads)),
            "id",
            "previous_id",
        )
        assert actual == expected_latest_lookalikes(ads)
    assert lookup_counts[1] <= 5 * lookup_counts[0]


def test_finds_distant_near_duplicates_despite_false_positive_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(lookalikes, "BLOCK_ADS", 4)
    rng = np.random.default_rng(1)
    miles, prices = rng.uniform(0, 3_000, 600), np.exp(rng.uniform(6.3, 12.4, 600))
    # Each alternating ad has too high a price or mileage to match the last ad,
    # but their combined min/max ranges still suggest a match.
    miles = [500, *[100, 900] * 150, *(miles + 2_000), 500]
    prices = [9_000, *[12_000, 10_000] * 150, *prices, 9_500]
    ads = [ad(n, n, odometer=miles[n], price=prices[n]) for n in range(len(miles))]
    actual = collect_sorted(
        lookalikes.find_near_duplicate_reposts(make_clean_listings(spark, ads)),
        "id",
        "previous_id",
    )
    assert actual == expected_latest_lookalikes(ads) and actual[-1] == (len(ads) - 1, 0)


def test_adjacent_near_duplicates_need_no_block_search(spark, monkeypatch):
    search_row_counts = []
    original_search = lookalikes._search

    def search_spy(pending, blocks, reach):
        search_row_counts.append(pending.count() + blocks.count())
        return original_search(pending, blocks, reach)

    monkeypatch.setattr(lookalikes, "_search", search_spy)
    ads = [ad(n, n, model=str(n % 5), odometer=60_000.0 + 7 * n) for n in range(400)]
    actual = collect_sorted(
        lookalikes.find_near_duplicate_reposts(make_clean_listings(spark, ads * 2)),
        "id",
        "previous_id",
    )
    assert actual == [(n, n - 5) for n in range(5, 400)]
    assert sum(search_row_counts) == 0


def test_finds_near_duplicates_across_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
    monkeypatch.setattr(lookalikes, "BLOCK_ADS", 4)
    rng = np.random.default_rng(2)
    miles = rng.exponential(1_500, 700)
    prices = np.exp(rng.uniform(6.3, 12.4, 700))
    ads = [ad(n, n, odometer=miles[n], price=prices[n]) for n in range(700)]
    matches_df = lookalikes.find_near_duplicate_reposts(
        make_clean_listings(spark, [*ads, *ads[::3]])
    )
    assert collect_sorted(
        matches_df, "id", "previous_id"
    ) == expected_latest_lookalikes(ads)
