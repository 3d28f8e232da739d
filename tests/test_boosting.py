"""Tests for boosted trees: accuracy, early stopping, determinism, intervals and explanations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from forecourt.errors import DataCheckError, MissingColumnsError
from forecourt.listings.cleaning import filter_valid_listings
from forecourt.listings.features import MODEL_INPUTS
from forecourt.listings.splits import Splits
from forecourt.operators import vectors
from forecourt.operators.frames import derive, project
from forecourt.pricing import specialists
from forecourt.pricing.boosting import (
    BoostedModel,
    BoostedTrees,
    Booster,
    growth,
    histograms,
    shards,
    train_together,
    training,
)
from forecourt.pricing.boosting.histograms import Offer, PartialTrees
from forecourt.pricing.boosting.trees import ABSOLUTE, LEAF_PENALTY, Objective, Trees
from forecourt.pricing.medians import SegmentMedians
from forecourt.signals.conformal import CalibratedModel, with_intervals
from forecourt.signals.evidence import explain_signals
from forecourt.signals.opportunities import with_labels
from forecourt.signals.ranges import PriceRangeModel
from forecourt.sources import files
from tests.compare import assert_same_rows
from tests.made_up import ad, make_df
from tests.scale import largest_partition_share

FAST_BOOSTER = Booster(depth=5, learning_rate=0.15, max_trees=150)


def mean_absolute_error(model, ads_df) -> float:
    return project(model.transform(ads_df), "avg(abs(price - prediction))").first()[0]


@pytest.fixture(scope="module")
def fitted(splits):
    return train_together(
        [FAST_BOOSTER], splits.train, splits.calibration, measure_train=True
    )[0]


@pytest.mark.parametrize(
    "setting",
    [
        {"depth": 0},
        {"depth": 13},
        {"learning_rate": 0},
        {"max_trees": 0},
        {"percentile": 1},
        {"loss": "huber"},
    ],
)
def test_rejects_invalid_hyperparameters(setting):
    with pytest.raises(ValueError):
        Booster(**setting)


def test_rejects_invalid_inputs(fitted, splits):
    for price in ("0D", "NULL", "double('nan')"):
        with pytest.raises(DataCheckError, match="present and positive"):
            BoostedTrees(FAST_BOOSTER).fit(
                derive(splits.train, price=f"if(year = 2015, {price}, price)")
            )
    with pytest.raises(DataCheckError, match="held-out"):
        BoostedTrees(FAST_BOOSTER, held_out=splits.calibration.limit(0)).fit(
            splits.train
        )
    with pytest.raises(MissingColumnsError, match="drive, lat$"):
        fitted.model.transform(splits.test.drop("lat", "drive"))


def test_outperforms_segment_medians_on_test_split(fitted, splits):
    baseline_mae = mean_absolute_error(SegmentMedians().fit(splits.train), splits.test)
    assert mean_absolute_error(fitted.model, splits.test) < 0.7 * baseline_mae


def test_model_is_unchanged_by_small_shards_and_frequent_score_checkpoints(
    fitted, splits, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 450)
    monkeypatch.setattr(vectors, "MAX_FETCHED_SUMS", 1)
    monkeypatch.setattr(training, "MAX_UNSTORED_TREES", 40)
    (refitted,) = train_together([FAST_BOOSTER], splits.train, splits.calibration)
    np.testing.assert_equal(tuple(refitted.model.trees), tuple(fitted.model.trees))
    np.testing.assert_equal(refitted.model.leaf_rows, fitted.model.leaf_rows)
    np.testing.assert_equal(refitted.losses[:, 1], fitted.losses[:, 1])


def test_model_is_unchanged_by_histogram_pooling_for_large_tables(
    fitted, splits, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 450)
    monkeypatch.setattr(histograms, "FEWEST_POOLED_ADS", 1)
    (refitted,) = train_together(
        [FAST_BOOSTER], splits.train, splits.calibration, measure_train=True
    )
    np.testing.assert_equal(tuple(refitted.model.trees), tuple(fitted.model.trees))
    np.testing.assert_equal(refitted.model.leaf_rows, fitted.model.leaf_rows)
    np.testing.assert_equal(refitted.losses, fitted.losses)


def test_large_table_passes_replay_few_trees_and_keep_only_latest_checkpoint(
    spark, fitted, splits, monkeypatch
):
    replayed_tree_counts = []
    input_paths = []
    original_add_up = shards.ShardTable.add_up

    def add_up_spy(self, plans):
        replayed_tree_counts.append(len(plans[0].measured.steps))
        input_paths.append(min(self._table.inputFiles()))
        return original_add_up(self, plans)

    monkeypatch.setattr(shards.ShardTable, "add_up", add_up_spy)
    # Simulate a large table, where job startup is negligible compared with processing the rows.
    monkeypatch.setattr(shards, "STORE_START_ADS", 0)
    refitted, _ = train_together(
        [FAST_BOOSTER, FAST_BOOSTER], splits.train, splits.calibration
    )
    np.testing.assert_equal(tuple(refitted.model.trees), tuple(fitted.model.trees))
    np.testing.assert_equal(refitted.losses[:, 1], fitted.losses[:, 1])
    assert sum(replayed_tree_counts) < 2 * refitted.trees_grown
    assert (
        {path for path in input_paths if files.exists(spark, path)}
        == {input_paths[-1]}
        != set(input_paths)
    )


def test_split_selection_aggregates_histograms_across_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 40)
    rng = np.random.default_rng(1)
    features = rng.random((2_560, 6), np.float32)
    # Keep feature 4's signal so weak that most of the 64 shards would pick another feature locally.
    prices = np.exp(
        9 + 0.008 * (features[:, 4] > 0.5) + rng.normal(0, 0.03, len(features))
    )
    df = spark.createDataFrame(pa.table({"price": prices, "_vector": list(features)}))
    objective = Objective(ABSOLUTE, 0.5, 0.1, 9.004)
    empty_trees = Trees.none(1)
    shard_table = shards.ShardTable(
        derive(df, role=str(shards.FIT)), len(features), 1, 9.004, empty_trees
    )
    assert shard_table.edges[4][len(shard_table.edges[4]) // 2] == pytest.approx(
        0.5, abs=0.1
    )

    midpoint_bins = np.uint8(
        [[[edges.searchsorted(0.5) for edges in shard_table.edges]]]
    )
    candidates = Offer(
        PartialTrees(*np.empty((2, 1, 0), np.uint8)),
        np.arange(6)[None, None],
        midpoint_bins,
        1,
    )
    (totals,) = shard_table.add_up(
        {0: shards.PassPlan(objective, empty_trees, empty_trees, [candidates])}
    ).values()
    assert candidates.outcome(totals["choices0"])[0].inputs == 4

    def find_best_feature(row_indices: np.ndarray) -> int:
        bins = np.uint8(
            list(map(np.searchsorted, shard_table.edges, features[row_indices].T))
        )
        gradient_stats = objective.pulls(
            prices[row_indices], np.full(len(row_indices), 9.004)
        )
        return candidates.outcome(
            candidates.choose(candidates.histograms(bins, *gradient_stats))
        )[0].inputs.item()

    assert (
        list(map(find_best_feature, np.arange(len(features)).reshape(64, -1))).count(4)
        < 32
    )


def test_driver_collects_selected_splits_but_not_histograms(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 40)
    rng = np.random.default_rng(3)
    features = rng.random((800, 6), np.float32)
    prices = np.exp(rng.normal(9, 0.3, 800))
    df = spark.createDataFrame(pa.table({"price": prices, "_vector": list(features)}))
    objective = Objective(ABSOLUTE, 0.5, 0.1, 9.0)
    empty_trees = Trees.none(2)
    shard_table = shards.ShardTable(
        derive(df, role=str(shards.FIT)), len(features), 1, 9.0, empty_trees
    )
    candidate_sets = rng.integers(0, 6, (90, 6, 10)), rng.integers(
        0, 150, (90, 6, 10), np.uint8
    )
    candidates = Offer(
        PartialTrees(*np.empty((2, 90, 0), np.uint8)), *candidate_sets, levels=2
    )

    collected_tables = []
    original_to_arrow = type(df).toArrow

    def to_arrow_spy(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    (totals,) = shard_table.add_up(
        {0: shards.PassPlan(objective, empty_trees, empty_trees, [candidates])}
    ).values()

    bins = np.uint8(list(map(np.searchsorted, shard_table.edges, features.T)))
    histograms = candidates.histograms(
        bins, *objective.pulls(prices, np.full(len(prices), 9.0))
    )
    np.testing.assert_equal(totals["choices0"], candidates.choose(histograms).ravel())
    assert 0 < sum(table.nbytes for table in collected_tables) < histograms.nbytes / 100


def test_training_rows_are_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 50)
    cores = spark.sparkContext.defaultParallelism
    # As in a union of two splits, train and held-out rows come from different partitions.
    role_expr = f"if(id < {4_000 * cores}, {shards.FIT}, {shards.HELD_OUT_LOSS})"
    ids_df = spark.range(8_000 * cores, numPartitions=cores)
    df = project(ids_df, role=role_expr, price="1000D + id", _vector="array(float(id))")
    shard_table = shards.ShardTable(df, 8_000 * cores, 1, 9.0, Trees.none(1))

    train_count_expr = f"if(role = {shards.FIT}, length(prices) DIV 8, 0)"
    counts_pdf = (
        project(shard_table._table, task="spark_partition_id()", ads=train_count_expr)
        .toArrow()
        .to_pandas()
    )
    assert counts_pdf.ads.sum() == 4_000 * cores
    assert counts_pdf.groupby("task").ads.sum().between(3_600, 4_400).all()
    assert counts_pdf.ads.max() == 50 * shards.JOINED_SHARDS


def test_multi_level_histogram_splits_match_greedy_search_on_rows():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 8, (9, 3_000), np.uint8)
    gradients = rng.integers(-9, 9, 3_000) + (bins[2] > bins[5])
    weights = rng.integers(1, 4, 3_000)
    partial_trees = PartialTrees(rng.integers(0, 9, (5, 2)), rng.integers(0, 7, (5, 2)))
    candidates = Offer(
        partial_trees,
        rng.integers(0, 9, (5, 3, 6)),
        rng.integers(0, 7, (5, 3, 6)),
        levels=3,
    )
    extended_trees, gradient_sums, weight_sums = candidates.outcome(
        candidates.choose(candidates.histograms(bins, gradients, weights))
    )

    def compute_leaf_sums(conditions: list) -> list[np.ndarray]:
        leaf_ids = sum(
            (bins[i] > threshold) * 2**bit
            for bit, (i, threshold) in enumerate(conditions[::-1])
        )
        return [
            np.bincount(leaf_ids, values, 2 ** len(conditions))
            for values in (gradients, weights)
        ]

    def compute_gain(conditions: list) -> float:
        return sum(
            compute_leaf_sums(conditions)[0] ** 2
            / (compute_leaf_sums(conditions)[1] + LEAF_PENALTY)
        )

    for tree in range(5):
        greedy_trees = []
        for candidate_set in zip(candidates.inputs[tree], candidates.cuts[tree]):
            selected = list(zip(partial_trees.inputs[tree], partial_trees.cuts[tree]))
            for _ in range(3):
                selected = max(
                    ([*selected, condition] for condition in zip(*candidate_set)),
                    key=compute_gain,
                )
            greedy_trees.append(selected)
        assert list(zip(extended_trees.inputs[tree], extended_trees.cuts[tree])) == max(
            greedy_trees, key=compute_gain
        )
        np.testing.assert_equal(
            [gradient_sums[tree], weight_sums[tree]],
            compute_leaf_sums(max(greedy_trees, key=compute_gain)),
        )


@pytest.mark.parametrize(
    "rate", [0.003, 0.02, 0.05, 0.1, 0.15, 0.3, 0.4, 0.5, 0.7, 1.0]
)
def test_block_size_cycle_shrinks_every_error_component(rate):
    shares = np.linspace(0.001, 1, 1_000)[:, None]
    factors = 1 - shares * rate * growth._compute_block_sizes(
        Booster(learning_rate=rate)
    )
    assert np.abs(factors.prod(axis=1)).max() < 1


def test_every_tree_uses_all_training_rows(fitted, splits):
    assert set(fitted.model.leaf_rows.sum(axis=1)) == {splits.train.count()}


def test_learning_curve_best_iteration_matches_truncated_model(fitted, splits):
    (best,) = fitted.learning_curve().where("is_best").collect()
    assert best.tree_count == fitted.model.tree_count
    assert best.train_mae == pytest.approx(
        mean_absolute_error(fitted.model, splits.train)
    )
    assert best.calibration_mae == pytest.approx(
        mean_absolute_error(fitted.model, splits.calibration)
    )
    assert best.calibration_mae == fitted.losses[:, 1].min() < fitted.losses[0, 1]


@pytest.mark.parametrize(
    ("price", "patience"), [("15000D", 10), ("sqrt(15000 * price)", 37)]
)
def test_early_stopping_starts_no_trees_beyond_patience(
    splits, monkeypatch, price, patience
):
    started_tree_counts = []
    original_add_up = shards.ShardTable.add_up

    def add_up_spy(self, plans):
        started_tree_counts.extend(
            len(o.inputs) for o in plans[0].offers if o.stems.inputs.shape[1] == 0
        )
        return original_add_up(self, plans)

    monkeypatch.setattr(shards.ShardTable, "add_up", add_up_spy)
    # These synthetic prices depend on the vehicle partly or not at all, so held-out loss soon rises.
    held_out_df = derive(splits.calibration, price=price)
    (result,) = train_together(
        [replace(FAST_BOOSTER, patience=patience)], splits.train, held_out_df
    )
    assert (
        sum(started_tree_counts)
        == result.trees_grown
        == result.model.tree_count + patience
        < FAST_BOOSTER.max_trees
    )


def test_model_is_independent_of_row_order_partitioning_and_other_boosters(
    fitted, splits
):
    shuffled_df = splits.train.repartition(5).sortWithinPartitions("odometer")
    _, refitted = train_together(
        [Booster(2, 0.5, 20), FAST_BOOSTER], shuffled_df, splits.calibration
    )
    np.testing.assert_equal(tuple(refitted.model.trees), tuple(fitted.model.trees))
    np.testing.assert_equal(refitted.losses[:, 1], fitted.losses[:, 1])


def test_training_does_not_deduplicate_ads(spark):
    ads_df = filter_valid_listings(
        make_df(spark, [ad(1, price=4_000.0)] * 900 + [ad(2, price=40_000.0)] * 100)
    )
    model = BoostedTrees(Booster(2, 0.5, 40)).fit(ads_df)
    assert model.transform(ads_df).first().prediction == pytest.approx(4_000, rel=0.05)


def test_feature_importance_covers_all_features_and_sums_to_100(fitted):
    ranking = sorted(
        fitted.model.feature_importance().collect(), key=lambda row: row.position
    )
    assert {row.feature for row in ranking} == set(MODEL_INPUTS)
    assert sum(row.importance for row in ranking) == pytest.approx(100)
    assert {"vehicle_age", "odometer"} & {row.feature for row in ranking[:3]}


def test_feature_effects_reconstruct_prediction(fitted, splits):
    labelled_df = with_labels(
        with_intervals(fitted.model.transform(splits.test), {90: 9_000.0})
    )
    labelled_df = labelled_df.dropDuplicates(["id"])
    explained_df = explain_signals(labelled_df, fitted.model, reasons=len(MODEL_INPUTS))

    reasons_pdf = explained_df.toArrow().sort_by("position").to_pandas()
    signals = reasons_pdf.assign(
        effect=np.log1p(reasons_pdf.effect_percent / 100)
    ).groupby("id")
    reconstructed = (signals.typical_price.first() * np.exp(signals.effect.sum())).clip(
        lower=500
    )
    np.testing.assert_allclose(reconstructed, signals.prediction.first(), rtol=1e-4)
    assert signals.effect.agg(lambda effects: effects.abs().diff().max() < 1e-12).all()
    assert len(signals) == labelled_df.where("NOT covered_90").count() > 0


def test_encoding_and_feature_effects_share_one_udf_stage(fitted, splits):
    explained_df = fitted.model.explain(splits.test)
    assert explained_df.columns == [*splits.test.columns, "typical_price", "effects"]
    assert (
        explained_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_calibration_scoring_is_balanced_across_cores(spark, splits, monkeypatch):
    partition_shares = []
    original_transform = BoostedModel._transform

    def transform_spy(model, ads_df):
        partition_shares.append(largest_partition_share(ads_df))
        return original_transform(model, ads_df)

    monkeypatch.setattr(BoostedModel, "_transform", transform_spy)
    CalibratedModel.fit(BoostedTrees(Booster(1, 0.5, 2)), splits.train.coalesce(1))
    assert partition_shares == [
        pytest.approx(1 / spark.sparkContext.defaultParallelism, rel=0.1)
    ]


def test_prediction_intervals_reach_target_coverage_and_widen_with_price(splits):
    model = PriceRangeModel.fit(splits.train, splits.calibration, FAST_BOOSTER)
    ads_pdf = model.transform(splits.test).toArrow().to_pandas()
    assert ads_pdf.prediction.between(ads_pdf.lower_90, ads_pdf.upper_90).all()
    assert ads_pdf.lower_90.min() >= 500
    assert (
        0.85 < ads_pdf.price.between(ads_pdf.lower_90, ads_pdf.upper_90).mean() < 0.94
    )
    widths = (
        (ads_pdf.upper_90 - ads_pdf.lower_90)
        .groupby(ads_pdf.prediction > ads_pdf.prediction.median())
        .mean()
    )
    assert widths[True] > 1.5 * widths[False]


def test_encoding_and_interval_bounds_share_one_udf_stage(fitted, splits):
    lower_model, point_model, upper_model = map(fitted.model.cut_to, (5, 10, 20))
    intervals_df = (
        PriceRangeModel(lower_model, point_model, upper_model)
        .transform(splits.test)
        .where("upper_90 > 0")
    )
    assert (
        intervals_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

    ads_pdf = point_model.encoder.encode(intervals_df).toArrow().to_pandas()
    features = np.stack(ads_pdf["_vector"]).T
    prices = [
        np.exp(model.trees.add_to(model.first_score, features))
        for model in (lower_model, point_model, upper_model)
    ]
    np.testing.assert_allclose(ads_pdf.lower_90, np.minimum(*prices[:2]), rtol=1e-12)
    np.testing.assert_allclose(ads_pdf.prediction, prices[1], rtol=1e-12)
    np.testing.assert_allclose(ads_pdf.upper_90, np.maximum(*prices[1:]), rtol=1e-12)


def test_specialist_routing_ignores_price_and_does_not_degrade_accuracy(fitted, splits):
    models = specialists.RoutedModels.fit(
        splits.train, splits.calibration, FAST_BOOSTER
    )
    metrics_by_niche = {row.niche: row for row in models.compare(splits.test).collect()}
    overall = metrics_by_niche.pop(specialists.ALL_VEHICLES)

    assert (
        sum(row.listing_count for row in metrics_by_niche.values())
        == splits.test.count()
    )
    assert overall.single_mae == pytest.approx(
        mean_absolute_error(fitted.model, splits.test)
    )
    assert overall.routed_count > 0
    assert overall.mae_improvement > -0.01
    for niche, row in metrics_by_niche.items():
        assert row.routed_mae == (
            row.specialist_mae if niche in models.routed else row.single_mae
        )

    with_price_df, without_price_df = map(
        models.transform, (splits.test, splits.test.drop("price"))
    )
    assert_same_rows(with_price_df.drop("price"), without_price_df)


def test_routing_evaluates_shared_trees_once_then_specialist_trees(fitted, splits):
    base_model = fitted.model.cut_to(10)
    specialist_models = {
        "classic": fitted.model.cut_to(20),
        "rare": fitted.model.cut_to(30),
    }
    models = specialists.RoutedModels(
        specialists.NicheRouter(splits.train), base_model, specialist_models
    )
    predictions_df = models.transform(splits.test)
    ads_df = models.router.assign(splits.test)

    actual_df = project(predictions_df, "id", prediction="single_price")
    assert_same_rows(actual_df, base_model.transform(ads_df).select("id", "prediction"))
    for niche, model in specialist_models.items():
        actual_df = project(
            predictions_df.where(f"niche = '{niche}'"),
            "id",
            prediction="specialist_price",
        )
        expected_df = model.transform(ads_df.where(f"niche = '{niche}'"))
        assert_same_rows(actual_df, expected_df.select("id", "prediction"))
    assert {
        row.niche for row in predictions_df.dropna(subset="specialist_price").collect()
    } == set(specialist_models)
    assert (
        predictions_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("(_vector#")
        == 1
    )


def test_only_niches_with_training_data_report_a_specialist(spark):
    train_df = filter_valid_listings(
        make_df(spark, [*map(ad, range(20)), ad(20, year=1970.0, price=50_000.0)])
    )
    models = specialists.RoutedModels.fit(train_df, train_df, Booster(1, 0.5, 10))
    comparison_df = models.compare(
        filter_valid_listings(make_df(spark, [ad(1, year=1970.0), ad(2, model="odd")]))
    )
    actual = {
        row.niche: (row.has_specialist, row.specialist_mae is None)
        for row in comparison_df.collect()
    }
    assert (actual["classic"], actual["rare"]) == ((True, False), (False, True))
