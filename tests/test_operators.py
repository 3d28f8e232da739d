"""Generic operators: correctness against brute force, and partition balance under key skew."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from forecourt.errors import MissingColumnsError
from forecourt.functions.numbers import magnitude_bucket
from forecourt.operators import statistics
from forecourt.operators.components import connected_components
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    project,
    require_columns,
)
from forecourt.operators.lookups import SectionedTable, lookup
from forecourt.operators.nearest import nearest_neighbours
from forecourt.operators.ranks import (
    running_totals,
    top_n_per_group,
    with_descending_rank,
)
from forecourt.operators.vectors import sum_arrays
from tests.scale import largest_partition_share


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="from the ads: price, year$"):
        require_columns(spark.range(1), ["year", "id", "price"], "the ads")


def test_summary_statistics_match_numpy(spark):
    rng = random.Random(1)
    edge_cases = [None, math.nan, 0.0, -0.0, 7.0, 7.0, 1e12]
    rows = [
        (
            rng.choice(["hot", "hot", None, "", f"rare {rng.randrange(300)}"]),
            rng.choice(
                [rng.choice(edge_cases), rng.gauss(0, 50), 40 + rng.random() / 1e6]
            ),
            rng.randrange(1, 4),
        )
        for _ in range(3_000)
    ]
    summary_df = statistics.summarise(
        create_local_dataframe(spark, "key string, x double, copies int", rows),
        ["key"],
        weight="copies",
        size=statistics.count("x"),
        middle=statistics.median("x"),
        mean=statistics.mean("x"),
        spread=statistics.root_mean_square("x"),
    )

    groups = {}
    for key, value, weight in rows:
        if value is not None and not math.isnan(value):
            groups.setdefault(key, []).extend([value] * weight)
    assert {key: tuple(stats) for key, *stats in summary_df.collect()} == {
        key: (
            len(x),
            np.median(x),
            *map(pytest.approx, (np.mean(x), np.square(x).mean() ** 0.5)),
        )
        for key, x in groups.items()
    }


def test_summary_of_empty_input_has_zero_count(spark):
    aggregations = {"size": statistics.count("id"), "middle": statistics.median("id")}
    assert statistics.summarise(spark.range(0), [], **aggregations).collect() == [
        (0, None)
    ]


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_running_totals_for_single_group_are_correct_and_avoid_skew(spark):
    df = project(spark.range(20_000), "id", key="string(NULL)", amount="id % 7")
    totals_df = running_totals(df, ["key"], "id", magnitude_bucket("id"), ["amount"])

    actual = totals_df.toArrow().sort_by("id").to_pandas()
    assert (actual.amount_before == actual.amount.cumsum() - actual.amount).all()
    assert set(actual.amount_total) == {actual.amount.sum()}
    assert largest_partition_share(totals_df) < 0.2


@pytest.mark.parametrize(("dense", "method"), [(True, "dense"), (False, "min")])
def test_ranks_match_pandas(spark, dense, method):
    df = project(spark.range(500), x="if(id % 50 = 0, NULL, double(id * id % 37 - 9))")
    actual = with_descending_rank(df, "x", "place", dense).toArrow().to_pandas()
    expected = actual.x.rank(method=method, ascending=False)
    pd.testing.assert_series_equal(actual.place, expected, check_names=False)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = project(spark.range(1_000), "id", key="id % 2")
    top_df = top_n_per_group(df, ["key"], ["id"], 2)
    assert sorted(top_df.collect()) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
@pytest.mark.parametrize("demand", ["copies", None])
def test_lookup_avoids_skew_on_hot_and_null_keys(spark, demand):
    join_key = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END"
    df = project(spark.range(12_000, numPartitions=2), "id", key=join_key)
    lookup_df = aggregate(
        df.where("key < 6000"), ["key"], copies="count(*)", twice="2 * key"
    )
    joined_df = lookup(
        df, derive(lookup_df, key="int(key)"), ["key"], ["twice"], demand
    )

    assert joined_df.where("twice <=> if(key < 6000, 2 * key, NULL)").count() == 12_000
    assert joined_df.count() == 12_000
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_only_small_sections_are_broadcast(spark, capsys):
    entries_df = project(
        spark.range(300), section="if(id < 3, 'few', 'many')", key="id", value="-id"
    )
    join_keys = {"few": "id", "many": "id", "absent": "id"}
    joined_df = SectionedTable(entries_df).attach(
        spark.range(2, 4), join_keys, prefix="from_"
    )

    joined_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin [_route") == 1
    assert sorted(joined_df.collect()) == [(2, -2, None, None), (3, None, -3, None)]


@pytest.mark.usefixtures("as_if_large")
def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(2)

    def make_points(ids):
        positions = [5.0] * 60 + [float(position) for position in range(60)]
        return [
            (n, rng.choice("aaab" + str(n % 40)), rng.choice(positions)) for n in ids
        ]

    queries = make_points(range(200))
    candidates = make_points(range(1_000, 1_300))
    schema = "id bigint, key string, x double"
    neighbours_df = nearest_neighbours(
        create_local_dataframe(spark, schema, queries),
        create_local_dataframe(spark, schema, candidates),
        keys=["key"],
        along="x",
        carry=["id"],
        count=4,
    )
    assert {row.id: row.neighbours for row in neighbours_df.collect()} == {
        query_id: sorted(
            (abs(x - y), candidate_id)
            for candidate_id, group, y in candidates
            if group == key
        )[:4]
        for query_id, key, x in queries
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(5_000, leaf) for leaf in range(4_000, 4_600)]
    degenerate_edges = [(-1, -2), (-2, -1), (-1, -2), (9_000, 9_000), (9_001, None)]
    edges_df = create_local_dataframe(
        spark, "a bigint, b bigint", chain + star + degenerate_edges
    )
    components_df = connected_components(edges_df)

    members = (
        components_df.toArrow().to_pandas().groupby("component").node.agg(frozenset)
    )
    expected = [range(401), [*range(4_000, 4_600), 5_000], [-1, -2]]
    assert set(members) == set(map(frozenset, expected))


def test_arrays_are_summed_across_partitions(spark):
    def count_remainders(batch):
        yield "remainders", np.bincount(batch["id"].to_numpy() % 37, minlength=37)
        yield "nothing", np.empty(0)

    totals = sum_arrays(spark.range(1_000, numPartitions=5), count_remainders, "bigint")
    assert totals.keys() == {"remainders"}
    assert totals["remainders"].tolist() == [28] + [27] * 36
