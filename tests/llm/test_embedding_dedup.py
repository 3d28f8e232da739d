"""Tests for the pigeonhole similarity join on embeddings, checked against brute force."""

import math

import numpy as np
import pytest

from forecourt.llm import embedding_dedup, subspaces
from forecourt.llm.embedding_dedup import link_embeddings
from forecourt.llm.subspaces import Subspaces
from forecourt.operators.frames import create_local_dataframe
from tests.llm.corpus import first_connected, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimensions: int, count: int) -> np.ndarray:
    """Generate clustered vectors with many pairs near a cosine similarity of 0.9."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(count // 6, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.uniform(0.2, 0.45, (count, 1))
    return (centroids[rng.integers(0, len(centroids), count)] + noise) * rng.uniform(
        0.1, 9, (count, 1)
    )


def cosine_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= 0.9


@pytest.mark.parametrize(
    ("dimensions", "halvings"), [(64, 2), (64, 11), (21, 6), (3, 7), (1, 2)]
)
def test_pairs_within_distance_budget_are_compared_once_per_subspace(
    dimensions, halvings
):
    vectors = make_clustered_vectors(dimensions, 300)
    spaces = Subspaces(dimensions, 8, 0.9)
    codes = spaces.encode(vectors)
    is_candidate = np.zeros((300, 300), bool)
    for subspace_index in range(len(spaces)):
        rows, cells, is_primary = spaces.cells(codes, subspace_index, halvings)
        assigned, replicated = np.zeros((2, 300, 2**halvings))
        assigned[rows, cells], replicated[rows, cells] = 1, ~is_primary
        comparison_counts = assigned @ assigned.T - replicated @ replicated.T
        within_budget = spaces.within_budget(codes, codes, subspace_index)
        assert (comparison_counts[within_budget] == 1).all()
        is_candidate |= within_budget
    assert is_candidate[cosine_adjacency_matrix(vectors)].all()


@pytest.mark.parametrize("dimensions", [2, 64, 300])
def test_quantization_has_no_false_negatives_even_with_clipping(dimensions):
    axis_aligned = subspaces._build_rotation_matrix(dimensions).T[np.arange(300) % 2]
    noise = (
        np.random.default_rng(0).normal(size=axis_aligned.shape)
        * 0.33
        / dimensions**0.5
    )
    vectors = axis_aligned + noise
    spaces = Subspaces(dimensions, 8, 0.9)
    codes = spaces.encode(vectors)
    adjacency = cosine_adjacency_matrix(vectors)
    assert adjacency.sum() > len(vectors) and (codes.max() == 127) == (dimensions > 2)
    assert spaces.undivided().within_budget(codes, codes, 0)[adjacency].all()


def test_only_candidate_vectors_are_sent_for_verification(spark, monkeypatch):
    original_verify = embedding_dedup._verify
    assignment_counts = []

    def spy_verify(points_df, *args):
        assignment_counts.extend(len(row.stays) for row in points_df.collect())
        return original_verify(points_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verify", spy_verify)
    unrelated = np.random.default_rng(2).normal(size=(1_000, 64))
    vectors = np.vstack([unrelated, unrelated[:20] + 0.2 * unrelated[20:40]])
    result_df = link_embeddings(
        create_local_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    assert [row.n_links for row in sorted(result_df.collect())] == list(
        cosine_adjacency_matrix(vectors).sum(1) - 1
    )
    assert assignment_counts == [1] * 40


@pytest.mark.usefixtures("as_if_large")
def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_POINTS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_COMPONENTS", 30 * 100)
    base_vectors = make_clustered_vectors(30, 400)
    dense_cluster = (
        base_vectors[0] + np.random.default_rng(1).normal(size=(200, 30)) * 0.01
    )
    vectors = np.vstack(
        [base_vectors, dense_cluster, base_vectors[[7] * 50], 2 * base_vectors[:5]]
    )
    adjacency = cosine_adjacency_matrix(vectors)
    labels = first_connected(range(len(vectors)), lambda a, b: adjacency[a, b])

    result_df = link_embeddings(
        create_local_dataframe(spark, SCHEMA, enumerate(vectors.tolist())), waves=3
    )
    expected = [
        (n, adjacency[n].sum() - 1, label, label == n) for n, label in enumerate(labels)
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("setting", [{"threshold": 0}, {"width": 0}, {"waves": 0}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        link_embeddings(create_local_dataframe(spark, SCHEMA, [(1, [1.0])]), **setting)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    actual = link_embeddings(
        with_clashing_columns(create_local_dataframe(spark, SCHEMA, rows))
    ).collect()
    assert actual == [
        *(
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ),
        *((vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]),
    ]


def test_handles_rare_dimensions_in_large_table_and_similarity_at_threshold(spark):
    common = np.random.default_rng(1).normal(size=(10_000, 16))
    rare = [
        [1.0] * 48,
        [1.1] + [1.0] * 47,
        [2.0] * 3,
        *([1.0] * size for size in range(20, 26)),
    ]
    # Both norms and the dot product are exact: the cosine similarity is 9 / (1 * 10).
    rare += [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]]
    result_df = link_embeddings(
        create_local_dataframe(spark, SCHEMA, enumerate([*common.tolist(), *rare]))
    )

    unit_vectors = common / np.linalg.norm(common, axis=1, keepdims=True)
    link_counts = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(1) - 1
            for chunk in np.split(unit_vectors, 20)
        ]
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [
        *link_counts,
        1,
        1,
        *[0] * 7,
        1,
        1,
    ]
