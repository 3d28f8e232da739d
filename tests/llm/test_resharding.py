"""Tests for minimum-cost resharding."""

import random
import zlib
from collections import Counter
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from forecourt.errors import DataCheckError
from forecourt.llm import queries
from forecourt.llm.resharding import (
    Transfer,
    with_row_locations,
    plan_transfers,
    reshard,
    with_shard_positions,
)
from forecourt.llm.transport import solve_min_cost_flow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_documents_df,
    with_clashing_columns,
)


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 1


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    row_counts, shard_bytes = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        shard_bytes[row.shard] += size_of(row.text)
    return [shard_bytes[shard] for shard in range(max(shard_bytes) + 1)]


def test_min_cost_flow_matches_brute_force_assignment_cost():
    rng = np.random.default_rng(1)
    for _ in range(150):
        sources = rng.integers(0, 4, 6)
        targets = rng.integers(0, 3, 6)
        supplies = np.bincount(sources, minlength=4)
        demands = np.bincount(targets, minlength=3)
        costs = rng.integers(0, 9, (4, 3))
        flow = solve_min_cost_flow(supplies, demands, costs)
        assert (
            flow.min() >= 0
            and (flow.sum(1) == supplies).all()
            and (flow.sum(0) == demands).all()
        )
        assert (flow * costs).sum() == costs[sources, list(permutations(targets))].sum(
            1
        ).min()


def test_plan_transfers_moves_only_surplus_at_minimum_cost():
    def rack_aware_cost(source: int, target: int) -> int:
        return 1 if source % 2 == target % 2 else 10

    assert plan_transfers({0: 70, 1: 50}, [1, 1, 1, 1], rack_aware_cost) == [
        *(Transfer(0, 0, 30), Transfer(0, 2, 30), Transfer(0, 3, 10)),
        *(Transfer(1, 1, 30), Transfer(1, 3, 20)),
    ]
    with pytest.raises(ValueError, match="Capacities"):
        plan_transfers({0: 1}, [0])


@pytest.mark.usefixtures("as_if_large")
def test_scale_out_rewrites_few_files_and_scale_in_preserves_data(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *(random_text(n, rng.randint(1, 30)) for n in range(3_000)),
        *EDGE_CASE_TEXTS[:-1] * 2,
    ]
    rows = [(None if n % 50 == 0 else n % 2_900, text) for n, text in enumerate(texts)]
    original_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "old", expr("doc_id % 2")
    )
    original_df.repartition(6).write.partitionBy("old").parquet(str(tmp_path / "old"))
    stored_df = with_row_locations(
        spark.read.parquet(str(tmp_path / "old")), col("old")
    )
    total_bytes = sum(map(size_of, texts))
    tolerance = 3 * max(map(size_of, texts))

    scaled_out = reshard(stored_df, [2, 2, 1], str(tmp_path / "grown"))
    actual = with_shard_positions(scaled_out.rows, scaled_out.manifest).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert get_shard_sizes(actual) == pytest.approx(
        [0.4 * total_bytes, 0.4 * total_bytes, 0.2 * total_bytes], abs=tolerance
    )
    moved_bytes = sum(size_of(row.text) for row in actual if row.shard != row.old)
    assert moved_bytes == pytest.approx(0.2 * total_bytes, abs=tolerance)
    assert len({row.file for row in actual if "/old/" in row.file}) >= 8

    scaled_in = reshard(scaled_out.rows, [1], str(tmp_path / "shrunk"))
    assert get_shard_sizes(
        with_shard_positions(scaled_in.rows, scaled_in.manifest).collect()
    ) == [total_bytes]
    assert {row.file for row in actual if row.shard == 0} < {
        r.file for r in scaled_in.manifest.collect()
    }


def test_query_produces_sixteen_shards_balanced_by_bytes(spark, data_dir):
    docs = queries.load_documents(spark, data_dir)
    rows = (
        queries.balanced_shards(spark, data_dir).join(docs, "doc_id", "full").collect()
    )
    assert all(row.size == size_of(row.text) for row in rows)
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    sizes = [row.size for row in rows]
    assert len(rows) == docs.count()
    assert get_shard_sizes(rows) == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(sizes)
    )


def test_assigns_rows_by_byte_midpoint_and_preserves_input_columns(spark, tmp_path):
    texts = [random_text(n, 1 + n % 23) for n in range(300)]
    texts[140:140] = [*EDGE_CASE_TEXTS, random_text(0, 1_500)]
    docs = make_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "'mine' AS file", "7 AS file_row"
    )
    docs.coalesce(1).write.parquet(str(tmp_path / "old one"))
    stored_df = with_row_locations(
        spark.read.parquet(str(tmp_path / "old one")), lit(0)
    )
    layout = reshard(stored_df, [1, 3, 2, 1], str(tmp_path / "new"))

    sizes = list(map(size_of, texts))
    boundaries = [
        sum(sizes) * cumulative_capacity // 7 for cumulative_capacity in (1, 4, 6)
    ]
    midpoints = (end - size / 2 for end, size in zip(accumulate(sizes), sizes))
    actual = sorted(layout.rows.collect(), key=lambda row: row.doc_id)
    assert [row.shard for row in actual] == [
        sum(boundary <= midpoint for boundary in boundaries) for midpoint in midpoints
    ]
    written_df = spark.read.parquet(*map(str, tmp_path.glob("new/files/v*")))
    assert set(written_df.select("file", "file_row").collect()) == {("mine", 7)}

    for condition in ("doc_id % 2 = 0", "doc_id < 100"):
        with pytest.raises(DataCheckError, match="whole files"):
            reshard(stored_df.filter(condition), [1, 1], str(tmp_path / "refused"))
