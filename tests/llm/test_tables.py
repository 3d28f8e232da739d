"""Tests for the join helpers shared by the corpus operators."""

import pytest

from forecourt.llm.tables import attach, store
from forecourt.operators.frames import project
from tests.scale import count_shuffled_rows


@pytest.mark.usefixtures("as_if_large")
def test_attach_keeps_all_rows_and_skips_shuffle_for_unmatched_rows(spark):
    input_df = project(spark.range(20_000), "id", key="nullif(id, 7)")
    lookup_table = store(
        project(spark.range(0, 20_000, 50), key="id", value="-id", copies="1")
    )
    joined_df = attach(
        input_df, lookup_table, ["key"], demand="copies", sieve=True
    ).select("id", "value")
    assert sorted(joined_df.collect()) == [
        (n, None if n % 50 else -n) for n in range(20_000)
    ]
    assert count_shuffled_rows(joined_df) < 2_000
