"""Change detection between an exported extract and the rows that will replace it."""

from pathlib import Path

import pytest
from forecourt.listings.cleaning import clean_listings
from forecourt.operators.changes import count_changes
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.sources.store import publish_table
from tests.made_up import ad, make_df


def get_csv_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.glob("*.csv")}


def test_count_changes_matches_rows_by_key_and_counts_duplicates(spark):
    previous = [(1, "a", None)] * 3 + [(2, "", None), (3, "x", None), (None, "n", "n")]
    current = [
        (1, "a", None),
        (1, "b", None),
        (2, None, None),
        (3, None, "x"),
        (None, "n", "n"),
    ]
    snapshots = ([*previous, (4, "a", "b")], [*current, (5, "a", "b")])
    dfs = (
        create_local_dataframe(spark, "id long, a string, b string", rows)
        for rows in snapshots
    )
    assert count_changes(*dfs, "id", by=[]).collect() == [(7, 2, 3, 2, 1, 6)]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_count_changes_detects_microsecond_difference(spark, kind):
    timestamp_exprs = (
        f"CAST(timestamp_micros({micros}) AS {kind})" for micros in (1, 2)
    )
    dfs = (project(spark.range(1), "id", seen=expr) for expr in timestamp_exprs)
    assert count_changes(*dfs, "id", by=[]).first().changed_rows == 1
