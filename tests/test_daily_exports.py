"""Tests for day-partitioned exports and overwrites of individual partitions."""

from itertools import product

import pytest

from forecourt.errors import MissingInputError
from forecourt.operators.frames import derive, project
from forecourt.session import forced_setting
from forecourt.sources import exports, files
from forecourt.sources.exports import (
    DayPartitionedTable,
    export_csv,
    recover_interrupted_export,
    get_replaced_days,
)
from forecourt.sources.tables import read_csv
from tests.test_exports import read_plainly

DAYS = FIRST, SECOND, UNDATED = ["2021-01-01", "2021-01-02", "undated"]


def days(spark, label: str):
    """Return a DataFrame with two rows for each of two dates and two rows with a null date."""
    day_expr = "date_add(DATE'2021-01-01', int(nullif(id div 2, 2)))"
    return project(spark.range(6), day=day_expr, text=f"'{label}'")


def test_overwrites_changed_partitions_and_clears_those_without_rows(spark, tmp_path):
    path = str(tmp_path)
    export_csv({path: DayPartitionedTable(days(spark, "old"), "day")})
    assert sorted(part.name for part in tmp_path.glob("*.csv")) == [
        f"part-{day}-00000.csv" for day in DAYS
    ]
    export_csv(
        {
            path: DayPartitionedTable(
                days(spark, "new").dropna(), "day", [SECOND, UNDATED]
            )
        }
    )
    assert read_plainly(tmp_path) == ["old", "old", "new", "new"]
    assert get_replaced_days(spark, path) == [SECOND, UNDATED]


def test_overwrites_all_partitions_when_schema_or_partitioning_changes(spark, tmp_path):
    tables = {
        "whole": days(spark, "whole"),
        "daily": DayPartitionedTable(days(spark, "daily"), "day", [FIRST]),
        "wider": DayPartitionedTable(
            derive(days(spark, "wider"), more="1"), "day", [FIRST]
        ),
        "whole again": days(spark, "whole again"),
    }
    for label, table in tables.items():
        export_csv({str(tmp_path): table})
        assert read_plainly(tmp_path) == [label] * 6


def test_interrupted_partition_overwrite_is_unreadable_until_recovered(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    original_move_over = files.move_over

    def fail_on_second_day(spark, source: str, target: str) -> None:
        if SECOND in target:
            raise InterruptedError("staged")
        original_move_over(spark, source, target)

    export_csv({path: DayPartitionedTable(days(spark, "old"), "day")})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_over", fail_on_second_day)
        export_csv(
            {path: DayPartitionedTable(days(spark, "new"), "day", [FIRST, SECOND])}
        )
    with pytest.raises(MissingInputError, match="not finished"):
        read_csv(spark, path, {})
    recover_interrupted_export(spark, path)
    assert read_plainly(tmp_path) == ["new"] * 4 + ["old"] * 2


def test_skewed_day_is_written_by_multiple_tasks(spark, tmp_path):
    df = project(
        spark.range(20_000, numPartitions=8), day=f"DATE'{FIRST}'", text="string(id)"
    )
    with forced_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"
    ):
        export_csv({str(tmp_path): DayPartitionedTable(df, "day")})
    assert len(list(tmp_path.glob(f"part-{FIRST}-*.csv"))) >= 4
    assert sorted(map(int, read_plainly(tmp_path))) == list(range(20_000))


def test_large_day_partitions_are_written_without_a_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MIN_PART_ROWS", 2)
    day_expr = f"date_add(DATE'{FIRST}', int(nullif(id % 3, 2)))"
    df = project(spark.range(6_000, numPartitions=2), day=day_expr, text="string(id)")
    export_csv({str(tmp_path): DayPartitionedTable(df, "day")})
    for (offset, day), task in product(enumerate(DAYS), range(2)):
        _, *lines = (tmp_path / f"part-{day}-{task:05d}.csv").read_text().splitlines()
        expected_ids = range(3_000 * task + offset, 3_000 * (task + 1), 3)
        assert [int(line.split(",")[1]) for line in lines] == list(expected_ids)

    export_csv({str(tmp_path): DayPartitionedTable(days(spark, "new"), "day", DAYS)})
    assert read_plainly(tmp_path) == ["new"] * 6


def test_empty_partitioned_export_writes_header_and_rejects_single_file_path(
    spark, tmp_path
):
    empty_table = DayPartitionedTable(days(spark, "none").limit(0), "day")
    export_csv({str(tmp_path): empty_table})
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == ["day,text\n"]
    with pytest.raises(ValueError, match="folder"):
        export_csv({str(tmp_path / "extract.csv"): empty_table})
