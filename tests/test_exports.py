"""Exports to stable paths, and file jobs on storage accessible only through Hadoop."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from forecourt.errors import MissingInputError
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.plans import serving
from forecourt.session import forced_setting
from forecourt.sources import exports, files
from forecourt.sources.tables import read_with_schema
from tests.made_up import ad, csv_edge_case_texts

COLUMN_TYPES = {"id": "bigint"}


def read_plainly(path: Path) -> list[str]:
    texts = []
    for part in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with part.open(newline="", encoding="utf-8") as file:
            texts += [record["text"] for record in csv.DictReader(file)]
    return texts


def numbers(spark, num_rows: int, label: str, partitions: int = 3):
    return project(
        spark.range(num_rows, numPartitions=partitions), "id", text=f"'{label}'"
    )


def test_export_overwrites_in_place_only_on_success(spark, tmp_path):
    export_dir = tmp_path / "new parent" / "extract"
    texts = [*csv_edge_case_texts(2), "é😀\t"]
    df = create_local_dataframe(
        spark, "id bigint, text string", enumerate(texts)
    ).repartition(4)
    exports.export_csv({str(export_dir): df})
    (export_dir / "notes.txt").write_text("keep me")
    with pytest.raises(PySparkException):
        failing_df = project(df, text="if(id < 9, text, raise_error('stopped'))")
        exports.export_csv(
            {str(export_dir): df.limit(1), str(tmp_path / "other"): failing_df}
        )
    assert sorted(read_plainly(export_dir)) == sorted(texts)

    exports.export_csv({str(export_dir): df.filter("id = 0").coalesce(1)})
    assert read_plainly(export_dir) == ["a"]
    assert read_with_schema(spark, str(export_dir), COLUMN_TYPES).collect() == [
        (0, "a")
    ]
    assert (export_dir / "notes.txt").read_text() == "keep me"
    assert not list(export_dir.glob("_staged*"))


@pytest.mark.parametrize("can_relink", [False, True])
def test_export_to_csv_path_writes_single_file_in_row_order(
    spark, tmp_path, monkeypatch, can_relink
):
    if can_relink:
        resolve = files._resolve

        def resolve_raw_filesystem(spark, path):
            """Use the raw file system, the only local one with native concat support like HDFS."""
            fs, hadoop_path = resolve(spark, path)
            return fs.getRawFileSystem(), hadoop_path

        monkeypatch.setattr(files, "_resolve", resolve_raw_filesystem)
    path = tmp_path / "new" / "extract.csv"
    texts = csv_edge_case_texts(3)
    df = create_local_dataframe(spark, "id bigint, text string", enumerate(texts))
    df = df.repartitionByRange(12, "id").sortWithinPartitions("id")
    with forced_setting(spark, "spark.sql.files.maxRecordsPerFile", "20"):
        exports.export_csv({str(path): df})
    assert read_plainly(path) == texts

    exports.export_csv({str(path): df.limit(0)})
    assert path.read_text() == "id,text\n"
    assert read_with_schema(spark, str(path), COLUMN_TYPES).collect() == []
    assert [name for name in os.listdir(path.parent) if name[0] not in "._"] == [
        path.name
    ]


def test_commit_interrupted_at_any_rename_is_detected_and_recovered(
    spark, tmp_path, monkeypatch
):
    paths = (tmp_path / "market", tmp_path / "signals.csv")
    move_over = files.move_over

    def export(label: str) -> None:
        exports.export_csv(
            {str(path): numbers(spark, 4, label, partitions=2) for path in paths}
        )

    def is_complete(path: Path) -> bool:
        try:
            exports.require_complete_export(spark, str(path))
        except MissingInputError:
            return False
        return True

    export("0")
    # A commit renames two markers, three data files, then the two markers again.
    for max_renames in range(1, 7):
        remaining = iter(range(max_renames))

        def move_or_interrupt(*args, remaining=remaining) -> None:
            if next(remaining, None) is None:
                raise InterruptedError("staged")
            move_over(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move_over", move_or_interrupt)
            export(str(max_renames))
        assert not all(map(is_complete, paths))
        if any(map(is_complete, paths)):
            assert len({text for path in paths for text in read_plainly(path)}) == 1
        else:
            with pytest.raises(MissingInputError, match="not finished"):
                read_with_schema(spark, str(paths[0]), COLUMN_TYPES)

        # A rerun completes the pending commit first, even if its inputs are missing.
        with pytest.raises(MissingInputError, match="absent"):
            serving.publish_extracts(
                spark, *[str(tmp_path / "absent")] * 2, *map(str, paths)
            )
        assert all(map(is_complete, paths))
        assert list(map(read_plainly, paths)) == [[str(max_renames)] * 4] * 2


def test_export_rejects_file_and_directory_mismatch(spark, tmp_path):
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "file").touch()
    for name in ("folder.csv", "file"):
        with pytest.raises(ValueError, match=name):
            exports.export_csv({str(tmp_path / name): numbers(spark, 1, "new")})
