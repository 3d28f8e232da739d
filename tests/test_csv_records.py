"""Tests for parallel CSV reads on synthetic files, using Python's CSV reader as the reference."""

import csv
import gzip
import io
import math
import random
import struct
from datetime import date
from pathlib import Path

import pytest

from forecourt.errors import DataCheckError, MissingInputError
from forecourt.functions.numbers import format_decimal
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.session import default_settings
from forecourt.sources import csv_records
from forecourt.sources.tables import read_csv, read_with_schema, with_record_numbers
from forecourt.sources.text_files import TextFiles
from tests.scale import largest_partition_share


def override_split_size(spark, split_bytes: int):
    """Temporarily set the input split size and let each task read several small files."""
    settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 16,
    }
    return default_settings(
        spark, {f"spark.sql.files.{k}": str(v) for k, v in settings.items()}
    )


def read_records_in_order(spark, path) -> list[tuple]:
    numbered_df = with_record_numbers(read_csv(spark, str(path), {})).orderBy(
        "record_number"
    )
    rows = numbered_df.collect()
    assert [row.record_number for row in rows] == list(range(1, len(rows) + 1))
    return [tuple(row)[:-1] for row in rows]


def random_csv_text(rng: random.Random) -> str:
    """Generate CSV text mixing well-formed quoted fields and unquoted fields with stray quotes.

    Some quoted fields are longer than an input split.
    """

    def generate_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "x", '5" rims', 'x""', 'x"y"z"'])
        tokens = rng.choices(
            ["x", '""', ",", "\n", "\r\n", "\r"], k=rng.choice([0, 2, 5, 90])
        )
        return f'"{"".join(tokens)}"'

    def choose_line_ending() -> str:
        return rng.choice(["\n", "\r\n", "\n\n\r\n"])

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 4))) for _ in range(40)
    ]
    prefix = rng.choice(["", "\ufeff", "\r\n" * 70])
    body = "".join(choose_line_ending() + line for line in lines)
    return prefix + "a,b,c" + body + rng.choice(["", "\n"])


@pytest.mark.parametrize(
    ("split_bytes", "paths"), [(23, "spark"), (401, "as_if_large")]
)
def test_preserves_records_and_order_across_split_boundaries(
    spark, tmp_path, request, split_bytes, paths
):
    request.getfixturevalue(paths)
    expected = []
    for file_index in range(5):
        content = random_csv_text(random.Random(file_index + split_bytes))
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
        _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
        expected += [(*record, "")[:3] for record in records]

    with override_split_size(spark, split_bytes):
        actual = read_records_in_order(spark, tmp_path)
    assert [tuple(text or "" for text in record) for record in actual] == expected


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("note", ['"one line"', '"two\n""lines"""'])
def test_reads_large_file_in_parallel_without_python_udfs(spark, tmp_path, note):
    (tmp_path / "a.csv").write_text(
        "id,note\n" + "".join(f"{n},{note}\n" for n in range(20_000))
    )
    with override_split_size(spark, 4_000):
        df = read_csv(spark, str(tmp_path / "a.csv"), {"id": "bigint"}).drop("_origin")
    assert project(df, "count(*)", "sum(id)", "count(DISTINCT note)").first() == (
        (20_000, sum(range(20_000)), 1)
    )
    assert largest_partition_share(df) < 0.3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
    assert ("hashpartitioning" in plan) == ("\n" in note)


def test_unclosed_quote_stops_at_end_of_header_or_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,"b\n1,2\n3,"4\n5\n')
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'a,"b\n7,8\n'))
    assert read_records_in_order(spark, tmp_path) == [
        ("1", "2"),
        ("3", '"4\n5'),
        ("7", "8"),
    ]


def test_rejects_unclosed_quote_over_size_limit_before_merging_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_QUOTED_BYTES", 2_000)
    lines = "1,2\n" * 300
    (tmp_path / "long.csv").write_text("a,b\n" + f'3,"{lines}"\n' * 4)
    (tmp_path / "stray.csv").write_text(f'a,b\n{lines}3,"4\n{lines * 4}')
    with override_split_size(spark, 500):
        assert read_records_in_order(spark, tmp_path / "long.csv") == [("3", lines)] * 4
        with pytest.raises(
            DataCheckError, match="after byte 1000 of .*stray.csv stays open"
        ):
            read_csv(spark, str(tmp_path / "stray.csv"), {})


def test_directory_read_uses_per_file_headers_and_applies_schema(spark, tmp_path):
    (tmp_path / "a+b 1.csv").write_text('id,day,free text\n1,2021-01-02,""\nx,,\n')
    (tmp_path / "b%20.csv").write_text("free text,id,day\nkept,3,soon\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not a table")
    schema = {"id": "bigint", "day": "date", "absent": "int"}
    df = read_with_schema(spark, str(tmp_path), schema)
    assert df.dtypes == [("id", "bigint"), ("day", "date"), ("free text", "string")]
    assert set(df.collect()) == {
        (1, date(2021, 1, 2), ""),
        (None,) * 3,
        (3, None, "kept"),
    }

    with pytest.raises(MissingInputError, match="no CSV header"):
        read_csv(spark, str(tmp_path / "empty.csv"), schema)
    (tmp_path / "c.csv").write_text("id\n4\n")
    with pytest.raises(DataCheckError, match="differ"):
        read_csv(spark, str(tmp_path), schema)


def test_first_lines_covers_every_file_and_preserves_session_config(spark, tmp_path):
    contents = {
        f"{file_index}": f"\n\nfirst {file_index}\nsecond" for file_index in range(70)
    }
    for name, content in (
        contents | {"blank": "\r\n", "void": "", "_hidden": "x"}
    ).items():
        (tmp_path / name).write_bytes(content.encode())
    source = TextFiles.at(spark, str(tmp_path))
    original_conf = spark.conf.getAll

    actual = {
        path.rpartition("/")[2]: text for path, text in source.first_lines().collect()
    }
    assert actual == {name: f"first {name}" for name in contents} | {
        "blank": "",
        "void": "",
    }
    assert source.without_content().collect() == [(f"file:{tmp_path}/void",)]
    assert spark.conf.getAll == original_conf


def test_format_decimal_round_trips_doubles_without_scientific_notation(spark):
    random_doubles = struct.unpack("500d", random.Random(1).randbytes(4_000))
    values = [
        0.0,
        1e7,
        -12345678.5,
        1e-3,
        9.9e-4,
        5e-324,
        1.7e308,
        *filter(math.isfinite, random_doubles),
    ]
    formatted = project(
        create_local_dataframe(spark, "x double", zip(values)), format_decimal("x")
    ).collect()
    assert [float(text) for (text,) in formatted] == values
    assert not any("e" in text.lower() for (text,) in formatted)


def test_materialized_lines_are_much_smaller_than_source_file(
    spark, tmp_path, monkeypatch
):
    rng, path = random.Random(1), tmp_path / "ads.csv"
    words = [
        "sedan",
        "pickup",
        "automatic",
        "manual",
        "clean",
        "salvage",
        "gas",
        "diesel",
    ]
    lines = (",".join(rng.sample(words, 4)) for _ in range(50_000))
    path.write_text("\n".join(["a,b,c,d", *lines]))
    materialized_dfs = []
    original_materialize = csv_records.materialize

    def materialize_spy(df, **options):
        materialized_dfs.append(original_materialize(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    assert read_csv(spark, str(path), {}).count() == 50_000
    part_files = (
        Path(file.removeprefix("file://"))
        for df in materialized_dfs
        for file in df.inputFiles()
    )
    assert sum(part.stat().st_size for part in part_files) < path.stat().st_size / 10
