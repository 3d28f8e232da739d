"""Tests for versioned table storage and scratch tables."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from forecourt.errors import ForecourtError, MissingInputError
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.session import default_settings
from forecourt.sources import scratch, store
from tests import made_up
from tests.compare import assert_same_rows
from tests.scale import count_shuffled_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return project(spark.range(5), id="if(id < 4, id, raise_error('stopped'))")


def test_republish_replaces_table_without_deleting_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    original_df = store.publish_table(spark.range(3), str(tmp_path))
    store.publish_table(spark.range(5, 7), str(tmp_path))

    assert ids(store.read_table(spark, str(tmp_path))) == [5, 6]
    assert (
        ids(original_df)
        == ids(store.read_table(spark, str(tmp_path), as_of=1))
        == [0, 1, 2]
    )
    assert unrelated_file.exists()


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    path = str(tmp_path)
    store.publish_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        store.publish_table(make_failing_df(spark), path)
    assert ids(store.read_table(spark, path)) == [0, 1, 2]

    store.publish_table(spark.range(1), path)
    assert ids(store.read_table(spark, path)) == [0]


def test_reading_missing_or_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="not found"):
        store.read_table(spark, str(tmp_path / "absent"))
    made_up.write(tmp_path / "v000001-0badc0de" / "part.parquet", [made_up.ad(1)])
    with pytest.raises(MissingInputError, match="Nothing complete"):
        store.read_table(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'say "a", b',
        "two\nlines\r\n",
        "back\\slash\\",
        "#1",
        '""',
    ]
    amounts = [None, math.nan, math.inf, -0.1, 1e-7, 1e21, 12_345.678901234567, 0.0]
    schema = {"id": "bigint", "text": "string", "amount": "double", "time": "timestamp"}
    rows = zip(range(8), texts, amounts, [None, *(made_up.at(n / 7) for n in range(7))])
    df = made_up.make_df(spark, (dict(zip(schema, row)) for row in rows), schema)

    store.publish_csv(df, str(tmp_path))
    assert_same_rows(store.read_table(spark, str(tmp_path)), df)
    headers = {file.read_text().partition("\n")[0] for file in tmp_path.glob("*/*.csv")}
    assert headers == {"id,text,amount,time"}


def test_csv_round_trip_preserves_edge_case_text_in_every_column(spark, tmp_path):
    rows = ([text] * 3 for text in [*made_up.csv_edge_case_texts(4), "\ufeff", "\t"])
    df = create_local_dataframe(spark, "a string, b string, c string", rows)
    assert_same_rows(store.publish_csv(df, str(tmp_path)), df)


def test_batch_append_is_idempotent(spark, tmp_path):
    path = str(tmp_path)
    store.BatchWriter(spark, path).append(spark.range(2), "first")
    store.BatchWriter(spark, path).append(spark.range(1, 3), "second")
    assert ids(
        store.BatchWriter(spark, path).append(make_failing_df(spark), "first")
    ) == [0, 1]
    assert ids(store.read_table(spark, path)) == [0, 1, 1, 2]


def test_batch_writer_does_not_list_versions_after_init(spark, tmp_path, monkeypatch):
    writer = store.BatchWriter(spark, str(tmp_path))
    monkeypatch.delattr(store, "versions")
    for batch_id in range(3):
        writer.append(spark.range(batch_id, batch_id + 1), str(batch_id))
    assert ids(writer.read()) == [0, 1, 2]


@pytest.mark.parametrize("pending", [1, 32])
def test_upsert_inserts_updates_and_deletes_by_key(
    spark, tmp_path, monkeypatch, pending
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", pending)
    batches = [
        [("a", 1), ("b", 1), (None, 1), ("gone", 0)],
        [("a", 2), (None, 2), ("c", 2)],
        [("b", 0), ("c", 0)],
        [("c", 4)],
    ]
    for batch_id in (0, 1, 2, 3, 1):
        batch_df = create_local_dataframe(
            spark, "key string, value int", batches[batch_id]
        )
        writer = store.BatchWriter(spark, str(tmp_path))
        writer.upsert(batch_df, str(batch_id), ["key"], delete_where="value = 0")
    stored_rows = store.read_table(spark, str(tmp_path)).collect()
    assert sorted(stored_rows, key=str) == sorted(
        [("a", 2), ("c", 4), (None, 2)], key=str
    )


def test_upsert_merge_splits_skewed_partitions(spark, tmp_path, capsys):
    skewed_df = project(
        spark.range(80_000, numPartitions=8), key="id * (id % 2)", value="hash(id)"
    )
    store.publish_table(skewed_df, str(tmp_path))
    store.BatchWriter(spark, str(tmp_path)).upsert(
        skewed_df.filter("key = 1"), "edit", ["key"]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, skew_join_conf):
        merged_df = store.read_table(spark, str(tmp_path))
        assert merged_df.toArrow().num_rows == 80_000
    merged_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_upsert_merge_can_skip_shuffle_for_unaffected_rows(spark, tmp_path):
    writer = store.BatchWriter(spark, str(tmp_path))
    writer.upsert(
        project(spark.range(5_000), id="nullif(id, 0)", text="'old'"), "a", ["id"]
    )
    changes_df = project(spark.range(0, 5_100, 100), id="nullif(id, 0)", text="'new'")
    writer.upsert(changes_df, "b", ["id"], delete_where="id <=> 100")

    merged_df = store.read_table(spark, str(tmp_path), sieve=True)
    assert len(merged_df.collect()) == 5_000
    assert count_shuffled_rows(merged_df) < 500
    assert_same_rows(merged_df, writer.read())


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert Path(file_uri.removeprefix("file://")).is_relative_to(shared_folder)


def test_missing_shared_folder_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ForecourtError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
