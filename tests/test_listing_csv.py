"""CSV ingestion, checked against Python's built-in CSV reader."""

import csv
import gzip
import io
import random
import re
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from forecourt.errors import MissingColumnsError, MissingInputError
from forecourt.plans.preparation import check_deliveries, ingest_files
from forecourt.sources import store
from forecourt.sources.listing_csv import HEADER_NAMES
from forecourt.sources.schemas import LISTING
from forecourt.sources.tables import read_raw_listings
from forecourt.streaming.deliveries import watch_deliveries
from tests.compare import assert_same_rows
from tests.made_up import ad, make_arrow_table, csv_edge_case_texts, to_csv_text

RECORD_SCHEMA = {"file_id": "bigint"} | LISTING | {"posting_date": "timestamp"}
HEADER = ",".join(HEADER_NAMES)


def parse_value(text: str, data_type: str) -> object:
    if data_type == "string":
        return text or None
    if data_type == "timestamp":
        try:
            matches_format = re.fullmatch(r".{10}T.{8}(Z|[+-]\d\d:?\d\d)", text)
            return datetime.fromisoformat(text) if matches_format else None
        except ValueError:
            return None
    if not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    return float(text) if data_type == "double" else int(text)


def parse_records(file_id: int, content: str) -> list[dict] | None:
    """Parse CSV content into typed records, or return None if a required column is missing."""
    header, *rows = list(
        filter(None, csv.reader(io.StringIO(content, newline="")))
    ) or [[]]
    if not set(HEADER_NAMES) <= set(header):
        return None
    return [
        {"file_id": file_id}
        | {
            key.lower(): parse_value(fields.get(key, ""), RECORD_SCHEMA[key.lower()])
            for key in HEADER_NAMES
        }
        for fields in (dict(zip(header, row)) for row in rows)
    ]


def is_valid(record: dict) -> bool:
    bounds = {"price": (500, 250_000), "year": (1900, 2022), "odometer": (0, 500_000)}
    if None in (
        record[name] for name in (*bounds, "manufacturer", "model", "posting_date")
    ):
        return False
    return all(low <= record[name] <= high for name, (low, high) in bounds.items())


@pytest.fixture(params=["data_dir", "hostile_dir"])
def archive(request) -> tuple[str, dict[int, list[dict] | None]]:
    dataset_dir = request.getfixturevalue(request.param)
    files = pq.read_table(f"{dataset_dir}/listing_files.parquet").to_pylist()
    return dataset_dir, {
        f["file_id"]: parse_records(f["file_id"], f["content"]) for f in files
    }


def test_malformed_files_are_loaded_or_rejected(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    contents = [
        f'{HEADER}\r\n1,12.5\r\n\r\n\n2,call,NaN,  Acme ,"a\r\nb"\n3,"12,500",1e3,"",c:\\',
        f"{HEADER}\n4{',' * 20}2021-01-01T00:00:00Z,surplus,fields\n{HEADER}\n#5,6\n  \n",
        to_csv_text(
            [ad(6, model='the "6"')], ("seller, or agent", *reversed(HEADER_NAMES))
        ),
        HEADER,
        HEADER.lower().replace("price", "cost") + "\n" + "," * 30_000,
        "",
        f'\n\r\n{HEADER}\r\n"\r",7,,"abc\r"\r\n8,,,,"last\r"\n9{",x" * 21_000}\n10,,,5" rims,a\n',
    ]
    (tmp_path / "in box").mkdir()
    for file_id, content in enumerate(contents):
        (tmp_path / "in box" / f"ads é_{file_id}.csv").write_bytes(content.encode())

    loaded_df = ingest_files(spark, str(tmp_path / "in box"), str(tmp_path / "out"))
    expected = [
        r
        for file_id, text in enumerate(contents)
        for r in parse_records(file_id, text) or ()
    ]
    assert_same_rows(loaded_df, make_arrow_table(expected, RECORD_SCHEMA))
    watch_deliveries(spark, str(tmp_path / "in box"), str(tmp_path / "live"))
    streamed_df = store.read_table(spark, str(tmp_path / "live" / "listings"))
    assert_same_rows(streamed_df.drop("file_path"), loaded_df)
    rejected_files = store.read_table(
        spark, str(tmp_path / "out" / "refused_files")
    ).collect()
    assert {row.file_id: row.missing_columns for row in rejected_files} == {
        4: "VIN, price",
        5: ", ".join(sorted(HEADER_NAMES)),
    }


def test_text_round_trips_across_column_positions_and_dialects(spark, tmp_path):
    ads = [ad(1, model=text, fuel=text, state=text) for text in csv_edge_case_texts(4)]
    header = (
        "model",
        *(name for name in HEADER_NAMES if name not in ("model", "state")),
        "state",
    )
    dialects = product(("\n", "\r\n"), (csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    expected = []
    for file_id, (line_end, quoting) in enumerate(dialects):
        content = to_csv_text(ads, header, lineterminator=line_end, quoting=quoting)
        (tmp_path / f"ads_{file_id}.csv").write_bytes(content.encode())
        expected += parse_records(file_id, content)

    loaded_df = ingest_files(spark, str(tmp_path), str(tmp_path / "_out"))
    assert_same_rows(loaded_df, make_arrow_table(expected, RECORD_SCHEMA))


def test_check_deliveries_reads_only_headers(spark, tmp_path):
    # The gzip file is deliberately truncated, so reading it in full would fail.
    compressed = gzip.compress(
        f"\n{HEADER}\n".encode() + random.Random(1).randbytes(2_000_000)
    )
    (tmp_path / "ads_1.gz").write_bytes(compressed[:1_000_000])
    (tmp_path / "ads_2.csv").write_text(to_csv_text([], quoting=csv.QUOTE_ALL))
    (tmp_path / "ads_3.csv").write_text(HEADER.replace("VIN", "vin,Zip,vin"))

    layouts = sorted(
        check_deliveries(spark, str(tmp_path), str(tmp_path / "_out")).collect()
    )
    assert [(*row[:2], *row[3:]) for row in layouts] == [
        (1, 2, 21, "", "", True),
        (3, 1, 23, "VIN", "Zip, vin", False),
    ]
    assert [
        row.file_id for row in store.read_table(spark, str(tmp_path / "_out")).collect()
    ] == [3]


@pytest.mark.parametrize("job", [ingest_files, check_deliveries])
def test_missing_input_directory_raises(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="absent"):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_read_raw_listings_accepts_single_csv_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text(to_csv_text([ad(1), ad(2)]))
    (tmp_path / "bad.csv").write_text(to_csv_text([ad(1)], HEADER_NAMES[2:]))
    assert read_raw_listings(spark, str(tmp_path / "good.csv")).count() == 2
    with pytest.raises(MissingColumnsError, match="id, price$"):
        read_raw_listings(spark, str(tmp_path / "bad.csv"))
