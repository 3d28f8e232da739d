"""Recovery of files rejected for invalid headers. All test files are synthetic."""

import pytest

from forecourt.plans.preparation import ingest_files, recover_refused_files
from forecourt.sources.listing_csv import HEADER_NAMES
from forecourt.sources.store import read_table
from tests.compare import assert_same_rows
from tests.made_up import ad, to_csv_text
from tests.test_csv_records import override_split_size

ADS = [ad(n, vin=f"V{n}", paint_color="red", model="two\nlines") for n in range(40)]


def make_csv_bytes(*extra_columns: str, **renames: str | None) -> bytes:
    """Return ``ADS`` as CSV bytes with columns added, renamed, or dropped (if mapped to None)."""
    columns = [name for name in HEADER_NAMES if renames.get(name, name)]
    header = ",".join([*(renames.get(name, name) for name in columns), *extra_columns])
    return (
        f"{header}\n{to_csv_text(ADS, [*columns, 'state']).partition('\n')[2]}".encode()
    )


def test_headers_are_repaired_only_when_unambiguous(spark, tmp_path):
    contents = [
        make_csv_bytes(),
        make_csv_bytes(
            "Price", VIN="vin", paint_color=" Paint-Color", odometer="MILEAGE"
        ),
        make_csv_bytes(paint_color=None),
        make_csv_bytes("Vin", VIN="vin"),
        make_csv_bytes(VIN="vin", price=None, lat=None),
    ]
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for file_id, content in enumerate(contents):
        (input_dir / f"ads_{file_id}.csv").write_bytes(content)
    with override_split_size(spark, 900):
        repairs_df = recover_refused_files(spark, str(input_dir), f"{tmp_path}/out")

    expected_renames = "vin -> VIN, MILEAGE -> odometer,  Paint-Color -> paint_color"
    assert sorted(repairs_df.drop("file_path").collect()) == [
        (1, expected_renames, "", "", "", True, 40),
        (2, "", "paint_color", "", "", True, 40),
        (3, "", "", "VIN", "", False, 0),
        (4, "vin -> VIN", "lat", "", "price", False, 0),
    ]
    valid_df = ingest_files(spark, str(input_dir), f"{tmp_path}/sound").drop("file_id")
    recovered_df = read_table(spark, f"{tmp_path}/out/listings")
    assert recovered_df.count() == 80
    assert_same_rows(
        recovered_df.filter("file_id = 1").select(valid_df.columns), valid_df
    )
    assert recovered_df.filter("file_id = 2 AND paint_color IS NULL").count() == 40


def test_valid_file_needs_no_repairs(spark, tmp_path):
    (tmp_path / "ads.csv").write_bytes(make_csv_bytes())
    assert recover_refused_files(
        spark, f"{tmp_path}/ads.csv", f"{tmp_path}/out", (), ()
    ).isEmpty()
    assert read_table(spark, f"{tmp_path}/out/listings").isEmpty()


@pytest.mark.parametrize(
    ("alias", "complaint"),
    [
        ("cost", "name=column"),
        ("cost=amount", "not working columns"),
        ("Size=type", "both"),
    ],
)
def test_alias_must_map_to_exactly_one_schema_column(spark, tmp_path, alias, complaint):
    (tmp_path / "ads.csv").write_bytes(make_csv_bytes())
    with pytest.raises(ValueError, match=complaint):
        recover_refused_files(spark, f"{tmp_path}/ads.csv", f"{tmp_path}/out", [alias])
