"""Record-level audits of input files. All test files and their defects are synthetic."""

from forecourt.plans.preparation import audit_records, ingest_files
from forecourt.sources.listing_csv import HEADER_NAMES
from forecourt.sources.store import read_table
from tests.made_up import ad, to_csv_text, write
from tests.test_csv_records import override_split_size

HEADER = ",".join(HEADER_NAMES) + "\n"
EMPTY_FIELDS = "," * (len(HEADER_NAMES) - 5)

MALFORMED_CSV = HEADER + "".join(
    [
        f'1,900,2015,acme,"two\nlines"{EMPTY_FIELDS}\n\n',
        f'2.5,"12,500","",acme,5" rims{EMPTY_FIELDS}soon\r\n',
        "3,900\n",
        f"4,900,2015,acme,comet{EMPTY_FIELDS},more,still more\n",
        f'5,900,2015,acme,"comet" gt{EMPTY_FIELDS}\n',
        '6,900,2015,"never closed\n7',
    ]
)


def test_audit_faults_match_values_nulled_on_ingest_across_input_splits(
    spark, tmp_path
):
    ad_ids = range(1, 301)
    ads = [
        ad(n, price="call" if n % 7 == 0 else 900, model="a\n" * (n % 3))
        for n in ad_ids
    ]
    path = tmp_path / "ads.csv"
    path.write_bytes(to_csv_text(ads, HEADER_NAMES[::-1]).encode())
    with override_split_size(spark, 700):
        audit_records(spark, str(path), f"{tmp_path}/audit")
        loaded_df = ingest_files(spark, str(path), f"{tmp_path}/loaded")

    faults_df = read_table(spark, f"{tmp_path}/audit/faults").select(
        "record_number", "field_number"
    )
    null_price_ids = sorted(
        row.id for row in loaded_df.filter("price IS NULL").collect()
    )
    assert null_price_ids == list(ad_ids[6::7])
    assert sorted(faults_df.collect()) == [(ad_id, 20) for ad_id in null_price_ids]
