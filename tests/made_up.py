"""Synthetic listing data for tests. All manufacturers, VINs, addresses and descriptions are fictional."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from forecourt.listings.cleaning import filter_valid_listings
from forecourt.listings.splits import Splits
from forecourt.sources import schemas
from forecourt.sources.listing_csv import HEADER_NAMES

START = datetime(2020, 12, 20, tzinfo=UTC)
FULL_LISTING = schemas.LISTING | schemas.LISTING_EXTRAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def ad(number: int, hours: float = 0, **changes: object) -> dict:
    """Build a valid raw listing with ID ``number``, posted ``hours`` hours after ``START``."""
    numeric_defaults = {"price": 10_000.0, "year": 2015.0, "odometer": 60_000.0}
    string_defaults = {
        "manufacturer": "acme",
        "model": "comet",
        "state": "xa",
        "region": "north",
    }
    return {
        "id": number,
        **numeric_defaults,
        **string_defaults,
        "posting_date": at(hours).isoformat(),
        **changes,
    }


def update(
    number: int,
    change_kind: str,
    crawled_hours: float,
    received_hours: float,
    fields: Mapping,
) -> dict:
    """Build a listing update, with crawled and received times given in hours after ``START``."""
    timestamps = {"crawled_at": at(crawled_hours), "received_at": at(received_hours)}
    return {"update_id": number, "change_kind": change_kind, **timestamps, **fields}


def make_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    """Build a typed Arrow table from rows, filling missing fields with null."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = FULL_LISTING,
) -> DataFrame:
    """Build a DataFrame from rows, using the raw listing schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_clean_listings(spark: SparkSession, listings: Iterable[Mapping]) -> DataFrame:
    """Clean raw listings and return the valid ones as a DataFrame."""
    return filter_valid_listings(make_df(spark, listings))


def make_splits(spark: SparkSession, **splits: Iterable[Mapping]) -> Splits:
    """Build ``Splits`` from raw listings keyed by split name."""
    listings = (
        {"split": split, **row} for split, rows in splits.items() for row in rows
    )
    return Splits(
        filter_valid_listings(
            make_df(spark, listings, {"split": "string"} | FULL_LISTING)
        )
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[Row]:
    """Collect a small DataFrame as sorted rows, optionally selecting only ``columns``."""
    return sorted(df.select(*columns or "*").collect())


def write(
    path: Path, rows: Iterable[Mapping], columns: Mapping[str, str] = FULL_LISTING
) -> str:
    """Write rows to a single Parquet file, using the raw listing schema by default."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path, write_statistics=False)
    return str(path)


def to_csv_text(
    rows: Iterable[Mapping], header: Sequence[str] = HEADER_NAMES, **dialect
) -> str:
    """Serialize listings to a CSV string with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(header)
    writer.writerows([row.get(name.lower()) for name in header] for row in rows)
    return buffer.getvalue()


def csv_edge_case_texts(max_length: int) -> list[str]:
    """Return all strings of length 1 to ``max_length`` built from a letter and CSV special characters."""
    alphabet = ("a", '"', ",", "\n", "\r", "\\", " ")
    return [
        "".join(chars)
        for n in range(1, max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


class _FuzzDataGenerator(random.Random):
    MAKERS = (
        "acme",
        " Acme\u00a0",
        "ACME",
        "bolt",
        "élan",
        "Élan\t",
        "o'kar",
        "",
        "unknown",
    )
    MODELS = ("comet", "Comet ", "co-met", "c 100", "c-100 4x4", "***", "", "été")
    STATES = ("xa", "xa", "xa", "\u2003XA", "xb", "")
    EDGES = (
        500.0,
        5_000.0,
        10_000.0,
        20_000.0,
        25_000.0,
        50_000.0,
        100_000.0,
        250_000.0,
    )

    def __init__(self, seed: int) -> None:
        super().__init__(seed)

    def spoil(self, value: object, *bad_values: object) -> object:
        return self.choice(bad_values) if self.random() < 0.03 else value

    def often(self, hot_value: object, default: object) -> object:
        return hot_value if self.random() < 0.33 else default

    def amount(self, upper_bound: int) -> float:
        return self.often(
            self.choice(self.EDGES), self.randrange(1_000, 2 * upper_bound) / 2
        )

    def instant(self) -> datetime:
        random_timestamp = START + timedelta(seconds=self.randrange(3_000_000))
        return self.often(at(self.randrange(10) * 72), random_timestamp)

    def ad(self, number: int) -> dict:
        posted_at = self.instant().astimezone(
            timezone(timedelta(hours=self.choice((-8, 0, 5.5))))
        )
        invalid_dates = (
            None,
            "",
            "2021-02-30T10:00:00Z",
            "2021-01-05T10:00:00",
            "soon",
        )
        vehicle_id = self.randrange(1_200)
        string_defaults = {
            name: self.choice((None, "", " ", "Unknown", "Good", "fair\n"))
            for name in FULL_LISTING
            if FULL_LISTING[name] == "string"
        }
        price = self.amount(60_000)
        return string_defaults | {
            "id": self.often(number, number * 2**33),
            "price": self.spoil(
                price, None, math.nan, math.inf, 499.5, 0.0, -1.0, 3e19
            ),
            "year": self.spoil(
                float(self.often(2015, self.randrange(1995, 2023))), None, math.nan
            ),
            "odometer": self.spoil(self.amount(300_000), None, -1.0, 0.0, 500_000.5),
            "manufacturer": self.spoil(
                self.choice(self.MAKERS), None, f"maker {number}"
            ),
            "model": self.spoil(self.choice(self.MODELS), None, f"model {number}"),
            "state": self.spoil(self.choice(self.STATES), None),
            "region": self.spoil(self.choice(("north", "North ", "south", "")), None),
            "lat": self.spoil(self.gauss(40, 2), None, math.nan, 999.0, 0.0, -40.0),
            "long": self.spoil(self.gauss(-90, 2), None, math.nan, 0.0, 90.0),
            "vin": self.choice(
                (
                    None,
                    None,
                    "HOT00000000000001",
                    "0" * 17,
                    f"V{vehicle_id:016}",
                    f" v{vehicle_id:016}",
                )
            ),
            "image_url": self.often(
                None, self.spoil(f"{self.randrange(2_500)}.jpg", "", "x.jpg")
            ),
            "description": self.choice(
                (
                    None,
                    "$ 5",
                    f"Only ${price:,.2f}, was $9{'9' * 40}",
                    "DOWN\u00a0\n payment $0,0",
                )
                + ("for parts  only", f"$00{int(price)}")
            ),
            "posting_date": self.spoil(
                self.choice(
                    (posted_at.isoformat(), f"{posted_at:%Y-%m-%dT%H:%M:%S%z}")
                ),
                *invalid_dates,
            ),
        }

    def lookalike(self) -> dict:
        price = self.randrange(20, 200) * 250.0
        miles = 60_000.0 + self.randrange(9) * 250
        return ad(
            self.randrange(6_000, 6_150),
            self.randrange(70) * 12,
            price=price,
            odometer=miles,
        )

    def update(self, number: int) -> dict:
        change_kind = self.choice(("new", "new", "edit", "remove", "relisted"))
        fields = self.ad(self.spoil(self.randrange(4_700, 5_100), 77))
        crawled_hours = 900 + self.randrange(40) * 6
        delay_hours = self.choice((-0.0001, 0, 1, 1.0001, 1.01, 200))
        payload = {"id": fields["id"]} if change_kind == "remove" else fields
        return update(
            number, change_kind, crawled_hours, crawled_hours + delay_hours, payload
        )

    def score(self, number: int) -> dict:
        price = self.amount(60_000)
        error = self.often(250, self.randrange(-4_000, 4_000) * price // 4_000 / 4)
        return self.ad(number) | {
            "id": number,
            "price": self.spoil(price, None, math.nan, -5.0),
            "odometer": self.spoil(
                self.amount(300_000), None, math.inf, math.nan, -1.0
            ),
            "prediction": self.spoil(
                price + error, None, math.nan, -math.inf, 12.5, -30_000.5
            ),
        }

    def view(self, number: int) -> dict:
        options = {
            "manufacturers": self.MAKERS,
            "states": self.STATES,
            "vehicle_types": ("Good", "good", ""),
            "price_bands": ("Under $5k", "$20k-$35k", "$50k+"),
            "signal_strengths": ("market consistent", "weak signal", "strong signal"),
            "confidence_tiers": ("high confidence", "moderate confidence"),
        }
        return {"filter_id": number} | {
            name: self.often(
                self.choices((*values, None), k=3), self.choice((None, []))
            )
            for name, values in options.items()
        }

    def file(self, number: int) -> dict:
        header = self.sample((*HEADER_NAMES, "description"), k=self.often(20, 22))
        content = to_csv_text(
            (self.ad(i) for i in range(self.randrange(12))),
            header,
            lineterminator=self.choice(("\n", "\r\n")),
            quoting=self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        return {
            "file_id": number,
            "file_name": "../ads.csv",
            "content": content if number else "",
        }
