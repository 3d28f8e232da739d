"""Schemas of the input tables."""

from collections.abc import Mapping

# The 21 required columns of a raw crawled listing. The posting date is still a string.
LISTING = {
    "id": "bigint",
    "price": "double",
    "year": "double",
    "manufacturer": "string",
    "model": "string",
    "condition": "string",
    "cylinders": "string",
    "fuel": "string",
    "odometer": "double",
    "title_status": "string",
    "transmission": "string",
    "vin": "string",
    "drive": "string",
    "size": "string",
    "type": "string",
    "paint_color": "string",
    "region": "string",
    "state": "string",
    "lat": "double",
    "long": "double",
    "posting_date": "string",
}

# Additional columns in a full crawl; only the audits read these.
LISTING_EXTRAS = {
    "url": "string",
    "region_url": "string",
    "image_url": "string",
    "description": "string",
    "county": "string",
}

# Change event metadata, followed by the full listing after the change.
LISTING_UPDATE = {
    "update_id": "bigint",
    "change_kind": "string",
    "crawled_at": "timestamp",
    "received_at": "timestamp",
    **LISTING,
}

# A listing with its predicted price.
SCORED_LISTING = {
    "id": "bigint",
    "price": "double",
    "year": "double",
    "manufacturer": "string",
    "model": "string",
    "odometer": "double",
    "type": "string",
    "state": "string",
    "prediction": "double",
}

POSTING_DATE = {"id": "bigint", "posting_date": "timestamp"}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
