"""Audits of duplicate rows, reposted vehicles and the resulting leakage between splits."""

from pyspark.sql import DataFrame

from forecourt.functions.numbers import id_bucket
from forecourt.functions.sql import literal, struct
from forecourt.functions.text import canonical_vin, is_valid_vin, normalise
from forecourt.functions.times import hour_bucket, seconds_between
from forecourt.listings.splits import SPLITS, Splits
from forecourt.operators.components import connected_components
from forecourt.operators.frames import (
    aggregate,
    derive,
    project,
    require_columns,
    stack,
    with_all_labels,
)
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import running_totals
from forecourt.sources.scratch import materialize

# Columns of the composite duplicate key, with defaults for the key types that do not use them.
_KEY_DEFAULTS = {
    "number": "0L",
    "text": "''",
    "model": "''",
    "year": "0D",
    "odometer": "0D",
}
_DUPLICATE_KEYS = {
    "id": {"number": "id"},
    "url": {"text": "url"},
    "vin": {"text": "vin"},
    "attributes": {
        "text": normalise("manufacturer"),
        "model": normalise("model"),
        "year": "year",
        "odometer": "odometer",
    },
}


def compute_duplicate_rates(raw: DataFrame) -> DataFrame:
    """Compute duplicate rates of raw ads by id, URL, VIN and vehicle attributes in one scan."""
    keys = stack(
        raw,
        (
            {"key_kind": literal(kind)} | _KEY_DEFAULTS | key
            for kind, key in _DUPLICATE_KEYS.items()
        ),
    )
    key_counts = aggregate(
        keys.dropna(), ["key_kind", *_KEY_DEFAULTS], copies="count(*)"
    )
    rates = aggregate(
        key_counts,
        ["key_kind"],
        keyed_rows="sum(copies)",
        distinct_keys="count(*)",
        repeated_keys="count_if(copies > 1)",
        surplus_rows="sum(copies - 1)",
        duplicate_rate="sum(copies - 1) / sum(copies)",
        largest_group="max(copies)",
    )
    count_columns = [
        name for name in rates.columns if name not in ("key_kind", "duplicate_rate")
    ]
    return with_all_labels(
        rates, {"key_kind": list(_DUPLICATE_KEYS)}, zeros=count_columns
    )


def build_repost_history(listings: DataFrame) -> DataFrame:
    """Return the ads of each VIN posted more than once, each compared with the previous ad.

    Ads are numbered with running totals and joined to their predecessor on that number, so a
    heavily skewed VIN is not sorted in a single task.
    """
    rows = project(listings, "id", "posting_date", "price", vin=canonical_vin("vin"))
    ads = aggregate(
        rows.filter(is_valid_vin("vin")),
        ["vin", "id"],
        posting_date="min(posting_date)",
        price="min(price)",
        posts="1L",
    )
    cumulative = running_totals(
        materialize(ads),
        ["vin"],
        order="posting_date, id",
        bucket=struct("posting_date", ids=id_bucket("id")),
        coarse_bucket=hour_bucket("bucket.posting_date"),
        amounts=["posts"],
    )
    numbered = derive(
        cumulative.filter("posts_total > 1"), post_number="posts_before + 1"
    )
    posts = materialize(
        project(numbered, "vin", "id", "post_number", "posting_date", "price")
    )
    previous = project(
        posts,
        "vin",
        post_number="post_number + 1",
        previous=struct("id", "posting_date", "price"),
    )
    return project(
        posts.join(previous, ["vin", "post_number"], "left"),
        *posts.columns,
        previous_id="previous.id",
        seconds_since_previous=seconds_between("previous.posting_date", "posting_date"),
        price_change="price - previous.price",
    )


def find_reused_photos(raw: DataFrame) -> DataFrame:
    """Find photos used with conflicting VINs or states, which suggests a copied or incorrect ad."""
    require_columns(raw, ("id", "image_url", "vin", "state"), "the raw listings")
    ad_photos = project(
        derive(raw.filter("image_url != ''"), vin=canonical_vin("vin")),
        *("image_url", "id"),
        vin=f"if({is_valid_vin('vin')}, vin, NULL)",
        state=f"nullif({normalise('state')}, '')",
    )
    photo_stats = aggregate(
        ad_photos,
        ["image_url"],
        ad_count="count(DISTINCT id)",
        vin_count="count(DISTINCT vin)",
        state_count="count(DISTINCT state)",
    )
    return photo_stats.filter("ad_count > 1 AND (vin_count > 1 OR state_count > 1)")


def link_ads_to_vehicles(raw: DataFrame) -> DataFrame:
    """Return ``id`` and ``vehicle`` for ads transitively connected by shared VINs or photos.

    Each ad is linked to the smallest id with the same VIN or photo, which keeps the edge count
    linear; linking all pairs would be quadratic. ``vehicle`` is one of the ids in the cluster.
    """
    require_columns(raw, ("id", "vin", "image_url"), "the raw listings")
    keys = stack(
        project(raw, "id", "image_url", vin=canonical_vin("vin")),
        [
            {"mark": f"if({is_valid_vin('vin')}, concat('vin ', vin), NULL)"},
            {"mark": "if(image_url != '', concat('photo ', image_url), NULL)"},
        ],
        "id",
    ).filter("mark IS NOT NULL")
    shared = aggregate(keys, ["mark"], first_id="min(id)", copies="count(*)").filter(
        "copies > 1"
    )
    edges = lookup(keys, shared, ["mark"], ["first_id"], demand="copies")
    components = connected_components(project(edges, a="first_id", b="id"))
    return project(components, id="node", vehicle="component")


def cluster_reposts(raw: DataFrame) -> DataFrame:
    """Return every ad id with its vehicle's cluster id (the smallest ad id) and cluster size."""
    linked = link_ads_to_vehicles(raw)
    vehicles = aggregate(
        linked, ["vehicle"], cluster_id="min(id)", cluster_size="count(*)"
    )
    clustered = lookup(
        linked,
        vehicles,
        ["vehicle"],
        ["cluster_id", "cluster_size"],
        demand="cluster_size",
    )
    return project(
        project(raw, "id").distinct().join(clustered, "id", "left"),
        "id",
        cluster_id="coalesce(cluster_id, id)",
        cluster_size="coalesce(cluster_size, 1)",
    )


def compute_repost_leakage(splits: Splits, raw: DataFrame) -> DataFrame:
    """Count the rows in each split whose vehicle also appears in an earlier split."""
    per_id = aggregate(
        splits.rows,
        ["id"],
        **{split: f"count_if(split = '{split}')" for split in SPLITS},
    )
    linked = per_id.join(link_ads_to_vehicles(raw), "id", "left")
    clustered = derive(linked, vehicle="coalesce(vehicle, id)")
    per_vehicle = aggregate(
        clustered, ["vehicle"], **{split: f"sum({split})" for split in SPLITS}
    )

    row_exprs = []
    for index, split in enumerate(SPLITS):
        seen_earlier = f"{' + '.join(['0', *SPLITS[:index]])} > 0"
        row_exprs.append(
            {
                "split": literal(split),
                "listing_count": f"coalesce(sum({split}), 0)",
                "cluster_count": f"count_if({split} > 0)",
                "leaked_rows": f"coalesce(sum({split}) FILTER (WHERE {seen_earlier}), 0)",
                "leaked_clusters": f"count_if({split} > 0 AND {seen_earlier})",
            }
        )
    return derive(
        stack(per_vehicle, row_exprs),
        leak_rate="try_divide(leaked_rows, listing_count)",
    )
