"""Near-duplicate repost detection by vehicle attributes, mileage and price, without VINs or photos.

Ads with the same vehicle attributes and mileage band form a search group (the ``line`` column),
ordered by posting time. Each ad searches backwards in its own band and the next lower one. Most
searches finish among the nearest ads, in the single shuffle that sorts the groups. Only groups with
pending searches are materialized, split into small blocks. If the nearest blocks contain no match,
the search skips to the latest candidate block, using a tree that stores the mileage and price
ranges under each node. The number of blocks scanned per iteration grows only when those ranges keep
giving false positives. No skewed group is sorted in a single task, and no group is self-joined.
"""

from itertools import chain, count, repeat

from pyspark.sql import DataFrame

from forecourt.functions.numbers import id_bucket
from forecourt.functions.sql import array, struct
from forecourt.functions.times import hour_bucket, seconds_between
from forecourt.listings.cleaning import OPTIONAL_CATEGORIES
from forecourt.operators import lookups
from forecourt.operators.frames import aggregate, derive, project, stack
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import running_totals
from forecourt.sources.scratch import materialize

MAX_EXTRA_MILES = 1_000
BLOCK_ADS = 32

_VEHICLE_KEYS = ("year", "manufacturer", "model", *OPTIONAL_CATEGORIES)
_BOUNDING_BOX_COLUMNS = ("id", "odometer", "price")
_SEARCH_GROWTH_FACTOR = 8
# Each tree node has 2 ** _NODE_BITS children and stores ranges per price bucket, with _PRICE_STEPS
# buckets per unit of log price.
_NODE_BITS = 3
_PRICE_STEPS = 5
_IS_NEAR_DUPLICATE = (
    f"other.id != ad.id AND ad.odometer - other.odometer BETWEEN 0 AND {MAX_EXTRA_MILES}"
    " AND 10 * abs(ad.price - other.price) <= other.price"
)
_NEAREST_PRICE = "least(greatest(ad.price, box.low_price), box.high_price)"
_MAY_CONTAIN_NEAR_DUPLICATE = (
    "(box.low_id != ad.id OR box.high_id != ad.id)"
    f" AND ad.odometer >= box.low_odometer AND ad.odometer - box.high_odometer <= {MAX_EXTRA_MILES}"
    f" AND 10 * abs(ad.price - {_NEAREST_PRICE}) <= {_NEAREST_PRICE}"
)
# An earlier copy of the same ad also ends a search: it finds the same match and is closer to it.
_IS_EXACT_DUPLICATE = (
    "other.id = ad.id AND other.odometer = ad.odometer AND other.price = ad.price"
)


def find_near_duplicate_reposts(listings: DataFrame) -> DataFrame:
    """Return each ad id that has an earlier near-duplicate, compared with the latest such match.

    Two ads match if they share the year and all categories except location, the later ad has up to
    1,000 more miles, and its price is within 10% of the earlier ad's.
    """
    indexed = _assign_search_groups(listings)
    members = indexed.filter("members = 1 AND is_open")
    blocks = materialize(
        aggregate(
            derive(members, block=f"members_before DIV {BLOCK_ADS}"),
            ["line", "block"],
            others="collect_list(ad)",
        )
    )
    last_block = f"(unsearched - 1) DIV {BLOCK_ADS}"
    pending = project(
        indexed.filter("unsearched > 0"), "line", "ad", next_block=last_block
    )

    (max_block,) = project(blocks, "coalesce(max(block), 0)").first()
    levels = max_block.bit_length() // _NODE_BITS + 1
    matches = indexed.filter("other.id != ad.id").select("ad", "other")
    tree = None
    # Barring false positives, each skip moves a search at least one level down the tree.
    for reach in chain(
        [2], repeat(1, levels), (_SEARCH_GROWTH_FACTOR**i for i in count(1))
    ):
        searched = materialize(_search(pending, blocks, reach))
        matches = matches.union(
            searched.filter("other.id != ad.id").select("ad", "other")
        )
        unmatched = derive(
            searched.filter("other IS NULL"), next_block=f"next_block - {reach}"
        )
        unmatched = unmatched.filter("next_block >= 0")
        if unmatched.isEmpty():
            break
        tree = tree or materialize(_build_range_tree(blocks, levels))
        pending = materialize(_skip_to_candidate_block(unmatched, tree, levels))

    latest_then_closest = struct(
        age="-unix_micros(other.posting_date)",
        inverted_id="~other.id",
        previous_id="other.id",
        seconds_since_previous=seconds_between("other.posting_date", "ad.posting_date"),
        odometer_change="ad.odometer - other.odometer",
        price_change="ad.price - other.price",
    )
    pairs = aggregate(
        derive(matches, id="ad.id"), ["id"], pair=f"min({latest_then_closest})"
    )
    return pairs.select("id", "pair.*").drop("age", "inverted_id")


def _assign_search_groups(listings: DataFrame) -> DataFrame:
    """Assign each ``ad`` to its own group as a member and to the next lower band as a probe only.

    Each row has either the ``other`` ad that ended its search or the number of leading members
    still ``unsearched``. Rows with neither are kept only if their group has pending searches
    (``is_open``).
    """
    # Adding zero normalises -0.0 to 0.0.
    ad = struct("posting_date", "id", odometer="odometer + 0", price="price")
    ads = project(
        materialize(project(listings, *_VEHICLE_KEYS, ad=ad)),
        "ad",
        vehicle=f"to_json({array(f'string({name})' for name in _VEHICLE_KEYS)})",
        band=f"floor(ad.odometer / {MAX_EXTRA_MILES})",
    )
    entries = stack(
        ads,
        (
            {"line": f"concat(vehicle, band - {offset})", "members": f"{1 - offset}L"}
            for offset in (0, 1)
        ),
        "ad",
    )
    # The hash only routes a group to the small or skewed path, so collisions are harmless.
    entries = derive(entries, line_hash="xxhash64(line)")
    group_sizes = aggregate(entries, ["line_hash"], crowd="count(*)")
    hot_keys = materialize(group_sizes.filter(f"crowd >= {lookups.HOT_KEY_ROWS}"))
    if not (size_bytes := hot_keys.count() * lookups.ENTRY_BYTES):
        return materialize(_index_small_groups(entries))
    entries = lookup(entries, hot_keys, ["line_hash"], ["crowd"], "crowd", size_bytes)
    small_groups = _index_small_groups(entries.filter("crowd IS NULL"))
    skewed_groups = _index_skewed_groups(entries.filter("crowd IS NOT NULL"))
    return materialize(
        small_groups.unionByName(skewed_groups, allowMissingColumns=True)
    )


def _index_small_groups(entries: DataFrame) -> DataFrame:
    """Index groups of bounded size, and search the nearest ads while each group is in one task."""
    partition = "PARTITION BY line_hash, line"
    preceding = f"OVER ({partition} ORDER BY ad ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranges = {
        f"{bound}_{name}": f"{agg_func}(if(members = 1, ad.{name}, NULL)) {preceding}"
        for name in _BOUNDING_BOX_COLUMNS
        for bound, agg_func in (("low", "min"), ("high", "max"))
    }
    indexed = derive(
        entries,
        members_before=f"coalesce(sum(members) {preceding}, 0)",
        box=struct(**ranges),
    )
    lookback = f"{partition} ORDER BY members_before RANGE BETWEEN {BLOCK_ADS} PRECEDING AND 1 PRECEDING"
    searched = derive(
        derive(
            indexed, others=f"collect_list(if(members = 1, ad, NULL)) OVER ({lookback})"
        ),
        other=f"array_max(filter(others, other -> {_IS_NEAR_DUPLICATE} OR {_IS_EXACT_DUPLICATE}))",
        place="monotonically_increasing_id()",
    )
    unsearched = f"if(other IS NULL AND {_MAY_CONTAIN_NEAR_DUPLICATE}, members_before - size(others), 0)"
    with_status = project(
        derive(searched, unsearched=unsearched),
        *("ad", "members", "members_before", "unsearched", "other"),
        is_open=f"max(unsearched) OVER ({partition}) > 0",
        # Replace the long group key with a compact surrogate key: the group's first row id.
        line=f"string(min(place) OVER ({partition}))",
    )
    return with_status.filter("is_open OR other.id != ad.id")


def _index_skewed_groups(entries: DataFrame) -> DataFrame:
    """Index the distinct ads of groups too large for one task, deferring all searches."""
    indexed = running_totals(
        materialize(project(entries, "line", "ad", "members").distinct()),
        ["line"],
        order="ad",
        bucket=struct(time="ad.posting_date", ids=id_bucket("ad.id")),
        coarse_bucket=hour_bucket("bucket.time"),
        amounts=["members"],
    )
    with_members = indexed.filter("members_total > 0").drop("members_total")
    return derive(with_members, unsearched="members_before", is_open="true")


def _search(pending: DataFrame, blocks: DataFrame, reach: int) -> DataFrame:
    """Search ``reach`` blocks ending at ``next_block``.

    Adds ``other``: the latest earlier near or exact duplicate, or null if there is none.
    """
    probes = derive(
        pending,
        block=f"explode(sequence(greatest(next_block - {reach - 1}, 0), next_block))",
    )
    joined = lookup(probes, blocks, ["line", "block"], ["others"])
    is_match = f"other < ad AND ({_IS_NEAR_DUPLICATE} OR {_IS_EXACT_DUPLICATE})"
    last_match = f"max(array_max(filter(others, other -> {is_match})))"
    return aggregate(joined, ["line", "ad", "next_block"], other=last_match)


def _build_range_tree(blocks: DataFrame, levels: int) -> DataFrame:
    """Collect child bounding boxes per ``level`` and ``parent``; level 0 children are blocks."""
    ads = derive(
        project(blocks, "line", "block", "inline(others)"),
        level=_explode_levels(levels),
    )
    ranges = {"last_block": "max(block)"}
    for name in _BOUNDING_BOX_COLUMNS:
        ranges |= {f"low_{name}": f"min({name})", f"high_{name}": f"max({name})"}
    bounding_boxes = aggregate(
        derive(
            ads, node=_ancestor_node("block"), step=f"floor(ln(price) * {_PRICE_STEPS})"
        ),
        ["line", "level", "node", "step"],
        **ranges,
    )
    return aggregate(
        derive(bounding_boxes, parent=f"shiftright(node, {_NODE_BITS})"),
        ["line", "level", "parent"],
        boxes=f"collect_list({struct('node', *ranges)})",
    )


def _skip_to_candidate_block(
    pending: DataFrame, tree: DataFrame, levels: int
) -> DataFrame:
    """Move ``next_block`` back to the latest candidate block, dropping searches that have none."""
    ancestors = project(
        pending, "line", "ad", "next_block", level=_explode_levels(levels)
    )
    own_node = _ancestor_node("next_block")
    ancestors = derive(
        ancestors, own_node=own_node, parent=f"shiftright({own_node}, {_NODE_BITS})"
    )
    joined = lookup(ancestors, tree, ["line", "level", "parent"], ["boxes"])
    # The block itself plus the earlier siblings at every level cover the group up to that block.
    is_earlier = "box.node < own_node + int(level = 0)"
    candidates = f"filter(boxes, box -> {is_earlier} AND {_MAY_CONTAIN_NEAR_DUPLICATE})"
    targets = aggregate(
        joined, ["line", "ad"], next_block=f"max(array_max({candidates}.last_block))"
    )
    return targets.dropna(subset="next_block")


def _explode_levels(levels: int) -> str:
    return f"explode(sequence(0, {levels - 1}))"


def _ancestor_node(block: str) -> str:
    return f"shiftright({block}, {_NODE_BITS} * level)"
