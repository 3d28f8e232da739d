"""Partition the pairwise comparisons within large groups into tiles of bounded size.

Each group is hash-partitioned into blocks. A tile is a pair of blocks, so any two members are
compared in exactly one tile. The exception is a group's *core*: its largest set of members already
known to be in the same cluster. Core members need not be compared with each other, so a large
cluster of near-duplicates is processed in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.sql import struct
from forecourt.llm.tables import attach, store
from forecourt.operators.frames import aggregate, derive


def with_block_counts(
    members: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Add each group's ``core`` label and the number of blocks ``inside`` and ``outside`` the core.

    Args:
        members: Rows with a ``node`` that is unique per group, a ``load`` that counts toward block
            capacity, and a nullable ``settled`` label shared by members that need no comparison.

    Returns:
        The members of groups with at least one member outside the core.
    """
    cluster_sizes = aggregate(
        members, [*keys, "settled"], load="sum(load)", members="count(*)"
    )
    core_filter = f"FILTER (WHERE settled IS NOT NULL AND load > {capacity})"
    core_load = f"coalesce(max(load) {core_filter}, 0)"
    block_counts = aggregate(
        cluster_sizes,
        keys,
        core=f"max_by(settled, load) {core_filter}",
        inside=f"ceil({core_load} / {capacity})",
        outside=f"ceil((sum(load) - {core_load}) / {capacity})",
        members="sum(members)",
    )
    return attach(members, store(block_counts), keys, demand="members").filter(
        "outside > 0"
    )


def in_tiles(counted: DataFrame) -> DataFrame:
    """Assign each row from :func:`with_block_counts` a ``block`` and replicate it per ``tile``."""
    in_core = "settled = core"
    block_expr = f"if({in_core}, outside, 0) + pmod(xxhash64(node), if({in_core}, inside, outside))"
    paired_blocks = f"sequence(0L, outside + if({in_core}, 0, inside) - 1)"
    tile_expr = struct(low="least(block, other)", high="greatest(block, other)")
    with_blocks = derive(counted, block=block_expr)
    tiled = derive(
        with_blocks, tile=f"explode(transform({paired_blocks}, other -> {tile_expr}))"
    )
    return tiled.drop("core", "inside", "outside")
