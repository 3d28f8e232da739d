"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a set of Parquet files read in path order. A minimum-cost flow from the current sizes to
the target capacities determines how many bytes move between each pair of shards. Each transfer is
a contiguous block of rows from the end of its source shard, so few files are affected. Only those
files are rewritten, in a pass that needs no shuffle; all others are left in place.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, regexp_extract

from forecourt.errors import DataCheckError
from forecourt.functions.sql import literals, struct
from forecourt.llm.tables import attach, store, unpack_struct
from forecourt.llm.transport import solve_min_cost_flow
from forecourt.operators.frames import (
    aggregate,
    derive,
    create_local_dataframe,
    project,
    require_columns,
)
from forecourt.operators.ranks import running_totals
from forecourt.sources import files
from forecourt.sources.store import publish_table

# A row's size is the byte length of its text plus one separator byte.
ROW_BYTES = "bigint(coalesce(octet_length(text), 0) + 1)"

_LOCATION_COLUMNS = ("file", "file_row")
_ESCAPE_PREFIX = "_own_"
_UNASSIGNED = -1
_ROWS_PER_BUCKET = 256


class Transfer(NamedTuple):
    """The bytes assigned from a source shard to a target shard. Nothing moves if the IDs match."""

    source: int
    target: int
    size: int


class ShardLayout(NamedTuple):
    """A resharded corpus: its rows with location columns, file manifest and transfer plan."""

    rows: DataFrame
    manifest: DataFrame
    transfers: list[Transfer]


def with_row_locations(df: DataFrame, shard: Column) -> DataFrame:
    """Add ``shard``, ``file`` and ``file_row`` to a DataFrame read from Parquet files.

    An existing ``shard`` column is overwritten. Existing ``file`` and ``file_row`` columns are kept
    as ``_own_file`` and ``_own_file_row``, and their names are restored when new files are written.
    """
    metadata = df.metadataColumn("_metadata")
    escaped_cols = {
        _ESCAPE_PREFIX + name: df[name]
        for name in df.columns
        if name.lower() in _LOCATION_COLUMNS
    }
    location_cols = dict(
        zip(_LOCATION_COLUMNS, (metadata["file_path"], metadata["row_index"]))
    )
    return df.withColumns(escaped_cols | {"shard": shard.cast("int")} | location_cols)


def shard_by_part_number(df: DataFrame, num_shards: int) -> Column:
    """Assign files named ``part-<n>`` to shards round-robin, and all other files to shard 0."""
    file_name = df.metadataColumn("_metadata")["file_name"]
    part_number = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long")
    return coalesce(part_number, lit(0)) % num_shards


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[float],
    cost: Callable[[int, int], int] | None = None,
) -> list[Transfer]:
    """Plan the minimum-cost transfers that fill the new shards in proportion to their capacities.

    Args:
        cost: Integer cost of moving one byte between two shards, e.g. higher across racks.
            Defaults to 1 for every move. Bytes that stay in their shard always cost 0.

    Returns:
        The transfers ordered by source, with each source's self-transfer first.
    """
    if min(capacities, default=-1) < 0 or not sum(capacities):
        raise ValueError("Capacities must not be negative, and one must be positive.")
    sources = sorted(sizes)
    targets = range(len(capacities))
    bounds = [0, *accumulate(map(Fraction, capacities))]
    demands = np.diff([sum(sizes.values()) * bound // bounds[-1] for bound in bounds])
    cost_matrix = [
        [a != b and (cost(a, b) if cost else 1) for b in targets] for a in sources
    ]
    flow = solve_min_cost_flow(
        np.array([sizes[source] for source in sources], np.int64),
        demands,
        np.array(cost_matrix, np.int64).reshape(len(sources), len(targets)),
    )
    transfers = (
        Transfer(sources[a], b, int(flow[a, b])) for a, b in np.argwhere(flow).tolist()
    )
    return sorted(
        transfers,
        key=lambda transfer: (transfer.source, transfer.source != transfer.target),
    )


def reshard(
    df: DataFrame,
    capacities: Sequence[float],
    output_path: str,
    cost: Callable[[int, int], int] | None = None,
) -> ShardLayout:
    """Redistribute the output of :func:`with_row_locations` into one shard per capacity.

    Moves are planned by :func:`plan_transfers`. The rewritten ``files`` and a ``manifest`` of the
    full new layout are published under the output path. No existing file is modified or deleted.

    Rows are never split: a block ends at the row boundary nearest its planned end, so a shard can
    miss its target by the size of a very long text. Null text is sized as empty, and rows with a
    null shard always move. IDs are ignored, duplicate rows and texts are assigned individually,
    and empty input gives an empty layout. Unaffected files are reused as is, so input containing
    partially filtered files is rejected; materialise it first.
    """
    require_columns(df, ["text", "shard", "file", "file_row"], "the located rows")
    df = df.withColumn("shard", coalesce("shard", lit(_UNASSIGNED)))
    row_sizes = store(project(df, "shard", "file", "file_row", size=ROW_BYTES))
    _require_whole_files(row_sizes, df.inputFiles())
    shard_sizes = dict(aggregate(row_sizes, ["shard"], size="sum(size)").collect())
    transfers = plan_transfers(shard_sizes, capacities, cost)
    blocks = _plan_transfer_blocks(row_sizes, transfers)

    # In each shard, rewrite the file where the first outgoing block starts and all later files.
    first_files = {source: file for source, file, _, _ in reversed(blocks)}
    map_args = literals(value for pair in first_files.items() for value in pair)
    needs_rewrite = (
        f"coalesce(file >= try_element_at(map({map_args}), shard), false)"
        if map_args
        else "false"
    )

    reassigned = _with_new_shards(df.filter(needs_rewrite), blocks)
    rewritten = publish_table(
        reassigned, files.join(output_path, "files"), partition_by=["shard"]
    )
    result = df.filter(f"NOT {needs_rewrite}").unionByName(
        with_row_locations(rewritten, col("shard"))
    )

    shard_window = "PARTITION BY shard ORDER BY file"
    manifest = derive(
        aggregate(result, ["shard", "file"], rows="count(*)"),
        first_slot=f"sum(rows) OVER ({shard_window}) - rows",
    )
    return ShardLayout(
        result, publish_table(manifest, files.join(output_path, "manifest")), transfers
    )


def with_shard_positions(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based position within the shard, to the rows of a layout."""
    keyed = project(df, "file", content="struct(*)")
    joined = attach(keyed, manifest.drop("shard"), ["file"], demand="rows")
    return unpack_struct(joined, "content", slot="first_slot + content.file_row")


def _require_whole_files(row_sizes: DataFrame, uris: Sequence[str]) -> None:
    paths = [files.escape(unquote(uri)) for uri in uris]
    stored_rows = row_sizes.sparkSession.read.schema("text string").parquet(*paths)
    input_rows = project(row_sizes, "file", balance="-1")
    count_deltas = input_rows.union(project(stored_rows, "_metadata.file_path", "1"))
    file_stats = aggregate(
        count_deltas, ["file"], missing="sum(balance)", is_used="min(balance) < 0"
    )
    if partial := file_stats.filter("is_used AND missing != 0").first():
        raise DataCheckError(
            f"Only whole files can be resharded; {partial.file} is filtered."
        )


def _plan_transfer_blocks(
    row_sizes: DataFrame, transfers: list[Transfer]
) -> list[tuple[int, str, int, int]]:
    """Return (source, first file, first row, target) for each cross-shard transfer, in order."""
    offsets = accumulate((transfer.size for transfer in transfers), initial=0)
    moves = {
        offset: move
        for offset, move in zip(offsets, transfers)
        if move.source != move.target
    }
    if not moves:
        return []
    starts = f"array({literals(moves)})"
    contains_start = "start >= size_before AND start < size_before + size"
    boundary_rows = running_totals(
        row_sizes,
        [],
        order="file_row",
        bucket=struct("shard", "file", stretch=f"file_row DIV {_ROWS_PER_BUCKET}"),
        amounts=["size"],
        keep=f"exists({starts}, start -> {contains_start})",
        coarse_bucket="struct(bucket.shard, bucket.file)",
    )
    split_points = project(
        derive(
            boundary_rows, start=f"explode(filter({starts}, start -> {contains_start}))"
        ),
        "start",
        "file",
        first_row="file_row + int(2 * (start - size_before) > size)",
    )
    return [
        (moves[offset].source, file, row, moves[offset].target)
        for offset, file, row in sorted(split_points.collect())
    ]


def _with_new_shards(
    df: DataFrame, blocks: list[tuple[int, str, int, int]]
) -> DataFrame:
    """Move each row to the target of its shard's last block starting at or before it, if any."""
    indexed_blocks = ((*block, index) for index, block in enumerate(blocks))
    schema = "shard int, file string, file_row long, target int, turn int"
    block_starts = aggregate(
        create_local_dataframe(df.sparkSession, schema, indexed_blocks).coalesce(1),
        ["shard"],
        starts="sort_array(collect_list(struct(turn, struct(file, file_row) AS place, target)))",
    )
    keyed = project(df, "shard", content="struct(*)", place="struct(file, file_row)")
    preceding_starts = "filter(starts, block -> block.place <= place)"
    target = f"coalesce(try_element_at({preceding_starts}, -1).target, shard)"
    reassigned = unpack_struct(
        keyed.join(broadcast(block_starts), "shard", "left"), "content", shard=target
    )
    escaped_cols = (
        name
        for name in reassigned.columns
        if name.lower().removeprefix(_ESCAPE_PREFIX) in _LOCATION_COLUMNS
    )
    return reassigned.drop(*_LOCATION_COLUMNS).withColumnsRenamed(
        {n: n.removeprefix(_ESCAPE_PREFIX) for n in escaped_cols}
    )
