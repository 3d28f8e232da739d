"""Exact one-dimensional nearest neighbour search without a per-group cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.numbers import magnitude_bucket
from forecourt.functions.sql import struct
from forecourt.operators.frames import aggregate, project
from forecourt.operators.lookups import lookup
from forecourt.operators.ranks import running_totals, top_n_per_group
from forecourt.sources.scratch import materialize


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    along: str,
    carry: Sequence[str],
    count: int,
) -> DataFrame:
    """Add a ``neighbours`` column with the nearest candidates that share each query row's keys.

    ``neighbours`` is an array of at most ``count`` structs of ``distance`` and the ``carry``
    columns, sorted by those fields in order. It is empty if there are no candidates.

    The distinct candidate values in each group are indexed in sorted order. A query's neighbours
    must be among the ``count`` values on either side of it, so an equi-join on the index compares
    each distinct query with a bounded number of candidates.
    """
    point_keys = [*keys, along]
    candidate_points = aggregate(
        top_n_per_group(candidates, point_keys, carry, count),
        point_keys,
        members=f"collect_list({struct(along, *carry)})",
        stop="1",
    )
    query_points = aggregate(queries, point_keys, askers="count(*)", stop="0")
    points = candidate_points.unionByName(query_points, allowMissingColumns=True)
    indexed = materialize(
        running_totals(
            materialize(points),
            keys,
            f"{along}, stop",
            magnitude_bucket(along),
            ["stop"],
        )
    )

    nearby_indices = (
        f"explode(sequence(stop_before - {count}, stop_before + {count - 1}))"
    )
    joined = lookup(
        project(
            indexed.filter("stop = 0"),
            *point_keys,
            "askers",
            stop_number=nearby_indices,
        ),
        project(
            indexed.filter("stop = 1"), *keys, "members", stop_number="stop_before"
        ),
        [*keys, "stop_number"],
        ["members"],
    )
    neighbour = struct(
        distance=f"abs(member.{along} - {along})",
        **{name: f"member.{name}" for name in carry},
    )
    ranked = (
        f"sort_array(transform(flatten(collect_list(members)), member -> {neighbour}))"
    )
    nearest = aggregate(
        joined, [*point_keys, "askers"], neighbours=f"slice({ranked}, 1, {count})"
    )
    return lookup(queries, nearest, point_keys, ["neighbours"], demand="askers")
