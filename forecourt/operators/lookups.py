"""Many-to-one joins that handle data skew caused by hot or null join keys."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import NumericType

from forecourt.functions.sql import literal, literals, quoted, struct
from forecourt.operators.frames import aggregate, derive, break_codegen_stage, project

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# Broadcast memory per entry, excluding the key: a few numeric values plus the hash table slot.
ENTRY_BYTES = 192

# Maximum Bloom filter size in 64-bit words. Six keys per word gives a 2% false positive rate.
FILTER_WORDS = 2**20

_JOINS_PER_CODEGEN_STAGE = 4
_MAX_SALT_COLUMNS = 3


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    take: Sequence[str],
    demand: str | None = None,
    table_bytes: int | None = None,
    matters: str = "true",
) -> DataFrame:
    """Left-join the ``take`` columns of a lookup table that has at most one row per join key.

    The table is broadcast if it is known to be small. Otherwise, up to ``MAX_HOT_KEYS`` hot keys
    are broadcast and the rest use a shuffle join. Rows with a hot or null key are salted to
    distribute them across all shuffle partitions.

    Args:
        demand: Column of ``table`` holding each key's frequency in ``rows``. If omitted, the
            frequencies are computed in a separate pass.
        table_bytes: Size of the lookup table, if known.
        matters: Predicate applied to ``table`` before the shuffle, to drop entries for which null
            is an equivalent result. Filtering the table beforehand would lose their ``demand``
            counts.
    """
    if table_bytes is not None and table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(project(table, *on, *take)), list(on), "left")
    hot_keys = (
        _select_hot_keys(table, demand)
        if demand
        else _get_hot_key_entries(rows, table, on)
    )
    joined = _skew_join(
        _with_deterministic_salt(rows), table.filter(matters), hot_keys, on, take
    )
    return joined.drop("_scatter")


def semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``others``, using a skew-resistant semi-join."""
    return _with_match_flag(rows, others, key).filter("_matched").drop("_matched")


def anti_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes, including those with a null key."""
    return (
        _with_match_flag(rows, others, key).filter("_matched IS NULL").drop("_matched")
    )


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, key: str
) -> list[DataFrame]:
    """Split the rows into possible matches and definite non-matches for the keys in ``others``.

    Uses a Bloom filter of bounded size, so only the possible matches need to be shuffled for a
    join. Best suited to wide rows that are cheap to scan twice.
    """
    if (
        rows.schema[key].dataType.simpleString()
        != others.schema[key].dataType.simpleString()
    ):
        # Equal keys of different data types have different hashes.
        return [rows, rows.limit(0)]
    key_hash = f"xxhash64({key})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    probe = {"_word": f"pmod({key_hash}, {FILTER_WORDS})", "_bits": " | ".join(bits)}
    bloom_filter = aggregate(
        project(others, **probe), ["_word"], _set_bits="bit_or(_bits)"
    )
    probed = derive(rows, **probe).join(broadcast(bloom_filter), "_word", "left")
    may_match = "(_set_bits & _bits) <=> _bits"
    return [
        probed.filter(cond).drop(*probe, "_set_bits")
        for cond in (may_match, f"NOT {may_match}")
    ]


def filter_to_key_range(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric key is between the minimum and maximum key in ``others``.

    Ids roughly increase over time, so this lets the scan skip most files when joining recent ids.
    """
    min_key, max_key = map(
        literal, project(others, f"min({key})", f"max({key})").first()
    )
    return rows.filter(f"{key} >= {min_key} AND {key} <= {max_key}")


class SectionedTable:
    """Multiple lookup tables stored in one DataFrame, such as a model's per-feature statistics.

    Entries have the columns ``section``, ``key`` and ``value``, where ``value`` holds a few
    numbers. Section sizes are estimated once. The smallest sections share a single broadcast of up
    to ``BROADCAST_BYTES``; the others are joined as in :func:`lookup`.
    """

    def __init__(self, entries: DataFrame) -> None:
        size_expr = f"sum(octet_length(string(key)) + {ENTRY_BYTES})"
        sizes = dict(aggregate(entries, ["section"], size=size_expr).collect())
        smallest_first = sorted(sizes, key=sizes.get)
        totals = accumulate(map(sizes.get, smallest_first))
        small = [
            name
            for name, total in zip(smallest_first, totals)
            if total <= BROADCAST_BYTES
        ]

        self._entries = entries
        self._large = sizes.keys() - small
        self._shared = entries.filter(f"section IN ({literals(small or [None])})")

    @property
    def large_sections(self) -> frozenset[str]:
        """The names of the sections that do not fit in the broadcast."""
        return frozenset(self._large)

    @property
    def small_entries(self) -> DataFrame:
        """The entries of the broadcast sections, totalling at most ``BROADCAST_BYTES``."""
        return self._shared

    def attach(
        self, rows: DataFrame, keys: Mapping[str, str], prefix: str
    ) -> DataFrame:
        """Look up each section's key expression and add the value as ``<prefix><section>``."""
        joined = _with_deterministic_salt(rows) if self._large else rows
        # Run the shuffle joins first, while the rows are still narrow.
        for section in (name for name in keys if name in self._large):
            entries = self._entries.filter(f"section = {literal(section)}")
            table = project(entries, _probe="key", **{prefix + section: "value"})
            hot_keys = _get_hot_key_entries(
                project(rows, _probe=keys[section]), table, ["_probe"]
            )
            probe_rows = derive(break_codegen_stage(joined), _probe=keys[section])
            joined = _skew_join(
                probe_rows, table, hot_keys, ["_probe"], [prefix + section]
            )

        for index, section in enumerate(
            name for name in keys if name not in self._large
        ):
            if index % _JOINS_PER_CODEGEN_STAGE == 0:
                joined = break_codegen_stage(joined)
            entry = {
                f"_entry_{index}": struct("section", "key"),
                prefix + section: "value",
            }
            cond = f"_entry_{index} = {struct(section=literal(section), key=keys[section])}"
            joined = joined.join(
                broadcast(project(self._shared, **entry)), expr(cond), "left"
            )

        value_columns = (prefix + section for section in keys)
        return break_codegen_stage(
            project(joined, *map(quoted, rows.columns), *value_columns)
        )


def _with_match_flag(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    keys = derive(others.select(key).dropna().distinct(), _matched="true")
    return lookup(rows, keys, [key], ["_matched"])


def _select_hot_keys(keys: DataFrame, demand: str) -> DataFrame:
    return (
        keys.filter(f"{demand} >= {HOT_KEY_ROWS}")
        .orderBy(desc(demand))
        .limit(MAX_HOT_KEYS)
    )


def _get_hot_key_entries(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the hot keys in ``rows`` with their lookup values, or nulls if they have no match."""
    key_counts = aggregate(rows, on, _asked="count(*)")
    return _select_hot_keys(key_counts, "_asked").join(table, list(on), "left")


def _with_deterministic_salt(rows: DataFrame) -> DataFrame:
    """Add a salt column by hashing the partition id and a few numeric columns.

    The partition id spreads out exact duplicates. Unlike a random salt, the value stays the same
    when a task is retried.
    """
    numeric_columns = [
        quoted(f.name) for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    hash_inputs = ["spark_partition_id()", *numeric_columns[:_MAX_SALT_COLUMNS]]
    return derive(rows, _scatter=f"xxhash64({', '.join(hash_inputs)})")


def _skew_join(
    rows: DataFrame,
    table: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    take: Sequence[str],
) -> DataFrame:
    hot_values = project(
        hot_keys, *on, _is_hot="true", **{f"_hot_{name}": name for name in take}
    )
    is_hot_or_null = " OR ".join(["_is_hot", *(f"{key} IS NULL" for key in on)])
    # Equal keys only have equal hashes if both sides use the same data type.
    typed_keys = (
        f"CAST({key} AS {rows.schema[key].dataType.simpleString()})" for key in on
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    salted = derive(
        rows.join(broadcast(hot_values), list(on), "left"),
        _route=f"if({is_hot_or_null}, _scatter, {key_hash})",
    )
    joined = salted.join(
        project(table, *on, *take, _route=key_hash), ["_route", *on], "left"
    )
    values = {name: f"coalesce(_hot_{name}, {name})" for name in take}
    return project(joined, *map(quoted, rows.columns), **values)
