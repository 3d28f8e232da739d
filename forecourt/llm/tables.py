"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from forecourt.functions.sql import quoted, struct
from forecourt.operators import lookups
from forecourt.operators.frames import aggregate, derive, project
from forecourt.operators.ranks import running_totals
from forecourt.session import default_settings
from forecourt.sources.scratch import materialize

# SQL regex literal matching a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Memory overhead per broadcast entry, excluding its values.
_SLOT_BYTES = 48
# Keys per 64-bit Bloom filter word. Reaching the size cap only raises the false positive rate.
_KEYS_PER_WORD = 6
_MAX_FILTER_WORDS = 2**22


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    demand: str | None = None,
    sieve: bool = False,
) -> DataFrame:
    """Left-join the value columns of a lookup table that has at most one row per join key.

    The lookup table is scanned first to estimate its size, so it should be materialized. It is
    broadcast if small, and otherwise joined with its hot keys handled separately; see
    :func:`forecourt.operators.lookups.lookup`.

    Args:
        sieve: Prefilter with a Bloom filter of the lookup keys. Use for wide rows when many have no
            match: those bypass the shuffle, at the cost of a second scan if they are also needed.
    """
    row_size_expr = " + ".join(
        _byte_size_expr(quoted(field.name), field.dataType)
        for field in lookup_df.schema
    )
    size_bytes = (
        project(lookup_df, size=f"coalesce(sum({_SLOT_BYTES} + {row_size_expr}), 0)")
        .first()
        .size
    )
    value_cols = [name for name in lookup_df.columns if name not in (*on, demand)]
    if not sieve or size_bytes <= lookups.BROADCAST_BYTES:
        return lookups.lookup(
            rows, lookup_df, on, value_cols, demand, table_bytes=size_bytes
        )
    candidates, unmatched = _split_by_bloom_filter(rows, lookup_df, on)
    joined = lookups.lookup(candidates, lookup_df, on, value_cols, demand)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def build_fingerprint_exprs(value: str) -> dict[str, str]:
    """Return ``digest`` and ``checksum`` expressions that form a value's 128-bit fingerprint."""
    return {"digest": f"xxhash64({value})", "checksum": f"xxhash64(1, {value})"}


def build_document_key() -> str:
    """Build a struct key that identifies and orders documents, even with null or duplicate ids.

    Null ids sort last, and a hash of the text breaks ties. Rows equal in id and text share a key.
    """
    return struct(anonymous="doc_id IS NULL", doc_id="doc_id", content="xxhash64(text)")


def unpack_struct(rows: DataFrame, record: str, /, **field_exprs: str) -> DataFrame:
    """Select a struct's fields as top-level columns, after adding or replacing the given fields.

    Operators wrap the caller's row in a struct to avoid collisions with internal column names.
    """
    struct_col = col(record)
    for name, expression in field_exprs.items():
        struct_col = struct_col.withField(name, expr(expression))
    return rows.select(struct_col.alias(record)).select(f"{record}.*")


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is computed once per row, even if the result is filtered by several of its fields.
    """
    temp_col = f"record_{uuid4().hex}"
    with_struct = rows.select("*", explode(array(record)).alias(temp_col))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def with_hash_ordered_running_total(
    rows: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add ``<value_col>_before``: the exclusive running total per key, ordered by ``draw``.

    ``draw`` is a 64-bit hash and ``peers`` is the key's row count. The hash range is split into
    ``sqrt(peers)`` buckets, so each sort covers only about ``sqrt(peers)`` rows.
    """
    bucket = f"floor((draw / {2.0**64}D + 0.5D) * sqrt(peers))"
    return running_totals(rows, [key], "draw", bucket, [value_col]).drop(
        f"{value_col}_total"
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Split rows into those that may match the lookup table and those that definitely do not."""
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(on)})"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    probe_exprs = {
        "_word": f"pmod({key_hash}, {num_words})",
        "_bits": " | ".join(bit_masks),
    }
    bloom = store(
        aggregate(
            project(lookup_df, **probe_exprs), ["_word"], _set_bits="bit_or(_bits)"
        )
    )
    probed = derive(rows, **probe_exprs).join(broadcast(bloom), "_word", "left")
    may_match = "(_set_bits & _bits) <=> _bits"
    return [
        probed.filter(condition).drop(*probe_exprs, "_set_bits")
        for condition in (may_match, f"NOT {may_match}")
    ]


def _byte_size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_expr(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (sum, element) -> sum + {element_size}), 0)"
    return (
        f"16 + coalesce(octet_length({value}), 0)"
        if isinstance(data_type, StringType)
        else "8"
    )
