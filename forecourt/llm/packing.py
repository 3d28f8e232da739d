"""Packing tokenised documents into training sequences of a fixed capacity.

``assemble_sequences(pack_chunks(chunk_documents(docs, tokenizer_path)))`` builds the sequences. The
whole corpus is one bin packing problem: Spark counts the chunks of each length, a plan is computed
from that histogram, and each chunk is matched to the plan by its rank among chunks of equal length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from forecourt.errors import DataCheckError
from forecourt.llm.packing_plan import Placement, plan_packing
from forecourt.llm.pre_tokens import (
    ID_TYPE,
    SLICE_BYTES,
    CachedEncoder,
    broadcast_encoder,
    pre_tokenize,
    count_token_ids,
)
from forecourt.llm.tables import store, with_hash_ordered_running_total, unpack_struct
from forecourt.llm.tasks import (
    VALID_UTF8_TEXT,
    Batches,
    map_batches,
    sizes_to_offsets,
    split_batches,
)
from forecourt.operators.frames import (
    aggregate,
    create_local_dataframe,
    project,
    require_columns,
)

MAX_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``separator_id``, and split into chunks of at most ``capacity``.

    Every chunk after a document's first is full. A null or empty text yields only the separator.
    Every row counts as a document, even if its id is null or duplicated, and empty input returns no
    chunks. Other columns are ignored, regardless of name.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            token_ids, doc_lengths = _encode_texts(
                batch["text"], encoder.value, separator_id
            )
            yield _build_chunk_batch(batch["doc_id"], token_ids, doc_lengths, capacity)

    doc_id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {doc_id_type}, piece int, start long, length long, ids binary"
    return map_batches(
        project(docs, doc_id="doc_id", text=VALID_UTF8_TEXT), tokenize_batches, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack the chunks, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    ``fixed`` is true if the sequence came from the dominance reduction rather than best fit. Chunks
    of equal length are ordered by a hash of ``doc_id`` and ``piece``, so assignment is
    deterministic. Duplicate rows are placed separately, and empty input returns no rows. A
    ``length`` that is null or not between 1 and ``capacity`` raises ``DataCheckError``.
    """
    require_columns(chunks, ["doc_id", "piece", "length"], "the pieces")
    spark = chunks.sparkSession
    keyed_chunks = store(
        project(
            chunks,
            content="struct(*)",
            length=f"bigint(if(length BETWEEN 1 AND {capacity}, length, 0))",
            draw="xxhash64(doc_id, piece)",
            pieces="1L",
        )
    )
    histogram = dict(aggregate(keyed_chunks, ["length"], peers="count(*)").collect())
    if 0 in histogram:
        raise DataCheckError(
            f"{histogram[0]} pieces are not 1 to {capacity} tokens long."
        )

    length_counts = broadcast(
        create_local_dataframe(spark, "length long, peers long", histogram.items())
    )
    ranked = with_hash_ordered_running_total(
        keyed_chunks.join(length_counts, "length"), "length", "pieces"
    )
    plan = broadcast(_build_plan_table(spark, plan_packing(histogram, capacity)))
    relative_rank = "(pieces_before - first_rank)"
    # Assign ranks round-robin to spread copies of a document across sequences.
    return unpack_struct(
        ranked.join(plan, "length").filter(
            f"{relative_rank} BETWEEN 0 AND sequences * each - 1"
        ),
        "content",
        sequence_id=f"first_sequence + {relative_rank} % sequences",
        offset=f"offset + {relative_rank} DIV sequences * length",
        fixed="fixed",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate(packed, ["sequence_id"], parts=sorted_chunks),
        "sequence_id",
        ids="aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _build_plan_table(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    """Build a DataFrame of placements, each with its starting rank among chunks of that length."""
    placed_counts: Counter[int] = Counter()
    rows = []
    for placement in placements:
        rows.append((*placement, placed_counts[placement.length]))
        placed_counts[placement.length] += placement.sequences * placement.each
    schema = (
        "length long, first_sequence long, sequences long, each long, offset long, fixed boolean,"
        " first_rank long"
    )
    return create_local_dataframe(spark, schema, rows)


def _encode_texts(
    texts: pa.Array, encoder: CachedEncoder, separator_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text counts, including a separator after each text."""
    pre_tokens = pre_tokenize(texts)
    encoded = encoder.encode(pre_tokens.distinct)
    token_counts = count_token_ids(encoded)
    flat_ids = np.frombuffer(b"".join(encoded), ID_TYPE)
    token_ids = pa.LargeListArray.from_arrays(
        sizes_to_offsets(token_counts), flat_ids
    ).take(pre_tokens.indices)
    doc_lengths = pre_tokens.totals(token_counts)
    return (
        np.insert(token_ids.flatten().to_numpy(), doc_lengths.cumsum(), separator_id),
        doc_lengths + 1,
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
