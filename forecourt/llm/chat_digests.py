"""Content digests of formatted chats, used to verify that formatting lost and added nothing."""

from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.llm.chat_format import ChatTemplate, parse_rendered_chats
from forecourt.llm.tasks import Batches, map_batches
from forecourt.operators.frames import derive, project, require_columns

_INPUT_COLUMNS = ["conv_id", "segment", "layout", "formatted", "loss_spans"]
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"transcript": "turns_sha256", "loss_text": "loss_sha256"}


def digest_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute each conversation's counts and digests by parsing its formatted text and loss spans.

    A row with a null ``segment`` is a complete conversation and is hashed without a shuffle.
    Segmented conversations are hashed incrementally in segment order, giving the same result as if
    unsegmented. Rows without formatted text produce nulls, or contribute nothing if they are
    segments. Extra columns are ignored, and empty input returns no rows.

    Returns:
        ``conv_id``; ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and
        text; ``loss_chars`` and ``loss_sha256`` for the text selected by the loss mask;
        ``formatted_chars``; and the conversation's initial ``layout``.
    """
    require_columns(chats, _INPUT_COLUMNS, "the formatted chats")
    turn_expr = r"concat(turn.role, '\n', turn.text, '\n')"
    parsed_chats = project(
        parse_rendered_chats(chats.select(_INPUT_COLUMNS), template),
        *("conv_id", "segment"),
        n_turns="bigint(array_size(turns))",
        transcript=f"array_join(transform(turns, turn -> {turn_expr}), '')",
        loss_chars="bigint(length(loss_text))",
        loss_text="loss_text",
        formatted_chars="bigint(length(formatted))",
        layout="layout",
    )
    hashed = derive(
        parsed_chats.where("segment IS NULL"),
        **{name: f"sha2({name}, 256)" for name in _DIGEST_COLUMNS},
    )
    unsegmented_digests = hashed.drop("segment").withColumnsRenamed(_DIGEST_COLUMNS)

    segments = parsed_chats.where("segment IS NOT NULL").repartition("conv_id")
    sorted_segments = segments.sortWithinPartitions("conv_id", "segment")
    digest_fn = partial(
        _digest_segments, schema=to_arrow_schema(unsegmented_digests.schema)
    )
    return unsegmented_digests.union(
        map_batches(sorted_segments, digest_fn, unsegmented_digests.schema.toDDL())
    )


def _digest_segments(batches: Batches, schema: pa.Schema) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        result, totals = {"conv_id": conv_id}, Counter()
        hashers = {name: sha256() for name in _DIGEST_COLUMNS}
        for segment in segments:
            result.setdefault("layout", segment["layout"])
            totals.update({name: segment[name] or 0 for name in _SUM_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update((segment[name] or "").encode())
        digests = {
            _DIGEST_COLUMNS[name]: hasher.hexdigest()
            for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist([{**result, **totals, **digests}], schema)
