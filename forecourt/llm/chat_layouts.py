"""Normalise chat records with different layouts into a canonical list of turns.

Fine-tuning datasets arrive as JSON with dozens of different schemas. Each record's set of nested
field paths, such as ``messages[].role``, is hashed into a schema fingerprint. A catalog resolves
the layout once per fingerprint and lists the schemas that match no layout. Layouts are declarative
and compile to Spark SQL, so supporting a new schema takes only a few lines of configuration.

Declared paths may contain arbitrary field names, such as ``meta.user-input``. Names containing a
dot or bracket must be JSON-quoted. The catalog quotes every name that is not a plain identifier.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.sql import array, literal, literals, struct
from forecourt.llm.tables import attach, store, unpack_struct
from forecourt.llm.tasks import apply_to_values
from forecourt.operators.frames import aggregate, derive, project, require_columns
from forecourt.operators.ranks import running_totals

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_TYPE = "array<struct<role: string, text: string>>"

# Target size of one conversation segment (one row), and the fixed overhead counted per turn.
SEGMENT_BYTES = 2**22
_TURN_BYTES = 64

_FIELD_NAME = re.compile(r'"(?:[^"\\]|\\.)*"|[^.\[\]]+')

# Raise maxStringLen because Spark's JSON parser rejects long strings by default.
_PARSED_RECORD = f"from_json(row.record, 'variant', map('maxStringLen', '{2**31 - 1}'))"


class Turn(NamedTuple):
    """A single turn with a fixed role and text read from ``field``.

    A non-empty ``addition`` field is appended after a blank line. An ``optional`` turn is omitted
    if its field is missing or null.
    """

    role: str
    field: str
    addition: str = ""
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.field]

    def read_paths(self) -> list[str]:
        """Return the field paths that are mapped to turns."""
        return [self.field, self.addition] if self.addition else [self.field]

    def turns(self, record: str) -> str:
        """Build a SQL expression that extracts the turns from a parsed record."""
        text = f"coalesce({_get_string(record, self.field)}, '')"
        if self.addition:
            text = rf"concat_ws('\n\n', {text}, nullif({_get_string(record, self.addition)}, ''))"
        turn = array([struct(role=literal(self.role), text=text)])
        is_missing = f"{_get_string(record, self.field)} IS NULL"
        return f"if({is_missing}, array(), {turn})" if self.optional else turn


class Messages(NamedTuple):
    """An array with one message per turn, where ``aliases`` maps source roles to canonical ones.

    A ``text`` path such as ``parts[].text`` concatenates an array of parts. A message may also
    have a plain string instead of that array.
    """

    field: str
    role: str
    text: str
    aliases: Mapping[str, str] = {}

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [f"{self.field}[].{name}" for name in (self.role, self.text)]

    def read_paths(self) -> list[str]:
        """Return the field paths that are mapped to turns."""
        return [
            *self.required_paths(),
            f"{self.field}[].{self.text.partition('[].')[0]}",
        ]

    def turns(self, record: str) -> str:
        """Build a SQL expression that extracts the turns from a parsed record."""
        role = f"coalesce({_get_string('message', self.role)}, '')"
        if self.aliases:
            cases = (
                f"WHEN {literal(a)} THEN {literal(r)}" for a, r in self.aliases.items()
            )
            role = f"CASE {role} {' '.join(cases)} ELSE {role} END"
        content_path, _, part_path = self.text.partition("[].")
        text_exprs = [_get_string("message", content_path), "''"]
        if part_path:
            parts = f"transform({_get_array('message', content_path)}, piece -> {_get_string('piece', part_path)})"
            text_exprs.insert(0, f"array_join({parts}, '')")
        turn = struct(role=role, text=f"coalesce({', '.join(text_exprs)})")
        return f"transform({_get_array(record, self.field)}, message -> {turn})"


class AlternatingTurns(NamedTuple):
    """An array of plain strings whose speakers cycle through ``roles``.

    If ``nested`` is set, each element is such an array, as in a history of question-answer pairs.
    """

    field: str
    roles: Sequence[str] = (USER, ASSISTANT)
    nested: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [self.field + ("[][]" if self.nested else "[]")]

    def read_paths(self) -> list[str]:
        """Return the field paths that are mapped to turns."""
        return self.required_paths()

    def turns(self, record: str) -> str:
        """Build a SQL expression that extracts the turns from a parsed record."""
        role = f"array({literals(self.roles)})[place % {len(self.roles)}]"
        turn = "(said, place) -> " + struct(
            role=role, text=f"coalesce({_get_string('said', '')}, '')"
        )
        if not self.nested:
            return f"transform({_get_array(record, self.field)}, {turn})"
        exchange = f"exchange -> transform({_get_array('exchange', '')}, {turn})"
        return f"flatten(array_compact(transform({_get_array(record, self.field)}, {exchange})))"


type Layouts = Mapping[str, Sequence[Turn | Messages | AlternatingTurns]]

_SYSTEM_TURN = Turn(SYSTEM, "system", optional=True)
_INSTRUCTION_TURNS = (Turn(USER, "instruction", "input"), Turn(ASSISTANT, "output"))

# Layouts of common public fine-tuning datasets, in tie-breaking order.
LAYOUTS: Layouts = {
    "message_parts": (_SYSTEM_TURN, Messages("messages", "role", "content[].text")),
    "messages": (_SYSTEM_TURN, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        Messages("conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}),
    ),
    "contents": (
        _SYSTEM_TURN,
        Messages("contents", "role", "parts[].text", {"model": ASSISTANT}),
    ),
    "instruction": (_SYSTEM_TURN, *_INSTRUCTION_TURNS),
    "instruction_history": (
        _SYSTEM_TURN,
        AlternatingTurns("history", nested=True),
        *_INSTRUCTION_TURNS,
    ),
    "completion": (_SYSTEM_TURN, Turn(USER, "prompt"), Turn(ASSISTANT, "completion")),
    "question": (
        _SYSTEM_TURN,
        Turn(USER, "question", "context"),
        Turn(ASSISTANT, "answer"),
    ),
    "dialog": (_SYSTEM_TURN, AlternatingTurns("dialog")),
}


def build_layout_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Materialise one row per ``fingerprint`` with its ``paths``, ``records`` count and ``layout``.

    A layout matches if all its required paths are present. The match with the most required paths
    is chosen, with ties broken by declaration order; the layout is null if none matches. Use
    :func:`find_unmapped_fields` to report any extra fields.
    """
    if not layouts:
        raise ValueError("There must be at least one layout.")
    required_paths = {
        name: [
            _normalise_path(path) for part in parts for path in part.required_paths()
        ]
        for name, parts in layouts.items()
    }
    cases = (
        f"WHEN size(array_except(array({literals(paths)}), paths)) = 0 THEN {literal(name)}"
        for name, paths in sorted(
            required_paths.items(), key=lambda entry: -len(entry[1])
        )
    )
    schemas = aggregate(
        _with_fingerprint(records), ["fingerprint", "paths"], records="count(*)"
    )
    return store(derive(schemas, layout=f"CASE {' '.join(cases)} END"))


def find_unmapped_fields(catalog: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Report the fields that conversion ignores, such as tool calls, using only the catalog.

    Returns:
        One row per ``layout`` (including null) and unmapped ``path``, with the number of
        ``records`` that contain that path.
    """
    mapped = {
        name: [_normalise_path(path) for part in parts for path in part.read_paths()]
        for name, parts in layouts.items()
    }
    cases = (
        f"WHEN {literal(name)} THEN array({literals(paths)})"
        for name, paths in mapped.items()
    )
    unmapped = (
        f"explode(array_except(paths, CASE layout {' '.join(cases)} ELSE array() END))"
    )
    return aggregate(
        derive(catalog, path=unmapped), ["layout", "path"], records="sum(records)"
    )


def with_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, catalog: DataFrame | None = None
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and canonical ``turns`` of each JSON ``record``.

    No rows are dropped. Turns are null if the record is null or malformed, has a duplicate key,
    exceeds Spark's 128 MB parsing limit, or has no layout in the catalog. A null or missing role or
    text is treated as empty, and text is never truncated. Duplicate rows get identical output, and
    empty input returns no rows. Existing columns with the output names are overwritten; all others
    are preserved.

    Args:
        catalog: Output of :func:`build_layout_catalog`, possibly from an earlier run or manually
            corrected. If omitted, the records are scanned twice.
    """
    catalog = build_layout_catalog(records, layouts) if catalog is None else catalog
    lookup = catalog.select("fingerprint", "layout", "records")
    joined = attach(
        _with_fingerprint(records).drop("paths"), lookup, ["fingerprint"], "records"
    )
    cases = (
        f"WHEN {literal(name)} THEN concat({', '.join(part.turns('parsed') for part in parts)})"
        for name, parts in layouts.items()
    )
    converted = f"if(parsed IS NULL, NULL, CASE layout {' '.join(cases)} END)"
    turns = f"transform(array({_PARSED_RECORD}), parsed -> {converted})[0]"
    return unpack_struct(
        joined, "row", fingerprint="fingerprint", layout="layout", turns=turns
    )


def collect_turns(
    turn_rows: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Aggregate a table with one row per ``turn`` into canonical ``turns`` per ``conv_id``.

    A conversation of up to ``segment_bytes`` becomes one row with a null ``segment``. Longer ones
    are split at turn boundaries into rows of roughly that size with increasing segment numbers, so
    no task collects more than ``segment_bytes`` plus one turn into a row. Concatenating the
    formatted segments in order gives the formatted conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows become duplicate turns, rows with a null id form one
    conversation, other columns are ignored, and empty input returns no rows.
    """
    require_columns(turn_rows, ["conv_id", "turn", "role", "text"], "the conversations")
    if segment_bytes < 1:
        raise ValueError("The size of a segment must be positive.")
    fields = {name: f"coalesce({name}, '')" for name in ("role", "text")}
    entries = project(
        turn_rows,
        "conv_id",
        entry=struct(unnumbered="turn IS NULL", turn="turn", **fields),
        size=f"{_TURN_BYTES}L + octet_length({fields['role']}) + octet_length({fields['text']})",
        segment="bigint(NULL)",
        key="xxhash64(conv_id)",
    )
    totals = aggregate(entries, ["key"], total="sum(size)", turn_count="count(*)")
    oversized = store(totals.filter(f"total > {segment_bytes}"))
    if not oversized.isEmpty():
        flagged = attach(entries, oversized, ["key"], demand="turn_count")
        segmented = _with_segments(flagged.filter("total IS NOT NULL"), segment_bytes)
        entries = flagged.filter("total IS NULL").unionByName(segmented)

    turn = struct(role="entry.role", text="entry.text")
    turns = f"transform(sort_array(collect_list(entry)), entry -> {turn})"
    return aggregate(entries, ["conv_id", "segment"], turns=turns)


def field_paths(record: str | None) -> list[str]:
    """Return the sorted, distinct leaf paths of a JSON string, or an empty list if invalid."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict) and value:
            for name, child in value.items():
                yield from walk(
                    child,
                    f"{path}.{_quote_field(name)}" if path else _quote_field(name),
                )
        elif isinstance(value, list) and value:
            for child in value:
                yield from walk(child, f"{path}[]")
        elif path:
            yield path

    try:
        return sorted(set(walk(json.loads(record or ""), "")))
    except (ValueError, RecursionError):
        return []


def _with_segments(entries: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each turn a ``segment`` from a distributed running total of bytes per conversation."""
    # Range partitioning samples its keys, so include only enough of the text to spread out ties.
    range_keys = (
        "entry.unnumbered",
        "entry.turn",
        "entry.role",
        expr("left(entry.text, 64)"),
    )
    partitioned = entries.repartitionByRange("conv_id", *range_keys)
    ordered = partitioned.sortWithinPartitions("conv_id", "entry")
    indexed = store(derive(ordered, place="monotonically_increasing_id()"))
    cumulative = running_totals(
        indexed, ["conv_id"], "place", "place div 16384", ["size"]
    )
    return derive(cumulative, segment=f"size_before div {segment_bytes}").select(
        entries.columns
    )


def _with_fingerprint(records: DataFrame) -> DataFrame:
    require_columns(records, ["record"], "the chat records")
    utf8_record = "make_valid_utf8(row.record)"
    paths = apply_to_values(
        records.sparkSession, field_paths, "array<string>", utf8_record
    )
    with_paths = project(records, row="struct(*)").withColumn("paths", paths)
    return derive(with_paths, fingerprint="md5(to_json(paths))")


def _quote_field(name: str) -> str:
    return name if name.isidentifier() else json.dumps(name)


def _unquote_field(step: str) -> str:
    return json.loads(step) if step.startswith('"') else step


def _normalise_path(path: str) -> str:
    """Normalise a declared path to the format returned by :func:`field_paths`."""
    return _FIELD_NAME.sub(lambda step: _quote_field(_unquote_field(step[0])), path)


def _json_path(path: str) -> str:
    """Convert an array-free path to a Spark JSON path literal. That syntax has no escaping."""
    steps = ["$"]
    for name in map(_unquote_field, _FIELD_NAME.findall(path)):
        if '"' in name and "'" in name:
            raise ValueError(f"A field's name cannot hold both kinds of quotes: {name}")
        steps.append(f"['{name}']" if '"' in name else f'["{name}"]')
    return literal("".join(steps))


def _get_string(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, {_json_path(path)}, 'string')"


def _get_array(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, {_json_path(path)}, 'array<variant>')"
