"""Parse CSV files in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a split cannot know whether it starts
inside quotes. However, each line, and therefore each split, either preserves the quote state,
toggles it, or resets it to a known value. The state at any point is then a prefix sum: the value at
the last reset plus the number of toggles since, modulo 2.

The prefix sum runs twice. The first pass, over one row per split, finds the splits that start with
the continuation of an earlier split's record. Those lines are reassigned to the earlier split, and
the second pass, over its lines, finds the record boundaries. A split in which every line is a
complete record is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.errors import DataCheckError
from forecourt.functions.sql import array, literal, literals, quoted, struct
from forecourt.operators import lookups
from forecourt.operators.frames import aggregate, derive, break_codegen_stage, project
from forecourt.sources.scratch import materialize
from forecourt.sources.text_files import IS_BLANK, TextFiles, uri_to_path

# Maximum number of excluded files pruned from the scan. Any others are read and then filtered out.
MAX_SKIPPED_FILES = 10_000
# A quote left open across whole splits totalling more than this size is rejected as corrupt.
MAX_QUOTED_BYTES = 2**26

# Only a leading quote opens a quoted field. Inside one, a doubled quote is an escaped quote.
_WITHIN_QUOTES = '(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_WITHIN_QUOTES}"[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_FIELD}|(?!")[^,]*+),)*+"{_WITHIN_QUOTES}\z'
_FIRST_LINE = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"

# Zstandard compresses repetitive text well, and Parquet v2 delta-encodes increasing integers.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SPLIT_KEYS = ["uri", "start"]
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_header_names(contents: DataFrame, text: str) -> DataFrame:
    """Add ``names``, the column names parsed from the first non-empty line of ``text``."""
    names = f"transform({_fields('_line')}, field -> {_unquote('field')})"
    with_first_line = derive(
        contents, _line=f"regexp_extract({text}, r'{_FIRST_LINE}', 1)"
    )
    return derive(with_first_line, names=f"if(_line = '', array(), {names})").drop(
        "_line"
    )


def read_headers(source: TextFiles) -> DataFrame:
    """Return each ``file_path`` with its column ``names``, reading only the header."""
    return with_header_names(source.first_lines(), r"concat(text, '\n')").drop("text")


def read_named_fields(
    source: TextFiles,
    headers: DataFrame,
    file_filter: str,
    names: Sequence[str],
    **metadata: str,
) -> DataFrame:
    """Read the named columns as strings, resolving them against each file's own header.

    Empty lines are skipped. A field is null if it is empty or missing from the header or from a
    short record; a quoted empty field is ''. An unclosed quote could merge the rest of a file into
    one record, so the read fails with its location if one stays open beyond ``MAX_QUOTED_BYTES``.

    Args:
        headers: The output of :func:`read_headers`, optionally with extra columns.
        file_filter: SQL predicate on ``headers`` that selects the files to read.
        metadata: SQL expressions on ``headers`` to attach to every record of the file.

    Returns:
        The named columns and an ``_origin`` struct. Its ``file`` field holds the metadata, and
        ``start`` and ``place`` together order the records within a file.
    """
    return select_fields(
        split_records(source, headers, file_filter, names, **metadata), names
    )


def split_records(
    source: TextFiles,
    headers: DataFrame,
    file_filter: str,
    names: Sequence[str],
    **metadata: str,
) -> DataFrame:
    """Return each record's ``_origin`` and raw ``fields`` (step 1 of :func:`read_named_fields`).

    ``_origin.file.positions`` holds the 1-based index of each named column in ``fields``.
    """
    positions = array(
        f"nullif(int(array_position(names, {literal(name)})), 0)" for name in names
    )
    records = _records(
        source, headers, file_filter, struct(positions=positions, **metadata)
    )
    return project(
        records, _origin=struct("file", "start", "place"), fields=_fields("record")
    )


def select_fields(records: DataFrame, names: Sequence[str], *kept: str) -> DataFrame:
    """Extract and unquote the named fields (step 2 of :func:`read_named_fields`).

    The ``kept`` columns are passed through unchanged.
    """
    extract_exprs = {
        name: f"try_element_at(fields, _origin.file.positions[{index}])"
        for index, name in enumerate(names)
    }
    unquote_exprs = {
        name: f"if({quoted(name)} = '', NULL, {_unquote(quoted(name))})"
        for name in names
    }
    for exprs in (extract_exprs, unquote_exprs):
        records = project(break_codegen_stage(records), "_origin", *kept, **exprs)
    return break_codegen_stage(records)


def is_misquoted(field: str) -> str:
    """Build a SQL predicate for a raw field that opens a quote but does not end by closing it."""
    return (
        rf"""startswith({field}, '"') AND {field} NOT RLIKE r'\A"{_WITHIN_QUOTES}"\z'"""
    )


def _records(
    source: TextFiles, headers: DataFrame, file_filter: str, file: str
) -> DataFrame:
    """Return each raw ``record`` of the selected files, excluding headers and line terminators."""
    excluded = (
        headers.filter(f"NOT ({file_filter})")
        .select("file_path")
        .take(MAX_SKIPPED_FILES)
    )
    skipped_paths = literals(["", *(row.file_path for row in excluded)])
    lines = _with_quote_transitions(
        source.lines().filter(f"{uri_to_path('uri')} NOT IN ({skipped_paths})")
    )
    # Materialize, since a rescan could get different splits if an executor is added or removed.
    lines = materialize(lines, **_COMPACT_WRITE_OPTIONS)

    selected_files = project(headers.filter(file_filter), "file_path", file=file)
    splits = materialize(
        _resolve_split_boundaries(lines)
        .join(selected_files, "file_path")
        .drop("file_path")
    )
    size_bytes = f"sum(octet_length(uri) + 2 * octet_length(to_json(file)) + {lookups.ENTRY_BYTES})"
    quote_location = f"concat(home, ' of ', {uri_to_path('uri')})"
    size_bytes, needs_reassembly, unclosed_quote_location = project(
        splits,
        f"coalesce({size_bytes}, 0)",
        "any(is_tangled)",
        f"min({quote_location}) FILTER (WHERE quoted_bytes > {MAX_QUOTED_BYTES})",
    ).first()
    if unclosed_quote_location:
        raise DataCheckError(
            f"A quote after byte {unclosed_quote_location} stays open for over {MAX_QUOTED_BYTES:,} bytes."
        )
    # Split size is bounded, so these join keys cannot be skewed.
    splits = broadcast(splits) if size_bytes <= lookups.BROADCAST_BYTES else splits
    data_lines = lines.join(splits, _SPLIT_KEYS).filter("NOT place <=> header_place")

    records = project(
        data_lines.filter("NOT is_tangled"), "file", "start", "place", "text"
    )
    if needs_reassembly:
        assembled = _assemble_records(data_lines.filter("is_tangled")).join(
            splits, "split_id"
        )
        records = records.union(assembled.select(records.columns))
    record = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return project(
        records.filter(f"NOT {IS_BLANK}"), "file", "start", "place", record=record
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when entered ``from_outside`` or ``from_inside``."""
    has_quote = """contains(text, '"')"""
    return derive(
        lines,
        is_blank=IS_BLANK,
        from_outside=f"{has_quote} AND text RLIKE r'{_ENDS_IN_QUOTES}'",
        from_inside=f"""NOT {has_quote} OR concat('"', text) RLIKE r'{_ENDS_IN_QUOTES}'""",
    )


def _with_initial_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Flag whether each row ``starts_inside`` quotes, assuming the window starts outside them."""
    toggle_count = f"count_if(from_outside AND NOT from_inside) OVER ({window} {_PRECEDING_ROWS_FRAME})"
    reset_offset = "if(from_outside = from_inside, int(from_outside) - turns, NULL)"
    last_offset = f"coalesce(last({reset_offset}) IGNORE NULLS OVER ({window} {_PRECEDING_ROWS_FRAME}), 0)"
    with_toggles = derive(transitions, turns=toggle_count)
    return derive(with_toggles, starts_inside=f"({last_offset} + turns) % 2 = 1").drop(
        "turns"
    )


def _resolve_split_boundaries(lines: DataFrame) -> DataFrame:
    """Find each split's ``header_place`` and any lines that continue an earlier split's record.

    Lines up to ``last_guest`` belong to split ``home_id``, which starts at offset ``home``. The
    splits between the two lie entirely within that record and total ``quoted_bytes``.
    """

    def fold_quote_state(lines: str, initial_state: str) -> str:
        merge = "(inside, line) -> if(inside, line.from_inside, line.from_outside)"
        return f"aggregate({lines}, {initial_state}, {merge})"

    transitions = f"collect_list({struct('place', 'from_outside', 'from_inside')})"
    split_stats = aggregate(
        lines,
        _SPLIT_KEYS,
        telling=f"sort_array({transitions} FILTER (WHERE from_outside OR NOT from_inside))",
        first_filled="min(place) FILTER (WHERE NOT is_blank)",
        first_closing="min(place) FILTER (WHERE NOT from_inside)",
        last_place="max(place)",
        may_open="any(from_outside)",
    )
    split_transitions = derive(
        split_stats,
        from_outside=fold_quote_state("telling", "false"),
        from_inside=fold_quote_state("telling", "true"),
        from_header=fold_quote_state(
            "filter(telling, line -> line.place > first_filled)", "false"
        ),
    ).drop("telling")

    window = "PARTITION BY uri ORDER BY start"
    header_position = f"if(count(first_filled) OVER ({window} {_PRECEDING_ROWS_FRAME}) = 0, first_filled, NULL)"
    with_header = derive(
        derive(split_transitions, header_place=header_position),
        from_outside="if(header_place IS NULL, from_outside, from_header)",
    )
    owner_start = "if(NOT starts_inside OR first_closing IS NOT NULL, start, NULL)"
    boundaries = project(
        _with_initial_quote_state(with_header, window),
        *_SPLIT_KEYS,
        "header_place",
        split_id="last_place",
        file_path=uri_to_path("uri"),
        is_tangled="starts_inside OR may_open",
        last_guest="if(starts_inside, coalesce(first_closing, last_place), NULL)",
        home=f"max({owner_start}) OVER ({window} {_PRECEDING_ROWS_FRAME})",
        home_id=f"max_by(last_place, {owner_start}) OVER ({window} {_PRECEDING_ROWS_FRAME})",
    )
    return derive(
        boundaries, quoted_bytes="start - min(start) OVER (PARTITION BY uri, home)"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, using a single shuffle with split-sized groups.

    Lines are often shorter than their file path, so they are shuffled with a ``split_id`` instead.
    """
    reassigned = project(
        lines,
        *("start", "place", "text", "from_outside", "from_inside"),
        split_id="if(place <= last_guest, home_id, split_id)",
    )
    window = "PARTITION BY split_id ORDER BY start, place"
    first_line = (
        f"max(if(starts_inside, NULL, place)) OVER ({window} {_CUMULATIVE_FRAME})"
    )
    sorted_lines = f"sort_array(collect_list({struct('start', 'place', 'text')}))"
    records = aggregate(
        derive(_with_initial_quote_state(reassigned, window), first_line=first_line),
        ["first_line", "split_id"],
        text=rf"array_join({sorted_lines}.text, '\n')",
    )
    return project(records, "split_id", "text", place="first_line")


def _fields(record: str) -> str:
    regex_fields = (
        f"regexp_extract_all(concat({record}, ','), r'({_QUOTED_FIELD}|[^,]*+),', 1)"
    )
    return f"""if(contains({record}, '"'), {regex_fields}, split({record}, ','))"""


def _unquote(field: str) -> str:
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unescaped}, {field})"""
