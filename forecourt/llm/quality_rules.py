"""Heuristic quality rules, defined as thresholds and compiled into one row-wise SQL expression."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.sql import array, literal, literals, struct
from forecourt.llm.tables import WORD_PATTERN, with_struct_fields
from forecourt.operators.frames import require_columns


class QualityRule(NamedTuple):
    """Inclusive bounds on a metric, or on its ratio to a second metric if ``per`` is set."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics_struct: str) -> str:
        """Build the SQL predicate for a violation. A zero denominator never violates a rule."""
        value = f"{metrics_struct}.{self.measure}"
        if self.per:
            value = f"try_divide({value}, {metrics_struct}.{self.per})"
        return f"({value} < {literal(self.least)} OR {value} > {literal(self.most)})"


BASE_RULES = (
    QualityRule("too_few_words", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("trailing_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from has have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et la le les ne pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


def with_quality_metrics(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add metrics for each full ``text``, its ``broken_rules``, and ``kept`` (true if all pass).

    Null text is treated as empty, so all its metrics are zero. Rows are evaluated independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. The cost per
    text is O(n log n) in its word count. Bounds are inclusive. Existing columns that share a name
    with an output column are overwritten; all others are preserved.

    The metrics are ``n_words``; ``word_chars`` (code points in those words); ``n_symbols``
    (characters in ``#*$%&|<>``); ``n_repeat_words`` (words in repeated trigrams); ``n_stop_words``
    (lowercase or capitalised); and ``n_lines`` (lines containing a word). Only those lines count
    towards ``n_dup_lines`` (repeats of earlier lines), ``n_bullet_lines`` and ``n_ellipsis_lines``.
    """
    require_columns(docs, ["text"], "the documents")
    metrics = _build_metric_expressions(stop_words)
    required_metrics = {
        name for rule in rules for name in (rule.measure, rule.per) if name
    }
    if unknown := ", ".join(sorted(required_metrics - metrics.keys())):
        raise ValueError(f"Unknown measures: {unknown}")

    rule_exprs = (
        f"if({rule.is_broken('measured')}, {literal(rule.name)}, NULL)"
        for rule in rules
    )
    quality_expr = _let(
        {
            "body": "coalesce(text, '')",
            "words": f"regexp_extract_all(body, {WORD_PATTERN}, 0)",
            "lines": rf"filter(split(body, '\n'), line -> line RLIKE {WORD_PATTERN})",
            "measured": struct(
                **{name: f"bigint({sql})" for name, sql in metrics.items()}
            ),
            "broken": f"array_compact(CAST({array(rule_exprs)} AS array<string>))",
        },
        struct(
            **{name: f"measured.{name}" for name in metrics},
            broken_rules="broken",
            kept="size(broken) = 0",
        ),
    )
    return with_struct_fields(docs, expr(quality_expr))


def _build_metric_expressions(stop_words: Iterable[str]) -> dict[str, str]:
    variants = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_count_repeated_words()})",
        "n_stop_words": f"size(filter(words, word -> word IN ({literals(variants or [None])})))",
        "n_lines": "size(lines)",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": r"size(filter(lines, line -> right(line, 8) RLIKE r'(\.{3}|…)\s*$'))",
    }


def _count_repeated_words() -> str:
    """Build SQL that counts the ``words`` covered by a trigram occurring more than once.

    Sorting longs is much cheaper than sorting strings, so each trigram's hash is first packed with
    its position. Only trigrams with a duplicate hash are then sorted and compared as text.
    """
    trigram = "words[at], words[at + 1], words[at + 2]"
    starts = "sequence(0, size(words) - 3)"
    packed_hashes = (
        f"transform({starts}, at -> shiftleft(bigint(hash({trigram})), 32) + at)"
    )
    candidates = _duplicate_key_positions(
        packed_hashes, key="shiftright({}, 32)", position="int({} & 2147483647)"
    )
    trigram_texts = f"transform({candidates}, at -> named_struct('run', concat_ws(' ', {trigram}), 'at', at))"
    duplicates = _duplicate_key_positions(trigram_texts, key="{}.run", position="{}.at")
    return f"size(array_distinct(flatten(transform({duplicates}, at -> array(at, at + 1, at + 2)))))"


def _duplicate_key_positions(entries: str, key: str, position: str) -> str:
    """Build SQL for the distinct positions of duplicate-key entries. Entries must sort by key."""
    same_key = f"{key.format('sorted[i]')} = {key.format('get(sorted, i - 1)')}"
    position_pair = array(
        [position.format("sorted[i]"), position.format("sorted[i - 1]")]
    )
    duplicate_indices = f"filter(if(size(sorted) < 2, array(), sequence(1, size(sorted) - 1)), i -> {same_key})"
    positions = (
        f"array_distinct(flatten(transform({duplicate_indices}, i -> {position_pair})))"
    )
    return _let({"sorted": f"sort_array({entries})"}, positions)


def _let(bindings: Mapping[str, str], result: str) -> str:
    """Bind SQL expressions to names for use in later bindings and the result, evaluating each once.

    The optimiser may inline a column's definition into a loop that uses it, but never inlines a
    lambda argument.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
