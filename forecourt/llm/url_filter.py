"""Classify pages by URL, using explicit rules first and then a per-host tree of path templates.

The tree is built top-down, one split at a time, with no depth limit. Numbers and long hexadecimal
ids are replaced with wildcards up front. Branches below a template are merged into ``*`` if they
are rare or their labels do not differ significantly from their siblings'. The rest are merged with
siblings of similar purity, as ``/ads|…``, or keep their names. Subtrees of merged branches are
pooled, so ``/*/promo`` can be significant even if no single user's ``promo`` page is.

Everything runs in Spark SQL on counts per distinct normalized path (``shape``), so no task has to
hold an entire host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from forecourt.functions.sql import literal, struct
from forecourt.llm.tables import attach, store
from forecourt.operators.frames import aggregate, derive, project, require_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"
_COUNT_AGGREGATES = {name: f"sum({name})" for name in ("pages", "labelled", "good")}
_NODE_KEYS = ["host", "template"]
_SPLIT_KEYS = [*_NODE_KEYS, "level"]


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for building and scoring path templates.

    Attributes:
        max_wildcards: Maximum number of wildcard segments after the last split. Further segments
            are collapsed into a single ``**`` suffix.
        min_pages: Segments with fewer pages under the same template are treated as wildcards.
        min_z: A branch is significant if its fraction of good labels differs from its siblings' by
            more than this many standard errors.
        purity_steps: Purity is rounded to multiples of ``1 / purity_steps``, and significant
            branches with the same rounded value are merged.
        prior_purity, prior_labels: A template's purity is smoothed with ``prior_labels``
            pseudo-counts at the purity of the rest of its host, which is in turn smoothed toward
            ``prior_purity``.
        min_purity: Templates with a lower smoothed purity are blocked.
    """

    max_wildcards: int = 6
    min_pages: int = 5
    min_z: float = 2.5
    purity_steps: int = 5
    prior_purity: float = 0.8
    prior_labels: float = 5.0
    min_purity: float = 0.5


DEFAULT_TREE = TemplateTree()


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = (), config: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to template purity.

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group.
    Paths may be of any length. Among equally long rules, the first listed wins. Duplicate rows are
    all counted and returned, hosts without labels get the prior purity, extra columns are ignored,
    and empty input gives empty output.

    Args:
        pages: ``page_id``, ``url`` and ``is_good``, which is null for unlabelled pages.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` if any, ``verdict``, ``template`` and
        ``purity``.
    """
    require_columns(pages, ["page_id", "url", "is_good"], "the pages")
    parsed = project(
        pages, "page_id", "is_good", host=url_host("url"), path=url_path("url")
    )
    parsed = store(derive(parsed, shape=_normalize_path("path")))
    path_counts = aggregate(
        parsed,
        ["host", "shape"],
        pages="count(*)",
        labelled="count(is_good)",
        good="count_if(is_good)",
    )
    scored_paths = _with_purity(_with_templates(path_counts, config), config)
    scored_pages = derive(
        attach(parsed, scored_paths, ["host", "shape"], "pages"),
        fit=_longest_match_expr(rules),
    )
    fallback_verdict = (
        f"if(purity < {literal(config.min_purity)}, '{BLOCK}', '{ALLOW}')"
    )
    return project(
        scored_pages,
        "page_id",
        "host",
        "path",
        rule="fit.rule",
        verdict=f"coalesce(fit.verdict, {fallback_verdict})",
        template="template",
        purity="purity",
    )


def url_host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 1)"
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def url_path(url: str) -> str:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 2)"


def _longest_match_expr(rules: Sequence[UrlRule]) -> str:
    cases = ["WHEN false THEN " + struct(rule="''", verdict="''")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict must be {ALLOW} or {BLOCK}, not {verdict}."
            )
        condition = f"endswith('.' || host, {literal('.' + host)}) AND startswith(path, {literal(path)})"
        result = struct(rule=literal(host + path), verdict=literal(verdict))
        cases.append(f"WHEN {condition} THEN {result}")
    return f"CASE {' '.join(cases)} END"


def _normalize_path(path: str) -> str:
    """Replace ids and numbers with wildcards and join the non-empty segments with slashes."""
    masked = f"regexp_replace({path}, '[0-9a-fA-F-]{{16,}}', '{{id}}')"
    masked = f"regexp_replace({masked}, '[0-9]+', '{{n}}')"
    return f"array_join(regexp_extract_all({masked}, '[^/]+', 0), '/')"


def _with_templates(path_counts: DataFrame, config: TemplateTree) -> DataFrame:
    """Assign a ``template`` to each normalized path.

    Each iteration tests all levels below every template at once and splits at the first level with
    a significant branch. The iteration count therefore depends on the number of splits along a
    path, not on path length.
    """
    segments_expr = "regexp_extract_all(shape, '[^/]+', 0)"
    active = store(derive(path_counts, rest=segments_expr, template="''"))
    finished = []
    while not (branches := _find_significant_branches(active, config)).isEmpty():
        with_level = store(
            attach(
                active,
                store(aggregate(branches, _NODE_KEYS, level="min(level)")),
                _NODE_KEYS,
            )
        )
        with_segment = derive(with_level, segment="get(rest, level)")
        finished.append(with_segment.filter("segment IS NULL").select(active.columns))
        extended = derive(
            attach(
                with_segment.filter("segment IS NOT NULL"),
                branches,
                [*_SPLIT_KEYS, "segment"],
            ),
            template="concat(template, repeat('/*', level), '/', coalesce(name, '*'))",
            rest="slice(rest, level + 2, size(rest))",
        )
        active = store(extended.select(active.columns))

    wildcards = f"repeat('/*', least(size(rest), {config.max_wildcards}))"
    suffix = f"CASE WHEN shape = '' THEN '/' WHEN size(rest) > {config.max_wildcards} THEN '/**' END"
    template = f"concat_ws('', template, {wildcards}, {suffix})"
    return derive(reduce(DataFrame.union, finished, active), template=template).drop(
        "rest"
    )


def _find_significant_branches(
    path_counts: DataFrame, config: TemplateTree
) -> DataFrame:
    """Return the branch ``name`` of each significant ``segment``, pooling all preceding levels."""
    segments = project(
        path_counts,
        *_NODE_KEYS,
        *_COUNT_AGGREGATES,
        "posexplode(rest) AS (level, segment)",
    )
    branches = store(
        aggregate(segments, [*_SPLIT_KEYS, "segment"], **_COUNT_AGGREGATES).filter(
            "labelled > 0"
        )
    )
    parents = aggregate(
        branches,
        _SPLIT_KEYS,
        all_labelled="sum(labelled)",
        all_good="sum(good)",
        branches="count(*)",
    )
    frequent = branches.filter(f"pages >= {config.min_pages}")
    candidates = attach(
        frequent, store(parents.filter("branches > 1")), _SPLIT_KEYS, "branches"
    )

    # Two-proportion z-test of a branch against its siblings, squared and cross-multiplied.
    pooled_rate = "(all_good / all_labelled)"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * labelled * (1 - labelled / all_labelled)"
    is_significant = f"pow(good - labelled * {pooled_rate}, 2) > {literal(config.min_z**2)} * {variance}"
    purity_bucket = f"round(good / labelled * {config.purity_steps})"
    significant = store(
        project(
            candidates.filter(is_significant),
            *_SPLIT_KEYS,
            "segment",
            step=purity_bucket,
        )
    )

    name = "concat(min(segment), if(count(*) > 1, '|…', ''))"
    merged = store(
        aggregate(significant, [*_SPLIT_KEYS, "step"], name=name, members="count(*)")
    )
    return store(
        attach(significant, merged, [*_SPLIT_KEYS, "step"], "members").drop("step")
    )


def _with_purity(path_counts: DataFrame, config: TemplateTree) -> DataFrame:
    def smooth_purity(good: str, labelled: str, prior: str) -> str:
        pseudo_count = literal(float(config.prior_labels))
        return f"coalesce(try_divide({good} + {pseudo_count} * {prior}, {labelled} + {pseudo_count}), 1)"

    templates = store(
        aggregate(path_counts, _NODE_KEYS, **_COUNT_AGGREGATES, shapes="count(*)")
    )
    hosts = aggregate(
        templates,
        ["host"],
        all_labelled="sum(labelled)",
        all_good="sum(good)",
        templates="count(*)",
    )
    host_prior = smooth_purity(
        "all_good - good", "all_labelled - labelled", literal(config.prior_purity)
    )
    purities = project(
        attach(templates, store(hosts), ["host"], "templates"),
        *_NODE_KEYS,
        "shapes",
        purity=smooth_purity("good", "labelled", host_prior),
    )
    return store(
        attach(
            path_counts.drop("labelled", "good"), store(purities), _NODE_KEYS, "shapes"
        )
    )
