"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal-sized blocks.

1. Convert the weights to a target word count for each source.
2. Model the mix as a sequence of blocks with equal word counts. Assign each block to the source
   with the highest quotient ``target / (2 * assigned blocks + 1)``. Splitting that sequence into
   shards gives every shard integer quotas proportional to the targets.
3. Concatenate each source's documents in a seeded order, once per epoch, and split them into
   blocks. Shards consume their quotas in order, so no document repeats until all have been used.

Everything runs in Spark SQL. Texts are never shuffled, no task holds an entire source, and windows
that span sources process only a few rows per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.functions.sql import literal, literals, struct
from forecourt.llm.tables import (
    WORD_PATTERN,
    attach,
    store,
    with_hash_ordered_running_total,
    unpack_struct,
)
from forecourt.operators.frames import aggregate, derive, project, require_columns

# Wrapping the source in a struct makes the join key null-safe and sorts nulls last.
_SOURCE_KEY = struct(unnamed="source IS NULL", source="source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Weights by source name, defaulting to 0 for unlisted sources; or a sequence that
            is cycled over the sources in code point order, nulls last.
        volume: The size of the mix as a multiple of the corpus size.
        max_uses: The maximum number of times a document may be used. Any resulting shortfall in a
            source is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_uses: int = 2
    block_words: int = 16
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor its volume may be negative."
            )
        if min(self.max_uses, self.block_words, self.shards) < 1:
            raise ValueError("max_uses, block_words and shards must be at least 1.")

    def weight(self) -> str:
        """Return the SQL expression for a source's weight, assuming one row per ``origin``."""
        if isinstance(self.weights, Mapping):
            cases = (
                f"WHEN origin.source <=> {literal(name)} THEN {literal(float(weight))}"
                for name, weight in self.weights.items()
            )
            return f"CASE {' '.join(cases)} ELSE 0D END"
        weight_index = (
            f"(row_number() OVER (ORDER BY origin) - 1) % {len(self.weights)}"
        )
        return f"array({literals(map(float, self.weights))})[{weight_index}]"

    def draw(self) -> str:
        """Return the SQL expression for the seeded hash that orders documents within a source."""
        return f"xxhash64({self.seed}L, doc_id, text)"


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled. Only
    the document at the end of a source's quota is partially sampled, regardless of text length.
    Duplicate rows count as separate documents, tied quotients favour the earlier source, and empty
    input returns no rows. The result depends only on the rows and the seed; other columns are
    ignored.

    Returns:
        For each input row, ``doc_id``, its ``size`` in words, its source's ``source_size`` and
        ``target``, the words ``taken`` (including repeats), its ``source``, and the ``shards`` in
        which its uses begin.
    """
    return project(
        _with_document_uses(docs, config),
        "doc_id",
        "size",
        "source_size",
        "target",
        taken="aggregate(uses.words, 0L, (total, words) -> total + words)",
        source="origin.source",
        shards="uses.shard",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix, emitting each row once per use in :func:`plan_mix`, with that use's ``shard``.

    Documents are never split: a source's single partial use is included if it covers at least half
    the document. Uses are reduced to a few hash ranges, so texts are filtered without a shuffle.
    Rows with the same id and text have the same hash and are sampled identically.
    """
    uses = _with_document_uses(docs, config).selectExpr(
        "origin", "draw", "size", "inline(uses)"
    )
    upper_bounds = aggregate(
        uses.filter("2 * words >= size"),
        ["origin", "lap", "shard"],
        last_draw="max(draw)",
    )
    lower_bound = "lag(last_draw) OVER (PARTITION BY origin, lap ORDER BY shard)"
    hash_ranges = aggregate(
        derive(upper_bounds, previous=lower_bound),
        ["origin"],
        ranges="collect_list(struct(shard, previous, last_draw))",
    )
    keyed_docs = project(
        docs.filter(f"text RLIKE {WORD_PATTERN}"),
        doc="struct(*)",
        origin=_SOURCE_KEY,
        draw=config.draw(),
    )
    in_range = (
        "draw <= span.last_draw AND (draw > span.previous OR span.previous IS NULL)"
    )
    sampled = derive(
        attach(keyed_docs, store(hash_ranges), ["origin"]),
        shard=f"explode(filter(ranges, span -> {in_range}).shard)",
    )
    return unpack_struct(sampled, "doc", shard="shard")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count for each ``origin``, given its ``source_size``.

    Sources reach their caps in order of cap divided by weight. For each source, a words-per-weight
    rate is computed assuming that exactly the preceding sources are capped. That never exceeds the
    true rate and is exact for one source, so the maximum is used.
    """
    weighted = derive(
        sources, weight=config.weight(), supply=f"{config.max_uses} * source_size"
    )
    order_by = "ORDER BY try_divide(supply, weight), origin"
    preceding_window = f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    reverse_window = "ORDER BY try_divide(supply, weight) DESC, origin DESC"
    rates = derive(
        weighted,
        rate=f"try_divide({literal(float(config.volume))} * sum(source_size) OVER ()"
        f" - coalesce(sum(if(weight > 0, supply, 0)) OVER ({preceding_window}), 0),"
        f" sum(weight) OVER ({reverse_window}))",
    )
    target_expr = "least(double(supply), weight * coalesce(max(rate) OVER (), 0))"
    return derive(rates, target=target_expr).drop("weight", "supply", "rate")


def apportion_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the cumulative ``blocks`` per ``origin``, up to and including each ``shard``.

    A source's allocation never decreases as the total grows, so the differences between consecutive
    shards are the quotas. The last winning quotient has known bounds, so only the few quotients per
    source within those bounds are ranked, regardless of the number of blocks.
    """
    totals = project(
        targets,
        "origin",
        "target",
        words="sum(target) OVER ()",
        slack="count(*) OVER () / 2",
    )
    shards = derive(totals, shard=f"explode(sequence(0, {config.shards - 1}))")
    block_totals = derive(
        shards,
        house=f"bigint(round(words / {config.block_words})) * (shard + 1) DIV {config.shards}",
        share="coalesce(try_divide(target, words), 0)",
    )
    with_bounds = derive(
        block_totals,
        certain="greatest(floor(share * (house - slack) - 0.5), 0)",
        possible="ceil(share * (house + slack) + 0.5)",
    )
    with_unallocated = derive(
        with_bounds, vacant="house - sum(certain) OVER (PARTITION BY shard)"
    )
    candidates = derive(with_unallocated, held="explode(sequence(certain, possible))")
    quotient_window = "PARTITION BY shard ORDER BY target / (2 * held + 1) DESC, origin"
    ranked = derive(candidates, wins=f"row_number() OVER ({quotient_window}) <= vacant")
    return aggregate(
        ranked, ["origin", "shard"], blocks="min(certain) + count_if(wins)"
    )


def _with_document_uses(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's ``uses``: an array of ``lap`` (epoch), ``shard`` and ``words``."""
    require_columns(docs, ["doc_id", "text", "source"], "the documents")
    word_count = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0))"
    doc_sizes = store(
        project(docs, "doc_id", origin=_SOURCE_KEY, size=word_count, draw=config.draw())
    )
    sources = aggregate(
        doc_sizes, ["origin"], source_size="sum(size)", peers="count(*)"
    )
    targets = store(derive(compute_source_targets(sources, config), demand="peers"))

    shard_ends = f"sort_array(collect_list(blocks * {config.block_words}))"
    quotas = aggregate(
        apportion_blocks(targets, config), ["origin"], shard_ends=shard_ends
    )
    source_plans = store(targets.drop("peers").join(quotas, "origin"))

    with_counts = attach(
        doc_sizes, targets.select("origin", "peers", "demand"), ["origin"], "demand"
    )
    with_offsets = attach(
        with_hash_ordered_running_total(with_counts, "origin", "size"),
        source_plans,
        ["origin"],
        "demand",
    )
    start_offset = "(lap * source_size + size_before)"
    use_expr = struct(
        lap="lap",
        shard=f"size(filter(shard_ends, shard_end -> shard_end <= {start_offset}))",
        words=f"least(size, element_at(shard_ends, -1) - {start_offset})",
    )
    uses_by_epoch = f"transform(sequence(0, {config.max_uses - 1}), lap -> {use_expr})"
    return derive(with_offsets, uses=f"filter({uses_by_epoch}, use -> use.words > 0)")
