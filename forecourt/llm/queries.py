"""Queries that run each corpus operator on a data directory's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql import literals
from forecourt.llm import packing, resharding
from forecourt.llm.embedding_dedup import link_embeddings
from forecourt.llm.language_id import LanguageModel, fit_language_model, with_language
from forecourt.llm.line_dedup import drop_duplicate_lines
from forecourt.llm.mixing import MixConfig, plan_mix
from forecourt.llm.near_duplicates import group_near_duplicates
from forecourt.llm.pre_tokens import get_tokenizer_path
from forecourt.llm.quality_rules import BASE_RULES, with_quality_metrics
from forecourt.llm.source_divergence import audit_sources
from forecourt.llm.tables import attach, store
from forecourt.llm.token_counts import with_token_counts
from forecourt.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from forecourt.operators.frames import aggregate, project
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import load_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_uses=2, shards=NUM_SHARDS)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Hold out one third of the documents from language model training.
_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(load_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its path template.

    A page whose last path segment starts with the ID of a labelled document inherits that
    document's label: good unless it is low quality or toxic.
    """
    doc_id_expr = f"regexp_extract({url_path('url')}, '/([0-9]++)[^/]*+/?$', 1)"
    pages = project(
        load_table(spark, data_dir, "pages"),
        "page_id",
        "url",
        doc_id=f"try_cast({doc_id_expr} AS long)",
    )
    labels = load_table(spark, data_dir, "labels")
    doc_labels = aggregate(
        labels, ["doc_id"], is_good="min(least(quality, 1 - toxic)) = 1"
    )
    return classify_urls(attach(pages, store(doc_labels), ["doc_id"]), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(load_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into shards of equal byte size and return each document's position."""
    docs = load_documents(spark, data_dir)
    located_docs = resharding.with_row_locations(
        docs, resharding.shard_by_part_number(docs, NUM_SHARDS)
    )
    layout = resharding.reshard(
        located_docs, [1] * NUM_SHARDS, new_scratch_path(spark, "shards")
    )
    doc_metadata = project(
        layout.rows,
        "doc_id",
        "shard",
        "file",
        "file_row",
        size=resharding.ROW_BYTES,
        text_crc32="crc32(coalesce(text, ''))",
        law="'bytes'",
        grown_shard="CAST(NULL AS int)",
    )
    doc_positions = resharding.with_shard_positions(doc_metadata, layout.manifest)
    return doc_positions.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at cosine similarity >= 0.9."""
    return link_embeddings(load_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(load_documents(spark, data_dir), MIX_CONFIG).drop("shards")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = load_documents(spark, data_dir)
    predictions = with_language(
        project(docs, "doc_id", "text", held_out=_IS_HELD_OUT),
        train_language_model(docs),
    )
    return predictions.drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the maximum sequence length."""
    return project(
        with_token_counts(
            load_documents(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
        ),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_tokens="n_tokens",
        over_limit=f"n_tokens > {packing.MAX_SEQUENCE_LENGTH}",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_duplicate_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results on the base and full rule sets."""
    base_rules = literals(rule.name for rule in BASE_RULES)
    return project(
        with_quality_metrics(load_documents(spark, data_dir)),
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed=f"arrays_overlap(broken_rules, array({base_rules}))",
        kept="kept",
        broken_rules="array_join(broken_rules, ',')",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise divergences and overrepresented terms of each source, per language."""
    audit = audit_sources(load_documents(spark, data_dir))
    pairs, terms = (
        project(
            df,
            "lang",
            "source",
            part=f"'{part}'",
            item=item_col,
            value="value",
            rank="rank",
        )
        for df, part, item_col in (
            (audit.pairs, "pair", "other"),
            (audit.terms, "term", "term"),
        )
    )
    return pairs.union(terms)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table from a data directory."""
    return load_table(spark, data_dir, "documents")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents that are not held out."""
    return fit_language_model(docs.filter(f"NOT ({_IS_HELD_OUT})"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's token IDs with an ``ids_crc32`` checksum."""
    chunks = packing.chunk_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_chunks(
        project(chunks, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)")
    )
