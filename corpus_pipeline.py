"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See each operator's docstring for how it handles
null, empty, very long and duplicate rows. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from forecourt.llm.language_id import filter_by_language_score
from forecourt.llm.line_dedup import drop_duplicate_lines
from forecourt.llm.mixing import mix_documents
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.queries import (
    MIX_CONFIG,
    load_documents,
    train_language_model,
    pack_with_checksums,
)
from forecourt.llm.tables import WORD_PATTERN, store, unpack_struct
from forecourt.operators.frames import project
from forecourt.session import build_session
from forecourt.sources.store import publish_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the model's languages."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars`` if present.

    Drop a document if no words remain, or if the lines it shares with a single earlier document make
    up two thirds of both. The next stage could not detect the remaining text as a near-duplicate.
    """
    metadata_struct = struct("*").withField("text", lit("")).alias("doc")
    deduped_df = drop_duplicate_lines(
        docs.select("doc_id", "text", metadata_struct), max_overlap=2 / 3
    )
    column_overrides = {"text": "text"}
    if "n_chars" in docs.columns:
        column_overrides["n_chars"] = "bigint(length(text))"
    return unpack_struct(
        deduped_df.filter(f"text RLIKE {WORD_PATTERN}"), "doc", **column_overrides
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the configured source mix."""
    nested_df = project(docs, "doc_id", "text", "source", doc="struct(*)")
    return unpack_struct(mix_documents(nested_df, MIX_CONFIG), "doc")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document occurrence into training sequences, returning one row per segment."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    paths = parser.parse_args()
    publish_table(
        run(build_session("corpus pipeline"), paths.data_dir), paths.output_path
    )
