"""Near-duplicate document detection using BagMinHash over count-weighted word shingles."""

from pyspark.sql import DataFrame

from forecourt.llm.bag_minhash import bag_minhash, to_weighted_bags, to_level_sets
from forecourt.llm.shingles import word_shingles
from forecourt.llm.similar_texts import SimilarityConfig, group_similar_texts
from forecourt.llm.tables import attach, build_document_key, store, unpack_struct
from forecourt.operators.frames import aggregate, project, require_columns


def shingle_similarity(
    shingle_size: int = 5, threshold: float = 0.8, bands: int = 32, band_size: int = 6
) -> SimilarityConfig:
    """Build a config for Jaccard similarity over word shingles, weighted by occurrence count.

    With the default LSH bands, the false negative rate is 1 in 17,000 for pairs exactly at the
    threshold and 1 in four million at 0.85.
    """
    return SimilarityConfig(
        elements=lambda texts: to_level_sets(
            to_weighted_bags(word_shingles(texts, shingle_size))
        ),
        signatures=lambda texts, size: bag_minhash(
            to_weighted_bags(word_shingles(texts, shingle_size)), size
        ),
        threshold=threshold,
        bands=bands,
        band_size=band_size,
    )


FIVE_WORD_SIMILARITY = shingle_similarity()


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = FIVE_WORD_SIMILARITY
) -> DataFrame:
    """Group documents into connected components of similar texts.

    Words are lowercased and whitespace differences are ignored. A text shorter than a shingle
    matches only texts with the same words, so all empty texts form one group; each null text forms
    its own group. Texts are never truncated. Null ids sort last. Rows with the same id and text get
    the same result, and empty input returns no rows. Other columns are ignored, regardless of name.

    Returns:
        For each input row, ``doc_id``, ``group_id`` (the lowest id in its group) and ``kept``
        (whether it is the group's first document). A hash of the text breaks ties between ids.
    """
    grouped = project(
        _group_documents(docs, config),
        doc_id="place.doc_id",
        group_id="coalesce(first_place, place).doc_id",
        kept="first_place IS NULL OR first_place = place",
    )
    null_text_docs = project(
        docs.filter("text IS NULL"), "doc_id", group_id="doc_id", kept="true"
    )
    return grouped.unionByName(null_text_docs)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = FIVE_WORD_SIMILARITY
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns.

    The row marked ``kept`` is retained. If it has exact duplicates, only one copy is retained.
    """
    members = _group_documents(docs, config).filter("first_place IS NOT NULL")
    key_stats = aggregate(
        members, ["place"], leads="any(place = first_place)", copies="count(*)"
    )
    duplicate_keys = store(key_stats.filter("NOT leads OR copies > 1"))

    keyed_docs = project(docs, doc="struct(*)", place=build_document_key())
    flagged = attach(keyed_docs, duplicate_keys, ["place"], demand="copies", sieve=True)
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(["place"])
        )
    return unpack_struct(deduplicated, "doc")


def _group_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the documents")
    keyed_texts = project(
        docs.filter("text IS NOT NULL"), "text", place=build_document_key()
    )
    return group_similar_texts(keyed_texts, config)
