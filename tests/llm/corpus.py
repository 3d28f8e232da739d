"""Synthetic texts and naive reference implementations for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.definitions import get_sql_definition
from forecourt.operators.frames import derive, create_local_dataframe

# Synthetic edge cases for splitting, hashing and tokenising.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    " a",
    "a\n\n\nb \n c\r\n",
    "It's 12,500.50 - isn't it?!  We'll see...   ",
    "a <|endoftext|> b  <|endoftext|>.<|startoftext|>, <|ENDOFTEXT|>",
    "é. ́x ΟΔΟΣ. İstanbul, straße; café: là!",
    "no  break  em　 wide\u0085 next  line\x1c sep\x00 nul",
    "汉字没有空格。 😀😀 👩‍👩‍👧, done",
    "x" * 5_000,
]

# Names that collide with the operators' internal or output columns.
CLASHING_NAMES = (
    *(
        "doc",
        "place",
        "owner",
        "digest",
        "removed",
        "lines",
        "words",
        "size",
        "origin",
        "draw",
    ),
    *(
        "content",
        "leads",
        "copies",
        "_scatter",
        "KEPT",
        "Score",
        "n_tokens",
        "shard",
        "odd.name",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"{seed}e{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_local_dataframe(spark, "doc_id long, text string", rows).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_NAMES``."""
    return derive(df, **dict.fromkeys(CLASHING_NAMES, "'mine'"))


def jaccard(a: Counter, b: Counter) -> float:
    intersection_size = (a & b).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def first_connected(items: Sequence, is_linked: Callable[..., bool]) -> list[int]:
    """Label each item with the lowest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named SQL definition in DuckDB against the given DataFrames."""
    with duckdb.connect() as conn:
        for table, df in tables.items():
            conn.register(table, df.toArrow())
        return conn.sql(get_sql_definition(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
