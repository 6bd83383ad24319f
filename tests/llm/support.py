"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreline.sources.literals import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !!!",
    "one",
    "One  TWO\nthree",
    "one two three",
    "ÄÖ äö\xa0nbsp\x1cseparator",
    "日本語のテキスト 🙂 \x00",
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "packed",
        "row",
        "all",
        "draw",
        "key",
        "leaf",
        "guess",
        "lettered",
        "first",
        "node",
        "count",
    ),
    *(
        "text_hash",
        "epochs",
        "threshold",
        "repeat",
        "part",
        "_range",
        "a.b",
        "with `ticks`",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: Sequence) -> bool:
    """Return whether ``rows`` is non-empty and all ``CONFLICTING_COLUMNS`` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    """Sample ``count`` words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: Sequence[str | None], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Compute the expected ``near_duplicate_groups`` output from pairwise Jaccard similarity.

    Each text's index is its document ID.
    """
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = (
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    roots = find_component_roots(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
