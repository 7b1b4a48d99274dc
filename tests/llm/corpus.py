"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import SCHEMAS
from tests.support import table

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "path",
        "ticket",
        "draw",
        "stratum",
        "block",
        "node",
        "col",
        "count",
        "found",
    ),
    *(
        "score",
        "shard",
        "slot",
        "epoch",
        "leaks",
        "passages",
        "lang_pred",
        "kept",
        "n_links",
    ),
    *("toxic", "quality", "domain", "stop", "whole", "vector", "text_hash", "with.dot"),
    *(
        "runs",
        "collapsed",
        "weight",
        "rank",
        "place",
        "lines",
        "number",
        "batch",
        "upper",
    ),
)


def random_words(
    count: int, seed: object = 0, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate seeded random words. Short words are likely to repeat."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


def random_text(count: int, seed: object = 0, alphabet: str = "abcdefghij") -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(random_words(count, seed, alphabet))


def corpus_table(name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema. Missing columns are null."""
    return table(SCHEMAS[name], rows)


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, in three partitions."""
    return corpus_table("documents", enumerate(texts)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def min_reachable_nodes(adjacency: Sequence[Sequence[int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, given an adjacency list."""
    labels = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return [labels[node] for node in range(len(adjacency))]
