"""Small synthetic corpora for tests."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gloomcast.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "Ünï ✓ 𝄞 日本語 x\r\ny",
    "same",
    "same",
    "ab " * 40_000,
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = "id key row rank outcome digest node root part queue tokens count label said".split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    texts = list(texts)
    rows = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    return table(spark, rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po de an el or".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
