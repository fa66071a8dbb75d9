import math

import numpy as np
import pytest

from gloomcast.llm import embedding_dedup, queries
from gloomcast.llm.embedding_dedup import IvfConfig, find_embedding_duplicates
from tests.comparing import column, rows
from tests.llm.corpora import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def create_embeddings_df(spark, matrix: np.ndarray, labels: np.ndarray):
    return table(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), SCHEMA
    )


def brute_force_dedup(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(matrix))
    ]


@pytest.mark.parametrize(
    "cells", [IvfConfig(), IvfConfig(size=150, probes=4, block=70)]
)
def test_groups_match_brute_force_with_many_near_duplicates(spark, cells):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(600, 6))
    labels = rng.integers(0, 2, 600)
    matrix[:200] = matrix[0] + 0.3 * rng.normal(size=(200, 6))
    matrix[200:260] = matrix[5]
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, matrix, labels), within=["label"], cells=cells
    )
    assert rows(result_df) == brute_force_dedup(matrix, labels)


@pytest.mark.parametrize("noise", [0.1, 0.19, 0.25])
def test_large_near_duplicate_group_loses_no_links_across_cells(spark, noise):
    rng = np.random.default_rng(1)
    matrix = l2_normalize(rng.normal(size=(4500, 64)))
    matrix[:1500] = l2_normalize(matrix[0] + noise / 8 * rng.normal(size=(1500, 64)))
    ivf_config = IvfConfig(size=40, block=200)
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, matrix, np.zeros(4500, int)), cells=ivf_config
    )
    assert column(result_df, "n_links", "vec_id") == list(
        (matrix @ matrix.T >= 0.93).sum(axis=1) - 1
    )


def test_core_is_split_into_blocks_without_cross_block_pairs(spark):
    members_df = spark.range(10_000).selectExpr(
        "id AS node", "0 AS scope", "0 AS cell", "IF(id < 50, -1, 7) AS core"
    )
    paired_df, extra_rows = embedding_dedup._pair_blocks(members_df, block=100)
    assert (
        paired_df.filter("core = 7").count() == 9950 and paired_df.count() <= extra_rows
    )
    assert max(column(paired_df.groupBy("low", "high").count(), "count")) < 200


def test_recall_is_high_for_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(9)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2500, 0.9301, 0.9299)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, matrix, np.zeros(6000, int)),
        cells=IvfConfig(size=24),
    )
    link_counts = np.array([count for _, count in rows(result_df, "vec_id", "n_links")])
    assert (
        link_counts.max() == 1
        and link_counts[:2500].mean() > 0.95
        and not link_counts[2500:3000].any()
    )


def test_recall_is_high_for_borderline_pairs_with_thousands_of_cells(spark):
    rng = np.random.default_rng(10)
    base = l2_normalize(rng.normal(size=(12_000, 64)))
    orthogonal = rng.normal(size=(12_000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    matrix = np.vstack([base, 0.9301 * base + math.sqrt(1 - 0.9301**2) * orthogonal])
    ivf_config = IvfConfig(size=12, sample_per_cell=1, passes=1)
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, matrix, np.zeros(24_000, int)), cells=ivf_config
    )
    link_counts = np.array(column(result_df, "n_links", "vec_id"))
    assert link_counts.max() == 1 and link_counts.mean() > 0.99


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in input_rows]
    input_rows += [
        (30, [1e300, 1e300], 1),
        *[(31, [1e-300, 1e-300], 1)] * 2,
        (None, [1.0, 1.0], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, input_rows, SCHEMA)), within=["label"]
    )
    expected_duplicates = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert rows(result_df) == [
        *expected_singletons,
        *expected_duplicates,
        (None, 0, None, True),
    ]
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    _, vectors, labels = zip(
        *rows(queries.read_table(spark, data_dir, "embeddings")), strict=True
    )
    expected = brute_force_dedup(np.array(vectors), np.array(labels))
    assert rows(queries.embedding_groups(spark, data_dir)) == expected
