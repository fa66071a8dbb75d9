import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from gloomcast.llm import queries
from gloomcast.llm.components import assign_component_ids
from gloomcast.llm.hamming import find_pairs_within_radius
from gloomcast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    simhash_groups,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    prose,
    table,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_hamming_radius(
    fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius, 1)
    )


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(2000)
    bucket_sizes = [1, 63, 1, 64, 130, 1741]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in find_pairs_within_radius(fingerprints, bucket_ends, radius)
        ]
    ).T
    expected = [
        [i, j]
        for i, j in find_pairs_within_hamming_radius(fingerprints, radius).tolist()
        if j < bucket_ends[i]
    ]
    assert sorted(actual.tolist()) == expected != []


@pytest.mark.parametrize("bucket_size", [4096, 40])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_size):
    fingerprints = make_clustered_fingerprints(900)
    fingerprints_df = table(
        spark, enumerate(fingerprints.tolist()), "id long, fingerprint long"
    )
    groups = dict(
        rows(
            group_fingerprints(fingerprints_df, 3, bucket_size),
            "fingerprint",
            "component_id",
        )
    )
    expected = reference_connected_components(
        range(900), find_pairs_within_hamming_radius(fingerprints, 3).tolist()
    )
    assert [groups[value] for value in fingerprints.tolist()] == list(expected.values())


def test_components_are_merged_across_tasks(spark):
    shuffled_ids = random.Random(3).sample(range(120), 120)
    edges = [(shuffled_ids[n], shuffled_ids[n + 1]) for n in range(110) if n != 60]
    nodes_df = spark.range(120).select(
        col("id").alias("node"), col("id").alias("first_id")
    )
    result_df = assign_component_ids(
        nodes_df, table(spark, edges, "node long, root long"), links_per_task=40
    )
    assert dict(
        rows(result_df, "node", "component_id")
    ) == reference_connected_components(range(120), edges)


def test_near_duplicate_groups_match_brute_force(spark, tiny_dir):
    _, texts = zip(
        *rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    )
    hashes = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        range(len(texts)),
        find_pairs_within_hamming_radius(np.array(hashes, np.uint64), 3).tolist(),
    )
    expected = [
        (n, f"{value:016x}", component_ids[n]) for n, value in enumerate(hashes)
    ]
    assert rows(queries.near_duplicate_groups(spark, tiny_dir)) == expected


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "two\x0bWORDS", "a b c d"]
    actual = rows(simhash_groups(with_conflicting_columns(documents(spark, texts))))
    assert [value % 2**64 for _, value, _ in actual] == [
        reference_simhash(text) for text in texts
    ]
    assert [group for *_, group in actual] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9]
    assert simhash_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(n, 3000) for n in range(3))
    texts = [
        text_a,
        text_a + " more",
        text_a,
        text_b,
        text_b,
        text_c,
        "keyless",
        "keyless",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 3, None, 7, 7, 7, None, None, 9, 8])
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        (3, text_a + " more"),
        (7, text_b),
        (7, text_c),
        (None, "keyless"),
        (8, ""),
    }
    assert deduplicated_df.columns == docs.columns
    assert set(
        rows(deduplicated_df, "doc_id", "text")
    ) == expected and deduplicated_df.count() == len(expected)
