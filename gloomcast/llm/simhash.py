"""SimHash near-duplicate detection that finds every pair within a Hamming radius.

Identical fingerprints are deduplicated first. If the bits are split into ``radius + 1`` bands, two
fingerprints within the radius must match on at least one band, so only those sharing a band value
need to be compared. Buckets too large for one task are split recursively in the same way on their
remaining bits. Each bucket is compared by bit slicing and emits a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bitwise_not,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from gloomcast.llm.arrays import batched_arrow_udf, utf8
from gloomcast.llm.components import (
    EDGE_SCHEMA,
    assign_component_ids,
    spanning_forest_edges,
    union_edges,
)
from gloomcast.llm.frames import unique_column_name, task_count
from gloomcast.llm.hamming import find_pairs_within_radius
from gloomcast.operators.relational import top_n_per_group, lookup_join, union_by_name
from gloomcast.runtime import broadcast_if_small, materialize

SEED = 42
BUCKET_SIZE = 4096
ROWS_PER_TASK = 500_000
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash as a long, by bitwise majority vote of its shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each shingle is hashed as the
    XXH64 of its space-joined words, and repeated shingles count every time. Text shorter than a
    shingle forms a single shingle. Null text or text without words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(0, np.uint16)
            n_shingles = n_shingles + len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def process_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_fingerprint, texts.to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return batched_arrow_udf(lambda: process_batch, "long")(utf8(text))


def simhash_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (its component's minimum key).

    Fingerprints are connected if their Hamming distance is at most ``radius``. Text without words
    gets no special treatment. Duplicate rows are preserved, and ``component_id`` is null only if
    every key in the component is null.
    """
    hashed = docs.select(
        col(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed)
    grouped = lookup_join(hashed, group_fingerprints(hashed, radius), ["fingerprint"])
    return grouped.select(col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep only the row with the minimum key, unchanged, from each ``simhash_groups`` group.

    Ties on the key are broken by the other columns, and identical rows are deduplicated.
    """
    row_id = struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    hashed = docs.select(
        row_id.alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    id_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "rank")
    groups = group_fingerprints(hashed, radius)
    keep_ids = groups.filter("first_id = component_id").select(
        col("component_id").alias(id_col)
    )
    tiebreaker = to_json(struct("*").dropFields(text))
    deduped = top_n_per_group(
        docs.withColumn(id_col, row_id), [id_col], [tiebreaker], 1, rank_col
    )
    return deduped.join(keep_ids, id_col, "left_semi").drop(id_col, rank_col)


def group_fingerprints(
    df: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the minimum ``id`` of each distinct ``fingerprint`` and of its connected component."""
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(f"the radius must be from 0 to {bucket_size.bit_length() - 1}")
    nodes = df.groupBy(col("fingerprint").alias("node")).agg(
        F.min("id").alias("first_id")
    )
    nodes = materialize(nodes)
    edges = union_by_name(
        buckets.mapInArrow(partial(_find_bucket_edges, radius), EDGE_SCHEMA)
        for buckets in _bounded_buckets(nodes, radius, bucket_size)
    )
    components = assign_component_ids(nodes, edges)
    return components.select(
        col("node").alias("fingerprint"), "first_id", "component_id"
    )


def _bounded_buckets(
    nodes: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield fingerprints partitioned into size-bounded buckets that match on the ``mask`` bits."""
    keys = ["mask", "value"]
    pending = nodes.select("node", lit(0).cast("long").alias("mask"))
    n_rows = nodes.count()
    while True:
        banded = pending.withColumn(
            "mask", explode(_refine_masks(col("mask"), radius + 1))
        )
        banded = banded.withColumn("value", col("node").bitwiseAND(col("mask")))
        n_partitions = task_count(
            nodes.sparkSession, n_rows * (radius + 1), ROWS_PER_TASK
        )
        oversized = materialize(
            banded.groupBy(*keys).count().filter(col("count") > bucket_size)
        )
        if not (n_rows := oversized.agg(F.sum("count")).first()[0]):
            yield banded.repartition(n_partitions, *keys)
            return
        flagged = materialize(
            lookup_join(banded, broadcast_if_small(oversized), keys, "left")
        )
        yield flagged.filter(isnull("count")).repartition(n_partitions, *keys)
        pending = flagged.filter(isnotnull("count")).select("node", "mask")


def _refine_masks(mask: Column, n_bands: int) -> Column:
    """Split the unset bits of ``mask`` evenly into bands and return one extended mask per band."""
    unset = bitwise_not(mask)

    def take_lowest_bits(count: Column) -> Column:
        without_lowest = aggregate(
            array_repeat(lit(0), count.cast("int")),
            unset,
            lambda bits, _: bits.bitwiseAND(bits - 1),
        )
        return unset.bitwiseXOR(without_lowest)

    n_bits = bit_count(unset)
    bounds = [
        lit(0),
        *(take_lowest_bits(n_bits * i / n_bands) for i in range(1, n_bands)),
        unset,
    ]
    return array(
        *(mask.bitwiseOR(bounds[i + 1].bitwiseXOR(bounds[i])) for i in range(n_bands))
    )


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by(
        [("mask", "ascending"), ("value", "ascending")]
    )
    fingerprints, masks, values = (
        table[name].to_numpy() for name in ("node", "mask", "value")
    )
    is_boundary = (masks[1:] != masks[:-1]) | (values[1:] != values[:-1])
    offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    starts, ends = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    roots = np.arange(len(table))
    for left, right in find_pairs_within_radius(fingerprints, ends, radius):
        if len(left):
            low, high = starts[left[0]], ends[left[-1]]
            roots[low:high] = low + union_edges(
                roots[low:high] - low, left - low, right - low
            )
    yield spanning_forest_edges(fingerprints, roots)
