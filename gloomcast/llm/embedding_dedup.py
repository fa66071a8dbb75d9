"""Near-duplicate embedding detection using an inverted file (IVF) index built with spherical k-means.

Exact duplicates are collapsed first. Each vector is assigned to several of its nearest cells so
that pairs near a cell boundary are still compared, and a match is counted only in the first cell
the pair shares. Similarities within a cell are computed by matrix multiplication. Oversized cells
are split into blocks, and each block pair is processed independently. Tasks return match counts and
a spanning forest, never the matching pairs.

A centroid's core is the set of vectors within half the threshold angle of it. By the triangle
inequality, all vectors in a core match each other, so they are counted without pairwise comparison.
This keeps the cost of a very large near-duplicate cluster linear in its size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from gloomcast.llm.arrays import expand_ranges
from gloomcast.llm.components import assign_component_ids, union_edges
from gloomcast.llm.frames import hash_sample, task_count
from gloomcast.operators.relational import lookup_join
from gloomcast.runtime import broadcast_if_small, materialize
from gloomcast.schemas import LONG, extend_schema

_DOT_PRODUCTS_PER_BATCH = 1 << 20
_MIN_BLOCK_SIZE = 256
_NO_CORE = -1
_MATCH_SCHEMA = "node long, root long, partners long"


@dataclass(frozen=True)
class IvfConfig:
    """IVF index settings. Increasing ``probes`` improves recall for pairs near the threshold.

    The index has one cell per ``size`` vectors, up to ``most`` cells. Centroids are trained for
    ``passes`` iterations on ``sample_per_cell`` vectors per cell, capped at ``sample_values``
    scalar values in total. All vectors are then assigned to cells. Each comparison covers at most
    about ``block`` x ``block`` vector pairs.
    """

    size: int = 512
    most: int = 16_384
    probes: int = 3
    sample_per_cell: int = 64
    sample_values: int = 1 << 23
    passes: int = 10
    block: int = 4096

    def probes_among(self, num_cells: int) -> int:
        """Return the number of cells each vector is assigned to, out of ``num_cells``.

        With more cells, a pair is more likely to be split by a boundary. To maintain recall, one
        probe is added to ``probes`` for every fourfold increase in cells beyond 64.
        """
        return min(
            num_cells, self.probes + max(0, math.ceil(math.log2(num_cells / 64) / 2))
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: Sequence[str] = (),
    threshold: float = 0.93,
    cells: IvfConfig = IvfConfig(),
) -> DataFrame:
    """Cluster near-duplicates and return each row's key, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if they have equal ``within`` values, share a cell, and have a double-precision
    cosine similarity of at least ``threshold``. ``n_links`` is the number of direct matches,
    ``component_id`` is the minimum key in the connected component, and ``kept`` flags the row with
    that key.

    A row has no matches if its key, its vector or any ``within`` value is null, or if the vector
    is empty, all zeros, or contains a null or non-finite value. Vectors of different dimensions
    never match. Exact duplicate rows are all returned and match each other.
    """
    scope_cols = [col(name).alias(f"by{i}") for i, name in enumerate(within)]
    scope = struct(*scope_cols, F.size(vector).alias("length"))
    is_valid = _is_finite_nonzero(col(vector))
    for name in (key, *within):
        is_valid &= isnotnull(name)
    content_hash = struct(
        *(xxhash64(lit(salt), scope, vector).alias(salt) for salt in "ab")
    )
    hashed = vectors.select(
        col(key).alias("id"),
        when(is_valid, content_hash).alias("content"),
        scope.alias("scope"),
        col(vector).alias("vector"),
    )

    deduped = hashed.dropna(subset="content").groupBy("content", "scope", "vector")
    deduped = deduped.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    deduped = materialize(deduped.withColumn("node", monotonically_increasing_id()))
    matches = materialize(_compare_within_cells(deduped, threshold, cells))

    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = deduped.drop("scope", "vector").join(match_counts, "node", "left")
    components = assign_component_ids(
        nodes, matches.filter("node <> root").select("node", "root")
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(
        hashed.select("id", "content"), components, ["content"], "left"
    ).select(
        col("id").alias(key),
        (zeroifnull("partners") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def spherical_kmeans(
    sample: np.ndarray, k: int, iterations: int, threshold: float
) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids to a randomly ordered sample of unit vectors.

    The centroids are only used for indexing and need not be optimal. A centroid is dropped if its
    cosine similarity to an earlier one reaches ``threshold``, since keeping both would only split
    a duplicate cluster across cells.
    """
    centroids = sample[:k].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalise(sums[is_nonzero])
        centroids = centroids[
            [
                (centroids[:i] @ centroid < threshold).all()
                for i, centroid in enumerate(centroids)
            ]
        ]
    return centroids


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def _compare_within_cells(
    vectors: DataFrame, threshold: float, cells: IvfConfig
) -> DataFrame:
    """Return rows of a ``node``, a connected ``root`` and a partial match count (``partners``)."""
    num_vectors = vectors.count()
    centroids = _fit_centroids(vectors, num_vectors, threshold, cells)
    probes = cells.probes_among(len(centroids))
    assign_cells = partial(_assign_cells, centroids, threshold, probes)
    members = vectors.select("node", "copies", "scope", "vector")
    schema = extend_schema(members.schema, cells=ArrayType(LONG), core=LONG)
    members = materialize(members.mapInArrow(assign_cells, schema))

    core_members = members.filter(col("core") != _NO_CORE)
    cores = core_members.groupBy("scope", "core")
    cores = cores.agg(F.min("node").alias("root"), F.sum("copies").alias("n"))
    core_matches = lookup_join(core_members, cores, ["scope", "core"]).selectExpr(
        "node", "root", "n - copies"
    )

    paired, extra_rows = _pair_blocks(
        members.withColumn("cell", explode("cells")), cells.block
    )
    pair_keys = ["scope", "cell", "low", "high"]
    num_tasks = task_count(
        vectors.sparkSession, num_vectors * probes + extra_rows, 32 * cells.block
    )
    groups = paired.repartition(num_tasks, *pair_keys).groupBy(*pair_keys)
    return groups.applyInArrow(
        lambda table: _compare_blocks(table, threshold), _MATCH_SCHEMA
    ).union(core_matches)


def _pair_blocks(members: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Replicate each cell member for every block pair (``low``, ``high``) it belongs to.

    A cell's largest core gets dedicated blocks, which are paired with the remaining (``loose``)
    blocks but not with each other. Also returns an upper bound on the number of rows added.
    """
    cell_keys = ["scope", "cell"]
    size = col("count")
    core_size = when(col("core") != _NO_CORE, size).otherwise(0)
    largest_core = F.max(struct(core_size.alias("n"), "core"))
    cell_sizes = members.groupBy(*cell_keys, "core").count().groupBy(*cell_keys)
    cell_sizes = cell_sizes.agg(F.sum(size).alias("count"), largest_core.alias("main"))
    loose_size = size - col("main.n")
    # Core blocks need not be larger than the loose blocks replicated to each of them.
    core_block_size = least(lit(block), greatest(loose_size, lit(_MIN_BLOCK_SIZE)))
    block_counts = {
        "loose": greatest(ceil(loose_size / block), lit(1)),
        "blocks": col("loose") + floor(col("main.n") / core_block_size),
    }
    oversized = materialize(cell_sizes.withColumns(block_counts).filter("blocks > 1"))
    extra_rows = oversized.agg(
        F.sum(size * col("loose") + loose_size * col("blocks"))
    ).first()[0]

    num_loose, num_blocks = (coalesce(name, lit(1)) for name in block_counts)
    in_core_block = (num_blocks > num_loose) & (col("core") == col("main.core"))
    node_hash = xxhash64("node")
    block_id = when(
        in_core_block, num_loose + pmod(node_hash, num_blocks - num_loose)
    ).otherwise(pmod(node_hash, num_loose))
    other_block_ids = sequence(
        lit(0), when(in_core_block, num_loose).otherwise(num_blocks) - 1
    )
    paired = (
        lookup_join(members, broadcast_if_small(oversized), cell_keys, "left")
        .select(
            *members.columns,
            block_id.alias("block"),
            explode(other_block_ids).alias("other"),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return paired, extra_rows or 0


def _fit_centroids(
    vectors: DataFrame, num_vectors: int, threshold: float, cells: IvfConfig
) -> np.ndarray:
    if not num_vectors:
        return np.ones((1, 1))
    num_cells = min(cells.most, math.ceil(num_vectors / cells.size))
    max_dim = vectors.agg(F.max(F.size("vector"))).first()[0]
    sample_size = max(
        1, min(num_cells * cells.sample_per_cell, cells.sample_values // max_dim)
    )
    sample = (
        hash_sample(vectors, "content", num_vectors, sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    ((most_common_dim, _),) = Counter(sample.value_lengths().to_pylist()).most_common(1)
    unit_vectors = _to_unit_vectors(sample, most_common_dim, np.float32)
    return spherical_kmeans(unit_vectors, num_cells, cells.passes, threshold)


def _to_unit_vectors(vectors: pa.Array, dim: int, dtype: type) -> np.ndarray:
    """Return L2-normalised rows, padding or truncating to ``dim`` so every vector gets a cell."""
    matrix = np.zeros((len(vectors), dim), dtype)
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // dim)
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        rows, columns = expand_ranges(
            np.zeros(len(batch), int), batch.value_lengths().to_numpy()
        )
        in_bounds = columns < dim
        padded = np.zeros((len(batch), dim))
        padded[rows[in_bounds], columns[in_bounds]] = batch.flatten().to_numpy()[
            in_bounds
        ]
        matrix[start : start + batch_size] = _l2_normalise(padded)
    return matrix


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, leaving zero rows unchanged.

    Rows are first scaled by a power of two so that squaring does not overflow or underflow.
    """
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _nearest_centroids(matrix: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(centroids))
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    nearest = np.empty((len(matrix), k), np.int64)
    for start in range(0, len(matrix), batch_size):
        similarities = matrix[start : start + batch_size] @ centroids.T
        for probe in range(k):
            nearest[start : start + batch_size, probe] = best = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest


def _assign_cells(
    centroids: np.ndarray,
    threshold: float,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest ``cells`` and its ``core`` (``_NO_CORE`` if it has none)."""
    centroids_f64 = _l2_normalise(centroids.astype(np.float64))
    cosine_of_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in batches:
        unit_vectors = _to_unit_vectors(batch["vector"], centroids.shape[1], np.float64)
        nearest = _nearest_centroids(unit_vectors.astype(np.float32), centroids, probes)
        in_core = (unit_vectors * centroids_f64[nearest[:, 0]]).sum(
            axis=1
        ) >= cosine_of_half_angle
        in_core &= batch["vector"].value_lengths().to_numpy() == centroids.shape[1]
        cell_ids = pa.FixedSizeListArray.from_arrays(
            pa.array(nearest.ravel()), nearest.shape[1]
        )
        batch = batch.append_column("cells", cell_ids.cast(pa.list_(pa.int64())))
        yield batch.append_column(
            "core", pa.array(np.where(in_core, nearest[:, 0], _NO_CORE))
        )


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """Find matches between two blocks of a cell, or within a single block."""
    cell, low, high = (table[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, copies, blocks, cores = (
        table[c].to_numpy() for c in ("node", "copies", "block", "core")
    )
    vectors = table["vector"].combine_chunks()
    matrix = _to_unit_vectors(vectors, len(vectors[0]), np.float64)
    cell_ids = (
        table["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )

    low_indices = np.flatnonzero(blocks == low)
    high_indices = np.flatnonzero(blocks == high)
    high_matrix = matrix[high_indices].T
    tile_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(1, len(high_indices)))
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for tile in np.split(low_indices, range(tile_size, len(low_indices), tile_size)):
        left, right = np.nonzero(matrix[tile] @ high_matrix >= threshold)
        left, right = tile[left], high_indices[right]
        should_count = (left < right) | (low != high)
        should_count &= (cores[left] != cores[right]) | (cores[left] == _NO_CORE)
        for left_cells in cell_ids[left].T:
            should_count &= (left_cells >= cell) | (
                left_cells[:, None] != cell_ids[right]
            ).all(axis=1)
        left = left[should_count]
        right = right[should_count]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        roots = union_edges(roots, left, right)
    has_match = match_counts > 0
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(has_match)
