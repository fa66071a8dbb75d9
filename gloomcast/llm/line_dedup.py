"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

Lines are counted by a 128-bit hash of their normalised key. The counts are stored in a sharded
index, where each shard holds a minimal perfect hash, an array of 64-bit fingerprints and an array
of counts (about ten bytes per line). Documents then probe the index by hash, so individual lines
are never shuffled or joined as text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gloomcast.llm.arrays import batched_arrow_udf, lengths_to_offsets, utf8
from gloomcast.llm.frames import let, unique_column_name, task_count, text_or_empty
from gloomcast.llm.perfect_hash import PerfectHash
from gloomcast.operators.relational import lookup_join
from gloomcast.runtime import broadcast_if_small, materialize

MAX_BROADCAST_BYTES = 64 << 20
PROBES_PER_TASK = 2_000_000

_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary"
_DEDUP_RESULT_SCHEMA = "struct<n_lines: long, n_dropped: long, kept: binary>"


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line, stored as one row of arrays per shard.

    Lines in fewer than ``least_count`` documents are not indexed and match no fingerprint.
    """

    shards: DataFrame
    shard_count: int
    least_count: int

    def size_in_bytes(self) -> int:
        size = length("bits") + length("fingerprints") + length("counts")
        return self.shards.agg(F.sum(size)).first()[0] or 0


def build_line_index(
    docs: DataFrame,
    *,
    text: str = "text",
    least_count: int = 2,
    lines_per_shard: int = 1_000_000,
) -> LineIndex:
    """Build an index of the number of documents containing each line.

    Line keys are normalised by trimming ASCII whitespace and lowercasing A-Z, and empty keys are
    skipped. Every row counts as a document, including duplicates. The default ``least_count`` is
    lossless, since any corpus line missing from the index then occurs in exactly one document.
    """
    hashes = docs.select(inline(_line_hashes(text, distinct=True)))
    counts = materialize(
        hashes.groupBy("high", "low").count().filter(col("count") >= least_count)
    )
    shard_count = task_count(docs.sparkSession, counts.count(), lines_per_shard)
    sharded = counts.withColumn("shard", pmod("high", lit(shard_count))).groupBy(
        "shard"
    )
    return LineIndex(
        materialize(sharded.applyInArrow(_build_shard, _SHARD_SCHEMA)),
        shard_count,
        least_count,
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    text: str = "text",
    min_documents: int = 10,
    with_counts: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every text.

    Texts are split on line feeds, and the remaining lines are rejoined with line feeds.
    ``with_counts`` adds ``n_lines`` and ``n_dropped``. No rows are dropped: a null or empty text
    counts as one empty line and is returned unchanged, and a text with all lines removed becomes
    empty. Document frequencies come from ``docs`` unless a prebuilt ``index`` is given.

    An index of at most ``max_broadcast_bytes`` is broadcast. For a larger index, line hashes are
    shuffled to their shards and the positions of the lines to drop are joined back.
    """
    index = index or build_line_index(
        docs, text=text, least_count=min(2, min_documents)
    )
    if min_documents < max(1, index.least_count):
        raise ValueError(
            f"the index cannot tell which lines occur in {min_documents} documents"
        )
    outcome = unique_column_name(docs, "outcome")
    probe = (
        _probe_with_broadcast
        if index.size_in_bytes() <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    cleaned_text = when(
        col(outcome)["n_dropped"] > 0, col(outcome)["kept"].cast("string")
    )
    output_cols = {text: cleaned_text.otherwise(col(text))}
    if with_counts:
        output_cols |= {name: col(outcome)[name] for name in ("n_lines", "n_dropped")}
    return (
        probe(docs, index, text, min_documents, outcome)
        .withColumns(output_cols)
        .drop(outcome)
    )


class _Shard:
    """In-memory lookup table for one shard of the index."""

    def __init__(self, row: dict):
        self._hash = PerfectHash(row["level_sizes"], np.frombuffer(row["bits"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        count_width = len(row["counts"]) // len(self._fingerprints)
        self._counts = np.frombuffer(row["counts"], f"<u{count_width}")

    def counts(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = self._hash.slots(high, low)
        return np.where(
            (slots >= 0) & (self._fingerprints[slots] == low), self._counts[slots], 0
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low, counts = (lines[name].to_numpy() for name in ("high", "low", "count"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": low[slot_order].tobytes(),
        "counts": counts[slot_order].astype(np.min_scalar_type(counts.max())).tobytes(),
    }
    return pa.Table.from_pylist([row])


def _line_keys(data: bytes) -> list[bytes]:
    return list(map(bytes.strip, data.lower().split(b"\n")))


def _hash_keys(keys: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash all documents' keys and return the high halves, low halves and document offsets."""
    digests = b"".join(map(xxh3_128_digest, chain.from_iterable(keys)))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()
    return high, low, lengths_to_offsets(list(map(len, keys)))


def _line_hashes(text: str, distinct: bool) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        doc_keys = list(map(_line_keys, texts.to_pylist()))
        high, low, offsets = _hash_keys(
            [set(keys) - {b""} for keys in doc_keys] if distinct else doc_keys
        )
        hashes = pa.StructArray.from_arrays([high, low], ["high", "low"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)

    return batched_arrow_udf(
        lambda: hash_batch, "array<struct<high: long, low: long>>"
    )(utf8(text))


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, text: str, min_documents: int, outcome: str
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    shard_count = index.shard_count
    broadcast_shards = sc.broadcast([row.asDict() for row in index.shards.collect()])

    def make_batch_fn():
        shards = {row["shard"]: _Shard(row) for row in broadcast_shards.value}

        def deduplicate_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            high, low, offsets = _hash_keys(list(map(_line_keys, texts)))
            keep_mask = np.ones(len(high), bool)
            shard_ids = high % shard_count
            order = np.argsort(shard_ids)
            unique_ids, starts = np.unique(shard_ids[order], return_index=True)
            for shard_id, lines in zip(
                unique_ids.tolist(), np.split(order, starts[1:]), strict=True
            ):
                if shard_id in shards:
                    keep_mask[lines] = (
                        shards[shard_id].counts(high[lines], low[lines]) < min_documents
                    )

            n_dropped = np.diff(lengths_to_offsets(~keep_mask)[offsets])
            cleaned = [None] * len(texts)
            for row in np.flatnonzero(n_dropped).tolist():
                doc_mask = keep_mask[offsets[row] : offsets[row + 1]].tolist()
                cleaned[row] = b"\n".join(compress(texts[row].split(b"\n"), doc_mask))
            fields = [np.diff(offsets), n_dropped, pa.array(cleaned, pa.binary())]
            return pa.StructArray.from_arrays(fields, ["n_lines", "n_dropped", "kept"])

        return deduplicate_batch

    return docs.withColumn(
        outcome, batched_arrow_udf(make_batch_fn, _DEDUP_RESULT_SCHEMA)(utf8(text))
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, text: str, min_documents: int, outcome: str
) -> DataFrame:
    digest = unhex(sha2(utf8(text), 256)).substr(1, 16)
    probes = docs.select(
        digest.alias("digest"), posexplode(_line_hashes(text, distinct=False))
    )
    probes = probes.select("digest", "pos", "col.*")
    probes = materialize(
        probes.withColumn("shard", pmod("high", lit(index.shard_count)))
    )

    # Mitigate skew from very common lines by salting hot shards. The "lane" column is the salt.
    salt_counts = probes.groupBy("shard").agg(
        ceil(count("*") / PROBES_PER_TASK).alias("lanes")
    )
    salt_counts = broadcast_if_small(materialize(salt_counts))
    probes_with_id = probes.withColumn("serial", monotonically_increasing_id())
    salt = pmod(xxhash64("serial"), "lanes").alias("lane")
    salted_probes = lookup_join(probes_with_id, salt_counts, ["shard"]).select(
        *probes.columns, salt
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    salted_shards = (
        index.shards.join(salt_counts, "shard")
        .withColumn("lane", all_salts)
        .drop("lanes")
    )

    def find_repeated_lines(lines: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(lines))
        for row in shard.to_pylist():
            counts = _Shard(row).counts(
                lines["high"].to_numpy(), lines["low"].to_numpy()
            )
        return lines.select(["digest", "pos"]).filter(pa.array(counts >= min_documents))

    hits = salted_probes.groupBy("shard", "lane").cogroup(
        salted_shards.groupBy("shard", "lane")
    )
    hits = hits.applyInArrow(find_repeated_lines, "digest binary, pos int")
    join_key = unique_column_name(docs, "digest")
    hits = hits.groupBy(col("digest").alias(join_key)).agg(
        collect_set("pos").alias(outcome)
    )

    def drop_matched_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), F.size(lines) - 1), outcome)
        return struct(
            F.size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(outcome), lit(0)).cast("long").alias("n_dropped"),
            array_join(transform(keep_positions, lambda i: get(lines, i)), "\n").alias(
                "kept"
            ),
        )

    docs_with_hits = lookup_join(
        docs.withColumn(join_key, digest), hits, [join_key], "left"
    )
    result = let(split(text_or_empty(text), "\n"), drop_matched_lines)
    return docs_with_hits.withColumn(outcome, result).drop(join_key)
