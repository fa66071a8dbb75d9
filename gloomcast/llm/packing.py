"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a token queue, and sequences are filled from the queues by deficit round-robin.
Texts are tokenised once and persisted. Only token counts per partition and source are shuffled.
They determine each document's offset within its source, so tasks can split documents locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from gloomcast.llm.arrays import (
    BLOCK_BYTES,
    bounded_slices,
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    release_memory,
    to_binary,
    utf8,
)
from gloomcast.llm.bpe import ID_TYPE, Encoder
from gloomcast.llm.frames import stored
from gloomcast.llm.round_robin import MemberSchedule, RoundRobin
from gloomcast.llm.vocabulary import Vocabulary
from gloomcast.runtime import broadcast_if_small, materialize

_PLACEMENT_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_SHARED_QUEUE = 0


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    window: int = 2048,
    proportions: Mapping[str, float] | None = None,
    max_queues: int = 64,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``window`` tokens, one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. Each
    output row has the key, the source, the piece's ``start`` and ``length`` in the document, its
    zero-based ``sequence_id``, its ``offset`` in that sequence, and its ``ids``. Only the last
    sequence can be shorter than ``window``.

    ``proportions`` maps sources to their target fraction of a sequence. Unlisted sources share the
    remainder in proportion to their size, so by default every sequence matches the corpus mixture.
    No tokens are dropped or repeated: when a source is exhausted, its share is redistributed.
    Listed sources and the ``max_queues`` largest unlisted ones by token count each get a dedicated
    queue, which contributes at least one token per sequence. The rest share a queue, scheduled by
    a second round-robin. Every source, including null, therefore has its own target and deficit
    regardless of the number of sources.

    Input order is preserved within each source. Every row is packed, including duplicates and rows
    with null keys. A null or empty text is encoded as just ``end_id``.
    """
    proportions = dict(proportions or {})
    if min(proportions.values(), default=0) < 0 or sum(proportions.values()) > 1 + 1e-9:
        raise ValueError("proportions must not be negative, nor sum to more than 1")
    inputs = docs.select(
        col(key).alias("key"),
        col(source).cast("string").alias("source"),
        utf8(text).alias("text"),
    )

    id_type = np.min_scalar_type(max(len(vocabulary.tokens) - 1, end_id))
    base_schema = f"key {inputs.schema['key'].dataType.simpleString()}, source string"
    encoded = inputs.mapInArrow(
        partial(_encode_documents, vocabulary, end_id, id_type),
        f"{base_schema}, part int, ids binary, doc_tokens long, before long",
    )
    encoded = stored(encoded, "tokens")

    # Wrap the source in a struct to make the join key null-safe.
    encoded = encoded.withColumn("origin", struct("source"))
    counts = encoded.groupBy("origin", "part").agg(F.sum("doc_tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.partitionBy("origin").orderBy("part"))
    assignments = _assign_queues(counts, list(proportions), max_queues)
    counts = materialize(
        counts.withColumn("earlier", running_total - col("tokens")).join(
            assignments, "origin"
        )
    )
    schedules = _build_queue_schedules(
        counts, dict(enumerate(proportions.values(), start=1)), window
    )

    position = (col("earlier") + col("before")).alias("position")
    queued = encoded.join(broadcast_if_small(counts), ["origin", "part"])
    queued = queued.select("key", "source", "queue", "member", "ids", position)
    placement_schema = ", ".join(f"`{name}` long" for name in _PLACEMENT_COLUMNS)
    pieces = queued.mapInArrow(
        partial(_split_documents, schedules, id_type),
        f"{base_schema}, {placement_schema}, ids binary",
    )
    return pieces.toDF(key, source, *_PLACEMENT_COLUMNS, "ids")


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048, key: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``ids``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", key, "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        concat(ids, padding).alias("ids"),
    )


def _assign_queues(
    token_counts: DataFrame, named_sources: list[str], max_queues: int
) -> DataFrame:
    """Assign each source a ``queue`` and a zero-based ``member`` index within that queue."""
    list_position = array_position(
        lit(named_sources).cast("array<string>"), col("origin.source")
    )
    totals = token_counts.groupBy("origin").agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn("listed", zeroifnull(list_position))
    rank = row_number().over(
        Window.partitionBy("listed").orderBy(desc("tokens"), "origin")
    )
    queue_id = when(col("listed") > 0, col("listed")).when(
        rank <= max_queues, len(named_sources) + rank
    )
    member = when(queue_id.isNull(), rank - max_queues - 1).otherwise(0).cast("long")
    return totals.select(
        "origin",
        queue_id.otherwise(_SHARED_QUEUE).alias("queue"),
        member.alias("member"),
    )


def _build_queue_schedules(
    token_counts: DataFrame, proportions: dict[int, float], window: int
) -> dict[int, MemberSchedule]:
    """Build each queue's member schedule, which stores one offset per source."""
    totals = (
        token_counts.groupBy("queue", "member")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
    )
    totals = totals.sort_by("member")
    queue_ids = totals["queue"].to_numpy()
    n_tokens = totals["tokens"].to_numpy()
    member_offsets = {
        q: lengths_to_offsets(n_tokens[queue_ids == q])
        for q in np.unique(queue_ids).tolist()
    }
    sizes = {q: int(offsets[-1]) for q, offsets in member_offsets.items()}
    schedule = RoundRobin.of(sizes, _target_proportions(sizes, proportions), window)
    return {
        q: MemberSchedule(schedule, q, offsets) for q, offsets in member_offsets.items()
    }


def _target_proportions(
    sizes: dict[int, int], proportions: dict[int, float]
) -> dict[int, float]:
    unlisted_size = sum(
        size for queue, size in sizes.items() if queue not in proportions
    )
    remainder = max(0.0, 1 - sum(proportions.values()))
    return {
        queue: (
            proportions[queue]
            if queue in proportions
            else remainder * size / unlisted_size
        )
        for queue, size in sizes.items()
    }


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[rows]
        release_memory()


def _encode_documents(
    vocabulary: Vocabulary,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and record their positions.

    ``part`` is the partition id, and ``before`` is the number of preceding tokens from the same
    source in that partition.
    """
    encoder = Encoder(vocabulary, id_type)
    end_bytes = np.array(end_id, id_type).tobytes()
    source_totals: dict[str | None, int] = {}
    for batch in _split_batches(batches, "text"):
        ids = pc.binary_join_element_wise(encoder.encode(batch["text"]), end_bytes, b"")
        doc_tokens = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // id_type.itemsize
        )
        offsets = []
        for source, count in zip(
            batch["source"].to_pylist(), doc_tokens.tolist(), strict=True
        ):
            offsets.append(source_totals.get(source, 0))
            source_totals[source] = offsets[-1] + count
        partition_ids = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
        new_cols = {
            "part": partition_ids,
            "ids": ids,
            "doc_tokens": doc_tokens,
            "before": offsets,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("key", "source")} | new_cols
        )


def _split_documents(
    schedules: dict[int, MemberSchedule],
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document at the boundaries of its source's round-robin turns."""
    for batch in _split_batches(batches, "ids"):
        for queue_id in pc.unique(batch["queue"]).to_pylist():
            docs = batch.filter(pc.equal(batch["queue"], queue_id))
            data, offsets = from_binary(docs["ids"])
            doc_tokens = np.diff(offsets).astype(np.int64) // id_type.itemsize
            members = docs["member"].to_numpy()
            starts = docs["position"].to_numpy()
            ends = starts + doc_tokens

            doc_idx, windows = _candidate_windows(
                schedules[queue_id], members, starts, doc_tokens
            )
            turn_start, turn_end, turn_offset = schedules[queue_id].turns(
                members[doc_idx], windows
            )
            piece_start = np.maximum(turn_start, starts[doc_idx])
            length = np.minimum(turn_end, ends[doc_idx]) - piece_start
            pieces = {
                "key": docs["key"].take(doc_idx),
                "source": docs["source"].take(doc_idx),
                "start": piece_start - starts[doc_idx],
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": windows,
                "offset": turn_offset + piece_start - turn_start,
                "ids": to_binary(
                    data.view(id_type).astype(ID_TYPE), lengths_to_offsets(length)
                ),
            }
            yield pa.record_batch(pieces).filter(pa.array(length > 0))


def _candidate_windows(
    schedule: MemberSchedule,
    members: np.ndarray,
    starts: np.ndarray,
    doc_tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document index, window) pairs that may overlap, at most one per document token."""
    first, last = (
        schedule.window_of(members, pos) for pos in (starts, starts + doc_tokens - 1)
    )
    n_windows = last - first + 1
    doc_idx, step = expand_ranges(
        np.zeros_like(first), np.minimum(n_windows, doc_tokens)
    )
    windows = first[doc_idx] + step
    # A rare source skips most windows, so look up the window of each token instead.
    is_sparse = (doc_tokens < n_windows)[doc_idx]
    windows[is_sparse] = schedule.window_of(
        members[doc_idx[is_sparse]], starts[doc_idx[is_sparse]] + step[is_sparse]
    )
    is_new_pair = (step == 0) | (windows != np.roll(windows, 1))
    return doc_idx[is_new_pair], windows[is_new_pair]
