import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gloomcast.llm import queries
from gloomcast.llm.packing import assemble_sequences, pack_mixture
from gloomcast.llm.round_robin import SHARE_BITS, MemberSchedule, RoundRobin
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def reference_deficit_round_robin(
    schedule: RoundRobin,
) -> dict[int, list[tuple[int, int, int]]]:
    """Run sequential deficit round-robin and return each queue's (start, end, offset) per window."""
    deficits = defaultdict(Fraction)
    sent = Counter()
    turns = defaultdict(list)
    while size := min(schedule.window, schedule.tokens - sent.total()):
        remaining = size
        for queue_id, tokens, share in schedule.queues:
            deficits[queue_id] += remaining * Fraction(share, 2**SHARE_BITS)
            allocated = min(int(deficits[queue_id]), tokens - sent[queue_id])
            turns[queue_id].append(
                (sent[queue_id], sent[queue_id] + allocated, size - remaining)
            )
            deficits[queue_id] -= allocated
            sent[queue_id] += allocated
            remaining -= allocated
        assert remaining == 0
    return turns


def assert_windows_full_and_contiguous(pieces: list, window: int) -> None:
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == filled[piece.sequence_id] and piece.length > 0
        filled[piece.sequence_id] += piece.length
    assert [filled[n] for n in range(len(filled) - 1)] == [window] * (len(filled) - 1)
    assert 0 < filled[len(filled) - 1] <= window


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 300), st.floats(0, 1)), min_size=1, max_size=6),
    st.integers(1, 40),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, window):
    sizes, targets = (dict(enumerate(values)) for values in zip(*queues, strict=True))
    schedule = RoundRobin.of(sizes, targets, window)
    for queue_id, turns in reference_deficit_round_robin(schedule).items():
        assert (
            list(zip(*schedule.turns(queue_id, np.arange(len(turns))), strict=True))
            == turns
        )
        windows = [
            n for n, (start, end, _) in enumerate(turns) for _ in range(start, end)
        ]
        assert (
            schedule.window_of(queue_id, np.arange(sizes[queue_id])).tolist() == windows
        )


def test_schedule_preserves_proportions_for_trillions_of_tokens():
    sizes = {0: 6 * 10**13, 1: 3 * 10**13 + 7, 2: 10**13}
    schedule = RoundRobin.of(sizes, sizes, 2048)
    late_windows = 4 * 10**10 + np.arange(100)
    allocated = [
        end - start
        for start, end, _ in (
            schedule.turns(queue_id, late_windows) for queue_id in sizes
        )
    ]
    assert (sum(allocated) == 2048).all()
    assert np.abs(np.array(allocated).T - [1228.8, 614.4, 204.8]).max() < 2


def test_packed_pieces_cover_every_token_exactly_once(spark, tiny_dir, tokenizer):
    texts = dict(
        rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    )
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    result_df = queries.packed_pieces(spark, tiny_dir)
    pieces, covered = result_df.collect(), Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        covered[piece.doc_id] += piece.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_windows_full_and_contiguous(pieces, 2048)
    assert "hashpartitioning" not in get_physical_plan(result_df)


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark, vocabulary):
    sources = ["books", "code", "web", "web"] * 30
    docs = documents(
        spark, [prose(n, 40) for n in range(120)], sources=sources
    ).repartition(7)
    targets = {"books": 0.5, "code": 0.125}
    pieces = pack_mixture(
        docs, vocabulary, end_id=1, window=100, proportions=targets
    ).collect()
    assert_windows_full_and_contiguous(pieces, 100)

    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    exhausted_at = max(n for n, mixture in mixtures.items() if mixture["books"])
    for source, target in {"books": 50, "code": 12.5, "web": 37.5}.items():
        cumulative_tokens = np.cumsum(
            [mixtures[n][source] for n in range(exhausted_at)]
        )
        assert (
            np.abs(cumulative_tokens - target * np.arange(1, exhausted_at + 1)).max()
            < 2
        )
    assert exhausted_at > 20 and abs(mixtures[exhausted_at + 1]["code"] - 25) <= 1


def test_packing_preserves_proportions_across_many_sources(
    spark, vocabulary, tokenizer
):
    sources = [f"site{n // 3}" for n in range(300)] + ["books", None, "rare"]
    texts = [prose(n, 30) for n in range(300)] + [
        prose(300, 4000),
        prose(301, 40),
        "one",
    ]
    docs = documents(spark, texts, sources=sources).repartition(3)
    pieces = pack_mixture(docs, vocabulary, end_id=1, window=1000).collect()
    assert_windows_full_and_contiguous(pieces, 1000)

    total = sum(piece.length for piece in pieces)
    window_ends = np.minimum(np.arange(1000, total + 1000, 1000), total)
    counts_by_source = defaultdict(lambda: np.zeros(len(window_ends)))
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        counts_by_source[piece.source][piece.sequence_id] += piece.length
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in enumerate(texts)
    }
    errors = {
        source: abs(counts.cumsum() - window_ends * counts.sum() / total)
        for source, counts in counts_by_source.items()
    }
    # Each preceding queue leaves a remainder of under one token; a large queue absorbs the most.
    assert errors.pop("books").max() < 64
    assert max(error.max() for error in errors.values()) < 8


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=20), st.integers(1, 40))
def test_member_schedule_fills_queue_allocation_contiguously(sizes, window):
    totals = {0: sum(sizes), 1: 500}
    schedule = RoundRobin.of(totals, totals, window)
    windows = np.arange(4500 // window + 1)
    member_schedule = MemberSchedule(schedule, 0, np.cumsum([0, *sizes]))
    queue_start, queue_end, queue_offset = schedule.turns(0, windows)
    filled = 0
    for member, size in enumerate(sizes):
        start, end, offset = member_schedule.turns(
            np.full(len(windows), member), windows
        )
        assert (offset == queue_offset + filled).all()
        actual = member_schedule.window_of(np.full(size, member), np.arange(size))
        assert actual.tolist() == np.repeat(windows, end - start).tolist()
        filled += end - start
    assert (filled == queue_end - queue_start).all()


def test_packs_and_assembles_all_edge_case_rows(spark, vocabulary, tokenizer):
    doc_ids = [0, 1, 2, None, 4, 5, 5, 7]
    sources = ["a", None, "b", "c", "d", "a", "a", None]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, doc_ids, sources))
    pieces_df = pack_mixture(docs, vocabulary, end_id=70_000, window=500, max_queues=2)
    assert_windows_full_and_contiguous(pieces_df.collect(), 500)

    sequences = assemble_sequences(pieces_df, pad_id=70_001, window=500).collect()
    expected = Counter(
        i
        for text in EDGE_CASE_TEXTS
        for i in [*tokenizer.encode(text or "").ids, 70_000]
    )
    expected[70_001] = -expected.total() % 500
    assert (
        Counter(i for sequence in sequences for i in unpack_token_ids(sequence.ids))
        == expected
    )


def test_handles_power_of_two_length_empty_input_and_invalid_proportions(
    spark, vocabulary
):
    pieces_df = pack_mixture(
        documents(spark, [""] * 4, sources=[None] * 4), vocabulary, end_id=1
    )
    assert unpack_token_ids(assemble_sequences(pieces_df, pad_id=0).first().ids) == [
        1,
        1,
        1,
        1,
    ]
    assert pack_mixture(documents(spark, []), vocabulary, end_id=1).collect() == []
    with pytest.raises(ValueError, match="proportions"):
        pack_mixture(
            documents(spark, []), vocabulary, end_id=1, proportions={"a": 0.7, "b": 0.7}
        )
