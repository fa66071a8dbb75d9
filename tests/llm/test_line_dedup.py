import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from gloomcast.llm import line_dedup, queries
from gloomcast.llm.line_dedup import build_line_index, drop_repeated_lines
from gloomcast.llm.perfect_hash import PerfectHash
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "limit", [line_dedup.MAX_BROADCAST_BYTES, -1]
)


def reference_line_dedup(texts: list[str | None], min_documents: int) -> list[tuple]:
    lines_per_doc = [(text or "").encode().split(b"\n") for text in texts]
    doc_frequencies = Counter(
        key
        for lines in lines_per_doc
        for key in {x.strip().lower() for x in lines}
        if key
    )
    result = []
    for doc_id, (text, lines) in enumerate(zip(texts, lines_per_doc, strict=True)):
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[line.strip().lower()] < min_documents
        ]
        deduped_text = text and b"\n".join(retained_lines).decode()
        result.append(
            (doc_id, deduped_text, len(lines), len(lines) - len(retained_lines))
        )
    return result


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    high, low = np.random.default_rng(count).integers(-(2**63), 2**63, (2, count + 500))
    perfect_hash = PerfectHash.build(high[:count], low[:count])
    slots = perfect_hash.slots(high, low)
    assert sorted(slots[:count]) == list(range(count))
    assert slots.min() >= -1 and slots.max() < count
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 256


@WITH_AND_WITHOUT_BROADCAST
def test_line_dedup_matches_reference_implementation(spark, limit, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 100)
    rng = random.Random(6)
    line_variants = ["Menu", " menu\r", "\tMENU\x0b", " menu", "É", "é", "", " "]
    lines = [*line_variants, *(f"line {n}" for n in range(150))]
    texts = ["\n".join(["Footer", *rng.choices(lines, k=5)]) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "footer",
        "own\n" * 30,
        *["nine"] * 9,
        *["ten\nten"] * 10,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'mine' AS n_lines"
    )
    result_df = drop_repeated_lines(docs_df, max_broadcast_bytes=limit)
    assert rows(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(texts, 10)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert set(result_df.select(*CONFLICTING_COLUMNS).first()) == {"mine"}
    assert ("Join" in get_physical_plan(result_df)) == (limit < 0)


@WITH_AND_WITHOUT_BROADCAST
@pytest.mark.parametrize("texts", [[], [None, "a", "b"]])
def test_empty_index_drops_no_lines(spark, texts, limit):
    result_df = drop_repeated_lines(documents(spark, texts), max_broadcast_bytes=limit)
    assert rows(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(texts, 10)


def test_index_is_reusable_across_thresholds_and_documents(spark):
    corpus_df = documents(spark, ["a\nb\nc", "a\nb", *["a"] * 300], ids=[7] * 302)
    index = build_line_index(corpus_df, least_count=1)
    new_docs_df = documents(spark, ["a\nb\nc\nd"])
    for threshold, expected_text in [
        (1, "d"),
        (2, "c\nd"),
        (302, "b\nc\nd"),
        (303, "a\nb\nc\nd"),
    ]:
        assert (
            drop_repeated_lines(new_docs_df, index, min_documents=threshold)
            .first()
            .text
            == expected_text
        )
    with pytest.raises(ValueError, match="cannot tell"):
        drop_repeated_lines(new_docs_df, build_line_index(corpus_df), min_documents=1)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_LINES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_lines(spark, data_dir), expected)
