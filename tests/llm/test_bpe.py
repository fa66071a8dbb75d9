import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gloomcast.llm import bpe, queries
from gloomcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    get_physical_plan,
    with_conflicting_columns,
)

FRAGMENTS = [*"aabZé日𝄞09٣'.-_ \n\t\r\x00\x1c\x85  　́", "  ", "'s", "'ll", "the"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=40
)


def library(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    return [
        unpack_token_ids(ids)
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.fixture(scope="module")
def multilingual(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_multi_50k.tiktoken"
    lines = map(bytes.split, path.read_bytes().splitlines())
    return Vocabulary.from_rank_file(path), library(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_token_ids_match_tiktoken_and_huggingface_on_edge_cases(
    multilingual, vocabulary, tokenizer
):
    rank_encoder = bpe.Encoder(multilingual[0])
    merge_encoder = bpe.Encoder(vocabulary)

    @settings(max_examples=150, deadline=None, database=None)
    @given(TEXTS)
    def assert_ids_match(texts):
        assert encode_texts(rank_encoder, texts) == [
            multilingual[1].encode_ordinary(t) for t in texts
        ]
        assert encode_texts(merge_encoder, texts) == [
            tokenizer.encode(t).ids for t in texts
        ]

    assert_ids_match()


def test_pretokenization_matches_tiktoken_across_assigned_unicode_planes(multilingual):
    vocabulary, reference_encoder = multilingual
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    # A contraction is a separate pre-token after a letter or digit, but not after a symbol.
    texts = [
        "".join(
            f" {chr(code_point)}'s" for code_point in code_points[start : start + 512]
        )
        for start in range(0, len(code_points), 512)
    ]
    assert encode_texts(
        bpe.Encoder(vocabulary), texts
    ) == reference_encoder.encode_ordinary_batch(texts)


@pytest.mark.parametrize("count", [3, 600])
def test_ties_merge_leftmost_pair_in_single_and_grouped_trees(count, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    rng = random.Random(count)
    merged_tokens = [
        b"aa",
        b"ab",
        b"aaa",
        b"ba",
        b"abab",
        b"bb",
        b"aab",
        b"aaaa",
        b"bbbbb",
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 70))) for _ in range(count)]
    encoder = bpe.Encoder(Vocabulary.from_ranks(ranks, r"(?s).+"))
    for batch in (texts, ["bbbbb", *texts]):
        assert encode_texts(encoder, batch) == library(
            ranks, r"(?s).+"
        ).encode_ordinary_batch(batch)


def test_edge_case_rows_round_trip_exactly(spark, multilingual):
    vocabulary, reference_encoder = multilingual
    texts = [*EDGE_CASE_TEXTS, "x" * 30_000, "<|endoftext|>"]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    for doc_id, ids, n_tokens, decoded in rows(
        result_df, "doc_id", "ids", "n_tokens", "decoded"
    ):
        assert unpack_token_ids(ids) == reference_encoder.encode_ordinary(
            texts[doc_id] or ""
        )
        assert (n_tokens, decoded) == (len(ids) // 4, (texts[doc_id] or "").encode())
    assert result_df.count() == len(texts) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_round_trip_preserves_invalid_utf8(spark, vocabulary):
    docs_df = spark.sql("SELECT string(unhex('61ff2062c3')) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded
        == b"a\xff b\xc3"
    )


def test_round_trip_query_returns_token_counts_and_digests(
    spark, tiny_dir, multilingual
):
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(multilingual[1].encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_round_trip(spark, tiny_dir)) == expected


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")
