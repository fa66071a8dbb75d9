import struct

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from gloomcast.llm.fingerprints import (
    DEFAULT_MINHASH,
    MinHash,
    fingerprint_documents,
    to_hex,
)
from tests.comparing import column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def chained_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_fingerprint(text: str | None) -> str:
    hashes = sorted(
        (chained_hash(*shingle) for shingle in shingles(text)), reverse=True
    )
    min_hash_by_bin = {(value >> 56) + 128: value for value in hashes}
    digits = []

    def hash_pair(left: int, right: int) -> int:
        return chained_hash(struct.pack("<i", left), struct.pack("<i", right))

    for bin_index in range(256):
        if (value := min_hash_by_bin.get(bin_index)) is None:
            probes = [hash_pair(bin_index, ~attempt) % 256 for attempt in range(16)]
            probes += sorted(
                min_hash_by_bin,
                key=lambda candidate_bin: hash_pair(bin_index, candidate_bin),
            )
            donor_hash = next(
                min_hash_by_bin[probe] for probe in probes if probe in min_hash_by_bin
            )
            value = chained_hash(
                struct.pack("<q", donor_hash), struct.pack("<i", bin_index)
            )
        digits.append(f"{value % 16:x}")
    return "".join(digits)


def compute_similarities(
    spark, pairs: list[tuple[str, str]], scheme: MinHash = DEFAULT_MINHASH
) -> np.ndarray:
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    similarity = scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return np.array(
        column(pairs_df.withColumn("likeness", similarity), "likeness", "n")
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in (4, 5, 6, 20, 300, 3000))]
    docs_df = (
        with_conflicting_columns(documents(spark, texts))
        .withColumn("fingerprint", lit(0))
        .repartition(2)
    )
    result_df = fingerprint_documents(docs_df).withColumn(
        "digits", to_hex("fingerprint")
    )
    assert column(result_df, "digits", "doc_id") == [
        reference_fingerprint(text) for text in texts
    ]
    assert (
        "Python" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("Exchange") == 1
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("scheme", [DEFAULT_MINHASH, MinHash(bins=512, bits=1)])
@pytest.mark.parametrize("words", [12, 90, 1500])
def test_minhash_estimates_jaccard_similarity_without_bias(spark, words, scheme):
    pairs = [
        tuple(
            f"{prose(n, words)} {prose(n + seed_offset, words // 3)}"
            for seed_offset in (100, 200)
        )
        for n in range(60)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = compute_similarities(spark, pairs, scheme) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.06


def test_similarity_separates_duplicates_from_unrelated_short_texts(spark):
    unrelated_pairs = [(f"a{n}", f"b{n}") for n in range(100)]
    similarities = compute_similarities(
        spark, [(None, ""), ("A  b", "a b\n"), *unrelated_pairs]
    )
    assert (
        list(similarities[:2]) == [1, 1]
        and 0 <= similarities[2:].min()
        and similarities[2:].max() < 0.1
    )
