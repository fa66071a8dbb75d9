"""Compact one-permutation MinHash document fingerprints, built from native column expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, "One Permutation Hashing", 2012). Each empty bin probes the others in its
own random order and is filled from the first non-empty one (Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing", 2017). Only a few low bits of each bin are stored, and the
similarity estimate corrects for random collisions (Li and König, "b-Bit Minwise Hashing",
2010). All computation is per row, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gloomcast.llm.frames import let, text_or_empty

_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits, over ``shingle_words``-word shingles."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bins < 64
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits a power of two to 32"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the bit-packed fingerprint of the full text as an array of longs.

        Text is lowercased and split on whitespace. Text shorter than one shingle is treated as a
        single shingle. Null, empty and blank texts all produce the same empty shingle.
        """
        words = array_remove(split(lower(text_or_empty(text)), r"\s+"), "")
        min_hashes = let(
            sort_array(let(words, self._shingle_hashes)), self._least_of_each_bin
        )
        return let(min_hashes, self._densify_and_pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1) if self.bits > 1 else -1

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_word.bitwiseXOR(right_word), n)
                for n in range(self.bits)
            ]
            return bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(*(get(words, start + n) for n in range(self.shingle_words)))

        last_start = greatest(size(words) - self.shingle_words, lit(0))
        return transform(sequence(lit(0), last_start), hash_shingle)

    def _bin(self, value: Column) -> Column:
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _bins_skipped(
        self, sorted_hashes: Column, value: Column, index: Column
    ) -> Column:
        """Count the empty bins between a hash and the previous one, or -1 if they share a bin."""
        return (
            self._bin(value)
            - coalesce(self._bin(get(sorted_hashes, index - 1)), lit(-1))
            - 1
        )

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, index: self._bins_skipped(sorted_hashes, value, index) >= 0,
        )

    def _densify_and_pack(self, min_hashes: Column) -> Column:
        def prepend_empty_bins(value: Column, index: Column) -> Column:
            empty_bins = array_repeat(
                lit(None).cast("long"), self._bins_skipped(min_hashes, value, index)
            )
            return concat(empty_bins, array(value))

        bins_per_long = 64 // self.bits

        def pack_long(bins: Column, start: Column) -> Column:
            def append_bin(acc: Column, index: Column) -> Column:
                value = coalesce(
                    get(bins, index), self._borrowed(min_hashes, bins, index)
                )
                return shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            indices = sequence(start, start + bins_per_long - 1)
            return aggregate(indices, lit(0).cast("long"), append_bin)

        starts = sequence(lit(0), lit(self.bins - 1), lit(bins_per_long))
        return let(
            flatten(transform(min_hashes, prepend_empty_bins)),
            lambda bins: transform(starts, lambda start: pack_long(bins, start)),
        )

    def _borrowed(self, min_hashes: Column, bins: Column, index: Column) -> Column:
        """Return the densified value for an empty bin, derived from a non-empty bin.

        If all initial probes miss, the bins are sparse, so instead of probing further this selects
        the first non-empty bin in a random order directly. The value is rehashed with the empty
        bin's index. Otherwise, all bins filled from the same source would share any random
        collision in the low bits.
        """
        probes = [
            get(
                bins,
                xxhash64(index, lit(~attempt)).bitwiseAND(self.bins - 1).cast("int"),
            )
            for attempt in range(_PROBES)
        ]
        ranked = transform(
            min_hashes,
            lambda min_hash: struct(
                xxhash64(index, self._bin(min_hash)), min_hash.alias("hash")
            ),
        )
        return xxhash64(coalesce(*probes, array_min(ranked)["hash"]), index)


DEFAULT_MINHASH = MinHash()


def fingerprint_documents(
    docs: DataFrame,
    scheme: MinHash = DEFAULT_MINHASH,
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a MinHash fingerprint column. Identical texts get identical fingerprints."""
    return docs.withColumn(output, scheme.fingerprint(text))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))
