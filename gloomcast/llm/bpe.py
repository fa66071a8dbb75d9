"""Byte-level BPE encoding and decoding of text columns, without a shuffle.

Token ids are stored as one binary value per row, in the layout that training jobs read:
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gloomcast.llm.arrays import (
    batched_arrow_udf,
    concatenate_groups,
    from_binary,
    to_binary,
    utf8,
)
from gloomcast.llm.merge_tree import BpeMerger
from gloomcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 300_000


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize each text in full, adding ``ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded_df = docs.withColumn("ids", token_ids(text, vocabulary))
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column.

    The column is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes, and an out-of-vocabulary id fails the job.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def decode_batch(batch: pa.Array) -> pa.Array:
        data, offsets = from_binary(batch)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        return concatenate_groups(
            tokens.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )

    return docs.withColumn(
        "decoded", batched_arrow_udf(lambda: decode_batch, "binary")(col(ids))
    )


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a column expression that encodes text as token ids."""
    return batched_arrow_udf(lambda: Encoder(vocabulary).encode, "binary")(utf8(text))


class Encoder:
    """Encodes batches of texts within one task, caching the token ids of words.

    Texts are split into words at boundaries that no match of the split pattern can cross. Only
    uncached words go through pre-tokenization and BPE merging.
    """

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE):
        self._merger = BpeMerger(vocabulary)
        self._id_type = id_type
        self._split = _build_pretokenizer(vocabulary.pattern)
        self._usual_pattern = vocabulary.pattern == SPLIT_PATTERN
        lookup_tokens = vocabulary.tokens if vocabulary.whole_pieces else []
        self._shortcuts = pa.array(lookup_tokens, pa.binary())
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text."""
        data, offsets = from_binary(texts)
        word_offsets = _word_offsets(data, offsets) if self._usual_pattern else offsets
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary(data, word_offsets)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._words = words.dictionary[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        if self._words.nbytes > 64 * REMEMBERED_WORDS:
            self._words = self._word_ids = pa.array([], pa.binary())
        ids = word_ids.take(words.indices[n_cached:])
        return concatenate_groups(ids, np.searchsorted(word_offsets, offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = from_binary(words)
        piece_offsets = self._piece_offsets(words, offsets)
        pieces = to_binary(data, piece_offsets)
        lookup_ids = pc.index_in(pieces, self._shortcuts)
        ids, id_offsets = self._merger.merge(
            pc.if_else(lookup_ids.is_valid(), b"\0", pieces)
        )
        # Single-token pieces were replaced with a placeholder byte above; fill in their real ids.
        is_token = lookup_ids.is_valid().to_numpy(zero_copy_only=False)
        ids[id_offsets[:-1][is_token]] = lookup_ids.drop_null().to_numpy()
        return to_binary(
            ids.astype(self._id_type),
            id_offsets[np.searchsorted(piece_offsets, offsets)],
        )

    def _piece_offsets(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of pattern matches. Most words are one match and skip splitting."""
        split_indices = np.arange(len(words))
        if self._usual_pattern:
            is_single_piece = pc.match_substring_regex(
                words.view(pa.string()), r"\A ?\pL+\z"
            )
            split_indices = split_indices[
                ~is_single_piece.to_numpy(zero_copy_only=False)
            ]
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = True
        words_to_split = words.take(split_indices).to_pylist()
        for word, pos in zip(
            words_to_split, offsets[split_indices].tolist(), strict=True
        ):
            # Treat each invalid UTF-8 byte as a question mark when splitting.
            sanitized = (
                word.decode(errors="surrogateescape").encode(errors="replace").decode()
            )
            for piece in self._split(sanitized)[:-1]:
                pos += len(piece.encode())
                is_boundary[pos] = True
        return np.flatnonzero(is_boundary)


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that returns all matches of ``pattern`` in a text.

    ``regex`` supports any pattern, but matches newer Unicode letters than the tokenizer libraries
    do. The default pattern therefore uses the ``tokenizers`` engine, whose syntax is more limited.
    """
    if pattern != SPLIT_PATTERN:
        return regex.compile(pattern).findall
    pretokenizer = Split(Regex(pattern), "isolated")
    return lambda text: [piece for piece, _ in pretokenizer.pre_tokenize_str(text)]


def _build_byte_table(values: dict[str, int]) -> bytes:
    value_by_char = {char: value for group, value in values.items() for char in group}
    return bytes(value_by_char.get(chr(byte), 0) for byte in range(256))


# The character class of each ASCII byte, and the classes that always start a new piece after it.
_LETTER, _DIGIT, _SYMBOL, _BLANK = 1, 2, 4, 8
_BYTE_CLASSES = _build_byte_table(
    {
        string.ascii_letters: _LETTER,
        string.digits: _DIGIT,
        string.punctuation: _SYMBOL,
        string.whitespace: _BLANK,
    }
)
_BOUNDARY_CLASSES = _build_byte_table(
    {
        string.ascii_letters: _DIGIT | _SYMBOL | _BLANK,
        string.digits: _LETTER | _SYMBOL | _BLANK,
        string.punctuation: _LETTER | _DIGIT | _BLANK,
        "'": _DIGIT | _BLANK,
    }
)
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(
    byte in b" \t\n\r\v\f\xc2\xe1\xe2\xe3" for byte in range(256)
)


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where ``SPLIT_PATTERN`` always starts a new match.

    These occur where a visible ASCII character is followed by ASCII of another class, except in a
    possible contraction, and before a space that ends a run of whitespace.
    """
    raw = data.tobytes()
    byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    boundary_classes = np.frombuffer(raw.translate(_BOUNDARY_CLASSES), np.uint8)
    is_whitespace_lead = np.frombuffer(raw.translate(_WHITESPACE_LEAD_BYTES), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_classes[:-1] & byte_classes[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~is_whitespace_lead[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
