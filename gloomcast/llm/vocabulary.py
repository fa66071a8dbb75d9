"""Byte-level BPE vocabularies, read from a rank file or a tokenizer's JSON file."""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# Pre-tokenization regex used by GPT-2-style byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and their merge rules.

    ``tokens[id]`` holds a token's bytes. Each row of ``merges`` is (left id, right id, rank); lower
    ranks are applied first, and ``merged[rank]`` is the resulting token id. If ``whole_pieces`` is
    set, pieces already in the vocabulary skip merging. Pieces are the matches of ``pattern``,
    which must cover every character and contain no capture groups.
    """

    tokens: list[bytes]
    merges: np.ndarray
    merged: np.ndarray
    whole_pieces: bool
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary with ranks as ids, merging any pair that concatenates to a token."""
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokens = _tokens_by_id(ranks)
        merge_table = np.array(merges, np.int32).reshape(-1, 3)
        return cls(
            tokens, merge_table, np.arange(len(tokens), dtype=np.int32), True, pattern
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizers`` JSON file. Special tokens in input are encoded as plain text."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        splitter = tokenizer.get("pre_tokenizer") or {}
        is_standard = splitter.get("use_regex", True) and not splitter.get(
            "add_prefix_space"
        )
        if (
            splitter.get("type") != "ByteLevel"
            or not is_standard
            or tokenizer.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids, decoder = model["vocab"], _unicode_to_bytes()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (ids[left], ids[right], rank) for rank, (left, right) in enumerate(pairs)
        ]
        return cls(
            _tokens_by_id(
                {
                    bytes(map(decoder.__getitem__, token)): id_
                    for token, id_ in ids.items()
                }
            ),
            np.array(merges, np.int32).reshape(-1, 3),
            np.array([ids[left + right] for left, right in pairs], np.int32),
            bool(model.get("ignore_merges")),
        )


def _tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes]:
    id_to_token = {id_: token for token, id_ in token_to_id.items()}
    return [
        id_to_token.get(id_, b"") for id_ in range(max(id_to_token, default=-1) + 1)
    ]


def _unicode_to_bytes() -> dict[str, int]:
    """Return the character-to-byte mapping used by JSON vocabularies.

    Printable bytes other than space represent themselves; the rest use code points from U+0100 up.
    """
    printable = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
