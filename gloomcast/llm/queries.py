"""Predefined corpus queries, each applying one operator to a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text). Where an operator
returns text or token ids, the query reports their digests. Vocabulary files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gloomcast.llm import bpe
from gloomcast.llm.chat import tokenize_with_loss_mask, rotate_perspectives
from gloomcast.llm.embedding_dedup import find_embedding_duplicates
from gloomcast.llm.frames import text_or_empty
from gloomcast.llm.licenses import scan_licenses
from gloomcast.llm.line_dedup import drop_repeated_lines
from gloomcast.llm.packing import pack_mixture
from gloomcast.llm.quality import QualityModel, score_quality, train_quality_model
from gloomcast.llm.secrets import PATTERNS, scan_secrets
from gloomcast.llm.simhash import simhash_groups
from gloomcast.llm.vocabulary import Vocabulary

END_OF_DOCUMENT = 1

# Independent reference implementation of ``repeated_lines`` in DuckDB SQL.
REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS MATERIALIZED (
    SELECT document, doc_id, position, line,
           translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+\z', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
          FROM split)
), repeated AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT document) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), ''
       )) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY document, doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to encode training sequences."""
    return Vocabulary.from_tokenizer_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 20% holdout."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_mixture(
        docs, load_training_vocabulary(tokenizer_dir), end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    path = _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.from_rank_file(path)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``, and count and hash its regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least 10 documents, and hash the rest."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match (if any), its similarity, and all matches."""
    best_match = get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["similarity"].alias("similarity"),
        array_join("licenses.license", ",").alias("all_licenses"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group among vectors with the same label."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within=["label"]
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a training example (text, token ids, masks) per conversation and participant."""
    views = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return tokenize_with_loss_mask(
        views.drop("messages"), load_training_vocabulary(tokenizer_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum document id in its group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
