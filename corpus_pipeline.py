"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from gloomcast.llm.frames import stored
from gloomcast.llm.line_dedup import drop_repeated_lines
from gloomcast.llm.packing import pack_mixture
from gloomcast.llm.quality import filter_by_quality
from gloomcast.llm.queries import (
    END_OF_DOCUMENT,
    quality_model,
    read_table,
    load_training_vocabulary,
)
from gloomcast.llm.secrets import redact_secrets
from gloomcast.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``.

    Null or empty text provides no signal and gets the classifier's baseline score.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more input documents. No documents are dropped."""
    return _update_char_counts(drop_repeated_lines(docs, with_counts=False))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning segments with token ids and checksums.

    Null or empty text encodes to just the end-of-document id.
    """
    segments_df = pack_mixture(docs, load_training_vocabulary(), end_id=END_OF_DOCUMENT)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows with non-null text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
