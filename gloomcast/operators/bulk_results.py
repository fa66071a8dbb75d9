"""Parse and summarize the search engine's bulk indexing responses.

An item counts as failed if it has an error, regardless of its status or the response's error flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, try_divide

from gloomcast.functions.dates import utc_hour
from gloomcast.functions.lists import collect_in_order
from gloomcast.operators.relational import top_n_per_group
from gloomcast.runtime import materialize
from gloomcast.sources.decoders import decode_bulk_items
from gloomcast.sources.payloads import (
    BULK,
    deduplicate_responses,
    parse_responses,
    parse_distinct_responses,
)


def summarize_responses(responses: DataFrame, max_samples: int = 0) -> DataFrame:
    """Reduce each response to its counts and first failures, row by row. Supports streaming."""
    failures = (
        "coalesce(filter(body.items.index, item -> item.error IS NOT NULL), array())"
    )
    return (
        parse_responses(responses, BULK)
        .withColumn("failures", expr(failures))
        .selectExpr(
            "response_id",
            "fetch_date",
            "fetched_at",
            "body.items IS NULL AS unreadable",
            "coalesce(array_size(body.items), 0) AS item_count",
            "size(failures) AS failed",
            f"slice(failures, 1, {max_samples:d}) AS first_failures",
        )
    )


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("responses"),
        count_if("unreadable").alias("unreadable"),
        F.sum("item_count").alias("item_count"),
        F.sum("failed").alias("failed"),
    ]


def bulk_result_summary(responses: DataFrame, max_samples: int = 3) -> DataFrame:
    """Count responses, items and failures per load date, with the first ``max_samples`` failures."""
    summaries = materialize(
        deduplicate_responses(summarize_responses(responses, max_samples))
    )
    failures = summaries.selectExpr(
        "fetch_date", "response_id", "posexplode(first_failures) AS (pos, failure)"
    )
    first_failures = (
        top_n_per_group(failures, ["fetch_date"], ["response_id", "pos"], max_samples)
        .groupBy("fetch_date")
        .agg(collect_in_order(col("failure"), "rank").alias("earliest"))
    )
    daily_totals = summaries.groupBy("fetch_date").agg(*_total_aggregates())
    return daily_totals.join(first_failures, "fetch_date", "left").selectExpr(
        "* EXCEPT (earliest)",
        "coalesce(earliest._id, array()) AS first_failed_ids",
        "coalesce(earliest.error.type, array()) AS first_error_types",
    )


def hourly_failure_rates(summaries: DataFrame) -> DataFrame:
    """Compute totals and the failure rate per UTC ingestion hour from ``summarize_responses``."""
    hour = utc_hour(col("fetched_at")).alias("hour_start")
    hourly_totals = (
        deduplicate_responses(summaries).groupBy(hour).agg(*_total_aggregates())
    )
    return hourly_totals.withColumn("failure_rate", try_divide("failed", "item_count"))


def failed_documents(responses: DataFrame) -> DataFrame:
    """Return documents whose latest attempt failed, with its status, error and the attempt count."""
    items = decode_bulk_items(parse_distinct_responses(responses, BULK))
    latest_attempt = max_by(
        struct("failed", "status", "error_type"), struct("response_id", "pos")
    )
    return (
        items.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(count("*").alias("attempts"), latest_attempt.alias("last"))
        .filter("last.failed")
        .select("doc_id", "attempts", "last.status", "last.error_type")
    )
