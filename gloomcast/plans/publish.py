"""Publish the combined layer to the serving table and to bulk files for the search engine.

Documents are keyed by city and date only, so publish rows from a single source per date.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from gloomcast.functions.dates import date_filter
from gloomcast.operators.bulk_results import failed_documents
from gloomcast.operators.documents import (
    date_from_doc_id,
    to_documents,
    to_serving_rows,
    with_doc_id,
)
from gloomcast.operators.relational import distinct_dates, max_date
from gloomcast.runtime import broadcast_if_small, materialize
from gloomcast.schemas import INDEX_COLUMN
from gloomcast.sources.bulk_files import (
    DEFAULT_INDEX,
    export_bulk_ndjson,
    read_bulk_ndjson,
)
from gloomcast.sources.lake import Lake
from gloomcast.sources.search_index import SearchIndex
from gloomcast.sources.tables import Tables

logger = logging.getLogger(__name__)

HISTORY_EXPORT = "history"
RETRY_EXPORT = "retries"


def publish_serving_table(lake: Lake, combined: DataFrame) -> int:
    """Overwrite the serving table with the combined rows and return the number published.

    Existing data is replaced only after the new data is fully written. If the input is empty or
    the write fails, the table is left unchanged.
    """
    rows = to_serving_rows(combined)
    table = lake.serving.unshuffled()
    published_count = 0 if rows.isEmpty() else table.replace(rows, table.partitions())
    logger.info("published %d documents", published_count)
    return published_count


def publish_day(lake: Lake, combined: DataFrame, day: date | None = None) -> int:
    """Overwrite the entire serving table with one date's rows, defaulting to the latest date."""
    day = day or max_date(combined, "date")
    return publish_serving_table(lake, combined.filter(date_filter("date", [day])))


def publish_dates(lake: Lake, combined: DataFrame, dates: Collection[date]) -> int:
    """Overwrite only the serving partitions for ``dates``, clearing any that have no input rows."""
    rows = to_serving_rows(combined.filter(date_filter("date", dates)))
    published_count = lake.serving.for_dates(dates).replace(
        rows, lake.serving.partitions(dates)
    )
    logger.info("published %d documents", published_count)
    return published_count


def upsert_serving_table(lake: Lake, combined: DataFrame) -> DataFrame:
    """Upsert rows into the serving table by document ID. An interrupted run loses no documents.

    Returns each upserted ``doc_id`` with its ``change``: ``inserted`` or ``updated``.
    """
    lake.serving.recover()
    incoming = materialize(to_serving_rows(combined))
    dates = distinct_dates(incoming, "date")
    existing = lake.serving.read(dates).selectExpr("doc_id", "'updated' AS change")
    changes = materialize(incoming.select("doc_id").join(existing, "doc_id", "left"))
    logger.info("merged %d documents", lake.serving.upsert(incoming, ["doc_id"], dates))
    return changes.fillna("inserted", "change")


def publish_history(lake: Lake, combined: DataFrame, index: str = DEFAULT_INDEX) -> int:
    """Export every row to bulk files as a search document and return the number exported."""
    exported_count = export_bulk_ndjson(
        lake, to_documents(combined), HISTORY_EXPORT, index
    )
    logger.info("exported %d documents", exported_count)
    return exported_count


def load_search_index(
    lake: Lake,
    index: SearchIndex,
    tables: Tables,
    day: date,
    export_name: str = HISTORY_EXPORT,
    afresh: bool = False,
) -> DataFrame:
    """Post an export to the search index and land the responses in ``bulk_responses`` for ``day``.

    Returns the responses, which report whether each document was indexed.
    """
    documents = read_bulk_ndjson(lake, export_name)
    index.create(afresh)
    responses = tables.land("bulk_responses", index.post(documents), day)
    index.refresh()
    return responses


def retry_failed_documents(
    lake: Lake, responses: DataFrame, combined: DataFrame, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Re-export the documents whose latest load failed and return the failures.

    A failed ID with no matching combined row is returned but cannot be exported.
    """
    failures = materialize(failed_documents(responses))
    failed_ids = broadcast_if_small(failures.select("doc_id"))
    dates = distinct_dates(failures.select(date_from_doc_id().alias("date")), "date")
    candidates = with_doc_id(combined.filter(date_filter("date", dates)))
    matched = materialize(candidates.join(failed_ids, "doc_id", "left_semi"))
    exported_count = export_bulk_ndjson(
        lake, to_documents(matched), RETRY_EXPORT, index
    )
    logger.info("exported %d documents to be loaded again", exported_count)
    return failures.join(
        matched.select("doc_id", "city", "date", INDEX_COLUMN), "doc_id", "left"
    )
