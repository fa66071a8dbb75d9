"""Convert combined rows to search documents and serving table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, struct, to_json

from gloomcast.operators.relational import nan_to_null
from gloomcast.schemas import COMBINED, SERVING


def with_doc_id(combined: DataFrame) -> DataFrame:
    """Add ``doc_id`` (``<city>_<date>``) and ``location``, and replace NaN with null."""
    return nan_to_null(combined).selectExpr(
        "concat(city, '_', string(date)) AS doc_id", "*", "struct(lat, lon) AS location"
    )


def date_from_doc_id() -> Column:
    """Parse the date suffix of ``doc_id``, returning null if there is no valid one."""
    return regexp_extract("doc_id", r"_(?!0000)(\d{4}-\d{2}-\d{2})$", 1).try_cast(
        "date"
    )


def to_documents(combined: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``doc``, the row's non-null fields and location as single-line JSON."""
    doc_json = to_json(
        struct(*COMBINED.names, "location"), {"ignoreNullFields": "true"}
    )
    return with_doc_id(combined.select(*COMBINED.names)).select(
        "doc_id", doc_json.alias("doc")
    )


def to_serving_rows(combined: DataFrame) -> DataFrame:
    """Conform combined rows to the serving table schema."""
    return with_doc_id(combined).to(SERVING)


def published_documents(serving: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the combined layer's columns from the serving table."""
    return serving.select("*", "location.*").select("doc_id", *COMBINED.names)
