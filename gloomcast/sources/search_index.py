"""Create and load a search index through an Elasticsearch-compatible bulk API."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from gloomcast.runtime import create_local_dataframe
from gloomcast.schemas import (
    BOOLEAN,
    DATE,
    FLOAT,
    INT,
    LONG,
    SERVING,
    STRING,
    make_struct,
)
from gloomcast.sources.bulk_files import DEFAULT_INDEX, bulk_lines
from gloomcast.sources.http import HttpClient, Request, Response

DOCUMENTS_PER_REQUEST = 1000

_FIELD_TYPES = {
    STRING: {"type": "keyword"},
    DATE: {"type": "date", "format": "yyyy-MM-dd"},
    FLOAT: {"type": "float"},
    INT: {"type": "integer"},
    BOOLEAN: {"type": "boolean"},
    SERVING["location"].dataType: {"type": "geo_point"},
}


def build_index_mapping() -> dict:
    """Derive the index mapping from the serving schema so that the two cannot drift."""
    columns = [column for column in SERVING if column.name != "doc_id"]
    return {
        "mappings": {"properties": {c.name: _FIELD_TYPES[c.dataType] for c in columns}}
    }


def build_load_requests(
    documents_df: DataFrame,
    index: str = DEFAULT_INDEX,
    chunk_size: int = DOCUMENTS_PER_REQUEST,
) -> DataFrame:
    """Build the requests ``SearchIndex`` sends to load a new index, for review or another client.

    Each request has a ``step``, ``method``, ``path``, ``documents`` count and ``body``. Step 1
    creates the index, step 2 posts the documents in any order, and step 3 refreshes the index.
    """

    def build_bulk_bodies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for count, body in _iter_bulk_bodies(batches, chunk_size):
            yield pa.record_batch({"documents": [count], "body": [body]})

    bulk_df = _pairs(documents_df, index).mapInArrow(
        build_bulk_bodies, "documents long, body string"
    )
    admin_requests = [
        (1, "PUT", index, 0, json.dumps(build_index_mapping())),
        (3, "POST", f"{index}/_refresh", 0, None),
    ]
    schema = make_struct(
        step=INT, method=STRING, path=STRING, documents=LONG, body=STRING
    )
    admin_df = create_local_dataframe(documents_df.sparkSession, admin_requests, schema)
    return admin_df.union(
        bulk_df.selectExpr("2", "'POST'", "'_bulk'", "documents", "body")
    )


def _pairs(documents_df: DataFrame, index: str) -> DataFrame:
    return documents_df.select(concat(bulk_lines(index), lit("\n")).alias("lines"))


def _iter_bulk_bodies(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[int, str]]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            line_pairs = batch["lines"].slice(start, chunk_size).to_pylist()
            yield len(line_pairs), "".join(line_pairs)


@dataclass(frozen=True)
class SearchIndex:
    """A client for index ``name`` at ``host``. All requests include ``headers``, e.g. for auth."""

    host: str
    name: str = DEFAULT_INDEX
    client: HttpClient = HttpClient()
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    documents_per_request: int = DOCUMENTS_PER_REQUEST

    def create(self, afresh: bool = False) -> None:
        """Create the index and its mapping if missing. With ``afresh``, drop and recreate it."""
        if self.client.send(self._request("HEAD", self.name)).ok:
            if not afresh:
                return
            self._call("DELETE", self.name)
        self._call("PUT", self.name, json.dumps(build_index_mapping()))

    def refresh(self) -> None:
        """Refresh the index so that all loaded documents are searchable."""
        self._call("POST", f"{self.name}/_refresh")

    def post(self, documents_df: DataFrame) -> DataFrame:
        """Bulk index documents from tasks, returning ``fetched_at`` and ``payload`` per request.

        A failed request fails its task. Document ids make indexing idempotent, so Spark can
        safely retry the task.
        """
        lines_df = _pairs(documents_df, self.name).coalesce(self.client.connections)
        return lines_df.mapInArrow(
            self._post_all, "fetched_at timestamp, payload string"
        )

    def _post_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, body in _iter_bulk_bodies(batches, self.documents_per_request):
            response = self._call("POST", "_bulk", body, "application/x-ndjson")
            yield pa.record_batch(
                {"fetched_at": [datetime.now(UTC)], "payload": [response.text]}
            )

    def _request(
        self,
        method: str,
        path: str,
        body: str | None = None,
        content_type: str = "application/json",
    ) -> Request:
        headers = {**self.headers, "Content-Type": content_type}
        return Request(f"{self.host.rstrip('/')}/{path}", method, headers, body)

    def _call(self, method: str, path: str, *request_args: str) -> Response:
        response = self.client.send(self._request(method, path, *request_args))
        if not response.ok:
            raise ConnectionError(
                f"{method} /{path} failed ({response.status}): {response.text}"
            )
        return response
