import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gloomcast.operators.bulk_results import bulk_result_summary
from gloomcast.operators.documents import published_documents, to_documents
from gloomcast.plans import publish
from gloomcast.queries import publishing as queries
from gloomcast.sources.bulk_files import export_bulk_ndjson, read_bulk_ndjson
from tests.building import (
    SPECIAL_CHARS_TEXT,
    make_bulk_response_payload,
    city_day,
    day,
    create_df,
    history,
    make_response,
)
from tests.comparing import (
    assert_same_rows,
    column,
    get_data_file_mtimes,
    rows,
    run_named_sql,
)

NAN = float("nan")


def test_publish_history_builds_one_document_per_row_omitting_nulls(spark, data_dir):
    expected = {}
    for row in run_named_sql("history_without_nan", data_dir).to_pylist():
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        non_null_fields["location"] = {"lat": row["lat"], "lon": row["lon"]}
        expected[f"{row['city']}_{row['date']}"] = json.loads(
            json.dumps(non_null_fields, default=str)
        )
    actual = queries.publish_history(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row.doc_id: json.loads(row.doc) for row in actual} == expected
    for row in actual:
        document = expected[row.doc_id]
        assert (row.index_name, row.field_count) == ("city_days", len(document))
        assert (row.city, str(row.date)) == (document["city"], document["date"])
        assert row.depression_index == document.get("depression_index")
        assert (row.location_lat, row.location_lon) == (
            document["lat"],
            document["lon"],
        )


def test_bulk_export_keeps_action_document_pairs_and_overwrites_previous_export(
    spark, lake
):
    cities = [SPECIAL_CHARS_TEXT, '{"index":{', "A", "B", "C"]
    publish.publish_history(lake, history(spark, city_day("Earlier")))
    documents_df = to_documents(history(spark, *map(city_day, cities))).coalesce(1)
    assert (
        export_bulk_ndjson(lake, documents_df, "history", "other", documents_per_file=2)
        == 5
    )

    file_contents = [
        Path(file).read_text("utf-8")
        for file in get_data_file_mtimes(lake.root / "exports")
    ]
    assert sorted(text.count("\n") for text in file_contents) == [2, 4, 4]
    for text in file_contents:
        *lines, trailing = text.split("\n")
        assert trailing == ""
        for action, document in zip(
            *[map(json.loads, lines[n::2]) for n in (0, 1)], strict=True
        ):
            assert action == {
                "index": {"_index": "other", "_id": document["city"] + "_2024-05-01"}
            }
    assert_same_rows(
        read_bulk_ndjson(lake, "history").select("doc_id", "doc"), documents_df
    )


def test_publish_day_overwrites_table_unless_day_is_empty(spark, lake):
    history_df = history(spark, city_day(on=1), city_day(on=2, index=NAN))
    publish.publish_day(lake, history_df, day(1))
    assert publish.publish_day(lake, history_df) == 1
    assert publish.publish_day(lake, history_df, day(3)) == 0
    assert publish.publish_day(lake, history(spark)) == 0
    assert rows(lake.serving.read(), "doc_id", "depression_index") == [
        ("Alby_2024-05-02", None)
    ]


def test_failed_publish_preserves_existing_table(spark, lake):
    lake.combined.replace(history(spark, city_day(), city_day("Brea", 2)))
    publish.publish_serving_table(lake, lake.combined.read())
    failing_expr = expr("IF(city = 'Brea', raise_error('failed on purpose'), lat)")
    with pytest.raises(Exception, match="failed on purpose"):
        publish.publish_serving_table(
            lake, lake.combined.read().withColumn("lat", failing_expr)
        )
    assert column(lake.serving.read(), "city") == ["Alby", "Brea"]


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(spark, lake):
    existing_df = history(spark, city_day(on=1), city_day(on=2), city_day("Brea", 2))
    publish.publish_dates(lake, existing_df, [day(1), day(2)])
    unaffected_mtimes = get_data_file_mtimes(lake.serving.path / "date=2024-05-01")

    unscored_row = city_day(on=2, index=None, source="spotify")
    updates_df = history(spark, unscored_row, city_day("alby", 2, 0.1234))
    changes_df = publish.upsert_serving_table(lake, updates_df)
    assert rows(changes_df) == [
        ("Alby_2024-05-02", "updated"),
        ("alby_2024-05-02", "inserted"),
    ]
    merged_df = published_documents(lake.serving.read())
    float32_index = float(np.float32(0.1234))
    assert column(merged_df, "depression_index", "doc_id") == [
        0.5,
        None,
        0.5,
        float32_index,
    ]

    before_rerun = merged_df.toArrow()
    publish.upsert_serving_table(lake, updates_df)
    assert_same_rows(published_documents(lake.serving.read()), before_rerun)
    assert (
        get_data_file_mtimes(lake.serving.path / "date=2024-05-01") == unaffected_mtimes
    )


def test_bulk_result_summary_lists_first_failures_in_order(spark):
    responses = [
        make_response(2, make_bulk_response_payload(c="late", d="later")),
        *[
            make_response(
                1, make_bulk_response_payload(fine=None, b="first", a="second")
            )
        ]
        * 2,
        make_response(3, {"error": "too many requests"}),
        make_response(4, None, on=2),
    ]
    assert rows(bulk_result_summary(create_df(spark, "bulk_responses", responses))) == [
        (day(1), 3, 1, 5, 4, ["b", "a", "c"], ["first", "second", "late"]),
        (day(2), 1, 1, 0, 0, [], []),
    ]


def test_retry_exports_only_documents_whose_latest_attempt_failed(spark, lake):
    recovered_id = "Alby_2024-05-01"
    failed_id = "Port_2_2024-05-01"
    responses = [
        make_response(
            1, make_bulk_response_payload(**{recovered_id: "busy", failed_id: None})
        ),
        make_response(
            2,
            make_bulk_response_payload(
                **{recovered_id: None, failed_id: "mapping", "stray_12345": "busy"}
            ),
        ),
    ]
    history_df = history(spark, city_day(), city_day("Port_2"))
    result_df = publish.retry_failed_documents(
        lake, create_df(spark, "bulk_responses", responses), history_df
    )
    assert rows(result_df, "doc_id", "attempts", "error_type", "city") == [
        (failed_id, 2, "mapping", "Port_2"),
        ("stray_12345", 1, "busy", None),
    ]
    assert column(read_bulk_ndjson(lake, publish.RETRY_EXPORT), "doc_id") == [failed_id]
