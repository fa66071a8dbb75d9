import pytest
from pyspark.sql.functions import col, crc32, lit, when

from gloomcast.llm import queries
from gloomcast.llm.frames import hash_sample
from gloomcast.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.comparing import column, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    # Synthetic test text, deliberately corrupted to be low quality.
    return prose(seed, words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(prose if n % 4 else junk)(n, 120) for n in range(160)])
    labels = [(n, int(n % 4 > 0)) for n in range(160)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (3, None),
    ]
    return train_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
    )


def test_model_is_accurate_and_calibrated_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy, bias, brier = held_out_df.selectExpr(
        "avg(int(predicted = quality))",
        "avg(score - quality)",
        "avg(pow(score - quality, 2))",
    ).first()
    assert accuracy > 0.98 and abs(bias) < 0.02 and brier < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, tiny_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, tiny_dir, "documents").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, tiny_dir
    )


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        hash_sample(spark.range(0, 9000, 1, n), "id", 9000, 2000) for n in (1, 7)
    )
    assert first.collect() == second.collect() and first.count() == 2000
    assert "Window" not in get_physical_plan(first)


def test_prediction_uses_the_full_text(spark, model):
    texts = [prose(900, 100) + junk(901, 20_000), junk(902, 100) + prose(903, 20_000)]
    assert column(
        score_quality(documents(spark, texts), model), "predicted", "doc_id"
    ) == [0, 1]


def test_edge_case_rows_are_scored_and_filter_preserves_input_columns(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "score", lit("mine")
    )
    scores = column(score_quality(docs, model), "score", "doc_id")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[5] == scores[6]
    filtered_df = filter_by_quality(docs, model)
    assert rows(filtered_df, "doc_id", "score") == [
        (n, "mine") for n, s in enumerate(scores) if s >= 0.3
    ]
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_model_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, label, low, high
):
    docs = documents(spark, [prose(n, 30) for n in range(20)] + [None])
    model = train_quality_model(
        docs, table(spark, [(n, label) for n in range(21)], LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high for score in column(score_quality(docs, model), "score")
    )
    assert score_quality(docs.limit(0), model).count() == 0
