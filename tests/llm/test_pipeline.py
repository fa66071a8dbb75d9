from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from gloomcast.llm.frames import stored
from gloomcast.llm.queries import read_table
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    with_conflicting_columns,
)


def run_stages(spark, docs, data_dir: str) -> list:
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1], data_dir), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


def test_packed_tokens_reflect_every_cleaning_stage(spark, data_dir, tokenizer):
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    english_docs = read_table(spark, data_dir, "documents").filter(
        "lang = 'en' AND text NOT LIKE '%=%'"
    )
    words = " ".join(
        text for (text,) in rows(english_docs.join(positive_labels, "doc_id"), "text")
    ).split()
    clean = [" ".join(words[n::20][:300]) for n in range(14)]

    # The credential and the low-quality text are synthetic test data.
    texts = [f"{text}\nThe footer of the page." for text in clean[:12]]
    texts += [
        clean[12],
        clean[12],
        f'{clean[13]} pwd = "Kq7pLm2"',
        "THE!! AND!! OF!! ER!! " * 60,
    ]
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    *_, cleaned_docs, pieces_df = run_stages(spark, docs, data_dir)

    ids_by_doc = defaultdict(list)
    for doc_id, _, packed in rows(pieces_df, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += unpack_token_ids(packed)
    expected = dict(enumerate(clean[:13])) | {14: f'{clean[13]} pwd = "[REDACTED]"'}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected
    assert cleaned_docs.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_each_stage_handles_edge_case_rows(spark, tiny_dir, texts):
    doc_ids = [None, 1, 2, 3, 4, 5, 5, 7][: len(texts)]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids, [None] * len(texts))
    )
    output_columns = ("score", "n_lines", "fingerprint", "secrets", "ids")
    docs = docs.withColumns({name: lit("mine") for name in output_columns})
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = stage(spark, docs, tiny_dir)
        assert result_df.dtypes == docs.dtypes and set(rows(result_df)) <= set(
            rows(docs)
        )
    assert pack(spark, docs, tiny_dir).filter("start = 0").count() == len(texts)


def test_pipeline_retains_most_of_the_sample_corpus(spark, tiny_dir):
    retained_count = corpus_pipeline.run(spark, tiny_dir).filter("start = 0").count()
    assert (
        0.65 < retained_count / read_table(spark, tiny_dir, "documents").count() < 0.95
    )
