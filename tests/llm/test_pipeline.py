"""End-to-end pipeline tests with injected cases. The texts, toxic word and credential are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, make_df
from tillflow.sources.scratch import materialize


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(docs, "n_words", "score", "doc").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(n, generate_text(rng, 40)) for n in range(300)]
    toxic_rows = [(n, f"{generate_text(rng, 40)} grumbo") for n in range(300, 400)]
    repeated_passage = generate_text(rng, 55)
    quoted_passage = generate_text(rng, 55)
    injected_rows = [
        (500, clean_rows[0][1].upper()),
        (501, f"{'one ' * 30}{repeated_passage}"),
        (502, f"{repeated_passage} {'two ' * 30}"),
        (503, repeated_passage),
        (504, "my password: made-up-1234 ok"),
        (505, quoted_passage),
        (506, f"grumbo {quoted_passage}"),
    ]
    labels = [(n, int(n >= 300)) for n in range(50, 380)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *injected_rows, *EDGE_CASE_ROWS],
        labels,
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    expected_injected = [
        (501, "one " * 30),
        (502, "two " * 30),
        (504, "my password: <SECRET> ok"),
        (505, quoted_passage),
    ]
    expected = [
        *clean_rows,
        *expected_injected,
        EDGE_CASE_ROWS[0],
        *set(EDGE_CASE_ROWS[3:]),
    ]
    assert collect_sorted_rows(
        docs.select("doc_id", "text", "n_chars")
    ) == collect_sorted_rows(
        (doc_id, text, text and len(text)) for doc_id, text in expected
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert collect_sorted_rows(packed_df.select("doc_id")) == collect_sorted_rows(
        row[:1] for row in expected
    )


@pytest.mark.parametrize(
    ("rows", "lengths"), [([], []), ([(1, None), (2, "")], [(1, 1)])]
)
def test_run_handles_empty_corpus_and_empty_texts(spark, tmp_path, rows, lengths):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert collect_sorted_rows(packed_df.select("doc_id", "length")) == lengths
