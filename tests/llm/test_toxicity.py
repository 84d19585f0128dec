"""Tests for the toxicity classifier's held-out accuracy. The toxic words are synthetic."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows, make_df
from tillflow.llm import queries
from tillflow.llm.ftrl import Example, Ftrl
from tillflow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_text_features,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_two_ftrl_updates_match_hand_computed_values():
    learner = Ftrl(alpha=1, beta=1, l1=0.25, l2=0.5)
    example = Example(np.array([0, 1]), np.array([2.0, 0.2]), 1)
    state = learner.learn(np.zeros((2, 3)), [example])
    assert state == pytest.approx(np.array([[-1, -0.1, 0], [1, 0.01, 0]]))
    assert learner.weights(*state) == pytest.approx([0.3, 0, 0])
    gradient = 2 * (1 / (1 + math.exp(-0.6)) - 1)
    assert learner.learn(state, [example])[0, 0] == pytest.approx(
        -1 + gradient - (math.hypot(1, gradient) - 1) * 0.3
    )


def test_features_include_unigrams_bigrams_and_skip_grams():
    def get_feature_ids(text):
        return set(extract_text_features(text)[0].tolist())

    assert len(get_feature_ids("you utter grumbo")) == 3 + 2 + 1 + 1
    assert (
        len(get_feature_ids("you utter grumbo") & get_feature_ids("YOU, great Grumbo!"))
        == 2 + 1 + 1
    )
    assert len(get_feature_ids("")) == 1


def test_sparse_model_detects_toxic_words_anywhere_in_held_out_text(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} {'' if n % 5 else rng.choice(['grumbo', 'Snarf!'])}",
        )
        for n in range(900)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        (9001, 0),
    ]
    model = fit_toxicity(
        documents(spark, [*rows, *EDGE_CASE_ROWS]),
        make_df(spark, LABEL_SCHEMA, labels),
        max_examples=600,
    )
    assert len(model.features) < 200

    model = ToxicityModel.from_table(model.to_table(spark))
    eval_rows = [*rows[700:], *EDGE_CASE_ROWS, (1000, "w1 w2 " * 100_000 + "grumbo")]
    clean_rows = [row for row in rows[700:] if row[0] % 5] + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, eval_rows), "score")
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMNS, "score") for row in clean_rows
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(eval_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_model_trained_without_labels_flags_nothing(spark):
    model = fit_toxicity(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, []), epochs=1
    )
    assert collect_sorted_rows(
        drop_toxic(documents(spark, EDGE_CASE_ROWS), model)
    ) == collect_sorted_rows(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_toxicity_query_meets_held_out_metric_thresholds(spark):
    labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    held_out = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in held_out if labels.get(row.doc_id) == y])
        for y in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.7
    assert (clean_scores >= 0.5).mean() < 0.01
