"""Tests that compare models with their baselines on holdout data and check for data leakage."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    data_dir,
    append_input_files,
    connect_duckdb,
    timestamp_at,
    make_df,
)
from tillflow.models import abuse, forecast, recommendations, returns
from tillflow.models.quality import load_quality_metrics
from tillflow.models.segments import assign_segments, fit_segments
from tillflow.operators.activity import with_log_date_and_hour
from tillflow.operators.vocabulary import WordList, learn_words, distinct_product_names
from tillflow.plans import predictions
from tillflow.plans.common import load_daily_active, load_sales
from tillflow.plans.common_sql import SALES, STARTUPS
from tillflow.plans.search import sku_word_segmentation
from tillflow.plans.search_sql import SKU_NAME_TOKENS
from tillflow.plans.shoppers_sql import BUYER_RFM
from tillflow.sources.inputs import read_input, read_inputs

BUYER_SCHEMA = (
    "user_id string, recency_days int, order_count bigint, order_amount double"
)


def _area_under_roc(rows, label_col: str, score_fn) -> float:
    positives, negatives = (
        np.array([score_fn(row) for row in rows if row[label_col] is value])
        for value in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_abuse_model_meets_baseline_auc_without_label_leakage(spark, store):
    events_df, reviews_df = read_inputs(
        spark, data_dir("sf0.1"), "event_log", "device_reviews"
    )
    scored = abuse.score_devices(
        store, events_df, reviews_df, date(2024, 1, 28)
    ).collect()
    test_rows = [row for row in scored if row.split == "test"]
    auc = {
        name: _area_under_roc(test_rows, "label", lambda row: row[name])
        for name in ("score", "coupon_accounts")
    }
    assert auc["score"] >= auc["coupon_accounts"] - 0.02
    assert load_quality_metrics(store, abuse.MODEL) == pytest.approx(auc)

    flipped_df = reviews_df.withColumn(
        "is_abuse",
        F.col("is_abuse") != (F.col("reviewed_ts") >= timestamp_at(27 * 86_400)),
    )
    rescored_df = abuse.score_devices(store, events_df, flipped_df, date(2024, 1, 28))
    assert_rows_equal(
        rescored_df.select("mid", "score"), [(row.mid, row.score) for row in scored]
    )


def test_abuse_labels_come_from_latest_labeled_review(spark, awkward):
    expected_sql = """
        WITH verdicts AS (
            SELECT * FROM device_reviews WHERE is_abuse NOTNULL
            QUALIFY row_number() OVER (PARTITION BY mid ORDER BY reviewed_ts DESC, review_id DESC) = 1)
        SELECT mid, CASE WHEN is_abuse ISNULL THEN 'none' WHEN reviewed_ts < '2024-01-28' THEN 'train' ELSE 'test' END,
            is_abuse, count(DISTINCT uid) FILTER (evid = 'coupon')
        FROM event_log LEFT JOIN verdicts USING (mid) WHERE mid NOTNULL GROUP BY ALL"""
    scored = predictions.coupon_abuse_model(spark, awkward).collect()
    assert_rows_equal(
        [row[:4] for row in scored],
        connect_duckdb(awkward).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_abuse_scores_are_constant_with_single_class_labels(spark, store, awkward):
    events_df, reviews_df = read_inputs(spark, awkward, "event_log", "device_reviews")
    scored_df = abuse.score_devices(
        store, events_df, reviews_df.filter("is_abuse"), date(2024, 1, 28)
    )
    assert scored_df.select("score").distinct().count() == 1


def test_return_model_beats_recency_baseline_without_leakage(spark, store):
    input_dir = data_dir("sf0.1")
    cutoff = date(2024, 1, 15)
    active_df = load_daily_active(spark, input_dir)
    scored = returns.predict_returns(store, active_df, cutoff).collect()
    expected_sql = f"""
        WITH {STARTUPS} SELECT mid, count(*) FILTER (log_date < '{cutoff}') AS days,
            DATE '{cutoff}' - max(log_date) FILTER (log_date < '{cutoff}'),
            bool_or(log_date BETWEEN '{cutoff}' AND '2024-01-21')
        FROM active GROUP BY mid HAVING days > 0"""
    assert_rows_equal(
        [row[:4] for row in scored],
        connect_duckdb(input_dir).sql(expected_sql).fetchall(),
    )
    model_auc = _area_under_roc(scored, "returned", lambda row: row.p_return)
    baseline_auc = _area_under_roc(scored, "returned", lambda row: -row.idle_days)
    assert model_auc > baseline_auc
    assert load_quality_metrics(store, returns.MODEL) == pytest.approx(
        {"p_return": model_auc, "recency": baseline_auc}
    )

    without_holdout_df = returns.predict_returns(
        store, active_df.filter(F.col("log_date") < cutoff), cutoff
    )
    assert_rows_equal(
        without_holdout_df.select("mid", "p_return"),
        [(row.mid, row.p_return) for row in scored],
    )


def test_segments_are_compact(spark):
    input_dir = data_dir("sf0.01")
    buyers = predictions.buyer_segments(spark, input_dir).collect()
    assert_rows_equal(
        [row[:4] for row in buyers],
        [row[:4] for row in connect_duckdb(input_dir).sql(BUYER_RFM).fetchall()],
    )
    features = np.log1p(np.array([row[1:4] for row in buyers], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in buyers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_saved_model_segments_new_buyers_despite_constant_training_feature(
    spark, store
):
    fit_segments(
        store,
        make_df(
            spark,
            BUYER_SCHEMA,
            [("a", 0, 1, -5.0), ("b", 0, 1, 0.0), ("c", 0, 50, 9000.0)],
        ),
    )
    new_buyers_df = make_df(
        spark,
        BUYER_SCHEMA,
        [("a", 0, 1, -5.0), ("small", 3, 2, 1.0), ("large", 3, 40, 7000.0)],
    )
    segments = {
        row.user_id: row.segment
        for row in assign_segments(store, new_buyers_df).collect()
    }
    assert segments["a"] == segments["small"] != segments["large"]


def _split_purchases_at_cutoff(
    input_dir: str, cutoff: date
) -> tuple[dict[str, set], dict[str, set]]:
    before, after = defaultdict(set), defaultdict(set)
    purchases_sql = f"WITH {SALES} SELECT user_id, sku_id, dt FROM sales WHERE user_id NOTNULL AND sku_id NOTNULL"
    for user, sku, day in connect_duckdb(input_dir).sql(purchases_sql).fetchall():
        (before if day < cutoff else after)[user].add(sku)
    return before, after


def _validate_recommendations(
    rows, purchases_by_user: dict[str, set]
) -> dict[str, set]:
    catalog = set().union(*purchases_by_user.values())
    recs_by_user = defaultdict(list)
    for row in sorted(rows):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(purchases_by_user)
    for user, purchased in purchases_by_user.items():
        recommended = {row.sku_id for row in recs_by_user[user]}
        assert recommended <= catalog and not recommended & purchased
        assert [row.pos for row in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == min(10, len(catalog) - len(purchased))
        assert [row.score for row in recs_by_user[user]] == sorted(
            (row.score for row in recs_by_user[user]), reverse=True
        )
    return {user: {row.sku_id for row in rows} for user, rows in recs_by_user.items()}


def test_recommendation_hit_rate_beats_popularity_baseline(spark, store):
    input_dir = data_dir("sf0.1")
    cutoff = date(2024, 1, 18)
    train, holdout = _split_purchases_at_cutoff(input_dir, cutoff)
    recs_by_user = _validate_recommendations(
        recommendations.recommend(
            store, load_sales(spark, input_dir), cutoff
        ).collect(),
        train,
    )
    buyer_counts = Counter(sku for purchased in train.values() for sku in purchased)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    new_skus = {
        user: holdout[user] - purchased
        for user, purchased in train.items()
        if holdout[user] - purchased
    }
    hit_rates = {
        "score": np.mean(
            [bool(new_skus[user] & recs_by_user[user]) for user in new_skus]
        ),
        "most_bought": np.mean(
            [
                bool(
                    new_skus[user]
                    & set([s for s in popular_skus if s not in train[user]][:10])
                )
                for user in new_skus
            ]
        ),
    }
    assert hit_rates["score"] > hit_rates["most_bought"]
    assert load_quality_metrics(store, recommendations.MODEL) == pytest.approx(
        hit_rates
    )


def _brute_force_recommendations(histories: list[list[str]]) -> list[tuple]:
    edge_weights = defaultdict(Counter)
    for sku_a, sku_b in (
        pair
        for history in histories
        for pair in pairwise(history)
        if pair[0] != pair[1]
    ):
        edge_weights[sku_a][sku_b] += 1
        edge_weights[sku_b][sku_a] += 1
    buyer_counts = Counter(sku for history in histories for sku in set(history))
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    rows = []
    for user, purchased in enumerate(map(set, histories)):
        ranks = {
            sku: rank for rank, sku in enumerate(popular_skus[: len(purchased) + 10])
        }
        scores = Counter(dict.fromkeys(ranks, 0.0))
        for sku in purchased:
            damping = math.sqrt(edge_weights[sku].total())
            scores.update(
                {
                    neighbor: count / damping
                    for neighbor, count in edge_weights[sku].items()
                }
            )
        ranked = sorted(
            (-round(scores[sku], 6), ranks.get(sku, math.inf), sku)
            for sku in scores.keys() - purchased
        )
        rows += [
            (str(user), pos, sku, -score)
            for pos, (score, _, sku) in enumerate(ranked[:10], 1)
        ]
    return sorted(rows)


def test_recommendations_match_brute_force_top_ten(spark, store):
    rng = random.Random(1)
    skus = [f"sku{n}" for n in range(400)]
    weights = [1 / n for n in range(1, 401)]
    histories = [
        rng.choices(skus, weights, k=length) for length in [600, *[1, 2, 5, 12] * 100]
    ]
    # "weak" is each hub's lowest-weight neighbor, yet ranks first for a user who bought both. Other neighbors all tie.
    for hub in ("left", "right"):
        histories += [[hub, f"{hub}{n}"] for n in range(200)] * 3 + [[hub, "weak"]] * 2
    histories.append(["left", "right"])
    order_lines = [
        (str(user), sku, ts, f"{user}-{ts}")
        for user, history in enumerate(histories)
        for ts, sku in enumerate(history)
    ]
    sales_df = make_df(
        spark,
        "user_id string, sku_id string, create_ms long, order_detail_id string",
        order_lines,
    )

    actual = sorted(
        map(
            tuple,
            recommendations.recommend(store, sales_df, date(2024, 1, 1)).collect(),
        )
    )
    assert (str(len(histories) - 1), 1, "weak", round(4 / math.sqrt(603), 6)) in actual
    assert actual == _brute_force_recommendations(histories)
    assert recommendations.recommend(
        store, sales_df.limit(0), date(2024, 1, 1)
    ).isEmpty()


def _make_sales_df(spark, histories: list[list[str]]):
    order_lines = [
        (str(user), sku, ts, f"{user}-{ts}")
        for user, history in enumerate(histories)
        for ts, sku in enumerate(history)
    ]
    return make_df(
        spark,
        "user_id string, sku_id string, create_ms long, order_detail_id string",
        order_lines,
    )


def test_recommendations_rescore_only_top_ten_candidates(spark, store, monkeypatch):
    histories = [["hub", f"sku{n}"] for n in range(100) for _ in range(max(20 - n, 1))]
    candidate_counts = []
    original_rescore = recommendations._rescored

    def rescore_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_rescore(candidates_df, *args)

    monkeypatch.setattr(recommendations, "_rescored", rescore_spy)
    actual_df = recommendations.recommend(
        store, _make_sales_df(spark, histories), date(2024, 1, 1)
    )
    assert sorted(map(tuple, actual_df.collect())) == _brute_force_recommendations(
        histories
    )
    assert sum(candidate_counts) == 10 * len(histories)


def test_recommendations_stay_exact_when_skewed_user_is_split_across_tasks(
    spark, store, monkeypatch
):
    rng = random.Random(2)
    skus = [f"sku{n}" for n in range(300)]
    weights = [n**-0.7 for n in range(1, 301)]
    histories = [
        rng.choices(skus, weights, k=length) for length in [400, *[2, 6, 20] * 200]
    ]
    monkeypatch.setattr(recommendations, "piece_rows", lambda session: 500)
    actual_df = recommendations.recommend(
        store, _make_sales_df(spark, histories), date(2024, 1, 1)
    )
    assert sorted(map(tuple, actual_df.collect())) == _brute_force_recommendations(
        histories
    )


def test_recommendations_from_small_catalog_ignore_holdout_purchases(
    spark, store, awkward
):
    cutoff = date(2024, 1, 2)
    sales_df = load_sales(spark, awkward)
    rows = recommendations.recommend(store, sales_df, cutoff).collect()
    assert any(
        _validate_recommendations(
            rows, _split_purchases_at_cutoff(awkward, cutoff)[0]
        ).values()
    )
    assert_rows_equal(
        recommendations.recommend(store, sales_df.filter(F.col("dt") < cutoff), cutoff),
        rows,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week_baseline(spark, scale):
    rows = predictions.hourly_traffic_forecast(spark, data_dir(scale)).collect()
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < sum(
        (row.last_week - row.actual) ** 2 for row in rows
    )


def test_forecast_covers_every_area_and_hour_without_leakage(spark, store, awkward):
    cutoff = date(2024, 1, 9)
    startups_df = with_log_date_and_hour(read_input(spark, awkward, "startup_log"))
    rows = forecast.forecast_launches(store, startups_df, cutoff).collect()
    expected_sql = f"""
        WITH {STARTUPS} SELECT area, DATE '{cutoff}' + ahead::INT AS day, printf('%02d', n) AS hour,
            count(*) FILTER (log_date = DATE '{cutoff}' + ahead::INT AND log_hour::INT = n),
            count(*) FILTER (log_date = DATE '{cutoff}' + ahead::INT - 7 AND log_hour::INT = n)
        FROM startups, range(3) AS days(ahead), range(24) AS hours(n) WHERE area NOTNULL GROUP BY 1, 2, 3"""
    assert_rows_equal(
        [row[:5] for row in rows], connect_duckdb(awkward).sql(expected_sql).fetchall()
    )
    assert all(0 <= row.forecast < np.inf for row in rows)
    assert load_quality_metrics(store, forecast.MODEL)["last_week"] == sum(
        (row.last_week - row.actual) ** 2 for row in rows
    )
    without_holdout_df = forecast.forecast_launches(
        store, startups_df.filter(F.col("log_date") < cutoff), cutoff
    )
    assert_rows_equal(
        without_holdout_df.drop("actual", "last_week"),
        [(*row[:3], row.forecast) for row in rows],
    )


def test_learn_words_recovers_custom_dictionary_from_product_names_alone(spark):
    input_dir = data_dir("sf0.1")
    # Exclude dictionary words that occur in product names only as part of a longer dictionary word.
    used_words_sql = f"SELECT word FROM search_words WHERE word IN (SELECT unnest(dict_tokens) FROM ({SKU_NAME_TOKENS}))"
    dict_words = {
        word
        for (word,) in connect_duckdb(input_dir).sql(used_words_sql).fetchall()
        if re.fullmatch("[一-龥]+", word)
    }
    learned_words = {
        row.word
        for row in learn_words(
            distinct_product_names(read_input(spark, input_dir, "order_detail"))
        ).collect()
    }
    assert len(dict_words & learned_words) >= 0.9 * len(dict_words)
    assert not learned_words & {
        first + second for first in dict_words for second in dict_words
    }


def test_segmentation_preserves_all_han_characters(spark, awkward):
    for row in sku_word_segmentation(spark, awkward).collect():
        assert re.findall("[一-龥𠮷]", "".join(row.words)) == re.findall(
            "[一-龥𠮷]", row.sku_name
        )
        assert set(row.learned_words) <= set(row.words)


def test_segmentation_learns_long_words_and_does_not_split_latin_words(spark, tmp_path):
    parts = [
        ("山海", "晨光", "白鹭"),
        ("巴布亚新几内亚咖啡豆", "绿茶", "蜂蜜"),
        ("大袋", "小罐", "礼盒"),
        (" Zorvu",),
    ]
    names = ["".join(words) for words in product(*parts)]
    input_dir = append_input_files(
        tmp_path,
        order_detail=[{"sku_name": name} for name in names],
        search_words=[{"word": "zorv"}],
    )
    words = dict(
        sku_word_segmentation(spark, input_dir).select("sku_name", "words").collect()
    )
    assert words[names[0]] == ["山海", "巴布亚新几内亚咖啡豆", "大袋", "zorvu"]


def test_segmentation_precision_and_recall_on_annotated_holdout_names(spark):
    input_dir = data_dir("sf0.1")
    vocabulary = WordList(
        learn_words(
            distinct_product_names(read_input(spark, input_dir, "order_detail"))
        ),
        whole_runs=True,
    )
    annotated_df = spark.read.parquet(f"{input_dir}/name_splits.parquet").dropna()
    num_correct = num_predicted = num_expected = 0
    for row in vocabulary.split(annotated_df, "sku_name", "found").collect():
        predicted, expected = (
            Counter(word for word in words if re.fullmatch("[一-龥]+", word or ""))
            for words in (row.found, row.words)
        )
        num_correct = num_correct + (predicted & expected).total()
        num_predicted = num_predicted + predicted.total()
        num_expected = num_expected + expected.total()
    assert min(num_correct / num_predicted, num_correct / num_expected) > 0.8, (
        num_correct,
        num_predicted,
        num_expected,
    )
