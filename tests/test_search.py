"""Tests for sales search: pagination, demographic breakdowns and custom vocabularies."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan, make_input_df, make_df
from tillflow import layouts
from tillflow.batch.answers import publish_search_answers, score_sales, search_sales
from tillflow.operators.search import rank_hits
from tillflow.operators.vocabulary import WordList
from tillflow.sources.inputs import read_inputs

DAY = date(2024, 1, 1)


@pytest.fixture
def sales(spark, store):
    """Return a store with five phone sales and one pump sale whose name also has the characters for "phone"."""
    buyers = [("M", 25), ("M", 25), ("F", 30), ("F", 19), (None, 0)]
    rows = [(str(8 + n), "小米手机", *buyer, DAY) for n, buyer in enumerate(buyers)] + [
        ("99", "手动打气机", "M", 50, DAY)
    ]
    sales_df = make_df(
        spark,
        "order_detail_id string, sku_name string, user_gender string, user_age int, dt date",
        rows,
    )
    table = layouts.SALE_DETAILS.at(store)
    table.replace(table.read().unionByName(sales_df, allowMissingColumns=True))
    return store


def test_pagination_splits_hits_without_changing_demographics(spark, sales):
    requests = [
        {
            "request_id": page,
            "dt": str(DAY),
            "keyword": "手机小米",
            "startpage": page,
            "page_size": 2,
        }
        for page in range(5)
    ]
    responses = sorted(
        publish_search_answers(
            sales, make_input_df(spark, "search_requests", requests)
        ).collect()
    )
    pages = [
        [sale.order_detail_id for sale in response.sales] for response in responses
    ]
    assert pages == [["10", "11"], ["12", "8"], ["9"], []]
    expected_rates = [
        ("女", 40.0),
        ("男", 40.0),
        ("20岁以下", 40.0),
        ("20-30岁", 40.0),
        ("30岁以上", 20.0),
    ]
    assert all(
        (response.total, response.rate_list) == (5, expected_rates)
        for response in responses
    )
    assert layouts.SEARCH_ANSWERS.at(sales).read().count() == 4
    quarantined_df = layouts.quarantine("search", "search_requests").at(sales).read()
    assert_rows_equal(quarantined_df.select("request_id", "reason"), [(0, "bad_page")])


def test_vocabulary_prevents_matching_non_adjacent_characters(spark, sales):
    vocabulary = WordList(make_df(spark, "word string", [("手机",)]))
    assert search_sales(sales, DAY, "手机", 1, 10).first().total == 6
    assert search_sales(sales, DAY, "手机", 1, 10, vocabulary).first().total == 5


def test_single_search_prunes_partitions_and_matches_batch_search(spark, sales):
    table = layouts.SALE_DETAILS.at(sales)
    next_day_cols = {
        "order_detail_id": F.concat(F.lit("1"), "order_detail_id", F.lit("0")),
        "dt": F.date_add("dt", 1),
    }
    table.upsert(
        table.read().withColumns(
            next_day_cols | {"sku_name": F.lit("小米 Pad 手写笔")}
        ),
        "next_day",
    )
    searches = [
        ("手机", 1, 4),
        ("机 手", 2, 4),
        ("小米", 9, 2),
        ("unheard", 1, 2),
        ("", 1, 2),
    ]
    fields = ("request_id", "dt", "keyword", "startpage", "page_size")
    requests = [
        dict(zip(fields, (n, str(DAY), *search), strict=True))
        for n, search in enumerate(searches)
    ]
    for request_id, *expected in publish_search_answers(
        sales, make_input_df(spark, "search_requests", requests)
    ).collect():
        assert (
            list(search_sales(sales, DAY, *searches[request_id]).first())[1:]
            == expected
        )

    rescored_df = rank_hits(table.read(), "手机", 5).filter(F.col("dt") == DAY)
    assert_rows_equal(
        *[
            df.select("order_detail_id", "score")
            for df in (score_sales(sales, DAY, "手机"), rescored_df)
        ]
    )
    response_df = search_sales(sales, DAY, "手机", 1, 4)
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_final_plan(response_df)
    )
    assert partition_filters and all(
        "2024-01-01" in predicate for predicate in partition_filters
    )
    assert all("dt=2024-01-01" in path for path in response_df.inputFiles())


def test_single_search_rejects_invalid_page(store):
    with pytest.raises(ValueError):
        search_sales(store, DAY, "手机", 0, 10)


@pytest.mark.parametrize("whole_runs", [False, True])
def test_tokenization_is_unchanged_when_vocabulary_exceeds_regex_limit(
    spark, awkward, whole_runs
):
    lines_df, words_df = read_inputs(spark, awkward, "order_detail", "search_words")
    names_df = lines_df.select(F.concat("sku_name", "sku_id", "sku_name").alias("name"))
    assert_rows_equal(
        *[
            WordList(words_df, limit, whole_runs).split(names_df, "name", "tokens")
            for limit in (2, 1000)
        ]
    )
