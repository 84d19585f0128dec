"""Sales search and search vocabulary queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.batch.answers import publish_search_answers
from tillflow.batch.backfill import reindex_sales
from tillflow.operators import search, vocabulary
from tillflow.operators.vocabulary import WordList
from tillflow.plans.common import (
    create_backfilled_sale_store,
    load_sales,
    load_sales_with_buyers,
)
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import new_scratch_folder

DEFAULT_KEYWORD = "手机 5G"


def _read_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.distinct_product_names(
        read_input(spark, data_dir, "order_detail")
    )


def sale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, buyer gender and age shares, and requested page of sale IDs for each search request."""
    requests = read_input(spark, data_dir, "search_requests")
    responses = publish_search_answers(
        create_backfilled_sale_store(spark, data_dir), requests
    )
    return responses.select(
        "request_id",
        "total",
        "rate_list",
        F.col("sales.order_detail_id").alias("sale_ids"),
    )


def search_relevance(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    page_size: int = 5,
) -> DataFrame:
    """Score a keyword's hits by relevance and paginate them per day."""
    return search.rank_hits(load_sales(spark, data_dir), keyword, page_size)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search request's hits by buyer gender and age."""
    return search.compute_facets(
        load_sales_with_buyers(spark, data_dir),
        read_input(spark, data_dir, "search_requests"),
    )


def search_age_bands(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Break down a keyword's daily hits by buyer age band."""
    return search.age_band_shares(load_sales_with_buyers(spark, data_dir), keyword)


def sku_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each product name with and without the custom dictionary."""
    tokenized_names = vocabulary.with_search_tokens(
        _read_product_names(spark, data_dir), "sku_name", "tokens"
    )
    return WordList(read_input(spark, data_dir, "search_words")).split(
        tokenized_names, "sku_name", "dict_tokens"
    )


def search_dictionary_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search request's hits before and after reindexing sales with the custom dictionary."""
    dictionary = WordList(read_input(spark, data_dir, "search_words"))
    indexed_sales = reindex_sales(
        new_scratch_folder(spark, "sale_tokens"),
        load_sales(spark, data_dir),
        dictionary,
    )
    return search.compare_tokenizers(
        indexed_sales, read_input(spark, data_dir, "search_requests"), dictionary
    )


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent, high-cohesion n-grams in product names as candidates for the custom dictionary."""
    return vocabulary.find_word_candidates(
        _read_product_names(spark, data_dir),
        read_input(spark, data_dir, "search_words"),
    )


def sku_word_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each product name into ``words`` using the custom dictionary plus words learned from all names.

    ``learned_words`` holds the words that the custom dictionary alone would not produce. Latin words are not split.
    """
    product_names = _read_product_names(spark, data_dir)
    custom_words = read_input(spark, data_dir, "search_words")
    learned_words_table = layouts.LEARNED_WORDS.at(
        new_scratch_folder(spark, "learned_words")
    )
    learned_words_table.replace(vocabulary.learn_words(product_names))
    custom_segmentation = WordList(custom_words, whole_runs=True).split(
        product_names, "sku_name", "custom_words"
    )
    combined_dictionary = WordList(
        custom_words.union(learned_words_table.read().select("word")), whole_runs=True
    )
    combined_segmentation = combined_dictionary.split(
        custom_segmentation, "sku_name", "words"
    )
    return combined_segmentation.select(
        "sku_name",
        "words",
        F.array_except("words", "custom_words").alias("learned_words"),
    )
