"""Keyword search over sale details.

Many sales share a product name, so keywords are matched and scored against distinct names, and
sales are pre-aggregated by name before being joined to the queries. Requests are batched into one
job, and duplicates are computed only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero, percent
from tillflow.functions.people import AGE_BAND_LABELS, age_band, gender_label
from tillflow.functions.times import parse_date, trunc_div
from tillflow.functions.tokens import (
    bm25,
    contains_all_terms,
    inverse_document_frequency,
    tokenize,
)
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import rows_before, with_running_aggregates
from tillflow.operators.sales import SALE_COLUMNS
from tillflow.operators.vocabulary import WordList, with_search_tokens
from tillflow.session import spread
from tillflow.sources.scratch import materialize, materialize_with_metric

# Maximum number of buckets per facet.
FACET_SIZES = {"user_gender": 2, "user_age": 100}

# Spark uses a 32-bit integer for the row count of a top-k.
_MAX_POSITION = 2**31 - 1

_SEARCH_KEYS = ["dt", "terms"]
_DAY_NAME_KEYS = ["dt", "sku_name"]
_PAGE_KEYS = [*_SEARCH_KEYS, "startpage", "page_size"]


def create_request_df(
    spark: SparkSession,
    day: str | None,
    keyword: str,
    page: int = 1,
    page_size: int = 1,
) -> DataFrame:
    """Create a DataFrame containing a single search request."""
    request_df = spark.sql(
        "VALUES (0, CAST(? AS STRING), ?, ?, ?)", [day, keyword, page, page_size]
    )
    return request_df.toDF("request_id", "dt", "keyword", "startpage", "page_size")


def pagination_error() -> Column:
    """Return the error code for an invalid page or page size, or null if both are valid."""
    return F.when(coalesce_zero("startpage") < 1, "bad_page").when(
        coalesce_zero("page_size") < 1, "bad_page_size"
    )


def _parse_search_requests(
    requests: DataFrame, word_list: WordList | None
) -> DataFrame:
    """Parse ``dt`` as a date (null if invalid) and tokenize the keyword into distinct, sorted ``terms``."""
    return with_search_tokens(requests, "keyword", "terms", word_list).withColumns(
        {
            "dt": parse_date(F.col("dt")),
            "terms": F.sort_array(F.array_distinct("terms")),
        }
    )


def _build_name_index(name_counts: DataFrame, word_list: WordList | None) -> DataFrame:
    """Return one row per product name with its ``tokens`` and sale ``count``."""
    names = name_counts.groupBy("sku_name").agg(F.sum("count").alias("count"))
    return with_search_tokens(spread(names), "sku_name", "tokens", word_list)


def _build_postings(index: DataFrame) -> DataFrame:
    return index.withColumn("term", F.explode(F.array_distinct("tokens")))


def _match_names(index: DataFrame, keywords: DataFrame) -> DataFrame:
    """Find names containing all of a keyword's ``terms``, using its single ``term`` to look up candidates."""
    return join_lookup(_build_postings(index), spread(keywords), ["term"]).filter(
        contains_all_terms(F.col("tokens"), F.col("terms"))
    )


def _unscored_matches(index: DataFrame, queries: DataFrame) -> DataFrame:
    keywords = queries.select("terms", F.array_max("terms").alias("term")).distinct()
    return _match_names(index, keywords).select("terms", "sku_name")


def _scored_matches(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Look up matching names by each keyword's rarest term and add a BM25 ``score``, with all sales as the corpus."""
    count = F.col("count").cast("double")
    index, (sale_count, avg_doc_length) = materialize_with_metric(
        index, F.array(F.sum(count), F.sum(count * F.size("tokens")) / F.sum(count))
    )
    query_terms = (
        queries.select("terms").distinct().withColumn("term", F.explode("terms"))
    )
    doc_frequencies = (
        _build_postings(index).groupBy("term").agg(F.sum("count").alias("holding"))
    )
    idf = inverse_document_frequency(F.col("holding"), F.lit(sale_count)).alias(
        "weight"
    )
    keywords = (
        query_terms.join(doc_frequencies, "term")
        .groupBy("terms")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", idf))).alias("weights"),
            F.min(F.struct("holding", "term"))["term"].alias("term"),
        )
    )
    score = bm25(F.col("tokens"), F.col("weights"), F.lit(avg_doc_length))
    return _match_names(index, keywords).select(
        "terms", "sku_name", score.alias("score")
    )


def _join_requested_days(matches: DataFrame, queries: DataFrame) -> DataFrame:
    return join_lookup(matches, queries.select(*_SEARCH_KEYS).distinct(), ["terms"])


def _count_sales_by_facet(sales: DataFrame) -> DataFrame:
    return materialize(sales.groupBy(*_DAY_NAME_KEYS, *FACET_SIZES).count())


def _age_band_rates(hits_by_band: dict[str, Column], total: Column) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("name"),
                percent(coalesce_zero(hits_by_band[band]), total).alias("rate"),
            )
            for band, label in AGE_BAND_LABELS.items()
        ]
    )


def _zero_rates() -> Column:
    return _age_band_rates(dict.fromkeys(AGE_BAND_LABELS, F.lit(0)), F.lit(0))


def _compute_facet_rates(hit_counts: DataFrame) -> DataFrame:
    """Compute ``total`` hits per search, with percentages for the most frequent genders and each age band."""
    gender, hits = F.col("user_gender"), F.col("hits")
    gender_counts = hit_counts.groupBy(*_SEARCH_KEYS, gender).agg(
        F.sum("count").alias("hits"),
        *[
            F.sum(F.when(age_band(F.col("user_age")) == band, F.col("count"))).alias(
                band
            )
            for band in AGE_BAND_LABELS
        ],
    )
    gender_rank = F.row_number().over(
        Window.partitionBy(*_SEARCH_KEYS).orderBy(gender.isNull(), hits.desc(), gender)
    )
    is_top_gender = gender.isNotNull() & (F.col("place") <= FACET_SIZES["user_gender"])
    gender_rates = F.transform(
        F.sort_array(
            F.collect_list(F.when(is_top_gender, F.struct("place", gender, hits)))
        ),
        lambda entry: F.struct(
            gender_label(entry["user_gender"]).alias("name"),
            percent(entry["hits"], F.sum(hits)).alias("rate"),
        ),
    )
    band_rates = _age_band_rates(
        {band: F.sum(band) for band in AGE_BAND_LABELS}, F.sum(hits)
    )
    return (
        gender_counts.withColumn("place", gender_rank)
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.sum(hits).alias("total"),
            F.concat(gender_rates, band_rates).alias("rate_list"),
        )
    )


def _paginate_hits(
    sales: DataFrame, matches: DataFrame, hit_counts: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the ``sales`` on each requested page, ordered by score descending and then by ID.

    Hits with the same score form a tier. Cumulative tier sizes determine which tiers overlap a
    page, so only the sales in those tiers are fetched and sorted.
    """
    tier_keys = [*_SEARCH_KEYS, "score"]
    offset = (F.col("startpage").cast("long") - 1) * F.col("page_size")
    page_end = offset + F.col("page_size")
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*_SEARCH_KEYS).orderBy(F.desc("score"))
    )
    page_tiers = materialize(
        hit_counts.groupBy(*tier_keys)
        .agg(F.sum("count").alias("size"))
        .withColumn("ahead", cumulative_size - F.col("size"))
        .join(queries.select(*_PAGE_KEYS).distinct(), _SEARCH_KEYS)
        .filter((F.col("ahead") < page_end) & (F.col("ahead") + F.col("size") > offset))
    )
    sale_records = sales.select(
        *_DAY_NAME_KEYS, "order_detail_id", F.struct(*SALE_COLUMNS).alias("sale")
    )
    candidates = join_lookup(
        sale_records, matches.join(page_tiers, tier_keys, "left_semi"), _DAY_NAME_KEYS
    ).drop("sku_name")
    position = (F.col("ahead") + F.col("in_tier")).alias("place")
    return (
        join_lookup(
            with_running_aggregates(
                candidates, tier_keys, ["order_detail_id"], in_tier=rows_before()
            ),
            page_tiers,
            tier_keys,
        )
        .filter((position >= offset) & (position < page_end))
        .groupBy(*_PAGE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(position, "sale")))["sale"].alias(
                "sales"
            )
        )
    )


def run_searches(
    sales: DataFrame,
    requests: DataFrame,
    word_list: WordList | None = None,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Return ``total`` hits, ``rate_list`` and a page of ``sales`` for each request with no ``pagination_error``.

    A hit is a sale on the requested day whose product name contains every keyword token. If ``sales``
    is pre-filtered to the requested days, pass all sales as the ``corpus`` used for term weighting.
    """
    queries = _parse_search_requests(
        requests.filter(pagination_error().isNull()), word_list
    )
    facet_counts = _count_sales_by_facet(sales)
    index = _build_name_index(
        facet_counts if corpus is None else corpus.groupBy("sku_name").count(),
        word_list,
    )
    matches = materialize(
        _join_requested_days(_scored_matches(index, queries), queries)
    )
    hit_counts = join_lookup(facet_counts, matches, _DAY_NAME_KEYS)
    return (
        queries.join(_compute_facet_rates(hit_counts), _SEARCH_KEYS, "left")
        .join(_paginate_hits(sales, matches, hit_counts, queries), _PAGE_KEYS, "left")
        .select(
            "request_id",
            coalesce_zero("total").alias("total"),
            F.coalesce("rate_list", _zero_rates()).alias("rate_list"),
            F.coalesce("sales", F.array()).alias("sales"),
        )
    )


def _bm25_score(token_counts: DataFrame, terms: list[str]) -> Column:
    """Compute the BM25 score of ``sku_tokens`` from precomputed per-term counts and corpus totals."""
    token = F.col("token")
    term_stats = (
        token_counts.filter(token.isin(terms) | token.isNull())
        .groupBy(token)
        .sum("sales", "occurrences")
    )
    stats_by_term = {term: stats for term, *stats in term_stats.collect()}
    sale_count, total_tokens = stats_by_term.pop(None, (0, 0))
    if not stats_by_term:
        return F.lit(0.0)
    weights = [
        F.struct(
            F.lit(term).alias("term"),
            inverse_document_frequency(F.lit(doc_frequency), F.lit(sale_count)).alias(
                "weight"
            ),
        )
        for term, (doc_frequency, _) in sorted(stats_by_term.items())
    ]
    return bm25(
        F.col("sku_tokens"), F.array(*weights), F.lit(total_tokens / sale_count)
    )


def find_scored_hits(
    sales: DataFrame, token_counts: DataFrame, keyword: str
) -> DataFrame:
    """Return sales whose stored ``sku_tokens`` contain every keyword token, scored against all days' sales."""
    spark = sales.sparkSession
    terms = (
        create_request_df(spark, None, keyword)
        .select(F.array_distinct(tokenize(F.col("keyword"))))
        .collect()[0][0]
    )
    is_hit = contains_all_terms(F.col("sku_tokens"), F.lit(terms).cast("array<string>"))
    return sales.filter(is_hit).withColumn("score", _bm25_score(token_counts, terms))


def build_response_from_hits(hits: DataFrame, page: int, page_size: int) -> DataFrame:
    """Build one ``run_searches`` row from ``find_scored_hits`` output. Paginates with a top-k, not a full sort."""
    placeholder_keys = dict.fromkeys(_SEARCH_KEYS, F.lit(0))
    facet_rates = _compute_facet_rates(
        hits.groupBy(*FACET_SIZES).count().coalesce(1).withColumns(placeholder_keys)
    )
    offset = min((page - 1) * page_size, _MAX_POSITION)
    limit = min(page_size, _MAX_POSITION - offset)
    page_hits = (
        hits.orderBy(F.desc("score"), "order_detail_id").offset(offset).limit(limit)
    )
    entries = page_hits.select(
        F.struct(-F.col("score"), F.struct(*SALE_COLUMNS).alias("sale")).alias("entry")
    )
    return facet_rates.unionByName(entries, allowMissingColumns=True).agg(
        F.lit(0).alias("request_id"),
        coalesce_zero(F.max("total")).alias("total"),
        F.coalesce(F.max("rate_list"), _zero_rates()).alias("rate_list"),
        F.sort_array(F.collect_list("entry"))["sale"].alias("sales"),
    )


def responses_to_json(responses: DataFrame) -> DataFrame:
    """Serialize each response as a JSON object in the ``value`` column."""
    payload = F.struct(
        "request_id",
        "total",
        F.col("rate_list").alias("rateList"),
        F.col("sales").alias("saleList"),
    )
    return responses.select(
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value")
    )


def compute_facets(
    sales: DataFrame, requests: DataFrame, word_list: WordList | None = None
) -> DataFrame:
    """Count each request's hits by buyer gender and by exact age, keeping the top buckets of each facet."""
    queries = _parse_search_requests(requests, word_list)
    facet_counts = _count_sales_by_facet(sales)
    matches = _join_requested_days(
        _unscored_matches(_build_name_index(facet_counts, word_list), queries), queries
    )
    hit_counts = join_lookup(facet_counts, matches, _DAY_NAME_KEYS)
    is_gender = F.col("facet") == "user_gender"
    bucket = F.coalesce("user_gender", F.col("user_age").cast("string"))
    facet_window = Window.partitionBy(*_SEARCH_KEYS, "facet")
    top_buckets = (
        hit_counts.groupingSets(
            [[*_SEARCH_KEYS, name] for name in FACET_SIZES], *_SEARCH_KEYS, *FACET_SIZES
        )
        .agg(
            F.when(F.grouping("user_gender") == 0, "user_gender")
            .otherwise("user_age")
            .alias("facet"),
            F.sum("count").alias("hits"),
        )
        .withColumns(
            {
                "bucket": bucket,
                "pos": F.row_number().over(
                    facet_window.orderBy(bucket.isNull(), F.desc("hits"), *FACET_SIZES)
                ),
                "total": F.sum("hits").over(facet_window),
            }
        )
        .filter(F.col("bucket").isNotNull())
        .filter(
            F.col("pos")
            <= F.when(is_gender, FACET_SIZES["user_gender"]).otherwise(
                FACET_SIZES["user_age"]
            )
        )
    )
    return queries.join(top_buckets, _SEARCH_KEYS).select(
        "request_id", "facet", "bucket", "hits", "pos", "total"
    )


def rank_hits(
    sales: DataFrame, keyword: str, page_size: int, word_list: WordList | None = None
) -> DataFrame:
    """Return a keyword's hits across all days, each with its score and its rank and page within the day."""
    sales = materialize(sales.select("order_detail_id", *_DAY_NAME_KEYS))
    queries = _parse_search_requests(
        create_request_df(sales.sparkSession, None, keyword), word_list
    )
    scores = _scored_matches(
        _build_name_index(sales.groupBy("sku_name").count(), word_list), queries
    ).select("sku_name", "score")
    hits = join_lookup(sales, scores, ["sku_name"]).withColumn(
        "distance", -F.col("score")
    )
    row_index = F.col("ahead")
    return with_running_aggregates(
        hits, ["dt"], ["distance", "order_detail_id"], ahead=rows_before()
    ).select(
        "order_detail_id",
        *_DAY_NAME_KEYS,
        "score",
        (row_index + 1).alias("pos"),
        (trunc_div(row_index, page_size) + 1).alias("page"),
    )


def age_band_shares(sales: DataFrame, keyword: str) -> DataFrame:
    """Compute a keyword's hits per day and age band as a percentage of the day's hits.

    ``legacy_pct`` reproduces the legacy dashboard, which counted each distinct age only once.
    """
    is_hit = contains_all_terms(tokenize(F.col("sku_name")), tokenize(F.lit(keyword)))
    hits, total = F.col("hits"), F.sum("hits")

    def build_band_stats(band: str) -> Column:
        band_hits = F.when((age_band(F.col("user_age")) == band) & (hits > 0), hits)
        return F.struct(
            F.lit(band).alias("band"),
            total.alias("total"),
            coalesce_zero(F.sum(band_hits)).alias("hits"),
            percent(coalesce_zero(F.sum(band_hits)), total).alias("pct"),
            percent(F.count(band_hits), total).alias("legacy_pct"),
        )

    return (
        sales.groupBy("dt", "user_age")
        .agg(F.count_if(is_hit).alias("hits"))
        .groupBy("dt")
        .agg(F.array(*map(build_band_stats, AGE_BAND_LABELS)).alias("bands"))
        .select("dt", F.inline("bands"))
    )


def compare_tokenizers(
    indexed_sales: DataFrame, requests: DataFrame, word_list: WordList
) -> DataFrame:
    """Compare each request's hit counts using plain tokens and the stored, dictionary-based ``sku_tokens``."""
    name_counts = materialize(
        indexed_sales.groupBy(*_DAY_NAME_KEYS, "sku_tokens").count()
    )
    stored_index = name_counts.select(
        "sku_name", F.col("sku_tokens").alias("tokens")
    ).distinct()

    def find_matching_names(
        flag_col: str, index: DataFrame, queries: DataFrame
    ) -> DataFrame:
        matches = join_lookup(_unscored_matches(index, queries), queries, ["terms"])
        return matches.select(
            "request_id", *_DAY_NAME_KEYS, F.lit(True).alias(flag_col)
        )

    plain_matches = find_matching_names(
        "plain",
        _build_name_index(name_counts, None),
        _parse_search_requests(requests, None),
    )
    dict_matches = find_matching_names(
        "listed", stored_index, _parse_search_requests(requests, word_list)
    )
    all_matches = plain_matches.join(
        dict_matches, ["request_id", *_DAY_NAME_KEYS], "full"
    )
    metric_conditions = {
        "plain_hits": F.col("plain"),
        "dict_hits": F.col("listed"),
        "lost": F.col("listed").isNull(),
        "gained": F.col("plain").isNull(),
    }
    metrics = (
        join_lookup(name_counts, all_matches, _DAY_NAME_KEYS)
        .groupBy("request_id")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    return (
        requests.select("request_id")
        .join(metrics, "request_id", "left")
        .fillna(0, list(metric_conditions))
    )
