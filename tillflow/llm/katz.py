"""A Katz backoff language model (Katz, 1987), trained on a corpus and used to score documents.

The model is a table (order, key, count, probability, backoff), partitioned by order and keyed as in
``ngrams``. Persist it with ``partitionBy("order")``. The probability of an n-gram in the model is its
Good-Turing discounted count divided by its context's count. Any other n-gram gets its context's ``backoff``
weight times the probability of its suffix. The weights normalise each context's probabilities to sum to
exactly one over the vocabulary plus a single unknown token for all out-of-vocabulary words.

The model grows with the corpus and is never collected or broadcast; see ``blocks``. When training and scoring
use the same corpus, the same values are stored per block, without keys; see ``block_model``.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm import block_model
from tillflow.llm.blocks import (
    BLOCK_BYTES,
    BlockStore,
    pack_column,
    build_shard_payloads,
    rebatch,
    sort_hashes,
    is_run_start,
    unpack_all,
    unpack_column,
)
from tillflow.llm.ngrams import (
    START,
    UNKNOWN,
    count_ngrams,
    ngram_keys,
    shard_of,
    suffix_key,
    build_token_blocks,
)
from tillflow.llm.text import lengths_to_offsets
from tillflow.session import session_settings
from tillflow.sources.scratch import (
    bucket_count,
    materialize,
    materialize_bucketed,
    release,
    minimize_disk_usage,
)

ORDER = 3
DISCOUNT_THRESHOLD = 5
MIN_COUNT = 1
PASSES = 4

# Lets AQE use a shuffled hash join instead of a sort-merge join when every partition is small.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_VALUE_DTYPES = {"count": np.int64, "probability": np.float64, "backoff": np.float64}
_ENTRY_SCHEMA = (
    "shard long, keys binary, count binary, probability binary, backoff binary"
)
_RESPONSE_SCHEMA = "block long, shard long, listed binary, count binary, probability binary, backoff binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)


def good_turing_discounts(
    count_of_counts: Mapping[int, int], discount_threshold: int
) -> list[float]:
    """Return the discount factors for counts 1 to ``discount_threshold``, given how many n-grams have each count.

    A count is left undiscounted if ``count_of_counts`` is too irregular to give a factor between 0 and 1.
    """
    counts = range(1, discount_threshold + 1)
    correction = (
        (discount_threshold + 1)
        * count_of_counts.get(discount_threshold + 1, 0)
        / count_of_counts[1]
        if count_of_counts.get(1)
        else 1
    )
    if correction >= 1:
        return [1.0 for _ in counts]
    ratios = [
        (
            (r + 1) * count_of_counts.get(r + 1, 0) / (r * count_of_counts[r])
            if count_of_counts.get(r)
            else 1
        )
        for r in counts
    ]
    factors = [(ratio - correction) / (1 - correction) for ratio in ratios]
    return [factor if 0 < factor < 1 else 1.0 for factor in factors]


def _discounted_count(discounts: list[float]) -> Column:
    is_low_count = F.col("count").between(1, len(discounts))
    return F.col("count") * F.when(
        is_low_count, F.lit(discounts)[F.col("count").cast("int") - 1]
    ).otherwise(1.0)


def _context_denominator(count: Column, discounted_sum: Column) -> Column:
    """Return the denominator for a context's discounted counts, adding one to reserve mass if none was discounted."""
    return F.when(discounted_sum < count, count).otherwise(count + 1)


def _estimate_unigrams(counts: DataFrame, discounted: Column) -> DataFrame:
    discounted_sum = F.coalesce(F.sum(discounted), F.lit(0.0))
    total, discounted_sum = (
        counts.filter(F.col("key") != START)
        .agg(
            _context_denominator(F.zeroifnull(F.sum("count")), discounted_sum),
            discounted_sum,
        )
        .first()
    )
    probability = F.when(F.col("key") != START, discounted / total).otherwise(0.0)
    unknown_entry = pa.table(
        {
            "key": [UNKNOWN],
            "count": [0],
            "probability": [(total - discounted_sum) / total],
        }
    )
    return counts.select("key", "count", probability.alias("probability")).unionByName(
        counts.sparkSession.createDataFrame(unknown_entry)
    )


def _with_backoff_weights(
    lower_order: DataFrame, ngrams: DataFrame, order: int
) -> DataFrame:
    """Add ``total`` and ``backoff`` to ``lower_order``, the n-grams one token shorter than the discounted ``ngrams``."""
    context_sums = (
        ngrams.select(
            "context",
            "discounted",
            suffix_key(F.col("key"), F.col("context"), order).alias("key"),
        )
        .join(lower_order.select("key", "probability"), "key")
        .groupBy(F.col("context").alias("key"))
        .agg(
            F.sum("discounted").alias("spent"),
            F.sum("probability").alias("spent_below"),
        )
    )
    total = _context_denominator(F.col("count"), F.col("spent"))
    backoff = (total - F.col("spent")) / total / (1 - F.col("spent_below"))
    return lower_order.join(context_sums, "key", "left").select(
        *lower_order.columns,
        F.coalesce(backoff, F.lit(1.0)).alias("backoff"),
        total.alias("total")
    )


def _estimate_ngram_tables(
    counts: DataFrame, order: int, discount_threshold: int
) -> list[DataFrame]:
    """Materialize one table per order. The joins read directly from tables, so Spark can split skewed join keys."""
    low_counts = counts.filter(
        (F.col("count") <= discount_threshold + 1) & ~F.col("key").eqNullSafe(START)
    )
    count_of_counts = (
        low_counts.groupBy("order", "count")
        .agg(F.sum(F.coalesce("tally", F.lit(1))))
        .collect()
    )

    def discount_counts(n: int) -> Column:
        return _discounted_count(
            good_turing_discounts(
                {r: n_r for row_order, r, n_r in count_of_counts if row_order == n},
                discount_threshold,
            )
        )

    tables = []
    current_table = materialize(
        _estimate_unigrams(counts.filter(F.col("order") == 1), discount_counts(1))
    )
    for n in range(2, order + 1):
        ngrams = counts.filter(
            (F.col("order") == n) & F.col("key").isNotNull()
        ).withColumn("discounted", discount_counts(n))
        tables.append(materialize(_with_backoff_weights(current_table, ngrams, n)))
        release(current_table)
        probability = F.col("discounted") / F.col("total")
        totals = tables[-1].select(F.col("key").alias("context"), "total").dropna()
        current_table = materialize(
            ngrams.join(totals, "context").select(
                "key", "count", probability.alias("probability")
            )
        )
    return [*tables, current_table]


def _fit(
    blocks: BlockStore, order: int, discount_threshold: int, min_count: int, passes: int
) -> list[DataFrame]:
    counts = [
        materialize(count_ngrams(blocks, order, min_count, (n, passes)), "order")
        for n in range(passes)
    ]
    with session_settings(counts[0].sparkSession, _HASH_JOIN_CONF):
        tables = _estimate_ngram_tables(
            reduce(DataFrame.unionByName, counts), order, discount_threshold
        )
    release(*counts)
    return tables


def _union_model_tables(tables: list[DataFrame]) -> DataFrame:
    *lower_orders, highest_order = tables
    aligned_tables = [
        *(table.drop("total") for table in lower_orders),
        highest_order.withColumn("backoff", F.lit(1.0)),
    ]
    return reduce(
        DataFrame.unionByName,
        [
            table.withColumn("order", F.lit(n))
            for n, table in enumerate(aligned_tables, 1)
        ],
    )


def fit_katz(
    docs: DataFrame,
    order: int = ORDER,
    discount_threshold: int = DISCOUNT_THRESHOLD,
    min_count: int = MIN_COUNT,
    passes: int = PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on all tokens of all rows (doc_id, text). Null text counts as empty; rows are not deduplicated.

    Counts above ``discount_threshold`` are not discounted. By default the model keeps every n-gram. With a higher
    ``min_count``, rarer n-grams of two or more tokens are pruned: they still contribute to discounts and contexts,
    but get their probability through backoff. Counting is split into sequential ``passes``,
    which reduces peak shuffle disk usage without changing the model.
    """
    with minimize_disk_usage(docs.sparkSession):
        blocks = build_token_blocks(docs, block_bytes)
        tables = _fit(blocks, order, discount_threshold, min_count, passes)
        blocks.release()
    return _union_model_tables(tables)


def _shard_model(model: DataFrame, shards: int) -> DataFrame:
    """Pack the model's entries into payloads and materialize them, bucketed by the shard that owns their keys."""

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in rebatch(batches, 4 * BLOCK_BYTES):
            keys, sort_indices = sort_hashes(entries["key"].to_numpy().view(np.uint64))
            values = {
                name: entries[name].to_numpy()[sort_indices] for name in _VALUE_DTYPES
            }
            yield from build_shard_payloads(
                shard_of(keys, shards), keys=keys, **values
            ).to_batches()

    # Scoring needs counts only for unigrams.
    scoring_model = model.withColumn(
        "count", F.when(F.col("order") == 1, F.col("count")).otherwise(0)
    )
    payloads = scoring_model.select("key", *_VALUE_DTYPES).mapInArrow(
        shard_batches, _ENTRY_SCHEMA
    )
    return materialize_bucketed(
        payloads.repartition(bucket_count(model.sparkSession), "shard"), "shard"
    )


def _build_lookup_requests(block: pa.RecordBatch, order: int, shards: int) -> pa.Table:
    sorted_keys = np.sort(ngram_keys(block, order)[0], axis=None)
    distinct_keys = sorted_keys[is_run_start(sorted_keys)]
    return build_shard_payloads(shard_of(distinct_keys, shards), keys=distinct_keys)


def _answer(entries: pa.Table, asks: pa.Table) -> pa.Table:
    """For each lookup request, return a mask of the keys found in the model, and their entries."""
    keys, sort_indices = sort_hashes(unpack_all(entries["keys"], np.uint64))
    requested_keys, request_offsets = unpack_column(asks["keys"], np.uint64)
    positions = np.searchsorted(keys, requested_keys)
    is_found = (
        keys.take(positions, mode="clip") == requested_keys
        if len(keys)
        else np.zeros(len(requested_keys), np.bool_)
    )
    row_indices = sort_indices[positions[is_found]]
    row_offsets = lengths_to_offsets(is_found)[request_offsets]
    values = {
        name: pack_column(unpack_all(entries[name], dtype)[row_indices], row_offsets)
        for name, dtype in _VALUE_DTYPES.items()
    }
    found_masks = pack_column(is_found, request_offsets)
    return pa.table(
        {"block": asks["block"], "shard": asks["shard"], "listed": found_masks} | values
    )


def _score_block(
    block: pa.RecordBatch, answers: pa.Table, order: int, unknown: float
) -> pa.Table:
    keys, starts = ngram_keys(block, order)
    sorted_keys, sort_indices = sort_hashes(keys.ravel())
    answers = answers.sort_by("shard")
    is_found = unpack_all(answers["listed"], np.bool_)
    # Index 0 is the sentinel for n-grams that are not in the model.
    entry_indices = np.empty(keys.shape, np.int32)
    entry_indices.ravel()[sort_indices] = (
        np.cumsum(is_found, dtype=np.int32) * is_found
    )[np.cumsum(is_run_start(sorted_keys)) - 1]
    counts = np.append(0, unpack_all(answers["count"], np.int64))
    probabilities = np.append(0.0, unpack_all(answers["probability"], np.float64))
    backoffs = np.append(1.0, unpack_all(answers["backoff"], np.float64))

    def compute_probabilities(n: int) -> np.ndarray:
        """Return each token's probability, conditioned on the previous n - 1 tokens."""
        backed_off = (
            np.roll(backoffs[entry_indices[n - 2]], 1) * compute_probabilities(n - 1)
            if n > 1
            else unknown
        )
        return np.where(
            entry_indices[n - 1] > 0, probabilities[entry_indices[n - 1]], backed_off
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts - np.arange(len(starts)))

    token_probabilities = np.delete(compute_probabilities(order), starts)
    token_counts = np.delete(counts[entry_indices[0]], starts)
    return pa.table(
        {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": sum_by_document(np.ones_like(token_counts)),
            "n_known": sum_by_document(np.sign(token_counts)),
            "log_counts": sum_by_document(np.log10(token_counts + 1)),
            "score": sum_by_document(np.log10(token_probabilities)),
        }
    )


def _with_base_score(
    scores: DataFrame, train_tokens: int, vocab_size: int
) -> DataFrame:
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocab_size + 1))
        ).alias("base_score"),
        "score",
    )


def _score_blocks(
    blocks: BlockStore, model: DataFrame, passes: int, block_bytes: int
) -> DataFrame:
    """Score the documents in ``blocks``."""
    order, entry_count = model.agg(F.max("order"), F.count("*")).first()
    is_token = ~F.col("key").isin(START, UNKNOWN)
    unigram_aggs = [
        F.sum(F.when(is_token, F.col("count")).otherwise(0)),
        F.count_if(is_token),
        F.max(F.when(F.col("key") == UNKNOWN, F.col("probability"))),
    ]
    train_tokens, vocab_size, unknown_probability = (
        model.filter(F.col("order") == 1).agg(*unigram_aggs).first()
    )
    # Use enough shards to bound both the entries per shard and the keys requested from it in one pass.
    shards = max(entry_count * 8 // block_bytes, blocks.count // passes) + 1
    entries = _shard_model(model, shards)

    def score_pass(split: tuple[int, int]) -> DataFrame:
        requests = blocks.map(
            partial(_build_lookup_requests, order=order, shards=shards),
            "shard long, keys binary",
            split,
        )
        responses = (
            entries.groupBy("shard")
            .cogroup(requests.groupBy("shard"))
            .applyInArrow(_answer, _RESPONSE_SCHEMA)
        )
        return blocks.map_with(
            responses,
            partial(_score_block, order=order, unknown=unknown_probability),
            _SCORE_SCHEMA,
            split,
        )

    scores = [materialize(score_pass((n, passes))) for n in range(passes)]
    blocks.release()
    release(entries)
    return _with_base_score(
        reduce(DataFrame.unionByName, scores), train_tokens, vocab_size
    )


def score_documents(
    docs: DataFrame,
    model: DataFrame,
    passes: int = PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the model's log10 probability of the full text of each row (doc_id, text), as ``score``.

    Also returns ``n_tokens``, the in-vocabulary count ``n_known``, the model's ``train_tokens``, and
    ``base_score``, an add-one smoothed unigram baseline. Null or empty text is scored as just the end marker.
    A model trained on no rows has an empty vocabulary and scores 0. Duplicate rows and null ids each produce
    an output row; other columns are ignored. Scoring is split into ``passes`` to reduce disk usage.
    """
    with minimize_disk_usage(docs.sparkSession):
        return _score_blocks(
            build_token_blocks(docs, block_bytes), model, passes, block_bytes
        )


def _together(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _aggregate_block_counts(asks: DataFrame) -> DataFrame:
    """Sum the per-block counts and materialize the response to each request."""
    responses = asks.groupBy("order", "shard").applyInArrow(
        lambda rows: block_model.serve_count_requests(rows, DISCOUNT_THRESHOLD + 1),
        block_model.COUNT_RESPONSE_SCHEMA,
    )
    return materialize(responses)


def _compute_model_constants(
    counts: DataFrame, order: int
) -> tuple[block_model.ModelConstants, int, int]:
    """Return the model-wide constants, the number of training tokens and the vocabulary size."""
    exploded = counts.select(
        "order", "occurrences", F.posexplode("tallies").alias("count", "tally")
    )
    sums = (
        exploded.filter(F.col("count") > 0)
        .groupBy("order", "count")
        .sum("tally", "occurrences")
        .collect()
    )
    count_of_counts = [
        {r: n_r for row_order, r, n_r, _ in sums if row_order == n}
        for n in range(1, order + 1)
    ]
    train_tokens = sum(
        occurrences for row_order, r, _, occurrences in sums if row_order == r == 1
    )
    discounts = [
        good_turing_discounts(histogram, DISCOUNT_THRESHOLD)
        for histogram in count_of_counts
    ]
    reserved_mass = sum(
        count_of_counts[0].get(r, 0) * r * (1 - factor)
        for r, factor in enumerate(discounts[0], 1)
    )
    total = train_tokens + (reserved_mass == 0)
    return (
        block_model.ModelConstants(
            discounts, total, (total - train_tokens + reserved_mass) / total
        ),
        train_tokens,
        sum(count_of_counts[0].values()),
    )


def fit_and_score(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    passes: int = PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``training`` is true, then score all rows as ``score_documents`` does.

    The model matches ``fit_katz`` without pruning. The texts are read only once and the model's keys
    are never stored, so this uses a fraction of the disk space.
    """
    with minimize_disk_usage(docs.sparkSession):
        blocks = build_token_blocks(docs, block_bytes, training)
        shards = blocks.count // passes + 1
        splits = [(n, passes) for n in range(passes) if order > 1]
        unigram_counts = _aggregate_block_counts(
            blocks.map(
                partial(block_model.ask_word_counts, shards=shards),
                block_model.COUNT_REQUEST_SCHEMA,
            )
        )
        tables_by_split = {}
        for split in splits:
            build_requests = partial(
                block_model.ask_ngram_counts, order=order, share=split, shards=shards
            )
            tables_by_split[split] = [
                _aggregate_block_counts(
                    blocks.map(build_requests, block_model.COUNT_REQUEST_SCHEMA)
                )
            ]
        counts = _together(chain([unigram_counts], *tables_by_split.values()))
        constants, train_tokens, vocab_size = _compute_model_constants(counts, order)

        def compute_backoff_weights(
            n: int, selected_splits: list[tuple[int, int]], partial_model: DataFrame
        ) -> DataFrame:
            build_requests = partial(
                block_model.ask_contexts,
                order=n,
                shares=selected_splits,
                shards=shards,
                constants=constants,
            )
            is_in_splits = (F.col("order") == 1) | F.col("share").isin(
                [index for index, _ in selected_splits]
            )
            requests = blocks.map_with(
                partial_model.filter(is_in_splits & (F.col("order") <= n)),
                build_requests,
                block_model.CONTEXT_REQUEST_SCHEMA,
            )
            return materialize(
                requests.groupBy("shard").applyInArrow(
                    block_model.answer_contexts, block_model.CONTEXT_RESPONSE_SCHEMA
                )
            )

        # Bigram contexts are unigrams, which are few enough to process in one pass.
        shared_tables = (
            [unigram_counts, compute_backoff_weights(2, splits, counts)]
            if splits
            else [unigram_counts]
        )
        for split, n in product(splits, range(3, order + 1)):
            tables_by_split[split].append(
                compute_backoff_weights(
                    n, [split], _together([*shared_tables, *tables_by_split[split]])
                )
            )
        model_tables = [*shared_tables, *chain(*tables_by_split.values())]
        evaluate = partial(
            block_model.evaluate, order=order, shares=passes, constants=constants
        )
        scores = materialize(
            blocks.map_with(_together(model_tables), evaluate, _SCORE_SCHEMA)
        )
        blocks.release()
        release(*model_tables)
    return _with_base_score(scores, train_tokens, vocab_size)
