"""Tests for the Katz backoff model against a textbook reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, collect_sorted_rows
from tillflow.llm import queries
from tillflow.llm.katz import (
    fit_and_score,
    fit_katz,
    good_turing_discounts,
    score_documents,
)
from tillflow.sources import scratch
from tillflow.sources.files import Folder, TemporaryFolder

START = "< s >"
END = "< /s >"
UNKNOWN = "< unknown >"


def tokens(text):
    return (START, *words(ascii_lower(text)), END)


class ReferenceKatz:
    def __init__(self, texts, order, min_count):
        self.order = order
        self.min_count = min_count
        self.followers = defaultdict(Counter)
        for sequence in map(tokens, texts):
            for end in range(1, len(sequence)):
                for start in range(max(end - order + 1, 0), end + 1):
                    self.followers[sequence[start:end]][sequence[end]] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            count_histograms[len(context)].update(counts.values())
        self.discounts = [
            dict(enumerate(good_turing_discounts(histogram, 5), 1))
            for histogram in count_histograms
        ]
        self.distribution = cache(self._distribution)

    def _distribution(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            word: n * discounts.get(n, 1)
            for word, n in counts.items()
            if n >= self.min_count or not context
        }
        total = counts.total() + (sum(discounted_counts.values()) >= counts.total())
        probs = {word: mass / total for word, mass in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in probs) if context else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        probs, backoff = self.distribution(context)
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        sequence = tokens(text)
        counts = self.followers[()]
        contexts = [
            sequence[max(end - self.order + 1, 0) : end]
            for end in range(1, len(sequence))
        ]
        unigram_score = sum(
            math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word in sequence[1:]
        )
        score = sum(map(math.log10, map(self.probability, contexts, sequence[1:])))
        return (
            len(contexts),
            sum(word in counts for word in sequence[1:]),
            counts.total(),
            unigram_score,
            score,
        )


def assert_scores(actual_df, rows, reference):
    expected = collect_sorted_rows(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(actual_df) == [
        (*row[:-2], *(pytest.approx(x, rel=1e-9) for x in row[-2:])) for row in expected
    ]


def corpus(seed, num_docs):
    rng = random.Random(seed)
    return [
        (seed * 1000 + i, generate_text(rng, rng.randrange(60), 900))
        for i in range(num_docs)
    ]


def test_total_discounted_mass_equals_singleton_mass():
    count_histogram = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 62, 6: 45}
    discounts = good_turing_discounts(count_histogram, 5)
    assert discounts[0] == pytest.approx((0.6 - 0.27) / 0.73)
    assert sum(
        count_histogram[r] * r * (1 - factor) for r, factor in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts({2: 7}, 3)
        == good_turing_discounts({1: 1, 2: 9}, 3)
        == [1, 1, 1]
    )


@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (4, 1)])
def test_scores_match_normalised_reference_model(spark, tmp_path, order, min_count):
    duplicates = [(doc_id, "always the same five words") for doc_id in range(70)]
    train_rows = [*corpus(1, 200), *duplicates, *EDGE_CASE_ROWS]
    eval_rows = [*train_rows, *corpus(2, 30), (3, "Unknown W1 " * 20_000)]
    reference = ReferenceKatz([text for _, text in train_rows], order, min_count)
    for context in [
        (),
        (START,),
        ("w1",),
        ("w1", "w2"),
        ("the", "same"),
        ("never", "w1"),
    ]:
        probs = [
            reference.probability(context, word)
            for word in (*reference.followers[()], UNKNOWN)
        ]
        assert min(probs) > 0 and math.fsum(probs) == pytest.approx(1, abs=1e-12)

    model = fit_katz(
        documents(spark, train_rows),
        order,
        min_count=min_count,
        passes=2,
        block_bytes=4000,
    )
    model.write.partitionBy("order").parquet(str(tmp_path / "model"))
    docs = with_conflicting_columns(documents(spark, eval_rows), "score", "key")
    assert_scores(
        score_documents(docs, spark.read.parquet(str(tmp_path / "model")), 2, 4000),
        eval_rows,
        reference,
    )


def test_singleton_ngrams_contribute_to_score(spark):
    rows = [(1, "red green blue"), (2, "blue green red")]
    scores_df = fit_and_score(documents(spark, rows), F.col("doc_id") == 1, passes=1)
    train_score, reordered_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert train_score > reordered_score + 1
    assert_scores(scores_df, rows, ReferenceKatz([rows[0][1]], 3, 1))


@pytest.mark.parametrize("order", [1, 4])
def test_fit_and_score_matches_reference_across_blocks(spark, order):
    train_rows = [
        *corpus(1, 200),
        *[(doc_id, "always the same five words") for doc_id in range(70)],
        *EDGE_CASE_ROWS,
    ]
    rows = [*train_rows, *corpus(50, 30), (50_999, "Unknown W1 " * 2000)]
    is_held_out = F.col("doc_id").between(50_000, 50_999).eqNullSafe(True)
    scores_df = fit_and_score(
        documents(spark, rows), ~is_held_out, order, passes=2, block_bytes=4000
    )
    assert_scores(
        scores_df, rows, ReferenceKatz([text for _, text in train_rows], order, 1)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_fit_and_score_handles_empty_training_set(spark, rows):
    assert_scores(
        fit_and_score(documents(spark, rows), F.lit(False), passes=1),
        rows,
        ReferenceKatz([], 3, 1),
    )


def test_fit_and_score_uses_less_scratch_space_than_ngram_keys(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    scratch_sizes = []
    original_remove = TemporaryFolder.remove
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(3000)}" for _ in range(500)))
        for doc_id in range(400)
    ]
    ngrams = {
        text[start : start + n]
        for text in (tokens(text) for _, text in rows)
        for n in (2, 3)
        for start in range(500)
    }

    def measure_and_remove(folder):
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        original_remove(folder)

    monkeypatch.setattr(TemporaryFolder, "remove", measure_and_remove)
    monkeypatch.setattr(
        scratch, "_shared_root", lambda session: Folder(session, tmp_path)
    )
    assert fit_and_score(documents(spark, rows), F.lit(True), passes=1).count() == len(
        rows
    )
    assert 0 < max(scratch_sizes) < 8 * len(ngrams)


def test_training_and_scoring_handle_empty_input(spark):
    model = fit_katz(documents(spark, []), passes=1)
    assert_scores(
        score_documents(documents(spark, EDGE_CASE_ROWS), model, passes=1),
        EDGE_CASE_ROWS,
        ReferenceKatz([], 3, 2),
    )
    assert score_documents(documents(spark, []), model, passes=1).isEmpty()


def test_query_excludes_held_out_split_from_training(spark):
    rows = sample_rows("documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3, 1
    )
    scores_df = queries.language_model_scores(spark, data_dir("sf0.001"))
    assert {
        row.doc_id for row in scores_df.filter("held_out").collect()
    } == held_out_ids
    assert_scores(scores_df.drop("held_out"), rows, reference)
