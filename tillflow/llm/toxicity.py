"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

L1 regularization keeps the weights sparse and the hash space bounds the model size, so the model
is broadcast and a corpus is scored in a single pass without a shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillflow.llm.blocks import compress_array, is_run_start, decompress_array
from tillflow.llm.ftrl import Example, Ftrl, logistic
from tillflow.llm.text import null_to_empty
from tillflow.sources.scratch import materialize, release, minimize_disk_usage

THRESHOLD = 0.5

# Unigrams and word pairs use separate hash spaces so the far more numerous pairs cannot collide with unigrams.
_HASH_BITS = 20
_BIAS_INDEX = 2 << _HASH_BITS
FEATURE_COUNT = _BIAS_INDEX + 1
# Distance 1 produces bigrams; distance 2 produces skip-grams.
_PAIR_DISTANCES = (1, 2)
_WORD_VALUE = 1.0
_PAIR_VALUE = 0.25
_BIAS_VALUE = 3.0

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_DEFAULT_LEARNER = Ftrl()


def _buckets(hashes: np.ndarray) -> np.ndarray:
    sorted_buckets = np.sort((hashes >> (64 - _HASH_BITS)).astype(np.int32))
    return sorted_buckets[is_run_start(sorted_buckets)]


def extract_text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of the full text and their values, ignoring case and punctuation."""
    terms = text.lower().encode().translate(_PUNCTUATION_AS_SPACE).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))
    pair_hashes = [
        ((hashes[:-offset] >> offset) + hashes[offset:]) * _ODD_MULTIPLIER
        for offset in _PAIR_DISTANCES
    ]
    word_indices = _buckets(hashes)
    pair_indices = _buckets(np.concatenate(pair_hashes)) + (1 << _HASH_BITS)
    values = np.float32([_WORD_VALUE, _PAIR_VALUE, _BIAS_VALUE]).repeat(
        [len(word_indices), len(pair_indices), 1]
    )
    return np.concatenate([word_indices, pair_indices, [_BIAS_INDEX]]), values


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the nonzero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a (feature, weight) DataFrame for storage."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "ToxicityModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        table = df.toArrow()
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).cast("int").alias("label"))
        .dropna()
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    ).join(sample, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _run_epoch(
    examples: DataFrame, state: np.ndarray, learner: Ftrl, epoch: int, num_tasks: int
) -> np.ndarray:
    """Train on each partition independently and average the resulting states (iterative parameter mixing)."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["text"], batch["label"], strict=True)
        )
        new_state = learner.learn(
            broadcast_state.value,
            (
                Example(*extract_text_features(text.as_py()), y.as_py())
                for text, y in rows
            ),
        )
        yield pa.record_batch({"state": [compress_array(new_state)]})

    id_hash = F.xxhash64("doc_id", F.lit(epoch))
    shuffled = examples.repartitionById(
        num_tasks, F.pmod(id_hash, num_tasks).cast("int")
    ).sortWithinPartitions(id_hash)
    # Safe to collect: one row per task, with its size bounded by the hash space.
    task_states = shuffled.mapInArrow(train_partition, "state binary").toArrow()[
        "state"
    ]
    broadcast_state.destroy()
    if not len(task_states):
        return state
    return sum(decompress_array(blob, np.float32) for blob in task_states).reshape(
        state.shape
    ) / len(task_states)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    epochs: int = 6,
    num_tasks: int = 4,
    learner: Ftrl = _DEFAULT_LEARNER,
) -> ToxicityModel:
    """Train a model on the full text of ``docs`` (doc_id, text) using 0/1 ``labels`` (doc_id, toxic).

    At most ``max_examples`` documents are sampled by id hash. Features are derived from the text only.
    Null ids and labels are skipped, and null text is treated as empty. Documents are deduplicated by id,
    keeping the lexicographically greatest text, and are toxic if any of their labels is. If there are no
    toxic examples, the model classifies nothing as toxic.
    """
    state = np.zeros((2, FEATURE_COUNT), np.float32)
    # Initialize the bias state just past the L1 threshold so the model defaults to "not toxic".
    state[0, _BIAS_INDEX] = learner.l1 + learner.l2
    with minimize_disk_usage(docs.sparkSession):
        examples = materialize(_sample_training_examples(docs, labels, max_examples))
        for epoch in range(epochs):
            state = _run_epoch(examples, state, learner, epoch, num_tasks)
        release(examples)
    weights = learner.weights(*state)
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def toxicity(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored by the bias alone."""
    broadcast_model = spark.sparkContext.broadcast((model.features, model.weights))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.bincount(*broadcast_model.value, minlength=FEATURE_COUNT)
        for texts in batches:
            sparse_vectors = (extract_text_features(value.as_py()) for value in texts)
            yield pa.array(
                [
                    logistic(weights[indices] @ values)
                    for indices, values in sparse_vectors
                ],
                pa.float64(),
            )

    return score(F.make_valid_utf8(null_to_empty(text)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 at or above the threshold, otherwise 0.

    All rows are preserved, including duplicates. Existing columns with either name are overwritten.
    """
    scored = docs.withColumn("score", toxicity(docs.sparkSession, "text", model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, without adding columns."""
    return docs.filter(toxicity(docs.sparkSession, "text", model) < threshold)
