"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table.

Tables are stored in ``data_dir`` as ``<name>.parquet``: ``documents`` (doc_id, text, source),
``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding). The TOKENIZER_DIR environment
variable points to the directory containing the tokenizer files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    katz,
    neighbours,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    substrings,
    toxicity,
)
from tillflow.llm.text import null_to_empty, extract_words

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_GENERIC_SECRETS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file, in TOKENIZER_DIR by default. Executors do not need access to it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose vec_id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, a hash of the decoded text, and whether it matches the original."""
    model_path = tokenizer_file(PIECE_MODEL)
    original_hash = F.unhex(F.sha2(null_to_empty("text"), 256)).alias("original")
    encoded_df = sentence_pieces.encode(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", original_hash
        ),
        model_path,
    )
    return encoded_df.withColumn(
        "decoded_sha256", F.sha2(sentence_pieces.decode("ids", model_path), 256)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        (F.unhex("decoded_sha256") == F.col("original")).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model, holding out one seventh of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    scores_df = katz.fit_and_score(docs, training=~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as 'kind:start:end', with counts and a hash for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _GENERIC_SECRETS
        ],
        F.sha2(format_spans(filter_by_kind(*_GENERIC_SECRETS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.assign_pieces_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the labels from classifier training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes per document, and a hash of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(extract_words("text"), " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts within its source, and ``kept`` flag."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents")).drop(
        "text"
    )
