"""Pipeline that transforms raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove repeated passages, redact secrets,
then tokenise and pack the remaining text. Each stage takes ``(spark, docs, sf_dir)`` and processes
the full output of the previous stage. ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import packing, secret_scan, simhash, substrings, toxicity
from tillflow.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_table,
    tokenizer_file,
)
from tillflow.sources.scratch import materialize, release


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels. Keep all rows if no label is toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id per group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages. Drop a document only if it had words and all of them were removed."""
    nested_df = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    deduped_df = substrings.remove_repeated_passages(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _refresh_char_count(
        deduped_df.withColumn(
            "doc", F.col("doc").withField("text", F.col("text"))
        ).select("doc.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and null texts."""
    return _refresh_char_count(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and sequence positions. Null text is treated as empty."""
    return packing.assign_pieces_to_sequences(
        packing.chunk_documents(
            docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
