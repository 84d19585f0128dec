"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

# Covers null, empty and blank texts, a null id, a duplicate row, a duplicate id, and non-ASCII whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "A text without an id"),
    (9004, "Said twice over"),
    (9004, "Said twice over"),
    (9004, "The same id with other words"),
    (9005, "ÉCOLE Straße İ 中文 \U0001f600 é \x1c\x85 nul\x00byte"),
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "shard",
    "words",
    "first",
    "fingerprint",
    "fetch",
    "entry",
    "rank",
    "_route",
    "odd.name",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
