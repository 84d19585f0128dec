"""Text tokenization helpers. Words are delimited by ASCII whitespace; null text has no words."""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every reference, and for every element in an array function.
    """
    return F.transform(F.array(value), body)[0]


def map_texts(
    func: Callable[[str], Any], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply a Python function to each text via an Arrow UDF. Nulls become empty and invalid UTF-8 is replaced."""

    @F.arrow_udf(from_arrow_type(return_type))
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(value.as_py()) for value in texts), return_type, size=len(texts)
        )

    return map_batch(F.make_valid_utf8(null_to_empty(text)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words and each input word's index into those hashes."""
    encoded = words.dictionary_encode()
    return hash_words(encoded.dictionary), encoded.indices.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
