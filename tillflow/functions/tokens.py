"""Tokenization, term matching and BM25 scoring for product names and search keywords."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN = r"\p{IsHan}"
PLAIN_TOKEN = rf"{HAN}|[a-z0-9]+"

# BM25 term saturation and length normalisation (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75


def _escape_regex(word: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in word)


def tokenize(
    text: Column, words: Iterable[str] = (), whole_runs: bool = False
) -> Column:
    """Lowercase and tokenize text using forward maximum matching. Null input yields an empty array.

    At each position, match the longest entry in ``words`` (which must be lowercase), falling back to one Han
    character, then to a run of ASCII letters and digits. Other characters are skipped. With ``whole_runs``,
    a word does not match if it would end inside such a run.
    """
    longest_first = sorted(set(words) - {""}, key=lambda word: (-len(word), word))
    word_boundary = "(?!(?<=[a-z0-9])[a-z0-9])" if whole_runs else ""
    pattern = "|".join(
        [*(_escape_regex(word) + word_boundary for word in longest_first), PLAIN_TOKEN]
    )
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def contains_all_terms(tokens: Column, terms: Column) -> Column:
    """Return whether ``tokens`` contains every term. An empty ``terms`` array matches nothing."""
    return (F.size(terms) > 0) & (F.size(F.array_except(terms, tokens)) == 0)


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Compute the BM25 IDF of a term that appears in ``doc_freq`` of ``num_docs`` documents."""
    return F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25(tokens: Column, term_weights: Column, avg_doc_length: Column) -> Column:
    """Compute the BM25 score of ``tokens`` against an array of ``struct<term, weight>``, to six decimal places."""
    length_norm = K1 * (1 - B + F.try_divide(B * F.size(tokens), avg_doc_length))

    def add_term_score(score: Column, entry: Column) -> Column:
        term_freq = F.size(tokens) - F.size(F.array_remove(tokens, entry["term"]))
        return score + entry["weight"] * (K1 + 1) * term_freq / (
            term_freq + length_norm
        )

    return F.round(F.aggregate(term_weights, F.lit(0.0), add_term_score), 6)
