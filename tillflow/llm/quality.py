"""Text quality metrics, and removal of boilerplate lines that repeat across a host's documents.

Implemented entirely with built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import WORD_PATTERN, let, null_to_empty, extract_words
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import materialize, release, minimize_disk_usage

_SYMBOL = r"[#*$%&|<>]"
_LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks and boilerplate detection.

    A document needs at least ``min_words`` words, and at most ``max_repeat_percent`` of them may fall in
    n-grams of ``repeat_window`` words that repeat within it. A line is boilerplate if it appears in more than
    ``max_line_documents`` documents from one host, regardless of host size. Set ``max_line_share`` to exempt
    lines that appear in at most that fraction of the host's documents. A document is also rejected if
    boilerplate removal leaves fewer than ``min_words`` words, or less than ``min_kept_percent`` of its words.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.0
    min_kept_percent: int = 25


DEFAULT_RULES = QualityRules()


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(ngram_size), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        return F.when(
            _count_duplicates(ngrams) > 0,
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words),
        )

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
        )

    return F.coalesce(
        F.when(
            F.size(words) > ngram_size, let(let(words, build_ngrams), count_from_ngrams)
        ),
        F.lit(0),
    )


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = null_to_empty("text")
    words = F.col("words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": _count_duplicates(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    tokenized_df = docs.withColumn("words", extract_words("text"))
    return tokenized_df.withColumns(
        {name: value.cast("long") for name, value in metrics.items()}
    ).drop("words")


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line ``number`` and word count (``words``) of the ``boilerplate`` lines per affected ``document``.

    Hashes are shuffled instead of text. Counts are pre-aggregated map-side, and the join back can split skewed keys.
    """
    normalized_terms = F.regexp_extract_all(
        F.lower("line"), F.lit(_LETTERS_AND_DIGITS), 0
    )
    lines_df = materialize(
        docs.select(
            "document",
            "host",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        ).select(
            "document",
            "host",
            F.struct(
                "number", F.regexp_count("line", F.lit(WORD_PATTERN)).alias("words")
            ).alias("place"),
            let(
                normalized_terms,
                lambda terms: F.when(F.size(terms) > 0, F.xxhash64("host", terms)),
            ).alias("line"),
        )
    )
    hashed_lines_df = lines_df.filter(F.col("line").isNotNull())
    frequent_lines_df = (
        hashed_lines_df.groupBy("line", "host")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    if rules.max_line_share:
        host_counts_df = hashed_lines_df.groupBy("host").agg(
            F.count_distinct("document").alias("host_documents")
        )
        frequent_lines_df = join_lookup(
            frequent_lines_df, host_counts_df, ["host"]
        ).filter(F.col("documents") > rules.max_line_share * F.col("host_documents"))
    matched_lines_df = join_lookup(
        hashed_lines_df, frequent_lines_df.select("line"), ["line"], "left_semi"
    )
    boilerplate_df = materialize(
        matched_lines_df.groupBy("document").agg(
            F.collect_set("place").alias("boilerplate")
        )
    )
    release(lines_df)
    return boilerplate_df


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics for (doc_id, text) rows, remove per-host boilerplate, and set the ``kept`` flag.

    Returns doc_id, the cleaned ``text``, and these metrics for the original text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``n_boilerplate_lines`` and ``n_boilerplate_words``. ``kept`` is true unless the document fails the base
    checks or has too few words left after boilerplate removal.

    Lines are compared case-insensitively on their letters and digits; a line with neither is never removed.
    Null text has zero words, fails the checks and stays null. Documents with a null host are grouped together.
    Every input row produces an output row, but rows with the same id, host and text count as one document.
    Other columns are ignored.
    """
    keyed_df = docs.select(
        "doc_id",
        "text",
        F.xxhash64(host_col).alias("host"),
        F.struct("doc_id", F.xxhash64(host_col, "text").alias("content")).alias(
            "document"
        ),
    )
    with minimize_disk_usage(docs.sparkSession):
        boilerplate_df = _find_boilerplate_lines(keyed_df, rules)

    removed_indices, word_counts = (
        F.coalesce(f"boilerplate.{field}", F.array()) for field in ("number", "words")
    )
    n_words = F.col("n_words")
    n_removed = F.aggregate(word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    n_remaining = n_words - n_removed
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_kept_percent * n_words
    )

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return join_lookup(
        _with_quality_metrics(keyed_df, rules), boilerplate_df, ["document"], "left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        F.size(removed_indices).cast("long").alias("n_boilerplate_lines"),
        n_removed.alias("n_boilerplate_words"),
        F.when(
            F.col("text").isNotNull(), let(F.split("text", "\n"), remove_boilerplate)
        ).alias("text"),
    )
