"""Dictionary-based tokenization and new word discovery for product names."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.tokens import HAN, PLAIN_TOKEN, tokenize
from tillflow.operators.joins import join_lookup
from tillflow.session import spread
from tillflow.sources.scratch import materialize_with_metric

# Word lists up to this size are compiled into a single regex; larger ones are matched with a join.
MAX_PATTERN_WORDS = 1_000
MAX_CANDIDATE_LENGTH = 4

_CONTEXT_SIDES = ["before", "after"]


def distinct_product_names(order_lines: DataFrame) -> DataFrame:
    """Return the distinct non-null product names."""
    return spread(
        order_lines.filter(F.col("sku_name").isNotNull()).select("sku_name").distinct()
    )


class WordList:
    """A case-insensitive dictionary of words (column ``word``) that are kept as single tokens.

    With ``whole_runs``, a match cannot split a run of Latin letters and digits.
    """

    def __init__(
        self,
        words: DataFrame,
        max_pattern_words: int = MAX_PATTERN_WORDS,
        whole_runs: bool = False,
    ):
        self._whole_runs = whole_runs
        self._table = (
            words.select(F.lower("word").alias("word"))
            .filter(F.col("word") != "")
            .distinct()
        )
        collected_words = [row.word for row in self._table.take(max_pattern_words + 1)]
        self._short_list = (
            collected_words if len(collected_words) <= max_pattern_words else None
        )

    def split(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Tokenize ``input_col`` into ``output_col``, following the rules of ``tokenize``."""
        if self._short_list is not None:
            return df.withColumn(
                output_col,
                tokenize(F.col(input_col), self._short_list, self._whole_runs),
            )
        normalized = df.withColumn("_text", F.lower(F.coalesce(input_col, F.lit(""))))
        tokens = self._split_by_join(
            normalized.select("_text").distinct()
        ).withColumnRenamed("_tokens", output_col)
        return join_lookup(normalized, tokens, ["_text"]).select(
            *df.columns, output_col
        )

    def _split_by_join(self, texts: DataFrame) -> DataFrame:
        """Tokenize by forward maximum matching: look up the longest word at each position, then scan left to right."""
        text, position = F.col("_text"), F.col("place")
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        lengths_by_initial = self._table.groupBy(
            F.substring("word", 1, 1).alias("initial")
        ).agg(F.collect_set(F.length("word")).alias("lengths"))
        start_positions = texts.withColumn("place", F.explode(positions)).withColumn(
            "initial", F.substring(text, position, 1)
        )
        candidates = (
            join_lookup(start_positions, lengths_by_initial, ["initial"])
            .withColumn("length", F.explode("lengths"))
            .filter(
                ~(
                    F.lit(self._whole_runs)
                    & F.substring(text, position + F.col("length") - 1, 2).rlike(
                        "[a-z0-9]{2}"
                    )
                )
            )
            .select(
                text,
                position,
                F.substring(text, position, F.col("length")).alias("word"),
            )
        )
        longest_matches = (
            join_lookup(candidates, self._table, ["word"], "left_semi")
            .groupBy(text, position)
            .agg(F.max("word").alias("word"))
            .groupBy(text)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(position, "word"))).alias(
                    "word_at"
                )
            )
        )

        def consume_token(state: Column, pos: Column) -> Column:
            fallback_token = F.regexp_extract(
                F.substr(text, pos), rf"\A(?:{PLAIN_TOKEN})", 0
            )
            token = F.coalesce(F.try_element_at("word_at", pos), fallback_token)
            next_state = F.struct(
                (pos + F.length(token)).alias("next"),
                F.array_append(state["tokens"], token).alias("tokens"),
            )
            return F.when((pos >= state["next"]) & (token != ""), next_state).otherwise(
                state
            )

        initial_state = F.struct(
            F.lit(1).alias("next"), F.array().cast("array<string>").alias("tokens")
        )
        tokens = F.aggregate(
            positions, initial_state, consume_token, lambda state: state["tokens"]
        )
        return texts.join(longest_matches, "_text", "left").select(
            text, tokens.alias("_tokens")
        )


def with_search_tokens(
    df: DataFrame, input_col: str, output_col: str, words: WordList | None = None
) -> DataFrame:
    """Add search tokens for a text column, using the word list if one is given."""
    return (
        words.split(df, input_col, output_col)
        if words
        else df.withColumn(output_col, tokenize(F.col(input_col)))
    )


def _han_ngrams(name: Column) -> Column:
    """Extract all Han character n-grams of length 1 to ``MAX_CANDIDATE_LENGTH``, including overlaps and repeats."""
    sizes = range(1, MAX_CANDIDATE_LENGTH + 1)
    return F.concat(
        *[
            F.regexp_extract_all(name, F.lit(f"(?=({HAN}{{{size}}}))"), 1)
            for size in sizes
        ]
    )


def _explode_binary_splits(words: DataFrame) -> DataFrame:
    """Explode each word of two or more characters into one row per ``head``/``tail`` split."""
    split_pos = F.col("cut")
    return words.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    ).withColumns(
        {"head": F.left("word", split_pos), "tail": F.substr("word", split_pos + 1)}
    )


def score_ngram_cohesion(names: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Score frequent Han n-grams by cohesion: the minimum observed-to-expected frequency ratio over all binary splits."""
    word, ngrams = F.col("word"), F.col("strings")
    counts_per_name = F.transform(
        F.array_distinct(ngrams),
        lambda ngram: F.struct(
            ngram.alias("word"),
            (F.size(ngrams) - F.size(F.array_remove(ngrams, ngram))).alias("times"),
        ),
    )
    ngram_counts, total_chars = materialize_with_metric(
        names.select(_han_ngrams(F.col("sku_name")).alias("strings"))
        .select(F.inline(counts_per_name))
        .groupBy(word)
        .agg(F.sum("times").alias("occurrences"), F.count("*").alias("name_count")),
        F.sum(F.when(F.length(word) == 1, F.col("occurrences"))),
    )
    frequent_ngrams = ngram_counts.filter(F.col("occurrences") >= min_occurrences)
    splits = _explode_binary_splits(frequent_ngrams.filter(F.length(word) > 1))
    for part in ("head", "tail"):
        part_counts = frequent_ngrams.select(
            word.alias(part), F.col("occurrences").cast("double").alias(f"{part}_count")
        )
        splits = join_lookup(splits, part_counts, [part])
    ratio = (
        F.col("occurrences")
        * F.lit(total_chars).cast("double")
        / (F.col("head_count") * F.col("tail_count"))
    )
    return splits.groupBy(word, "occurrences", "name_count").agg(
        F.min(ratio).alias("cohesion")
    )


def find_word_candidates(
    names: DataFrame, words: DataFrame, min_occurrences: int = 5
) -> DataFrame:
    """Return the n-grams from ``score_ngram_cohesion``, flagged as ``known`` if already in the word list."""
    known_words = words.select("word", F.lit(True).alias("known")).distinct()
    return (
        score_ngram_cohesion(names, min_occurrences)
        .join(known_words, "word", "left")
        .fillna(False, "known")
    )


def _compute_branching_entropy(
    names: DataFrame, min_len: int, max_len: int, prefixes: DataFrame | None
) -> DataFrame:
    """Compute left (``before``) and right (``after``) branching entropy for Han n-grams in a length range.

    If ``prefixes`` is given, only n-grams that extend one of the prefixes are counted.
    """
    pattern = F.lit(f"(?:(?<=({HAN}))|)(?=({HAN}{{{min_len},{max_len + 1}}}))")
    left_chars, lookaheads = (
        F.regexp_extract_all("sku_name", pattern, group) for group in (1, 2)
    )
    contexts = names.select(
        F.inline(F.arrays_zip(left_chars.alias("before"), lookaheads.alias("onward")))
    )
    if prefixes is not None:
        contexts = join_lookup(
            contexts.withColumn("word", F.substring("onward", 1, min_len - 1)),
            prefixes,
            ["word"],
        )
    size, count = F.col("size"), F.col("count")
    weighted_log_sum = F.sum(
        F.when(F.col("neighbour") != "", count * F.log(count)).otherwise(0.0)
    )
    return (
        contexts.withColumn(
            "size",
            F.explode(
                F.sequence(F.lit(min_len), F.least(F.length("onward"), F.lit(max_len)))
            ),
        )
        .withColumns(
            {
                "word": F.left("onward", size),
                "after": F.substring("onward", size + 1, 1),
            }
        )
        .unpivot("word", _CONTEXT_SIDES, "side", "neighbour")
        .groupBy("word", "side", "neighbour")
        .count()
        .groupBy("word", "side")
        .agg(
            F.sum(count).alias("occurrences"),
            (F.log(F.sum(count)) - weighted_log_sum / F.sum(count)).alias("entropy"),
        )
        .groupBy("word", "occurrences")
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.col("entropy"))).alias(side)
                for side in _CONTEXT_SIDES
            ]
        )
    )


def learn_words(
    names: DataFrame, min_occurrences: int = 3, min_entropy: float = 1.0
) -> DataFrame:
    """Discover Chinese words of any length in product names, without a word list.

    A frequent n-gram is a candidate if its left and right branching entropy both reach ``min_entropy``
    (Jin and Tanaka-Ishii, 2006). Each occurrence at the boundary of a run of Han characters counts as
    a distinct neighbour. Candidates that are a concatenation of two candidates are dropped.
    The maximum length doubles while any n-gram of that length meets the threshold on the left but not the right.
    """
    candidate_dfs = []
    min_len = 2
    max_len = 4
    prefixes = None
    while True:
        has_left_boundary = (F.col("occurrences") >= min_occurrences) & (
            F.col("before") >= min_entropy
        )
        needs_extension = (F.length("word") == max_len) & (F.col("after") < min_entropy)
        ngrams, prefix_count = materialize_with_metric(
            _compute_branching_entropy(names, min_len, max_len, prefixes).filter(
                has_left_boundary
            ),
            F.count_if(needs_extension),
        )
        candidate_dfs.append(ngrams.filter(F.col("after") >= min_entropy))
        if not prefix_count:
            break
        min_len = max_len + 1
        max_len = 2 * max_len
        prefixes = ngrams.filter(needs_extension).select("word")
    candidates = reduce(DataFrame.union, candidate_dfs).select(
        "word", "occurrences", F.least(*_CONTEXT_SIDES).alias("entropy")
    )
    compounds = _explode_binary_splits(candidates)
    for part in ("head", "tail"):
        compounds = join_lookup(
            compounds, candidates.select(F.col("word").alias(part)), [part], "left_semi"
        )
    return candidates.join(compounds.select("word"), "word", "left_anti")
