"""Classify captured URLs against a block/allow list as of each URL's fetch time.

The list is a changelog of entries (pattern, action, category, listed_at, expires_at). A pattern is a
domain, which also matches its subdomains, optionally followed by a path, which also matches its subpaths.
The actions are 'block', 'allow' and 'remove'. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import join_as_of, join_lookup
from tillflow.operators.ordered import min_after, with_running_aggregates
from tillflow.sources.scratch import materialize_with_metric

# Ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

_VERDICT_COLUMNS = ("verdict", "kept", "pattern", "category", "valid_from", "valid_to")

# Optional scheme and userinfo, host (group 1), optional port, and path (group 2).
_URL_REGEX = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:\[\]]++)(?::\d*+)?+(/[^?#]*+|(?=[?#]|\s*+$))"
)
_IP_ADDRESS_REGEX = r"^(?:[\d.]+|\[.*)$"


def _host_labels(url: Column) -> Column:
    """Split the lowercased host into labels. An IP address is one label; an unparseable URL gives an empty array."""
    host = F.lower(F.regexp_extract(url, _URL_REGEX, 1))
    labels = F.when(
        host.rlike(_IP_ADDRESS_REGEX), F.array(F.btrim(host, F.lit(".")))
    ).otherwise(F.split(host, r"\."))
    return F.coalesce(F.array_remove(labels, ""), F.array())


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_REGEX, 2), F.lit(" \t\r\n")), "/"),
        "",
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to (pattern, action, category, valid_from, valid_to) intervals, non-overlapping per pattern.

    An entry is valid from ``listed_at`` until it expires or is superseded by the pattern's next entry, end
    exclusive; a null ``valid_to`` is open-ended. Ties on ``listed_at`` are broken by strictest action, then
    latest expiry. Entries with an unparseable pattern, unknown action or null ``listed_at`` are ignored.
    """
    labels = _host_labels(F.col("pattern"))
    entry = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strictness"),
        F.col("expires_at").isNull().alias("is_open"),
        "expires_at",
        "category",
        "action",
    )
    changes = (
        entries.filter(
            (F.size(labels) > 0)
            & F.col("action").isin(*ACTIONS)
            & F.col("listed_at").isNotNull()
        )
        .groupBy(
            _build_pattern(labels, _path_segments(F.col("pattern"))).alias("pattern"),
            F.col("listed_at").alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    history = with_running_aggregates(
        changes, ["pattern"], ["valid_from"], replaced_at=min_after("valid_from")
    )
    valid_to = F.least("replaced_at", "entry.expires_at")
    return history.filter(
        (F.col("entry.action") != "remove")
        & (valid_to.isNull() | (valid_to > F.col("valid_from")))
    ).select(
        "pattern",
        "entry.action",
        "entry.category",
        "valid_from",
        valid_to.alias("valid_to"),
    )


def _expand_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each ``fetch`` into all patterns that could match it, up to the list's maximum host and path depth."""
    labels = F.col("labels")
    segments = F.col("segments")
    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    return (
        fetches.withColumns(
            {
                "labels": _host_labels(F.col("fetch.url")),
                "segments": _path_segments(F.col("fetch.url")),
            }
        )
        .filter((F.size(labels) > 0) & F.col("fetch.at").isNotNull())
        .withColumn(
            "n_labels",
            F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))),
        )
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
            ),
        )
        .select(
            "fetch",
            "fetch.at",
            _build_pattern(
                F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
            ).alias("pattern"),
            F.struct(n_labels, n_segments).alias("specificity"),
        )
    )


def _match_most_specific_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific ``entry`` active at the time of each ``fetch``, omitting unmatched fetches."""
    max_depths = F.array(
        *(
            F.max(F.size(split_fn(F.col("pattern"))))
            for split_fn in (_host_labels, _path_segments)
        )
    )
    intervals, (max_labels, max_segments) = materialize_with_metric(
        build_validity_intervals(entries), max_depths
    )
    candidates = _expand_candidate_patterns(fetches, max_labels or 1, max_segments or 0)
    matched = join_lookup(
        candidates, intervals.select("pattern").distinct(), ["pattern"], "left_semi"
    )

    # The as-of join merges both sides into one timeline per pattern and splits hot keys to handle skew.
    entry = F.struct("valid_from", "valid_to", "action", "category", "pattern")
    history = intervals.select(
        "pattern", F.col("valid_from").alias("at"), entry.alias("entry")
    )
    latest = join_as_of(matched, history, "pattern", "at", "entry")
    is_active = F.col("entry").isNotNull() & F.coalesce(
        F.col("at") < F.col("entry.valid_to"), F.lit(True)
    )
    return (
        latest.filter(is_active)
        .groupBy("fetch")
        .agg(F.max_by("entry", "specificity").alias("entry"))
    )


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    url: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add each capture's ``verdict`` as of its fetch time, and a ``kept`` flag.

    The active entry with the longest domain, then the longest path, takes precedence and supplies
    ``pattern``, ``category``, ``valid_from`` and ``valid_to``. The verdict is 'blocked', 'allowed' or
    'unlisted'; or 'invalid' if the fetch time is null or the URL is null, empty or has no host.
    ``kept`` is true for allowed and unlisted captures. Matching ignores the scheme, userinfo, port, query,
    fragment and host case. Duplicate captures are preserved. Input columns pass through, except that
    those named like an added column are overwritten.
    """
    fetch = F.struct(F.col(url).alias("url"), F.col(time_col).alias("at")).alias(
        "fetch"
    )
    keyed_captures = captures.drop(*_VERDICT_COLUMNS).select(
        fetch, F.struct("*").alias("capture")
    )
    matched_entries = _match_most_specific_entries(
        captures.select(fetch).distinct(), entries
    )
    verdict = (
        F.when(
            F.col("fetch.at").isNull()
            | (F.size(_host_labels(F.col("fetch.url"))) == 0),
            "invalid",
        )
        .when(F.col("entry.action") == "block", "blocked")
        .when(F.col("entry.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    return join_lookup(keyed_captures, matched_entries, ["fetch"], "left").select(
        "capture.*",
        verdict.alias("verdict"),
        verdict.isin("allowed", "unlisted").alias("kept"),
        "entry.pattern",
        "entry.category",
        "entry.valid_from",
        "entry.valid_to",
    )
