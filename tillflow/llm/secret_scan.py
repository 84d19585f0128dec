"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its own
keyword matches, anchored at that position, and tokens with an embedded checksum are reported only
if the checksum is valid. Each text is processed independently, in linear time, with no shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.checksums import (
    has_base58_checksum,
    has_bech32_checksum,
    has_crc32_suffix,
    is_web_token,
)
from tillflow.llm.text import map_texts

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
        }
    )
)

# Keywords are matched against a lowercased copy of the text with every hex digit mapped to "0",
# so a run of hex digits can also serve as a keyword.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else bytes([code]).lower()[0]
    for code in range(256)
)


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    Every potentially valid match of ``pattern`` must start with one of the ``keywords`` (case-insensitive), and
    no keyword may contain another. The secret is the capture group if there is one, otherwise the full match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    is_valid: Callable[[str], bool] = bool


# Generic credential patterns, followed by the published token formats of common services and tools.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", ("0" * 32,), r"[0-9a-f]+", min_length=32),
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]+",
        40,
        has_crc32_suffix,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]+", 40, has_crc32_suffix),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        is_valid=has_base58_checksum,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        is_valid=has_bech32_checksum,
    ),
    Rule("web_token", ("eyJ",), r"eyJ[\w-]*(?:\.[\w-]+){0,2}", is_valid=is_web_token),
    Rule(
        "slack",
        ("xoxa-", "xoxb-", "xoxp-", "xoxr-"),
        r"xox[abpr]-\d[A-Za-z0-9-]*",
        min_length=24,
    ),
    Rule("stripe", ("rk_live_", "sk_live_"), r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))*+-----END [A-Z ]+-----",
    ),
)


class Span(NamedTuple):
    """A match's code point offsets, end exclusive. The secret itself runs from ``secret_start`` to ``end``."""

    kind: str
    start: int
    end: int
    secret_start: int


def _normalize_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class Scanner:
    """Scans text for secrets using precompiled rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_indices_by_keyword = defaultdict(set)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_indices_by_keyword[_normalize_text(keyword)].add(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rule_indices_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in a text, sorted by start offset and then by rule order."""
        matches = []
        resume_offsets = [0] * len(self._rules)
        for end_index, (keyword_length, rule_indices) in self._keywords.iter(
            _normalize_text(text)
        ):
            start = end_index + 1 - keyword_length
            for rule_index in rule_indices:
                if start >= resume_offsets[rule_index] and (
                    match := self._patterns[rule_index].match(text, start)
                ):
                    resume_offsets[rule_index] = match.end()
                    rule = self._rules[rule_index]
                    group = match.lastindex or 0
                    if len(match[group]) >= rule.min_length and rule.is_valid(
                        match[group]
                    ):
                        matches.append(
                            (
                                start,
                                rule_index,
                                Span(rule.kind, start, match.end(), match.start(group)),
                            )
                        )
        return [span for _, _, span in sorted(matches)]

    def redact(self, text: str, placeholder: str) -> str:
        """Replace each secret with the placeholder, merging overlapping secrets into one."""
        segments, position = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.spans(text)
        ):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*segments, text[position:]])


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing the spans found in each row's full ``text``.

    Matches of the same kind are leftmost and non-overlapping, and an invalid match suppresses any that start
    inside it. Different kinds may overlap. Null or empty text yields no spans. All rows, including duplicates,
    and all other columns are preserved; an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets", map_texts(Scanner(rules).spans, "text", _SPANS_TYPE)
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "<SECRET>", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` detects in ``text``. For assignments, only the value is redacted.

    All rows are preserved. Texts without secrets, null texts and all other columns are unchanged.
    """
    scanner = Scanner(rules)
    redacted = map_texts(
        lambda text: scanner.redact(text, placeholder), "text", pa.string()
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
