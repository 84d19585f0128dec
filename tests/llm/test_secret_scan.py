"""Tests for secret scanning against reference regular expressions. All credentials are fake."""

import base64
import hashlib
import random
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows
from tillflow.llm import queries
from tillflow.llm.checksums import BASE58, BASE62, has_bech32_checksum
from tillflow.llm.secret_scan import RULES, Scanner, redact_secrets, scan_secrets

SCANNER = Scanner(RULES)
GENERIC_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = "token|PassWord|secre|api_|KEY|toKen|AKIA|akia|=|:| |'|\n|é|\U0001f600|ABCDEF12|0123456789abcdef|a|Z"


def find_generic_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def make_fake_tokens():
    body = "".join(random.Random(1).choices(BASE62, k=30))
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    key_with_checksum = key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    return {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "wallet": encode_base_n(int.from_bytes(key_with_checksum), BASE58, 111),
        "web_token": f"{header}.e30.madeup",
    }


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS.split("|") + ["token=", "0123456789abcdef" * 2]),
        max_size=25,
    ).map("".join)
)
def test_prefilter_preserves_all_generic_pattern_matches(text):
    assert [span[:3] for span in SCANNER.spans(text)] == find_generic_spans(text)


@pytest.mark.parametrize(
    ("kind", "token"), make_fake_tokens().items(), ids=make_fake_tokens()
)
def test_detects_only_tokens_that_pass_validation(kind, token):
    assert SCANNER.spans(f"é {token} end") == [(kind, 2, 2 + len(token), 2)]
    assert SCANNER.spans(f"é {token[:6]}X{token[7:]} end") == []


def test_bech32_checksum_matches_spec_test_vectors():
    assert has_bech32_checksum("A12UEL5L") and has_bech32_checksum(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not has_bech32_checksum("A12UEL5M")


def test_scans_long_adversarial_input_in_linear_time():
    for fragment in (
        "eyJ",
        "-----BEGIN PRIVATE KEY-----",
        "token ",
        "aF",
        "xprv",
        "ghp_",
    ):
        assert SCANNER.spans(fragment * 20_000) == []
    assert SCANNER.spans("x " * 500_000 + "f" * 100_000) == [
        ("hex", 10**6, 1_100_000, 10**6)
    ]


def test_redaction_replaces_only_secrets_and_preserves_all_rows(spark):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
    )
    row_with_secrets = (
        1,
        f'\U0001f600 Token = "{"ab" * 20}" and AKIA{"X" * 16}, {key_block}!',
    )
    docs = with_conflicting_columns(
        documents(spark, [row_with_secrets, *EDGE_CASE_ROWS])
    )
    redacted_row = (1, '\U0001f600 Token = "<SECRET>" and <SECRET>, <SECRET>!')
    assert collect_sorted_rows(redact_secrets(docs)) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in [redacted_row, *EDGE_CASE_ROWS]
    )
    scanned_df = scan_secrets(docs.withColumnRenamed("row", "secrets")).select(
        "doc_id", "secrets.kind"
    )
    expected_kinds = [
        (1, ("assign", "hex", "access", "private_key")),
        *((doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_kinds)
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_returns_spans_with_counts_and_digests(spark):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        spans = find_generic_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in GENERIC_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert collect_sorted_rows(
        queries.secret_spans(spark, data_dir("sf0.01"))
    ) == collect_sorted_rows(expected)
