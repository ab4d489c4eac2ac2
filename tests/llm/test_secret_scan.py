"""Tests for detecting, linking and redacting credentials."""

import re

from basketlens.llm import corpus, queries
from basketlens.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    create_documents_df,
    sha256,
    table,
)

# All credentials, names and hosts in this file are synthetic test data.
KEY_ID = "AKIA" + "MADEUPFORTESTS00"
HIGH_ENTROPY_TOKEN = "mAd3UpZq9Xw7Vb5Nk1Jh8Gf2Ds4Lr6Ty0Oi+EcWQ"
HEX_TOKEN = "0123456789abcdef" * 2


def find_high_confidence_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(findings)]


def reported(spark, texts):
    rows = collect_sorted_dicts(find_secrets(create_documents_df(spark, texts)))
    return [
        [
            (finding["kind"], row["text"][finding["start"] : finding["end"]])
            for finding in row["secrets"]
        ]
        for row in rows
    ]


def test_high_confidence_findings_match_reference_regexes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 "API_KEY" :  "{HEX_TOKEN}" é {KEY_ID} AKIASHORT',
        "token=token: abcdefg, paſſword=abcdefg, secret=12345, PassWd='123456",
        f"{KEY_ID}{'0' * 30} " * 3000,
    ]
    for row in collect_sorted_dicts(find_secrets(create_documents_df(spark, texts))):
        spans = [
            f"{finding['kind']}:{finding['start']}:{finding['end']}"
            for finding in row["secrets"]
        ]
        assert [
            span for span in spans if span.startswith(("assign", "access", "hex"))
        ] == find_high_confidence_spans(row["text"])


def test_low_confidence_findings_require_nearby_counterpart_in_same_paragraph(spark):
    cases = {
        f"id {KEY_ID}\nand {HIGH_ENTROPY_TOKEN}": [
            ("access", KEY_ID),
            ("random", HIGH_ENTROPY_TOKEN),
        ],
        f"{HIGH_ENTROPY_TOKEN} {KEY_ID}": [
            ("random", HIGH_ENTROPY_TOKEN),
            ("access", KEY_ID),
        ],
        "user=ann pwd=x1": [("user", "ann"), ("password", "x1")],
        "db://ann:x1@db.example.com:5432/shop": [
            ("user", "ann"),
            ("password", "x1"),
            ("host", "db.example.com:5432"),
        ],
        f"{KEY_ID}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
            ("access", KEY_ID),
            ("random", HIGH_ENTROPY_TOKEN),
        ],
        f"{KEY_ID}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [("access", KEY_ID)],
        f"{KEY_ID}\n\n{HIGH_ENTROPY_TOKEN}": [("access", KEY_ID)],
        f"checksum {HIGH_ENTROPY_TOKEN}": [],
        f"pwd=x1 {HIGH_ENTROPY_TOKEN}": [],
        "user=ann host=db.example.com": [],
    }
    assert reported(spark, list(cases)) == list(cases.values())


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{HEX_TOKEN}" and {KEY_ID}.', 0, "x"),
        (2, "plain", 77, "y"),
        (3, None, None, None),
    ]
    redacted_df = redact_secrets(
        table(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT, masked STRING")
    )
    expected_text = 'é [REDACTED]" and [REDACTED].'
    assert [tuple(row.values()) for row in collect_sorted_dicts(redacted_df)] == [
        (1, expected_text, len(expected_text), "x"),
        *rows[1:],
    ]
    assert not any(
        row["secrets"] for row in collect_sorted_dicts(find_secrets(redacted_df))
    )


def test_redacts_entire_password_containing_punctuation(spark):
    # This password is synthetic test data.
    documents = create_documents_df(
        spark, ["set password=madeup1!Tail#99 and pin=12 now"]
    )
    assert [
        finding["kind"]
        for finding in collect_sorted_dicts(find_secrets(documents))[0]["secrets"]
    ] == ["assign"]
    assert (
        collect_sorted_dicts(redact_secrets(documents))[0]["text"]
        == "set [REDACTED] and pin=12 now"
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    documents = table(
        spark, [(None, KEY_ID, 5)] * 2, "doc_id BIGINT, text STRING, secrets INT"
    )
    assert [
        len(row["secrets"]) for row in collect_sorted_dicts(find_secrets(documents))
    ] == [1, 1]
    assert find_secrets(create_documents_df(spark, [])).count() == 0


def test_query_hashes_and_counts_high_confidence_findings(spark, data_dir):
    expected = [
        find_high_confidence_spans(row["text"])
        for row in collect_sorted_dicts(corpus.documents(spark, data_dir))
    ]
    actual = collect_sorted_dicts(queries.secret_scan(spark, data_dir))
    assert [row["base_sha256"] for row in actual] == [
        sha256(",".join(spans)) for spans in expected
    ]
    assert (
        sum(row["n_assign"] + row["n_access"] + row["n_hex"] for row in actual)
        == sum(map(len, expected))
        > 0
    )
