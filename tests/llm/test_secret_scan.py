"""Tests that secret rules match reference regexes and that the scan cache avoids rescans.

All credentials in this module are fake.
"""

import random
import re

import pytest

from staylens.llm import corpus, queries, spans
from staylens.llm.secret_scan import BASE_RULES, BlobScanCache, Rule, find_secrets
from tests.llm.support import (
    BLANK_TEXTS,
    write_corpus_tables,
    documents,
    hex_digest,
    load_sample_texts,
    with_edge_case_ids,
)
from tests.support.compare import assert_same_rows
from tests.support.session import count_shuffled_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def expected_row(doc_id, text):
    findings = sorted(
        (m.start(), rule_index, kind, m.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            FORMATS.items()
        )
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in findings
    )
    counts = [sum(span[2] == kind for span in findings) for kind in FORMATS]
    return doc_id, *counts, hex_digest(serialized_spans), serialized_spans


def test_sample_documents_match_reference_regexes(spark, medium_dir):
    expected = [expected_row(*doc) for doc in load_sample_texts(medium_dir).items()]
    assert_same_rows(queries.secret_report(spark, medium_dir), expected)


def test_edge_case_long_and_fuzzed_texts_match_reference_regexes(spark, tmp_path):
    parts = "ToKen,toKen,api_key,APIKEY,passwd,=,=,:, ,\",',AKIA,ABCDEF,0123456789abcdef,xyz,😀,\n"
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(parts.split(","), k=40)) for _ in range(500)]
    texts = [
        *BLANK_TEXTS,
        "token=token =abcdefgh",
        "f" * 500_000,
        "é token=12345678" * 9_000,
    ]
    data_dir = write_corpus_tables(
        tmp_path, documents=with_edge_case_ids(texts + fuzzed + fuzzed[:5])
    )
    expected = [expected_row(*doc) for doc in enumerate(texts + fuzzed + fuzzed[:5])]
    assert_same_rows(queries.secret_report(spark, data_dir), expected)


def test_known_formats_add_spans_without_changing_base_digest(spark, tmp_path):
    key = "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    texts = [key, "ghp_" + "Z" * 36, "https://bob:made-up@example.com/"]
    report = queries.secret_report(
        spark, write_corpus_tables(tmp_path, documents=with_edge_case_ids(texts))
    )
    expected = [f"private_key:0:{len(key)}", "github_token:0:40", "url_password:8:19"]
    assert_same_rows(
        report.select("base_sha256", "spans"), [(hex_digest(""), s) for s in expected]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_scans_only_uncached_blob_and_rule_version_pairs(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    cache_path = str(tmp_path / "ledger")
    history = [
        ("a.env", 1, "token=12345678"),
        ("a.env", 2, "clean"),
        ("b.env", 1, "token=12345678"),
    ]

    def scan(rows, rules):
        versions = spark.createDataFrame(rows, "path string, revision int, text string")
        findings = find_secrets(versions, ["path", "revision"], cache_path, rules).drop(
            "start", "end"
        )
        return (
            findings,
            BlobScanCache(spark, cache_path)
            .entries()
            .selectExpr("sum(size(rules))")
            .first()[0],
        )

    findings, num_cached_pairs = scan(history, BASE_RULES)
    leaks = [("a.env", 1, "assign"), ("b.env", 1, "assign")]
    assert_same_rows(findings, leaks)
    assert num_cached_pairs == 2 * 3

    history += [("a.env", 3, "token=12345678"), ("c.env", None, "pin 4321")]
    findings, num_cached_pairs = scan(history, BASE_RULES)
    assert_same_rows(findings, leaks := [*leaks, ("a.env", 3, "assign")])
    assert num_cached_pairs == 3 * 3

    findings, num_cached_pairs = scan(
        history, [*BASE_RULES, Rule("pin", "pin [0-9]{4}")]
    )
    assert_same_rows(findings, [*leaks, ("c.env", None, "pin")])
    assert num_cached_pairs == 3 * 4

    findings, num_cached_pairs = scan(
        history, [*BASE_RULES, Rule("pin", "pin [0-9]{6}")]
    )
    assert_same_rows(findings, leaks)
    assert num_cached_pairs == 3 * 5


def test_shuffles_only_uncached_texts_and_only_above_broadcast_limit(
    spark, tmp_path, as_if_large, monkeypatch
):
    shuffled_counts = []
    original_record = BlobScanCache.record

    def measure_and_record(cache, entries):
        shuffled_counts.append(count_shuffled_rows(entries, "text"))
        original_record(cache, entries)

    def scan(num_files):
        text_expr = "'token=made-up-' || greatest(id, 4) AS text"
        versions = spark.range(num_files).selectExpr("id AS doc_id", text_expr)
        return find_secrets(versions, ledger_path=str(tmp_path / "ledger")).count()

    monkeypatch.setattr(BlobScanCache, "record", measure_and_record)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 20)
    assert [scan(num_files) for num_files in (200, 202, 252)] == [200, 202, 252]
    assert shuffled_counts == [0, 0, 50]


def test_redaction_merges_overlapping_findings_and_preserves_other_data(spark):
    texts = [None, "clean", f"😀 token={'ab' * 20} and AKIA{'B' * 16}"]
    docs = documents(spark, texts).dropna(subset="doc_id").distinct()
    redacted = spans.redact(docs, find_secrets(docs), "#", length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(
        redacted.select("text", "n_chars", "spans"),
        [(None, None, "extra"), ("clean", None, "extra"), ("😀 # and #", 9, "extra")],
    )
