"""Tests for hash-based URL matching against a brute-force reference."""

import random
import re

import pyarrow.parquet as pq
import pytest

from staylens.llm import queries, url_filter
from tests.llm.support import (
    ascii_lower,
    write_corpus_tables,
    table,
    with_edge_case_ids,
)
from tests.support.compare import assert_same_rows
from tests.support.session import count_shuffled_rows

RULE_SCHEMA = "host string, path string, verdict string"


def expected_row(page_id, url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_sample_pages_match_brute_force(spark, medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    expected = [
        expected_row(page["page_id"], page["url"], queries.URL_RULES) for page in pages
    ]
    assert_same_rows(
        queries.url_verdicts(spark, medium_dir).drop("decided_by"), expected
    )


def test_edge_case_urls(spark, tmp_path):
    long_host = "a." * 50_000 + "net"
    long_path = "/b" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://W.Example.NET/en/É?q=/x#y": (
            "w.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.com/?to=http://b.net/": ("a.com", "/", None, "allow"),
        "http://a.net?x": ("a.net", "", None, "block"),
        "http://me@a.net.:80/x": ("me@a.net.:80", "/x", None, "block"),
        f"x://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
    }
    data_dir = write_corpus_tables(tmp_path, pages=with_edge_case_ids(list(cases)))
    assert_same_rows(
        queries.url_verdicts(spark, data_dir).drop("page_id", "decided_by"),
        cases.values(),
    )


def test_colliding_prefixes_and_tied_rules(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*make_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(300)
    ]
    urls = ["http://" + "".join(make_host_and_path()) for _ in range(400)]
    edge_case_rules = [rules[0], (None, "/", "block"), ("a", "/", None)]
    verdicts = url_filter.apply_url_rules(
        spark.createDataFrame(table("pages", with_edge_case_ids(urls))),
        spark.createDataFrame(rules + edge_case_rules, RULE_SCHEMA),
    )
    assert_same_rows(
        verdicts.drop("decided_by"),
        [expected_row(*page, rules) for page in enumerate(urls)],
    )


def test_unmatchable_candidates_are_pruned_before_shuffle(spark, as_if_large):
    rules = [
        (f"site{n}.example.com", "/" + "x" * (n % 40), "block")
        for n in range(0, 1000, 7)
    ]
    urls = [f"http://www.site{n}.example.com/{'x' * 40}" for n in range(1000)]
    verdicts = url_filter.apply_url_rules(
        spark.createDataFrame(table("pages", enumerate(urls))),
        spark.createDataFrame(rules, RULE_SCHEMA),
    )
    assert len(rules) <= count_shuffled_rows(verdicts, "path_prefix") < 2 * len(rules)
    assert verdicts.filter("verdict = 'block'").count() == len(rules)


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages = spark.createDataFrame(table("pages", [(1, "http://a.net/")]))
    rules = spark.createDataFrame([("net", "/", "deny")], RULE_SCHEMA)
    assert (
        url_filter.apply_url_rules(pages, rules.limit(0), default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="verdict"):
        url_filter.apply_url_rules(pages, rules)
