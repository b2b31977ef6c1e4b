"""Test PII seed detection against reference regexes, and verify pattern bootstrapping.

All addresses and numbers here are synthetic test data.
"""

import random
import re

from staylens.llm import personal_data, queries
from tests.llm.support import (
    BLANK_TEXTS,
    write_corpus_tables,
    documents,
    hex_digest,
    load_sample_texts,
    with_edge_case_ids,
)
from tests.support.compare import assert_same_rows


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn_check(number):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19
        and passes_luhn_check(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def expected_row(doc_id, text):
    spans = {
        kind: [m.span() for m in re.finditer(pattern, text or "") if is_valid(m[0])]
        for kind, (pattern, is_valid) in FORMATS.items()
    }
    spans_csv = ",".join(
        f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind]
    )
    return doc_id, *map(len, spans.values()), hex_digest(spans_csv), spans_csv


def assert_seeds_match(report_df, texts):
    rows = report_df.collect()
    expected = {doc_id: expected_row(doc_id, text) for doc_id, text in texts.items()}
    assert_same_rows(
        [row[:-1] for row in rows], [row[:-1] for row in expected.values()]
    )
    assert all(row.spans.startswith(expected[row.doc_id][-1]) for row in rows)


def test_sample_documents_report_only_seed_matches(spark, medium_dir):
    expected = [expected_row(*doc) for doc in load_sample_texts(medium_dir).items()]
    assert_same_rows(queries.personal_data_report(spark, medium_dir), expected)


def test_edge_case_and_fuzzed_texts_match_reference_regexes(spark, tmp_path):
    fragments = "a@b.c,+,@,.,-, ,(,),1,25,256,1.2.3.4,4111 1111 1111 1111,+1 555 010 9999,é,😀,x_,\n"
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(fragments.split(","), k=25)) for _ in range(400)
    ]
    texts = [
        *BLANK_TEXTS,
        "a@b.c_d@e.f",
        "0001.2.3.4.5.6.7.8",
        "9" * 400 + ".1.1.1",
        *fuzzed_texts,
    ]
    data_dir = write_corpus_tables(tmp_path, documents=with_edge_case_ids(texts))
    assert_seeds_match(
        queries.personal_data_report(spark, data_dir), dict(enumerate(texts))
    )


def test_scans_long_texts_without_truncation(spark):
    texts = ["7" * 300_000 + " a@b.c", "a." * 150_000 + " a@b.c", "ü a@b.c" * 20_000]
    matches_df = personal_data.find_personal_data(documents(spark, texts))
    stats_df = matches_df.groupBy("doc_id").agg({"*": "count", "end": "max"})
    assert_same_rows(
        stats_df.select("doc_id", "count(1)", "max(end)"),
        [(0, 1, 300_006), (1, 1, 300_006), (2, 20_000, 140_000)],
    )


def test_bootstrap_iteratively_learns_new_formats_and_contexts(spark):
    seed_texts = [f"ring us on +1 555 010 {n:04}." for n in range(300)]
    local_numbers = [f"555-{n:04}" for n in range(40)]
    texts = [
        "fax: 020/7946-0000",
        "the invoice 2024-0001 is due",
        *(f"ring us on {number}." for number in local_numbers),
        *(f"fax: {number}" for number in local_numbers),
        *seed_texts,
    ]
    docs_df = documents(spark, texts)
    learned_matches = (
        personal_data.find_personal_data(docs_df).filter("NOT seed").collect()
    )
    assert {row.doc_id for row in learned_matches} == {0, *range(2, 82)}
    assert {row.kind for row in learned_matches} == {"phone"}
    matches_by_id = {row.doc_id: row for row in learned_matches}
    assert texts[0][matches_by_id[0].start : matches_by_id[0].end] == "020/7946-0000"
    assert matches_by_id[0].confidence < matches_by_id[2].confidence < 1
    single_pass_df = personal_data.find_personal_data(
        docs_df, personal_data.BootstrapConfig(passes=1)
    )
    assert single_pass_df.filter("doc_id = 0").isEmpty()


def test_bootstrap_learns_no_patterns_from_one_duplicated_seed(spark):
    docs_df = documents(spark, ["see ticket-123456"] + ["see a@example.com"] * 200)
    assert personal_data.find_personal_data(docs_df).filter("NOT seed").isEmpty()
