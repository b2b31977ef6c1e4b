"""Test the license classifier on synthetic notices that are not in its training data."""

import pytest

from staylens.llm import licenses, queries
from tests.llm.support import BLANK_TEXTS, documents, generate_prose, load_sample_texts
from tests.support.compare import assert_same_rows

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "licensed under the GNU General Public License": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def classifier():
    return licenses.LicenseClassifier(
        [generate_prose(n, 40) + " of the and to in" for n in range(500)]
    )


def test_detects_sample_notices_with_few_false_positives(spark, large_dir):
    actual = {
        row.doc_id: row for row in queries.license_report(spark, large_dir).collect()
    }
    expected = {
        doc_id: ",".join(
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        )
        for doc_id, text in load_sample_texts(large_dir).items()
    }
    assert actual.keys() == expected.keys()
    positive_checks = [
        actual[key].families == families
        for key, families in expected.items()
        if families
    ]
    negative_checks = [
        actual[key].license == "none"
        for key, families in expected.items()
        if not families
    ]
    assert sum(positive_checks) >= 0.99 * len(positive_checks) and sum(
        negative_checks
    ) >= 0.998 * len(negative_checks)


@pytest.mark.parametrize(
    "paragraph, family",
    [
        (
            "This project is licensed under the MIT license - see the LICENSE file.",
            "MIT",
        ),
        (
            '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may',
            "Apache",
        ),
        ("Copyright 2019 Example Ltd. ALL RIGHTS RESERVED", "proprietary"),
        (
            "Our server is licensed under the GNU Affero General Public License v3.",
            "AGPL",
        ),
        (
            "The codec is licensed under the GNU Lesser General Public License 2.1",
            "LGPL",
        ),
        ("Photos are licensed under CC BY-SA 4.0 unless noted.", "CC-BY-SA"),
        ("Licensed under the Frobnicator Community License.", "unknown"),
        ("Released under the Zebra License, see its terms.", "unknown"),
        ("He reserved a table, and we all went to the public library.", "none"),
        ("My fishing license is under the seat.", "none"),
        ("", "none"),
    ],
)
def test_classifies_unseen_paragraphs(classifier, paragraph, family):
    assert classifier.predict([paragraph])[0].tolist() == [family]


def test_locates_and_confirms_notices_in_edge_case_documents(spark, classifier):
    wrapped_notice = "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of"
    texts = [
        *BLANK_TEXTS,
        f"Ünë 😀.\n{wrapped_notice} this software\n\nAll rights reserved.",
        "Licensed under the Frobnicator License.",
        generate_prose(0, 100_000) + ".\nReleased under the MIT License.",
    ]
    docs_df = documents(spark, texts)
    notice = (
        licenses.find_notices(docs_df, classifier).orderBy("doc_id", "start").first()
    )
    assert (
        texts[3][notice.start : notice.end] == f"{wrapped_notice} this software"
        and notice.confirmed
    )
    licenses_df = licenses.detect_document_licenses(docs_df, classifier)
    assert_same_rows(
        licenses_df.select("families", "n_notices"),
        [([], 0)] * 3 + [(["MIT", "proprietary"], 2), ([], 1), (["MIT"], 1)],
    )
    assert_same_rows(
        licenses_df.filter("doc_id <> 3").select("license"),
        [("none",)] * 3 + [("unknown",), ("MIT",)],
    )
