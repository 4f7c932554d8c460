import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.learning import softmax
from holdfast.llm.licenses import calibrate, fit_license_classifier, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)

# Synthetic examples, none of which appear in the license templates.
UNSEEN_LICENSE_CASES = {
    "This project is licensed under the terms of the MIT license.": "mit",
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "# Licensed under the Apache License,\n# Version 2.0 (the “License”);\n# you may not use it otherwise.": "apache",
    "The photos are licensed under CC BY-SA 3.0.": "cc-by-sa",
    "The photos are licensed under CC BY-NC 2.5.": "cc-by-nc",
    "The photos are licensed under CC BY 3.0.": "cc-by",
    "The tool is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The tool is licensed under the GNU General Public License, version 2 or later.": "gpl",
    "All rights reserved.\nThe code is distributed under the BSD license.": "bsd",
    "He lost his license under strange circumstances.": "unknown",
    "Our guide is licensed under the laws of the state.": "unknown",
    "The MIT campus is open to the general public.": "unknown",
    "Reserved rights, all of them.": "unknown",
}


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_license_classifier(sample_docs, max_background=300)


def test_classifies_unseen_notices_without_false_positives(spark, model):
    rows = sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(UNSEEN_LICENSE_CASES)), model
        ).collect()
    )
    assert (
        dict(zip(UNSEEN_LICENSE_CASES, (row.license for row in rows)))
        == UNSEEN_LICENSE_CASES
    )


def test_finds_all_notices_with_line_numbers_in_long_text(spark, model):
    text = f"{generate_text(1, 100_000)}.\nReleased under the MIT License.\n\n{generate_text(2, 50)}.\nAll rights reserved."
    (row,) = scan_licenses(create_documents_df(spark, [(1, text)]), model).collect()
    assert [
        (finding.line, finding.family) for finding in row.findings if finding.confirmed
    ] == [(1, "mit"), (4, "proprietary")]
    assert (row.license, row.licenses) == ("mit", ["mit", "proprietary"])


def test_prediction_requires_template_confirmation(spark, model):
    docs_df = create_documents_df(spark, [(1, "Released under the MIT License.")])
    (row,) = scan_licenses(docs_df, model, min_similarity=0.9).collect()
    assert [
        (finding.family, finding.similarity, finding.confirmed)
        for finding in row.findings
    ] == [("mit", 0.75, False)]
    assert (row.license, row.licenses) == ("unknown", [])


def test_calibration_corrects_overconfidence_and_bias_against_unknown_class():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert calibrate(2 * (logits - [1, 0, 0]), labels) == pytest.approx((0.5, 1))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs, fit_license_classifier(odd_docs)).drop(
        "findings"
    )
    assert to_sorted_tuples(scanned_df.collect()) == to_sorted_tuples(
        (doc_id, "unknown", None, None, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs, fit_license_classifier(no_docs)).collect() == []


def test_job_matches_keyword_search(spark, sample_data, sample_docs):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "rights",
    }
    expected = {
        doc.doc_id: ",".join(
            family for family in keywords if keywords[family] in doc.text
        )
        for doc in sample_docs.collect()
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_scan(spark, sample_data).collect()
    } == expected
