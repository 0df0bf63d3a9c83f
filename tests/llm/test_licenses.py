"""Tests for licence detection on notices held out from training. The notices are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.licenses import calibrate, scan_licenses, train_license_model

HELD_OUT_NOTICES = {
    "You may reuse this library under the MIT license.": ["MIT"],
    "# SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "The tool is offered under the GNU General\nPublic License, version 2 or later.": [
        "GPL"
    ],
    "Our code ships under the GNU Lesser General Public License.": ["LGPL"],
    "Photo by A. Nobody, licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "Figures are licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND"],
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "Released under the MIT License.\nThe manual is licensed under CC BY 4.0.": [
        "CC-BY",
        "MIT",
    ],
    "This work is licensed under the Frobnitz Community License.": [],
    "He lost his license and went to MIT by bus.": [],
    "Apache helicopters were released under the new budget.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    rows = sorted(
        scan_licenses(documents(spark, enumerate(HELD_OUT_NOTICES)), model).collect()
    )
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.licenses for row in rows))) == HELD_OUT_NOTICES
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    text = "Is the GNU General Public License, version 3, hard to read?"
    row = scan_licenses(
        documents(spark, [(1, text)]), model, min_similarity=0.95
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("GPL", False)
    ]
    assert row.licenses == []


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, model):
    long_text = (
        ".\n".join(prose(n, 20) for n in range(2_000)) + ".\nAll rights reserved."
    )
    rows = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*make_edge_case_rows(), (99, long_text)])
        ),
        model,
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert [row.n_paragraphs for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert [
        (row.doc_id, finding.paragraph) for row in rows for finding in row.findings
    ] == [(99, 2_000)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert scan_licenses(docs_df, train_license_model(docs_df)).collect() == []


def test_calibration_corrects_overconfidence_and_bias_against_unknown_class():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, (4_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    scale, shift = calibrate(2 * (true_logits - [1, 0, 0]), labels)
    assert (scale, *shift) == pytest.approx((0.5, 1, 0, 0))


def test_query_detects_notices_in_sample_data(spark, medium_data):
    phrase_by_family = {
        "Apache": "Licensed under the Apache License",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL": "under the GNU General Public License",
        "MIT": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    actual = dict(
        queries.license_report(spark, medium_data)
        .select("doc_id", "licenses")
        .collect()
    )
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = {
        doc_id: ",".join(
            family for family, phrase in phrase_by_family.items() if phrase in text
        )
        for doc_id, text in rows
    }
    assert any(expected.values()) and actual == expected
