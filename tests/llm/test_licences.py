from collections import Counter

import pytest

from ledgerloom.llm.licences import fit_licence_model, scan_licences
from ledgerloom.llm.queries import licence_findings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SAMPLE_NOTICES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}
# Synthetic notices, worded differently from those in the training data.
HELD_OUT_NOTICES = [
    ("MIT", "Our widgets come to you under an MIT licence, enjoy"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this\n"
        " * software and associated files, to deal in the Software without restriction",
    ),
    ("Apache", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    (
        "GPL",
        "You should have received a copy of the GNU General Public License along with it.",
    ),
    ("LGPL", "See the GNU Lesser General Public License for more details."),
    ("AGPL", "Served to you under the GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("MPL", "Covered by the Mozilla Public License 1.1"),
    ("CC-BY", "Photo: Jo Roe, CC BY 4.0"),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    ("CC-BY-NC", "Shared as CC BY-NC-SA 3.0."),
    (
        "public-domain",
        "The author has dedicated to the public domain whatever you find here.",
    ),
    ("proprietary", "© 1999 Example Ltd - ALL RIGHTS RESERVED"),
    ("unknown", "She lost her license, so the general took public transport."),
    ("unknown", "Licensed under the Example Corporation Terms."),
    ("unknown", "Tables are reserved for all who know their rights."),
    ("unknown", "He studied at MIT and flew an Apache."),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(create_documents_df(spark, []))


def test_detects_sample_corpus_licences_without_python_udfs(
    spark, sample_dir, sample_rows
):
    result = licence_findings(spark, sample_dir)
    assert {row.doc_id: row.families for row in result.collect()} == {
        doc_id: [family for family, notice in SAMPLE_NOTICES.items() if notice in text]
        for doc_id, text, _ in sample_rows
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )


def test_classifies_held_out_notices_and_edge_case_rows(spark, model):
    rows = [
        (n, f"{generate_text(n, 40)}.\n{text}\n\n{generate_text(n, 9)}")
        for n, (_, text) in enumerate(HELD_OUT_NOTICES)
    ]
    rows += [
        (100, "MIT License.\nAll rights reserved."),
        (100, "No notice under the same id."),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        "family",
        "gram",
        "paragraph",
        "words",
    )
    result = scan_licences(docs, model).collect()
    assert Counter(
        (row.doc_id, "+".join(row.families) or row.family) for row in result
    ) == Counter(
        [
            *[(n, family) for n, (family, _) in enumerate(HELD_OUT_NOTICES)],
            *[(100, "MIT+proprietary"), (100, "unknown")],
            *[(row[0], "unknown") for row in EDGE_CASE_ROWS],
        ]
    )
    [finding] = next(row.findings for row in result if row.doc_id == 0)
    assert (finding.paragraph, finding.similarity, finding.confirmed) == (1, 1, True)
    assert 0.5 < finding.probability <= 1


def test_empty_input_returns_no_rows(spark, model):
    assert scan_licences(create_documents_df(spark, []), model).collect() == []
