from spokehouse.llm.licence_model import LicenceModel
from spokehouse.llm.licence_scan import scan_licences
from spokehouse.llm.queries import document_licences
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import make_df

# Synthetic phrasings that do not appear in the catalog.
UNSEEN_LINES = {
    "Our code is offered to you under the MIT licence, so have fun.": "MIT",
    "(c) 2031 Example Ltd. Distributed under the Apache License 2.0; see NOTICE.": "Apache",
    "The plugin is free software, covered by the GNU General Public License v2 or later.": "GPL",
    "This library comes under the terms of the GNU Lesser General Public License.": "LGPL",
    "Photo: A. Person, CC BY-SA 3.0": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 2.5 licence.": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    f"{generate_text(1, 400)} Released under the BSD 3-Clause License. {generate_text(2, 400)}": "BSD",
    "Licensed under the Imaginary Software Terms, Version 2.0.": "unknown",
    "A fishing license costs more this year.": "unknown",
    "Er kommt mit dem Rad.": "unknown",
    "An Apache helicopter flew over MIT.": "unknown",
}
SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "All rights reserved.": "proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
}


def test_model_is_accurate_on_held_out_examples(spark):
    model = LicenceModel.train(
        make_df(
            spark,
            "paragraph string",
            [(generate_text(seed, 30),) for seed in range(300)],
        ),
        200,
    )
    assert model.held_out_accuracy > 0.95
    assert model.weights.count() < 2000


def test_classifies_unseen_phrasings_and_edge_case_rows(spark):
    rows = [
        (100 + i, f"{generate_text(i, 40)}\n{text}")
        for i, text in enumerate(UNSEEN_LINES)
    ]
    expected = [
        (100 + i, [family] * (family != "unknown"))
        for i, family in enumerate(UNSEEN_LINES.values())
    ]
    dual_licence_text = (
        "Released under the MIT License.\n\n"
        + "x\n" * 3000
        + "Licensed under CC BY 4.0."
    )
    rows += [
        *make_edge_case_rows(),
        (None, dual_licence_text),
        (None, dual_licence_text),
        (10, dual_licence_text),
    ]
    expected += [
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
        *((key, ["CC-BY", "MIT"]) for key in (None, None, 10)),
    ]
    result_df = scan_licences(table(spark, rows))
    assert_rows_equal(result_df.select("doc_id", "licences"), expected)
    assert all(
        row.licence in (row.licences or ["unknown"]) for row in result_df.collect()
    )
    assert [
        finding.paragraph
        for finding in result_df.filter("size(licences) = 2").first().findings
    ] == [0, 3002]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(table(spark, [])).collect() == []


def test_query_detects_licence_notices_in_sample_data(spark, sample_dir):
    detected = {
        row.doc_id: set(row.licences)
        for row in document_licences(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir):
        expected = {family for line, family in SAMPLE_LINES.items() if line in text}
        assert detected[doc_id] == expected or (
            detected[doc_id] > expected and "icense" in text
        )
