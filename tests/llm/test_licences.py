"""Test licence detection on synthetic notices with wording not seen during training."""

import pytest

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.licence_templates import LICENCE_TEMPLATES
from paysieve.llm.licences import scan_licences, train_licence_model
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_tuples

HELD_OUT_EXAMPLES = {
    "Frobnicator 2 is released under the MIT licence, see LICENSE.txt": ["MIT"],
    "# Licensed under the Apache License,\n# Version 2.0; see the NOTICE file": [
        "Apache"
    ],
    "The code is licensed under the GNU General Public License version 2 or later.": [
        "GPL"
    ],
    "libfoo is distributed under the GNU Lesser General Public License, version 2.1": [
        "LGPL"
    ],
    "Our server is licensed under the GNU Affero General Public License v3.": ["AGPL"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo by A. Nobody, licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "Figures are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "Text is available under a CC BY-NC 4.0 licence": ["CC-BY-NC"],
    "© 2024 Example Ltd. ALL RIGHTS RESERVED": ["all-rights-reserved"],
    "The pilot's license was suspended under the new rules.": [],
    "MIT researchers released a study of Apache history.": [],
    "Members of the general public reserved their rights.": [],
    "Licensed under the Example Community License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    background = [
        None,
        "",
        "All rights reserved.",
        *(generate_text(30, seed) for seed in range(40)),
    ]
    return train_licence_model(with_conflicting_columns(documents(spark, background)))


def test_detects_held_out_notices_without_false_positives(spark, model):
    rows = collect_tuples(
        scan_licences(documents(spark, HELD_OUT_EXAMPLES), model), "doc_id", "licences"
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (licences for _, licences in rows)))
        == HELD_OUT_EXAMPLES
    )


def test_prediction_requires_template_confirmation(spark, model):
    docs = documents(
        spark, ["Intro.\nPermission is hereby granted, free of charge, to any person"]
    )
    ((licences, (finding,)),) = collect_tuples(
        scan_licences(docs, model), "licences", "findings"
    )
    assert (finding["paragraph"], finding["family"], finding["confirmed"]) == (
        1,
        "MIT",
        False,
    )
    assert licences == [] and finding["probability"] > 0.5 > finding["template_match"]
    assert collect_tuples(scan_licences(docs, model, min_match=0.3), "licences") == [
        (["MIT"],)
    ]


def test_reports_all_notices_in_paragraph(spark, model):
    reserved = "all-rights-reserved"
    gnu = "Licensed under the GNU {}General Public License, v3. "
    spdx_tags = [
        f"// SPDX-License-Identifier: {name}" for name in ("MIT", "Apache-2.0", "ISC")
    ]
    expected = {
        "All rights reserved. Licensed under the Apache License, Version 2.0": [
            "Apache",
            reserved,
        ],
        "\n".join(spdx_tags[:2]): ["Apache", "MIT"],
        "\n".join(spdx_tags): ["Apache", "ISC", "MIT"],
        gnu.format("") + gnu.format("Lesser "): ["GPL", "LGPL"],
        "All rights reserved. Permission is hereby granted, free of charge, to any person": [
            reserved
        ],
    }
    rows = collect_tuples(scan_licences(documents(spark, expected), model))
    assert [licences for _, licences, _ in rows] == list(expected.values())
    assert [
        finding["family"] for finding in rows[-1][2] if not finding["confirmed"]
    ] == ["MIT"]


def test_single_notice_does_not_match_related_families(spark, model):
    expected = {
        text: [family] for family, texts in LICENCE_TEMPLATES.items() for text in texts
    }
    rows = collect_tuples(
        scan_licences(documents(spark, expected), model), "doc_id", "findings.family"
    )
    assert dict(zip(expected, (families for _, families in rows))) == expected


def test_handles_edge_case_documents(spark, model):
    two_notices = f"Released under the MIT License.\n{generate_text(60_000)}\n\nAll rights reserved."
    duplicate = {"doc_id": None, "text": "All rights reserved."}
    docs = with_conflicting_columns(
        documents(spark, [None, "", two_notices, duplicate, duplicate])
    )
    assert collect_tuples(scan_licences(docs, model), "doc_id", "licences") == [
        *[(None, ["all-rights-reserved"])] * 2,
        (0, []),
        (1, []),
        (2, ["MIT", "all-rights-reserved"]),
    ]
    assert scan_licences(documents(spark, []), model).collect() == []


def test_trains_on_custom_templates_with_empty_corpus(spark):
    templates = {
        "house": ["For staff eyes only, keep inside."],
        "gift": ["Take it, share freely."],
    }
    model = train_licence_model(documents(spark, []), templates)
    docs = documents(
        spark, ["for staff eyes only - keep inside", "staff share a kitchen"]
    )
    assert collect_tuples(scan_licences(docs, model), "doc_id", "licences") == [
        (0, ["house"]),
        (1, []),
    ]


def test_detects_notices_in_stored_corpus(spark, history_dir):
    markers = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "all-rights-reserved",
    }
    texts = collect_tuples(
        read_table(spark, history_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ",".join(markers[m] for m in markers if m in text))
        for doc_id, text in texts
    ]
    assert (
        collect_tuples(
            queries.licence_findings(spark, history_dir), "doc_id", "licences"
        )
        == expected
    )
    assert sum(bool(licences) for _, licences in expected) > 10
