"""Tests for detecting license notices embedded in synthetic text."""

import random
import textwrap

import pytest

from geneweft.llm.license_templates import Template, standard_templates
from geneweft.llm.license_wording import CompiledTemplate
from geneweft.llm.licenses import LicenseScanner, confirm_findings, scan_licenses
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, replace_random_words, generate_text

TEMPLATES = standard_templates()
MIT_GRANT = max((t.wording for t in TEMPLATES if t.license == "MIT"), key=len)
FULL_LICENSE_TEXTS = {t.license: t.wording for t in TEMPLATES if len(t.wording) > 5000}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, min_coverage=0.8)


def test_each_template_matches_only_its_own_license(scanner):
    rng = random.Random(0)
    for template in TEMPLATES * 3:
        notice = "\n".join(f" * {line}" for line in textwrap.wrap(template.wording, 60))
        prefix = generate_text(rng, rng.choice([0, 5, 400]))
        findings = scanner.findings(
            f"{prefix}\n{notice}\n{generate_text(rng, rng.choice([0, 400]))}"
        )
        assert [(f["license"], f["coverage"]) for f in findings] == [
            (template.license, 1)
        ]
        assert (
            len(prefix)
            < findings[0]["start"]
            < findings[0]["end"]
            <= len(prefix) + 1 + len(notice)
        )
        assert findings[0]["bytes_saved"] > 0


def test_reports_missing_and_added_words(scanner):
    (finding,) = scanner.findings(MIT_GRANT.replace("free of charge", "for a fee"))
    assert finding["license"] == "MIT" and finding["coverage"] < 1
    assert finding["missing_words"] == ["free", "of", "charge"]
    assert finding["added_words"] == ["for", "a", "fee"]


@pytest.mark.parametrize(
    "text",
    [
        "She showed her driving license at MIT.",
        "Licensed under the Apache License, Version 1.1",
        "All rights not reserved.",
        "under CC BY-NC 9.0",
        MIT_GRANT.replace("is hereby granted", "is not hereby granted"),
    ],
)
def test_rejects_false_positives(scanner, text):
    assert scanner.findings(text) == []


NOTICES = {
    "under the Artistic License, Version 2.0": ["Artistic-2.0"],
    "under the Educational Community License, Version 2.0": ["ECL-2.0"],
    "under the Boost License, Version 2.0": [],
    "under the terms and conditions of the Apache 2.0 licence": ["Apache-2.0"],
    "It is subject to the terms of the Imagined Public License, v. 2.0": [],
    "This work is not licensed under the MIT License.": [],
    "It isn't available under CC BY 4.0 or the GPLv3.": [],
    "You may not copy it except under the MIT License.": ["MIT"],
    "With permission, she worked under MIT staff.": [],
    "Driving license: MIT campus office": [],
    "License: MIT": ["MIT"],
    '"license": "BSD-3-Clause",': ["BSD-3-Clause"],
    "Licensed under GPLv3": ["GPL-3.0"],
    "Released under the LGPL v2.1 or later": ["LGPL-2.1"],
    "Dual-licensed under the MIT or Apache-2.0 license.": ["MIT", "Apache-2.0"],
    "a Creative Commons Attribution-Share Alike 3.0 License": ["CC-BY-SA-3.0"],
    "SPDX-License-Identifier: MIT OR GPL-3.0-only": ["MIT", "GPL-3.0"],
    "SPDX-License-Identifier: (Own-1 AND GPL-2.0+ WITH An-exception) OR Zlib": [
        "GPL-2.0",
        "Zlib",
    ],
    "SPDX-License-Identifier: BSD-3-Clause-Clear OR MIT-0": ["MIT-0"],
    f"SPDX-License-Identifier: {'Own-1.0 AND ' * 40}ISC": ["ISC"],
    f"Copyright Somebody. All rights reserved. {MIT_GRANT}": ["MIT"],
}


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_license_names_must_be_exact_and_not_negated(scanner, text):
    assert [finding["license"] for finding in scanner.findings(text)] == NOTICES[text]


def test_full_license_text_matches_when_edited_but_not_when_renamed(scanner):
    (finding,) = scanner.findings(
        FULL_LICENSE_TEXTS["GPL-2.0"].replace("51 Franklin Street", "59 Temple Place")
    )
    assert (finding["license"], finding["added_words"]) == (
        "GPL-2.0",
        ["59", "temple", "place"],
    )
    assert (
        scanner.findings(
            FULL_LICENSE_TEXTS["Apache-2.0"].replace("Apache", "Imagined", 1)
        )
        == []
    )
    findings = scanner.findings(
        FULL_LICENSE_TEXTS["LGPL-3.0"] + FULL_LICENSE_TEXTS["GPL-3.0"]
    )
    assert [finding["license"] for finding in findings] == ["LGPL-3.0", "GPL-3.0"]


def test_scan_matches_brute_force_template_alignment(scanner):
    def get_license_spans(findings):
        return [
            (finding["license"], finding["start"], finding["end"])
            for finding in findings
        ]

    rng = random.Random(2)
    compiled_templates = [CompiledTemplate(t, i, 0.8) for i, t in enumerate(TEMPLATES)]
    notices = [*NOTICES, *(t.wording for t in TEMPLATES if len(t.wording) < 8000)]
    n_findings = 0
    for _ in range(150):
        sampled = [rng.choice(notices) for _ in range(3)]
        sampled[0] = replace_random_words(
            rng, sampled[0], len(sampled[0].split()) // 12
        )
        text = ".\n".join(
            f"{generate_text(rng, rng.choice([1, 20, 300]))} {notice}"
            for notice in sampled
        )
        tokenized = {
            tokenize: tokenize(text, 0, len(text))
            for tokenize in {t.read for t in compiled_templates}
        }
        expected = confirm_findings(
            text, ((t, tokenized[t.read], 0) for t in compiled_templates)
        )
        assert get_license_spans(scanner.findings(text)) == get_license_spans(expected)
        n_findings += len(expected)
    assert n_findings > 350


def test_ties_resolve_to_first_template():
    tied_templates = [
        Template(name, "permissive", "licensed under the Twin License") for name in "BA"
    ]
    (finding,) = LicenseScanner(tied_templates, 0.8).findings(
        "It is licensed under the Twin License."
    )
    assert finding["license"] == "B"


def test_labels_documents_with_licenses_and_strictest_category(spark):
    mit_notice = "Released under the MIT License."
    long_text = f"{mit_notice} {generate_text(random.Random(1), 30_000)} {mit_notice} Licensed under CC BY-NC 4.0."
    rows = [
        (1, long_text),
        (2, mit_notice),
        (2, mit_notice),
        (3, None),
        (4, ""),
        (None, "ALL RIGHTS RESERVED"),
    ]
    actual = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(
        actual.selectExpr("doc_id", "licenses", "category", "size(findings)")
    ) == [
        (None, ["All-Rights-Reserved"], "proprietary", 1),
        (1, ["CC-BY-NC-4.0", "MIT"], "restricted", 3),
        *[(2, ["MIT"], "permissive", 1)] * 2,
        (3, [], None, 0),
        (4, [], None, 0),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_undetectable_template(spark):
    with pytest.raises(ValueError, match="LEGAL_TERMS"):
        scan_licenses(
            documents(spark, []), [Template("Own", "permissive", "Do as you like")]
        )
