"""Tests for license scanning. The text surrounding the notices is synthetic."""

import random
import re

import pytest

from nightfare.llm.corpus import read_table
from nightfare.llm.license_templates import TEMPLATES, LicenseTemplate
from nightfare.llm.licenses import LicenseScanner, ScanSettings, scan_licenses
from nightfare.llm.queries import license_notices
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows

SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_uniquely_identifies_each_template_embedded_in_text(scanner):
    for seed, template in enumerate(TEMPLATES):
        wrapped = template.wording.upper().replace(" ", "\n# ", 3)
        text = f"{generate_text(seed, 400)}\n{wrapped}\n{generate_text(-seed, 400)}"
        (notice,) = scanner.scan(text)
        assert (notice.license, notice.differences) == (template.license, [])
        assert text[notice.start : notice.end] == wrapped.rstrip(".")


def test_matching_template_has_highest_savings(scanner):
    text = "This is free and unencumbered software released into the public domain."
    savings, template, *_ = max(
        scanner.winners(text), key=lambda candidate: candidate[0]
    )
    assert template.license == "Unlicense" and savings > 30


def test_reports_wording_differences(scanner):
    (notice,) = scanner.scan("Licenced under the terms of Apache Licence version 2.0")
    assert (notice.license, notice.differences) == ("Apache-2.0", [("", "terms of")])
    assert notice.similarity == pytest.approx(16 / 18)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "You need a license and permission to fish here.",
        "We compared the MIT License with others.",
    ],
)
def test_rejects_false_positives(scanner, text):
    assert scanner.scan(text) == []


BSD_CONDITIONS = """Copyright (c) 2020 Some One. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""
ALL_RIGHTS_RESERVED = ("All-Rights-Reserved", False)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: MIT", [("MIT", False)]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", [("LGPL-2.1", False)]),
        (
            f"{'':33}Apache License\n{'':27}Version 2.0, January 2004\n",
            [("Apache-2.0", False)],
        ),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", [("GPL-2.0", False)]),
        ("Licensed under CC BY-SA 3.0.", [("CC-BY-SA-3.0", False)]),
        (BSD_CONDITIONS, [ALL_RIGHTS_RESERVED, ("BSD-2-Clause", False)]),
        (BSD_CONDITIONS + THIRD_CLAUSE, [ALL_RIGHTS_RESERVED, ("BSD-3-Clause", False)]),
        ("It is not. Licensed under CC BY-NC 4.0.", [("CC-BY-NC-4.0", False)]),
        ("This is not released under the MIT License.", [("MIT", True)]),
        ("It is no longer licensed under the MIT License", [("MIT", True)]),
        ("It isn't actually licensed under the MIT License.", [("MIT", True)]),
    ],
)
def test_detects_standard_notices_and_flags_negations(scanner, text, expected):
    assert [
        (notice.license, notice.negated) for notice in scanner.scan(text)
    ] == expected


def test_multiple_notices_match_exact_substring_search(scanner):
    rng = random.Random(8)
    wordings = [
        template.wording for template in TEMPLATES if template.license != "BSD-3-Clause"
    ]
    for seed in range(20):
        sampled = rng.sample(wordings, 5)
        text = " ".join(
            f"{wording} {generate_text(seed, rng.randrange(1, 40))} ."
            for wording in sampled
        )
        expected = [
            (match.start(), template.license)
            for template in TEMPLATES
            for match in re.finditer(re.escape(template.wording) + " ", text)
        ]
        assert [
            (notice.start, notice.license) for notice in scanner.scan(text)
        ] == sorted(expected)


def test_cue_prefilter_has_high_recall_against_exhaustive_scan(scanner):
    rng = random.Random(9)
    exhaustive_scanner = LicenseScanner(ScanSettings(cues=""))
    results = []
    for seed, template in enumerate(TEMPLATES):
        typo_pos = rng.randrange(len(template.wording))
        for wording in (
            template.wording,
            template.wording[:typo_pos] + template.wording[typo_pos + 1 :],
        ):
            text = f"{generate_text(seed, 30)} {wording} {generate_text(-seed, 30)}"
            results.append(
                [
                    {notice.license for notice in s.scan(text)}
                    for s in (scanner, exhaustive_scanner)
                ]
            )
    n_recalled = sum(len(a & b) for a, b in results)
    n_expected = sum(len(b) for _, b in results)
    assert n_expected > len(TEMPLATES) and n_recalled >= 0.95 * n_expected
    misspelled = (
        "This is free and unencumbered software released into the public doman."
    )
    assert not scanner.scan(misspelled) and exhaustive_scanner.scan(misspelled)


def test_query_finds_exactly_the_sample_notices(spark, sample):
    expected = []
    for doc_id, text in rows(read_table(spark, sample, "documents"), "doc_id", "text"):
        names = [
            name
            for line, name in SAMPLE_NOTICES.items()
            for _ in range(text.count(line))
        ]
        expected += [(doc_id, name) for name in names or [None]]
    assert_same_rows(
        rows(license_notices(spark, sample), "doc_id", "license"), expected
    )


def test_edge_case_rows_are_fully_scanned(spark):
    mit = "Released under the MIT License. "
    cases = [(1, None, []), (2, "", []), (None, mit * 200, ["MIT"] * 200)]
    cases += [(3, f"All rights reserved. {mit}", ["All-Rights-Reserved", "MIT"])] * 2
    cases += [(4, f"{generate_text(4, 300_000)} {mit}", ["MIT"])]
    df = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    scanned_df = scan_licenses(df.selectExpr("*", "0 AS notices"))
    expected = [(doc_id, names, *CLASHING_COLUMNS) for doc_id, _, names in cases]
    assert_same_rows(
        rows(scanned_df, "doc_id", "notices.license", *CLASHING_COLUMNS), expected
    )
    assert rows(scan_licenses(documents(spark, []))) == []


def test_rejects_template_without_cue(spark):
    settings = ScanSettings([LicenseTemplate("Beerware", "a beer", "Buy me a beer.")])
    with pytest.raises(ValueError, match="a cue"):
        scan_licenses(documents(spark, []), settings)
