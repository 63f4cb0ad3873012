import textwrap

import pytest

from kerbflow.llm.corpus import read_table
from kerbflow.llm.license_templates import CUE_PATTERN, TEMPLATES
from kerbflow.llm.licenses import LicenseScanner, scan_licenses
from kerbflow.llm.queries import license_findings
from tests.llm.texts import (
    make_documents_df,
    prose,
    normalize_rows,
    with_edge_case_rows,
)

MIT = TEMPLATES[0][1]
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_PATTERN, 0.85)


def test_detects_every_template_in_an_embedded_comment(scanner):
    for i, (name, license_text) in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(license_text, 60), " * ")
        findings = scanner.scan(f"{prose(i, 200)}\n/*\n{comment}\n */ {prose(-i, 200)}")
        assert [(finding[0], finding[3]) for finding in findings] == [
            (name, "exact")
        ], license_text


def test_reports_differences_and_flags_material_changes(spark):
    # These license texts are deliberately corrupted.
    texts = [
        MIT.replace("sell copies", "rent out copies"),
        MIT.replace("is hereby granted", "is not hereby granted"),
    ]
    scanned = scan_licenses(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    first, second = (row.findings[0] for row in scanned.collect())
    assert (first.license, first.verdict, first.differences) == (
        "MIT",
        "variant",
        [("sell", "rent out")],
    )
    assert (second.license, second.verdict, second.differences) == (
        "MIT",
        "altered",
        [("", "not")],
    )
    assert (
        texts[0][first.start : first.end] == texts[0].strip(" .\n")
        and first.saved_bytes > 300
    )


def test_ignores_license_keywords_in_ordinary_text(scanner):
    text = "The MIT campus needs a driving license. Human rights are not reserved to a few."
    text += " See CC BY-NC 9.0 or the Commons."
    assert scanner.scan(text) == []


def test_adjacent_notices_and_edge_case_rows(spark):
    repetitive_texts = "All rights reserved. " * 700, "license " * 5_000
    rows = with_edge_case_rows(
        [" ".join(NOTICES), prose("long", 50_000) + MIT, *repetitive_texts]
    )
    scanned = scan_licenses(make_documents_df(spark, rows)).collect()
    expected = {
        0: list(NOTICES.values()),
        1: ["MIT"],
        2: ["LicenseRef-All-Rights-Reserved"] * 700,
    }
    actual = [
        (row.doc_id, [finding.license for finding in row.findings]) for row in scanned
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, expected.get(doc_id, [])) for doc_id, _ in rows
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_job_finds_notices_in_stored_documents(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = {
        key: sorted(name for notice, name in NOTICES.items() if notice in text)
        for key, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in license_findings(spark, small_tables).collect()
    } == expected
