"""Test license scanning on notices embedded in synthetic text."""

import re
import textwrap
from collections import Counter

import pytest

from clickmill.llm import licenses, queries
from clickmill.llm.license_texts import TEMPLATES, LicenseTemplate
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_passthrough_columns,
    generate_text,
    add_passthrough_columns,
)

MIT = TEMPLATES[0].text


@pytest.fixture
def scan(spark):
    def collect_notices(texts, **overrides):
        scanned_df = licenses.scan(
            make_df(spark, DOCS_SCHEMA, enumerate(texts)),
            licenses.LicenseScanConfig(**overrides),
        )
        return [row.notices for row in scanned_df.orderBy("doc_id").collect()]

    return collect_notices


def test_every_template_matches_exactly_regardless_of_case_and_line_wrapping(scan):
    def format_as_comment(text):
        return "\n * ".join(textwrap.wrap(text.upper(), 30, break_long_words=False))

    cases = [
        (template, formatter(template.text))
        for template in TEMPLATES
        for formatter in (str, format_as_comment)
    ]
    texts = [
        f"größe {generate_text(notice_text, 200)} {notice_text} {generate_text(0, 200, 'de')}"
        for _, notice_text in cases
    ]
    for (template, notice_text), text, [notice] in zip(
        cases, texts, scan(texts), strict=True
    ):
        assert (notice.license, notice.differences) == (template.license, [])
        assert text[notice.start : notice.end] == notice_text.rstrip(".")


def test_reports_minor_differences_from_template(scan):
    modified_text = MIT.replace("any person", "anybody").replace("merge, ", "")
    [full_notice], [short_notice] = scan(
        [modified_text, "Licensed under the MIT license"]
    )
    assert (full_notice.license, full_notice.differences) == (
        "MIT",
        ["any person -> anybody", "merge ->"],
    )
    assert (
        short_notice.license == "MIT"
        and full_notice.saved_bytes > short_notice.saved_bytes > 0
    )


def test_material_changes_extensive_edits_and_isolated_keywords_do_not_match(scan):
    # These notices are synthetic and deliberately altered for this test.
    texts = [
        MIT.replace("is hereby granted", "is not hereby granted"),
        MIT[: len(MIT) // 2],
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 2.5.",
        "Released under the Acme License.",
        "SPDX-License-Identifier: Acme-2.0",
        "SPDX-License-Identifier: BSD-4-Clause",
        "The driving licence was issued with permission of the public.",
    ]
    assert scan(texts) == [[]] * len(texts)


def test_finds_all_notices_in_long_text_in_order(scan):
    notice_pair = "Released under the MIT License. All rights reserved. "
    [notices] = scan(
        [notice_pair * 150 + generate_text(0, 30_000) + " Licensed under CC BY-SA 4.0"]
    )
    assert [notice.license for notice in notices] == [
        "MIT",
        "All-Rights-Reserved",
    ] * 150 + ["CC-BY-SA-4.0"]


def test_exact_match_does_not_suppress_preceding_fuzzy_match(scan):
    [notices] = scan(["Offered under the MIT License. Released under the MIT License."])
    assert [bool(notice.differences) for notice in notices] == [True, False]


def test_ties_resolve_to_first_template(scan):
    custom_templates = tuple(
        LicenseTemplate(name, "Shared by permission of the authors")
        for name in ("first", "second")
    )
    assert [
        [notice.license for notice in notices]
        for notices in scan([custom_templates[1].text], templates=custom_templates)
    ] == [["first"]]


def test_edge_case_texts_and_empty_input_produce_no_notices(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    scanned_df = licenses.scan(add_passthrough_columns(docs_df, "notices"))
    assert [row.notices for row in scanned_df.collect()] == [
        []
    ] * docs_df.count() and preserves_passthrough_columns(scanned_df)
    assert licenses.scan(make_df(spark, DOCS_SCHEMA, [])).isEmpty()


def test_query_matches_substring_search(spark, sample_dir):
    phrases = {
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "All-Rights-Reserved": "all rights reserved",
    }
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        normalized_text = re.sub(r"\W+", " ", text.lower())
        license_names = [
            name
            for name, phrase in phrases.items()
            for _ in range(normalized_text.count(phrase))
        ]
        expected += [(doc_id, name) for name in license_names or [None]]
    assert Counter(
        collect_sorted_rows(
            queries.license_notices(spark, sample_dir).select("doc_id", "license")
        )
    ) == Counter(expected)
