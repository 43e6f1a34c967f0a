"""Tests for license scanning: exact phrase matches against a brute-force search, and fuzzy matches of edited notices."""

import random

import pytest

from milepost.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from milepost.llm.licenses import scan_licenses
from tests.llm.support import (
    alphanumeric_words,
    make_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.support import assert_rows


def find_license_families(text):
    tokens = alphanumeric_words(text)
    phrases = [
        (template.label, alphanumeric_words(template.text))
        for template in FAMILY_NAME_TEMPLATES
    ]
    positions = range(len(tokens))
    return tuple(
        (start, label)
        for start in positions
        for label, phrase in phrases
        if tokens[start : start + len(phrase)] == phrase
    )


def test_finds_all_occurrences_of_exact_phrases(spark):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "public",
        "License",
        "license",
        "apache",
        "CC",
        "by",
        "MIT",
        "é",
    ]
    rows = [
        (n, rng.choice(" -\n").join(rng.choices(fragments, k=n))) for n in range(150)
    ] + edge_case_rows()
    rows += [(200, "ends with apache"), (201, "license begins"), (202, "cc by " * 500)]
    results = scan_licenses(
        make_documents_df(spark, rows), FAMILY_NAME_TEMPLATES
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((m.start, m.label) for m in row.matches),
            row.score,
        )
        for row in results
    ]
    expected_matches = [
        (doc_id, len(alphanumeric_words(text)), find_license_families(text))
        for doc_id, text in rows
    ]
    assert_rows(actual, [(*row, float(bool(row[2]))) for row in expected_matches])


def test_edited_notices_match_only_if_key_phrases_are_present(spark):
    # Synthetic edits of public license notices.
    edited_notices = {
        -1: "Neither the name of Acme Rocket Sleds and Anvils Ltd nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        -2: "Permission is hereby granted, for a small charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        -3: f"Apache License {random_prose(1, 40)} version 2.0",
        -4: "This work is licensed under the GNU General Public License, version 3.",
    }
    embedded_notices = [
        (n, f"{random_prose(n, 90)}\n# {template.text}\n{random_prose(-n, 9)}")
        for n, template in enumerate(TEMPLATES)
    ]
    results = {
        row.doc_id: row
        for row in scan_licenses(
            make_documents_df(spark, [*edited_notices.items(), *embedded_notices])
        ).collect()
    }
    for template_index in range(len(TEMPLATES)):
        assert [
            match.score
            for match in results[template_index].matches
            if match.template == template_index
        ] == [1.0]
    assert [results[doc_id].labels for doc_id in edited_notices] == [
        ["bsd-3-clause"],
        [],
        ["apache"],
        ["gpl", "gpl-3.0"],
    ]
    assert 0.8 < results[-1].score < 1


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("own", "some words", ("other words",))],
        )
