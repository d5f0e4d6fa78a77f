"""Test patience alignment against known results and a reference LCS, and license detection on synthetic documents."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.alignment import align
from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.licenses import find_licenses
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_long_text,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


def common_subsequence_length(text, template):
    lengths = [0] * (len(template) + 1)
    for word in text:
        prev_lengths = lengths.copy()
        for j, template_word in enumerate(template):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if word == template_word
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


def scan(spark, texts, **options):
    docs = add_conflicting_columns(make_documents(spark, texts), "matches", "license")
    rows = collect_by_doc_id(
        docs.select("doc_id", find_licenses("text", **options).alias("matches"))
    )
    return [rows[i]["matches"] for i in range(len(texts))]


def test_align_anchors_on_unique_words_then_aligns_gaps():
    assert align("the X the a Y a".split(), "the X b a the Y".split()) == [
        (0, 0),
        (1, 1),
        (2, 4),
        (4, 5),
    ]
    assert align("a a a X".split(), "X a a a".split()) == [(3, 0)]
    assert len(align("a b a b".split(), "b b a a b".split())) == 3


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_align_returns_common_subsequence_and_lcs_for_unique_words(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and bool(pairs) == bool(
        {*text} & {*template}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
    assert len(align(text, template)) == common_subsequence_length(text, template)


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(11)
    results = scan(
        spark,
        [
            f"{prose(rng, 80)} {template.text.upper()} {prose(rng, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [
        [(match["license"], match["coverage"]) for match in matches]
        for matches in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_edits_reduce_coverage_and_scattered_words_do_not_match(spark):
    template_words = [f"w{i % 90}" for i in range(100)]
    edited_words = [
        *template_words[:20],
        "some",
        "more",
        *template_words[20:50],
        *template_words[65:],
    ]
    texts = [
        " ".join(edited_words),
        " ".join(template_words[:79]),
        " ".join(reversed(template_words)),
        " x y z ".join(template_words),
    ]
    results = scan(
        spark, texts, templates=[LicenseTemplate("Own", " ".join(template_words))]
    )
    assert [[match["coverage"] for match in matches] for matches in results] == [
        [0.85],
        [],
        [],
        [],
    ]


def test_reports_one_span_per_license_and_requires_keywords(spark):
    text = (
        "é😀 All rights reserved. All rights reserved.\nLicensed under the MIT license."
    )
    matches, unknown_license_matches = scan(
        spark, [text, "Released under the Foo License"]
    )
    assert [
        (text[match["start"] : match["end"]], match["start"]) for match in matches
    ] == [
        ("under the MIT license", 54),
        ("All rights reserved", 3),
    ]
    assert unknown_license_matches == []


@pytest.mark.parametrize(
    "names",
    [
        ("CC-BY-NC-SA-4.0", "CC-BY-NC-4.0"),
        ("LGPL-3.0", "GPL-3.0"),
        ("AGPL-3.0", "GPL-3.0"),
        ("BSD-3-Clause", "BSD-2-Clause"),
    ],
)
def test_detects_license_next_to_longer_license_containing_its_text(spark, names):
    license_texts, (longer, shorter) = {
        template.license: template.text.strip(".\n") for template in TEMPLATES
    }, names
    orders = [
        (longer, shorter),
        (shorter, longer),
        (longer, longer, shorter, longer),
        (longer, longer),
    ]
    cases = [
        (order, ". " + "filler " * distance)
        for order in orders
        for distance in (0, 1, 5, 300)
    ]
    texts = [
        separator.join(license_texts[name] for name in order)
        for order, separator in cases
    ]
    for (order, _), text, matches in zip(cases, texts, scan(spark, texts)):
        actual = [
            (match["license"], text[match["start"] : match["end"]]) for match in matches
        ]
        assert actual == [
            (name, license_texts[name]) for name in names if name in order
        ]


def test_detects_every_pair_of_adjacent_notices(spark):
    pairs = list(product(TEMPLATES, repeat=2))
    results = scan(spark, [f"{first.text}. {second.text}" for first, second in pairs])
    assert [{match["license"] for match in matches} for matches in results] == [
        {a.license, b.license} for a, b in pairs
    ]


def test_handles_edge_case_texts_empty_input_and_null_or_duplicate_ids(spark):
    *edge_case_matches, (match,) = scan(
        spark, [*EDGE_CASE_TEXTS, make_long_text() + " All rights reserved"]
    )
    assert (
        edge_case_matches == [[]] * len(EDGE_CASE_TEXTS)
        and match["start"] == len(make_long_text()) + 1
    )
    assert scan(spark, []) == []
    duplicate_docs = make_documents(
        spark, ["Released under the MIT License"] * 3, [1, 1, None]
    )
    assert (
        collect_sorted_rows(duplicate_docs, find_licenses("text")[0]["license"])
        == [("MIT",)] * 3
    )


def test_license_query_on_sample_corpus(spark, data_dir):
    rows = collect_by_doc_id(queries.license_scan(spark, data_dir))
    detected_licenses = set()
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        licenses = {match["license"] for match in rows[doc_id]["matches"]}
        assert {name for notice, name in NOTICES.items() if notice in text} <= licenses
        assert not licenses or "license" in text.lower() or "rights" in text.lower()
        detected_licenses |= licenses
    assert detected_licenses == set(NOTICES.values())
