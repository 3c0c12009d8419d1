"""Test license scanning against substring search and brute-force sliding-window containment."""

import pyarrow.parquet as pq
import pytest

from ledgerscore.llm import jobs
from ledgerscore.llm.license_templates import LICENSE_NOTICES, build_standard_templates
from ledgerscore.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_docs_df,
    prose,
    collect_sorted_rows,
    replace_random_words,
)

# License statements that occur in the sample corpus.
LICENSE_STATEMENTS = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
}


def compute_max_containment(template, text):
    template_bigrams, text_bigrams = (
        list(zip(value.split(), value.split()[1:])) for value in (template, text)
    )
    window_size = -(-3 * len(template_bigrams) // 2)
    return max(
        len(set(template_bigrams) & set(text_bigrams[i : i + window_size]))
        for i in range(len(text_bigrams))
    ) / len(set(template_bigrams))


def test_sample_licenses_match_substring_search(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: [
            name
            for name, statement in LICENSE_STATEMENTS.items()
            if statement in doc["text"]
        ]
        for doc in docs
    }

    assert {
        row.doc_id: row.licenses
        for row in jobs.document_licenses(spark, sample_dir).collect()
    } == expected


def test_distinguishes_similar_templates_at_any_offset(spark):
    paddings = [(prose(length, length), prose(length // 2, 0)) for length in range(7)]
    cases = [
        (name, f"{prefix} {text} {suffix}")
        for name, text in build_standard_templates()
        for prefix, suffix in paddings
    ]

    results = (
        scan_licenses(make_docs_df(spark, [text for _, text in cases]))
        .sort("doc_id")
        .collect()
    )

    assert [[match[:2] for match in row.matches] for row in results] == [
        [(name, 1.0)] for name, _ in cases
    ]


def test_identifies_older_creative_commons_versions(spark):
    texts = [
        "Photo: (CC BY-SA 2.0)",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License",
    ]

    results = scan_licenses(make_docs_df(spark, texts)).sort("doc_id").collect()

    assert [row.licenses for row in results] == [["CC-BY-SA-2.0"], ["CC-BY-NC-SA-2.5"]]


def test_edited_template_scores_match_brute_force_containment(spark):
    templates = [
        (f"made-up-{length}", prose(length, f"terms {length}"))
        for length in (12, 40, 150)
    ]
    copies = [
        replace_random_words(text, len(text.split()) * n // 50, n)
        for _, text in templates
        for n in range(12)
    ]
    texts = [
        f"{prose(20 + i, i)} {copy} {prose(30, -i - 1)}"
        for i, copy in enumerate(copies)
    ]
    scores = [
        [
            (name, compute_max_containment(template, text))
            for name, template in templates
        ]
        for text in texts
    ]

    results = (
        scan_licenses(make_docs_df(spark, texts), templates).sort("doc_id").collect()
    )

    expected = [
        [pair for pair in doc_scores if pair[1] >= 0.8] for doc_scores in scores
    ]
    assert [
        [match[:2] for match in row.matches] for row in results
    ] == expected and 12 < sum(map(len, expected)) < 30


def test_handles_edge_case_rows_and_reports_match_offsets(spark):
    notice = LICENSE_NOTICES["ISC"].upper().replace(" ", "\n * ").rstrip(".")
    long_text = f"©é All rights reserved. {prose(150_000, 0)} {notice}"
    rows = [
        (1, None),
        (2, ""),
        (3, "rights reserved"),
        (3, "rights reserved"),
        (None, long_text),
    ]

    *unmatched_rows, (_, licenses, matches) = collect_sorted_rows(
        scan_licenses(make_docs_df(spark, rows, ["matches", "licenses"]))
    )

    assert unmatched_rows == [(1, [], []), (2, [], []), (3, [], []), (3, [], [])]
    assert licenses == ["ISC", "LicenseRef-All-Rights-Reserved"]
    assert [long_text[match.start : match.end] for match in matches] == [
        "All rights reserved",
        notice,
    ]
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_rejects_template_too_short_to_match_reliably(spark):
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(make_docs_df(spark, []), [("MIT", "MIT License")])
