"""Tests that the license index finds every base phrase a naive search finds, as well as reworded notices."""

import re
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_records
from tests.support import assert_rows_equal
from waymark.llm import queries
from waymark.llm.license_templates import LicenseTemplate
from waymark.llm.licenses import build_license_index

BASE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person or company obtaining a copy of this program and "
    "associated documentation, to deal in the Software without restriction."
)
EXPECTED_LABELS_BY_NOTICE = {
    MIT_GRANT_TEXT: ["mit"],
    MIT_GRANT_TEXT.replace("free of charge", "for a fee"): [],
    "It is hereby granted that the concert is free of charge and without restriction.": [],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
    "version 3 of the License": ["lgpl-3"],
    "Licensed under the GNU General Public License, version 3. All rights reserved.": [
        "gpl-3",
        "all-rights-reserved",
    ],
    "CC BY-SA 4.0": ["cc-by-sa"],
    "A license to study at MIT, under the apache tree.": [],
}


def reference_base_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASE_LABELS.items()]
    matches = {
        pos: label
        for pos in range(len(words))
        for phrase_words, label in phrases
        if words[pos : pos + len(phrase_words)] == phrase_words
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrase_stats_match_naive_search(spark, tmp_path, sample_folder):
    fragments = [
        "CC",
        "by-",
        "NC",
        "cc_by.nc",
        "Under the\nMIT",
        "license",
        "licenseé",
        "Apache License, Version",
        "2.0",
    ]
    texts = [" ".join(Random(seed).choices(fragments, k=seed)) for seed in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} cc by nc",
        *(row["text"] for row in read_records(sample_folder, "documents")),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = sorted(queries.license_findings(spark, str(tmp_path)).collect())
    assert [tuple(row)[1:6] for row in findings] == [
        reference_base_matches(text) for text in texts
    ]
    for row in findings:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_reworded_notices_require_key_phrases_to_match(spark):
    notices_df = documents(spark, EXPECTED_LABELS_BY_NOTICE)
    labels_col = build_license_index(notices_df).scan("text")["matches"]["label"]
    assert_rows_equal(
        notices_df.select("doc_id", labels_col),
        enumerate(EXPECTED_LABELS_BY_NOTICE.values()),
    )


def test_template_is_indexed_by_rare_corpus_words(spark):
    template = LicenseTemplate("own", "alpha beta gamma", ("beta",))
    for common_words, rare_word in [("alpha beta", b"gamma"), ("beta gamma", b"alpha")]:
        assert list(
            build_license_index(
                documents(spark, [common_words] * 20), [template]
            ).postings
        ) == [rare_word]


def test_accepts_empty_corpus_and_rejects_key_phrase_missing_from_template(spark):
    empty_df = documents(spark, [])
    assert empty_df.select(build_license_index(empty_df).scan("text")).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        build_license_index(empty_df, [LicenseTemplate("own", "alpha", ("beta",))])
