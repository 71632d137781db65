"""Tests for license detection against a sliding-window reference implementation and handwritten notices."""

import random
import re
from collections import defaultdict

import pytest

from slotmill.llm import plans
from slotmill.llm.license_notices import TEMPLATES, Template
from slotmill.llm.licenses import (
    MAX_OFFSET_DRIFT,
    LicenseIndex,
    _CompiledTemplate,
    scan_licenses,
    compute_idf_weights,
    split_words,
)
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, write_table

LICENSE_KEYWORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 * the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
 * list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
 * copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
 * materials provided with the distribution."""
BSD_THIRD_CLAUSE = """ 3. Neither the name of Example nor the names of its contributors may be used to endorse or promote
 * products derived from this software without specific prior written permission."""
PERMISSION_GRANT_TEXT = """Permission is hereby granted, free of charge, to anyone obtaining a copy of this program and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""


def expected_base_findings(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    words = [word.decode() for word in words]
    positions = range(len(words))
    matches = [
        (pos, label)
        for pos in positions
        for label, phrase in LICENSE_KEYWORDS.items()
        if words[pos : pos + len(phrase)] == phrase
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def test_license_findings_plan_finds_all_keyword_occurrences(spark, texts, tmp_path):
    texts = texts + [
        "MIT_license mit MIT\nLICENSE; general-public license",
        "mit license " * 3000,
        "license mit",
    ]
    texts += [
        "émit license mit license MİT License apache licenses",
        f"{prose(1, 50_000)} Apache License",
    ]
    texts += [
        "GNU Lesser General Public License",
        "general general public public license",
    ]
    result = plans.license_findings(
        spark, write_table(with_conflicting_columns(documents(spark, texts)), tmp_path)
    )
    assert [dtype for _, dtype in result.dtypes[:8]] == ["bigint"] * 5 + [
        "string"
    ] * 2 + ["double"]
    actual = sorted(rows(result))
    assert [row[1:6] for row in actual] == [
        expected_base_findings(text) for text in texts
    ]
    for *_, base_labels, labels, score, matches in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        has_notice = any(not is_mention for *_, is_mention in matches)
        assert 0.8 <= score <= 1 if has_notice else score == 0.5 * bool(labels)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (PERMISSION_GRANT_TEXT, "mit"),
        (
            PERMISSION_GRANT_TEXT.replace(
                "without restriction", "with one restriction"
            ),
            "",
        ),
        (
            "Permission is hereby granted, free of charge, "
            + "la " * 19
            + "without restriction",
            "",
        ),
        (BSD_LICENSE_TEXT, "bsd-2-clause"),
        (BSD_LICENSE_TEXT + BSD_THIRD_CLAUSE, "bsd-3-clause"),
        (" ".join(reversed(BSD_LICENSE_TEXT.split())), ""),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved.",
            "all-rights-reserved,cc-by-nc-sa",
        ),
        ("I was put on cc by mistake", ""),
        ("// SPDX-License-Identifier: MPL-2.0", "mpl"),
        ("the GNU Affero General Public License", "agpl,gpl"),
        (
            f"{PERMISSION_GRANT_TEXT} unlike under the GNU Affero General Public License or the ISC License",
            "gpl,mit",
        ),
    ],
)
def test_notices_require_key_phrases_and_minimum_weighted_coverage(text, labels):
    index = LicenseIndex(TEMPLATES, defaultdict(lambda: 1.0))
    assert index.report(f"{prose(2, 30)} {text} {prose(3, 30)}".encode())[5] == labels


def test_index_uses_rarest_corpus_words_as_anchors(spark):
    templates = [Template("own", "{{common usual rare unseen}}")]
    weights = compute_idf_weights(
        documents(spark, ["common usual"] * 9 + ["common rare", None]), templates
    )
    assert list(LicenseIndex(templates, weights).postings) == [
        "unseen",
        "rare",
        "usual",
    ]


def test_skips_verification_when_anchors_are_misaligned(monkeypatch):
    monkeypatch.setattr(_CompiledTemplate, "verify", None)
    assert (
        LicenseIndex(TEMPLATES, defaultdict(lambda: 1.0)).find(
            "license general mit and public".split()
        )
        == []
    )


def test_labels_and_scores_match_brute_force_template_search():
    def find_matches(template, words):
        segments = [
            split_words(segment.encode())
            for segment in re.split("{{|}}", template.wording)
        ]
        template_words = sum(segments, [])
        phrases = [
            (len(sum(segments[:i], [])), segments[i])
            for i in range(1, len(segments), 2)
        ]

        def find_positions(phrase, expected_pos, drift=MAX_OFFSET_DRIFT):
            window = range(max(0, expected_pos - drift), expected_pos + drift + 1)
            return [pos for pos in window if words[pos : pos + len(phrase)] == phrase]

        for start in (
            pos - phrases[0][0] for pos in find_positions(phrases[0][1], 0, len(words))
        ):
            positions = [
                find_positions(
                    phrase, start + offset, MAX_OFFSET_DRIFT * (offset > phrases[0][0])
                )
                for offset, phrase in phrases
            ]
            matched_weight = sum(
                weights[word]
                for pos, word in enumerate(template_words, start)
                if find_positions([word], pos)
            )
            if (
                all(positions)
                and (
                    coverage := matched_weight
                    / sum(weights[word] for word in template_words)
                )
                >= 0.8
            ):
                end = min(
                    len(words), positions[-1][0] + len(template_words) - phrases[-1][0]
                )
                yield max(0, start), -end, (
                    -0.5 if template.mention else -coverage
                ), template.label, template

    rng = random.Random(0)
    weights = defaultdict(lambda: rng.uniform(0.5, 8))
    index = LicenseIndex(TEMPLATES, weights)
    seen_scores = set()
    for _ in range(300):
        source_words = split_words(
            " ".join(
                template.wording for template in rng.choices(TEMPLATES, k=3)
            ).encode()
        )
        words = [
            token
            for word in source_words
            for token in rng.choices([[word], [], ["filler", word]], [30, 1, 1])[0]
        ]
        candidates = sorted(
            (
                match
                for template in TEMPLATES
                for match in find_matches(template, words)
            ),
            key=lambda m: m[:4],
        )
        matches = [
            m
            for i, m in enumerate(candidates)
            if m[4].base or all(m[1] < other[1] for other in candidates[:i])
        ]
        has_notice = any(not m[4].mention for m in matches)
        labels = ",".join(
            sorted({m[3] for m in matches if m[4].base or m[4].mention != has_notice})
        )
        score = max((-m[2] for m in matches), default=0)
        assert index.report(" ".join(words).encode())[5:7] == (
            labels,
            pytest.approx(score, abs=1e-6),
        )
        seen_scores.add(round(score, 1))
    assert seen_scores >= {0.5, 0.9, 1}


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, "MIT License")] * 2, "doc_id long, text string"
        )
    )
    assert_rows_equal(
        scan_licenses(df, keep=df.columns).select("doc_id", "n_words", "score"),
        [(None, 2, 0.5)] * 2,
    )
    assert rows(scan_licenses(df.limit(0))) == []
