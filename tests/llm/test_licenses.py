"""Test license scanning against a brute-force phrase search."""

import random
import re

import pytest
from slotcast.llm.license_templates import NOTICES, TEMPLATES, Template
from slotcast.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.support import collect_records

MIT_WORDS = NOTICES[0].text.split()


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_phrase_spans(text: str | None, templates=TEMPLATES) -> list[tuple]:
    words, spans = tokenize(text), []
    for template_id, template in enumerate(templates):
        phrase = tokenize(template.text)
        candidates = (pos for pos, word in enumerate(words) if word == phrase[0])
        match_starts = (
            pos for pos in candidates if words[pos : pos + len(phrase)] == phrase
        )
        spans += [
            (pos, pos + len(phrase) - 1, template_id, template.label, 1.0)
            for pos in match_starts
        ]
    return sorted(spans)


def run_license_scan(spark, rows, *args) -> list[tuple]:
    results = collect_records(scan_licenses(documents(spark, rows), *args))
    return sort_rows(
        (row["doc_id"], row["n_words"], [tuple(span.values()) for span in row["spans"]])
        for row in results
    )


def test_finds_phrases_in_edge_case_rows(spark, nothing_fits_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "mit-license; MIT\n\tlicense mit mit license license",
        "GNU Lesser General Public License, or the Apache_License. All rights reserved.",
        "general public licence, general very public license, submit license, mit licensed",
        "MİT license, mit license, mit licenseé",
        f"{generate_text(random.Random(1), 100_000)} mit license",
        "mit license " * 2000,
    ]
    rows = [
        *enumerate(texts),
        (None, "mit license"),
        (None, "no"),
        *[(4, "apache license")] * 2,
    ]
    assert run_license_scan(spark, rows) == sort_rows(
        (doc_id, len(tokenize(text)), find_phrase_spans(text)) for doc_id, text in rows
    )


def test_custom_templates_support_single_word_and_overlapping_matches(spark):
    templates = [Template("one", "Copyleft"), Template("echo", "ho ho ho ho")]
    text = "ho ho ho ho ho copyleft ho ho ho"
    assert run_license_scan(spark, [(1, text)], templates) == [
        (1, 9, find_phrase_spans(text, templates))
    ]


def test_notice_with_insertions_and_deletions_matches_as_one_span(spark):
    edited_words = [*MIT_WORDS[:12], "two", "more", *MIT_WORDS[12:30], *MIT_WORDS[33:]]
    word_lists = [
        ["Intro", "words", *MIT_WORDS, *MIT_WORDS],
        ["Intro", "words", *edited_words, "outro"],
        MIT_WORDS[:30],
        [*MIT_WORDS[35:], *MIT_WORDS[:35]],
        [word if word != "free" else "payable" for word in MIT_WORDS],
    ]
    n_words = len(tokenize(NOTICES[0].text))
    actual_spans = [
        spans
        for *_, spans in run_license_scan(
            spark, enumerate(map(" ".join, word_lists)), NOTICES
        )
    ]
    assert actual_spans == [
        [
            (2, n_words + 1, 0, "mit", 1.0),
            (n_words + 2, 2 * n_words + 1, 0, "mit", 1.0),
        ],
        [(2, n_words, 0, "mit", (n_words - 3) / n_words)],
        *[[]] * 3,
    ]


def test_each_notice_matches_only_itself(spark):
    results = run_license_scan(
        spark, enumerate(notice.text for notice in NOTICES), NOTICES
    )
    assert [spans for *_, spans in results] == [
        find_phrase_spans(notice.text, NOTICES) for notice in NOTICES
    ]


def test_handles_empty_inputs_and_rejects_invalid_templates(spark):
    assert run_license_scan(spark, []) == []
    assert run_license_scan(spark, [(1, "mit license")], []) == [(1, 2, [])]
    with pytest.raises(ValueError, match="lacks its anchor"):
        run_license_scan(spark, [], [Template("x", "some words", anchor="others")])
