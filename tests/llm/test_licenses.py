import random
import re

import pytest

from blackspot.llm import queries
from blackspot.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from blackspot.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_finds_every_license_name_occurrence(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general public",
        "public",
        "é",
        "2",
        "mité",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "_", "\n", ", ", "\xa0", ""])
            for _ in range(size)
        )
        for size in range(150)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "mit license " * 3000,
            f"{make_random_text(80_000, 1)} MIT-License",
            "mit",
            "license",
        ]
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = split_words(text)
        mentions = {
            pos: label
            for phrase, label in LICENSE_PHRASES.items()
            for pos in range(len(words))
            if matches_at(words, pos, phrase)
        }
        labels = ",".join(sorted(set(mentions.values())))
        first = min(mentions, default=None)
        last = max(mentions, default=None)
        return (
            doc_id,
            len(words),
            len(mentions),
            first,
            last,
            labels,
            labels,
            float(bool(mentions)),
        )

    def matches_at(words: list[str], pos: int, phrase: tuple) -> bool:
        return tuple(words[pos : pos + len(phrase)]) == phrase

    assert_same_rows(
        queries.license_mentions(spark, str(tmp_path)),
        [build_expected_row(*row) for row in rows],
    )


def test_edited_notice_merges_alignment_diagonals_into_one_span(spark):
    words = split_words(NOTICE_TEMPLATES[0].text)
    shifted = [*words[:12], "and", "for", "ever", *words[12:30], *words[32:]]
    texts = {
        "whole": words,
        "shifted": shifted,
        "twice": [*words, *make_random_text(30, 3).split(), *words],
        "half": words[:25],
        "garbled": apply_random_edits(" ".join(words), 20, 1).split(),
        "reordered": [*words[34:], *words[17:34], *words[:17]],
    }
    rows = [
        (
            doc_id,
            f"{make_random_text(10, 1)} {' '.join(text)} {make_random_text(10, 2)}",
        )
        for doc_id, text in enumerate(texts.values())
    ]
    scanned = (
        scan_licenses(documents(spark, rows), NOTICE_TEMPLATES)
        .orderBy("doc_id")
        .collect()
    )
    actual = {
        name: [tuple(match)[1:] for match in row.matches]
        for name, row in zip(texts, scanned)
    }
    n_words = len(words)
    assert actual == {
        "whole": [("mit", 10, 10 + n_words, 1.0)],
        "shifted": [("mit", 10, 10 + len(shifted), pytest.approx(1 - 2 / n_words))],
        "twice": [
            ("mit", 10, 10 + n_words, 1.0),
            ("mit", 40 + n_words, 40 + 2 * n_words, 1.0),
        ],
        "half": [],
        "garbled": [],
        "reordered": [],
    }


def test_matches_notice_truncated_at_document_boundaries(spark):
    words = split_words(NOTICE_TEMPLATES[3].text)
    (match,) = (
        scan_licenses(documents(spark, [(1, " ".join(words[3:-3]))])).first().matches
    )
    assert (match.label, match.start, match.end) == ("bsd", 0, len(words) - 6)


def test_handles_custom_templates_extra_columns_and_empty_input(spark):
    df = with_conflicting_columns(documents(spark, [(1, "Unlicense!")]))
    scanned_df = scan_licenses(df, [LicenseTemplate("free", "unlicense")])
    assert_same_rows(scanned_df, [(*df.first(), 1, [(0, "free", 0, 1, 1.0)])])
    assert scan_licenses(documents(spark, [])).collect() == []
