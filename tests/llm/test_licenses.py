"""Tests for license detection against a brute-force scan and notices with known labels."""

import random

import pytest

from rollcall.llm import queries
from rollcall.llm.license_templates import TEMPLATES, Template
from rollcall.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    prose,
    read_table,
    write_corpus,
)

FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def summarize_license_matches(text):
    tokens = plain_words(text)
    matches = [
        (pos, label)
        for phrase, label in FAMILIES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_family_detection_matches_brute_force(spark, corpus_dir, tmp_path):
    rng = random.Random(0)
    vocabulary = "MIT license License apache general public licensé x".split()
    texts = [
        " - ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(2000)
    ]
    texts += [*EDGE_CASE_TEXTS, "mit license " * 5000]
    texts += [text for text, in read_table(corpus_dir, "documents", "text")]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.license_notices(spark, data_dir))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert row[1:6] == summarize_license_matches(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0


def test_every_template_matches_its_own_text(spark):
    template_texts = [
        template.text.replace("{", "").replace("}", "") for template in TEMPLATES
    ]
    texts = [
        f"{prose(n, 20)}\n{text.upper()}\n{prose(-n, 9)}"
        for n, text in enumerate(template_texts)
    ]
    for doc_id, row in collect_by_id(scan_licenses(documents(spark, texts))).items():
        assert (doc_id, TEMPLATES[doc_id].label, 1.0) in [
            notice[2:] for notice in row.notices
        ]


def test_fuzzy_match_requires_exact_key_phrases(spark):
    template = Template(
        "own", "You {may freely share} this fine work of ours if you {give credit}"
    )
    texts = [
        "Well: you may freely share this fine work of ours if you give credit.",
        "You may freely share this very fine work of mine if you do give credit",
        "You may not freely share this fine work of ours if you give credit",
        "may freely share this",
        "fine work of ours if you give credit",
        f"You may freely share {prose(0, 30)} give credit",
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts), templates=[template]))
    assert actual[0].notices == [(2, 14, 0, "own", 1.0)]
    (fuzzy_match,) = actual[1].notices
    assert fuzzy_match[:2] == (1, 15) and 0.6 < fuzzy_match.coverage < 1
    assert not any(actual[doc_id].notices for doc_id in range(2, 6))


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), templates=[Template("own", "no braces")])
