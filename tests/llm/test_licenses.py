import re
from collections import defaultdict
from random import Random

import pytest

from shelfwise.llm import licenses, queries
from shelfwise.llm.license_templates import NOTICES, TEMPLATES, Template
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, rows

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
MIT_NOTICE = NOTICES[0].text
VOCABULARY = {
    word
    for template in TEMPLATES
    for word in licenses.split_words(template.text.encode())
}


def find_license_matches(text: str) -> list[licenses.Match]:
    index = licenses.TemplateIndex(
        TEMPLATES, {word: len(word) for word in VOCABULARY}, 0.8
    )
    return index.matches(licenses.split_words(text.encode()))


def reference_phrase_stats(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    hits = [
        (n, PHRASES[key])
        for n in range(len(words))
        for key in PHRASES
        if key == (*words[n : n + len(key)],)
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_family_detection_matches_reference(spark, tmp_path):
    rng = Random(1)
    parts = [
        "MIT",
        "mit",
        "Apache",
        "general public",
        "General",
        "LICENSE",
        "license",
        "licenses",
        "é",
    ]
    separators = [" ", " ", "_", "\n-", "", "\xa0"]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(n))
        for n in range(60)
    ]
    input_rows = [
        *enumerate(texts),
        (99, generate_text(1, 40_000) + " MIT license"),
        *edge_case_rows(),
    ]
    report = rows(
        queries.license_report(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, input_rows)
        )
    )
    assert_same_rows(
        (row[:6] for row in report),
        ((doc_id, *reference_phrase_stats(text)) for doc_id, text in input_rows),
    )
    assert all(row[5:] == (row[5], row[5], float(row[2] > 0)) for row in report)


def test_idf_counts_each_word_once_per_document(spark):
    docs = create_documents_df(
        spark, [(1, "mit mit license"), (2, "license"), (3, None)]
    )
    idf = licenses.compute_idf(docs, [Template("t", "t", "the MIT license")])
    assert idf == pytest.approx(
        {b"license": 1.28768, b"mit": 1.69315, b"the": 2.38629}, abs=1e-5
    )


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_each_template_matches_own_text_once(template):
    self_matches = [
        match
        for match in find_license_matches(f"x y {template.text} z")
        if match.template == template.name
    ]
    assert self_matches == [
        (
            2,
            1 + len(licenses.split_words(template.text.encode())),
            template.name,
            template.label,
            1.0,
        )
    ]


def test_edited_notice_matches_only_if_key_phrases_are_intact():
    [match] = find_license_matches(
        MIT_NOTICE.replace("documentation", "manuals and").replace(
            "any person", "anybody"
        )
    )
    assert match.label == "mit" and 0.8 <= match.score < 1
    assert not find_license_matches(MIT_NOTICE.replace("is hereby", "is not hereby"))
    assert not find_license_matches(
        MIT_NOTICE.replace("without restriction", "with one restriction")
    )
    assert len(find_license_matches(f"{MIT_NOTICE}\n{MIT_NOTICE}")) == 2


def test_distinguishes_similar_license_names():
    assert [
        match.label for match in find_license_matches("Licensed under CC BY-NC 4.0.")
    ] == ["cc-by-nc-4.0"]
    assert {match.label for match in find_license_matches(NOTICES[3].text)} == {
        "gpl",
        "gpl-3.0",
    }


def test_rare_word_index_finds_same_notices_as_full_index(monkeypatch):
    rng = Random(2)
    texts = [
        " ".join(
            w if rng.random() > 0.1 else "x" for w in rng.choice(NOTICES).text.split()
        )
        for _ in range(200)
    ]
    rare_word_matches = [
        [match.template for match in find_license_matches(text)] for text in texts
    ]
    monkeypatch.setattr(
        licenses._WeightedTemplate,
        "anchors",
        lambda self, min_score: range(len(self.words)),
    )
    assert rare_word_matches == [
        [match.template for match in find_license_matches(text)] for text in texts
    ]


def test_rejects_template_missing_its_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        licenses.TemplateIndex(
            [Template("t", "t", "some words", ("others",))],
            defaultdict(lambda: 1.0),
            0.8,
        )


def test_empty_input_returns_no_rows(spark):
    assert rows(licenses.scan_licenses(create_documents_df(spark, []))) == []
