import random

import pytest

from boxclock.llm import queries
from boxclock.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from boxclock.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import documents, edge_case_rows, random_words, sample_rows, terms
from tests.support import collect_rows, sorted_rows

BASE = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def brute_force(rows):
    result = []
    for doc_id, text in set(rows):
        words = terms(text)
        matches = [
            (start, label)
            for label, phrase in BASE.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        result.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return sorted_rows(result)


def test_base_phrase_scan_matches_brute_force_with_edge_cases(spark, as_on_a_cluster):
    rng = random.Random(3)
    words = [
        "MIT",
        "license",
        "License,",
        "apache",
        "General",
        "public",
        "mİt",
        "licenseé",
        "_",
        "mit-license\n",
    ]
    rows = [
        (i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(200)
    ] + edge_case_rows()
    rows.append((500, "MIT license " * 5000))
    assert collect_rows(
        scan_licenses(documents(spark, rows, clashing=True)), *BASE_COLUMNS
    ) == brute_force(rows)


def test_each_template_matches_its_own_text(spark):
    rows = [
        (i, f"before it: {template.text} (after)")
        for i, template in enumerate(LICENSE_TEMPLATES)
    ]
    expected = {
        (i, label, 2, len(terms(text)) + 1, 1.0)
        for i, (label, text, _) in enumerate(LICENSE_TEMPLATES)
    }
    assert expected <= set(collect_rows(find_license_spans(documents(spark, rows))))


def test_merges_nearby_alignments_and_rejects_low_scoring_spans(spark):
    notice = [f"n{i}" for i in range(40)]
    texts = {
        1: notice[:12] + ["added", "words"] + notice[12:28] + notice[29:],
        2: notice[:20],
        3: notice[:20] + random_words(1, 30) + notice[20:],
        4: notice + notice,
        5: notice[::-1],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    assert collect_rows(
        find_license_spans(
            docs,
            [LicenseTemplate("own", " ".join(notice)), LicenseTemplate("blank", "...")],
        )
    ) == [
        (1, "own", 0, 40, pytest.approx(39 / 41)),
        (4, "own", 0, 39, 1.0),
        (4, "own", 40, 79, 1.0),
    ]


def test_labels_include_base_and_additional_templates(spark):
    rows = [
        (1, "GNU Lesser General Public License. All rights reserved."),
        (2, "nothing of the kind"),
    ]
    assert collect_rows(
        scan_licenses(documents(spark, rows)),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    ) == [
        (1, "gpl", "all-rights-reserved,gpl,lgpl", 1.0),
        (2, "", "", 0.0),
    ]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    assert collect_rows(
        queries.license_scan(spark, sample), *BASE_COLUMNS
    ) == brute_force(sample_rows(spark, sample))
