import math
import random
from collections import Counter

import pytest

from boxclock.llm import queries
from boxclock.llm.documents import sample_labelled_docs, read_table
from boxclock.llm.quality import fit_log_ratios, evaluate_quality
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    sample_rows,
    split_on_whitespace,
)
from tests.support import collect_rows, sorted_rows

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(rows):
    result = []
    for doc_id, text in rows:
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        result.append((doc_id, *metrics, failed))
    return sorted_rows(result)


def test_metrics_match_brute_force_with_edge_cases(spark):
    rng = random.Random(10)
    parts = ["a ", "a ", "b ", "A\n", "é#\t", "\n", "<|> "]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randrange(90)))) for i in range(300)
    ] + edge_case_rows()
    assert collect_rows(
        evaluate_quality(documents(spark, rows, clashing=True), [0.0]), *MEASURES
    ) == brute_force(rows)


def test_log_ratios_match_trusted_and_corpus_multinomials(spark):
    trusted = [(1, "good " * 3000)]
    corpus = [(1, "good " * 3000), (2, "junk " * 3000)]
    ratios = fit_log_ratios(
        documents(spark, trusted), documents(spark, corpus), buckets=64, prior=0.01
    )
    (_, good_ratio), (_, junk_ratio) = collect_rows(
        evaluate_quality(documents(spark, corpus), ratios), "doc_id", "log_ratio"
    )
    assert good_ratio == pytest.approx(math.log(2), abs=0.01)
    assert junk_ratio == pytest.approx(math.log(0.64 / 6000), abs=0.01)


@pytest.mark.parametrize(("ratio", "kept"), [(-0.05, True), (-0.05001, False)])
def test_threshold_is_inclusive_regardless_of_length(spark, ratio, kept):
    rows = [
        (length, " ".join(random_words(length, length))) for length in (9, 10, 7000)
    ]
    scored = evaluate_quality(documents(spark, rows), [ratio])
    assert collect_rows(scored, "doc_id", "kept") == [
        (9, False),
        (10, kept),
        (7000, kept),
    ]


def test_log_ratios_are_zero_without_trusted_text(spark):
    empty = documents(spark, [])
    assert (
        fit_log_ratios(
            empty, documents(spark, edge_case_rows(), clashing=True), buckets=8
        )
        == [0.0] * 8
    )
    assert (
        evaluate_quality(empty, fit_log_ratios(empty, empty, buckets=8)).collect() == []
    )


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    trusted = sample_labelled_docs(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0"), "quality", 10_000
    )
    scored = evaluate_quality(
        docs.filter("doc_id % 2 = 1").repartition(4),
        fit_log_ratios(trusted, docs.repartition(4)),
    )
    by_label = (
        scored.join(labels, "doc_id")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    keep_rates = dict(by_label.avg("kept").collect())
    assert keep_rates[1] > 0.96 and keep_rates[0] < 0.05


def test_sample_matches_brute_force(spark, sample):
    assert collect_rows(
        queries.quality_verdicts(spark, sample), *MEASURES
    ) == brute_force(sample_rows(spark, sample))
