import random
import re
from itertools import combinations

import pytest

from boxclock.llm import queries
from boxclock.llm.linking import BlockingConfig
from boxclock.llm.paragraph_dedup import DedupConfig, dedup_paragraphs
from tests.llm.corpus import (
    documents,
    least_connected,
    edge_case_rows,
    random_words,
    sample_rows,
    shingle_set,
)
from tests.support import collect_rows, sorted_rows


def brute_force(rows, config):
    """Compute the expected output by exhaustively comparing paragraphs and word windows."""
    paragraphs, first_seen, removed = [], {}, {doc_id: set() for doc_id, _ in rows}
    for doc_id, text in sorted(rows):
        data = text.encode().lower()
        words = list(re.finditer(rb"\S+", data))
        if (
            len(words) >= config.min_words
            and first_seen.setdefault(text, doc_id) < doc_id
        ):
            removed[doc_id].update(range(len(data)))
        for window in zip(*(words[offset:] for offset in range(config.min_words))):
            if (
                first_seen.setdefault(tuple(word[0] for word in window), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(window[0].start(), window[-1].end()))
        lines = (
            line
            for line in re.finditer(rb"\S[^\n]*\s*", data)
            if len(line[0].split()) >= config.min_words
        )
        paragraphs += [
            ((doc_id, *line.span()), shingle_set(line[0].split(), config.shingle_words))
            for line in lines
        ]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(paragraphs, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    for (doc_id, start, end), canonical_span in least_connected(
        [span for span, _ in paragraphs], edges
    ).items():
        if canonical_span[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return [
        (
            doc_id,
            bytes(
                byte for i, byte in enumerate(text.encode()) if i not in removed_offsets
            ).decode(),
            len(removed_offsets),
        )
        for doc_id, text in sorted(rows)
        for removed_offsets in [removed[doc_id]]
    ]


def test_removes_near_duplicate_paragraph_and_exact_duplicate_passage(spark):
    paragraph = random_words(1, 80)
    passage = random_words(2, 50)
    near_duplicate = " ".join(paragraph[:40] + ["changed"] + paragraph[41:])
    short_overlap = " ".join(random_words(3, 40) + passage[1:] + random_words(4, 40))
    rows = [
        (
            1,
            f"{' '.join(paragraph)}\nquote: {' '.join(passage)} {' '.join(random_words(5, 90))}",
        ),
        (2, f"Überschrift\n{near_duplicate}\nlast line"),
        (3, f"{' '.join(random_words(6, 30))} {' '.join(passage).upper()} after"),
        (4, short_overlap),
    ]
    result = {
        row.doc_id: row for row in dedup_paragraphs(documents(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 4)] == [
        rows[0][1],
        "Überschrift\nlast line",
        short_overlap,
    ]
    assert result[2].removed_spans == [(13, 14 + len(near_duplicate))]
    assert result[3].text.split() == [*random_words(6, 30), "after"]


def test_matches_brute_force_with_large_paragraph_cluster(spark, as_on_a_cluster):
    rng, rows = random.Random(2), []
    for doc_id in range(150):
        lines = []
        for seed in (0, rng.randrange(25), rng.randrange(400)):
            words = random_words(seed, 14 + (seed + 20) % 23)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["é", "X", "x"])
            lines.append(" ".join(words))
        rows.append(
            (doc_id, rng.choice(["\n", "\n\n ", " "]).join(rng.sample(lines, 3)))
        )
    config = DedupConfig(min_words=20, shingle_words=2, recall=0.999999)
    result = dedup_paragraphs(
        documents(spark, rows), config, BlockingConfig(sets=8, direct_blocks=2)
    )
    assert collect_rows(result, "doc_id", "text", "removed_bytes") == brute_force(
        rows, config
    )


def test_recall_at_similarity_threshold(spark):
    rows = []
    for pair_id in range(600):
        words = [f"{pair_id}-{i}" for i in range(94)]
        near_duplicate = [*words[:30], "one", *words[31:60], "two", *words[61:]]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(near_duplicate)),
        ]
    removed = collect_rows(
        dedup_paragraphs(documents(spark, rows)).filter("removed_bytes > 0"),
        "doc_id",
        "text",
    )
    assert len(removed) >= 0.985 * 600
    assert all(doc_id % 2 and text == "" for doc_id, text in removed)


def test_lsh_banding_is_tuned_for_target_recall():
    assert DedupConfig().banding() == (14, 5)
    with pytest.raises(ValueError, match="recall"):
        DedupConfig(threshold=0.1, max_hashes=4).banding()


def test_preserves_edge_case_rows_and_deduplicates_long_texts(spark):
    paragraph = " ".join(random_words(7, 60))
    rows = [
        *edge_case_rows(),
        (1, f"{paragraph}\n{paragraph}"),
        (1, f"{paragraph}\n{paragraph}"),
        (None, paragraph),
    ]
    docs = documents(
        spark, [*rows, (9500, rows[6][1].strip()), (9501, rows[7][1])], clashing=True
    )
    expected = sorted_rows((*row, "mine") for row in [*rows, (9500, ""), (9501, "")])
    assert collect_rows(dedup_paragraphs(docs), "doc_id", "text", "start") == expected


def test_empty_table(spark):
    assert dedup_paragraphs(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    result = collect_rows(
        queries.paragraph_dedup(spark, sample), "doc_id", "text", "removed_bytes"
    )
    assert result == brute_force(sample_rows(spark, sample), DedupConfig())
