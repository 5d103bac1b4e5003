import random

import pytest

from boxclock.llm import definitions, queries
from boxclock.llm.line_dedup import dedup_lines
from tests.llm.corpus import assert_matches_corpus_sql, documents, edge_case_rows
from tests.support import collect_rows, sorted_rows


def brute_force(rows, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            content = tuple(lines[i].strip() for i in indices)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        result.append((doc_id, "\n".join(remaining_lines), sorted(removed)))
    return result


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (2, "x\na\nb\n\n c \nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "p\nq\nr\np\nq\nr"),
        (5, "a\nb\nc\nd"),
    ]
    assert collect_rows(dedup_lines(documents(spark, rows))) == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [1, 2, 3, 4, 5]),
        (3, "a\nb", []),
        (4, "p\nq\nr", [3, 4, 5]),
        (5, "", [0, 1, 2, 3]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_with_common_footer(spark, as_on_a_cluster, window):
    rng = random.Random(window)
    lines = ["a", "b", " a", "c\r", "", " ", "d", "é", "f", "g"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(450)]
    rows = [
        (i, text + "\nhome\nabout\ncontact" * (i % 3 == 0))
        for i, text in enumerate(texts)
    ]
    assert collect_rows(dedup_lines(documents(spark, rows), window)) == brute_force(
        rows, window
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    assert collect_rows(
        result, "doc_id", "text", "removed_lines", "row", "`dotted.name`"
    ) == [(*row, [], "mine", "mine") for row in sorted_rows(edge_case_rows())]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "d\ne\nf"),
        (2, "x\ny\nz"),
        (2, "x\ny\nz"),
    ]
    expected = [(None, "a\nb\nc"), (1, ""), (1, ""), *rows[3:]]
    assert (
        collect_rows(dedup_lines(documents(spark, rows)), "doc_id", "text") == expected
    )


def test_deduplicates_long_run_of_identical_lines(spark):
    assert collect_rows(
        dedup_lines(documents(spark, [(1, "\n".join(["again"] * 50_000))])), "text"
    ) == [("again",)]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        queries.line_dedup(spark, sample), sample, definitions.LINE_DEDUP_SQL
    )
