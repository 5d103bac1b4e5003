import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, struct

from boxclock.llm.token_trees import EDITS_TYPE, apply_edits, count_tokens
from boxclock.sources.folders import materialize
from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import collect_rows, sorted_rows

TEXT_FRAGMENTS = [*"ab1.é日🙂   \n\t '", "s", "ll", " the", " word", "<|endoftext|>"]


def edits_to_column(*edits):
    def make_field(value, name, dtype):
        return lit(value).cast(dtype).alias(name)

    names = ("start", "end", "replacement")
    dtypes = ("long", "long", "string")
    return array(
        *(
            struct(*map(make_field, edit, names, dtypes)) if edit else lit(None)
            for edit in edits
        )
    )


def random_edits(rng, text):
    starts = sorted(rng.randint(0, len(text)) for _ in range(rng.randrange(6)))
    limits = [*starts[1:], len(text)]
    ends = [
        min(start + rng.choice([0, 1, 1, 5, 200]), limit)
        for start, limit in zip(starts, limits)
    ]
    sizes = rng.choices([0, 1, 2, 900], [8, 8, 4, 1], k=len(starts))
    return [
        (start, end, "".join(rng.choices(TEXT_FRAGMENTS, k=size)))
        for start, end, size in zip(starts, ends, sizes)
    ]


def test_token_counts_stay_exact_after_successive_edits(spark, whole_text_ids):
    rng = random.Random(4)
    texts = {
        doc_id: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(500)))
        for doc_id in range(300)
    }
    counts_df = count_tokens(documents(spark, list(texts.items())))
    for _ in range(4):
        edits = {doc_id: random_edits(rng, text) for doc_id, text in texts.items()}
        for doc_id, doc_edits in edits.items():
            for start, end, replacement in reversed(doc_edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        edits_df = spark.createDataFrame(
            list(edits.items()), f"doc_id long, edits {EDITS_TYPE}"
        )
        counts_df = materialize(
            apply_edits(counts_df.join(edits_df, "doc_id"), col("edits")).drop("edits")
        )
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(whole_text_ids(row.text)),
            )
            for sums in row.token_tree:
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_handles_edits_at_every_position_including_leaf_boundaries(
    spark, whole_text_ids
):
    text = " ".join(["it", "s", "\nwell", " we", "ll"] * 12)
    changes = [(0, "'"), (0, "\n"), (1, ""), (1, " "), (2, "")]
    edits = [
        ([(start, start + length, replacement)],)
        for start in range(len(text) + 1)
        for length, replacement in changes
    ]
    docs_df = spark.createDataFrame(edits, f"edits {EDITS_TYPE}").withColumn(
        "text", lit(text)
    )
    result = collect_rows(
        apply_edits(count_tokens(docs_df), col("edits")), "text", "n_tokens"
    )
    assert result == [
        (edited_text, len(whole_text_ids(edited_text))) for edited_text, _ in result
    ]


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    counts_df = count_tokens(
        documents(spark, [(1, " ".join(random_words(0, 200_000)))])
    )
    assert (
        apply_edits(counts_df, edits_to_column((500_000, 500_003, "new")))
        .first()
        .reencoded_chars
        < 250
    )


def test_handles_overlapping_same_start_out_of_range_and_null_edits(
    spark, whole_text_ids
):
    edits = edits_to_column(
        (8, 99, "!"),
        (2, 5, "A"),
        (4, 6, None),
        None,
        (None, 1, "no"),
        (-3, -1, "<"),
        (7, 0, "x"),
        (7, 7, "y"),
    )
    edited_df = apply_edits(count_tokens(documents(spark, [(1, "0123456789")])), edits)
    assert collect_rows(edited_df, "text", "n_tokens") == [
        ("<01A6xy7!", len(whole_text_ids("<01A6xy7!")))
    ]


def test_handles_edge_case_rows_with_and_without_edits(spark, whole_text_ids):
    counts_df = count_tokens(documents(spark, edge_case_rows(), clashing=True))
    for edits, transform in (
        (lit(None), lambda text: text),
        (edits_to_column((0, 0, "So ")), lambda text: f"So {text or ''}"),
    ):
        expected = [
            (doc_id, transform(text), len(whole_text_ids(transform(text))), "mine")
            for doc_id, text in edge_case_rows()
        ]
        assert collect_rows(
            apply_edits(counts_df, edits), "doc_id", "text", "n_tokens", "edited"
        ) == sorted_rows(expected)


def test_rejects_stale_token_tree(spark):
    stale_df = count_tokens(documents(spark, [(1, "short")])).withColumn(
        "text", lit("no longer short")
    )
    with pytest.raises(PythonException, match="count its tokens again"):
        apply_edits(stale_df, lit(None)).collect()


def test_handles_empty_input(spark):
    assert apply_edits(count_tokens(documents(spark, [])), lit(None)).collect() == []
