from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from boxclock.sources.folders import materialize
from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import collect_rows, sorted_rows

FOOTER = "home\nabout\ncontact"


def random_line(seed, n_words=80):
    return " ".join(random_words(seed, n_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, random_line(50, 20))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    # The insults are synthetic test data.
    rows = [
        (doc_id, random_line(doc_id, 20) + " idiot" * (doc_id % 4 == 0))
        for doc_id in range(100, 200)
    ] + edge_case_rows()
    rows += [
        (1, f"{random_line(1)} you idiot"),
        (2, f"{random_line(2)}\n{FOOTER}"),
        (3, f"{random_line(3)}\n{FOOTER}"),
        (4, f"{FOOTER}\n"),
        (5, random_line(5)),
        (6, f"{random_line(5)} and so on"),
        (7, f"{random_line(7)} {random_line(50, 20)}"),
    ]
    docs = materialize(
        documents(spark, rows, clashing=True).withColumn(
            "n_chars", length("text").cast("long")
        )
    )
    dropped_by_stage = [{1, *range(100, 200, 4)}, {4}, {6}, {7}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        result = materialize(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        assert collect_rows(result, "doc_id") == [
            row for row in collect_rows(docs, "doc_id") if row[0] not in dropped_ids
        ]
        docs = result

    texts = [
        (doc_id, random_line(3) if doc_id == 3 else text)
        for doc_id, text in rows
        if doc_id not in set().union(*dropped_by_stage)
    ]
    expected = [
        (doc_id, text, None if text is None else len(text), "mine", "mine")
        for doc_id, text in texts
    ]
    assert collect_rows(
        docs, "doc_id", "text", "n_chars", "score", "removed_lines"
    ) == sorted_rows(expected)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_rows(encoded, "doc_id", "round_trip") == sorted_rows(
        (doc_id, True) for doc_id, _ in texts
    )


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_encodes_sample_and_cleans_up_intermediate_tables(spark, sample):
    def list_stored_tables():
        return {
            file.parent
            for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        }

    tables_before = list_stored_tables()
    encoded = collect_rows(
        corpus_pipeline.run(spark, sample), "piece_ids", "round_trip"
    )
    assert len(list_stored_tables() - tables_before) == 1
    assert 150 < len(encoded) < 200
    assert len({tuple(ids) for ids, round_trip in encoded if round_trip}) == len(
        encoded
    )
