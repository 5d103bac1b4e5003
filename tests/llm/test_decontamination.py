import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from boxclock.llm import definitions, queries
from boxclock.llm.decontamination import measure_contamination
from boxclock.llm.phrase_index import PhraseIndex, extract_terms
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    edge_case_rows,
    random_words,
    terms,
)
from tests.support import collect_rows, sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if phrase[:1] == [word]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in window if word == term), None) for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1]


@pytest.mark.parametrize("slop", [0, 3])
def test_phrase_and_proximity_search_match_brute_force(
    spark, as_on_a_cluster, tmp_path, slop
):
    rng = random.Random(slop)

    def random_text(word_limit):
        words = ["the", "The,", "of", "cat", "é", "rare"]
        return " ".join(
            rng.choices(words, [5, 5, 6, 3, 2, 1], k=rng.randrange(word_limit))
        )

    rows = [(i, random_text(25)) for i in range(120)]
    phrases = [(i, random_text(6)) for i in range(40)] + [
        (40, "the unheard"),
        (41, None),
    ]
    phrase_queries = spark.createDataFrame(
        phrases * 2, ["query_id", "text"]
    ).withColumn("terms", extract_terms(col("text")))
    result = PhraseIndex.build(documents(spark, rows), str(tmp_path / "index")).find(
        phrase_queries, slop
    )
    assert collect_rows(
        result, "query_id", "doc_id", "first_word", "last_word"
    ) == sorted(
        (str(query_id), doc_id, *span)
        for query_id, phrase in phrases
        for doc_id, text in rows
        for span in matches(terms(text), terms(phrase), slop)
    )


def test_reports_hit_counts_matched_items_and_contamination_flag(spark, tmp_path):
    item = random_words(1, 20)
    items = [(10, " ".join(item)), (9, " ".join(item[5:18])), (9, "Short item!")]
    items += [(None, "nameless"), (3, None), (4, "")]
    texts = {
        1: item + random_words(2, 380),
        2: item + random_words(3, 381),
        3: item[:12] + ["broken"] + item[12:],
        4: ["short", "ITEM", "x", "short-item"],
        5: ["nameless"],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    index = PhraseIndex.build(documents(spark, rows), str(tmp_path / "index"))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA).withColumns(
        {"terms": lit(1), "start": lit(2)}
    )
    result = measure_contamination(index, benchmark)
    assert collect_rows(result.drop("items_sha256")) == [
        (1, 400, 20, 2, True, ["10", "9"]),
        (2, 401, 20, 2, False, ["10", "9"]),
        (3, 21, 0, 0, False, []),
        (4, 5, 4, 1, True, ["9"]),
        (5, 1, 1, 0, True, []),
    ]
    assert (
        result.filter("doc_id = 1").first().items_sha256
        == hashlib.sha256(b"10,9").hexdigest()
    )
    assert (
        measure_contamination(index, benchmark, slop=1)
        .filter("doc_id = 3")
        .first()
        .n_hit
        == 21
    )


def test_edge_case_rows_are_measured_independently(spark, tmp_path):
    rows = edge_case_rows()
    items = [
        (1, " ".join(terms(rows[7][1])[-15:])),
        (2, "spam " * 14),
        (3, "same row"),
        (4, "İ K"),
    ]
    index = PhraseIndex.build(
        documents(spark, rows, clashing=True), str(tmp_path / "index")
    )
    expected_hits = {9004: 2, 9006: 30_000, 9007: 15, 9100: 2}
    result = measure_contamination(index, spark.createDataFrame(items, ITEMS_SCHEMA))
    assert collect_rows(result, "doc_id", "n_words", "n_hit") == sorted_rows(
        (doc_id, len(terms(text)), expected_hits.get(doc_id, 0))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_tables(spark, tmp_path, rows, items):
    index = PhraseIndex.build(documents(spark, rows), str(tmp_path / "index"))
    assert collect_rows(
        measure_contamination(index, spark.createDataFrame(items, ITEMS_SCHEMA)),
        "contaminated",
    ) == [(False,)] * len(rows)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        queries.benchmark_contamination(spark, sample),
        sample,
        definitions.CONTAMINATION_SQL,
    )
