"""Find training documents that contain passages from a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
)

from boxclock.llm.documents import index_range, text_or_empty
from boxclock.llm.phrase_index import PhraseIndex, extract_terms


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Build one query per word n-gram, keyed by ``item_id``. An item shorter than ``ngram_size`` yields one query."""
    items = benchmark.select(
        col("item_id").alias("query_id"), extract_terms(text_or_empty()).alias("words")
    )
    ngram_starts = items.withColumn(
        "start", explode(index_range(greatest(size("words") - ngram_size + 1, lit(1))))
    )
    return ngram_starts.select(
        "query_id", F.slice("words", col("start") + 1, ngram_size).alias("terms")
    )


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed row is covered by the n-grams from `build_benchmark_ngrams`.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``n_items``, ``items_sha256``
    (of the comma-separated ``item_ids``), ``contaminated`` (at least one word and at least
    ``min_hit_percent`` of all words match) and ``item_ids`` (distinct, sorted as strings). With ``slop``,
    an n-gram also matches if up to that many words were inserted into it.

    Null and empty texts have no words, in both corpus and benchmark. An item with a null id counts toward
    ``n_hit`` but is not listed. Corpus rows are scored independently, regardless of id. Other columns are ignored.
    """
    matches = index.find(build_benchmark_ngrams(benchmark, ngram_size), slop)
    preceding_window = (
        Window.partitionBy("segment", "row")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_counted_word = greatest(
        F.max("last_word").over(preceding_window), col("first_word") - 1
    )
    hits = (
        matches.withColumn(
            "newly_hit", greatest(col("last_word") - last_counted_word, lit(0))
        )
        .groupBy("segment", "row")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("query_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    item_ids = coalesce("item_ids", array())
    return (
        index.documents()
        .join(hits, ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            size(item_ids).cast("long").alias("n_items"),
            sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
            item_ids.alias("item_ids"),
        )
    )
