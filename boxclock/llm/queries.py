"""Queries that run each corpus operator with its production settings on the tables in a folder.

The input tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from boxclock.llm.decontamination import measure_contamination
from boxclock.llm.documents import sample_labelled_docs, read_table
from boxclock.llm.jaccard_join import jaccard_components
from boxclock.llm.licenses import scan_licenses
from boxclock.llm.line_dedup import dedup_lines
from boxclock.llm.paragraph_dedup import dedup_paragraphs
from boxclock.llm.phrase_index import PhraseIndex
from boxclock.llm.pieces import encode_and_verify_pieces
from boxclock.llm.quality import fit_log_ratios, evaluate_quality
from boxclock.llm.token_files import read_token_files, write_token_files
from boxclock.llm.toxicity import fit_toxicity, score_toxicity
from boxclock.sources.folders import create_scratch_folder


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of document IDs excluded from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the holdout set, then score every document."""
    docs_df = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored_df = score_toxicity(docs_df.select("doc_id", "text"), model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def paragraph_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long paragraphs and passages that also appear in an earlier document."""
    return dedup_paragraphs(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses each document names or quotes, along with their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark."""
    index = PhraseIndex.build(
        read_table(spark, folder, "documents"), f"{create_scratch_folder(spark)}/index"
    )
    return measure_contamination(index, read_table(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether the IDs decode to the original text."""
    return encode_and_verify_pieces(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    return dedup_lines(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files, read them back, and return each document's offset and checksum."""
    path = f"{create_scratch_folder(spark)}/tokens"
    write_token_files(read_table(spark, folder, "documents"), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession, folder: str, max_trusted: int = 200_000
) -> DataFrame:
    """Evaluate each document against the full corpus and up to ``max_trusted`` documents labelled as high quality."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels")
    trusted_df = sample_labelled_docs(
        docs_df, labels_df.filter("quality = 1"), "quality", max_trusted
    )
    return evaluate_quality(docs_df, fit_log_ratios(trusted_df, docs_df))
