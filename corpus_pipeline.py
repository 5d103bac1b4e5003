"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts pass every filter and produce no token ids. Duplicate rows count as one document
and are kept or dropped together. Rows with a null id are never treated as near duplicates. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from boxclock.llm.decontamination import measure_contamination
from boxclock.llm.documents import read_table, exclude_doc_ids
from boxclock.llm.jaccard_join import jaccard_components
from boxclock.llm.line_dedup import dedup_lines
from boxclock.llm.phrase_index import PhraseIndex
from boxclock.llm.pieces import encode_and_verify_pieces
from boxclock.llm.queries import is_held_out
from boxclock.llm.steps import materialize_job
from boxclock.llm.toxicity import fit_toxicity, score_toxicity
from boxclock.session import build_session
from boxclock.sources.folders import temporary_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training labels and drop the documents it predicts are toxic."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs.select(struct("*").alias("document"), "text"), model)
    return scored.filter("predicted = 0").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become blank."""
    metadata = struct("*").withField("text", lit(""))
    deduped = dedup_lines(docs.select("doc_id", "text", metadata.alias("document")))
    is_unchanged = size("removed_lines") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(length)
        )
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on five-word shingles and keep the lowest id per cluster."""
    duplicate_ids = materialize_job(
        spark,
        lambda: jaccard_components(docs)
        .filter("doc_id != component_id")
        .select("doc_id"),
    )
    return exclude_doc_ids(docs, duplicate_ids)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    with temporary_folder(spark) as temp_dir:
        index = PhraseIndex.build(docs, f"{temp_dir}/index")
        benchmark = read_table(spark, sf_dir, "benchmark")
        contaminated_ids = materialize_job(
            spark,
            lambda: measure_contamination(index, benchmark)
            .filter("contaminated")
            .select("doc_id"),
        )
    return exclude_doc_ids(docs, contaminated_ids)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    return _run_stages([stage for _, stage in STAGES], spark, sf_dir)


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output.

    A stage's input is deleted once its output is written, so at most two versions of the corpus are stored.
    """
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    return materialize_job(
        spark,
        lambda: last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
