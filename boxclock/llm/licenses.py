"""Detect license names and notices, including reworded ones, by n-gram matching with diagonal voting.

Each word n-gram that a document shares with a template votes for the alignment diagonal
``document position - template position``. A verbatim notice has all its matches on one diagonal. An
inserted or deleted word shifts later matches to an adjacent diagonal, so nearby diagonals are merged
before a span is scored against the template's length.

Words are runs of ASCII letters, digits and non-ASCII characters, compared case-insensitively and
indexed from 0. Null text has no words. Duplicate rows count as one document, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxclock.llm.documents import DOCUMENT_KEY, index_range, select_key_and_text
from boxclock.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from boxclock.llm.words import ALPHANUMERIC
from boxclock.operators.rows import constant_rows

# Limit the total template size because the templates are broadcast.
_MAX_TEMPLATE_CHARS = 5_000_000
# The allowed gap between merged diagonals grows by one per this many template words, up to _MAX_DRIFT.
_WORDS_PER_DRIFT = 10
_MAX_DRIFT = 8


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``label``, ``first_word``, ``last_word``, ``score``.

    The score is the number of matched template words divided by the template length or the span length,
    whichever is greater. A template shorter than ``ngram_size`` is a single n-gram; one without words is ignored.
    """
    spans = _score_spans(docs, templates, ngram_size).filter(col("score") >= min_score)
    return spans.select("doc_id", "label", "first_word", "last_word", "score")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Aggregate the `find_license_spans` matches per document, including documents with no matches.

    ``n_base`` counts the matches of base templates, and ``first_word`` and ``last_word`` are their minimum
    and maximum start positions, or null. ``base_labels`` and ``labels`` are sorted and comma-separated.
    ``score`` is the highest span score, or 0, and ``spans`` lists all matching spans.
    """
    is_match = col("score") >= min_score
    base_start = when(is_match & col("is_base"), col("first_word"))

    def concat_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    span = struct("first_word", "last_word", "label", "score")
    return (
        _score_spans(docs, templates, ngram_size)
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_labels(is_match & col("is_base")).alias("base_labels"),
            concat_labels(is_match).alias("labels"),
            F.max(when(is_match, col("score")).otherwise(0.0)).alias("score"),
            sort_array(collect_list(when(is_match, span))).alias("spans"),
        )
        .drop("text_hash")
    )


def _score_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return a scored span per run of nearby diagonals. A document with no matches gets one row with a null score."""
    matches = _match_template_ngrams(
        docs,
        _build_template_ngrams(docs.sparkSession, templates, ngram_size),
        _get_ngram_sizes(templates, ngram_size),
    )
    group_keys = [
        *DOCUMENT_KEY,
        "n_words",
        "template",
        "label",
        "is_base",
        "template_words",
    ]
    diagonals = matches.groupBy(
        *group_keys, (col("position") - col("offset")).alias("diagonal")
    ).agg(
        flatten(collect_set(sequence("offset", col("offset") + col("k") - 1))).alias(
            "covered"
        ),
        F.min("position").alias("first_word"),
        F.max(col("position") + col("k") - 1).alias("last_word"),
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("diagonal")
    allowed_drift = least(
        floor(col("template_words") / _WORDS_PER_DRIFT), lit(_MAX_DRIFT)
    )
    is_run_start = col("diagonal") - lag("diagonal").over(window_spec) > allowed_drift
    runs = diagonals.repartition(*DOCUMENT_KEY).withColumn(
        "run", count_if(is_run_start).over(window_spec)
    )
    spans = runs.groupBy(*group_keys, "run").agg(
        F.size(array_distinct(flatten(collect_set("covered")))).alias("n_covered"),
        F.min("first_word").cast("long").alias("first_word"),
        F.max("last_word").cast("long").alias("last_word"),
    )
    length = greatest("template_words", col("last_word") - col("first_word") + 1)
    return spans.withColumn("score", col("n_covered") / length)


def _match_template_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Join document n-grams to template n-grams by hash, comparing the words to rule out hash collisions.

    Each document's first n-gram is kept even if unmatched, so its word count is computed in the same pass.
    """
    words = col("words")
    position = col("position")
    positions = (
        select_key_and_text(docs)
        .select(*DOCUMENT_KEY, _words(col("text")).alias("words"))
        .select("*", posexplode_outer(words).alias("position", "word"))
    )
    hashes = [
        xxhash64("word", *(get(words, position + offset) for offset in range(1, size)))
        for size in ngram_sizes
    ]
    doc_ngrams = positions.withColumn("rolling_hash", explode(array(*hashes)))
    join_condition = (col("rolling_hash") == xxhash64("gram")) & (
        F.slice(words, position + 1, col("k")) == col("gram")
    )
    matches = doc_ngrams.join(
        broadcast(template_ngrams), join_condition, "left"
    ).filter("template IS NOT NULL OR coalesce(position, 0) = 0")
    return matches.withColumn("n_words", F.size(words).cast("long"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {_MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    schema = {
        "template": "int",
        "label": "string",
        "text": "string",
        "is_base": "boolean",
    }
    return (
        constant_rows(
            spark,
            schema,
            [
                (template_id, *template)
                for template_id, template in enumerate(templates)
            ],
        )
        .withColumn("wording", _words(col("text")))
        .withColumn("template_words", F.size("wording"))
        .filter("template_words > 0")
        .withColumn("k", least("template_words", lit(ngram_size)))
        .withColumn(
            "offset", explode(index_range(col("template_words") - col("k") + 1))
        )
        .withColumn("gram", F.slice("wording", col("offset") + 1, col("k")))
        .drop("text", "wording")
    )


def _get_ngram_sizes(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[int]:
    lengths = {
        len(ALPHANUMERIC.findall(template.text.lower())) for template in templates
    }
    return sorted(
        {length for length in lengths if 0 < length < ngram_size} | {ngram_size}
    )


def _words(text: Column) -> Column:
    # Replace the Kelvin sign first: it is the only non-ASCII character that lowercases to a plain ASCII letter.
    lowercased = lower(
        replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    )
    return regexp_extract_all(lowercased, lit(ALPHANUMERIC.pattern), 0)
