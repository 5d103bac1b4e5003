"""Keep documents that read more like a trusted sample than like the corpus at large.

Words and word pairs are hashed into a fixed number of buckets, which gives one multinomial for the
trusted texts and one for the whole corpus. A document's score is the mean log-likelihood ratio of its
n-grams (Xie et al. 2023, "Data Selection for Language Models via Importance Resampling"). Instead of
resampling, a fixed threshold decides. Ratios are summed as integers, so the verdict is the same on every run.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from boxclock.llm.documents import index_range, bind_once, text_or_empty
from boxclock.llm.words import NON_SPACE

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5
_SYMBOLS = "[#*$%&|<>]"
_UNITS_PER_NAT = 100_000


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, buckets: int = 1 << 14, prior: float = 20.0
) -> list[float]:
    """``log(P_trusted / P_corpus)`` for each bucket, from all texts of both tables.

    The trusted counts are smoothed with ``prior`` n-grams per bucket, spread as in the corpus. Little
    trusted text thus gives ratios near 0, and none gives exactly 0. Only the bucket totals are collected.
    """
    sides = [(trusted, True), (corpus, False)]
    upper, lower = (
        docs.select(text_or_empty().alias("text"), lit(flag).alias("trusted"))
        for docs, flag in sides
    )
    hashes = bind_once(
        _hash_words(_words(col("text"))),
        lambda words: concat(words, _hash_bigrams(words)),
    )
    grams = upper.union(lower).select("trusted", explode(hashes).alias("hash"))
    counts = {True: [0] * buckets, False: [1] * buckets}
    for is_trusted, bucket, count in (
        grams.groupBy("trusted", pmod("hash", lit(buckets))).count().collect()
    ):
        counts[is_trusted][bucket] += count
    added = prior * buckets
    n_trusted = sum(counts[True])
    n_corpus = sum(counts[False])
    return [
        math.log((in_trusted * n_corpus / in_corpus + added) / (n_trusted + added))
        for in_trusted, in_corpus in zip(counts[True], counts[False])
    ]


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = -0.05
) -> DataFrame:
    """Measure and judge every row, without a shuffle. Words are runs of anything but ASCII white space.

    Returns ``doc_id`` and

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside a five-word window that the text has more than once;
    - ``base_failed``: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` at least ``min_log_ratio``;
    - ``log_ratio``: the mean of `fit_log_ratios` over the text's n-grams, or 0 if it has none.

    A null text counts as empty and fails. Each row is judged alone, whatever its id; other columns are ignored.
    """
    units = [round(ratio * _UNITS_PER_NAT) for ratio in log_ratios]
    weights = from_json(lit(json.dumps(units)), "array<int>")
    text, words = col("text"), col("words")

    def weight_of(hashes: Column) -> Column:
        return _array_sum(hashes, lambda gram: weights[pmod(gram, lit(len(units)))])

    def gram_measures(singles: Column) -> Column:
        return bind_once(
            _hash_bigrams(singles),
            lambda pairs: struct(
                (weight_of(singles) + weight_of(pairs)).alias("weight"),
                _count_repeated_words(pairs).alias("n_repeat_words"),
            ),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE.pattern))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOLS)),
        "n_dup_lines": bind_once(
            lines, lambda filled: size(filled) - size(array_distinct(filled))
        ),
    }
    # A generator is a barrier to the optimizer, which would otherwise repeat this work in every later filter.
    measured = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", _words(text))
        .select("*", inline(array(bind_once(_hash_words(words), gram_measures))))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .select("doc_id", *counts, "n_repeat_words", "weight")
    )
    n_words = col("n_words")
    weight = col("weight")
    n_grams = greatest(2 * n_words - 1, lit(1))
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    verdicts = {
        "base_failed": failed,
        "kept": ~failed & (weight >= round(min_log_ratio * _UNITS_PER_NAT) * n_grams),
        "log_ratio": weight / n_grams / _UNITS_PER_NAT,
    }
    return measured.withColumns(verdicts).drop("weight")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(NON_SPACE.pattern), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_bigrams(singles: Column) -> Column:
    count = greatest(size(singles) - 1, lit(0))
    return zip_with(
        F.slice(singles, 1, count),
        F.slice(singles, 2, count),
        lambda one, two: xxhash64(one, two),
    )


def _count_repeated_words(pairs: Column) -> Column:
    """Count the words in repeated windows. Sorting brings equal windows together, and most texts need none."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                get(ordered, rank - 1)["hash"], get(ordered, rank + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, rank: least(get(starts, rank + 1) - start, window_words),
            )
        )

    def count(windows: Column) -> Column:
        placed = transform(
            windows,
            lambda window, start: struct(window.alias("hash"), start.alias("start")),
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats,
            bind_once(bind_once(sort_array(placed), repeated_starts), covered),
        ).otherwise(0)

    window_words = lit(_REPEAT_WINDOW)
    starts = index_range(size(pairs) - _REPEAT_WINDOW + 2)
    # The pairs at these three offsets span the five words of a window.
    return bind_once(
        transform(
            starts,
            lambda start: xxhash64(pairs[start], pairs[start + 2], pairs[start + 3]),
        ),
        count,
    )


def _array_sum(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(
        values, lit(0).cast("long"), lambda total, value: total + term(value)
    )
