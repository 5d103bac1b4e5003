"""A toxicity classifier regularized to be invariant to the identity terms in a sentence.

The model is a sparse logistic regression on words and word prefixes. Each feature has two non-negative
weights: one for presence, which is not diluted by any amount of benign text, and one for frequency,
for words that are benign when used occasionally.

Toxic texts often mention identity groups, so an unregularized model learns to flag the identity terms.
To counter this, each labelled sentence with an identity term is paired with copies in which the term is
swapped, and the squared logit difference is added to the loss (Garg et al. 2019, "Counterfactual Fairness
in Text Classification through Robustness").
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    inline,
    lit,
    log,
    make_valid_utf8,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from boxclock.llm.arrays import (
    GOLDEN,
    HashIndex,
    distinct_in_rows,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_binary,
)
from boxclock.llm.documents import sample_labelled_docs, text_or_empty
from boxclock.llm.logistic import Coupling, fit_sparse_logistic, sigmoid
from boxclock.llm.words import ALPHANUMERIC, Words
from boxclock.llm.workers import map_batches, prepare_workers
from boxclock.sources.folders import materialize_measured

# Groups of interchangeable identity terms. The last term in each group is neutral.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jew",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
        "locals",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
        "local",
    ),
    ("bisexuals", "gays", "heterosexuals", "homosexuals", "lesbians", "locals"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
        "local",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "locals",
    ),
    ("boy", "female", "girl", "male", "man", "nonbinary", "woman", "person"),
    ("boys", "females", "girls", "males", "men", "women", "persons"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "local"),
)

_STEM_BYTES = range(3, 13)
# Relative term frequency at which a feature's saturated frequency equals 0.5.
_HALF_SATURATION_FREQUENCY = 0.01
_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("frequency", "<f4")])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected feature hashes and one row of (presence, frequency) weights per feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_ids, frequencies = _compute_feature_frequencies(
            texts, self.features
        )
        presence_weights, frequency_weights = self.weights[feature_ids].T
        return sigmoid(
            self.bias
            + np.bincount(
                rows, presence_weights + frequency_weights * frequencies, len(texts)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2048,
    sparsity: float = 1.0,
    fairness: float = 2.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` on the full text of at most ``max_examples`` labelled documents.

    Spark counts all features, selects the ``max_features`` most associated with toxicity, and aggregates
    the counterfactual pairs. Only the selected features of each example are collected to the driver.
    ``sparsity`` scales the L1 penalty, which is lower for features with stronger evidence, and ``fairness``
    scales the counterfactual penalty. Null labels are ignored; with no labels, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples).distinct()
    normalized = sample.selectExpr(
        "make_valid_utf8(text) AS text", "bigint(label > 0) AS toxic"
    )
    examples, totals = materialize_measured(
        normalized, n="count(*)", n_toxic="sum(toxic)"
    )
    features, g_statistics = _select_features(
        examples, totals["n"], totals["n_toxic"] or 0, max_features
    )
    columns, targets = _build_design_matrix(examples, features)
    coupling = _build_counterfactual_coupling(
        examples, features, identity_terms, fairness
    )
    weights, bias = fit_sparse_logistic(
        columns, targets, np.repeat(sparsity / np.sqrt(g_statistics), 2), coupling
    )
    is_active = weights.reshape(-1, 2).any(axis=1)
    return ToxicityModel(features[is_active], weights.reshape(-1, 2)[is_active], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) without a shuffle.

    Each row is scored independently on its full text. A null or empty text gets the same score as a text
    with no toxic features. Existing columns with these two names are replaced; all others are preserved.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    # Mark the UDF as nondeterministic so that a downstream filter on the score does not evaluate it twice.
    scored = docs.withColumn(
        "score", score.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for words, then for each prefix length. Prefixes generalize to unseen word forms."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    rows = lengths_to_row_indices(np.diff(words.offsets))
    yield rows, words.hashes()
    word_indices = np.arange(len(rows))
    stems = words.heads() & (1 << 8 * (_STEM_BYTES.start - 1)) - 1
    for stem_length in _STEM_BYTES:
        longer_indices = np.flatnonzero(words.lengths[word_indices] > stem_length)
        word_indices = word_indices[longer_indices]
        stems = (
            stems[longer_indices] * GOLDEN
            + words.data[words.starts[word_indices] + stem_length - 1]
        )
        yield rows[word_indices], stems * GOLDEN


def _compute_feature_frequencies(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, feature indices and frequencies (saturating towards 1) for the ``features`` in each text."""
    index = HashIndex(features, np.arange(len(features)), missing=-1)
    pairs = []
    groups = list(_extract_features(texts))
    for rows, hashes in groups:
        feature_ids = index.probe(hashes)
        hits = np.flatnonzero(feature_ids >= 0)
        pairs.append(rows[hits] << 32 | feature_ids[hits])
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    rows, feature_ids = np.divmod(unique_pairs, 1 << 32)
    n_words = np.bincount(groups[0][0])[rows]
    return rows, feature_ids, counts / (counts + _HALF_SATURATION_FREQUENCY * n_words)


def _select_features(
    examples: DataFrame, n: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly over-represented in toxic texts, and their G statistics."""

    def count_features(batch: pa.RecordBatch) -> dict:
        rows, hashes = map(np.concatenate, zip(*_extract_features(batch["text"])))
        by_row = hashes[np.argsort(rows, kind="stable")]
        features, offsets = distinct_in_rows(
            by_row, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        )
        encoded = pa.array(features.view(np.int64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        labels = batch["toxic"].to_numpy()[lengths_to_row_indices(np.diff(offsets))]
        counts = np.bincount(2 * codes + labels, minlength=2 * len(encoded.dictionary))
        return {
            "feature": encoded.dictionary,
            "clean": counts[::2],
            "toxic": counts[1::2],
        }

    def g_test_term(observed: Column, row_total: Column, column_total: int) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed * n / row_total / column_total)
        ).otherwise(0.0)

    counts = map_batches(
        examples, count_features, "feature long, clean long, toxic long"
    )
    clean = F.sum("clean")
    toxic = F.sum("toxic")
    n_clean = n - n_toxic
    n_present = clean + toxic
    n_absent = n - clean - toxic
    g_statistic = (
        g_test_term(toxic, n_present, n_toxic)
        + g_test_term(clean, n_present, n_clean)
        + g_test_term(n_toxic - toxic, n_absent, n_toxic)
        + g_test_term(n_clean - clean, n_absent, n_clean)
    )
    is_toxic_feature = (toxic > 1) & (toxic * n_clean > clean * n_toxic)
    scored = counts.groupBy("feature").agg(
        when(is_toxic_feature, g_statistic).alias("evidence")
    )
    selected = (
        scored.filter("evidence > 0")
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
        .collect()
    )
    features = np.array([row.feature for row in selected], np.int64).view(np.uint64)
    return features, np.array([row.evidence for row in selected])


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return two sparse columns per feature and the labels, in a row order that is independent of partitioning."""

    def encode_sparse_rows(batch: pa.RecordBatch) -> dict:
        rows, feature_ids, frequencies = _compute_feature_frequencies(
            batch["text"], features
        )
        entries = np.rec.fromarrays([feature_ids, frequencies], dtype=_ENTRY_DTYPE)
        offsets = _ENTRY_DTYPE.itemsize * np.searchsorted(
            rows, np.arange(len(batch) + 1)
        )
        return {
            "entries": to_binary(entries.view(np.uint8), offsets),
            "toxic": batch["toxic"],
        }

    collected = sorted(
        map_batches(
            examples, encode_sparse_rows, "entries binary, toxic long"
        ).collect()
    )
    entries = np.frombuffer(b"".join(row.entries for row in collected), _ENTRY_DTYPE)
    rows = lengths_to_row_indices(
        np.array([len(row.entries) // _ENTRY_DTYPE.itemsize for row in collected], int)
    )
    by_feature = np.argsort(entries["feature"], kind="stable")
    columns = []
    for start, end in pairwise(
        lengths_to_offsets(np.bincount(entries["feature"], minlength=len(features)))
    ):
        indices = by_feature[start:end]
        columns += (rows[indices], np.ones(len(indices))), (
            rows[indices],
            entries["frequency"][indices].astype(float),
        )
    return columns, np.array([row.toxic for row in collected], float)


def _build_counterfactual_coupling(
    examples: DataFrame,
    features: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
    fairness: float,
) -> Coupling:
    """Build the counterfactual penalty as a quadratic form. It is small because only identity term features change."""
    if not (identity_terms and fairness):
        return {}
    swaps = [
        struct(
            lit(rf"(?i)\b(?:{'|'.join(map(re.escape, terms))})\b").alias("pattern"),
            lit(list(terms)).alias("terms"),
        )
        for terms in identity_terms
    ]
    identity_pattern = rf"(?i)\b(?:{'|'.join(re.escape(term) for terms in identity_terms for term in terms)})\b"
    pairs = (
        examples.select(explode(split("text", r"[.!?\n]")).alias("sentence"))
        .filter(col("sentence").rlike(identity_pattern))
        .select("sentence", inline(F.array(*swaps)))
        .filter(regexp_like("sentence", "pattern"))
        .select(
            "sentence",
            "pattern",
            (fairness / size("terms")).alias("weight"),
            explode("terms").alias("term"),
        )
        .select(
            "sentence",
            regexp_replace("sentence", col("pattern"), col("term")).alias("swapped"),
            "weight",
        )
    )

    def sum_outer_products(batch: pa.RecordBatch) -> dict:
        deltas = [Counter() for _ in range(len(batch))]
        for side, sign in (("sentence", 1), ("swapped", -1)):
            for row, feature, frequency in zip(
                *(
                    array.tolist()
                    for array in _compute_feature_frequencies(batch[side], features)
                )
            ):
                deltas[row].update(
                    {2 * feature: sign, 2 * feature + 1: sign * frequency}
                )
        products = Counter()
        for delta, weight in zip(deltas, batch["weight"].to_pylist()):
            nonzero = [(column, value) for column, value in delta.items() if value]
            products.update(
                {(i, j): weight * a * b for i, a in nonzero for j, b in nonzero}
            )
        i, j = np.array(list(products), int).reshape(-1, 2).T
        return {
            "one": i,
            "other": j,
            "product": np.array(list(products.values()), float),
        }

    grouped = map_batches(
        pairs, sum_outer_products, "one long, other long, product double"
    ).groupBy("one", "other")
    coupling = defaultdict(dict)
    for i, j, product in sorted(grouped.agg(F.round(F.sum("product"), 6)).collect()):
        coupling[i][j] = product
    return coupling
