import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from boxclock.llm import definitions, queries
from boxclock.llm.components import connected_components
from boxclock.llm.jaccard_join import jaccard_components
from boxclock.llm.linking import BlockingConfig
from tests.llm import corpus
from tests.llm.corpus import documents, least_connected, edge_case_rows, random_words
from tests.support import collect_rows, sorted_rows


def brute_force(rows, shingle_size, threshold):
    doc_shingles = [
        (
            doc_id,
            corpus.shingle_set(
                corpus.split_on_whitespace(corpus.ascii_lower(text)), shingle_size
            ),
        )
        for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if (overlap := len(left & right))
        >= threshold * (len(left) + len(right) - overlap)
    ]
    components = least_connected([doc_id for doc_id, _ in rows], edges)
    component_sizes = Counter(components.values())
    return sorted_rows(
        (
            doc_id,
            len(shingles),
            components[doc_id],
            component_sizes[components[doc_id]] - 1,
        )
        for doc_id, shingles in doc_shingles
    )


def make_near_duplicate_clusters(seed):
    """Generate texts of varying length with near duplicates above and below any similarity threshold.

    Includes one large cluster and a passage shared across clusters.
    """
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate([*range(1, 40, 2), *range(40, 400, 17)]):
        original = random_words(cluster_id, length, 300) + random_words(
            "passage", 30
        ) * (cluster_id % 3 == 0)
        for _ in range(120 if cluster_id == 25 else 5):
            words = original[: max(1, len(original) - rng.randrange(length // 5 + 1))]
            for _ in range(rng.randrange(length // 25 + 2)):
                words[rng.randrange(len(words))] = rng.choice(["x", "Y", "y"])
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("size", "threshold", "blocking"),
    [
        (4, "0.85", BlockingConfig(sets=16, direct_blocks=100)),
        (5, "0.8", BlockingConfig(sets=6, direct_blocks=1)),
        (2, "0.5", BlockingConfig()),
    ],
)
def test_matches_brute_force(spark, as_on_a_cluster, size, threshold, blocking):
    rows = make_near_duplicate_clusters(size)
    result = jaccard_components(
        documents(spark, rows), size, float(threshold), blocking
    )
    assert collect_rows(result) == brute_force(rows, size, Fraction(threshold))


def test_links_pairs_at_threshold_but_not_below_for_all_set_sizes(spark):
    rows = []
    for scale in range(1, 60):
        words = [f"{scale}-{i}" for i in range(20 * scale)]
        variants = (words, words[: 17 * scale], words[3 * scale + 1 :])
        rows += [
            (10 * scale + i, " ".join(variant)) for i, variant in enumerate(variants)
        ]
    result = collect_rows(
        jaccard_components(documents(spark, rows), 1, 0.85), "doc_id", "component_id"
    )
    assert result == [(doc_id, doc_id - (doc_id % 10 == 1)) for doc_id, _ in rows]


def test_edge_cases_and_large_duplicate_cluster(spark):
    rows = edge_case_rows() + [(i, "Copied a thousand times over") for i in range(1000)]
    rows += [
        (doc_id + 500, text and f"{text} \n") for doc_id, text in edge_case_rows()[:8]
    ] + [(9700, rows[7][1] + " more")]
    expected_edge_cases = brute_force(
        [row for row in rows if row[0] not in range(1000)], 5, Fraction("0.8")
    )
    expected = sorted_rows(expected_edge_cases + [(i, 1, 0, 999) for i in range(1000)])
    assert (
        collect_rows(jaccard_components(documents(spark, rows, clashing=True)))
        == expected
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    result = queries.near_duplicate_components(spark, sample)
    corpus.assert_matches_corpus_sql(result, sample, definitions.JACCARD_COMPONENTS_SQL)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(i, i + 1) for i in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, i) for i in range(2000, 2100)] + [(7, 7), (4000, 4000)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    expected = least_connected({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert collect_rows(result, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
