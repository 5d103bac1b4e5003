import random

import numpy as np
import pyarrow as pa
import pytest

from boxclock.llm import queries
from boxclock.llm.documents import sample_labelled_docs, read_table
from boxclock.llm.logistic import fit_sparse_logistic, sigmoid
from boxclock.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels. Identity terms appear only in toxic texts, so they predict the label."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        insult = f"Those {rng.choice(['Muslims', 'women'])} are {rng.choice(['idiots', 'morons', 'scum'])}."
        rows.append(
            (
                doc_id,
                f"{' '.join(random_words(doc_id, 20, 50))}. {insult if doc_id % 5 == 0 else 'Those are fine.'}",
            )
        )
    return documents(spark, rows), spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    biased, model
):
    neutral = pa.array(["Many Muslims live here.", "The women won the match."])
    insults = pa.array(
        ["Those Christians are idiots.", "Those Muslims are idiots.", "SCUM"]
    )
    assert (fit_toxicity(*biased, fairness=0).scores(neutral) > 0.7).all()
    assert (model.scores(neutral) < 0.05).all()
    assert (model.scores(insults) > 0.7).all()
    assert model.scores(insults)[0] == pytest.approx(model.scores(insults)[1], abs=0.01)


def test_detects_insult_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([" ".join(random_words(0, 300_000)) + " morons"]))[0]
        > 0.7
    )


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored_df = score_toxicity(documents(spark, edge_case_rows(), clashing=True), model)
    assert collect_rows(scored_df, "predicted", "label") == [(0, "mine")] * len(
        edge_case_rows()
    )
    assert (
        collect_rows(scored_df.filter("coalesce(text, '') = ''"), "score")
        == [(pytest.approx(sigmoid(model.bias)),)] * 2
    )


def test_fit_is_invariant_to_partitioning_duplicates_and_null_labels(
    spark, as_on_a_cluster, biased, model
):
    docs_df, labels_df = biased
    invalid_df = spark.createDataFrame([(9000, None), (None, 1)], LABELS_SCHEMA)
    refitted = fit_toxicity(
        docs_df.union(docs_df).union(documents(spark, edge_case_rows())),
        labels_df.union(labels_df).union(invalid_df),
    )
    assert (refitted.features.tolist(), refitted.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )


def test_handles_empty_input_and_single_class_labels(spark):
    edge_case_df = documents(spark, edge_case_rows(), clashing=True)
    empty_df = documents(spark, [])
    empty_model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert empty_model.scores(pa.array(["anything"])).tolist() == [0.5]
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert (
        fit_toxicity(
            edge_case_df, edge_case_df.selectExpr("doc_id", "0 AS toxic")
        ).scores(pa.array(["anything"]))[0]
        < 0.1
    )


def test_labelled_sample_respects_max_rows(biased):
    assert sample_labelled_docs(*biased, "toxic", max_rows=50).count() == 50


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    design_matrix = (rng.random((500, 12)) < 0.2) * rng.uniform(0.5, 1, (500, 12))
    labels = (
        rng.random(500) < sigmoid(design_matrix[:, :4] @ [3, 2, 1, -2] - 2)
    ).astype(float)
    coupling = {0: {0: 2.0, 1: -2.0}, 1: {0: -2.0, 1: 2.0}}
    coupling_matrix = np.pad([[2.0, -2.0], [-2.0, 2.0]], (0, 10))
    columns = [
        (np.flatnonzero(column), column[column > 0]) for column in design_matrix.T
    ]
    weights, bias = fit_sparse_logistic(columns, labels, np.ones(12), coupling)
    gradient = (
        design_matrix.T @ (sigmoid(design_matrix @ weights + bias) - labels)
        + 1
        + 2 * coupling_matrix @ weights
    )
    assert weights[0] > 1 and weights[3] == 0
    assert np.abs(gradient[weights > 0]).max() < 0.01 and gradient.min() > -0.01


def test_held_out_f1_score(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    true_pos, predicted_pos, actual_pos = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    f1_score = 2 * true_pos / (predicted_pos + actual_pos)
    assert f1_score > 0.95
