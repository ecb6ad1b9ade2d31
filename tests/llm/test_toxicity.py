"""Tests for toxicity scoring on held-out texts. The insults and group names are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from quietbid.llm.factorization import FactorizationMachine, SparseFeatureMatrix
from quietbid.llm.toxicity import ToxicitySettings, train_toxicity
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_random_text,
)

INSULTS, GROUPS = ["bzt", "fnc"], ["tac", "psb"]


def make_labels(spark, rows):
    return create_small_df(spark, list(rows), "doc_id long, toxic int")


def scores(spark, model, texts) -> list[float]:
    return collect_column_by_doc_id(
        make_documents(spark, texts).withColumn("score", model.score(col("text"))),
        "score",
    )


def test_learns_term_interactions_that_linear_model_cannot(spark):
    pairs = [f"{insult} {group}" for insult in INSULTS for group in GROUPS]
    labels = [1, 0, 0, 1]
    texts = [
        f"{make_random_text(5, n)} {pairs[n % 4] if n < 400 else ''}"
        for n in range(1000)
    ]
    training_data = make_documents(spark, texts), make_labels(
        spark, enumerate(labels * 100 + [0] * 600)
    )

    actual = scores(spark, train_toxicity(*training_data), [*pairs, "harmless"])

    assert actual == pytest.approx([*labels, 0], abs=0.1)
    linear_scores = scores(
        spark, train_toxicity(*training_data, ToxicitySettings(rank=0)), pairs
    )
    assert linear_scores == pytest.approx([0.5] * 4, abs=0.1)


def test_term_equally_common_in_both_classes_contributes_to_interactions(spark):
    # The group name appears in 20% of the examples in each class.
    examples = (
        [("bzt tac", 1)] * 40
        + [("fnc", 1)] * 160
        + [("bzt", 0)] * 40
        + [("tac", 0)] * 160
        + [("", 0)] * 600
    )
    texts = [
        f"{make_random_text(5, n)} {words}" for n, (words, _) in enumerate(examples)
    ]
    model = train_toxicity(
        make_documents(spark, texts),
        make_labels(spark, enumerate(label for _, label in examples)),
    )
    assert scores(spark, model, ["bzt tac", "fnc", "bzt", "tac"]) == pytest.approx(
        [1, 1, 0, 0], abs=0.1
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark):
    rng = random.Random(0)
    texts = [
        make_random_text(20, n) + (f" Bfstac{rng.choice('xyz')}!" if n < 30 else "")
        for n in range(300)
    ]
    model = train_toxicity(
        make_documents(spark, texts),
        make_labels(spark, enumerate([1] * 30 + [0] * 270)),
    )
    long_text = make_random_text(100_000, "long")
    assert [
        score >= 0.7
        for score in scores(spark, model, [f"{long_text} bfstacs", long_text])
    ] == [True, False]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseFeatureMatrix(np.array([0, 1, 2, 1, 0, 2]), np.array([3, 0, 1, 2]))
    labels = np.array([1, 0, 0, 1])
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 3, (2, 3))))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(features))).sum()

    for param, gradient in zip(
        model,
        model.gradients(features, model.probabilities(features) - labels),
        strict=True,
    ):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_training_respects_max_examples_and_max_terms(spark):
    texts = [f"{word} {n}" for n in range(50) for word in ("bzt", "fine")]
    training_data = make_documents(spark, texts), make_labels(
        spark, enumerate([1, 0] * 50)
    )
    assert (
        len(train_toxicity(*training_data, ToxicitySettings(max_examples=6)).terms) == 0
    )
    assert len(train_toxicity(*training_data, ToxicitySettings(max_terms=1)).terms) == 1


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = train_toxicity(
        docs,
        make_labels(
            spark,
            [(1, 0), (2, None), (4, 0), (5, 0), (6, 0), (6, 1), (None, 1), (99, 1)],
        ),
    )
    actual = [row[0] for row in docs.select(model.score(col("text"))).collect()]
    # One of four examples is toxic, and regularization shrinks the score slightly towards 0.5.
    assert actual == pytest.approx([0.29] * len(EDGE_CASE_ROWS), abs=0.01)


def test_empty_input(spark):
    model = train_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert (scores(spark, model, []), scores(spark, model, ["a", None])) == (
        [],
        [0.5, 0.5],
    )
