"""Test the factorisation machine against its definition, and both quality models on held-out synthetic documents."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from setsearch.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from setsearch.llm.quality_classifier import FeatureExtractor, QualityClassifier
from setsearch.llm.quality_rules import LabelModel, Rule, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    collect_by_doc_id,
    junk,
    get_executed_plan,
    prose,
)

FAST_TRAINING = TrainingConfig(steps=150)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        columns,
        matrix[rows, columns],
    )


def make_labels_df(spark, pairs):
    return spark.createDataFrame(
        pa.table(dict(zip(["doc_id", "quality"], zip(*pairs))))
    )


def make_labeled_texts(count: int) -> tuple[list[str], list[bool]]:
    labels = [seed % 4 > 0 for seed in range(count)]
    return [
        (prose if is_good else junk)(seed, 40 + seed)
        for seed, is_good in enumerate(labels)
    ], labels


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(9, rank=3)
    model.bias, model.weights, model.factors = (
        0.3,
        rng.normal(size=9),
        rng.normal(size=(3, 9)),
    )
    matrix = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.7)
    interactions = model.factors.T @ model.factors
    pairs = list(itertools.combinations(range(9), 2))
    expected = [
        0.3
        + x @ model.weights
        + sum(interactions[i, j] * x[i] * x[j] for i, j in pairs)
        for x in matrix
    ]
    assert model.logits(to_sparse_rows(matrix))[0] == pytest.approx(expected)


def test_classifier_learns_nonlinear_word_metadata_interactions(spark):
    docs_df = documents(spark, ["left", "left", "down", "down"] * 10).withColumn(
        "site", col("doc_id") % 2
    )
    expected = [True, False, False, True] * 10
    labels_df = make_labels_df(spark, enumerate(map(int, expected)))
    scored_df = QualityClassifier.fit(
        docs_df, labels_df, FeatureExtractor(categories=["site", "lang"]), FAST_TRAINING
    ).score(docs_df)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        list(map(float, expected)), abs=0.1
    )


def test_held_out_predictions_are_independent_of_partitioning(spark):
    texts, labels = make_labeled_texts(200)
    docs_df = documents(spark, [*texts, prose(0, 30_000), *EDGE_CASE_TEXTS])
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(map(int, labels[:120])),
            (None, 1),
            (150, None),
            (151, 7),
            (999, 0),
        ],
    )
    fit_kwargs = {
        "features": FeatureExtractor(["n_chars"]),
        "training": FAST_TRAINING,
        "max_examples": 100,
        "max_entries": 8_000,
    }
    model, repartitioned_model = (
        QualityClassifier.fit(df, labels_df, **fit_kwargs)
        for df in (docs_df, docs_df.repartition(3))
    )
    scores = collect_by_doc_id(model.score(docs_df), "score")
    assert [score >= 0.5 for score in scores[120:201]] == [*labels[120:], True]
    assert all(0 <= score <= 1 for score in scores) and scores[201] == scores[202]
    assert collect_by_doc_id(
        repartitioned_model.score(docs_df.repartition(2)), "score"
    ) == pytest.approx(scores)


def test_classifier_handles_edge_case_and_empty_tables(spark):
    docs_df = make_edge_case_documents(spark, prose(1))
    labels_df = make_labels_df(spark, [(1, 1), (1, 1), (2, 0)])
    scored_df = QualityClassifier.fit(docs_df, labels_df, training=FAST_TRAINING).score(
        docs_df
    )
    assert [round(score) for score in collect_by_doc_id(scored_df, "score")] == [
        1,
        1,
        1,
        0,
    ]
    untrained_model = QualityClassifier.fit(docs_df.limit(0), labels_df)
    assert (
        collect_by_doc_id(untrained_model.score(docs_df), "score") == [0.5] * 4
        and untrained_model.score(docs_df.limit(0)).isEmpty()
    )


def test_text_statistics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a\x0bb c 😀 <#>": (4, 8, 3, 0, 0),
        "x\n \nx\n \nx \nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e f X a b c d e f Y b c d e": (18, 18, 0, 0, 12),
        "ab c d e f a bc d e f": (10, 12, 0, 0, 0),
    }
    stats_df = compute_text_statistics(documents(spark, list(cases)))
    assert collect_by_doc_id(
        stats_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ) == [*cases.values()]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.98, 0.9, 0.8, 0.95]
    accuracy_on_junk = [0.6, 0.9, 0.85, 0.7]
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 4)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 4)) < [0.9, 0.6, 0.8, 0.7]
    )
    rules = [Rule(name, f"{name} > 0", f"{name} < 0") for name in "abcd"]
    model = LabelModel.fit(
        spark.createDataFrame(pa.table(dict(zip("abcd", votes.T)))), rules
    )
    estimates = [model.prior, *model.accuracy_on_good, *model.accuracy_on_junk]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_label_model_rejects_junk_but_tolerates_single_rule_violation(spark):
    texts, labels = make_labeled_texts(200)
    docs_df = documents(
        spark, [*texts, prose(1).upper(), prose(2, 30_000), "Only a few good words."]
    )
    model = LabelModel.fit(compute_text_statistics(docs_df))
    results = collect_by_doc_id(
        model.judge(compute_text_statistics(docs_df)), "kept", "objections"
    )
    assert [is_kept for is_kept, _ in results[:200]] == labels
    assert results[200:] == [(True, "capitals"), (True, ""), (False, "length")]
    assert not any(
        operator in get_executed_plan(model.drop_rejected(docs_df))
        for operator in ("Python", "Exchange")
    )


def test_label_model_handles_single_class_and_edge_case_tables(spark):
    def fit_and_filter(docs_df):
        return LabelModel.fit(compute_text_statistics(docs_df)).drop_rejected(docs_df)

    assert (
        fit_and_filter(
            documents(spark, [prose(seed, 12 + seed) for seed in range(300)])
        ).count()
        == 300
    )
    assert fit_and_filter(
        documents(spark, [junk(seed) for seed in range(12)])
    ).isEmpty()
    docs_df = make_edge_case_documents(spark, prose(1))
    assert (
        fit_and_filter(docs_df).columns == docs_df.columns
        and collect_by_doc_id(fit_and_filter(docs_df), "kept") == ["clash"] * 3
    )
    assert fit_and_filter(docs_df.limit(0)).isEmpty()


def test_posteriors_match_per_document_expectation_maximisation(spark):
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((300, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((300, 4)) < [0.95, 0.9, 0.8, 0.6], true_labels, -true_labels
    ) * (rng.random((300, 4)) < 0.8)
    good_votes, junk_votes = votes == 1, votes == -1
    prior = 0.8
    accuracy_on_good = np.full(4, 0.98)
    accuracy_on_junk = np.full(4, 0.5)
    for _ in range(2_000):
        joint_good = prior * np.prod(
            accuracy_on_good**good_votes * (1 - accuracy_on_good) ** junk_votes, axis=1
        )
        joint_junk = (1 - prior) * np.prod(
            accuracy_on_junk**junk_votes * (1 - accuracy_on_junk) ** good_votes, axis=1
        )
        posterior = joint_good / (joint_good + joint_junk)
        prior = (4 + posterior.sum()) / (5 + len(votes))
        accuracy_on_good = (49 + posterior @ good_votes) / (50 + posterior @ abs(votes))
        accuracy_on_junk = (2 + (1 - posterior) @ junk_votes) / (
            4 + (1 - posterior) @ abs(votes)
        )

    stats_df = spark.createDataFrame(
        pa.table({"doc_id": range(300), **dict(zip("abcd", votes.T))})
    )
    stats_df = stats_df.withColumns({"n_words": lit(99), "n_repeat_words": lit(0)})
    model = LabelModel.fit(
        stats_df,
        [Rule(name, good=f"{name} = 1", junk=f"{name} = -1") for name in "abcd"],
    )
    assert collect_by_doc_id(model.judge(stats_df), "posterior") == pytest.approx(
        posterior.tolist(), abs=1e-4
    )
