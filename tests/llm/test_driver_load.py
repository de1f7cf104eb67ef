"""What the corpus operators ask of Spark's driver: few jobs, and little to hold."""

import pytest

from setsearch.llm import jaccard_join, tokenizer
from setsearch.llm.language_id import LanguageIdentifier
from setsearch.llm.queries import WORD_TOKENIZER
from setsearch.operators import components
from tests.llm.test_language_id import make_training_documents


def make_three_chain_graph(spark):
    return spark.range(297).selectExpr(
        "string(id) AS class_id", "string(id + 3) AS root"
    )


def collect_components(labels) -> list:
    rows = labels.collect()
    return sorted(
        sorted(int(node) for node, own in rows if own == label)
        for label in {row[1] for row in rows}
    )


def test_few_links_are_grouped_in_few_jobs(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "few links")
    try:
        groups = collect_components(
            jaccard_join._find_components(make_three_chain_graph(spark))
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert groups == [list(range(start, 300, 3)) for start in range(3)]
    assert 0 < len(context.statusTracker().getJobIdsForGroup("few links")) < 10


@pytest.mark.parametrize("most", [0, 100])
def test_more_links_than_a_task_may_hold_are_contracted_first(spark, monkeypatch, most):
    settled, mapped = [], jaccard_join.map_batches
    monkeypatch.setattr(components, "TASK_EDGES", most)
    monkeypatch.setattr(
        jaccard_join,
        "map_batches",
        lambda rows, *how: settled.append(rows) or mapped(rows, *how),
    )
    assert collect_components(
        jaccard_join._find_components(make_three_chain_graph(spark))
    ) == [list(range(at, 300, 3)) for at in range(3)]
    assert [rows.count() <= most for rows in settled] == [True]


def test_language_models_reach_the_driver_without_the_text_of_their_ngrams(
    spark, monkeypatch
):
    frame, fetched = type(spark.range(0)), set()

    def watched(fetch):
        return lambda rows: fetched.update(rows.columns) or fetch(rows)

    for name in ("collect", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(frame, name, watched(getattr(frame, name)))
    assert LanguageIdentifier.fit(
        make_training_documents(spark), order=4
    ).languages == ["ka", "or"]
    assert "model" in fetched and "ngram" not in fetched


def test_loading_a_tokenizer_leaves_none_open_on_the_driver(spark):
    tokenizer.is_supported.cache_clear()
    tokenizer.open_tokenizer.cache_clear()
    tokenizer.TokenizerFile.load(spark, WORD_TOKENIZER)
    assert tokenizer.open_tokenizer.cache_info().currsize == 0
