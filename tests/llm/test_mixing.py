"""Targets against resharing step by step, and samples against a full sort of the odds."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from setsearch.llm import queries
from setsearch.llm.mixing import SourceMix
from tests.exhaustive import group_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    collect_by_doc_id,
    get_executed_plan,
)
from tests.support import collect_sorted_tuples


def make_source_documents(spark, rows: list[tuple]):
    sources, texts = zip(*rows)
    table = pa.table(
        {
            "doc_id": range(len(rows)),
            "source": pa.array(sources, pa.string()),
            "text": texts,
        }
    )
    return spark.createDataFrame(table)


def compute_capped_allocation(total: float, weights: dict, caps: dict) -> dict:
    """Share by weight, cap what is too high, and share again what that frees."""
    capped = {}
    while True:
        rest = {key: weight for key, weight in weights.items() if key not in capped}
        shares = {
            key: (total - sum(caps[one] for one in capped))
            * rest[key]
            / sum(rest.values())
            for key in rest
        }
        if not (
            over := {
                key: caps[key] for key, share in shares.items() if share > caps[key]
            }
        ):
            return shares | capped
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {
        "a": 900,
        "Z": 300,
        "é": 3,
        "\U00010000": 200,
        "￿": 40,
        "": 100,
        None: 150,
    }
    sizes = [
        (source, int(rng.lognormvariate(3, 1)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    return make_source_documents(
        spark,
        [(source, "w " * size) for source, size in sizes]
        + [("blank", None), ("blank", " ")],
    )


def make_mix_with_preference(docs) -> SourceMix:
    preference = when(col("doc_id") % 5 == 0, 4)
    return SourceMix(
        docs, (col("source_no") - 1) % 3 + 1, max_copies=3, preference=preference
    )


@pytest.fixture(scope="module")
def plan(docs):
    return make_mix_with_preference(docs).plan().collect()


def test_targets_are_reshared_until_none_is_above_its_cap_and_are_nearly_met(plan):
    sources = group_by(plan, lambda row: row.source)
    sizes = {source: sum(row.size for row in rows) for source, rows in sources.items()}
    weights = {
        source: place % 3 + 1
        for place, source in enumerate([*sorted(sizes.keys() - {None}), None])
    }
    targets = compute_capped_allocation(
        sum(sizes.values()),
        weights,
        {source: 3 * size for source, size in sizes.items()},
    )
    assert (
        targets["é"] == 3 * sizes["é"]
        and targets["blank"] == 0
        and targets["a"] < sizes["a"]
    )
    for source, rows in sources.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.005
        )
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_each_stratum_takes_its_lowest_ratios_of_odds_after_the_whole_copies(
    docs, plan
):
    draws = dict(docs.selectExpr("doc_id", "xxhash64(0, text, doc_id)").collect())
    for rows in group_by(
        [row for row in plan if row.size], lambda row: row.source
    ).values():
        whole, remainder = divmod(rows[0].target, rows[0].source_size)
        weights = {row.doc_id: row.size * (1 if row.doc_id % 5 else 4) for row in rows}
        words = compute_capped_allocation(
            remainder, weights, {row.doc_id: row.size for row in rows}
        )
        assert [row.probability for row in rows] == pytest.approx(
            [words[row.doc_id] / row.size for row in rows]
        )

        def odds_ratio(row) -> float:
            uniform = draws[row.doc_id] % 2**64 / 2**64
            return (
                uniform / (1 - uniform) * (1 - row.probability) / row.probability
                if row.probability
                else math.inf
            )

        for stratum in group_by(
            rows, lambda row: math.floor(8 * math.log1p(row.size))
        ).values():
            sampled = [row.copies - whole for row in sorted(stratum, key=odds_ratio)]
            assert sampled == sorted(sampled, reverse=True) and {*sampled} <= {0, 1}
    shrunk = group_by(
        [row for row in plan if row.source == "a" and row.size],
        lambda row: row.probability,
    )
    assert len(shrunk) == 2
    for probability, rows in shrunk.items():
        assert sum(row.copies for row in rows) / len(rows) == pytest.approx(
            probability, abs=0.08
        )


def test_a_rerun_on_other_partitions_agrees_and_yields_the_planned_copies(docs, plan):
    mixed = make_mix_with_preference(docs.repartition(7)).documents()
    expected = [(row.doc_id, copy + 1) for row in plan for copy in range(row.copies)]
    assert collect_sorted_tuples(mixed, "doc_id", "copy_no") == sorted(
        expected
    ) and "Python" not in get_executed_plan(mixed)


def test_a_tie_of_repeated_rows_is_cut_at_the_sample_size(spark):
    rows = [("a", "three words here")] * 1_000 + [("unweighted", "x " * 1_000)]
    repeated = make_source_documents(spark, rows).withColumn(
        "doc_id", lit(None).cast("long")
    )
    mix = SourceMix(repeated, when(col("source") == "a", 1), budget=0.3)
    assert Counter(collect_sorted_tuples(mix.plan(), "source", "copies")) == {
        ("a", 1): 400,
        ("a", 0): 600,
        ("unweighted", 0): 1,
    }


def test_awkward_and_empty_tables_and_a_budget_out_of_reach(spark):
    docs = make_edge_case_documents(spark, "word " * 200_000)
    mix = SourceMix(docs, lit(1), budget=9, max_copies=2)
    assert collect_sorted_tuples(mix.targets()) == [(None, 600_000, 1.0, 1_200_000.0)]
    assert (
        collect_by_doc_id(mix.documents(), "doc_id", "size")
        == [(None, "clash")] * 2 + [(1, "clash")] * 4
    )
    assert SourceMix(docs.limit(0), lit(1)).plan().isEmpty()


def test_the_job_measures_every_text_and_comes_near_every_target(spark, corpus):
    plan = queries.mixed_sources(spark, corpus).collect()
    texts = dict(
        queries.read_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in sorted(texts.items())
    ]
    assert len(texts) > len(EDGE_CASE_TEXTS)
    for rows in group_by(plan, lambda row: row.source).values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 0.7 * max(
            row.size for row in rows
        )
