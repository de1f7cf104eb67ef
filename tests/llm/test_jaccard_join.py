"""The prefix-tree join against a comparison of all pairs."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from setsearch.llm import trie
from setsearch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from setsearch.llm.shingles import (
    _encode_postings,
    _decode_postings,
    build_shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    prose,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(
    texts: list, width: int, threshold: float
) -> dict[tuple[int, int], int]:
    sets = list(enumerate(shingles(text, width) for text in texts))
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in itertools.combinations(sets, 2)
    )
    return {
        (i, j): both
        for i, j, both, either in pairs
        if both and Fraction(both, either) >= Fraction(str(threshold))
    }


def make_mixed_corpus() -> list:
    """Large and small groups of near copies, a chain, filled templates, shared boilerplate, and odd texts twice."""
    words = prose(9, 400).split()
    boilerplate = prose(8, 12)
    texts = [apply_random_edits(prose(1, 120), seed, seed % 6) for seed in range(60)]
    texts += [
        f"{boilerplate}\n{apply_random_edits(prose(seed // 3, 60), seed, seed % 3)}"
        for seed in range(30, 90)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{prose(7, 40)} {prose(100 + seed, seed % 12)}" for seed in range(36)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "a b c d",
        boilerplate,
        prose(5, 30_000),
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    sets=st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        min_size=2,
        max_size=14,
    ),
    threshold=st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_the_tree_prunes_no_pair_that_reaches_the_threshold(sets, threshold):
    weights = np.array([1, 3, 1, 2, 5, 1, 1, 2])
    paths = [np.array(sorted(runs)) for runs, _ in sets]
    sizes = np.array(
        [weights[path].sum() + private for path, (_, private) in zip(paths, sets)]
    )
    pairs = itertools.combinations(range(len(sets)), 2)
    overlaps = [
        (i, j, weights[np.intersect1d(paths[i], paths[j])].sum()) for i, j in pairs
    ]
    expected = [
        (i, j, both)
        for i, j, both in overlaps
        if both >= threshold * int(sizes[i] + sizes[j] - both)
    ]

    def joined(stored, probes):
        found = trie.PrefixTree(trie.WeightedSets(paths, sizes, weights), stored).join(
            probes, threshold
        )
        return sorted((min(i, j), max(i, j), both) for i, j, both in zip(*found))

    everyone = np.arange(len(sets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trie, "_TABLE_CELLS", 20)
        patch.setattr(trie, "_EDGE_STEP", 2)
        assert joined(everyone, None) == expected
    assert joined(everyone[::2], everyone[1::2]) == [
        link for link in expected if (link[0] + link[1]) % 2
    ]


@pytest.mark.parametrize(
    "width, threshold, shard_load", [(5, 0.75, 4_000), (2, 0.6, 1 << 19)]
)
def test_links_and_groups_equal_those_of_all_pairs(spark, width, threshold, shard_load):
    texts = make_mixed_corpus()
    expected, components = brute_force_similar_pairs(texts, width, threshold), list(
        range(len(texts))
    )
    for pair in expected:
        low, high = sorted(components[end] for end in pair)
        components = [low if label == high else label for label in components]
    join = JaccardJoin(
        documents(spark, texts).repartition(5), width, threshold, shard_load
    )
    assert collect_by_doc_id(
        join.groups(count_links=True), "n_shingles", "component_id", "n_links"
    ) == [
        (
            len(shingles(text, width)),
            components[doc],
            sum(doc in pair for pair in expected),
        )
        for doc, text in enumerate(texts)
    ]
    assert collect_by_doc_id(join.groups(), "component_id") == components

    members = defaultdict(list)
    links = join.links().collect()
    for doc_id, class_id in join.members().collect():
        members[class_id].append(doc_id)
    pairs = (
        (a, b, link.overlap)
        for link in links
        for a in members[link.class_a]
        for b in members[link.class_b]
    )
    assert {
        (min(a, b), max(a, b)): overlap for a, b, overlap in pairs if a != b
    } == expected
    assert len({link[:2] for link in links}) == len(links) < len(expected)


def test_eight_times_the_near_copies_send_about_eight_times_the_rows(
    spark, monkeypatch
):
    sent, in_cells = [], JaccardJoin._in_cells

    def counted(join, visits, *rest):
        sent[-1] += visits.distinct().count()
        return in_cells(join, visits, *rest)

    monkeypatch.setattr(JaccardJoin, "_in_cells", counted)
    for count in (200, 1_600):
        sent.append(0)
        copies = [
            apply_random_edits(prose(1, 200), seed, 2).replace("edit", f"edit{seed}x")
            for seed in range(count)
        ]
        groups = JaccardJoin(documents(spark, copies), shard_load=20_000).groups()
        assert collect_by_doc_id(groups, "component_id") == [0] * count
    assert sent[1] <= 10 * sent[0]


def test_runs_keep_exact_frequencies_however_the_input_is_sliced(spark):
    docs = documents(spark, ["a b c d x", "a b c d", "a b y", "z"]).coalesce(2)
    for slice_bytes in (1, 1_000):
        found = collect_by_doc_id(
            build_shingle_sets(docs, 1, slice_bytes), "size", "runs"
        )
        assert [
            (size, [(run.frequency, run.weight) for run in runs])
            for size, runs in found
        ] == [
            (5, [(2, 2), (3, 2)]),
            (4, [(2, 2), (3, 2)]),
            (3, [(3, 2)]),
            (1, []),
        ]


def test_postings_stay_small_over_many_buckets_and_come_back_whole():
    rng, first_id = np.random.default_rng(1), 7 << 36
    shingles = rng.integers(0, 1 << 63, 200_000).astype(np.uint64)
    holders = rng.integers(0, 4_000, 200_000)
    holders[:80_000], sizes = 5, np.where(
        np.arange(4_000) % 100, 1, np.arange(4_000) + 155
    )
    postings = _encode_postings(shingles, holders, sizes, 256, first_id)
    assert postings.nbytes < 11 * len(shingles)
    ids, found_sizes, lengths, found = map(
        np.concatenate, zip(*map(_decode_postings, postings.to_batches(100)))
    )
    assert (found_sizes == sizes[ids - first_id]).all()
    assert sorted(zip(found, np.repeat(ids - first_id, lengths))) == sorted(
        zip(shingles, holders)
    )


def test_copies_and_filled_templates_are_one_class_each(spark):
    join = JaccardJoin(
        documents(
            spark,
            [prose(1)] * 500 + [f"{prose(2)} order{number}" for number in range(500)],
        )
    )
    assert sorted(round(link.similarity, 3) for link in join.links().collect()) == [
        0.974,
        1.0,
    ]


def test_awkward_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, prose(1))
    groups = collect_by_doc_id(
        JaccardJoin(docs).groups(count_links=True), "doc_id", "component_id", "n_links"
    )
    assert groups == [(None, 1, 2), (1, 1, 2), (1, 1, 2), (2, 2, 0)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and collect_by_doc_id(
        kept, "doc_id", "row"
    ) == [(1, "clash"), (2, "clash")]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_different_texts_all_stay_even_with_a_shared_or_missing_id(spark):
    docs = documents(
        spark, [prose(seed) for seed in (1, 2, 3, 4, 4, 2)], [5, 5, None, None, None, 3]
    )
    kept = [(row.doc_id, row.text) for row in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == {
        (5, prose(1)),
        (3, prose(2)),
        (None, prose(3)),
        (None, prose(4)),
    }
