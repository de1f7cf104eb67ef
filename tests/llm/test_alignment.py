"""Test merge paths against brute-force range overlaps, and alignments against both tokenizer libraries on full texts."""

import hashlib
import itertools
import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from setsearch.llm import queries
from setsearch.llm.alignment import write_alignment
from setsearch.llm.merge_path import find_diagonal_crossings, find_overlaps
from setsearch.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from setsearch.llm.spelling import EncoderFile, open_speller, encode_and_verify
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    collect_by_doc_id,
    prose,
)

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.1aAé東▁�",
    "  ",
    " " * 17,
    "the",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@cache
def content(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_buffer(content(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=content(PIECE_TOKENIZER))


def compute_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_tokens = [
        (token, len(tokenizer_a.id_to_token(token)))
        for token in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    ]
    pieces = [
        (token, tokenizer_b.id_to_piece(token).replace("▁", " "))
        for token in tokenizer_b.encode(text)
    ]
    b_tokens = [
        (token, 1 if tokenizer_b.is_byte(token) else len(piece.encode()))
        for token, piece in pieces
    ]
    token_stacks = (a_tokens[::-1], b_tokens[::-1])
    end_offsets = [0, 0]
    groups = []
    while any(token_stacks):
        if end_offsets[0] == end_offsets[1]:
            groups.append(([], []))
        lagging_side = int(end_offsets[1] < end_offsets[0])
        token, length = token_stacks[lagging_side].pop()
        groups[-1][lagging_side].append(token)
        end_offsets[lagging_side] += length
    return groups


def rendered(text: str | None) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group)
        for group in compute_alignment_groups(text)
    )


def compute_expected_metrics(texts: list) -> list[tuple]:
    groups = [compute_alignment_groups(text) for text in texts]
    links = [
        [pair for group in doc_groups for pair in itertools.product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
        )
        for doc_groups, doc_links in zip(groups, links)
    ]


@pytest.fixture(scope="module")
def spellers(spark) -> list[EncoderFile]:
    return [EncoderFile.load(spark, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    cuts=st.tuples(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29))),
    piece_steps=st.integers(1, 9),
)
def test_overlaps_and_groups_match_brute_force_for_any_chunk_size(cuts, piece_steps):
    a, b = ([0, *sorted(side_cuts), 30] for side_cuts in cuts)
    merged = sorted([(end, "a") for end in a[1:]] + [(end, "b") for end in b[1:]])
    expected_crossings = [
        sum(side == "a" for _, side in merged[:steps])
        for steps in range(len(merged) + 1)
    ]
    assert (
        find_diagonal_crossings(
            np.array(a[1:]), np.array(b[1:]), np.arange(len(expected_crossings))
        ).tolist()
        == expected_crossings
    )
    expected_overlaps = [
        (i, j, sum(cut <= a[i] for cut in cuts[0] & cuts[1]))
        for i, j in itertools.product(range(len(a) - 1), range(len(b) - 1))
        if max(a[i], b[j]) < min(a[i + 1], b[j + 1])
    ]
    assert (
        list(zip(*find_overlaps(np.array(a[1:]), np.array(b[1:]), piece_steps)))
        == expected_overlaps
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY.filter(bool), min_size=1, max_size=4))
def test_encoders_match_reference_tokenizers_for_any_batch(texts):
    tokenizer_a, tokenizer_b = libraries()
    reference_ids = [
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ], tokenizer_b.encode(texts)
    for name, expected in zip((BYTE_TOKENIZER, PIECE_TOKENIZER), reference_ids):
        offsets, ids, is_lossless = encode_and_verify(
            open_speller(content(name)), pa.array(texts)
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
        assert is_lossless.tolist() == [
            name == BYTE_TOKENIZER or "▁" not in text for text in texts
        ]


def test_groups_and_counts_are_independent_of_broadcast_size(spark, spellers, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "not▁spelt",
        "x" + "er" * 300,
        "0" * 999,
        prose(1, 30_000),
        *map(prose, range(40)),
    ]
    alignment = write_alignment(
        documents(spark, texts).repartition(3), *spellers, str(tmp_path), piece_steps=5
    )
    assert collect_by_doc_id(alignment.groups(), "groups") == [*map(rendered, texts)]
    expected = compute_expected_metrics(texts)
    for head_size in (0, 100):
        assert (
            collect_by_doc_id(alignment.link_statistics(head_size), *METRIC_COLUMNS)
            == expected
        )


def test_returns_one_row_per_input_row_for_edge_case_and_empty_tables(
    spark, spellers, tmp_path
):
    docs_df = make_edge_case_documents(spark, prose(3))
    stats_df = write_alignment(docs_df, *spellers, f"{tmp_path}/all").link_statistics()
    assert collect_by_doc_id(stats_df, *METRIC_COLUMNS) == compute_expected_metrics(
        [prose(3)] * 3 + [None]
    )
    assert (
        write_alignment(docs_df.limit(0), *spellers, f"{tmp_path}/none")
        .link_statistics()
        .isEmpty()
    )


def test_token_alignments_match_reference_tokenizers_on_sample_corpus(spark, corpus):
    texts = collect_by_doc_id(queries.read_table(spark, corpus, "documents"), "text")
    digests = [
        groups and hashlib.sha256(groups.encode()).hexdigest()
        for groups in map(rendered, texts)
    ]
    expected = [
        (*metrics, digest)
        for metrics, digest in zip(compute_expected_metrics(texts), digests)
    ]
    assert (
        collect_by_doc_id(
            queries.token_alignments(spark, corpus), *METRIC_COLUMNS, "groups_sha256"
        )
        == expected
    )
