"""Test Huffman coding against a brute-force reference, and round trips through the token store."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from setsearch.llm.huffman import HuffmanCode, code_lengths
from setsearch.llm.queries import WORD_TOKENIZER
from setsearch.llm.token_store import TokenStore, write_token_store
from setsearch.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    collect_by_doc_id,
    encode_with_reference_tokenizer,
    prose,
)
from tests.support import session_settings, collect_sorted_tuples

deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(
    counts=st.lists(st.sampled_from([1, 1, 2, 3, 8, 21, 900]), min_size=1, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_total_bits = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    unused_symbol_length, *lengths = code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (
        unused_symbol_length == 0
        and max(lengths) <= max_bits
        and sum(0.5**length for length in lengths) <= 1
    )
    assert np.dot(lengths, counts) == min_total_bits


def test_codewords_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), block_size=2
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]
    with pytest.raises(ValueError, match="cannot code 5 symbols"):
        code_lengths(np.ones(5, int), max_bits=2)


@deterministic_settings
@given(
    symbols=st.lists(st.integers(0, 29), min_size=1, max_size=200),
    block_size=st.integers(1, 40),
)
def test_blocks_decode_independently(symbols, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), max_bits=16))
    payload, checkpoints = code.encode(np.array(symbols), block_size)
    reversed_blocks = code.decode(payload, checkpoints[::-1], block_size).reshape(
        -1, block_size
    )
    assert reversed_blocks[::-1].ravel()[: len(symbols)].tolist() == symbols


def test_store_with_multiple_parts_and_frames_round_trips_in_doc_id_order(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000), *map(prose, range(60))]
    ids_per_doc = [
        [*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 70_000]
        for text in texts
    ]
    docs_df = documents(spark, texts[::-1], range(len(texts) - 6, -6, -1)).repartition(
        3
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokenizer = TokenizerFile.load(spark, WORD_TOKENIZER)
        write_token_store(
            docs_df,
            tokenizer,
            f"{tmp_path}/store",
            70_000,
            max_bits=12,
            block_size=16,
            frame_size=700,
        )

    store = TokenStore(spark, f"{tmp_path}/store")
    flat_ids = np.concatenate(ids_per_doc).astype("<u4")
    offsets = np.cumsum([0, *map(len, ids_per_doc)]).tolist()
    expected = [
        (offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for offset, token_ids in zip(offsets, ids_per_doc)
    ]
    assert collect_by_doc_id(store.documents(), "start", "n_tokens", "ids") == expected
    num_parts, payload_bytes = store.frames.agg(
        count_distinct("part"), F.sum(F.length("payload"))
    ).first()
    assert (
        num_parts > 2
        and store.code_lengths.max() == 12
        and payload_bytes < 1.25 * len(flat_ids)
    )
    for start, stop in ((17, 18), (len(flat_ids) - 5_003, len(flat_ids) + 9), (5, 5)):
        assert (
            b"".join(
                row[1] for row in collect_sorted_tuples(store.read_range(start, stop))
            )
            == flat_ids[start:stop].tobytes()
        )


def test_store_handles_edge_case_and_empty_tables_and_rejects_overwrite(
    spark, tmp_path
):
    docs_df = make_edge_case_documents(spark, "two words")
    tokenizer = TokenizerFile.load(spark, WORD_TOKENIZER)
    store = write_token_store(docs_df, tokenizer, f"{tmp_path}/odd", end_id=1)
    assert collect_sorted_tuples(store.documents(), "start", "doc_id") == [
        (0, 1),
        (3, 1),
        (6, 2),
        (7, None),
    ]
    assert (
        write_token_store(docs_df.limit(0), tokenizer, f"{tmp_path}/empty", end_id=1)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df.limit(0), tokenizer, f"{tmp_path}/odd", end_id=1)
