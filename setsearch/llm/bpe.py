"""Distributed BPE encoding using a tree merge, and decoding.

A long text is split recursively at its midpoint, even if that falls inside a word. The leaves are encoded in separate
tasks and then merged pairwise, level by level. Each merge re-encodes a window of tokens around the boundary, expanding
the window until its first and last tokens are unchanged.

This stopping condition is exact. A token sequence is the BPE encoding of its text if and only if every adjacent pair is
the encoding of that pair's text (van Antwerpen and Neubeck, 2024). When the window's first and last tokens are
unchanged, every adjacent pair in the merged sequence comes from the left half, the window or the right half, all of
which are valid encodings.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, posexplode_outer

from setsearch.llm.arrays import to_binary_array, to_list_array, from_list_array
from setsearch.llm.pieces import to_python_strings
from setsearch.llm.tasks import (
    Batches,
    map_batches,
    with_row_key,
    ship_library,
    slice_batches,
    make_text_udf,
    select_texts,
)
from setsearch.llm.tokenizer import (
    BoundedCache,
    TokenizerFile,
    open_tokenizer,
    pre_tokens,
)

LEAF_SIZE = 32_768


def encode(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    decoded: bool = False,
    packed: bool = False,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the ``tokenizers`` library without added tokens.

    If ``decoded`` is set, a ``decoded`` column holds the text decoded from the ids. If ``packed`` is set, the ids are
    returned as binary (little-endian unsigned 32-bit integers) instead of an array. Texts of at most ``leaf_size``
    bytes are encoded as a single leaf, without a shuffle. Null and empty texts produce no ids. Duplicate rows and rows
    with a null ``doc_id`` are preserved.
    """
    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}" + (
        ", decoded string" if decoded else ""
    )

    def build_batch(
        doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray
    ) -> pa.RecordBatch:
        ids = to_list_array(offsets, tokens >> 1)
        extra_columns = (
            {"decoded": _get_codec(tokenizer).decode(ids)} if decoded else {}
        )
        if packed:
            ids = to_binary_array(offsets, (tokens >> 1).astype("<u4"))
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **extra_columns})

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield build_batch(
                batch["doc_id"],
                *_get_codec(tokenizer).encode(tokenizer.open().streams(batch["text"])),
            )

    def split_texts(texts: pa.Array) -> pa.Array:
        streams = to_python_strings(tokenizer.open().streams(texts))
        return pa.array(
            [split_into_leaves(stream, leaf_size) for stream in streams],
            pa.list_(pa.string()),
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        offsets, tokens = from_list_array(
            leaves.sort_by("place")["tokens"].combine_chunks()
        )
        tokens = _get_codec(tokenizer).join_tree(np.split(tokens, offsets[1:-1]))
        return pa.table(
            build_batch(
                leaves["doc_id"].combine_chunks()[:1],
                np.array([0, len(tokens)]),
                tokens,
            )
        )

    split_udf = make_text_udf(split_texts, "array<string>")
    encode_udf = make_text_udf(
        lambda leaves: to_list_array(*_get_codec(tokenizer).encode(leaves)),
        "array<int>",
    )
    texts = select_texts(docs)
    is_long = octet_length("text") > leaf_size
    encoded_long_df = (
        with_row_key(texts.where(is_long))
        .select(
            "row_key",
            "doc_id",
            posexplode_outer(split_udf("text")).alias("place", "leaf"),
        )
        .repartition("row_key", "place")
        .select("row_key", "doc_id", "place", encode_udf("leaf").alias("tokens"))
        .groupBy("row_key")
        .applyInArrow(merge_leaves, schema)
    )
    return map_batches(texts.where(~is_long), encode_short_texts, schema).unionByName(
        encoded_long_df
    )


def decode(
    tokens_df: DataFrame, tokenizer: TokenizerFile, ids: str | Column = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens. Null arrays decode to null."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _get_codec(tokenizer).decode(id_lists)

    ship_library(tokens_df.sparkSession)
    return tokens_df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


def split_into_leaves(stream: str, leaf_size: int) -> list[str]:
    """Recursively split a stream into leaves, keeping each pre-token's trailing space with its last symbol."""
    middle = len(stream) // 2
    middle += stream[middle : middle + 1] == " "
    if len(stream) <= leaf_size or not 0 < middle < len(stream):
        return [stream]
    return split_into_leaves(stream[:middle], leaf_size) + split_into_leaves(
        stream[middle:], leaf_size
    )


class Codec:
    """BPE encoder and decoder. Tokens are represented as ``2 * id``, plus one if the token ends a pre-token."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self._tokenizer = open_tokenizer(definition)
        self._suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        special_ids = self._tokenizer.special_ids
        alphabet = [symbol for symbol in vocabulary if len(symbol) == 1]
        self._inner_ids = {
            symbol: vocabulary[symbol] for symbol in alphabet
        } | special_ids
        self._final_ids = {
            symbol: vocabulary[symbol + self._suffix] for symbol in alphabet
        } | special_ids
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]
        self._memo = BoundedCache(
            lambda pieces: pa.array(
                map(self._encode_piece, pieces), pa.list_(pa.int32())
            )
        )

    def encode(self, streams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete or partial streams and return their offsets and tokens."""
        pieces = pre_tokens(streams)
        return pieces.expand(self._memo(pieces.distinct))

    def join_tree(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Merge encoded leaves pairwise into the token sequence of the full stream."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text, matching the ``tokenizers`` library.

        Null and unknown ids are skipped. If the tokenizer has no decoder, tokens are joined with spaces.
        """
        values = ids.values.fill_null(-1).to_numpy()
        known = (values >= 0) & (values < len(self._names))
        offsets = ids.offsets.to_numpy()
        tokens = to_list_array(
            offsets - np.searchsorted(np.flatnonzero(~known), offsets),
            self._names.take(values[known]),
        )
        decoder = self._tokenizer.library.decoder
        if decoder is None:
            texts = pc.binary_join(tokens, " ")
        else:
            texts = pa.array(
                [decoder.decode(to_python_strings(row.values)) for row in tokens],
                pa.string(),
            )
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_width = right_width = 2
        while True:
            window = np.concatenate([left[-left_width:], right[:right_width]])
            *complete, remainder = "".join(self._spellings[window]).split(" ")
            pieces = [f"{pre_token} " for pre_token in complete] + (
                [remainder] if remainder else []
            )
            reencoded = np.array(
                [token for piece in pieces for token in self._encode_piece(piece)],
                np.int32,
            )
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return np.concatenate(
                    [left[:-left_width], reencoded, right[right_width:]]
                )
            left_width *= 1 if left_stable else 4
            right_width *= 1 if right_stable else 4

    def _encode_piece(self, piece: str) -> list[int]:
        symbols = piece.removesuffix(" ")
        ends_pre_token = len(symbols) < len(piece)
        ids = [self._inner_ids[symbol] for symbol in symbols]
        if ends_pre_token:
            ids[-1] = self._final_ids[symbols[-1]]
        tokens = [2 * token_id for token_id in self._merge(ids)]
        tokens[-1] += ends_pre_token
        return tokens

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply BPE merges until none remain, lowest rank and then leftmost first, using a heap and a linked list."""
        get_rank, num_ids = self._ranks.get, len(ids)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(ids, ids[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        ids = [*ids, -1]
        next_pos = list(range(1, num_ids + 2))
        prev_pos = list(range(-1, num_ids))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = self._merged_ids[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((ids[first], ids[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [token_id for token_id in ids if token_id >= 0]

    @cached_property
    def _names(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.library.id_to_token, range(self._tokenizer.size))
        ).fill_null("")

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Lookup table from each token to its text in a stream."""
        vocab = to_python_strings(self._names)
        for symbol, token_id in self._tokenizer.special_ids.items():
            vocab[token_id] = symbol
        return np.array(
            [
                form
                for token in vocab
                for form in (token, f"{token.removesuffix(self._suffix)} ")
            ],
            object,
        )


_load_cached_codec = lru_cache(maxsize=1)(Codec)


def _get_codec(tokenizer: TokenizerFile) -> Codec:
    return _load_cached_codec(tokenizer.definition.value)
