"""Load byte-level BPE files from the ``tokenizers`` library, and normalise, pre-tokenize and encode texts in batches.

A *chunk* starts at the last whitespace before a visible character in the same text. Supported tokenizers carry no
state across these boundaries, so the library is called once per distinct chunk or pre-token and the results are
concatenated.

A *stream* is a normalised, pre-tokenized text: one symbol per byte or special token, with a space after each
pre-token. The delimiter is unambiguous because the byte-level alphabet contains no literal space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from setsearch.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
)
from setsearch.llm.pieces import DictionaryEncodedTexts, to_python_strings

# In a stream, special tokens map to consecutive private-use characters starting at this code point, in id order.
_FIRST_SPECIAL_CODE_POINT = 0xF0000
# UTF-8 lead bytes of characters that are never whitespace. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_VISIBLE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Latin-1 letters are stable across Unicode versions. The pattern matches a word of them not followed by non-ASCII text.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+(?![A-Za-z\x80-\U0010ffff])")
_PROBE_TEXT = "It's 1234  naïve.\n\nDon't \t split:\tcamelCase (a, b) — 東京 \u0301x  "


class BoundedCache:
    """Caches the list that ``compute`` returns for each string. Above ``capacity`` bytes, keeps only the latest batch."""

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], capacity: int = 16 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], pa.string())
        self._lists = compute([])

    def __call__(self, distinct_keys: pa.Array) -> pa.ListArray:
        request_indices = (
            pc.index_in(self._keys, distinct_keys).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = distinct_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(misses))
        computed = (
            self._compute(to_python_strings(misses[start : start + 4096]))
            for start in range(0, len(misses), 4096)
        )
        self._keys, self._lists = pa.concat_arrays(
            [self._keys, misses]
        ), pa.concat_arrays([self._lists, *computed])
        results = self._lists.take(cache_indices)
        if self._keys.nbytes + self._lists.nbytes > self._capacity:
            self._keys, self._lists = distinct_keys, results
        return results


class ChunkedTokenizer:
    """A batch tokenizer that processes each distinct chunk only once."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added_tokens = sorted(self.library.get_added_tokens_decoder().items())
        self.special_ids = {
            chr(_FIRST_SPECIAL_CODE_POINT + rank): token_id
            for rank, (token_id, _) in enumerate(added_tokens)
        }
        self.size = max(self.library.get_vocab().values()) + 1
        self._specials = {
            token.content: symbol
            for symbol, (_, token) in zip(self.special_ids, added_tokens, strict=True)
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Whitespace before a special token is split like trailing whitespace, so a chunk must not start there.
        self._opens_chunk = _IS_VISIBLE_BYTE & ~np.isin(
            np.arange(256), [special.encode()[0] for special in self._specials]
        )
        self._normalizer, self._pre_tokenizer = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )
        self._model = self.library.model
        self._library_stream = lru_cache(maxsize=4096)(self._library_stream)
        self._symbols = {
            ord(letter): self._library_stream(letter).rstrip(" ") for letter in _LETTERS
        }
        self._symbols[ord(" ")] = self._library_stream(" a").removesuffix(
            self._library_stream("a")
        )
        self._chunk_streams, self._pre_token_ids = BoundedCache(
            self._streams_of
        ), BoundedCache(self._ids_of)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning offsets and flattened token ids that match the library's output."""
        chunks = self._chunks(texts)
        chunk_pre_tokens = pre_tokens(self._distinct_streams(chunks))
        return chunks.expand(
            to_list_array(
                *chunk_pre_tokens.expand(self._pre_token_ids(chunk_pre_tokens.distinct))
            )
        )

    def streams(self, texts: pa.Array) -> pa.Array:
        chunks = self._chunks(texts)
        return to_binary_array(
            *chunks.expand(self._chunk_streams(chunks.distinct))
        ).view(pa.string())

    def pre_tokens(self, texts: pa.Array) -> DictionaryEncodedTexts:
        """Return the pre-tokens of the texts, without their trailing space delimiters."""
        chunks = self._chunks(texts)
        return chunks.refine(pc.split_pattern(self._distinct_streams(chunks), " "))

    def pieces(self, pre_token: str) -> list[int]:
        """Return the token ids that the BPE model produces for a single pre-token."""
        if pre_token in self.special_ids:
            return [self.special_ids[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]

    def _chunks(self, texts: pa.Array) -> DictionaryEncodedTexts:
        offsets, data = from_binary_array(texts)
        can_open_chunk = np.append(self._opens_chunk[data], False)
        can_open_chunk[offsets] = False
        is_chunk_start = ((data == ord(" ")) | (data == ord("\n"))) & can_open_chunk[1:]
        # A space attaches to the following word, but a newline forms its own chunk.
        is_chunk_start[np.flatnonzero(is_chunk_start & (data == ord("\n"))) + 1] = True
        return DictionaryEncodedTexts.cut(offsets, data, is_chunk_start)

    def _ids_of(self, delimited_pre_tokens: list[str]) -> pa.ListArray:
        return pa.array(
            [self.pieces(pre_token[:-1]) for pre_token in delimited_pre_tokens],
            pa.list_(pa.int32()),
        )

    def _distinct_streams(self, chunks: DictionaryEncodedTexts) -> pa.Array:
        return to_binary_array(
            *from_list_array(self._chunk_streams(chunks.distinct))
        ).view(pa.string())

    def _streams_of(self, chunks: list[str]) -> pa.ListArray:
        return to_list_array(
            *from_binary_array(
                pa.array([self._stream_of(chunk) for chunk in chunks], pa.string())
            )
        )

    def _stream_of(self, chunk: str) -> str:
        """Convert a chunk to a stream. As a fast path, a leading plain word is mapped letter by letter to one pre-token."""
        word_match = _PLAIN_WORD_PATTERN.match(chunk)
        if word_match is None:
            return self._library_stream(chunk)
        return f"{word_match[0].translate(self._symbols)} {self._library_stream(chunk[word_match.end() :])}"

    def _library_stream(self, text: str) -> str:
        stream_parts = []
        for segment in self._around_specials.split(text):
            if segment in self._specials:
                stream_parts.append(self._specials[segment])
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                stream_parts += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return " ".join([*stream_parts, ""])


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, broadcast so that executors need no local copy."""

    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> TokenizerFile:
        """Load the file ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

        Raises ValueError unless it is a plain byte-level BPE that encodes chunks independently.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        if not is_supported(definition):
            raise ValueError(
                f"{name} is not a byte-level BPE whose words can be encoded one at a time"
            )
        return cls(spark.sparkContext.broadcast(definition))

    def open(self) -> ChunkedTokenizer:
        """Return the tokenizer, which is cached per process."""
        return open_tokenizer(self.definition.value)


@lru_cache(maxsize=1)
def open_tokenizer(definition: str) -> ChunkedTokenizer:
    return ChunkedTokenizer(definition)


def pre_tokens(streams: pa.Array) -> DictionaryEncodedTexts:
    """Split streams after each space. The last piece has no trailing space if its stream ends mid pre-token."""
    offsets, data = from_binary_array(streams)
    return DictionaryEncodedTexts.cut(
        offsets, data, np.concatenate([[False], data == ord(" ")])
    )


@lru_cache(maxsize=4)
def is_supported(definition: str) -> bool:
    """Check that the tokenizer is a plain byte-level BPE whose chunked encoding matches the library on a probe text.

    The tokenizer instance is not cached, because this check runs on the driver, which has no further use for it.
    """
    if not _is_plain_bpe(json.loads(definition)):
        return False
    tokenizer = ChunkedTokenizer(definition)
    expected_ids = tokenizer.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
    return tokenizer.ids(pa.array([_PROBE_TEXT]))[1].tolist() == expected_ids


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        return False
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if not all(
        symbol + suffix in model["vocab"]
        for symbol in ByteLevel.alphabet()
        for suffix in suffixes
    ):
        return False
    for token in config["added_tokens"]:
        may_be_split = re.search(r"^\w|\s", token["content"])
        needs_context = token["single_word"] or token["lstrip"] or token["rstrip"]
        if (
            may_be_split
            or needs_context
            or (token["normalized"] and config["normalizer"])
        ):
            return False
    return True
