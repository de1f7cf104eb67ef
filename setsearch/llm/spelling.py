"""A common interface to ``tokenizers`` and SentencePiece models in which every token maps to known bytes.

An encoder takes text with a leading space and emits no special tokens; special token strings in the input are treated
as plain text. The underlying library encodes each distinct word only once.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from setsearch.llm.arrays import to_binary_array, from_binary_array
from setsearch.llm.pieces import DictionaryEncodedTexts
from setsearch.llm.tokenizer import ChunkedTokenizer, BoundedCache, is_supported

# The byte-level alphabet maps these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The symbol SentencePiece uses for a space.
_SPACE_MARK = "▁"


class LosslessEncoder(Protocol):
    token_bytes: pa.Array

    def ids(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that each start with a space, returning offsets and flattened token ids."""


@dataclass(frozen=True)
class EncoderFile:
    """The broadcast contents of a tokenizer file, and its vocabulary size."""

    content: Broadcast
    size: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> EncoderFile:
        """Load a ``tokenizers`` byte-level BPE or a SentencePiece model from ``folder`` (default: TOKENIZER_DIR)."""
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        if _is_json(content) and not is_supported(content.decode()):
            raise ValueError(
                f"{name} is not a byte-level BPE whose words can be encoded one at a time"
            )
        return cls(
            spark.sparkContext.broadcast(content),
            len(open_speller(content).token_bytes),
        )

    def open(self) -> LosslessEncoder:
        """Return the encoder, which is cached per process."""
        return open_speller(self.content.value)


@lru_cache(maxsize=2)
def open_speller(content: bytes) -> LosslessEncoder:
    return (
        _ByteLevelEncoder(content)
        if _is_json(content)
        else _SentencePieceEncoder(content)
    )


def encode_and_verify(
    encoder: LosslessEncoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, flattened token ids, and whether each text round-trips to itself with a leading space."""
    prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
    offsets, ids = encoder.ids(prefixed_texts)
    token_offsets, data = from_binary_array(encoder.token_bytes.take(ids))
    is_lossless = pc.equal(
        to_binary_array(token_offsets[offsets], data), prefixed_texts.cast(pa.binary())
    )
    return offsets, ids, is_lossless.to_numpy(zero_copy_only=False)


def _is_json(content: bytes) -> bool:
    return content.startswith(b"{")


class _ByteLevelEncoder:
    def __init__(self, content: bytes):
        config = json.loads(content) | {"added_tokens": []}
        self.ids = ChunkedTokenizer(json.dumps(config)).ids
        code_point_to_byte = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded = (
            id_to_token.get(token_id, "").translate(code_point_to_byte)
            for token_id in range(max(id_to_token) + 1)
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1", "ignore") for token in decoded]
        )


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        processor = SentencePieceProcessor(model_proto=content)
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(len(processor))
        ]
        self.token_bytes = pa.array(
            [
                bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
                for i, piece in enumerate(pieces)
            ]
        )
        self._has_phrases = any(" " in piece.lstrip(" ") for piece in pieces)

        def encode(words: list[str]) -> pa.Array:
            # Drop the leading space, since SentencePiece adds it back.
            return pa.array(
                processor.encode([word[1:] for word in words], num_threads=1),
                pa.list_(pa.int32()),
            )

        self._word_ids = BoundedCache(encode)

    def ids(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, splitting before each run of spaces except a single trailing space.

        Texts are left unsplit if any vocabulary piece spans multiple words.
        """
        offsets, data = from_binary_array(prefixed_texts)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data), bool)
        if not self._has_phrases:
            is_word_start[1:] = (
                is_space[1:] & ~is_space[:-1] & (data[:-1] != _SPACE_MARK.encode()[-1])
            )
            is_word_start[offsets[1:] - 1] = False
        words = DictionaryEncodedTexts.cut(offsets, data, is_word_start)
        return words.expand(self._word_ids(words.distinct))
