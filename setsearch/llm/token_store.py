"""Store a corpus as a single Huffman-coded sequence of token ids, ordered by ascending ``doc_id``.

A store is a directory of three Parquet tables, which Spark can write and commit on any file system:

- ``frames``: groups of consecutive whole documents. Each has the encoded ``payload``, the bit offsets of its blocks
  (``checkpoints``), its ``doc_ids`` and ``doc_lengths``, and its offset within its ``part`` (one task's output).
- ``parts``: the global token offset of each part.
- ``code``: one row with the codeword ``lengths`` of all ids, which define the canonical code, and the ``block_size``.
  It is written last, so an incomplete store cannot be opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from setsearch.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)
from setsearch.llm.huffman import HuffmanCode, code_lengths
from setsearch.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    select_texts,
    written,
)
from setsearch.llm.tokenizer import TokenizerFile
from setsearch.runtime import broadcast_if_small
from setsearch.sources.files import create_literal_df

_FRAMES_SCHEMA = """part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    checkpoints array<long>, payload binary"""
_PARTS_SCHEMA = "part int, part_start long"
_CODE_SCHEMA = "lengths binary, block_size int"
# Frames are large rows. Small row groups keep reader memory low and let range reads skip neighbouring data.
_FRAME_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int,
    max_bits: int = 18,
    block_size: int = 256,
    frame_size: int = 1 << 19,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write all ids to a new store at ``path``.

    The Huffman code is optimal for the corpus-wide token counts, with codewords limited to ``max_bits``. Blocks hold
    ``block_size`` ids, and frames hold up to ``frame_size`` ids or one longer document. A null or empty text is stored
    as just ``end_id``. Duplicate rows are preserved; ties on ``doc_id`` are broken by a hash, and null ids sort last.
    """
    spark = docs.sparkSession
    vocab_size = max(tokenizer.open().size, end_id + 1)
    dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            offsets, ids = tokenizer.open().ids(batch["text"])
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            packed = to_binary_array(
                lengths_to_offsets(np.diff(offsets) + 1), terminated_ids
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    tokens = written(
        map_batches(select_texts(docs), tokenize, "doc_id long, ids binary")
    )
    lengths = code_lengths(_count_token_ids(tokens, dtype, vocab_size), max_bits)

    def encode_frames(batches: Batches) -> Batches:
        code, start = HuffmanCode(lengths), 0
        for frame in slice_batches(batches, "ids", frame_size * dtype.itemsize):
            offsets, ids = from_binary_array(frame["ids"], dtype)
            payload, checkpoints = code.encode(ids, block_size)
            position_columns = {
                "part": frame["part"][:1],
                "start_in_part": [start],
                "n_tokens": [len(ids)],
            }
            list_columns = {
                "doc_ids": frame["doc_id"],
                "doc_lengths": np.diff(offsets),
                "checkpoints": checkpoints,
            }
            list_columns = {
                name: to_list_array(np.array([0, len(values)]), values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {**position_columns, **list_columns, "payload": [payload]}
            )
            start += len(ids)

    # The last sort key is only a salt, so that a heavily duplicated row can be split across partitions.
    tokens = tokens.withColumns(
        {"digest": xxhash64("ids"), "copy": monotonically_increasing_id()}
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "digest", "copy"]
    sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    frames = map_batches(
        sorted_tokens.withColumn("part", spark_partition_id()),
        encode_frames,
        _FRAMES_SCHEMA,
    )
    frames.write.options(**_FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")
    _compute_part_offsets(
        spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    ).coalesce(1).write.parquet(f"{path}/parts")
    create_literal_df(
        spark, [(lengths.tobytes(), block_size)], _CODE_SCHEMA
    ).write.parquet(f"{path}/code")
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a token store. Ids are returned as little-endian uint32 bytes, the format trainers memory-map."""

    def __init__(self, spark: SparkSession, path: str):
        lengths, self.block_size = (
            spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").first()
        )
        self.code_lengths = np.frombuffer(lengths, np.uint8)
        parts = broadcast_if_small(
            spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
        )
        frames = (
            spark.read.schema(_FRAMES_SCHEMA)
            .parquet(f"{path}/frames")
            .join(parts, "part")
        )
        self.frames = frames.withColumn(
            "start", col("part_start") + col("start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        code = HuffmanCode(self.code_lengths)
        block_size = self.block_size

        def decode_documents(batches: Batches) -> Batches:
            for frame in (
                frame for batch in batches for frame in batch.to_struct_array()
            ):
                ids = code.decode(
                    frame["payload"].as_py(),
                    frame["checkpoints"].values.to_numpy(),
                    block_size,
                )
                offsets = lengths_to_offsets(frame["doc_lengths"].values.to_numpy())
                position_columns = {
                    "start": frame["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": frame["doc_ids"].values,
                        **position_columns,
                        "ids": to_binary_array(offsets, ids),
                    }
                )

        return map_batches(
            self.frames,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the ids at positions ``[start, stop)``, as one (``start``, ``ids``) row per overlapping frame.

        Only the parts that overlap the range are read, and only the overlapping blocks are decoded.
        """
        code = HuffmanCode(self.code_lengths)
        block_size = self.block_size

        def decode_range(batches: Batches) -> Batches:
            for frame in (
                frame for batch in batches for frame in batch.to_struct_array()
            ):
                frame_start = frame["start"].as_py()
                low = max(start - frame_start, 0)
                high = min(stop - frame_start, frame["n_tokens"].as_py())
                checkpoints = frame["checkpoints"].values.to_numpy()[
                    low // block_size : -(-high // block_size)
                ]
                ids = code.decode(frame["payload"].as_py(), checkpoints, block_size)[
                    low % block_size :
                ][: high - low]
                yield pa.record_batch(
                    {"start": [frame_start + low], "ids": [ids.tobytes()]}
                )

        frame_end = col("start") + col("n_tokens")
        overlapping = self.frames.where(
            greatest("start", lit(start)) < least(frame_end, lit(stop))
        )
        first_part, last_part = overlapping.agg(F.min("part"), F.max("part")).first()
        overlapping = overlapping.where(col("part").between(first_part, last_part))
        return map_batches(overlapping, decode_range, "start long, ids binary")


def _count_token_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Collects at most one row per vocabulary id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary_array(batch["ids"], dtype)[1], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_batches(tokens.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_part_offsets(frames: DataFrame) -> DataFrame:
    """Compute each part's starting token offset as a prefix sum. Collects one row per task that wrote frames."""
    totals = sorted(frames.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = lengths_to_offsets(
        np.array([total for _, total in totals], np.int64)
    ).tolist()
    return create_literal_df(
        frames.sparkSession,
        [(part, start) for (part, _), start in zip(totals, starts)],
        _PARTS_SCHEMA,
    )
