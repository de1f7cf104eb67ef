"""Count tokens without materializing token ids.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' piece counts. Pieces are
counted once per distinct pre-token in the corpus, then joined to each document's pre-token frequencies.

The most frequent pre-tokens (the head) would skew that join, so they are broadcast. Only the long tail is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    when,
)

from setsearch.llm.arrays import count_pairs, owners
from setsearch.llm.pieces import to_python_strings
from setsearch.llm.tasks import (
    Batches,
    find_head_min_count,
    map_batches,
    with_row_key,
    slice_batches,
    make_text_udf,
    select_texts,
    written,
)
from setsearch.llm.tokenizer import TokenizerFile

HEAD_SIZE = 200_000
_MAX_HEAD_TOKEN_LENGTH = 64


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching ``tokenizers`` with ``add_special_tokens=False``.

    A special token string in a text counts as one token. Null and empty texts count as 0; duplicate rows and null ids
    are preserved. At most ``head_size`` pre-tokens of up to 64 bytes are broadcast, which does not affect the result.
    """
    texts = select_texts(docs)
    lexicon = written(build_pre_token_lexicon(texts, tokenizer))
    head = lexicon.where(octet_length("pre_token") <= _MAX_HEAD_TOKEN_LENGTH)
    head = head.where(
        col("frequency") >= find_head_min_count(head, "frequency", head_size)
    ).select("pre_token", "n_pieces")

    token_count = coalesce(col("frequency") * col("n_pieces"), lit(0))
    doc_aggs = [F.max(name).alias(name) for name in ("doc_id", "n_bytes")]
    # Counts resolved by the broadcast join are summed under a per-row placeholder key that matches no pre-token.
    is_resolved = col("n_pieces").isNotNull() | col("pre_token").isNull()
    partial_counts = (
        _count_pre_tokens_per_doc(texts, tokenizer)
        .join(broadcast(head), "pre_token", "left")
        .groupBy("row_key", when(~is_resolved, col("pre_token")).alias("pre_token"))
        .agg(
            F.sum(token_count).alias("n_tokens"),
            F.sum("frequency").alias("frequency"),
            *doc_aggs,
        )
        .withColumn("pre_token", coalesce("pre_token", concat(lit(" "), "row_key")))
    )
    return (
        partial_counts.join(
            lexicon.select("pre_token", "n_pieces").hint("merge"), "pre_token", "left"
        )
        .groupBy("row_key")
        .agg(*doc_aggs, F.sum(col("n_tokens") + token_count).alias("n_tokens"))
        .drop("row_key")
    )


def build_pre_token_lexicon(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` (in the byte-level alphabet) with its corpus ``frequency`` and ``n_pieces``."""

    def count_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pre_tokens = tokenizer.open().pre_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "frequency": np.bincount(pre_tokens.codes),
                }
            )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        tokenize = tokenizer.open().pieces
        return pa.array(
            [len(tokenize(pre_token)) for pre_token in to_python_strings(pre_tokens)],
            pa.int32(),
        )

    partial_counts = map_batches(
        select_texts(docs).select("text"),
        count_frequencies,
        "pre_token string, frequency long",
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return frequencies.withColumn(
        "n_pieces", make_text_udf(count_pieces, "int")("pre_token")
    )


def _count_pre_tokens_per_doc(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """For each text, emit one row with ``doc_id`` and ``n_bytes``, plus one per ``pre_token`` with its ``frequency``."""

    def count_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pre_tokens = tokenizer.open().pre_tokens(batch["text"])
            rows, codes, counts = count_pairs(
                owners(pre_tokens.lengths), pre_tokens.codes, len(pre_tokens.distinct)
            )
            keys = batch["row_key"]
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            doc_rows = {"row_key": keys, "doc_id": batch["doc_id"], "n_bytes": n_bytes}
            count_rows = {
                "row_key": keys.take(rows),
                "pre_token": pre_tokens.distinct.take(codes),
                "frequency": counts,
            }
            yield from pa.concat_tables(
                [pa.table(doc_rows), pa.table(count_rows)], promote_options="default"
            ).to_batches()

    schema = "row_key long, doc_id long, n_bytes long, pre_token string, frequency long"
    return map_batches(with_row_key(texts), count_frequencies, schema)
