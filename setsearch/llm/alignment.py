"""Token alignment between two tokenizers, A and B, on the same texts, for cross-vocabulary distillation.

Token boundaries shared by both tokenizers split a text into *groups*; ``merge_path`` finds them. Every A token in a
group is *linked* to every B token in it. The *count* of an id pair is the number of documents in which it is linked.

Texts are tokenised and merged once, without a shuffle, into a table of packed ids. Only id pair counts are shuffled,
after map-side aggregation. To weight a document's links, the most frequent pairs (the *head*) are broadcast, since they
would be hot keys in a join, and only the long tail is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, shiftright

from setsearch.llm.arrays import (
    to_binary_array,
    count_pairs,
    find_sorted,
    from_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from setsearch.llm.merge_path import PIECE_STEPS, find_overlaps
from setsearch.llm.spelling import EncoderFile, encode_and_verify
from setsearch.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    find_head_min_count,
    map_batches,
    slice_batches,
    select_texts,
    written,
)

HEAD_SIZE = 1_000_000

# Merging and linking use roughly 100 bytes per token, so batches are sliced to about this many tokens.
_SLICE_TOKENS = 1 << 18
# Separator after a token in formatted groups: within a side, after side A, after a group, after the last group.
_SEPARATORS = (",", "|", ";", "")
_ID_BITS = 32


def write_alignment(
    docs: DataFrame,
    a: EncoderFile,
    b: EncoderFile,
    out_dir: str,
    piece_steps: int = PIECE_STEPS,
) -> Alignment:
    """Align the full ``text`` of every row in ``docs``, and write tokens, groups and pair counts to a new ``out_dir``.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers. Every row is
    treated as a document and gets a unique ``row_key``, including duplicates and rows with a null ``doc_id``. No other
    column is read. ``piece_steps`` is the number of steps in each merge segment and does not affect the result.
    """
    id_type = np.dtype("<u2" if max(a.size, b.size) <= 1 << 16 else "<u4")

    def tokenise(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            encoded = {
                "a": encode_and_verify(a.open(), batch["text"]),
                "b": encode_and_verify(b.open(), batch["text"]),
            }
            has_tokens = (
                encoded["a"][2]
                & encoded["b"][2]
                & (pc.binary_length(batch["text"]).to_numpy() > 0)
            )
            packed = {
                side: to_binary_array(offsets, ids.astype(id_type))
                for side, (offsets, ids, _) in encoded.items()
            }
            id_columns = {
                f"{side}_ids": pc.if_else(has_tokens, ids, b"")
                for side, ids in packed.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **id_columns})

    def align(batches: Batches) -> Batches:
        a_lengths, b_lengths = (
            pc.binary_length(file.open().token_bytes).to_numpy() for file in (a, b)
        )
        for batch in slice_batches(
            tokenise(batches), "a_ids", _SLICE_TOKENS * id_type.itemsize
        ):
            (a_offsets, a_ids), (b_offsets, b_ids) = (
                from_binary_array(batch[f"{side}_ids"], id_type) for side in "ab"
            )
            # Merge the texts as one sequence. Each text ends on a shared boundary, so no group spans two texts.
            overlaps = find_overlaps(
                a_lengths[a_ids].cumsum(), b_lengths[b_ids].cumsum(), piece_steps
            )
            group_ends = run_offsets(overlaps.group)[1:] - 1
            for side, offsets, tokens in (
                ("a", a_offsets, overlaps.a),
                ("b", b_offsets, overlaps.b),
            ):
                is_group_end = np.zeros(offsets[-1], np.uint8)
                is_group_end[tokens[group_ends]] = 1
                batch = batch.append_column(
                    f"{side}_closes", to_binary_array(offsets, is_group_end)
                )
            yield batch

    def count_docs(batches: Batches) -> Batches:
        for _, a_side, b_side in _iter_token_groups(batches, id_type):
            rows, codes, _, pairs = _count_links(a_side, b_side)
            yield pa.record_batch(
                {
                    "pair": pairs,
                    "n_docs": np.bincount(count_pairs(rows, codes, len(pairs))[1]),
                }
            )

    schema = "doc_id long, a_ids binary, b_ids binary, a_closes binary, b_closes binary"
    aligned = map_batches(select_texts(docs), align, schema).withColumn(
        "row_key", monotonically_increasing_id()
    )
    tokens = limit_arrow_batch_size(written(aligned, f"{out_dir}/tokens", "zstd"))
    counts = (
        map_batches(tokens, count_docs, "pair long, n_docs long")
        .groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    counts = counts.withColumns(
        {"a_id": shiftright("pair", _ID_BITS), "b_id": col("pair") % (1 << _ID_BITS)}
    )
    is_best = col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    return Alignment(
        tokens,
        written(counts.withColumn("is_best", is_best), f"{out_dir}/pairs"),
        id_type,
    )


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus.

    ``tokens`` has one row per document, with ``a_ids`` and ``b_ids`` packed as ``id_type``. ``a_closes`` and
    ``b_closes`` hold one byte per token, set to 1 for the last token of a group. ``pairs`` has one row per linked
    (``a_id``, ``b_id``) pair, with its count ``n_docs``; ``is_best`` flags the highest count per A id, including ties.
    """

    tokens: DataFrame
    pairs: DataFrame
    id_type: np.dtype

    def groups(self) -> DataFrame:
        """Return ``row_key``, ``doc_id`` and a ``groups`` string like ``a1,a2|b1;a3|b2,b3`` (empty if no tokens)."""
        id_type = self.id_type

        def format_batches(batches: Batches) -> Batches:
            for batch, a, b in _iter_token_groups(batches, id_type):
                yield batch.select(["row_key", "doc_id"]).append_column(
                    "groups", _format_groups(a, b)
                )

        return map_batches(
            self.tokens, format_batches, "row_key long, doc_id long, groups string"
        )

    def link_statistics(self, head_size: int = HEAD_SIZE) -> DataFrame:
        """Compute ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` and ``count_sum`` for each document.

        Rows are identified by ``row_key`` and ``doc_id``. ``n_best`` counts the links whose pair has ``is_best`` set,
        and ``count_sum`` sums the pair counts over all links. At most ``head_size`` pairs are broadcast, which does not
        affect the result.
        """
        in_head = col("n_docs") >= find_head_min_count(self.pairs, "n_docs", head_size)
        id_type = self.id_type
        pair_stats = self.pairs.select("pair", "n_docs", col("is_best").cast("long"))
        head = pair_stats.where(in_head).toArrow().sort_by("pair")
        head_bc = self.tokens.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in head.columns]
        )
        sum_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

        def weight_links(batches: Batches) -> Batches:
            for batch, a, b in _iter_token_groups(batches, id_type):
                yield from _compute_link_weights(
                    batch, a, b, *head_bc.value
                ).to_batches()

        schema = ", ".join(
            f"{name} long"
            for name in ["row_key", "doc_id", *sum_cols, "pair", "open_links"]
        )
        joined = map_batches(self.tokens, weight_links, schema).join(
            pair_stats.where(~in_head).hint("merge"), "pair", "left"
        )
        tail_weights = {"n_best": col("is_best"), "count_sum": col("n_docs")}
        coalesced = {
            name: coalesce(name, col("open_links") * weight)
            for name, weight in tail_weights.items()
        }
        aggregations = [
            F.max("doc_id").alias("doc_id"),
            *[F.sum(name).alias(name) for name in sum_cols],
        ]
        return joined.withColumns(coalesced).groupBy("row_key").agg(*aggregations)


@dataclass(frozen=True)
class _TokenGroups:
    """One tokenizer's ``ids`` for a batch of documents, with the start offsets of each document and group."""

    ids: np.ndarray
    doc_offsets: np.ndarray
    group_offsets: np.ndarray

    def tally(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the occurrences of each id in each group. Returns (index into ``groups``, id, count) arrays."""
        starts = self.group_offsets[groups]
        sizes = self.group_offsets[groups + 1] - starts
        return count_pairs(
            owners(sizes), self.ids[concat_ranges(starts, sizes)], 1 << _ID_BITS
        )


def _iter_token_groups(
    batches: Batches, id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, _TokenGroups, _TokenGroups]]:
    def unpack(batch: pa.RecordBatch, side: str) -> _TokenGroups:
        doc_offsets, ids = from_binary_array(batch[f"{side}_ids"], id_type)
        _, is_group_end = from_binary_array(batch[f"{side}_closes"], bool)
        return _TokenGroups(
            ids.astype(np.int64),
            doc_offsets,
            np.flatnonzero(np.append(True, is_group_end)),
        )

    for batch in slice_batches(batches, "a_closes", _SLICE_TOKENS):
        yield batch, unpack(batch, "a"), unpack(batch, "b")


def _count_groups_per_doc(side: _TokenGroups) -> np.ndarray:
    return np.diff(np.searchsorted(side.group_offsets, side.doc_offsets))


def _count_links(a: _TokenGroups, b: _TokenGroups) -> tuple[np.ndarray, ...]:
    """Return the document index, dictionary code and link count per (group, id pair), and the dictionary of pairs.

    Most groups have one token on each side. The others are reduced to their distinct ids first, to avoid quadratic cost
    on long runs where the tokenizers share no boundary.
    """
    is_one_to_one = np.diff(a.group_offsets + b.group_offsets) == 2
    one_to_one = np.flatnonzero(is_one_to_one)
    multi_token = np.flatnonzero(~is_one_to_one)
    (a_group_idx, a_ids, a_counts), (b_group_idx, b_ids, b_counts) = a.tally(
        multi_token
    ), b.tally(multi_token)
    b_offsets = lengths_to_offsets(np.bincount(b_group_idx))
    fanout = np.diff(b_offsets)[a_group_idx]
    left = owners(fanout)
    right = concat_ranges(b_offsets[a_group_idx], fanout)

    a_ids = np.append(a.ids[a.group_offsets[one_to_one]], a_ids[left])
    b_ids = np.append(b.ids[b.group_offsets[one_to_one]], b_ids[right])
    pairs = pc.dictionary_encode(pa.array(a_ids << _ID_BITS | b_ids))
    rows = owners(_count_groups_per_doc(a))[
        np.append(one_to_one, multi_token[a_group_idx[left]])
    ]
    link_counts = np.append(
        np.ones(len(one_to_one), np.int64), a_counts[left] * b_counts[right]
    )
    return rows, pairs.indices.to_numpy(), link_counts, pairs.dictionary.to_numpy()


def _compute_link_weights(
    batch: pa.RecordBatch,
    a: _TokenGroups,
    b: _TokenGroups,
    head: np.ndarray,
    n_docs: np.ndarray,
    is_best: np.ndarray,
) -> pa.Table:
    """Return a row per document with its ``head`` totals, plus a row per (document, tail pair) with ``open_links``."""
    rows, codes, link_counts, pairs = _count_links(a, b)
    head_idx = find_sorted(head, pairs)
    row_keys = batch["row_key"].to_numpy()

    def sum_per_doc(pair_weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(batch), np.int64)
        np.add.at(totals, rows, link_counts * pair_weights[codes])
        return totals

    doc_stats = {
        "row_key": row_keys,
        "doc_id": batch["doc_id"],
        "n_a": np.diff(a.doc_offsets),
        "n_b": np.diff(b.doc_offsets),
        "n_groups": _count_groups_per_doc(a),
        "n_links": sum_per_doc(np.ones(len(pairs), np.int64)),
        "n_best": sum_per_doc(_take_or_zero(is_best, head_idx)),
        "count_sum": sum_per_doc(_take_or_zero(n_docs, head_idx)),
        # Use a unique dummy join key that matches no pair, so these rows pass through the join without causing skew.
        "pair": ~row_keys,
    }
    is_tail = (head_idx < 0)[codes]
    tail = pa.table(
        {
            "row_key": row_keys[rows[is_tail]],
            "pair": pairs[codes[is_tail]],
            "links": link_counts[is_tail],
        }
    )
    tail = tail.group_by(["row_key", "pair"], use_threads=False).aggregate(
        [("links", "sum")]
    )
    tables = [pa.table(doc_stats), tail.rename_columns({"links_sum": "open_links"})]
    return pa.concat_tables(tables, promote_options="default")


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, with 0 where the index is -1."""
    result = np.zeros(len(indices), np.int64)
    result[indices >= 0] = values[indices[indices >= 0]]
    return result


def _format_groups(a: _TokenGroups, b: _TokenGroups) -> pa.Array:
    """Format each document's groups as a string. Each token's code encodes its id and its trailing separator."""
    n_separators = len(_SEPARATORS)
    doc_ends = a.doc_offsets + b.doc_offsets
    sizes = np.column_stack(
        [np.diff(a.group_offsets), np.diff(b.group_offsets)]
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(sizes) // 2), sizes)
    codes = np.empty(len(is_a), np.int64)
    codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = (
        a.ids * n_separators,
        b.ids * n_separators,
    )
    side_ends = np.cumsum(sizes) - 1
    codes[side_ends[0::2]] += 1
    codes[side_ends[1::2]] += 2
    codes[np.unique(doc_ends[doc_ends > 0]) - 1] += 1
    offsets, data = from_binary_array(
        _build_id_strings(int(codes.max(initial=0) // n_separators).bit_length()).take(
            codes
        )
    )
    return to_binary_array(offsets[doc_ends], data).view(pa.string())


@lru_cache(maxsize=4)
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in _SEPARATORS
        ]
    )
