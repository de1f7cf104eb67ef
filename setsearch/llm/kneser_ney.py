"""Interpolated Kneser-Ney character models of words, estimated with Spark and stored in sorted hash arrays.

A word is a sequence of lowercase letters padded with a space on each side, and contexts never cross word boundaries.
N-grams are stored reversed: the predicted character, then its context backwards. An n-gram's lower orders are
therefore its prefixes.

Models too large to broadcast are split into a *head* of frequent n-grams and a *tail* that stays in a DataFrame.
Scoring then avoids shuffling the texts. The cost (in bits) of each distinct n-gram is computed once, by joining with
the tail. Costs of the most frequent n-grams are broadcast, and only each text's counts of the remaining n-grams are
shuffled for a join. No n-gram is pruned, regardless of model size.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    left,
    lit,
    pmod,
    sequence,
    sha2,
    substr,
    unhex,
    xxhash64,
)

from setsearch.llm.arrays import (
    to_list_array,
    count_pairs,
    find_sorted,
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from setsearch.llm.pieces import DictionaryEncodedTexts, to_python_strings, split_words
from setsearch.llm.tasks import (
    Batches,
    find_head_min_count,
    map_batches,
    slice_batches,
    make_text_udf,
    written,
)
from setsearch.runtime import join_summary, materialize

# Below unigrams, every model backs off to a uniform distribution over roughly the number of Unicode letters.
UNIFORM_BITS = 17
_ALPHABET_SIZE = 1 << UNIFORM_BITS
# Target number of distinct n-grams held in memory at once, together with their tail entries.
_BLOCK_NGRAMS = 100_000
_HEAD_ENTRY_DTYPE = np.dtype([("ngram", "<u8"), ("context", "<u8"), ("share", "<f8")])


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of a batch of texts, one per letter and end-of-word marker.

    Distinct word w has the n-grams ``distinct[codes[offsets[w]:offsets[w + 1]]]``, as rows of code points. A row is
    zero-padded if the start of the word truncates its context.
    """

    words: DictionaryEncodedTexts
    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Ngrams:
        tokens = split_words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"(^\PL|[^\pL\pM])\PL*", " "
        )
        words = tokens.refine(pc.ascii_split_whitespace(normalized))

        lengths = pc.utf8_length(words.distinct).to_numpy().astype(np.int64) + 1
        padding = "\0" * (order - 2) + " "
        padded = padding + f" {padding}".join(to_python_strings(words.distinct)) + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        end_positions = concat_ranges(
            lengths_to_offsets(lengths + order - 1)[:-1] + order - 1, lengths
        )
        hashes = np.zeros(len(end_positions), np.uint64)
        for lag in range(order):
            hashes = splitmix64(hashes ^ code_points[end_positions - lag])
        codes = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
        distinct_positions = np.zeros(codes.max(initial=-1) + 1, np.int64)
        distinct_positions[codes] = end_positions
        return cls(
            words,
            code_points[distinct_positions[:, None] - np.arange(order)],
            codes,
            lengths_to_offsets(lengths),
        )

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct n-grams as strings, and their occurrence counts."""
        weights = np.repeat(np.bincount(self.words.codes), np.diff(self.offsets))
        strings = self.distinct.view(f"<U{self.distinct.shape[1]}").ravel().tolist()
        return pa.array(strings, pa.string()), np.bincount(self.codes, weights).astype(
            np.int64
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one number per distinct n-gram, over the n-grams of each text."""
        per_word = np.add.reduceat(values[self.codes], self.offsets[:-1])
        sums = np.zeros(len(self.words.lengths))
        has_words = self.words.lengths > 0
        sums[has_words] = np.add.reduceat(
            per_word[self.words.codes], self.words.offsets[:-1][has_words]
        )
        return sums


@dataclass(frozen=True)
class ModelTail:
    """The ``entries`` of all models that are not in their heads, and the maximum number of costs to broadcast."""

    entries: DataFrame
    broadcast_costs: int


class CharacterModel:
    """A model of one language: P(c | context) = share(c, context) + backoff(context) * P(c | shorter context).

    An n-gram's share is its discounted count divided by its context's total. The backoff weight is the probability
    mass left over by the stored shares, so probabilities sum to one with or without the tail.
    """

    def __init__(
        self, ngram_hashes: np.ndarray, context_hashes: np.ndarray, shares: np.ndarray
    ):
        sort_indices = np.argsort(ngram_hashes)
        self._ngrams = ngram_hashes[sort_indices]
        shares = shares[sort_indices]
        self._contexts, context_indices = np.unique(
            context_hashes[sort_indices], return_inverse=True
        )
        # The last entries are the defaults for lookup misses.
        self._shares = np.append(shares, 0)
        self._backoffs = np.append(1 - np.bincount(context_indices, shares), 1)
        self._tail = None

    def with_tail(self, entries: pa.Table) -> CharacterModel:
        """Return a copy of this head model extended with the given tail entries."""
        extended, entries = copy.copy(self), entries.sort_by("key")
        keys, shares, context_mass = (
            entries[name].to_numpy() for name in ("key", "share", "spent")
        )
        extended._tail = keys, np.append(shares, 0), np.append(context_mass, 0)
        return extended

    def bits(self, ngram_hashes: np.ndarray, context_hashes: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram, given its ``prefix_hashes``."""
        probabilities = 1 / _ALPHABET_SIZE
        for ngrams, contexts in zip(ngram_hashes, context_hashes, strict=True):
            shares = self._shares[find_sorted(self._ngrams, ngrams)]
            backoffs = self._backoffs[find_sorted(self._contexts, contexts)]
            if self._tail is not None:
                keys, tail_shares, context_mass = self._tail
                shares = shares + tail_shares[find_sorted(keys, ngrams.view(np.int64))]
                backoffs = (
                    backoffs - context_mass[find_sorted(keys, contexts.view(np.int64))]
                )
            probabilities = shares + backoffs * probabilities
        return -np.log2(probabilities)


def prefix_hashes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram and context hashes for each order, starting at 1, and each row of code points."""
    ngrams = [splitmix64(code_points[:, 0])]
    contexts = [np.zeros(len(code_points), np.uint64)]
    for column in code_points.T[1:]:
        ngrams.append(splitmix64(ngrams[-1] ^ column))
        contexts.append(splitmix64(contexts[-1] ^ column))
    return np.stack(ngrams), np.stack(contexts)


def estimate_models(
    occurrences: DataFrame, order: int, max_ngrams: int
) -> tuple[dict[int, CharacterModel], ModelTail | None]:
    """Estimate a head per ``model`` id and a shared tail, from the count ``n`` of each ``ngram`` in the model's texts.

    There is no tail if the models have at most ``max_ngrams`` n-grams in total. Otherwise that budget is split evenly
    across the heads, which keep their highest-count n-grams, and the rest go to the tail.
    """
    ngram = col("ngram")
    prefixes = F.transform(
        sequence(lit(2), F.length(ngram)), lambda length: left(ngram, length)
    )
    continuations = (
        occurrences.select("model", explode(prefixes).alias("ngram"))
        .groupBy("model", left(ngram, F.length(ngram) - 1).alias("ngram"))
        .agg(count_distinct(ngram).alias("n"))
    )
    counts = materialize(occurrences.unionByName(continuations))
    histogram = counts.groupBy(
        "model", F.length(ngram).alias("order"), F.length(F.bin("n")).alias("bits")
    ).agg(
        count("*").alias("ngrams"),
        count_if(col("n") == 1).alias("ones"),
        count_if(col("n") == 2).alias("twos"),
    )
    discounts, min_counts = _compute_discounts_and_cutoffs(
        histogram.collect(), order, max_ngrams
    )
    if not min_counts:
        return {}, None

    counts = counts.withColumn("context", substr(ngram, lit(2)))
    totals = counts.groupBy("model", "context").agg(F.sum("n").alias("total"))
    min_count = create_map(
        *(lit(value) for pair in min_counts.items() for value in pair)
    )[col("model")]
    counts = join_summary(counts, totals, ["model", "context"]).drop("context")
    in_head = col("n") >= min_count
    models = _collect_heads(counts.where(in_head), discounts, order)
    if max(min_counts.values()) == 1:
        return models, None
    return models, ModelTail(
        _tail(counts.where(~in_head), discounts, order), max_ngrams
    )


def compute_text_bits(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cost in bits under each complete model, and its count of letters and end-of-word markers."""
    ngrams = Ngrams.of(texts, order)
    hashes = prefix_hashes(ngrams.distinct)
    return _sum_costs_per_text(ngrams, [model.bits(*hashes) for model in models])


def apply_models(
    docs: DataFrame,
    heads: dict[int, CharacterModel],
    tail: ModelTail | None,
    order: int,
    score_func: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Score the ``text`` of ``docs`` and return ``transform`` applied to the rows and the result column.

    ``score_func`` computes that column from bits and character counts, as returned by ``compute_text_bits``. With a
    tail, the column is joined back on a digest of the text. Only the columns that ``transform`` keeps enter the join.
    """
    broadcast_heads = docs.sparkSession.sparkContext.broadcast(heads)
    if tail is None:
        score_udf = make_text_udf(
            lambda texts: score_func(
                *compute_text_bits([*broadcast_heads.value.values()], texts, order)
            ),
            return_type,
        )
        return transform(docs, score_udf("text"))

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = score_func(
                from_list_array(batch["bits"])[1].reshape(len(batch), -1),
                batch["characters"].to_numpy(),
            )
            yield pa.record_batch({digest_col: batch["digest"], result_col: scores})

    digest_col, result_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "result")
    )
    text = coalesce("text", lit(""))
    texts = docs.select(unhex(sha2(text, 256)).alias("digest"), text.alias("text"))
    totals = _compute_bits_by_join(
        texts,
        _compute_ngram_costs(texts, broadcast_heads, tail, order),
        len(heads),
        tail.broadcast_costs,
        order,
    )
    scored = written(
        map_batches(
            totals, score_batches, f"{digest_col} binary, {result_col} {return_type}"
        )
    )
    joined = docs.withColumn(digest_col, unhex(sha2(text, 256))).join(
        scored, digest_col
    )
    return transform(joined, col(result_col)).drop(digest_col, result_col)


def _sum_costs_per_text(
    ngrams: Ngrams, costs: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    char_counts = ngrams.sum_per_text(np.ones(len(ngrams.distinct)))
    return (
        np.array([*map(ngrams.sum_per_text, costs)])
        .reshape(len(costs), len(char_counts))
        .T,
        char_counts,
    )


def _compute_ngram_costs(
    texts: DataFrame, heads: Broadcast, tail: ModelTail, order: int
) -> DataFrame:
    """Return the hash ``key``, count ``n`` and per-model ``cost`` of each distinct n-gram in ``texts``."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*Ngrams.of(batch["text"], order).counts()], ["ngram", "n"]
            )

    def hash_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return prefix_hashes(_to_code_points(to_python_strings(block["ngram"]), order))

    def get_lookup_keys(block: pa.Table) -> pa.Table:
        keys = pc.unique(np.concatenate(hash_block(block)).ravel().view(np.int64))
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def compute_block_costs(block: pa.Table, entries: pa.Table) -> pa.Table:
        hashes = hash_block(block)
        models = [
            head.with_tail(entries.filter(pc.field("model") == model_id))
            for model_id, head in heads.value.items()
        ]
        bits = np.column_stack([model.bits(*hashes) for model in models])
        costs = to_list_array(np.arange(len(block) + 1) * len(models), bits.ravel())
        return pa.table(
            {"key": hashes[0][-1].view(np.int64), "n": block["n"], "cost": costs}
        )

    partial_counts = map_batches(
        texts.select("text"), count_ngrams, "ngram string, n long"
    )
    ngram_counts = written(partial_counts.groupBy("ngram").agg(F.sum("n").alias("n")))
    blocks = ngram_counts.withColumn(
        "block", pmod(F.hash("ngram"), lit(ngram_counts.count() // _BLOCK_NGRAMS + 1))
    )
    lookup_keys = blocks.groupBy("block").applyInArrow(
        get_lookup_keys, "asker int, key long"
    )
    cogrouped = blocks.groupBy("block").cogroup(
        lookup_keys.join(tail.entries.hint("merge"), "key").groupBy("asker")
    )
    return written(
        cogrouped.applyInArrow(
            compute_block_costs, "key long, n long, cost array<double>"
        )
    )


def _compute_bits_by_join(
    texts: DataFrame,
    costs: DataFrame,
    model_count: int,
    max_broadcast_costs: int,
    order: int,
) -> DataFrame:
    """Return the per-model ``bits`` and the ``characters`` count for each text ``digest``."""
    is_frequent = col("n") >= find_head_min_count(
        costs, "n", max_broadcast_costs // model_count
    )
    frequent = costs.where(is_frequent).toArrow().sort_by("key")
    # The last row is the default for lookup misses.
    cost_matrix = np.append(
        from_list_array(frequent["cost"].combine_chunks())[1], np.zeros(model_count)
    ).reshape(-1, model_count)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), cost_matrix)
    )

    def split_by_frequency(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ngrams, (frequent_keys, frequent_costs) = (
                Ngrams.of(batch["text"], order),
                broadcast_lookup.value,
            )
            keys = prefix_hashes(ngrams.distinct)[0][-1].view(np.int64)
            indices = find_sorted(frequent_keys, keys)
            bits, char_counts = _sum_costs_per_text(ngrams, frequent_costs[indices].T)
            frequent_bits = to_list_array(
                np.arange(len(batch) + 1) * model_count, bits.ravel()
            )
            is_rare = (indices < 0)[ngrams.codes]
            offsets, rare_codes = ngrams.words.expand(
                to_list_array(
                    lengths_to_offsets(is_rare)[ngrams.offsets], ngrams.codes[is_rare]
                )
            )
            rows, rare_codes, rare_counts = count_pairs(
                owners(np.diff(offsets)), rare_codes, len(keys)
            )
            summary_rows = pa.table(
                {
                    "digest": batch["digest"],
                    "characters": char_counts,
                    "settled": frequent_bits,
                }
            )
            rare_rows = pa.table(
                {
                    "digest": batch["digest"].take(rows),
                    "key": keys[rare_codes],
                    "repeats": rare_counts,
                }
            )
            yield from pa.concat_tables(
                [summary_rows, rare_rows], promote_options="default"
            ).to_batches()

    partials = map_batches(
        texts,
        split_by_frequency,
        "digest binary, characters double, settled array<double>, key long, repeats long",
    )
    # Per-text summary rows need nothing from the join; their synthetic key only avoids null-key partition skew.
    partials = partials.withColumn("key", coalesce("key", xxhash64("digest")))
    joined = partials.join(costs.where(~is_frequent).hint("merge"), "key", "left")
    contributions = [
        coalesce(col("settled")[i], col("repeats") * col("cost")[i])
        for i in range(model_count)
    ]
    bits = array(
        *[F.sum(contribution) / count("characters") for contribution in contributions]
    )
    return joined.groupBy("digest").agg(
        bits.alias("bits"), F.max("characters").alias("characters")
    )


def _collect_heads(
    counts: DataFrame, discounts: dict[int, np.ndarray], order: int
) -> dict[int, CharacterModel]:
    """Collect each model's head. Hashing runs on the executors, so only three numbers per n-gram reach the driver."""

    def serialize_entries(batches: Batches) -> Batches:
        for batch in batches:
            for model_id in pc.unique(batch["model"]).to_pylist():
                model_rows = batch.filter(pc.equal(batch["model"], model_id))
                fields = *_hash_ngrams(
                    to_python_strings(model_rows["ngram"]), order
                ), _shares(model_rows, discounts[model_id])
                packed = np.rec.fromarrays(fields, _HEAD_ENTRY_DTYPE).tobytes()
                yield pa.record_batch({"model": [model_id], "entries": [packed]})

    buffers = {model_id: bytearray() for model_id in discounts}
    for model_id, packed in written(
        map_batches(counts, serialize_entries, "model long, entries binary")
    ).toLocalIterator():
        buffers[model_id] += packed
    heads = {}
    for model_id in discounts:
        records = np.frombuffer(buffers.pop(model_id), _HEAD_ENTRY_DTYPE)
        heads[model_id] = CharacterModel(
            records["ngram"], records["context"], records["share"]
        )
    return heads


def _tail(counts: DataFrame, discounts: dict[int, np.ndarray], order: int) -> DataFrame:
    """Return, per ``model`` and hash ``key``, its ``share`` as an n-gram and its summed shares as a context (``spent``)."""

    def build_entries(batches: Batches) -> Batches:
        for batch in batches:
            for model_id in pc.unique(batch["model"]):
                model_rows = batch.filter(pc.equal(batch["model"], model_id))
                keys = np.concatenate(
                    _hash_ngrams(to_python_strings(model_rows["ngram"]), order)
                ).view(np.int64)
                shares = _shares(model_rows, discounts[model_id.as_py()])
                zeros = np.zeros(len(model_rows))
                values = {
                    "share": np.append(shares, zeros),
                    "spent": np.append(zeros, shares),
                }
                yield pa.record_batch(
                    {"model": pa.repeat(model_id, len(keys)), "key": keys, **values}
                )

    rows = map_batches(
        counts, build_entries, "model int, key long, share double, spent double"
    )
    return materialize(
        rows.groupBy("model", "key").agg(
            *(F.sum(name).alias(name) for name in ("share", "spent"))
        )
    )


def _shares(counts: pa.Table | pa.RecordBatch, discounts: np.ndarray) -> np.ndarray:
    discounted = (
        counts["n"].to_numpy() - discounts[pc.utf8_length(counts["ngram"]).to_numpy()]
    )
    return discounted / counts["total"].to_numpy()


def _to_code_points(ngrams: list[str], order: int) -> np.ndarray:
    return np.array(ngrams, f"<U{order}").view(np.uint32).reshape(-1, order)


def _hash_ngrams(ngrams: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and of its context."""
    code_points = _to_code_points(ngrams, order)
    ngram_hashes, context_hashes = prefix_hashes(code_points)
    full_length_index = np.count_nonzero(code_points, axis=1) - 1, np.arange(
        len(code_points)
    )
    return ngram_hashes[full_length_index], context_hashes[full_length_index]


def _compute_discounts_and_cutoffs(
    histogram: list, order: int, max_ngrams: int
) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """Return each model's per-order discounts, n1 / (n1 + 2 n2) smoothed away from 0 and 1, and minimum head count."""
    model_ids = sorted({row.model for row in histogram})
    all_fit = sum(row.ngrams for row in histogram) <= max_ngrams
    discounts, min_counts = {}, {}
    for model_id in model_ids:
        _, orders, bit_lengths, ngram_counts, n1, n2 = np.array(
            [row for row in histogram if row.model == model_id]
        ).T
        n1, n2 = (np.bincount(orders, values, order + 1) for values in (n1, n2))
        discounts[model_id] = (n1 + 1) / (n1 + 2 * n2 + 2)
        head_sizes = (
            ngram_counts.sum() - np.bincount(bit_lengths, ngram_counts).cumsum()
        )
        min_counts[model_id] = (
            1
            if all_fit
            else 1 << int(np.argmax(head_sizes <= max_ngrams // len(model_ids)))
        )
    return discounts, min_counts
