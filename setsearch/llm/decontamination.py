"""Benchmark contamination detection using BM25 retrieval followed by n-gram verification of questions and answers.

Questions and answers (an item's *parts*) are indexed separately, and every passage of every document is used as a
query. An item's *stride* is its length rounded up to a power of two, with a minimum of 64. Passages are sliding windows
two strides long that overlap by one stride, so any copy of the item fits within one passage and an item's result does
not depend on the other items. Each part's retrieval threshold is a lower bound on the BM25 score of any passage that
could pass verification, so retrieval has no false negatives. The reported score is the BM25 score for the whole item,
normalized by the score of the item's own text. Words are lowercased runs of letters and digits, so matching ignores
punctuation and formatting.

The executors build one size-bounded index per stride and shard. Indexes are broadcast and searched one at a time, and
only the hits are retained between searches.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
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
    run_offsets,
    slice_by_size,
    hash_windows,
)
from setsearch.llm.pieces import DictionaryEncodedTexts, split_words
from setsearch.llm.tasks import to_struct_array, make_text_udf, written
from setsearch.llm.wand import BlockMaxIndex
from setsearch.runtime import broadcast_if_small, join_summary, materialize

_MATCHES_SCHEMA = """array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double,
    passage_start: long>>"""
# Scripts written without spaces, where each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_MIN_STRIDE = 64
_VERIFY_BATCH_WORDS = 1 << 20
# Impacts are scaled so that each part's score lower bound is 1. The epsilon allows for floating-point error.
_RETRIEVAL_THRESHOLD = 1 - 1e-6


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds and BM25 parameters for leak detection.

    A question or answer *matches* if the passage contains at least ``min_overlap`` of its word n-grams of size
    ``ngram``. An item has leaked if its matching parts total at least ``min_words`` words, so a short answer or a
    common phrase alone cannot trigger a false positive. An item with fewer words has leaked if the passage contains all
    of its parts verbatim. Setting ``min_overlap`` to 0 disables these checks; a part must then reach a normalized BM25
    score of ``min_score``.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    ngram: int = 3
    min_words: int = 8
    k1: float = 1.2
    b: float = 0.75


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column to ``docs`` with the best passage for each leaked item, sorted by descending score.

    ``items`` must have ``item_id`` and either ``question`` and ``answer`` columns or a ``text`` column. The last third
    of a text is treated as its answer, unless the text has fewer than ``min_words`` words. Every item with at least one
    word is searched, regardless of length. Ties between passages go to the earliest, and equal scores are ordered by
    ``item_id``. An empty part has an overlap of 0, and null or empty texts have no leaks. Items are deduplicated, but
    duplicate documents are preserved. ``index_words`` sets the approximate number of words per index and does not
    affect the result.
    """
    results_df = _search_indexes(docs, items, criteria, index_words)
    return results_df.select(
        col("row").withField("leaks", col("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a leak, leaving the other rows unchanged."""
    return (
        _search_indexes(docs, items, criteria, index_words)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _search_indexes(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria, index_words: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``. The last index is searched lazily."""
    indexes = _build_indexes(items, criteria, index_words)
    empty_leaks = array().cast(_MATCHES_SCHEMA)
    keys = sorted(indexes.select("stride", "shard").collect())
    if not keys:
        return docs.select(struct("*").alias("row"), empty_leaks.alias("leaks"))

    def broadcast_index(stride: int, shard: int) -> Broadcast:
        [serialized] = (
            indexes.where(f"stride = {stride} AND shard = {shard}")
            .select("content")
            .first()
        )
        return docs.sparkSession.sparkContext.broadcast(pickle.loads(serialized))

    def search(index: Broadcast) -> Column:
        return make_text_udf(lambda texts: index.value.leaks(texts), _MATCHES_SCHEMA)(
            "text"
        )

    def compare_leaks(left: Column, right: Column) -> Column:
        left, right = (
            struct((-leak["score"]).alias("rank"), leak["item_id"].alias("id"))
            for leak in (left, right)
        )
        return when(left < right, -1).when(left > right, 1).otherwise(0)

    digest = sha2("text", 256).alias("digest")
    hit_dfs = []
    for key in keys[:-1]:
        index = broadcast_index(*key)
        hit_dfs.append(
            written(docs.select(digest, explode(search(index)).alias("leak")))
        )
        index.destroy()
    results_df = docs.select(
        struct("*").alias("row"),
        digest,
        search(broadcast_index(*keys[-1])).alias("leaks"),
    )
    if hit_dfs:
        prior_hits_df = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy("digest")
            .agg(collect_set("leak").alias("earlier"))
        )
        results_df = results_df.join(
            broadcast_if_small(prior_hits_df), "digest", "left"
        )
        results_df = results_df.withColumn(
            "leaks", concat("leaks", coalesce("earlier", empty_leaks))
        )
    return results_df.select("row", array_sort("leaks", compare_leaks).alias("leaks"))


def _build_indexes(
    items: DataFrame, criteria: LeakCriteria, index_words: int
) -> DataFrame:
    """Build one pickled index (``content``) per ``stride`` and ``shard``, using benchmark-wide BM25 statistics."""
    length = size("words")
    stride = greatest(
        F.pow(2, F.length(F.bin(length - 1))).cast("long"), lit(_MIN_STRIDE)
    )
    items = materialize(
        _tokenize_items(items, criteria.min_words)
        .where(length > 0)
        .withColumn("stride", stride)
    )
    stats = (
        items.groupBy("stride")
        .agg(count("*").alias("items"), F.sum(length).alias("words"))
        .collect()
    )
    num_items, num_words = (
        sum(row[name] for row in stats) for name in ("items", "words")
    )
    num_shards = coalesce(
        *[when(stride == row.stride, -(-row.words // index_words)) for row in stats],
        lit(1),
    )
    items = items.withColumn("shard", pmod(xxhash64("item_id", "words"), num_shards))
    postings = items.select(
        "stride", "shard", explode(array_distinct("words")).alias("term")
    )
    terms = written(
        join_summary(
            postings.distinct(),
            postings.groupBy("term").agg(count("*").alias("frequency")),
            ["term"],
        )
    )

    def build_shard_index(
        key: tuple, shard_items: pa.Table, shard_terms: pa.Table
    ) -> pa.Table:
        index = _ItemIndex(
            shard_items,
            shard_terms,
            num_items,
            num_words / num_items,
            key[0].as_py(),
            criteria,
        )
        return pa.table(
            {"stride": [key[0]], "shard": [key[1]], "content": [pickle.dumps(index)]}
        )

    cogrouped = items.groupBy("stride", "shard").cogroup(
        terms.groupBy("stride", "shard")
    )
    return written(
        cogrouped.applyInArrow(
            build_shard_index, "stride long, shard long, content binary"
        )
    )


def _tokenize_items(items: DataFrame, min_words: int) -> DataFrame:
    """Return distinct items as ``item_id``, word hashes (``words``) and question length in words (``question``)."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return to_list_array(words.offsets, words.hashes().view(np.int64)[words.codes])

    hash_udf = make_text_udf(hash_words, "array<long>")
    item_id = col("item_id").cast("long")
    if "text" not in items.columns:
        words, question_length = concat(hash_udf("question"), hash_udf("answer")), size(
            hash_udf("question")
        )
    else:
        words = hash_udf("text")
        question_length = when(size(words) < min_words, size(words)).otherwise(
            ceil(size(words) * 2 / 3)
        )
    return items.select(
        item_id, words.alias("words"), question_length.cast("long").alias("question")
    ).distinct()


def _words(texts: pa.Array) -> DictionaryEncodedTexts:
    chunks = split_words(texts)
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(chunks.distinct), _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    return chunks.refine(
        pc.ascii_split_whitespace(
            pc.replace_substring_regex(spaced, r"[^\pL\pM\pN]+", " ")
        )
    )


class _ItemIndex:
    """BM25 impact index for one shard of items. Items are sorted by length to keep the block-max bounds tight."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        num_items: int,
        mean_length: float,
        stride: int,
        criteria: LeakCriteria,
    ):
        items = items.take(pc.sort_indices(pc.list_value_length(items["words"])))
        terms = terms.sort_by("term")
        self._criteria = criteria
        self._stride = stride
        self._terms = terms["term"].to_numpy()
        self._item_ids = items["item_id"].combine_chunks()
        self._questions = items["question"].to_numpy()
        self._offsets, words = from_list_array(items["words"].combine_chunks())
        self._words, lengths = words.view(np.uint64), np.diff(self._offsets)

        doc_freqs, words = terms["frequency"].to_numpy(), find_sorted(
            self._terms, words
        )
        idf = np.log1p((num_items - doc_freqs + 0.5) / (doc_freqs + 0.5))

        def build_postings(
            starts: np.ndarray, sizes: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            range_ids, term_ids, term_freqs = count_pairs(
                owners(sizes), words[concat_ranges(starts, sizes)], len(terms)
            )
            saturation = criteria.k1 * (
                1 - criteria.b + criteria.b * sizes[range_ids] / mean_length
            )
            impacts = idf[term_ids] * term_freqs / (term_freqs + saturation)
            return (
                range_ids,
                term_ids,
                term_freqs,
                impacts / np.bincount(range_ids, impacts)[range_ids],
            )

        item_indices, self._item_terms, _, self._shares = build_postings(
            self._offsets[:-1], lengths
        )
        self._term_offsets = lengths_to_offsets(
            np.bincount(item_indices, minlength=len(lengths))
        )

        # A leak matches either a part that meets min_words on its own or both parts, which includes the longer one.
        sizes = np.column_stack([self._questions, lengths - self._questions])
        min_sizes = np.minimum(
            max(criteria.min_words, 1), sizes.max(axis=1, keepdims=True)
        )
        self._part_items, is_answer = np.nonzero(sizes >= min_sizes)
        starts = (
            self._offsets[self._part_items]
            + is_answer * self._questions[self._part_items]
        )
        sizes = sizes[self._part_items, is_answer]
        part_ids, term_ids, term_freqs, weights = build_postings(starts, sizes)
        self._is_searched = np.bincount(term_ids, minlength=len(terms)) > 0
        lower_bounds = _score_lower_bounds(
            sizes, self._widths(self._part_items, sizes), term_freqs, weights, criteria
        )
        self._index = BlockMaxIndex(
            term_ids, part_ids, weights / lower_bounds[part_ids]
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, criteria = _words(texts), self._criteria
        hashes = words.hashes()
        passage_counts = np.maximum(-(-words.lengths // self._stride) - 1, 1)
        rows = owners(passage_counts)
        positions = concat_ranges(0, passage_counts) * self._stride
        starts = words.offsets[rows] + positions
        lengths = np.minimum(2 * self._stride, words.lengths[rows] - positions)

        terms = find_sorted(self._terms, hashes.view(np.int64))[words.codes]
        indexed = np.flatnonzero(terms >= 0)
        low = np.searchsorted(indexed, starts)
        high = np.searchsorted(indexed, starts + lengths)
        queries, terms, _ = count_pairs(
            owners(high - low),
            terms[indexed][concat_ranges(low, high - low)],
            len(self._terms),
        )
        is_searchable = self._is_searched[terms]
        passages, parts, _ = self._index.search(
            queries[is_searchable], terms[is_searchable], _RETRIEVAL_THRESHOLD
        )
        passages, items, _ = count_pairs(
            passages, self._part_items[parts], len(self._questions)
        )
        scores = self._scores(queries * len(self._terms) + terms, passages, items)

        passage_args = (hashes[words.codes], starts[passages], lengths[passages])
        item_starts = self._offsets[items]
        question_sizes = self._questions[items]
        answer_sizes = self._offsets[items + 1] - item_starts - question_sizes
        q_overlap = self._overlaps(items, item_starts, question_sizes, *passage_args)
        a_overlap = self._overlaps(
            items, item_starts + question_sizes, answer_sizes, *passage_args
        )
        matched_words = question_sizes * (
            q_overlap >= criteria.min_overlap
        ) + answer_sizes * (a_overlap >= criteria.min_overlap)

        order = np.lexsort(
            (
                passages,
                -scores.round(9),
                -(q_overlap + a_overlap),
                items,
                rows[passages],
            )
        )
        order = order[
            (
                matched_words
                >= np.clip(criteria.min_words, 1, question_sizes + answer_sizes)
            )[order]
        ]
        best = order[run_offsets(rows[passages[order]], items[order])[:-1]]
        leaks = to_struct_array(
            item_id=self._item_ids.take(items[best]),
            score=scores[best].round(9),
            question_overlap=q_overlap[best],
            answer_overlap=a_overlap[best],
            passage_start=positions[passages[best]],
        )
        return to_list_array(
            lengths_to_offsets(np.bincount(rows[passages[best]], minlength=len(texts))),
            leaks,
        )

    def _scores(
        self, term_keys: np.ndarray, passages: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the normalized BM25 score of each (passage, item) pair, computed over the whole item.

        ``term_keys`` holds the sorted composite (passage, term) keys of the terms that occur in each passage.
        """
        scores = np.zeros(len(items))
        counts = np.diff(self._term_offsets)[items]
        for batch in slice_by_size(counts, _VERIFY_BATCH_WORDS):
            pairs = owners(counts[batch])
            postings = concat_ranges(self._term_offsets[items[batch]], counts[batch])
            found = (
                find_sorted(
                    term_keys,
                    passages[batch][pairs] * len(self._terms)
                    + self._item_terms[postings],
                )
                >= 0
            )
            scores[batch] = np.bincount(pairs, self._shares[postings] * found)
        return scores

    def _widths(self, items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the n-gram size for parts of ``sizes`` words. Parts of short items are compared in full."""
        is_short = np.diff(self._offsets)[items] < self._criteria.min_words
        return np.maximum(
            np.where(is_short, sizes, np.minimum(sizes, self._criteria.ngram)), 1
        )

    def _overlaps(
        self,
        items: np.ndarray,
        part_starts: np.ndarray,
        part_sizes: np.ndarray,
        words: np.ndarray,
        passage_starts: np.ndarray,
        passage_sizes: np.ndarray,
    ) -> np.ndarray:
        """For each (item part, passage) pair, return the fraction of the part's n-grams found in the passage."""
        match_counts = np.zeros(len(part_starts))
        widths = self._widths(items, part_sizes)
        for batch in slice_by_size(passage_sizes + part_sizes, _VERIFY_BATCH_WORDS):
            pairs, part_ngrams = _ngrams(
                self._words, part_starts[batch], part_sizes[batch], widths[batch]
            )
            found = np.isin(
                part_ngrams,
                _ngrams(
                    words, passage_starts[batch], passage_sizes[batch], widths[batch]
                )[1],
            )
            match_counts[batch] = np.bincount(pairs, found, batch.stop - batch.start)
        return match_counts / np.maximum(part_sizes - widths + 1, 1)


def _score_lower_bounds(
    sizes: np.ndarray,
    widths: np.ndarray,
    term_freqs: np.ndarray,
    weights: np.ndarray,
    criteria: LeakCriteria,
) -> np.ndarray:
    """For each part, compute from its postings a lower bound on the normalized BM25 score of any matching passage.

    Any k n-grams cover at least k + n - 1 word positions of the part. Each term's weight is divided evenly among its
    positions, so a matching passage scores at least the sum of the k + n - 1 smallest position weights.
    """
    if criteria.min_overlap <= 0:
        return np.full(len(sizes), max(criteria.min_score, weights.min(initial=1)))
    covered = (
        np.maximum(np.ceil(criteria.min_overlap * (sizes - widths + 1) - 1e-9), 1)
        + widths
        - 1
    )
    parts = owners(sizes)
    pos_weights = np.repeat(weights / term_freqs, term_freqs)
    return np.bincount(
        parts,
        pos_weights[np.lexsort((pos_weights, parts))]
        * (concat_ranges(0, sizes) < covered[parts]),
    )


def _ngrams(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each n-gram in each range of ``words``, return its range index and its hash salted with that index."""
    counts = np.maximum(lengths - widths + 1, 0)
    range_ids = owners(counts)
    return range_ids, hash_windows(
        words, concat_ranges(starts, counts), widths[range_ids]
    ) ^ splitmix64(range_ids)
