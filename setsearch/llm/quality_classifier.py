"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, concat_ws, lit, size, xxhash64

from setsearch.llm.arrays import (
    to_list_array,
    count_pairs,
    from_list_array,
    lengths_to_offsets,
    owners,
)
from setsearch.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from setsearch.llm.pieces import DictionaryEncodedTexts, hash_strings, split_words
from setsearch.llm.tasks import to_struct_array, make_text_udf
from setsearch.runtime import materialize

# Each pattern produces one feature: the fraction of words that match it.
_WORD_SHAPE_PATTERNS = (
    r"^\pL+$",
    r"^\PL+$",
    r"\p{Lu}\p{Lu}",
    r"\pN",
    r"[^\pL\pM\pN.,;:'\"()?-]",
    r"[.?]$",
)
_NUM_STATISTICS = 7 + len(_WORD_SHAPE_PATTERNS)


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts documents to sparse feature vectors.

    Dense features come first: structural statistics, then the log-scaled ``numbers`` columns (0 if null or infinite).
    Words and the values of the ``categories`` columns, including null, are hashed into ``buckets`` additional features.
    Word counts are log-scaled and L2-normalised.
    """

    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()
    buckets: int = 1 << 16

    @property
    def dense_count(self) -> int:
        return _NUM_STATISTICS + len(self.numbers)

    def inputs(self) -> list[Column]:
        numeric_cols = [col(name).cast("double") for name in self.numbers]
        categorical_cols = [
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in self.categories
        ]
        return [col("text"), *numeric_cols, *categorical_cols]

    def of(self, texts: pa.Array, *metadata: pa.Array) -> SparseRows:
        """Extract feature vectors from a batch of the columns returned by ``inputs``."""
        words = split_words(texts)
        all_rows = np.arange(len(texts))
        numeric_features = [
            _signed_log(values) for values in metadata[: len(self.numbers)]
        ]
        dense_features = [*_extract_structure_features(texts, words), *numeric_features]
        coo_blocks = [
            (all_rows, np.full(len(texts), column), values)
            for column, values in enumerate(dense_features)
        ]
        coo_blocks += [
            (all_rows, self._hashed(values), np.ones(len(texts)))
            for values in metadata[len(self.numbers) :]
        ]

        word_buckets = self._hashed(pc.utf8_lower(words.distinct))[words.codes]
        rows, columns, counts = count_pairs(
            owners(words.lengths), word_buckets, self.dense_count + self.buckets
        )
        values = np.log1p(counts)
        coo_blocks.append(
            (rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows])
        )

        rows, columns, values = map(np.concatenate, zip(*coo_blocks, strict=True))
        order = np.argsort(rows, kind="stable")
        return SparseRows(
            lengths_to_offsets(np.bincount(rows)),
            columns[order],
            values[order].astype(np.float32),
        )

    def _hashed(self, strings: pa.Array) -> np.ndarray:
        return self.dense_count + (
            hash_strings(strings) % np.uint64(self.buckets)
        ).astype(np.int64)


@dataclass(frozen=True)
class QualityClassifier:
    features: FeatureExtractor
    means: np.ndarray
    deviations: np.ndarray
    machine: FactorisationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: FeatureExtractor = FeatureExtractor(),
        training: TrainingConfig = TrainingConfig(),
        max_examples: int = 10_000,
        max_entries: int = 8_000_000,
    ) -> QualityClassifier:
        """Train a classifier to predict ``labels.quality`` (0 or 1), joining labels to documents on ``doc_id``.

        Training uses a deterministic sample of at most ``max_examples`` labelled documents with at most ``max_entries``
        sparse feature entries in total; texts are never truncated. Labels that are null, not 0 or 1, or have no matching
        document are ignored. Duplicate rows count once, and conflicting labels are averaged. With no training
        examples, every score is 0.5.
        """
        vectors, targets = _collect_training_examples(
            docs, labels, features, max_examples, max_entries
        )
        dense = vectors.values[vectors.columns < features.dense_count].reshape(
            -1, features.dense_count
        )
        dense = dense if len(dense) else np.zeros((1, features.dense_count))
        means = dense.mean(axis=0)
        stds = np.maximum(dense.std(axis=0), 0.02)
        num_features = features.dense_count + features.buckets
        model = FactorisationMachine.fit(
            _standardise(vectors, means, stds), targets, num_features, training
        )
        return cls(features, means, stds, model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1. Null texts are treated as empty."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(*inputs: pa.Array) -> pa.Array:
            model = broadcast_model.value
            vectors = _standardise(
                model.features.of(*inputs), model.means, model.deviations
            )
            return pa.array(model.machine.probabilities(vectors))

        return docs.withColumn(
            "score", make_text_udf(predict_batch, "double")(*self.features.inputs())
        )


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureExtractor,
    max_examples: int,
    max_entries: int,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sampled feature vectors and labels to the driver, in an order independent of partitioning."""

    def vectorise_batch(*inputs: pa.Array) -> pa.Array:
        vectors = features.of(*inputs)
        fields = {"columns": vectors.columns.astype(np.int32), "values": vectors.values}
        return to_struct_array(
            **{
                name: to_list_array(vectors.offsets, values)
                for name, values in fields.items()
            }
        )

    valid_labels_df = labels.where(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    )
    sample_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sample_df = materialize(sample_df.orderBy("draw").limit(max_examples))
    input_cols = {f"input_{i}": column for i, column in enumerate(features.inputs())}
    vector = make_text_udf(vectorise_batch, "columns array<int>, values array<float>")(
        *input_cols
    )
    examples_df = materialize(
        docs.select(
            "doc_id", *(column.alias(name) for name, column in input_cols.items())
        )
        .join(broadcast(sample_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min(vector).alias("vector"))
        .select("draw", "label", "vector.*")
    )
    entry_counts = np.array(
        sorted(examples_df.select("draw", size("columns")).collect()), np.int64
    ).reshape(-1, 2)
    over_limit = entry_counts[entry_counts[:, 1].cumsum() > max_entries, 0]
    table = (
        (
            examples_df.where(col("draw") < int(over_limit[0]))
            if len(over_limit)
            else examples_df
        )
        .toArrow()
        .sort_by("draw")
    )
    (offsets, columns), (_, values) = (
        from_list_array(table[name].combine_chunks()) for name in ("columns", "values")
    )
    return SparseRows(offsets, columns, values), table["label"].to_numpy()


def _extract_structure_features(
    texts: pa.Array, words: DictionaryEncodedTexts
) -> list[np.ndarray]:
    """Compute length statistics, repetition rates of words, bigrams and lines, and word shape frequencies."""
    lines = DictionaryEncodedTexts.of(pc.split_pattern(texts, "\n"))
    rows = owners(words.lengths)
    codes = words.codes.astype(np.int64)
    word_count = np.maximum(words.lengths, 1)

    def average_per_word(
        values: np.ndarray | None, row_indices: np.ndarray = rows
    ) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / word_count

    term_rows, term_codes, term_counts = count_pairs(rows, codes, len(words.distinct))
    is_same_text = rows[1:] == rows[:-1]
    word_hashes = (words.hashes() >> np.uint64(33)).astype(np.int64)[codes]
    bigram_hashes = (word_hashes[:-1] * 1_000_003 + word_hashes[1:]) % (1 << 31)
    bigram_rows, _, bigram_counts = count_pairs(
        rows[1:][is_same_text], bigram_hashes[is_same_text], 1 << 31
    )
    line_rows, _, line_counts = count_pairs(
        owners(lines.lengths), lines.codes, len(lines.distinct)
    )
    shape_masks = (
        pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_SHAPE_PATTERNS
    )
    return [
        np.log1p(words.lengths),
        np.log1p(average_per_word(pc.utf8_length(words.distinct).to_numpy()[codes])),
        np.log1p(words.lengths / np.maximum(lines.lengths, 1)),
        average_per_word(term_counts - 1, term_rows),
        np.sqrt(
            average_per_word(term_counts * (term_counts - 1), term_rows) / word_count
        ),
        average_per_word(bigram_counts - 1, bigram_rows),
        np.bincount(line_rows, line_counts - 1, len(texts))
        / np.maximum(lines.lengths, 1),
        *(
            average_per_word(mask[term_codes] * term_counts, term_rows)
            for mask in shape_masks
        ),
    ]


def _signed_log(values: pa.Array) -> np.ndarray:
    finite = np.nan_to_num(
        values.to_numpy(zero_copy_only=False), nan=0, posinf=0, neginf=0
    )
    return np.sign(finite) * np.log1p(np.abs(finite))


def _standardise(
    vectors: SparseRows, means: np.ndarray, stds: np.ndarray
) -> SparseRows:
    """Convert dense features to z-scores, clipped at four standard deviations and rescaled to [-1, 1]."""
    values = vectors.values.copy()
    is_dense = vectors.columns < len(means)
    columns = vectors.columns[is_dense]
    values[is_dense] = np.clip(
        (values[is_dense] - means[columns]) / stds[columns] / 4, -1, 1
    )
    return SparseRows(vectors.offsets, vectors.columns, values)
