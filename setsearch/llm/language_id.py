"""Language identification by lowest per-character cross-entropy, with a calibrated rejection threshold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from setsearch.llm.arrays import to_list_array
from setsearch.llm.kneser_ney import (
    UNIFORM_BITS,
    CharacterModel,
    Ngrams,
    ModelTail,
    apply_models,
    estimate_models,
)
from setsearch.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    to_struct_array,
    with_fields,
)
from setsearch.runtime import materialize

UNDETERMINED = "und"

# Cross-entropy is noisier for short texts, so the threshold is scaled by sqrt(1 + _NOISY_CHARACTERS / characters).
_NOISY_CHARACTERS = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model per language, and the cross-entropy threshold (``limits``) above which a long text is rejected.

    If ``tail`` is set, ``models`` holds only the heads; their other n-grams are in the tail under the ids in ``numbers``.
    """

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    order: int
    numbers: list[int]
    tail: ModelTail | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 5,
        false_rejection_rate: float = 0.001,
        max_ngrams: int = 4_000_000,
        max_languages: int = 1_000,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of all rows with a ``lang``. Languages whose texts have no letters are skipped.

        Thresholds are calibrated on a 10% holdout, scored by models trained on the other 90%. Each threshold rejects at
        most ``false_rejection_rate`` of its own language, and lies at least halfway from that language's median
        cross-entropy to the median of the others. The final models are trained on all texts. At most ``max_ngrams``
        n-grams are broadcast across both sets of models. The rest are looked up by join, with the same result.

        Every threshold is finite. A language that the holdout cannot calibrate is calibrated on all its texts with the
        final models, which is stricter. If it is not the best match for any text labelled only with that language, it
        falls back to the median of the other thresholds or, if there are none, to the uniform model's cross-entropy.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        labelled = docs.select("lang", "text").dropna()
        names = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(names) > max_languages:
            raise ValueError(f"more than {max_languages} languages")
        language_id = array_position(lit(names).cast("array<string>"), col("lang")) - 1
        is_holdout = pmod(xxhash64("text"), lit(10)) == 0
        labelled = labelled.select(
            language_id.cast("int").alias("language"),
            is_holdout.alias("calibrates"),
            "text",
        )

        models, tail = estimate_models(
            _count_ngrams(labelled, order, len(names)), order, max_ngrams
        )
        trained_ids = [model_id for model_id in range(len(names)) if model_id in models]
        calibration_models = {
            model_id: model
            for model_id, model in models.items()
            if model_id >= len(names)
        }
        holdout = labelled.where("calibrates").withColumn(
            "language", col("language") + len(names)
        )
        thresholds = _calibrate_thresholds(
            holdout, calibration_models, tail, order, false_rejection_rate
        )
        thresholds = {
            model_id - len(names): threshold
            for model_id, threshold in thresholds.items()
        }
        if uncalibrated_ids := [
            model_id for model_id in trained_ids if model_id not in thresholds
        ]:
            texts = _drop_ambiguous_texts(
                labelled.where(
                    col("calibrates") | col("language").isin(uncalibrated_ids)
                )
            )
            final_models = {model_id: models[model_id] for model_id in trained_ids}
            thresholds = (
                _calibrate_thresholds(
                    texts, final_models, tail, order, false_rejection_rate
                )
                | thresholds
            )
        default_threshold = (
            np.median(list(thresholds.values())) if thresholds else UNIFORM_BITS
        )
        thresholds = np.array(
            [thresholds.get(model_id, default_threshold) for model_id in trained_ids]
        )
        languages = [names[model_id] for model_id in trained_ids]
        heads = [models[model_id] for model_id in trained_ids]
        return cls(languages, heads, thresholds, order, trained_ids, tail)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected`` to ``docs``.

        The prediction is the language with the lowest cross-entropy, even if rejected; ties are broken by name. The
        score is its confidence relative to the other languages and to an unknown language. Null texts, texts without
        letters, and all texts if no language was trained, are ``und`` and rejected, with score 0 and null cross-entropy.
        """
        return self._with_verdict(docs, with_fields)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are in one of the trained languages, unchanged."""
        return self._with_verdict(
            docs, lambda df, prediction: df.where(~prediction["rejected"])
        )

    def _with_verdict(
        self, docs: DataFrame, transform: Callable[[DataFrame, Column], DataFrame]
    ) -> DataFrame:
        return_type = "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
        # The models reach the executors by broadcast and join, so keep them out of the serialized closure.
        predict = replace(self, models=[], tail=None)._judge
        return apply_models(
            docs,
            dict(zip(self.numbers, self.models)),
            self.tail,
            self.order,
            predict,
            return_type,
            transform,
        )

    def _judge(self, bits: np.ndarray, char_counts: np.ndarray) -> pa.Array:
        entropies = cross_entropies(bits, char_counts)
        is_scorable = (char_counts > 0) & bool(self.languages)
        predictions = np.full(len(bits), len(self.languages))
        scores = np.zeros(len(bits))
        min_entropies = np.zeros(len(bits))
        rejected = ~is_scorable
        if is_scorable.any():
            entropies = entropies[is_scorable]
            char_counts = char_counts[is_scorable]
            predictions[is_scorable], min_entropies[is_scorable] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            thresholds = self.limits[predictions[is_scorable]] * _length_tolerance(
                char_counts
            )
            margins = (
                np.column_stack([entropies, thresholds])
                - min_entropies[is_scorable, None]
            )
            # Characters are far from independent, so evidence is assumed to grow with the square root of their count.
            scores[is_scorable] = np.exp2(
                -np.logaddexp2.reduce(-margins * np.sqrt(char_counts)[:, None], axis=1)
            )
            rejected[is_scorable] = min_entropies[is_scorable] > thresholds
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return to_struct_array(
            lang_pred=names,
            score=scores,
            cross_entropy=pa.array(min_entropies, mask=~is_scorable),
            rejected=rejected,
        )


def cross_entropies(bits: np.ndarray, char_counts: np.ndarray) -> np.ndarray:
    """Return the bits per character of each text under each model."""
    return bits / np.maximum(char_counts, 1)[:, None]


def _length_tolerance(char_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISY_CHARACTERS / np.maximum(char_counts, 1))


def _count_ngrams(labelled: DataFrame, order: int, language_count: int) -> DataFrame:
    """Count n-grams for each language's final model and its holdout-free model (id offset by ``language_count``)."""

    def count_by_group(batches: Batches) -> Batches:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["group"], group))]
                ):
                    ngrams, counts = Ngrams.of(chunk["text"], order).counts()
                    yield pa.record_batch(
                        {
                            "group": pa.repeat(group, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )

    grouped = labelled.select(
        (2 * col("language") + col("calibrates").cast("int")).alias("group"), "text"
    )
    language_id = shiftright("group", 1)
    is_holdout = col("group") % 2 == 1
    model_ids = when(is_holdout, array(language_id)).otherwise(
        array(language_id, language_id + language_count)
    )
    partial_counts = map_batches(
        grouped, count_by_group, "group int, ngram string, n long"
    ).withColumn("model", explode(model_ids))
    return materialize(
        partial_counts.groupBy("model", "ngram").agg(F.sum("n").alias("n"))
    )


def _drop_ambiguous_texts(labelled: DataFrame) -> DataFrame:
    """Return the distinct texts with exactly one ``language`` label. The others cannot distinguish languages."""
    labels = labelled.groupBy("text").agg(
        F.min("language").alias("language"), F.max("language").alias("last")
    )
    return labels.where(col("language") == col("last")).drop("last")


def _calibrate_thresholds(
    holdout: DataFrame,
    models: dict[int, CharacterModel],
    tail: ModelTail | None,
    order: int,
    false_rejection_rate: float,
) -> dict[int, float]:
    """Return a threshold per language with holdout texts; at least twice its median if there is no other language."""
    if not models:
        return {}

    def compute_scaled_entropies(bits: np.ndarray, char_counts: np.ndarray) -> pa.Array:
        scaled = (
            cross_entropies(bits, char_counts) / _length_tolerance(char_counts)[:, None]
        )
        return to_list_array(np.arange(len(bits) + 1) * scaled.shape[1], scaled.ravel())

    def select_language_entropies(df: DataFrame, entropies: Column) -> DataFrame:
        return df.select("language", entropies.alias("entropies"))

    scored = apply_models(
        holdout,
        models,
        tail,
        order,
        compute_scaled_entropies,
        "array<double>",
        select_language_entropies,
    )
    entropy_by_model = explode(map_from_arrays(lit(list(models)), "entropies")).alias(
        "model", "entropy"
    )
    entropy = col("entropy")
    matches_label = col("language") == col("model")
    scored = scored.select(
        "language", array_min("entropies").alias("lowest"), entropy_by_model
    ).where(entropy > 0)
    # A threshold only applies to texts predicted as its language, so mislabelled texts must not inflate it.
    positive_entropy = when(matches_label & (entropy == col("lowest")), entropy)
    negative_entropy = when(~matches_label, entropy)
    median = percentile_approx(positive_entropy, 0.5)
    midpoint = coalesce(
        (median + percentile_approx(negative_entropy, 0.5)) / 2, 2 * median
    )
    thresholds = scored.groupBy("model").agg(
        greatest(
            percentile_approx(positive_entropy, 1 - false_rejection_rate), midpoint
        ).alias("limit")
    )
    return dict(thresholds.dropna().collect())
