"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

1. Allocate the word budget across sources by weight, capping each source at ``max_copies`` times its size.
2. Give every document floor(target / source size) guaranteed copies.
3. Use the remainder to assign each document an inclusion probability p for one extra copy, proportional to its preference.
4. Draw a uniform U per document and rank by the odds ratio (U / (1 - U)) / (p / (1 - p)). The sample is the n
   lowest-ranked documents, where n is fixed in advance.

A fixed document count only yields a stable word count when documents have similar lengths. Each source is therefore
stratified by length, and the rounding error of each stratum is carried over to the strata of shorter documents.

Texts are read once and never shuffled. To avoid sorting whole strata, a histogram locates the slice (bin) that contains
the sample cutoff, and only that slice is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    rint,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from setsearch.functions.numeric import is_finite, log_bucket
from setsearch.operators.ranking import with_row_number, with_preceding_aggregates
from setsearch.runtime import broadcast_if_small, carry_over, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_KEYS = ["source_key"]
_STRATUM_KEYS = [*_SOURCE_KEYS, "band"]
# Lengths within a stratum differ by at most 13%, and a source has fewer than 180 strata.
_BUCKETS_PER_LOG_UNIT = 8
_NUM_SLICES = 256
# Decimal sums are order-independent, so rounding is deterministic across runs.
_DECIMAL_TYPE = "decimal(28,12)"


class SourceMix:
    """A weighted mix of ``docs`` (``doc_id``, ``source``, ``text``) targeting ``budget`` times their total word count.

    ``weight`` is evaluated per source and can reference ``source``, ``source_size`` (in words) and ``source_no``
    (1-based, in code point order with the null source last). Sources whose weight is not a positive number are
    excluded. ``preference`` is evaluated per document and can reference its columns and ``size`` (in words); it defaults
    to 1 when not a positive number. If the budget cannot be met, every weighted source is filled to its cap.

    Texts that are null or contain no words have size 0 and are never sampled. Texts are never truncated, so a source with
    few documents can miss its target by about half the length of its longest one. Every row counts as a document,
    including duplicates and rows with a null id. Random draws depend only on ``seed``, id and text, and ties are broken
    by id, so results are deterministic regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        budget: float = 1.0,
        max_copies: int = 4,
        preference: Column | None = None,
        seed: int = 0,
    ):
        if budget < 0 or max_copies < 1:
            raise ValueError(
                "the budget must not be negative, and max_copies must be at least 1"
            )
        self._docs, self._seed = docs, seed
        size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
        # Use explode so the word count is evaluated once, even if the preference references it several times.
        sized_df = docs.withColumn("size", explode(array(size)))
        preference_col = _positive_or_default(
            lit(1) if preference is None else preference, otherwise=1.0
        ).alias("preference")
        length_bucket = log_bucket("size", _BUCKETS_PER_LOG_UNIT).alias("band")
        self._units = carry_over(
            sized_df.select(*self._identity(), "size", length_bucket, preference_col)
        )
        self._sources = broadcast_if_small(
            _compute_source_targets(self._units, weight, budget, max_copies)
        )

    def targets(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` word count."""
        return self._sources.select("source", "source_size", "weight", "target")

    def plan(self) -> DataFrame:
        """Return each row's sampling plan: words ``taken``, number of ``copies`` and ``probability`` of an extra copy."""
        words_taken = (col("copies") * col("size")).alias("taken")
        return self._drawn().select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "copies",
            "probability",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each row of ``docs`` once per copy, with a 1-based ``copy_no``.

        Among rows with the same id, source and text, an arbitrary one is used for all of their copies.
        """
        keyed_df = self._docs.select(*self._identity(), struct("*").alias("row"))
        key_cols = keyed_df.columns[:-1]
        copies_df = (
            self._drawn()
            .where("copies > 0")
            .groupBy(struct(*key_cols).alias("key"))
            .agg(F.sum("copies").alias("n"))
        )
        sampled_df = (
            keyed_df.select(struct(*key_cols).alias("key"), "row")
            .dropDuplicates(["key"])
            .join(copies_df, "key")
        )
        exploded_df = sampled_df.select(
            "row", explode(sequence(lit(1), "n")).alias("copy_no")
        )
        return exploded_df.select(
            col("row").withField("copy_no", col("copy_no")).alias("row")
        ).select("row.*")

    def _identity(self) -> list[Column]:
        doc_id = col("doc_id").cast("long")
        source = col("source").cast("string")
        source_key = struct(
            source.isNull().alias("unnamed"), coalesce(source, lit("")).alias("name")
        )
        sample_hash = xxhash64(lit(self._seed), "text", doc_id)
        return [
            doc_id.alias("doc_id"),
            source_key.alias("source_key"),
            sample_hash.alias("draw"),
        ]

    def _drawn(self) -> DataFrame:
        """Return all rows with their source-level statistics, inclusion ``probability`` and number of ``copies``."""
        groups_df = self._units.where("size > 0").groupBy(*_STRATUM_KEYS, "preference")
        groups_df = materialize(
            groups_df.agg(count("*").alias("docs"), F.sum("size").alias("words"))
        )
        levels_df = broadcast_if_small(
            _compute_inclusion_levels(groups_df, self._sources)
        )
        probability = least(lit(1.0), col("level") * col("preference"))
        sample_sizes_df = _allocate_sample_sizes(
            groups_df.join(levels_df, _SOURCE_KEYS).withColumn(
                "probability", probability
            )
        )

        has_words = col("size") > 0
        units_df = self._units.join(levels_df, _SOURCE_KEYS, "left")
        units_df = units_df.withColumn(
            "probability", when(has_words, probability).otherwise(0.0)
        )
        copies = when(
            has_words, col("whole_copies") + col("sampled").cast("long")
        ).otherwise(0)
        return (
            _pareto_sample(units_df, sample_sizes_df)
            .join(self._sources, _SOURCE_KEYS)
            .withColumn("copies", copies)
        )


def _positive_or_default(value: Column, otherwise: float) -> Column:
    number = value.cast("double")
    return when(is_finite(number) & (number > 0), number).otherwise(otherwise)


def _solve_water_filling(
    df: DataFrame, group_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Find each group's ``level`` such that allocating min(capacity, level * weight) leaves ``spare`` capacity unused.

    The unsaturated rows are those with the highest capacity-to-weight ratio. Assuming any other set is unsaturated
    underestimates the level, so the solution is the maximum over all prefixes of that ordering and needs no iteration.
    """
    weight = col("weight")
    capacity = col("capacity")
    aggregates = {
        "roomier_weight": (F.sum, weight),
        "roomier_capacity": (F.sum, capacity),
    }
    prefix_sums_df = with_preceding_aggregates(
        df, group_cols, [-capacity / weight, tiebreak_col], **aggregates
    )
    level = (col("roomier_capacity") + capacity - col("spare")) / (
        col("roomier_weight") + weight
    )
    return prefix_sums_df.groupBy(*group_cols).agg(
        greatest(F.max(level), lit(0.0)).alias("level")
    )


def _compute_source_targets(
    units_df: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count and the number of ``whole_copies`` that fit within it."""
    sizes_df = materialize(
        units_df.groupBy(*_SOURCE_KEYS).agg(
            F.sum("size").alias("source_size"), lit(0).alias("corpus")
        )
    )
    sources_df = materialize(
        with_row_number(sizes_df, ["corpus"], _SOURCE_KEYS, "source_no")
        .withColumn("source", when(~col("source_key.unnamed"), col("source_key.name")))
        .withColumns(
            {
                "weight": _positive_or_default(weight, otherwise=0.0),
                "capacity": max_copies * col("source_size"),
            }
        )
    )
    has_weight = col("weight") > 0
    total_words, capacity = sources_df.agg(
        F.sum("source_size"), F.sum(when(has_weight, col("capacity")))
    ).first()
    weighted_df = sources_df.where(has_weight).withColumn(
        "spare", lit((capacity or 0) - float(budget) * (total_words or 0))
    )
    level = (
        _solve_water_filling(weighted_df, ["corpus"], "source_no")
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )
    target = least(col("capacity"), level * col("weight"))
    whole_copies = floor(try_divide(target, col("source_size"))).alias("whole_copies")
    return sources_df.select(
        *_SOURCE_KEYS,
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        whole_copies,
    )


def _compute_inclusion_levels(groups_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Find each source's ``level`` so that sampling at min(1, level * preference) yields its remainder in expectation."""
    capacity_df = (
        groups_df.groupBy(*_SOURCE_KEYS, "preference")
        .agg(F.sum("words").alias("capacity"))
        .join(sources_df, _SOURCE_KEYS)
    )
    spare_capacity = (col("whole_copies") + 1) * col("source_size") - col("target")
    capacity_df = capacity_df.withColumns(
        {"weight": col("capacity") * col("preference"), "spare": spare_capacity}
    )
    return _solve_water_filling(capacity_df, _SOURCE_KEYS, "preference")


def _allocate_sample_sizes(groups_df: DataFrame) -> DataFrame:
    """Allocate each stratum's ``sample_size``, carrying rounding error from a source's longest stratum to its shortest."""
    probability = col("probability")
    expected = {
        f"expected_{name}": F.sum((probability * col(name)).cast(_DECIMAL_TYPE))
        for name in ("docs", "words")
    }
    strata_df = groups_df.groupBy(*_STRATUM_KEYS).agg(
        F.sum("docs").alias("most"),
        F.sum(when(probability == 1, col("docs")).otherwise(0)).alias("least"),
        *[total.cast("double").alias(name) for name, total in expected.items()],
    )
    sorted_strata = sort_array(
        collect_list(struct("band", "least", "most", *expected)), asc=False
    )
    sources_df = (
        strata_df.where("expected_docs > 0")
        .groupBy(*_SOURCE_KEYS)
        .agg(sorted_strata.alias("strata"))
    )

    def make_state(
        remaining_words: Column, expected_words: Column, sizes: Column
    ) -> Column:
        return struct(
            remaining_words.alias("wanted"),
            expected_words.alias("expected_words"),
            sizes.alias("sizes"),
        )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        expected_docs = stratum["expected_docs"]
        expected_words = stratum["expected_words"]
        unrounded_size = (
            expected_docs
            * acc["wanted"]
            / greatest(acc["expected_words"], expected_words)
        )
        size = greatest(
            stratum["least"], least(stratum["most"], rint(unrounded_size))
        ).cast("long")
        sizes = array_append(acc["sizes"], size)
        return make_state(
            acc["wanted"] - size * expected_words / expected_docs,
            acc["expected_words"] - expected_words,
            sizes,
        )

    remainder = aggregate("strata.expected_words", lit(0.0), lambda acc, x: acc + x)
    sizes = aggregate(
        "strata",
        make_state(remainder, remainder, array().cast("array<long>")),
        allocate_stratum,
    )["sizes"]
    return sources_df.select(
        *_SOURCE_KEYS,
        explode(map_from_arrays("strata.band", sizes)).alias("band", "sample_size"),
    )


def _pareto_sample(units_df: DataFrame, sample_sizes_df: DataFrame) -> DataFrame:
    """Add a ``sampled`` flag marking the ``sample_size`` rows with the lowest odds ratio in each stratum."""
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    probability = col("probability")
    odds_df = units_df.withColumn(
        "odds_ratio",
        try_divide(uniform / (1 - uniform) * (1 - probability), probability),
    )
    odds_df = odds_df.withColumn("slice", floor(-_NUM_SLICES / (1 + col("odds_ratio"))))

    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy("slice")
    ) - col("count")
    histogram_df = (
        odds_df.dropna(subset="slice")
        .groupBy(*_STRATUM_KEYS, "slice")
        .count()
        .join(sample_sizes_df, _STRATUM_KEYS)
    )
    cutoffs_df = histogram_df.withColumn(
        "places", col("sample_size") - preceding_count
    ).where("places BETWEEN 1 AND count")
    cutoffs_df = broadcast_if_small(
        cutoffs_df.select(*_STRATUM_KEYS, col("slice").alias("last_slice"), "places")
    )

    joined_df = odds_df.join(cutoffs_df, _STRATUM_KEYS, "left")
    is_boundary = (col("slice") == col("last_slice")).eqNullSafe(True)
    non_boundary_df = joined_df.where(~is_boundary).withColumn(
        "sampled", (col("slice") < col("last_slice")).eqNullSafe(True)
    )
    boundary_df = with_row_number(
        materialize(joined_df.where(is_boundary)),
        _STRATUM_KEYS,
        ["odds_ratio", "doc_id", "draw"],
        "place",
    )
    return non_boundary_df.unionByName(
        boundary_df.withColumn("sampled", col("place") <= col("places")).drop("place")
    )
