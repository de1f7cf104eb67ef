"""Search for sets by stacked score: all sets that reach a minimum score, the cheapest of those, or the strongest.

A large top-n search first runs a *pilot* search over a few promising candidates. Any n sets that the pilot finds give
an upper bound on price or a lower bound on score, which the full search uses for pruning. A very large search is also
reduced to a *shortlist* of the candidates that can affect the result. Both are only optimizations: results are exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    count_if,
    factorial,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from setsearch.defaults import REPORT_SIZE
from setsearch.functions.numeric import log_bucket, round6
from setsearch.functions.scoring import dps_score, stacked_score
from setsearch.functions.slots import member_sum, get_slot_column_names, slot_cols
from setsearch.operators.combinations import generate_combinations
from setsearch.operators.ranking import (
    WINDOW_ROWS,
    first_n,
    estimate_nth_value_bounds,
    top_per,
)
from setsearch.operators.shortlist import needed_for_cheapest, needed_for_strongest
from setsearch.operators.tiling import SETS_PER_TILE
from setsearch.runtime import join_summary, materialize

_ITEM_COLUMNS = (
    "row_id",
    "item_id",
    "damage",
    "rof",
    "cpu",
    "contract_id",
    "contract_price",
    "required",
    "focus",
)
_SEARCH_COLUMNS = ("set_size", "base_score", "min_score", "price_ceiling")

# Planning a pilot takes about as long as generating and ranking this many sets on one core.
PILOT_THRESHOLD = 2_000_000
# Cost of ranking a set, relative to aggregating its price into a minimum.
_RANKING_COST = 5
# Approximate number of sets a pilot generates per search, and price buckets per factor of e to pick candidates from.
_PILOT_SETS = 1_000
_PILOT_PRICE_BANDS = 1.5
# Another pilot is worthwhile while a search has this many times the candidates that it would pick from one bucket.
_PILOT_EXPANSION_FACTOR = 10
# Below this many candidates, a shortlist would prune very few.
SHORTLIST_THRESHOLD = 200


def compute_profile_bases(
    factors: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Return each profile's ``base_damage``, ``base_cycle`` and ``base_score`` (the score of the empty set).

    Factors are multiplied in name order so that floating-point results are deterministic.
    """

    def multiply_factors(kind: str) -> Column:
        sorted_factors = sort_array(
            collect_list(when(col("kind") == kind, struct("factor_name", "factor")))
        )
        return aggregate(
            sorted_factors["factor"], lit(1.0), lambda acc, factor: acc * factor
        )

    bases = factors.groupBy(*by).agg(
        multiply_factors("damage").alias("base_damage"),
        multiply_factors("rof").alias("base_cycle"),
    )
    return bases.withColumn(
        "base_score", dps_score(col("base_damage"), col("base_cycle"))
    )


def report_sort_columns(sets: DataFrame) -> list[str]:
    """Return the ascending sort keys for report order: price, then score, then the members' row IDs in their pool."""
    return ["total_price", "score", *get_slot_column_names(sets, "row")]


def get_top_sets(sets: DataFrame, by: Sequence[str], n: int = REPORT_SIZE) -> DataFrame:
    """Return the first ``n`` sets of each group in report order, with their ``set_rank``."""
    return top_per(sets, by, report_sort_columns(sets), n, "set_rank")


def get_first_set_with_count(sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's first set in report order and its ``set_count``. Can be reapplied to its own output."""
    order = report_sort_columns(sets)
    other_columns = [
        name for name in sets.columns if name not in (*by, *order, "set_count")
    ]
    count = F.sum("set_count") if "set_count" in sets.columns else F.count("*")
    summary = sets.groupBy(*by).agg(
        count.alias("set_count"), F.min(struct(*order, *other_columns)).alias("first")
    )
    return summary.select(*by, "set_count", "first.*")


@dataclass(frozen=True)
class Search:
    """A batch of independent searches, keyed by the ``by`` columns. Create one with :meth:`over`."""

    candidates: DataFrame
    by: Sequence[str]
    sizes: Sequence[int]
    terms: Sequence[str] = ()
    carry: Sequence[str] = ()
    tile_sets: int = SETS_PER_TILE
    pilot_above: int = PILOT_THRESHOLD
    shortlist_above: int = SHORTLIST_THRESHOLD

    @classmethod
    def over(
        cls,
        candidates: DataFrame,
        by: Sequence[str],
        sizes: Sequence[int],
        terms: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> Search:
        """Create searches from one row per search and item, in the schema described by :func:`generate_combinations`.

        Items also need ``item_id`` and ``cpu``. Searches also need ``base_score``, and may have an inclusive
        ``min_score`` and ``price_ceiling``. The search columns in ``terms`` and the item columns in ``carry`` are
        passed through to the output sets.
        """
        selected_columns = {*by, *terms, *carry, *_SEARCH_COLUMNS, *_ITEM_COLUMNS}
        projected = candidates.select(
            *[name for name in candidates.columns if name in selected_columns]
        )
        return cls(materialize(projected), list(by), sizes, terms, carry)

    def among(self, candidates: DataFrame, *extra_terms: str) -> Search:
        """Return a copy of these searches with different candidates, which should be cheap to compute."""
        return replace(self, candidates=candidates, terms=[*self.terms, *extra_terms])

    def sets(self, score_threshold: Column | None = None) -> DataFrame:
        """Return all sets within their search's bounds, with slot columns, ``score``, ``total_cpu`` and ``total_price``.

        ``score_threshold`` is an additional lower bound on the score. It may depend on the ``terms`` columns and may
        increase with ``total_price``.
        """
        width = max(self.sizes)
        columns = self.candidates.columns
        score = set_score(width, min(self.sizes))
        is_within_bounds = lit(True)
        if "price_ceiling" in columns:
            is_within_bounds &= _within_ceiling("total_price")
        if "min_score" in columns:
            is_within_bounds &= score >= col("min_score")
        if score_threshold is not None:
            is_within_bounds &= score >= score_threshold
        terms = [*self.terms, *[name for name in _SEARCH_COLUMNS if name in columns]]
        sets = generate_combinations(
            self.candidates,
            self.by,
            self.sizes,
            terms,
            is_within_bounds,
            self.tile_sets,
        )
        if "required" in columns or "focus" in columns:
            sets = _sort_members_by_row_id(sets, width)
        *slot_columns, total_cpu = _member_columns(width, tuple(self.carry))
        return sets.select(
            *self.by,
            *self.terms,
            *slot_columns,
            score.alias("score"),
            total_cpu,
            "total_price",
        )

    def cheapest(self, n: int = REPORT_SIZE) -> DataFrame:
        """Return the first ``n`` sets of each search in report order, with their ``set_rank``.

        The pilot's price ceiling is loose when ``n`` is large. Large searches therefore build a price histogram first,
        which needs no sort, and then fully generate and rank only the sets that can be in the top ``n``.
        """
        search = self.for_cheapest(n)
        large_searches = search._larger_than(2 * n) if n > SHORTLIST_THRESHOLD else None
        if large_searches is None:
            return get_top_sets(search.sets(), self.by, n)
        bounds = materialize(
            estimate_nth_value_bounds(large_searches.sets(), self.by, "total_price", n)
        )
        sets = search._under(bounds.drop("_within")).sets()
        # A price ceiling cannot prune sets that tie on price, such as those from one very large bundle.
        top_n_fn = (
            first_n if bounds.where(col("_within") > WINDOW_ROWS).isEmpty() else top_per
        )
        return top_n_fn(sets, self.by, report_sort_columns(sets), n, "set_rank")

    def counted(self) -> DataFrame:
        """Return each search's first set in report order and its ``set_count``.

        Counting uses only prices and needs no sort. Only the sets at the lowest price are then fully generated.
        """
        aggregates = F.count("*").alias("set_count"), F.min("total_price").alias(
            "_bound"
        )
        counts = materialize(self.sets().groupBy(*self.by).agg(*aggregates))
        bounded_candidates = (
            self._tighten("price_ceiling", least, counts)
            .dropna(subset="set_count")
            .drop("set_count")
        )
        lowest_price_search = self.among(
            materialize(
                bounded_candidates.where(
                    _within_ceiling("contract_price") | self._required()
                )
            )
        )
        return counts.drop("_bound").join(
            get_first_set_with_count(lowest_price_search.sets(), self.by).drop(
                "set_count"
            ),
            list(self.by),
        )

    def lowest_prices(self) -> DataFrame:
        """Return the ``lowest_price`` of each search that has at least one set."""
        return (
            self.for_lowest_price()
            .sets()
            .groupBy(*self.by)
            .agg(F.min("total_price").alias("lowest_price"))
        )

    def strongest(self, n: int) -> DataFrame:
        """Return each search's ``n`` highest-scoring sets with their ``set_rank``, breaking ties by report order."""
        sets = self.for_strongest(n).sets()
        return top_per(
            sets, self.by, [-col("score"), *report_sort_columns(sets)], n, "set_rank"
        )

    def for_cheapest(self, n: int) -> Search:
        """Prune large searches while preserving their ``n`` cheapest sets, including any ties on price."""
        search = self
        items_per_bucket = max(2, self._enough_for(n) // 3)
        large_searches = self._larger_than(_PILOT_SETS + 200 * n)
        while large_searches is not None:
            pilot_sets = large_searches.pilot(
                items_per_bucket, log_bucket("contract_price", _PILOT_PRICE_BANDS)
            )
            search = search._under(self._nth(pilot_sets, n, "total_price"))
            if n <= SHORTLIST_THRESHOLD:
                return search.shortlisted(needed_for_cheapest, n)
            # A shortlist would prune little for this many sets, so run wider pilots on searches that are still large.
            items_per_bucket *= 2
            large_searches = search._larger_than(
                math.comb(_PILOT_EXPANSION_FACTOR * items_per_bucket, max(self.sizes))
            )
        return search

    def for_lowest_price(self) -> Search:
        """Prune like :meth:`for_cheapest`, with a higher pilot threshold because a minimum costs less than a ranking."""
        return replace(self, pilot_above=self.pilot_above * _RANKING_COST).for_cheapest(
            1
        )

    def for_strongest(self, n: int) -> Search:
        """Prune large searches while preserving their ``n`` strongest sets, including any ties on score."""
        large_searches = self._larger_than(_PILOT_SETS + 20 * n)
        if large_searches is None:
            return self
        pilot_sets = large_searches.pilot(self._enough_for(n) + max(self.sizes), lit(0))
        bounded_candidates = self._tighten(
            "min_score", greatest, self._nth(pilot_sets, n, "score", descending=True)
        )
        search = self.among(materialize(bounded_candidates.fillna({"min_score": 0.0})))
        # Shortlisting is unsafe with a price ceiling, because the stronger alternative to a set may exceed it.
        return (
            search
            if "price_ceiling" in bounded_candidates.columns
            else search.shortlisted(needed_for_strongest, n)
        )

    def shortlisted(self, shortlist_fn: Callable[..., DataFrame], n: int) -> Search:
        """Reduce very large searches to the candidates that ``shortlist_fn`` selects for their best ``n`` sets."""
        if not {"required", "focus"}.isdisjoint(self.candidates.columns):
            return self
        counts = self.candidates.groupBy(*self.by).count()
        large_search_keys = counts.where(
            col("count") > self.shortlist_above + 2 * n
        ).drop("count")
        if large_search_keys.isEmpty():
            return self
        large_search_keys = materialize(large_search_keys)
        shortlist = shortlist_fn(
            self.candidates.join(large_search_keys, list(self.by), "left_semi"),
            self.by,
            max(self.sizes),
            n,
        )
        return self.among(
            materialize(
                self.candidates.join(
                    large_search_keys, list(self.by), "left_anti"
                ).unionByName(shortlist)
            )
        )

    def pilot(self, items_per_bucket: int, band: Column) -> DataFrame:
        """Generate sets from the required items and the ``items_per_bucket`` strongest others in each ``band`` bucket."""
        optional_items = self.candidates.where(~self._required()).withColumn(
            "_band", band
        )
        top_items = top_per(
            optional_items,
            [*self.by, "_band"],
            [col("rof") / col("damage")],
            items_per_bucket,
        ).drop("_band", "rank")
        return self.among(
            materialize(top_items.unionByName(self.candidates.where(self._required())))
        ).sets()

    def _required(self) -> Column:
        return col("required") if "required" in self.candidates.columns else lit(False)

    def _enough_for(self, n: int) -> int:
        """Return the minimum number of candidates that yields at least ``n`` sets for every set size."""
        return next(
            count
            for count in itertools.count(1)
            if all(math.comb(count, size) >= n for size in self.sizes)
        )

    def _larger_than(self, set_count: int) -> Search | None:
        """Return searches estimated to exceed ``set_count`` sets, or None if their total does not justify a pilot."""
        free_slots = (F.max("set_size") - count_if(self._required())).cast("int")
        estimated_set_count = F.pow(F.count("*"), free_slots) / factorial(free_slots)
        large_searches = (
            self.candidates.groupBy(*self.by)
            .agg(estimated_set_count.alias("sets"))
            .where(col("sets") > set_count)
        )
        num_cores = self.candidates.sparkSession.sparkContext.defaultParallelism
        if (
            large_searches.agg(F.sum("sets")).first()[0] or 0
        ) <= self.pilot_above * num_cores:
            return None
        return self.among(
            join_summary(self.candidates, large_searches, self.by, "left_semi")
        )

    def _nth(
        self, sets: DataFrame, n: int, value_column: str, descending: bool = False
    ) -> DataFrame:
        """Return the ``value_column`` of each search's ``n``-th set as ``_bound``, which is null if it has fewer sets."""
        ranked = top_per(
            sets.select(*self.by, value_column),
            self.by,
            [-col(value_column) if descending else value_column],
            n,
        )
        return ranked.groupBy(*self.by).agg(
            F.max(when(col("rank") == n, col(value_column))).alias("_bound")
        )

    def _under(self, bounds: DataFrame) -> Search:
        """Apply each search's ``_bound`` as a price ceiling and drop the optional candidates that exceed it."""
        bounded_candidates = self._tighten("price_ceiling", least, bounds)
        return self.among(
            materialize(
                bounded_candidates.where(
                    _within_ceiling("contract_price") | self._required()
                )
            )
        )

    def _tighten(
        self, name: str, merge_fn: Callable[..., Column], bounds: DataFrame
    ) -> DataFrame:
        """Return the candidates with column ``name`` set to the tighter of their search's existing and new bounds."""
        bound = (
            merge_fn(name, "_bound")
            if name in self.candidates.columns
            else col("_bound")
        )
        return (
            join_summary(self.candidates, bounds, self.by, "left")
            .withColumn(name, bound)
            .drop("_bound")
        )


def _within_ceiling(price: str) -> Column:
    return col("price_ceiling").isNull() | (col(price) <= col("price_ceiling"))


def _sort_members_by_row_id(sets: DataFrame, width: int) -> DataFrame:
    """Restore the ``row_id`` order of members after required or focus items were placed first."""
    members = slot_cols("member", width)
    keyed_members = [
        when(member.isNotNull(), struct(member["row_id"], member.alias("item")))
        for member in members
    ]
    with_sorted_members = sets.withColumn("_ordered", array_sort(array(*keyed_members)))
    return with_sorted_members.withColumns(
        {
            f"member_{index + 1}": col("_ordered")[index]["item"]
            for index in range(width)
        }
    )


@cache
def set_score(width: int, smallest: int) -> Column:
    """Return a set's rounded score from its ranked stats, for set sizes from ``smallest`` to ``width``."""
    return round6(
        stacked_score(
            col("base_score"),
            slot_cols("damage", width),
            slot_cols("rof", width),
            smallest,
        )
    )


@cache
def _member_columns(width: int, carry: tuple[str, ...]) -> tuple[Column, ...]:
    """Return a set's slot columns, followed by its ``total_cpu``."""
    members = slot_cols("member", width)
    fields_by_prefix = {
        "row": "row_id",
        "item": "item_id",
        "contract": "contract_id",
        **{name: name for name in carry},
    }
    slot_columns = [
        member[field].alias(f"{prefix}_{slot}")
        for prefix, field in fields_by_prefix.items()
        for slot, member in enumerate(members, 1)
    ]
    return *slot_columns, member_sum(member["cpu"] for member in members).alias(
        "total_cpu"
    )
