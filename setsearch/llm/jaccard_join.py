"""An exact Jaccard self-join of word n-gram sets, using prefix trees.

1. ``shingles.build_shingle_sets`` sorts each set in a global order, rarest n-grams first.
2. Sets with the same size and runs have the same similarity to every other set, so they form one equivalence *class*.
   This covers exact duplicates, as well as pages that fill the same template with their own unique words.
3. Each class is assigned to one *shard*: a prefix tree of bounded size. Similar sets usually land in the same shard,
   and a large group of them is salted across several.
4. Matching sets share a run within their prefixes. A class is therefore routed only to shards that contain one of its
   prefix runs, and each pair of shards with classes routed to each other is joined in a *cell* (``trie.PrefixTree``).

No task holds more than two shards. When listing or counting links (matching pairs), each pair of classes is compared
in at most one cell, and a group of n near-duplicates costs O(n^2), in line with its number of links. Grouping only
needs enough links to connect each component. So for a *hot* run, one that occurs in many shards, each shard is first
joined with a single hub shard. A second pass covers only the hot runs whose classes still span several components, and
never joins two shards of the same large component. This is exact, and linear in n.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from setsearch.llm.arrays import lengths_to_offsets
from setsearch.llm.shingles import build_shingle_sets, text_digest
from setsearch.llm.tasks import Batches, map_batches, written
from setsearch.llm.trie import PrefixTree, WeightedSets
from setsearch.operators.components import connected_components
from setsearch.runtime import join_summary, spread

SHARD_LOAD = 1 << 18
# Fixed load that each set adds on top of its run count, so the load limit also bounds the number of sets per shard.
_PER_SET_LOAD = 512
# A run is hot if it occurs in the prefixes of more than this many shards.
_SMALL_SHARD_COUNT = 4

_FOREST_SCHEMA = "class_id string, root string, n_links long"


class JaccardJoin:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Every row counts as a document, so duplicate rows match each other. Null texts and texts without words never match.
    Only ``doc_id`` and ``text`` are read. ``shard_load`` is the approximate maximum number of runs per prefix tree, and
    does not affect the result. N-grams are compared by 64-bit hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        shard_load: int = SHARD_LOAD,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._shard_load = shard_load
        class_id = concat_ws(
            ":", F.hex(xxhash64("size", "runs")), F.hex(get("runs", 0)["run_id"])
        )
        sets = build_shingle_sets(docs, width).withColumn(
            "prefix", _count_prefix_runs(self._threshold)
        )
        is_candidate = col("prefix") > 0
        sets = sets.withColumns(
            {
                "class_id": when(is_candidate, class_id),
                "runs": when(is_candidate, col("runs")),
            }
        )
        self._sets = written(sets)
        self._classes = written(self._classes_of(self._sets.where(is_candidate)))

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, optionally, ``n_links`` to other rows.

        The component id is the smallest non-null ``doc_id`` in the connected component, including the row's own.
        Cells emit only a spanning forest and link counts, so the pairs of a large group are never written out.
        """
        columns = ["doc_id", "size AS n_shingles", "leader.doc_id AS component_id"]
        return self._grouped(count_links).selectExpr(
            *columns, *(["n_links"] if count_links else [])
        )

    def leaders(self) -> DataFrame:
        """Return the ``identity`` of the first document in each group, and of every unmatched document."""
        return (
            self._grouped(count_links=False)
            .where(col("identity") == col("leader"))
            .select("identity")
        )

    def links(self) -> DataFrame:
        """Return all matching class pairs, ``class_a`` <= ``class_b``, with their ``overlap`` and ``similarity``.

        Every member of one class matches every member of the other. A class is paired with itself if its members match.
        """
        routes = _route_to_all_shards(self._entries(self._classes))
        inter_class = self._in_cells(
            routes,
            _list_cell_links,
            "class_a string, class_b string, overlap long, sizes long",
        )
        intra_class = self._classes.where(col("copies") > 1).select(
            "class_id", "class_id", "shared", 2 * col("size")
        )
        pairs = inter_class.union(intra_class).where(
            _meets_threshold("overlap", col("sizes"), self._threshold)
        )
        return pairs.withColumn(
            "similarity", col("overlap") / (col("sizes") - col("overlap"))
        ).drop("sizes")

    def members(self) -> DataFrame:
        """Return the ``doc_id`` and ``class_id`` of the rows whose class may appear in ``links``."""
        return self._sets.where(col("class_id").isNotNull()).select(
            "doc_id", "class_id"
        )

    def _grouped(self, count_links: bool) -> DataFrame:
        """Return all rows with their ``leader`` (the component's minimum identity) and the ``n_links`` observed."""
        if count_links:
            forest = written(
                self._in_cells(
                    _route_to_all_shards(self._entries(self._classes)),
                    _aggregate_cell_links,
                    _FOREST_SCHEMA,
                )
            )
            labels = _find_components(forest)
        else:
            forest, labels = self._spanning_forest()
        intra_class_links = when(
            _meets_threshold("shared", 2 * col("size"), self._threshold),
            col("copies") - 1,
        ).otherwise(0)
        linked = (
            self._classes.select(
                "class_id", "first", intra_class_links.alias("n_links")
            )
            .unionByName(forest.drop("root"), allowMissingColumns=True)
            .unionByName(labels, allowMissingColumns=True)
            .groupBy("class_id")
            .agg(
                F.min("first").alias("first"),
                F.sum("n_links").alias("n_links"),
                coalesce(F.min("component"), "class_id").alias("component"),
            )
        )
        linked = written(linked.where(col("n_links") > 0))
        with_leader = join_summary(
            linked,
            linked.groupBy("component").agg(F.min("first").alias("leader")),
            ["component"],
        )
        # Give rows without a class a synthetic join key that matches nothing, to avoid null-key partition skew.
        join_key = coalesce("class_id", F.hex(xxhash64("doc_id", "digest")))
        rows = self._sets.select(
            "doc_id",
            "size",
            _identity(col("digest")).alias("identity"),
            join_key.alias("class_id"),
        )
        unmatched_defaults = {
            "leader": coalesce("leader", "identity"),
            "n_links": coalesce("n_links", lit(0)),
        }
        return join_summary(rows, with_leader, ["class_id"], "left").withColumns(
            unmatched_defaults
        )

    @staticmethod
    def _classes_of(sets: DataFrame) -> DataFrame:
        """Aggregate to one row per class, with the weight shared by its members and its ``home`` shard key.

        The shard key is the smallest id among the runs about as frequent as the last prefix run. Near-duplicates share
        most of these runs, whereas boilerplate shared by unrelated documents is far more frequent.
        """
        reference_frequency = element_at("runs", col("prefix"))["frequency"]
        comparable_runs = F.filter(
            "runs",
            lambda run: run["frequency"].between(
                reference_frequency / 2, reference_frequency * 2
            ),
        )
        class_attributes = [
            first(name).alias(name) for name in ("size", "prefix", "runs")
        ]
        return (
            sets.groupBy("class_id")
            .agg(
                count("*").alias("copies"),
                F.min(_identity(col("digest"))).alias("first"),
                *class_attributes,
            )
            .withColumn(
                "shared",
                aggregate(
                    col("runs.weight"), lit(0).cast("long"), lambda acc, x: acc + x
                ),
            )
            .withColumn("home", array_min(comparable_runs["run_id"]))
        )

    def _spanning_forest(self) -> tuple[DataFrame, DataFrame]:
        """Return enough aggregated links to connect every group, and the ``component`` of each linked class."""
        entries = written(self._entries(self._classes))
        run_stats = entries.groupBy("run_id").agg(
            count_distinct("shard").alias("shards"), F.min("shard").alias("hub")
        )
        hubs = written(
            run_stats.where(col("shards") > _SMALL_SHARD_COUNT).drop("shards")
        )
        hot_entries = written(entries.join(hubs, "run_id"))
        routes = _route_to_all_shards(entries.join(hubs, "run_id", "left_anti")).union(
            _route_via_hubs(hot_entries)
        )
        forest = written(self._in_cells(routes, _aggregate_cell_links, _FOREST_SCHEMA))
        labels = written(_find_components(forest))

        labelled = hot_entries.join(labels, "class_id", "left").withColumn(
            "component", coalesce("component", "class_id")
        )
        unresolved_runs = (
            labelled.groupBy("run_id")
            .agg(count_distinct("component").alias("groups"))
            .where("groups > 1")
        )
        open_runs = collect_list("run_id").alias("open_runs")
        unresolved_classes = (
            join_summary(labelled, unresolved_runs, ["run_id"])
            .groupBy("class_id", "component")
            .agg(open_runs)
        )
        unresolved_classes = written(
            unresolved_classes.join(
                self._classes.select("class_id", _estimate_load().alias("load")),
                "class_id",
            )
        )
        if unresolved_classes.isEmpty():
            return forest, labels
        forest = forest.union(
            written(
                self._in_cells(
                    self._visits_between_groups(unresolved_classes),
                    _aggregate_cell_links,
                    _FOREST_SCHEMA,
                )
            )
        )
        return forest, _find_components(forest)

    def _visits_between_groups(self, classes: DataFrame) -> DataFrame:
        """Reshard and route: each large component is its own ``part``, never routed to itself; the rest are pooled."""
        loads = classes.groupBy("component").agg(F.sum("load").alias("group_load"))
        is_large = col("group_load") > self._shard_load
        shard_key = when(is_large, xxhash64("component")).otherwise(
            array_min("open_runs")
        )
        partition_columns = {
            "part": when(is_large, col("component")).otherwise(""),
            "home": shard_key,
        }
        entries = written(
            self._sharded(
                join_summary(classes, loads, ["component"]).withColumns(
                    partition_columns
                ),
                "part",
            )
        )
        run_shards = entries.select("run_id", "part", "shard").distinct()
        run_parts = run_shards.select("run_id", "part").distinct()
        part_pairs = run_parts.join(
            run_parts.toDF("run_id", "other_part"), "run_id"
        ).where("part = '' OR part != other_part")
        target_shards = part_pairs.join(
            run_shards.toDF("run_id", "other_part", "other"), ["run_id", "other_part"]
        )
        return join_summary(entries, target_shards, ["run_id", "part"]).select(
            "class_id", "shard", "other"
        )

    def _entries(self, classes: DataFrame) -> DataFrame:
        prefix = F.slice(col("runs.run_id"), 1, col("prefix"))
        return self._sharded(
            classes.select(
                "class_id",
                "home",
                _estimate_load().alias("load"),
                prefix.alias("open_runs"),
            )
        )

    def _sharded(self, classes: DataFrame, *kept: str) -> DataFrame:
        """Assign each class a ``shard`` by salting ``home`` by ``load``, and explode ``open_runs`` into ``run_id``."""
        salt_counts = classes.groupBy("home").agg(
            ceil(F.sum("load") / self._shard_load).alias("salts")
        )
        shard = xxhash64("home", pmod(xxhash64("class_id"), "salts")).alias("shard")
        salted = join_summary(classes, salt_counts, ["home"])
        return salted.select(
            "class_id", *kept, shard, explode("open_runs").alias("run_id")
        )

    def _in_cells(
        self,
        routes: DataFrame,
        cell_func: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle each class to the cell of each (``shard``, ``other``) route, and apply ``cell_func`` per cell."""
        routed = self._classes.select("class_id", "copies", "size", "runs").join(
            routes.distinct(), "class_id"
        )
        routed = routed.withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        cells = spread(routed, "low", "high").groupBy("low", "high")
        threshold = self._threshold
        return cells.applyInArrow(lambda cell: cell_func(cell, threshold), schema)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each group, with all its columns.

    Duplicate rows are kept once. Different texts with the same or a null ``doc_id`` are treated as separate documents;
    null ids sort last. Null texts and texts without words belong to no group and are kept.
    """
    leaders = written(JaccardJoin(docs, width, threshold).leaders())
    rows = docs.select(
        _identity(text_digest()).alias("identity"), struct("*").alias("row")
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(leaders, "identity", "left_semi")
        .select("row.*")
    )


def _estimate_load() -> Column:
    return size("runs") + _PER_SET_LOAD


def _find_components(forest: DataFrame) -> DataFrame:
    def label_locally(edges: DataFrame) -> DataFrame:
        return map_batches(
            edges, _label_local_components, "class_id string, component string"
        )

    return connected_components(forest.select("class_id", "root"), label_locally).toDF(
        "class_id", "component"
    )


def _label_local_components(batches: Batches) -> Batches:
    """Label each class in these edges with the smallest class id in its connected component."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        classes = (
            pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks], edges["a"].type)
            .unique()
            .sort()
        )
        a, b = (
            pc.index_in(edges[endpoint], classes).to_numpy() for endpoint in ("a", "b")
        )
        roots = _find_roots(
            np.concatenate([a, b]), np.concatenate([b, a]), len(classes)
        )
        yield pa.record_batch({"class_id": classes, "component": classes.take(roots)})


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component. Every edge must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _route_to_all_shards(entries: DataFrame) -> DataFrame:
    """Route each class to every shard in which another class has one of its runs."""
    target_shards = entries.groupBy("run_id", col("shard").alias("other")).count()
    routes = join_summary(entries, target_shards, ["run_id"]).where(
        "other != shard OR count > 1"
    )
    return routes.select("class_id", "shard", "other")


def _route_via_hubs(entries: DataFrame) -> DataFrame:
    """Route each class to its own shard and each run's ``hub``, and the hub's classes back to that run's shards."""
    outbound_routes = entries.select(
        "class_id", "shard", explode(array("shard", "hub")).alias("other")
    )
    spokes = entries.select("run_id", col("shard").alias("other")).distinct()
    return outbound_routes.union(
        join_summary(entries.where("shard = hub"), spokes, ["run_id"]).select(
            *outbound_routes.columns
        )
    )


def _identity(digest: Column) -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then the text digest."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _meets_threshold(overlap: str, sizes: Column, threshold: Fraction) -> Column:
    """Check whether two sets whose sizes sum to ``sizes`` meet the Jaccard threshold, using exact arithmetic."""
    return threshold.denominator * col(overlap) >= threshold.numerator * (
        sizes - col(overlap)
    )


def _count_prefix_runs(threshold: Fraction) -> Column:
    """Count the prefix runs: those whose weight, plus that of all later runs, is enough to meet the threshold."""

    def accumulate(acc: Column, weight: Column) -> Column:
        suffix_weight = acc["left"] + weight
        in_prefix = threshold.denominator * suffix_weight >= threshold.numerator * col(
            "size"
        )
        return struct(
            suffix_weight.alias("left"),
            (acc["runs"] + in_prefix.cast("int")).alias("runs"),
        )

    initial = struct(lit(0).cast("long").alias("left"), lit(0).alias("runs"))
    return aggregate(reverse(col("runs.weight")), initial, accumulate)["runs"]


def _join_cell(
    cell: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a cell's matching row pairs and overlaps. The lower shard is the build side, the higher the probe side."""
    in_low, in_high = (
        cell["shard"].to_numpy() == cell[side].to_numpy() for side in ("low", "high")
    )
    run_lists = cell["runs"].combine_chunks()
    frequencies, run_ids, weights = (
        field.to_numpy() for field in run_lists.flatten().flatten()
    )
    _, first_indices, run_codes = np.unique(
        run_ids, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_indices], kind="stable")
    paths = np.split(
        np.argsort(order)[run_codes],
        lengths_to_offsets(run_lists.value_lengths().to_numpy())[1:-1],
    )
    tree = PrefixTree(
        WeightedSets(paths, cell["size"].to_numpy(), weights[first_indices[order]]),
        np.flatnonzero(in_low),
    )
    return tree.join(
        None if (in_low == in_high).all() else np.flatnonzero(in_high), threshold
    )


def _list_cell_links(cell: pa.Table, threshold: Fraction) -> pa.Table:
    cell = cell.sort_by("class_id")
    build_rows, probe_rows, overlaps = _join_cell(cell, threshold)
    endpoints = {
        "class_a": np.minimum(build_rows, probe_rows),
        "class_b": np.maximum(build_rows, probe_rows),
    }
    endpoints = {name: cell["class_id"].take(rows) for name, rows in endpoints.items()}
    sizes = cell["size"].to_numpy()
    return pa.table(
        {
            **endpoints,
            "overlap": overlaps,
            "sizes": sizes[build_rows] + sizes[probe_rows],
        }
    )


def _aggregate_cell_links(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """For each class with links in this cell, return the smallest connected class and the number of rows it matches."""
    cell = cell.sort_by("class_id")
    build_rows, probe_rows, _ = _join_cell(cell, threshold)
    src = np.concatenate([build_rows, probe_rows])
    dst = np.concatenate([probe_rows, build_rows])
    roots = _find_roots(src, dst, len(cell))
    n_links = np.bincount(src, cell["copies"].to_numpy()[dst], len(cell)).astype(
        np.int64
    )
    forest = {
        "class_id": cell["class_id"],
        "root": cell["class_id"].take(roots),
        "n_links": n_links,
    }
    return pa.table(forest).filter(n_links > 0)
