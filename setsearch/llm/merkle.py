"""Merkle manifest of a dataset, with inclusion proofs built from octopus multiproofs (Aumasson and Endignoux, 2018).

Each row is a *leaf*: the SHA-256 of its fields. The leaves of each source, ordered by ``doc_id``, form a tree in which
the parent of every ``arity`` consecutive nodes is the hash of their concatenated hex digests. The roots of these trees
(*subroots*), ordered by source with nulls first, are the leaves of a top-level tree that yields the manifest's *root*.
A node is keyed by ``tree``, ``level`` and ``position``.

Proofs of adjacent leaves largely overlap, so they are generated in partitions of bounded size. Each partition computes
its multiproof, or *octopus*: the minimal set of nodes that it cannot derive from its own leaves. It fetches those in a
single join, computes the intermediate nodes once, and extracts each leaf's proof. A contiguous range of leaves needs
only a few nodes per level in total, rather than per leaf.

Only digests are shuffled, and they are range-partitioned, so a source that holds most of the rows causes no skew.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from setsearch.llm.tasks import ship_library, written
from setsearch.operators.ranking import first_per_group, with_row_number
from setsearch.runtime import join_summary, materialize, spread, get_task_count
from setsearch.sources.files import create_literal_df

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PARTITION_LEAVES = 4_096

# Id of the top-level tree over the subroots. Per-source trees are numbered from 0.
_TOP_TREE = -1
_LEAF_POSITION_COLUMNS = ["tree", "width", "position"]
_NODE_KEY_COLUMNS = ["tree", "level", "position"]
_HEADER_SCHEMA = "root string, tree_count long, arity int, fields array<string>"
# One entry per level, from the leaf up: the concatenated sibling digests to the left and right of the path.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_PROOF_ARROW_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    arity: int = 3,
    fields: Sequence[str] = LEAF_FIELDS,
    block: int = PARTITION_LEAVES,
) -> Manifest:
    """Write the manifest of ``docs`` to a new ``folder``.

    Every row becomes a leaf, regardless of nulls or text length, and duplicate rows become separate leaves. Null ids
    sort first, and ties on id are broken by digest. Only ``doc_id``, ``source`` and ``fields`` are read. The subroot of
    a single-leaf tree is the leaf itself, and an empty table has a null root. ``block`` limits how many nodes a task
    aggregates at once and does not affect the digests.
    """
    if not 2 <= arity <= block:
        raise ValueError("arity must be at least 2, and at most the size of a block")
    spark = docs.sparkSession
    source = col("source").cast("string")
    source_key = struct(
        source.isNotNull().alias("named"), coalesce(source, lit("")).alias("name")
    )
    hashed = docs.select(
        source_key.alias("source"),
        col("doc_id").cast("long"),
        leaf_digest(fields).alias("leaf"),
    )
    leaves = written(
        _assign_leaf_positions(_with_range_serial(hashed, "source", "doc_id", "leaf")),
        f"{folder}/leaves",
    )
    max_width, tree_count = (
        value or 0 for value in leaves.agg(F.max("width"), F.max("tree") + 1).first()
    )

    is_root = col("width") <= F.pow(arity, "level")
    source_nodes = _build_tree_levels(
        leaves.select(*_LEAF_POSITION_COLUMNS, col("leaf").alias("digest")),
        max_width,
        arity,
        block,
    )
    top_leaf_columns = [
        lit(_TOP_TREE).cast("long"),
        lit(tree_count).cast("long"),
        "tree",
        "digest",
    ]
    top_nodes = _build_tree_levels(
        source_nodes.where(is_root)
        .select(*top_leaf_columns)
        .toDF(*_LEAF_POSITION_COLUMNS, "digest"),
        tree_count,
        arity,
        block,
    )
    written(
        source_nodes.unionByName(top_nodes).select(*_NODE_KEY_COLUMNS, "digest"),
        f"{folder}/nodes",
    )
    root = top_nodes.where(is_root).agg(F.max("digest")).first()[0]
    create_literal_df(
        spark, [(root, tree_count, arity, list(fields))], _HEADER_SCHEMA
    ).write.parquet(f"{folder}/head")
    return Manifest(spark, folder)


class Manifest:
    """A persisted manifest: its ``root``, its ``leaves`` with their positions, and all ``nodes`` with their keys."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_leaves: int = PARTITION_LEAVES
    ):
        header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/head").first()
        self.root, self._tree_count, self._arity, self._fields = header
        self.leaves, self.nodes = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "nodes")
        )
        self._partition_leaves = partition_leaves
        ship_library(spark)

    def proofs(self, selected_leaves: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for the selected leaves (default: all)."""
        with_proofs = self._proved(
            self.leaves if selected_leaves is None else selected_leaves
        )
        return with_proofs.select("doc_id", "leaf", "subroot", self._root(), "proof")

    def octopuses(self, selected_leaves: DataFrame | None = None) -> DataFrame:
        """Return the multiproof nodes that each ``partition`` fetches to prove the selected leaves (default: all)."""
        return self._fetched(
            self._partitioned(
                self.leaves if selected_leaves is None else selected_leaves
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning the columns of :meth:`proofs` plus ``folded_root`` and ``verified``.

        ``folded_root`` is the root recomputed from the row's current digest and the recorded proof. An unchanged row is
        checked against its own leaf (the first, if duplicated), and a modified row against the first leaf with the same
        ``doc_id``. A row that matches neither gets nulls and fails verification.
        """
        recorded_leaf = struct(*_LEAF_POSITION_COLUMNS, "leaf")
        by_digest, by_id = (
            first_per_group(
                self.leaves.select(col(key).alias(join_key), recorded_leaf.alias(name)),
                [join_key],
                [name],
            )
            for key, join_key, name in (
                ("leaf", "presented", "same"),
                ("doc_id", "doc_id", "namesake"),
            )
        )
        rows = docs.select(
            col("doc_id").cast("long"), leaf_digest(self._fields).alias("presented")
        )
        rows = join_summary(
            join_summary(rows, by_digest, ["presented"], "left"),
            by_id,
            ["doc_id"],
            "left",
        )
        rows = rows.withColumn("recorded", coalesce("same", "namesake"))
        rows = written(rows.select("doc_id", "presented", "recorded.*"))

        is_matched = col("leaf").isNotNull()
        with_proofs = self._proved(rows.where(is_matched)).unionByName(
            rows.where(~is_matched), allowMissingColumns=True
        )
        computed_root = compute_root_from_proof(col("presented"), col("proof")).alias(
            "folded_root"
        )
        with_roots = with_proofs.select(
            "doc_id", "leaf", "subroot", self._root(), "proof", computed_root
        )
        return with_roots.withColumn(
            "verified", (col("folded_root") == col("root")).eqNullSafe(True)
        )

    def _root(self) -> Column:
        return lit(self.root).cast("string").alias("root")

    def _partitioned(self, leaves: DataFrame) -> DataFrame:
        partition = expr(f"serial DIV {self._partition_leaves}")
        return (
            _with_range_serial(leaves, "tree", "position")
            .withColumn("partition", partition)
            .drop("serial")
        )

    def _fetched(self, partitioned: DataFrame) -> DataFrame:
        arity, tree_count = self._arity, self._tree_count

        def find_multiproof_keys(leaves: pa.Table) -> pa.Table:
            trees = _group_by_tree(leaves)
            known = {**trees, (_TOP_TREE, tree_count): [tree for tree, _ in trees]}
            nodes = [
                (tree, *node)
                for (tree, width), positions in known.items()
                for node in iter_proof_nodes(positions, width, arity)
            ]
            columns = {
                name: pa.array([node[i] for node in nodes], pa.int64())
                for i, name in enumerate(_NODE_KEY_COLUMNS)
            }
            return pa.table(
                {"partition": pa.repeat(leaves["partition"][0], len(nodes)), **columns}
            )

        partitions = spread(
            partitioned.select("partition", *_LEAF_POSITION_COLUMNS), "partition"
        ).groupBy("partition")
        node_keys = partitions.applyInArrow(
            find_multiproof_keys, "partition long, tree long, level long, position long"
        )
        return self.nodes.join(written(node_keys), _NODE_KEY_COLUMNS)

    def _proved(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to rows that have a ``leaf`` and its position columns."""
        arity, tree_count = self._arity, self._tree_count

        def build_proofs(leaf_table: pa.Table, multiproof: pa.Table) -> pa.Table:
            node_digests = dict(
                zip(
                    _to_tuples(multiproof, _NODE_KEY_COLUMNS),
                    multiproof["digest"].to_pylist(),
                    strict=True,
                )
            )
            leaf_digests = leaf_table["leaf"].to_pylist()
            subroots = {}
            paths = {}

            def expand_tree(tree: int, width: int, known: dict[int, str]) -> str:
                root, paths[tree] = expand(
                    known, width, arity, lambda *node: node_digests[(tree, *node)]
                )
                return root

            for (tree, width), rows in _group_by_tree(leaf_table).items():
                subroots[tree] = expand_tree(
                    tree,
                    width,
                    {position: leaf_digests[row] for position, row in rows.items()},
                )
            expand_tree(_TOP_TREE, tree_count, subroots)
            leaf_keys = _to_tuples(leaf_table, ["tree", "position"])
            proofs = pa.array(
                [
                    paths[tree][position] + paths[_TOP_TREE][tree]
                    for tree, position in leaf_keys
                ],
                _PROOF_ARROW_TYPE,
            )
            return leaf_table.append_column(
                "subroot", [[subroots[tree] for tree, _ in leaf_keys]]
            ).append_column("proof", proofs)

        partitioned = self._partitioned(leaves)
        grouped = (
            spread(df, "partition").groupBy("partition")
            for df in (partitioned, self._fetched(partitioned))
        )
        schema = f"{partitioned.schema.toDDL()}, subroot string, proof {_PROOF_SCHEMA}"
        return next(grouped).cogroup(next(grouped)).applyInArrow(build_proofs, schema)


def iter_proof_nodes(
    positions: Iterable[int], width: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield the (level, position) of each off-path sibling needed to prove ``positions`` among ``width`` leaves."""
    known, level = set(positions), 0
    while width > 1:
        children_by_parent = _runs(known, width, arity)
        yield from (
            (level, position)
            for children in children_by_parent.values()
            for position in children
            if position not in known
        )
        known, level, width = set(children_by_parent), level + 1, -(-width // arity)


def expand(
    leaves: dict[int, str],
    width: int,
    arity: int,
    fetch_digest: Callable[[int, int], str],
) -> tuple[str, dict]:
    """Return the root of a tree and the proof of each of ``leaves``, keyed by position.

    ``fetch_digest`` looks up the nodes yielded by :func:`iter_proof_nodes`.
    """
    known, levels = leaves, []
    while width > 1:
        steps, parents = {}, {}
        for parent, children in _runs(known, width, arity).items():
            digests = [
                known.get(position) or fetch_digest(len(levels), position)
                for position in children
            ]
            parents[parent] = hashlib.sha256("".join(digests).encode()).hexdigest()
            steps |= {
                position: ("".join(digests[:i]), "".join(digests[i + 1 :]))
                for i, position in enumerate(children)
            }
        levels.append((arity ** len(levels), steps))
        known, width = parents, -(-width // arity)
    return known[0], {
        position: [steps[position // span] for span, steps in levels]
        for position in leaves
    }


def _runs(positions: Iterable[int], width: int, arity: int) -> dict[int, range]:
    """Map each parent of ``positions`` to the range of all its children, on a level with ``width`` nodes."""
    parents = {position // arity for position in positions}
    return {
        parent: range(parent * arity, min((parent + 1) * arity, width))
        for parent in parents
    }


def _to_tuples(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    return list(
        zip(*(table[name].to_numpy().tolist() for name in columns), strict=True)
    )


def _group_by_tree(leaves: pa.Table) -> dict[tuple[int, int], dict[int, int]]:
    """Group ``leaves`` by (tree, width), mapping each leaf position to a row index."""
    trees = defaultdict(dict)
    for row, (tree, width, position) in enumerate(
        _to_tuples(leaves, _LEAF_POSITION_COLUMNS)
    ):
        trees[tree, width][position] = row
    return trees


def _with_range_serial(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a ``serial`` column that increases with ``order_by`` and is consecutive within each balanced range partition.

    Range boundaries are sampled, so the result is written out to keep a retry from choosing different ones.
    """
    with_ids = written(df.withColumn("serial", monotonically_increasing_id()))
    partitioned = with_ids.repartitionByRange(
        get_task_count(df.sparkSession), *order_by, "serial"
    )
    return written(
        partitioned.sortWithinPartitions(*order_by, "serial").withColumn(
            "serial", monotonically_increasing_id()
        )
    )


def _assign_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Assign each leaf its ``tree``, ``width`` and ``position``, using one summary row per source and partition."""
    # The upper bits of monotonically_increasing_id() hold the partition id.
    leaves = leaves.withColumn("range", shiftright("serial", 33))
    range_stats = materialize(
        leaves.groupBy("source", "range").agg(
            F.min("serial").alias("first"), count("*").alias("n")
        )
    )
    sources = range_stats.groupBy("source").agg(
        F.sum("n").alias("width"), lit(0).alias("dataset")
    )
    trees = with_row_number(materialize(sources), ["dataset"], ["source"], "number")
    preceding_count = F.sum("n").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("n")
    range_stats = range_stats.withColumn("shift", preceding_count - col("first")).join(
        trees, "source"
    )
    position_columns = [
        (col("number") - 1).alias("tree"),
        "width",
        (col("serial") + col("shift")).alias("position"),
    ]
    return leaves.join(range_stats, ["source", "range"]).select(
        "doc_id", "leaf", *position_columns
    )


def _build_tree_levels(
    leaves: DataFrame, max_width: int, arity: int, block: int
) -> DataFrame:
    """Build the nodes at every ``level`` of trees with up to ``max_width`` leaves.

    Each shuffle computes as many levels as can be derived from at most ``block`` nodes.
    """
    levels_per_shuffle = next(
        levels for levels in itertools.count(1) if arity ** (levels + 1) > block
    )

    def append_parent_layer(layers: Column, _: Column) -> Column:
        nodes = element_at(layers, -1)
        group_starts = sequence(lit(1), size(nodes), lit(arity))
        parents = transform(
            group_starts,
            lambda start: sha2(array_join(F.slice(nodes, start, arity), ""), 256),
        )
        return array_append(layers, parents)

    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    layers = aggregate(
        sequence(lit(1), lit(levels_per_shuffle)), array("digests"), append_parent_layer
    )
    position = col("block") * F.pow(arity, levels_per_shuffle - col("rise")).cast(
        "long"
    ) + col("offset")
    node_dfs = [leaves.withColumn("level", lit(0).cast("long"))]
    level = 0
    while max_width > arity**level:
        nodes = (
            node_dfs[-1]
            .where(f"level = {level} AND width > {arity**level}")
            .groupBy(
                "tree",
                "width",
                expr(f"position DIV {arity**levels_per_shuffle}").alias("block"),
            )
            .agg(ordered_digests.alias("digests"))
            .select(
                "tree", "width", "block", posexplode(layers).alias("rise", "digests")
            )
            .where(f"rise > 0 AND width > pow({arity}, {level} + rise - 1)")
            .select("*", posexplode("digests").alias("offset", "digest"))
            .withColumns(
                {"position": position, "level": (level + col("rise")).cast("long")}
            )
        )
        node_dfs.append(written(nodes.select(*node_dfs[0].columns)))
        level += levels_per_shuffle
    return reduce(DataFrame.unionByName, node_dfs)
