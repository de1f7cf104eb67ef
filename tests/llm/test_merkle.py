"""Manifests and multiproofs against trees that are built whole."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from setsearch.llm.merkle import Manifest, expand, iter_proof_nodes, write_manifest
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_edge_case_documents
from tests.llm.merkle_trees import (
    digest,
    compute_root_from_proof,
    leaf_of,
    build_reference_manifest,
    tree,
)

SOURCE_DOC_COUNTS = {
    "hot": 100,
    None: 9,
    "": 1,
    "é": 10,
    "\U00010000": 2,
    "￿": 4,
    "Z": 3,
}


def dataset() -> list[dict]:
    sources = [
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    ]
    rows = [
        {
            "doc_id": n * 37 % 131 - 20,
            "text": EDGE_CASE_TEXTS[n % 10],
            "lang": "-",
            "source": source,
            "n_chars": n or None,
        }
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[5],
        rows[6] | {"text": "long " * 100_000},
        rows[7] | {"doc_id": None, "lang": None},
    ]


def make_documents_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def listed(proofs) -> list[tuple]:
    return sorted(
        ((*row[:4], [*map(tuple, row.proof)]) for row in proofs.collect()), key=str
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    folder = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(make_documents_df(spark, dataset()), folder, block=9)
    return Manifest(spark, folder, partition_leaves=16)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    is_chosen=st.lists(st.booleans(), min_size=1, max_size=70).filter(any),
    arity=st.integers(2, 5),
)
def test_an_octopus_is_just_what_the_proofs_cannot_derive(is_chosen, arity):
    levels = [[digest(str(number)) for number in range(len(is_chosen))]]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                digest(*nodes[first : first + arity])
                for first in range(0, len(nodes), arity)
            ]
        )
    chosen = {place: leaf for place, leaf in enumerate(levels[0]) if is_chosen[place]}
    asked = []

    def fetch(level: int, position: int) -> str:
        asked.append((level, position))
        return levels[level][position]

    top, proofs = tree(levels[0], arity)
    assert expand(chosen, len(is_chosen), arity, fetch) == (
        top,
        {place: proofs[place] for place in chosen},
    )
    assert (
        sorted(asked)
        == sorted({*asked})
        == sorted(iter_proof_nodes(chosen, len(is_chosen), arity))
    )
    assert not any(
        place // arity**level == position
        for level, position in asked
        for place in chosen
    )


def test_proofs_equal_those_of_whole_trees_and_fetch_few_nodes(manifest):
    expected = build_reference_manifest(dataset())
    assert manifest.root == expected[0][3] and listed(manifest.proofs()) == sorted(
        expected, key=str
    )
    siblings = sum(
        len(left + right) // 64 for *_, proof in expected for left, right in proof
    )
    assert manifest.octopuses().count() < siblings / 8


def test_scattered_leaves_can_be_proved_alone(manifest):
    expected = [
        row
        for row in build_reference_manifest(dataset())
        if row[0] is not None and row[0] % 9 == 0
    ]
    assert listed(manifest.proofs(manifest.leaves.where("doc_id % 9 = 0"))) == sorted(
        expected, key=str
    )


def test_only_unchanged_rows_verify(spark, manifest):
    rows = dataset()
    changes = [
        {"text": ""},
        {"text": None},
        {"lang": None},
        {"source": "Z"},
        {"n_chars": 0},
    ]
    changed = [row | change for row, change in zip(rows, changes)]
    unknown = [rows[0] | {"doc_id": 999}, rows[0] | {"doc_id": None}]
    found = manifest.verify(
        make_documents_df(spark, rows + changed + unknown)
    ).collect()
    assert sorted(row.leaf for row in found if row.verified) == sorted(
        map(leaf_of, rows)
    )
    proofs = {doc_id: proof for doc_id, *_, proof in build_reference_manifest(rows)}
    expected = {
        row["doc_id"]: compute_root_from_proof(leaf_of(row), proofs[row["doc_id"]])
        for row in changed
    } | {999: None, None: None}
    assert {
        row.doc_id: row.folded_root for row in found if row.verified is False
    } == expected
    assert len(found) == len(rows) + len(expected)


def test_awkward_lone_and_empty_tables(spark, tmp_path):
    docs = make_edge_case_documents(spark, "text")
    expected = build_reference_manifest(
        [row.asDict() for row in docs.collect()], arity=2
    )
    assert listed(write_manifest(docs, f"{tmp_path}/all", arity=2).proofs()) == sorted(
        expected, key=str
    )
    [lone] = (
        write_manifest(docs.where("doc_id = 2"), f"{tmp_path}/lone").proofs().collect()
    )
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []
    empty = write_manifest(docs.limit(0), f"{tmp_path}/empty")
    assert (
        empty.root is None
        and [row.verified for row in empty.verify(docs).collect()] == [False] * 4
    )
