"""In-memory, plain-Python reference implementation of Merkle trees for the tests."""

import hashlib

from tests.exhaustive import group_by


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: the left and right sibling digests at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_reference_manifest(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for every row, using one subtree per source."""
    rows_by_source = group_by(
        rows, lambda row: (row["source"] is not None, (row["source"] or "").encode())
    )
    leaves_per_source = [
        sorted(
            (row["doc_id"] is not None, row["doc_id"], leaf_of(row))
            for row in rows_by_source[key]
        )
        for key in sorted(rows_by_source)
    ]
    subtrees = [
        tree([leaf for *_, leaf in leaves], arity) for leaves in leaves_per_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_per_source, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def compute_root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf
