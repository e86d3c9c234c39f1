"""In-memory reference implementation of the Merkle manifest, used to verify the distributed version."""

from hashlib import sha256
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return digest(
        "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
        for name in FIELDS
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(children := levels[-1]) > 1:
        levels.append(
            [
                digest(children[start : start + arity])
                for start in range(0, len(children), arity)
            ]
        )
    return levels


def build_merkle_proof(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple[str, str]]:
    proof = []
    for level in levels[:-1]:
        start = index - index % arity
        proof.append(
            ("".join(level[start:index]), "".join(level[index + 1 : start + arity]))
        )
        index //= arity
    return proof


def reference_audit(rows: list[dict], tamper_fn, arity: int = 8) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof digest, root recomputed after tampering, roots match) per row."""

    def sort_key(row):
        return (
            row["lang"] is not None,
            (row["lang"] or "").encode(),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    subtrees = [
        build_merkle_levels(list(map(leaf_of, group)), arity) for group in groups
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees], arity)
    audit_rows = []
    for subtree_index, (group, subtree) in enumerate(zip(groups, subtrees)):
        for index, row in enumerate(group):
            proof = build_merkle_proof(subtree, index, arity) + build_merkle_proof(
                top_tree, subtree_index, arity
            )
            node = leaf_of(tamper_fn(row))
            for left, right in proof:
                node = digest([left, node, right])
            root = top_tree[-1][0]
            proof_digest = digest(map("".join, proof))
            audit_rows.append(
                (
                    row["doc_id"],
                    leaf_of(row),
                    subtree[-1][0],
                    root,
                    proof_digest,
                    node,
                    node == root,
                )
            )
    return audit_rows
