"""Merkle manifests against a plain tree built in memory."""

from hashlib import sha256
from itertools import groupby

import pytest

from reelscope.llm.manifest import folded_root, leaf_hash, proof_hash, with_proofs


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The last node, and per node the siblings of each level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append("".join(nodes[k] for k in run if k != i))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return (nodes or [None])[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, None: 2, "é": 1, "Z": 82}, {f"s{i}": 1 + i % 5 for i in range(31)}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(1000 * k + i, part, "odd" if i % 2 else None, 1) for k, (part, n) in enumerate(sizes.items()) for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, part string, text string, n int").withColumn("leaf", leaf_hash("id", "text"))
    got = {r.id: r for r in with_proofs(leaves, "part", "id").select("*", proof_hash().alias("siblings"), folded_root("leaf").alias("folded"), folded_root("text").alias("wrong")).collect()}
    assert len(got) == len(rows)

    rows.sort(key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    parts = [list(members) for _, members in groupby(rows, key=lambda r: r[1])]
    trees = [tree([digest(f"{len(str(i))}:{i}", "3:odd" if text else "-") for i, _, text, _ in part]) for part in parts]
    root, tops = tree([subroot for subroot, _ in trees])
    for part, (subroot, proofs), top in zip(parts, trees, tops):
        for (i, *_), proof in zip(part, proofs):
            assert (got[i].subroot, got[i].root, got[i].folded) == (subroot, root, root)
            assert got[i].siblings == digest(*proof, *top)
            assert got[i].wrong != root
            assert got[i].n == 1


def test_equal_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, source string, proof string, leaf string"
    rows = [(None, None, "x", digest("a")), (None, None, "x", digest("a")), (1, None, "x", digest("b")), (1, "s", "x", digest("b"))]
    found = with_proofs(spark.createDataFrame(rows, schema), "source", "doc_id").withColumn("folded", folded_root("leaf")).collect()
    assert len(found) == 4 and len({r.root for r in found} | {r.folded for r in found}) == 1
    assert with_proofs(spark.createDataFrame([], schema), "source", "doc_id").count() == 0
