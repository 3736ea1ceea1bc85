"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves. Within a part (one source of documents, say) every three consecutive
nodes are hashed into their parent until one is left; the parts' last nodes form the same
tree among themselves, which ends in the root. Whoever holds the root can check any single
row with the hashes of its siblings on the way up, without the other rows.

Conditional aggregates spread the children of one ancestor over slot columns. Joining
the columns of a run and hashing them gives the parent; joining all but a node's own
column gives its siblings. One shuffle climbs ``LEVELS`` levels at once, so even 10^12
leaves need thirteen, each over a ninth of the nodes of the one before. No group holds more than
``SLOTS`` nodes, however large a part is.

All hashes are sha256 as lower-case hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..operators.staging import broadcast_if_small, staged

FANOUT = 3
LEVELS = 2
SLOTS = FANOUT**LEVELS

_NO_PROOF = "array<struct<before:string,after:string>>"


def leaf_hash(*fields: str | Column) -> Column:
    """Hash of a row's fields: ``-`` for null, else the UTF-8 byte count, ``:`` and the
    value, so that no two different rows write the same text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_hash(proof: str = "proof") -> Column:
    """Hash of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["before"], run["after"]))), 256)


def folded_root(leaf: str | Column, proof: str = "proof") -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def with_proofs(leaves: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (last node of the row's part), ``root`` and ``proof``: for
    each level the siblings ``before`` and ``after`` the node, joined.

    Parts follow one another null first, then by their UTF-8 bytes; leaves within a part by
    ``order``, null first, then by hash, so equal rows may change places without effect. An
    empty table gives an empty result. Columns named like the added ones are replaced.
    """
    keep = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = staged(leaves.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")), "leaves")
    rows = number_rows(rows, [F.col(f"row.`{c}`").asc_nulls_first() for c in (part, order, leaf)], "place")
    # A part is known by the place of its first leaf, which also gives the order of parts.
    parts = staged(rows.groupBy(F.col(f"row.`{part}`").alias("name")).agg(F.min("place").alias("part"), F.count("*").alias("n")), "parts")
    count, largest = parts.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    nodes = rows.join(broadcast_if_small(parts), F.col(f"row.`{part}`").eqNullSafe(F.col("name"))).select(
        "part", "n", (F.col("place") - F.col("part")).alias("at"), F.col(f"row.`{leaf}`").alias("hash"), "row"
    )
    subroots, inner = _climb(nodes, largest)
    ranked = number_rows(subroots, [F.col("part")], "place").select(
        F.lit(0).cast("long").alias("part"), F.lit(count).cast("long").alias("n"), (F.col("place") - 1).alias("at"), "hash",
        F.struct("part", F.col("hash").alias("subroot")).alias("row"),
    )
    roots, outer = _climb(ranked, count)
    root = roots.first()
    tops = outer.select("row.part", "row.subroot", F.lit(root and root["hash"]).alias("root"), F.col("proof").alias("outer"))
    return inner.join(broadcast_if_small(tops, 100_000), "part").select(
        *[F.col(f"row.`{c}`") for c in keep], "subroot", "root", F.concat("proof", "outer").alias("proof")
    )


def _climb(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The last node of each part (``part``, ``hash``), and ``nodes`` (``part``, ``at``,
    ``row``) with their ``proof`` inside the part. ``largest`` is the most nodes of a part."""
    slot = F.col("at") % SLOTS
    node = F.struct("hash", "row")
    blocks = nodes.groupBy("part", "n", F.floor(F.col("at") / SLOTS).alias("block")).agg(
        *[F.first(F.when(slot == i, node), ignorenulls=True).alias(f"slot{i}") for i in range(SLOTS)]
    )
    blocks = blocks.withColumns({_name(0, i): F.col(f"slot{i}.hash") for i in range(SLOTS)})
    for level in range(LEVELS):
        blocks = blocks.withColumns({
            _name(level + 1, i): F.when(_several(level), F.when(F.col(run[0]).isNotNull(), F.sha2(F.concat_ws("", *run), 256)))
            .otherwise(F.col(run[0]))
            for i in range(SLOTS // FANOUT ** (level + 1))
            for run in [_run(level, i * FANOUT)]
        })
    blocks = staged(blocks, "tree-nodes")
    top = F.col(_name(LEVELS, 0)).alias("hash")
    if largest <= SLOTS:
        last = blocks.select("part", top)
        blocks = blocks.withColumn("above", F.array().cast(_NO_PROOF))
    else:
        parents = blocks.select("part", F.ceil(F.col("n") / SLOTS).alias("n"), F.col("block").alias("at"), top, F.lit(0).alias("row"))
        last, above = _climb(parents, -(-largest // SLOTS))
        blocks = blocks.join(above.select("part", F.col("at").alias("block"), F.col("proof").alias("above")), ["part", "block"])
    slots = [
        F.struct((F.col("block") * SLOTS + i).alias("at"), F.col(f"slot{i}.row").alias("row"), F.array(*[_siblings(k, i) for k in range(LEVELS)]).alias("own"))
        for i in range(SLOTS)
    ]
    found = blocks.select("part", "above", F.explode(F.array(*[F.when(F.col(f"slot{i}").isNotNull(), s) for i, s in enumerate(slots)])).alias("node"))
    proof = F.concat(F.array_compact("node.own"), "above").alias("proof")
    return last, found.where("node is not null").select("part", "node.at", "node.row", proof)


def _name(level: int, i: int) -> str:
    return f"hash{level}_{i}"


def _run(level: int, i: int) -> list[str]:
    """Columns of the run that node ``i`` of a level belongs to."""
    first = i - i % FANOUT
    return [_name(level, first + k) for k in range(FANOUT)]


def _several(level: int) -> Column:
    """Whether the part still has several nodes at this level of the block."""
    return F.col("n") > FANOUT**level


def _siblings(level: int, slot: int) -> Column:
    """Siblings of the ancestor of ``slot`` at a level: its run without its own column."""
    i = slot // FANOUT**level
    run, own = _run(level, i), i % FANOUT
    return F.when(_several(level), F.struct(F.concat_ws("", *run[:own]).alias("before"), F.concat_ws("", *run[own + 1 :]).alias("after")))
