"""Repairs the structure of conversations with the fewest, cheapest edits.

Blank and repeated turns go; roles are changed, turns deleted or empty ones inserted until
users and assistants take turns (see ``turn_edits`` for the pattern and the costs).

Rows are sorted over all tasks and cut into blocks of at most ``BLOCK_TURNS`` turns; most
conversations are a single block. The costs of all that follows are kept at the ends of
blocks alone, as checkpoints. From there each block computes its own costs again, while
edits are chosen walking forward. A block's effect on costs, and on the state that edits
lead to, is a small table, so blocks of one conversation are worked on side by side and no
task holds a whole conversation, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..operators.staging import broadcast_if_small, staged
from . import turn_edits as te
from .words import map_batches

BLOCK_TURNS = 4096
BLOCK_CHARS = 8 << 20
_SPACES = " \t\n\x0b\x0c\r"

_LONG, _TEXT = pa.int64(), pa.string()
_BLOCK = pa.schema([
    ("conv_id", _LONG), ("block", _LONG), ("codes", pa.binary()), ("keys", pa.list_(_LONG)), ("roles", pa.list_(_TEXT)),
    ("texts", pa.list_(_TEXT)), ("first_turn", _LONG), ("last_turn", _LONG), ("turns", _LONG),
])
_EDITED = pa.schema([
    ("conv_id", _LONG), ("block", _LONG), ("first_turn", _LONG), ("last_turn", _LONG), ("turns", _LONG), ("codes", pa.binary()),
    ("audit", _TEXT), ("roles", pa.list_(_TEXT)), ("texts", pa.list_(_TEXT)),
])
_REPORT = pa.schema([
    ("conv_id", _LONG), ("gaps", _LONG), ("blank", _LONG), ("duplicate", _LONG), ("truncated", _LONG), ("illegal", _LONG),
    ("cost", _LONG), ("audit", _TEXT), ("repaired_sha256", _TEXT),
])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Blocks of repaired conversations, in order of ``block``: ``roles`` and ``texts`` after
    the edits that ``audit`` names (Keep, Rerole, Delete, Insert), ``codes`` of the turns as
    given.

    Turns come in order of ``turn``, null first, then by role and text. Null roles and texts
    are empty, rows with a null ``conv_id`` form one conversation, other columns are ignored.
    """
    blocks = staged(_blocks(conversations), "conversation-blocks", "zstd")
    plans = broadcast_if_small(staged(_plans(blocks), "conversation-plans"))
    return map_batches(blocks.drop("keys").join(plans, "block", "left"), _edit, _EDITED)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """``repair_conversations`` as rows: ``conv_id``, ``role``, ``text``, and ``block`` and
    ``at``, which give their order within the conversation."""
    return repaired.select("conv_id", "block", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn")).select(
        "conv_id", "block", "at", F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text")
    )


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: turn numbers missing in between (``gaps``), faulty turns and
    neighbours out of order as given, ``cost`` and ``audit`` of the edits, and a hash of the
    repaired text. Blocks stream through in order, one at a time."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(_reports, from_arrow_schema(_REPORT))


def _blocks(conversations: DataFrame) -> DataFrame:
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    ends = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(ends == "", te.BLANK).when(ends.isin(*".!?"), te.FINE).otherwise(te.TRUNCATED)
    # The range is cut by the beginnings of texts, whose order is that of whole texts.
    cut = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(100)))
    ordered = cut.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("*", fault.alias("fault"), F.xxhash64("role", "text").alias("key")).mapInArrow(_cut, from_arrow_schema(_BLOCK))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from sorted rows; a turn that its block has seen before is a duplicate."""
    block = TaskContext.get().partitionId() << 33
    done, size, chars, seen, now = [], 0, 0, set(), None
    for batch in batches:
        for conv_id, turn, role, text, fault, key in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now["conv_id"] or len(now["keys"]) >= BLOCK_TURNS or chars > BLOCK_CHARS:
                size += chars
                if size > BLOCK_CHARS or len(done) >= 4096:
                    yield pa.RecordBatch.from_pylist(done, _BLOCK)
                    done, size = [], 0
                now = {"conv_id": conv_id, "block": block, "codes": bytearray(), "keys": [], "roles": [], "texts": [], "turns": 0}
                done.append(now)
                block, chars, seen = block + 1, 0, set()
            if key in seen and fault != te.BLANK:
                fault = te.DUPLICATE
            seen.add(key)
            if turn is not None and turn != now.get("last_turn"):
                now.setdefault("first_turn", turn)
                now["last_turn"] = turn
                now["turns"] += 1
            now["codes"].append(te.code(role, fault))
            for name, value in (("keys", key), ("roles", role), ("texts", text)):
                now[name].append(value)
            chars += len(text)
    if done:
        yield pa.RecordBatch.from_pylist(done, _BLOCK)


def _plans(blocks: DataFrame) -> DataFrame:
    """For blocks of conversations that have several: ``repeats``, places of turns seen in
    earlier blocks, ``after``, the costs at the block's end, and ``state``, where it begins."""
    several = blocks.groupBy(F.col("conv_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1")
    parts = blocks.select("conv_id", "block", "codes", "keys").join(broadcast_if_small(several), F.col("conv_id").eqNullSafe(F.col("id")))
    parts = staged(parts.select("conv_id", "block", "codes", "keys"), "conversation-parts")
    turns = parts.select("conv_id", "block", F.posexplode("keys").alias("at", "key"))
    first = turns.groupBy(F.col("conv_id").alias("id"), F.col("key").alias("known")).agg(F.min("block").alias("first"), F.max("block").alias("last"))
    again = turns.join(first.where("first < last"), F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("known")) & (F.col("block") > F.col("first")))
    parts = parts.drop("keys").join(again.groupBy("block").agg(F.collect_list("at").alias("repeats")), "block", "left")

    def tables(batch: dict) -> dict:
        found = [te.through(_marked(c, r)) for c, r in zip(batch["codes"], batch["repeats"])]
        return batch | {"table": [[cost for costs in table for cost in costs] for table in found]}

    def after(batch: dict) -> dict:
        found = []
        for table in batch["tables"]:
            found.append(te.checkpoints([[tuple(t["table"][k : k + 4]) for k in range(0, 16, 4)] for t in table]))
        return {"blocks": [[t["block"] for t in table] for table in batch["tables"]], "found": found}

    def exits(batch: dict) -> dict:
        rows = zip(batch["codes"], batch["repeats"], batch["after"])
        return batch | {"exits": [[te.edits(_marked(c, r), state, tuple(a), False)[1] for state in range(4)] for c, r, a in rows]}

    def states(batch: dict) -> dict:
        found = []
        for table in batch["tables"]:
            reached = [te.START]
            for t in table[:-1]:
                reached.append(t["exits"][reached[-1]])
            found.append([[state] for state in reached])
        return {"blocks": [[t["block"] for t in table] for table in batch["tables"]], "found": found}

    def along(rows: DataFrame, column: str, step, name: str) -> DataFrame:
        """Apply ``step`` to the small tables of each conversation's blocks in order."""
        tables = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", column))).alias("tables")).select("tables")
        schema = pa.schema([("blocks", pa.list_(_LONG)), ("found", pa.list_(pa.list_(_LONG)))])
        found = map_batches(tables, step, schema).select(F.explode(F.arrays_zip("blocks", "found")).alias("row"))
        return found.select(F.col("row.blocks").alias("block"), F.col("row.found").alias(name))

    fields = [("conv_id", _LONG), ("block", _LONG), ("codes", pa.binary()), ("repeats", pa.list_(_LONG))]
    parts = staged(map_batches(parts, tables, pa.schema([*fields, ("table", pa.list_(_LONG))])), "conversation-costs")
    parts = parts.drop("table").join(along(parts, "table", after, "after"), "block")
    fields.append(("after", pa.list_(_LONG)))
    parts = staged(map_batches(parts, exits, pa.schema([*fields, ("exits", pa.list_(_LONG))])), "conversation-exits")
    last = parts.groupBy("conv_id").agg(F.max("block").alias("block")).select("block", F.lit(True).alias("last"))
    found = parts.join(along(parts, "exits", states, "state"), "block").join(last, "block", "left")
    return found.select("block", "repeats", "after", F.col("state")[0].alias("state"), F.coalesce("last", F.lit(False)).alias("last"))


def _marked(codes: bytes, repeats: list[int] | None) -> bytes:
    """``codes`` with the turns at ``repeats`` as duplicates, unless they are blank."""
    if not repeats:
        return codes
    marked = bytearray(codes)
    for at in repeats:
        if marked[at] // 4 != te.BLANK:
            marked[at] = marked[at] % 4 + 4 * te.DUPLICATE
    return bytes(marked)


def _edit(batch: dict) -> dict:
    out = {name: [] for name in ("codes", "audit", "roles", "texts")}
    for codes, repeats, after, state, last, roles, texts in zip(*(batch[c] for c in ("codes", "repeats", "after", "state", "last", "roles", "texts"))):
        codes, state = _marked(codes, repeats), state or te.START
        audit, _ = te.edits(codes, state, tuple(after) if after else te.END, last is not False)
        for name, value in zip(out, (codes, audit, *te.apply(audit, state, roles, texts))):
            out[name].append(value)
    return batch | out


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now["conv_id"]:
                if now:
                    done.append(_finished(now))
                now = {"conv_id": row["conv_id"], "counts": [0] * 4, "illegal": 0, "cost": 0, "audit": [], "hash": sha256(), "turns": 0, "role": None}
            _add(now, row)
        if done:
            yield pa.RecordBatch.from_pylist(done, _REPORT)
            done = []
    if now:
        yield pa.RecordBatch.from_pylist([_finished(now)], _REPORT)


def _add(now: dict, row: dict) -> None:
    """Add the next block of a conversation to its report."""
    kept = iter(row["audit"].replace("I", ""))
    for turn in row["codes"]:
        fault, role = divmod(turn, 4)
        now["counts"][fault] += 1
        if now["role"] is not None and (now["role"], role) not in ((0, 1), (1, 2), (2, 1)):
            now["illegal"] += 1
        now["role"] = role
        if next(kept) != "D" and fault == te.TRUNCATED:
            now["cost"] += te.UNFINISHED
    now["cost"] += te.DELETE * row["audit"].count("D") + te.ROLE * row["audit"].count("R") + te.INSERT * row["audit"].count("I")
    if row["roles"]:
        said = "\n".join(f"{role}:{text}" for role, text in zip(row["roles"], row["texts"]))
        now["hash"].update((("\n" if now.get("begun") else "") + said).encode())
        now["begun"] = True
    now["audit"].append(row["audit"])
    if row["turns"]:
        now["turns"] += row["turns"] - (row["first_turn"] == now.get("last"))
        now.setdefault("first", row["first_turn"])
        now["last"] = row["last_turn"]


def _finished(now: dict) -> dict:
    _, truncated, duplicate, blank = now["counts"]
    gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
    return {
        "conv_id": now["conv_id"], "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": now["illegal"],
        "cost": now["cost"], "audit": "".join(now["audit"]), "repaired_sha256": now["hash"].hexdigest(),
    }
