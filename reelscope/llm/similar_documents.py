"""Joins documents whose sets of word n-grams are similar (Jaccard), into classes.

1. Every text becomes a set of 64-bit n-gram hashes. Equal sets form one class at once,
   found by their digest, and only one document of each class goes on.
2. The set is hashed into groups, a few n-grams each. Two sets that differ in at most
   d members agree in all but d groups, so each document shows its d + 1 best filled
   groups and documents that could be linked meet in at least one (``signatures``).
3. Documents that meet, directly or through others, are indexed together as count
   vectors in an R-tree, which drops pairs by the sum of smaller counts; surviving pairs
   are compared exactly (``count_tree``). A large gathering is cut into tiles, and each
   pair of tiles is a task of its own.
4. Links join documents into classes named by their smallest id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.staging import broadcast_if_small, staged
from .count_tree import linked
from .words import WordHashes, map_batches, text_bytes

# A tile holds about this many n-grams and documents; a task joins two tiles.
TILE_GRAMS = 1_000_000
TILE_DOCUMENTS = 3_000
# Most bytes of text whose n-grams a task holds at once.
BATCH_BYTES = 32 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_hashes = WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def gram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``n`` words; a shorter text is one
    run, a text without words none. Words end at ASCII white space; A-Z are lower-cased."""
    words = _hashes.of(text.lower().split())
    if not len(words):
        return words
    length = min(n, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = _mixed(runs * _MIX + words[k : len(words) - length + 1 + k])
    return np.unique(runs)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the groups a set shows, so that any two different sets of the wanted
    similarity have one in common.

    With p per cent, a set of n members and one linked with it differ in at most
    d = n * (100 - p) / p members. Both are hashed into the same number of groups, more
    than d, and so agree in all groups but d. Each shows its d + 1 fullest groups, ties
    included: it hides too few to hide every group they agree in, and full groups are
    seldom equal by chance. The number of groups depends on the size class (powers of
    two); a set whose partners may lie in the next class shows groups for both.
    """
    n = len(grams)
    differ = n * (100 - percent) // percent
    if not differ:
        return grams[:0]
    found = []
    for level in {n.bit_length(), (n * 100 // percent).bit_length()}:
        groups = ((1 << level) * (100 - percent) // percent + 1) * 5 // 4 + 1
        own = (grams % np.uint64(groups)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        count = np.bincount(own, minlength=groups)
        filled = np.flatnonzero(count)
        content = np.zeros(groups, np.uint64)
        starts = np.concatenate(([0], np.cumsum(count[filled])[:-1]))
        content[filled] = np.add.reduceat(_mixed(grams[order]), starts)
        least = np.partition(count, groups - differ - 1)[groups - differ - 1]
        shown = np.flatnonzero(count >= least)
        found.append(_mixed(_mixed(content[shown] + np.uint64(level)) + shown.astype(np.uint64)))
    return np.concatenate(found)


_FEATURES = pa.schema([
    ("id", pa.int64()), ("text_key", pa.int64()), ("n_grams", pa.int64()), ("digest", pa.binary()), ("node", pa.int64()),
    ("shown", pa.list_(pa.int64())), ("met", pa.list_(pa.int64())),
])


def _first_holders(shown: list[np.ndarray]) -> tuple[pa.ListArray, list[list[int]]]:
    """Leave each group to the first row that shows it: per row the groups left to it, and the
    rows that others of its groups were left to. A batch shows millions of groups, so they stay
    in arrays, of which an eighth is sorted at a time."""
    row = np.repeat(np.arange(len(shown), dtype=np.int32), [len(groups) for groups in shown])
    groups = np.concatenate([*shown, np.empty(0, np.int64)])
    holder = np.empty_like(row)
    for part in range(8):
        at = np.flatnonzero((groups & 7) == part)
        _, first, number = np.unique(groups[at], return_index=True, return_inverse=True)
        holder[at] = row[at[first]][number]
    own = holder == row
    ends = np.cumsum(np.bincount(row[own], minlength=len(shown)))
    met: list[list[int]] = [[] for _ in shown]
    for pair in np.unique(row[~own].astype(np.int64) * len(shown) + holder[~own]).tolist():
        met[pair // len(shown)].append(pair % len(shown))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(groups[own])), met


def _features(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its set's size and digest, the groups it shows, and the documents it
    meets within its own batch: a group that a batch shows often leaves it once."""

    def rows(batch: dict) -> dict:
        sizes, digests, nodes, shown = [], [], [], []
        seen: set[int | None] = {None}
        for text in batch["text"]:
            grams = gram_set(text, n)
            digest = xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None
            node = int.from_bytes(digest[:8], "little", signed=True) if digest else None
            # A copy of a set in the same batch has nothing to add.
            shown.append((grams[:0] if node in seen else signatures(grams, percent)).view(np.int64))
            seen.add(node)
            for column, value in zip((sizes, digests, nodes), (len(grams), digest, node)):
                column.append(value)
        own, met = _first_holders(shown)
        return {
            "id": batch["id"], "text_key": batch["text_key"], "n_grams": sizes, "digest": digests, "node": nodes,
            "shown": own, "met": [[nodes[k] for k in rows] for rows in met],
        }

    return map_batches(documents, rows, _FEATURES, BATCH_BYTES)


def _gatherings(features: DataFrame) -> DataFrame:
    """Sets that meet in a group, directly or through others: (node, gathering)."""
    # Groups are the largest table here by far: they are shuffled once, and a window finds the
    # first holder of each where they lie. A batch shows a group once, so no window is long.
    groups = features.select("node", F.explode("shown").alias("group"))
    first = F.min("node").over(Window.partitionBy("group"))
    meets = groups.withColumn("a", first).where("a <> node").select("a", F.col("node").alias("b"))
    # A text copied into many batches is met in each: the others list it, not it all others.
    local = features.select(F.explode("met").alias("a"), F.col("node").alias("b"))
    # A set meets others in many groups, mostly the same few: linking those to the smallest of
    # them, and the set to that one alone, leaves about one edge for each set.
    met = meets.unionByName(local).groupBy("b").agg(F.collect_set("a").alias("met"))
    met = met.select(F.array_min("met").alias("a"), F.explode(F.array_union("met", F.array("b"))).alias("b"))
    return connected_components(met.where("a <> b")).withColumnRenamed("component", "gathering")


def _tiles(members: DataFrame) -> DataFrame:
    """Deal gatherings to tasks: small ones share a bin, a large one is cut into tiles and
    each document goes to every pair of tiles that holds its own."""
    sums = members.groupBy("gathering").agg(
        F.greatest(F.ceil(F.sum("n_grams") / TILE_GRAMS), F.ceil(F.count("*") / TILE_DOCUMENTS)).cast("int").alias("cuts"),
        F.sum("n_grams").alias("grams"),
    )
    total = sums.where("cuts = 1").agg(F.sum("grams")).first()[0] or 0
    bins = int(total // (TILE_GRAMS // 4)) + 1
    dealt = members.join(sums, "gathering").withColumn("own", F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    return dealt.withColumn("other", other).select(
        "id", "digest",
        F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("gathering"), F.lit(bins))).otherwise(F.col("gathering")).alias("place"),
        (F.col("cuts") > 1).alias("large"),
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
    )


_SETS = pa.schema([
    ("id", pa.int64()), ("place", pa.int64()), ("large", pa.bool_()), ("i", pa.int32()), ("j", pa.int32()), ("grams", pa.binary())
])


def _links(documents: DataFrame, tiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Verified links (a, b) that connect the documents of each pair of tiles."""

    def sets(batch: dict) -> dict:
        keep = []
        for k, (text, digest) in enumerate(zip(batch["text"], batch["digest"])):
            grams = gram_set(text, n).tobytes()
            if xxhash.xxh3_128_digest(grams) == digest:  # not so for another row with the same id
                keep.append((k, grams))
        return {name: [batch[name][k] for k, _ in keep] for name in _SETS.names[:-1]} | {"grams": [g for _, g in keep]}

    def join(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["id"].to_numpy()
        pairs = linked([np.frombuffer(g, np.uint64) for g in tile["grams"]], percent)
        return pd.DataFrame([(ids[x], ids[y]) for x, y in pairs], columns=["a", "b"], dtype="int64")

    found = map_batches(documents.join(broadcast_if_small(tiles), "id"), sets, _SETS, BATCH_BYTES // 4)
    return found.groupBy("place", "large", "i", "j").applyInPandas(join, "a long, b long")


def similar_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4, percent: int = 85
) -> DataFrame:
    """Classes of documents linked by ``100 * |A & B| >= percent * |A | B|`` over their sets
    of word ``n``-grams.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id``, the
    smallest id reachable through links, and ``text_key``, a hash of the text. A null text, one without words and a row with
    a null id are linked with nothing: their component is their own id. Rows that repeat an
    id count as one document wherever their texts are equal. Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    features = staged(_features(texts.withColumn("text_key", F.xxhash64("text")), n, percent), "gram-sets")
    classes = staged(
        features.where("digest is not null and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_grams").alias("n_grams"), F.first("node").alias("node")),
        "gram-classes",
    )
    # Rows without an id may be the ones that show a group for their batch, so they count here.
    gatherings = _gatherings(features)
    tiles = staged(_tiles(classes.join(gatherings, "node")), "gram-tiles")
    links = connected_components(_links(texts, tiles, n, percent))
    named = classes.drop("node").join(links.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component_id"))
    return features.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        "text_key",
    )


def one_of_each(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """``documents`` with one of each class of similar ones, that with the smallest id.

    Rows equal in id and text stay once. Texts without words and rows with a null id are
    similar to nothing and all stay.
    """
    classes = staged(similar_documents(documents, id_col, text_col, n, percent), "document-classes")
    named = classes.select(F.col(id_col).alias("id"), "text_key", "component_id", "n_shingles")

    def same(rows: DataFrame):
        return (documents[id_col].cast("long") == rows["id"]) & (F.xxhash64(text_bytes(documents[text_col])) == rows["text_key"])

    copies = staged(named.where("component_id <> id").select("id", "text_key").distinct(), "document-copies")
    repeats = named.where("component_id = id and n_shingles > 0").groupBy("id", "text_key").count().where("count > 1")
    repeats = staged(repeats, "repeated-rows")
    kept = documents.join(broadcast_if_small(copies), same(copies), "left_anti")
    once = kept.join(broadcast_if_small(repeats), same(repeats), "left_anti")
    again = kept.join(broadcast_if_small(repeats), same(repeats), "left_semi")
    return once.unionByName(again.dropDuplicates([id_col, text_col]))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of similar documents it belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
