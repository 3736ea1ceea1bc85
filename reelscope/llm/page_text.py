"""The main text of web pages, told from the pages' template by comparing pages of a host.

The pages of one host share a template. Each page's tree of text blocks is aligned with a
few reference pages of its host by simple tree matching. A block whose text stays the same
on nearly all pages belongs to the template; blocks that vary are the slots that hold the
content. Menus, adverts and other parts that their markup names are left out beforehand
(see ``page_tree``), also on hosts with too few pages to compare.

Every page of a host votes on its references' blocks, in whatever task it lies, and votes
are summed before they are shuffled, so a host may hold any share of all pages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, staged
from .page_tree import grow, match, read_page
from .words import map_batches

# References per host. Pages with more blocks than LONG_PAGE serve only where no other can.
REFERENCES = 3
LONG_PAGE = 200

# A template needs this many different pages, and blocks with equal text on this share of them.
LEAST_PAGES = 8
LEAST_SHARE = 0.8

_BLOCKS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("depths", pa.list_(pa.int32())), ("tags", pa.list_(pa.string())),
    ("texts", pa.list_(pa.string())),
])
_VOTES = pa.schema([("host", pa.string()), ("reference", pa.int32()), ("key", pa.int64()), ("votes", pa.int64())])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``main_texts`` of the table ``pages``, with the length of each text in ``n_chars``."""
    found = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page with ``page_id``, ``url`` and ``text``: the blocks of the article in
    page order, joined by newlines, white space within each turned into single spaces.

    Null or empty html gives an empty text. Pages without a url count as one host, repeated
    rows are returned as often as they come, and other columns are ignored.
    """
    wanted = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    blocks = staged(page_blocks(wanted), "page-blocks", "zstd")
    fixed = template_texts(blocks).groupBy("host").agg(F.collect_set("key").alias("fixed"))
    texts = F.filter("texts", lambda t: t.isNotNull() & ~F.coalesce(F.array_contains("fixed", F.xxhash64(t)), F.lit(False)))
    return blocks.join(broadcast_if_small(staged(fixed, "page-templates")), "host", "left").select(
        "page_id", "url", F.concat_ws("\n", texts).alias("text")
    )


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and the blocks of each page."""

    def rows(batch: dict) -> dict:
        read = [read_page(html or "") for html in batch["html"]]
        depths, tags, texts = map(list, zip(*read)) if read else ([], [], [])
        return {"page_id": batch["page_id"], "url": batch["url"], "depths": depths, "tags": tags, "texts": texts}

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:/?#]+://([^/?#]*)", 1))
    return map_batches(pages.withColumn("page_id", F.col("page_id").cast("long")), rows, _BLOCKS).withColumn("host", host)


def template_texts(blocks: DataFrame) -> DataFrame:
    """``host`` and ``key`` (hash of the text) of the blocks that belong to a host's template.

    Pages with equal blocks count once. Where the common blocks hold more than half of an
    average page, the host's pages are copies of each other and have no template.
    """
    keys = F.transform("texts", lambda t: F.when(t.isNotNull(), F.xxhash64(t)))
    sizes = F.transform("texts", F.length)
    trees = blocks.select("host", "depths", "tags", keys.alias("keys"), sizes.alias("sizes")).withColumn("page", F.xxhash64("keys"))
    trees = staged(trees.dropDuplicates(["host", "page"]), "page-trees")
    chars = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + F.coalesce(n, F.lit(0)))
    hosts = trees.groupBy("host").agg(F.count("*").alias("pages"), F.avg(chars).alias("chars")).where(F.col("pages") >= LEAST_PAGES)
    candidate = F.struct(F.size("keys") > LONG_PAGE, "page", "depths", "tags", "keys", "sizes")
    references = (
        trees.groupBy("host", F.pmod("page", F.lit(REFERENCES)).alias("slot")).agg(F.min(candidate).alias("tree"))
        .groupBy("host").agg(F.collect_list("tree").alias("references")).join(hosts, "host")
    )
    references = staged(references, "page-references")
    compared = trees.join(broadcast_if_small(references.select("host", "references")), "host")
    votes = map_batches(compared.select("host", "page", "depths", "tags", "keys", "references"), _votes, _VOTES)
    equal = votes.groupBy("host", "reference", "key").agg(F.sum("votes").alias("votes")).groupBy("host", "key").agg(F.max("votes").alias("votes"))
    texts = references.select("host", "pages", "chars", F.explode("references").alias("tree")).select(
        "host", "pages", "chars", F.explode(F.arrays_zip("tree.keys", "tree.sizes")).alias("block")
    )
    texts = texts.select("host", "pages", "chars", F.col("block.keys").alias("key"), F.col("block.sizes").alias("size")).distinct()
    # A reference does not vote on itself.
    common = texts.join(equal, ["host", "key"]).where(F.col("votes") >= LEAST_SHARE * (F.col("pages") - 1))
    rare = common.groupBy("host").agg((F.sum("size") * 2 <= F.first("chars")).alias("template")).where("template")
    return common.join(rare, "host", "semi").select("host", "key")


def _votes(batch: dict) -> dict:
    """Per reference and text, how many pages of the batch have the text in the same place."""
    found: dict[tuple, int] = {}
    grown: dict[tuple, list] = {}
    for host, page, depths, tags, keys, references in zip(*(batch[c] for c in ("host", "page", "depths", "tags", "keys", "references"))):
        tree = grow(depths, tags, keys)
        for i, other in enumerate(references):
            if other["page"] == page:
                continue
            if (host, i) not in grown:
                grown[host, i] = grow(other["depths"], other["tags"], other["keys"])
            for key in set(match(tree, grown[host, i])[1]):
                found[host, i, key] = found.get((host, i, key), 0) + 1
    hosts, numbers, keys = map(list, zip(*found)) if found else ([], [], [])
    return {"host": hosts, "reference": numbers, "key": keys, "votes": list(found.values())}
