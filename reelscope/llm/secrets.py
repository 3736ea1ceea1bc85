"""Finds credentials in documents and tells live ones from copied examples, with column
expressions only.

A key pasted from a manual turns up in the repositories of many owners; a leaked one stays
with its owner. Every found value is hashed and counted over the whole corpus by distinct
repositories and owners: values of few owners are ``live``, widely copied ones ``example``.
Long mixed-case strings without any telling context are looked at too, and count only if
the corpus shows them to belong to one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, staged

# What a value looks like, by kind, in the order in which equal starts are listed:
# the pattern, the group that holds the value, and the least length of the value.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "opaque": (r"[A-Za-z0-9+/_-]+", 0, 32),
}
# Cheap tests that a text without a span of the kind mostly fails.
_FIRST_LOOK = {
    "assign": r"(?i:word|wd|secret|token|key)[\x22']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "opaque": r"[A-Za-z0-9+/_-]{32}",
}
BASE_KINDS = ("assign", "access", "hex")

# Matches of one text that are placed together.
PLACED = 64

# A value seen with more owners than this is an example that people copy.
MOST_OWNERS = 3


def _spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, order, kind, end, value), in code points.

    The text between matches and the matches themselves alternate, so their lengths add up
    to every match's place. Matches are placed ``PLACED`` at a time, each lot from the sum of
    all lengths before it, as adding to one long array copies it each time.
    """
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("size"), values.alias("value")
    )
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")

    def add(a: Column, p: Column) -> Column:
        start = a["at"] + p["gap"]
        end = start + F.coalesce(p["size"], F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(list(KINDS).index(kind)).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), p["value"].alias("value")
        )
        spans = F.when(F.length(p["value"]) >= least, F.concat(a["spans"], F.array(span))).otherwise(a["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def place(parts: Column) -> Column:
        def lot(first: Column) -> Column:
            before = F.aggregate(F.slice(parts, 1, first), F.lit(0), lambda n, p: n + p["gap"] + p["size"])
            return F.aggregate(F.slice(parts, first + 1, PLACED), F.struct(before.alias("at"), empty.alias("spans")), add, lambda a: a["spans"])

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(PLACED)), lot))

    # A lambda's argument is computed once, however often it is used.
    placed = F.transform(F.array(parts), place)[0]
    if kind == "opaque":  # words and paths lack one of these
        placed = F.filter(placed, lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9].*[0-9]"))
    return F.when(text.rlike(_FIRST_LOOK[kind]), placed).otherwise(empty)


def secret_spans(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source", owner_col: str = "source",
    most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """Spans of credentials in each document that has any.

    Returns ``id``, ``text_key`` (a hash of the text) and ``spans``: an array of (start,
    order, kind, end, n_repos, n_owners, live) by start and kind, ends exclusive, in code
    points. A null text has none. Null repositories or owners count as one. Rows equal in
    id and text are returned once. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    each = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.explode(F.concat(*(_spans(text, kind) for kind in KINDS))).alias("s"),
    )
    spans = staged(
        each.select("id", "text_key", "repo", "owner", "s.start", "s.order", "s.kind", "s.end", F.sha2("s.value", 256).alias("value")),
        "secret-spans",
    )
    # One row per value, repository and owner first: a value that fills the corpus shrinks before it moves.
    places = spans.groupBy("value", "repo", "owner").agg(F.count("*").alias("n"))
    known = places.groupBy("value").agg(F.countDistinct("repo").alias("n_repos"), F.countDistinct("owner").alias("n_owners"))
    known = staged(known.withColumn("live", F.col("n_owners") <= most_owners), "secret-values")
    told = spans.join(broadcast_if_small(known), "value").where(F.col("kind").isin(*BASE_KINDS) | (F.col("n_owners") == 1))
    span = F.struct("start", "order", "kind", "end", "n_repos", "n_owners", "live")
    return told.groupBy("id", "text_key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every live span replaced by ``mark``; overlapping spans share one."""
    live = F.filter(spans, lambda s: s["live"])
    cut = F.aggregate(
        live, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["done"])
            .otherwise(F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("done"),
        ),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(live) > 0, cut).otherwise(text)


def without_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kinds) -> DataFrame:
    """``documents`` with every live secret in their texts replaced by a mark; ``kinds`` go to
    ``secret_spans``. Widely copied examples stay."""
    found = secret_spans(documents, id_col, text_col, **kinds)
    live = staged(found.where(F.exists("spans", lambda s: s["live"])), "live-secrets")
    same = documents[id_col].eqNullSafe(live["id"]) & (F.xxhash64(documents[text_col]) == live["text_key"])
    text = F.when(live["spans"].isNotNull(), redact(documents[text_col], live["spans"])).otherwise(documents[text_col])
    columns = [text.alias(c) if c == text_col else documents[c] for c in documents.columns]
    return documents.join(broadcast_if_small(live), same, "left").select(*columns)


def _is(kind: str):
    return lambda s: s["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the credentials found in it, by kind, and how many look live."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(documents).withColumnRenamed("id", "doc_id")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    count = {kind: F.size(F.filter(spans, _is(kind))).cast("long") for kind in BASE_KINDS}
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    return documents.select("doc_id", "text").join(found, same, "left").select(
        "doc_id", *(n.alias(f"n_{kind}") for kind, n in count.items()),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )
