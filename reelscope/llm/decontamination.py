"""Finds benchmark passages in training documents by winnowing, with column expressions only.

Every run of ``WINDOW`` consecutive words is represented by the smallest hash of the
``GRAM``-word runs inside it. Neighbouring windows mostly share that hash, so a text keeps
about one fingerprint for four words, yet equal windows always have equal fingerprints:
joining the fingerprints of documents and benchmark misses no shared window. Documents
with a common fingerprint are then compared window by window, and the hits extended over
all words that any shared window covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, staged

WINDOW = 10
GRAM = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that are neither digits nor lower-case letters.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone. ``lower`` does the same to a text of ASCII only, and faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def word_array(text: Column) -> Column:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _GAPS), "")


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(left: Column, right: Column, shift: int, combine) -> Column:
    """An array whose element i combines ``left[i]`` with ``right[i + shift]``."""
    size = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, 1, size), F.slice(right, 1 + shift, size), combine)


def _hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _runs(hashes: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, from the words' hashes: halves are joined."""
    if length == 1:
        return hashes
    half = length // 2
    if length % 2:
        return _once(_runs(hashes, length - 1), lambda r: _joined(r, hashes, length - 1, _hash))
    return _once(_runs(hashes, half), lambda r: _joined(r, r, half, _hash))


def _least(values: Column, window: int) -> Column:
    """The smallest of every ``window`` neighbouring values, by overlapping halves."""
    if window == 1:
        return values
    half = (window + 1) // 2
    return _once(_least(values, half), lambda r: _joined(r, r, window - half, lambda a, b: F.least(a, b)))


def _fingerprints(hashes: Column) -> Column:
    """For every window the smallest hash of its ``GRAM``-word runs, each value once."""
    return F.array_distinct(_least(_runs(hashes, GRAM), WINDOW - GRAM + 1))


def _word_hashes(text: Column) -> Column:
    return F.transform(word_array(text), lambda w: F.xxhash64(w))


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Words of each document that stand inside a window of a benchmark item.

    A window is ``WINDOW`` consecutive words of an item; an item with fewer is one window.
    Returns per document its id, ``text_key`` (a hash of the text), ``n_words``, ``n_hit`` (words inside occurring windows),
    ``items`` (sorted ids, as text, of items with such windows) and ``contaminated``. Null
    and wordless texts have no words and no hits. Rows equal in id and text are returned
    once. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)).alias("words"))
    items = items.where("size(words) > 0 and item is not null")
    # At most WINDOW values: which short items there are decides what else is looked up.
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())

    def prints(hashes: Column) -> Column:
        return F.concat(_fingerprints(hashes), *(F.array_distinct(_runs(hashes, n)) for n in short))

    def windows(df: DataFrame, *keep: str) -> DataFrame:
        runs = F.array(*(F.struct(F.lit(n).alias("length"), _runs(F.col("words"), n).alias("runs")) for n in [*short, WINDOW]))
        return df.select(*keep, F.explode(runs).alias("r")).select(*keep, "r.length", F.posexplode("r.runs").alias("at", "run"))

    item_prints = staged(items.select(F.explode(prints(F.col("words"))).alias("print")).distinct(), "benchmark-prints")
    own_length = F.least(F.size("words"), F.lit(WINDOW))
    item_runs = staged(
        windows(items.withColumn("own", own_length), "item", "own").where("length = own").select("item", "length", "run").distinct(),
        "benchmark-windows",
    )

    key = [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key")]
    found = _once(_word_hashes(F.col(text_col)), lambda w: F.struct(F.size(w).alias("n_words"), prints(w).alias("prints")))
    marked = documents.select(*key, found.alias("f")).select("id", "text_key", "f.n_words", F.explode_outer("f.prints").alias("print"))
    marked = marked.join(broadcast_if_small(item_prints.withColumn("met", F.lit(True))), "print", "left")
    counted = staged(
        marked.groupBy("id", "text_key", "n_words").agg(F.coalesce(F.max("met"), F.lit(False)).alias("met")), "winnowed-documents"
    )

    met = staged(counted.where("met").select(F.col("id").alias("met_id"), F.col("text_key").alias("met_key")), "met-documents")
    same = F.col("id").eqNullSafe(F.col("met_id")) & (F.col("text_key") == F.col("met_key"))
    near = documents.select(*key, F.col(text_col).alias("text")).join(broadcast_if_small(met), same, "left_semi")
    hits = windows(near.select("id", "text_key", _word_hashes(F.col("text")).alias("words")), "id", "text_key")
    spans = hits.join(broadcast_if_small(item_runs), ["length", "run"]).groupBy("id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    hits = spans.select(F.col("id").alias("met_id"), F.col("text_key").alias("met_key"), covered.alias("hit"), "items")
    return counted.join(hits, same, "left").select(
        F.col("id").alias(id_col), "text_key", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark words and items found in it."""
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_hits(*tables).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
