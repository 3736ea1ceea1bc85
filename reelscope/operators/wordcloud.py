"""The tables behind the notebook's word clouds: word frequencies with case and
simple plurals folded, and two-word collocations scored by Dunning's
log-likelihood ratio (G^2).

Words are cut per value (one catalog cell), counted with grouped aggregates and
folded with joins between the count tables, so the work is a few shuffles of
distinct words, whatever the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import top_k

# A word starts with a letter, digit or underscore and continues with those or
# apostrophes; a trailing "'s" is cut.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def words_of(col: str):
    """Array of the words of ``col``: trailing 's cut, digit-only words removed."""
    raw = F.regexp_extract_all(F.coalesce(F.col(col), F.lit("")), F.lit(f"({WORD_PATTERN})"), 1)
    cut = F.transform(raw, lambda w: F.regexp_replace(w, "'[sS]$", ""))
    return F.filter(cut, lambda w: (w != "") & ~w.rlike(r"^\p{Nd}+$"))


def _not_stop(w, stop):
    return ~F.lower(w).isin(*stop) if stop else F.lit(True)


def _fold_map(keys: DataFrame, key: str = "key") -> DataFrame:
    """(key, folded): a key ending in 's' but not 'ss' folds onto the key without
    that 's' when that key exists; every other key folds onto itself."""
    singular = F.when(
        F.col(key).endswith("s") & ~F.col(key).endswith("ss"), F.expr(f"substring({key}, 1, length({key}) - 1)")
    )
    cand = keys.select(F.col(key).alias("key"), singular.alias("_single"))
    present = keys.select(F.col(key).alias("_single"), F.lit(True).alias("_has"))
    return cand.join(present, "_single", "left").select(
        "key", F.when(F.col("_has"), F.col("_single")).otherwise(F.col("key")).alias("folded")
    )


def _unigram_groups(words: DataFrame) -> DataFrame:
    """(key, word, count): the folded key, the most frequent spelling among all that fold
    onto it (ties smallest) and their count."""
    spellings = words.groupBy(F.lower("w").alias("key"), F.col("w")).agg(F.count(F.lit(1)).alias("n"))
    fold = _fold_map(spellings.select("key").distinct())
    return spellings.join(fold, "key").groupBy(F.col("folded").alias("key")).agg(
        F.min_by("w", F.struct((-F.col("n")).alias("m"), F.col("w").alias("v"))).alias("word"),
        F.sum("n").alias("count"),
    )


def word_frequencies(complete: DataFrame, col: str, stop=(), k: int = 200) -> DataFrame:
    """The ``k`` commonest folded words of ``col`` with weights against the top one."""
    stop = sorted({s.lower() for s in stop})
    words = complete.select(F.explode(words_of(col)).alias("w")).where(_not_stop(F.col("w"), stop))
    groups = _unigram_groups(words)
    top = top_k(groups, [F.col("count").desc(), F.col("word").asc()], k)
    best = top.agg(F.max("count").alias("_top"))
    return top.crossJoin(F.broadcast(best)).select(
        "word", "count", (F.col("count") / F.col("_top")).alias("weight"), F.col("rank").cast("int")
    )


def word_collocations(complete: DataFrame, col: str, stop=(), threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs (neither a stop word) whose G^2 score exceeds ``threshold``."""
    stop = sorted({s.lower() for s in stop})
    ws = complete.select(words_of(col).alias("ws"))
    words = ws.select(F.explode("ws").alias("w")).where(_not_stop(F.col("w"), stop))
    n_words = words.agg(F.count(F.lit(1)).alias("n"))
    groups = _unigram_groups(words)
    unigram_fold = _fold_map(words.select(F.lower("w").alias("key")).distinct())

    pairs = ws.select(
        F.explode(F.arrays_zip(F.slice("ws", 1, F.greatest(F.size("ws") - 1, F.lit(0))),
                               F.slice("ws", 2, F.greatest(F.size("ws") - 1, F.lit(0))))).alias("p")
    ).select(F.col("p")["0"].alias("w1"), F.col("p")["1"].alias("w2"))
    pairs = pairs.where(_not_stop(F.col("w1"), stop) & _not_stop(F.col("w2"), stop))
    pair_counts = pairs.groupBy(F.lower("w1").alias("l1"), F.lower("w2").alias("l2")).agg(F.count(F.lit(1)).alias("n"))
    folded_pairs = (
        pair_counts.join(unigram_fold.select(F.col("key").alias("l1"), F.col("folded").alias("f1")), "l1")
        .join(unigram_fold.select(F.col("key").alias("l2"), F.col("folded").alias("f2")), "l2")
        .groupBy("f1", "f2").agg(F.sum("n").alias("c12"))
    )
    scored = (
        folded_pairs.join(groups.select(F.col("key").alias("f1"), F.col("word").alias("first"), F.col("count").alias("c1")), "f1")
        .join(groups.select(F.col("key").alias("f2"), F.col("word").alias("second"), F.col("count").alias("c2")), "f2")
        .crossJoin(F.broadcast(n_words))
    )
    n, c1, c2, c12 = (F.col(x).cast("double") for x in ("n", "c1", "c2", "c12"))
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    terms = [F.when(k > 0, k * F.log(k * n / (r * c))).otherwise(F.lit(0.0)) for k, r, c in cells]
    g2 = 2 * (terms[0] + terms[1] + terms[2] + terms[3])
    score = F.when((F.col("c1") >= F.col("n")) | (F.col("c2") >= F.col("n")), F.lit(0.0)).otherwise(g2)
    return scored.select("first", "second", F.col("c12").cast("long").alias("pair_count"), score.alias("score")).where(
        F.col("score") > threshold
    )
