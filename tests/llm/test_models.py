"""Trained models: brute-force sums over small cases, and accuracy on held-out labels."""

import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from helpers import scale_dir
from reelscope.llm.decision_list import learn_rules
from reelscope.llm.lattice import WORD_START, Lattice
from reelscope.llm.likelihood import _distinct_words
from reelscope.llm.quality_classifier import LEAST_WORDS, document_scores, score_quality
from reelscope.llm.quality_rules import judge_documents
from reelscope.llm.suffix_automaton import SuffixAutomaton
from reelscope.llm.weak_labels import LabelModel


def test_lattice_sums_over_all_segmentations():
    pieces = [WORD_START, WORD_START + "a", "a", "b", "ab", "ba", "aba"]
    weights = np.log(np.array([5, 3, 4, 2, 3, 1, 1, 0.1]) / 19.1)

    def brute(text):
        if not text:
            return 1.0
        total = sum(math.exp(weights[k]) * brute(text[len(p) :]) for k, p in enumerate(pieces) if text.startswith(p))
        return total if text[0] in pieces else total + math.exp(weights[-1]) * brute(text[1:])

    words = ["", "a", "ab", "abab", "xa", "bab" * 5]
    found = Lattice(pieces, weights).log_probability(words)
    assert np.allclose(found, [math.log(brute(WORD_START + w)) for w in words])


def test_distinct_words_of_a_slice():
    texts = pa.array([None, "Éa b", " B\tÉA\x0b", "", "ü Ü c"]).slice(1)
    words, numbers, owners = _distinct_words(texts)
    assert [words.to_pylist()[k] for k in numbers] == ["Éa", "b", "b", "Éa", "ü", "Ü", "c"]
    assert owners.tolist() == [0, 0, 1, 1, 3, 3, 3]


def test_matching_statistics_against_all_substrings():
    draw = random.Random(3)
    for _ in range(60):
        known = [[draw.randrange(3) for _ in range(draw.randrange(1, 9))] for _ in range(3)]
        text = [draw.randrange(4) for _ in range(30)]
        runs = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
        inside = [(i, j) for i in range(30) for j in range(i + 2, 31) if tuple(text[i:j]) in runs]
        wanted = [(i, j) for i, j in inside if not any((a, b) != (i, j) and a <= i and j <= b for a, b in inside)]
        found = SuffixAutomaton(known).longest_matches(text, 2)
        assert [(i, j) for i, j, _, _ in found] == wanted
        for i, j, number, there in found:
            assert known[number][there : there + j - i] == text[i:j]


def test_learned_rules_find_a_hidden_region():
    draw = np.random.default_rng(1)
    values = {"a": draw.random(4000), "b": draw.random(4000)}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.4)
    rules = learn_rules(values, bad)
    hit = np.zeros(4000, bool)
    for rule in rules:
        hit |= np.logical_and.reduce([(values[c.feature] > c.threshold) == c.above for c in rule])
    assert (hit == bad).mean() > 0.98
    assert learn_rules(values, np.zeros(4000, bool)) == []


def test_label_model_finds_rows_that_are_bad_in_different_ways():
    draw = np.random.default_rng(2)
    kind = draw.choice(5, 50_000, p=[0.8, 0.05, 0.05, 0.05, 0.05])  # 0 is good
    seen = np.arange(1, 5) == kind[:, None]  # each labeller sees one kind, and errs
    votes = np.where(seen == (draw.random((len(kind), 4)) < 0.97), -1, 1)
    votes[draw.random(votes.shape) < 0.05] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel(patterns, counts.astype(float))
    good = kind == 0
    assert ((model.good(votes) > 0.5) == good).mean() > max(0.87, ((votes.sum(axis=1) > 0) == good).mean())


@pytest.mark.parametrize("judge", ["rules", "classifier"])
def test_quality_verdicts_agree_with_labels(spark, judge):
    """Labels come from the same tables; the rules learn from those with even ids only."""
    documents, labels = (spark.read.parquet(os.path.join(scale_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    if judge == "rules":
        found = judge_documents(documents, labels.where("doc_id % 2 = 0")).select("doc_id", "kept")
    else:
        found = score_quality(documents).selectExpr("doc_id", "score >= 0.5 as kept")
    rows = found.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.95
    assert np.mean(bad) < 0.3


def test_short_texts_are_judged_too(spark):
    folder = scale_dir("sf0.1")
    short = document_scores(spark, folder).where(f"n_words < {LEAST_WORDS}")
    rows = short.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.5
