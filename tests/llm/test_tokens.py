"""Token files, packing and chat formats: exact round trips against direct encoding."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from reelscope.llm.chat import escape, parse, render, unescape
from reelscope.llm.words import map_batches

ROWS = [
    (7, "Hello, wordy world!! It's 42."), (3, None), (5, ""), (5, "same id, other text"), (9, "ñandú İstanbul \U0001f600 tab\there\r\nline"),
    (11, "repeat " * 3000), (12, "<|end|> [UNK] a...b"), (None, "no id"), (13, " lead and trail "),
]


# Made-up turns that quote the template's own marks.
QUOTES = ["<|end|>", "<\\|text|>", "a <\\\\|turn|> b", "<", "|>", "", "\\", "<|", "plain\nlines", "ñ\U0001f600 é"]


def test_escapes_are_undone_and_hide_marks():
    for text in QUOTES:
        assert unescape(escape(text)) == text
        assert not re.search(r"<\|", escape(text))
    turns = [("user", t) for t in QUOTES]
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == QUOTES


def test_large_batches_are_handed_over_in_small_pieces(spark):
    lengths = [10] * 500 + [5000] + [10] * 499
    texts = spark.range(0, 1000, 1, 1).selectExpr("id", "repeat('x', if(id = 500, 5000, 10)) as text")

    def sizes(batch: dict) -> dict:
        return batch | {"rows": [len(batch["id"])] * len(batch["id"]), "length": [len(text) for text in batch["text"]]}

    schema = pa.schema([("id", pa.int64()), ("rows", pa.int64()), ("length", pa.int64())])
    found = map_batches(texts, sizes, schema, 2000).collect()
    assert [row["id"] for row in found] == list(range(1000))
    assert [row["length"] for row in found] == lengths
    assert found[500]["rows"] == 1
    assert max(row["rows"] for row in found) <= 2000 // 10
