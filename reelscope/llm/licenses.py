"""Finds license notices in documents.

Templates of common notices form one suffix automaton over their words. Each document's
words stream through it; long matches that follow the same template in order are chained,
and the share of the template that a chain covers is the score of its label. Notices of
different licenses share most of their words, so a chain must hold the license's name too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffix_automaton import SuffixAutomaton
from .words import alnum_words, map_batches, text_bytes

# Short phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How Creative Commons licenses spell the parts of their names.
_CC_PARTS = {
    "by": ["Attribution"], "nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share-Alike"],
    "nd": ["NoDerivatives", "NoDerivs", "No-Derivative-Works", "No-Derivatives"],
}
_CC_KINDS = ["by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"]

# One-line notices for source files name the license by a standard identifier.
_IDENTIFIERS = {
    "MIT": "mit", "Apache-2.0": "apache-2.0", "GPL-2.0": "gpl", "GPL-3.0": "gpl", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl",
    "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "Zlib": "zlib", "BSL-1.0": "bsl-1.0", "MPL-2.0": "mpl-2.0",
    "EPL-2.0": "epl-2.0", "Unlicense": "unlicense", "CC0-1.0": "cc0", **{f"CC-{kind.upper()}-4.0": f"cc-{kind}" for kind in _CC_KINDS},
}

# Notices as their licenses word them, with a label each. Words in brackets name the license:
# without them in one piece, the rest of the notice gives no label.
TEMPLATES = [
    ("mit", "Released under the [MIT License]."),
    ("mit", "Licensed under the [MIT License]."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
            "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Released under the [Apache License]."),
    ("apache", "Licensed under the [Apache License]."),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "Licensed under the [Apache License 2.0]"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the [GNU General Public License], version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public "
            "License] as published by the Free Software Foundation"),
    ("lgpl", "Licensed under the [GNU Lesser General Public License]"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the [GNU Lesser General "
             "Public License] as published by the Free Software Foundation"),
    ("agpl", "Licensed under the [GNU Affero General Public License]"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Affero General "
             "Public License] as published by the Free Software Foundation"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free Documentation "
             "License]"),
    ("bsd", "Licensed under the [BSD License]"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Licensed under the [ISC License]"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, [provided that the above copyright notice] and this permission notice appear in all copies"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    ("mpl-2.0", "Licensed under the [Mozilla Public License 2.0]"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0]"),
    ("epl-2.0", "Licensed under the [Eclipse Public License 2.0]"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to this work"),
    ("cc0", "Licensed under [CC0 1.0] Universal"),
    *((label, f"[SPDX-License-Identifier: {name}]") for name, label in _IDENTIFIERS.items()),
    *((f"cc-{kind}", f"Licensed under [CC {kind}] 4.0.") for kind in _CC_KINDS),
    *((f"cc-{kind}", f"Licensed under {article} [Creative Commons {' '.join(name)}] 4.0 International License")
      for kind in _CC_KINDS for name in product(*map(_CC_PARTS.get, kind.split("-"))) for article in ("a", "the")),
]

# A match of fewer words says nothing; a chain that covers less of its template gives no label.
LEAST_MATCH = 3
LEAST_COVER = 0.6
# Words that a chain may skip between two matches.
MOST_GAP = 8

_RESULT = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]))),
])


@dataclass
class Chain:
    """Matches that follow one template: their first word and end in the text, the end in the
    template, the number of words matched, and where the license's name stands."""

    start: int
    stop: int = 0
    there: int = 0
    covered: int = 0
    name: tuple[int, int] | None = None


class LicenseScanner:
    """Templates and phrases made ready to scan texts with."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.number: dict[bytes, int] = {}
        code = lambda text: [self.number.setdefault(w, len(self.number) + 1) for w in alnum_words(text.encode())]
        self.templates = [(label, code(text)) for label, text in templates]
        # Templates as strings with a character for each word, and where their names start and end.
        self.spelled = ["".join(map(chr, words)) for _, words in self.templates]
        before = [[len(alnum_words(part.encode())) for part in re.split(r"[\[\]]", text)] for _, text in templates]
        self.names = [(n[0], n[0] + n[1]) if len(n) == 3 else None for n in before]
        self.phrases = [(label, code(text)) for text, label in PHRASES.items()]
        self.automaton = SuffixAutomaton([words for _, words in self.templates])

    def scan(self, text: bytes) -> dict:
        words = alnum_words(text)
        codes = np.fromiter(map(self.number.get, words, [0] * len(words)), np.int64, len(words))
        base, starts = set(), []
        for label, phrase in self.phrases:
            at = np.flatnonzero(codes[: max(len(codes) - len(phrase) + 1, 0)] == phrase[0])
            for k, word in enumerate(phrase[1:], 1):
                at = at[codes[at + k] == word]
            if len(at):
                base.add(label)
                starts.append(at)
        places = np.concatenate(starts) if starts else codes[:0]
        spans = self._spans(codes)
        return {
            "n_words": len(words), "n_base": len(places), "first_word": int(places.min()) if len(places) else None,
            "last_word": int(places.max()) if len(places) else None, "base_labels": sorted(base),
            "labels": sorted(base | {s["label"] for s in spans}), "spans": spans,
        }

    def _spans(self, codes: np.ndarray) -> list[dict]:
        """Chained matches that cover enough of their template and hold its name. Where two
        templates claim the same words as their names, the one with more words matched stays."""
        # Only runs of template words can match: words that no template has reset the automaton.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0])).astype(np.int8)))
        chains: dict[int, Chain] = {}
        done = []
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < LEAST_MATCH:
                continue
            for start, stop, _, _ in self.automaton.longest_matches(codes[begin:end].tolist(), LEAST_MATCH):
                start, stop = start + begin, stop + begin
                run = "".join(map(chr, codes[start:stop].tolist()))
                for template, spelled in enumerate(self.spelled):
                    there = spelled.find(run)
                    if there < 0:
                        continue
                    chain = chains.get(template)
                    after = spelled.find(run, chain.there) if chain and 0 <= start - chain.stop <= MOST_GAP else -1
                    if after < 0:
                        done += [(template, chain)] if chain else []
                        chain = chains[template] = Chain(start)
                    else:
                        there = after
                    chain.stop, chain.there, chain.covered = stop, there + len(run), chain.covered + len(run)
                    name = self.names[template]
                    if name and there <= name[0] and name[1] <= there + len(run):
                        chain.name = start + name[0] - there, start + name[1] - there
        found = []
        for template, chain in [*done, *chains.items()]:
            label, words = self.templates[template]
            name = chain.name if self.names[template] else (chain.start, chain.stop)
            if name and chain.covered >= LEAST_COVER * len(words):
                span = {"label": label, "start": chain.start, "end": chain.stop, "cover": chain.covered / len(words)}
                found.append((chain.covered, span["cover"], name, span))
        kept = []
        for _, _, (start, stop), span in sorted(found, key=lambda f: f[:2], reverse=True):
            if all(stop <= a or b <= start for a, b, _ in kept):
                kept.append((start, stop, span))
        return sorted((span for _, _, span in kept), key=lambda s: (s["start"], s["label"]))


@lru_cache(maxsize=2)
def scanner(templates: tuple[tuple[str, str], ...]) -> LicenseScanner:
    """One scanner per worker process and set of templates."""
    return LicenseScanner(templates)


def scan_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in each document.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (their first and last start, null without any),
    ``base_labels``, ``labels`` (those of covered templates too) and ``spans`` (label, start,
    end in words, and the share of the template covered). A null or empty text has none.
    ``templates`` are pairs of a label and a notice, which may hold one name in brackets.
    Other columns are ignored.
    """
    known = tuple(map(tuple, templates))

    def rows(batch: dict) -> dict:
        found = [scanner(known).scan(text) for text in batch["text"]]
        return {"id": batch["id"], **{name: [f[name] for f in found] for name in _RESULT.names[1:]}}

    texts = documents.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    return map_batches(texts, rows, _RESULT).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its license labels; the score is the best cover of a template, or
    1 where a phrase that always counts stands."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )
