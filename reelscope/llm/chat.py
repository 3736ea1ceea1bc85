"""Formats conversations for training and marks the tokens that carry loss.

A conversation is rendered whole and encoded once, with the character span of every
token. Turns are spans too, so the tokens of the assistant's texts are found by binary
search of the sorted turn spans. The template's control strings are special tokens of the
encoder: no other token reaches across the border of a text.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi!<|end|>

Inside roles and texts every ``<`` that could open a control string gets a backslash
(``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), which ``unescape`` takes away.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import map_batches

# Bytes of conversations that a task turns into Python values at a time; tokens and their
# spans take many times more there.
PIECE_BYTES = 1 << 20

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns, and where each turn's text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def loss_mask(tokens: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens (rows of start and end) that overlap one of the sorted ``spans``."""
    if not spans or not len(tokens):
        return np.zeros(len(tokens), bool)
    starts, ends = np.array(spans).T
    last = np.searchsorted(starts, tokens[:, 1], side="left") - 1  # the last span that begins before the token ends
    return (last >= 0) & (tokens[:, 0] < ends[last]) & (tokens[:, 0] < tokens[:, 1])


def masked_texts(formatted: str, tokens: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped text under the mask, one piece per run of tokens that touch."""
    pieces, begin, end = [], None, None
    for start, stop in tokens[mask].tolist():
        if end is None or start > end:
            if end is not None:
                pieces.append(formatted[begin:end])
            begin, end = start, stop
        end = max(end, stop)
    if end is not None:
        pieces.append(formatted[begin:end])
    return [unescape(p) for p in pieces]


@lru_cache(maxsize=2)
def _chat_encoder(path: str):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("input_ids", pa.list_(pa.int32())),
    ("token_starts", pa.list_(pa.int32())), ("token_ends", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
])


def format_conversations(conversations: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, ``input_ids``, each token's character
    span (``token_starts``, ``token_ends``) and ``loss_mask``, true for the tokens of
    ``loss_role``'s texts.

    Turns come in order of ``turn``, nulls first; equal turns by role and text. A null role
    or text is empty, and rows with a null ``conv_id`` form one conversation. The tokenizer
    must keep every character within some token's span, as byte-level ones do.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def rows(batch: dict) -> dict:
        out = {name: [] for name in _FORMATTED.names}
        for turns in batch["turns"]:
            formatted, spans = render([(t["role"], t["text"]) for t in turns])
            encoded = _chat_encoder(tokenizer).encode(formatted, add_special_tokens=False)
            tokens = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            loss = [s for s, t in zip(spans, turns) if t["role"] == loss_role and s[0] < s[1]]
            values = formatted, encoded.ids, tokens[:, 0], tokens[:, 1], loss_mask(tokens, loss)
            for name, value in zip(_FORMATTED.names[1:], values):
                out[name].append(value)
        return out | {"conv_id": batch["conv_id"]}

    return map_batches(whole, rows, _FORMATTED, PIECE_BYTES)


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text under the
    loss mask, to compare with the conversations they were made from."""
    from hashlib import sha256

    def rows(batch: dict) -> dict:
        out = {name: [] for name in _DIGESTS.names}
        for text, starts, ends, mask in zip(*(batch[c] for c in ("formatted", "token_starts", "token_ends", "loss_mask"))):
            turns = parse(text)
            spans = np.array([starts, ends], np.int64).T.reshape(-1, 2)
            loss = "".join(masked_texts(text, spans, np.array(mask, bool)))
            said = "".join(f"{role}\n{said}\n" for role, said in turns)
            values = len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)
            for name, value in zip(_DIGESTS.names[1:], values):
                out[name].append(value)
        return out | {"conv_id": batch["conv_id"]}

    columns = formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")
    return map_batches(columns, rows, _DIGESTS, PIECE_BYTES)
