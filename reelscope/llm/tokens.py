"""Token ids of whole texts, encoded inside tasks with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every document ends with this id.
END_ID = 1

# A task's memory of encoded words is emptied at this many entries.
CACHE_WORDS = 800_000

# Texts encoded at a time, and their bytes unless one alone has more: more texts share more
# words, fewer take less memory.
ENCODED_TEXTS = 4000
ENCODED_BYTES = 64 << 20

# Trailing marks that tokenizers with word boundaries encode apart from the word.
_MARKS = ".,;:!?#*$%&"

# Pieces that end a word carry this mark in vocabularies that have one.
_WORD_END = "</w>"

# Encoding these as a whole and in parts shows whether a tokenizer treats white space and
# trailing marks as plain boundaries.
_PROBE = [["Some", "wordy", "Texts", ".", "and", "it's", "42", "!!"], "Some wordy\nTexts. and it's  42!!"]


class Encoder:
    """Encodes texts to ids in the smallest unsigned type that holds the vocabulary.

    A tokenizer that drops white space encodes a text as its words one by one. Words
    repeat, so Arrow finds the distinct ones of many texts, each is encoded once and
    remembered, and their ids are gathered in the texts' order. For any other tokenizer the
    whole text is encoded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        pieces = self.tokenizer.get_vocab()
        ends = [number for piece, number in pieces.items() if piece.endswith(_WORD_END)]
        self.word_ends = np.isin(np.arange(max(pieces.values()) + 1), ends) if ends else None
        parts, whole = _PROBE
        self.by_word = [i for p in parts for i in self._ids([p])[0]] == self._ids([whole])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text followed by ``END_ID``, and where each
        text's ids end in it."""
        if not self.by_word:
            found = [[*ids, END_ID] for ids in self._ids(texts.to_pylist())]
            return np.array([i for ids in found for i in ids], self.dtype), np.cumsum([len(ids) for ids in found], dtype=np.int64)
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        known = self._learned(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        pieces = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(b"".join(known), self.dtype))
        ids = pieces.take(words.indices).flatten().to_numpy()
        # Words before a text's end, and so the ids before it.
        ends = np.concatenate(([0], np.cumsum(sizes[words.indices.to_numpy()])))[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)

    def _learned(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words`` as bytes."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known, parts, plain = self.known, {}, []
        for word in words:
            if word not in known:
                stem = word.rstrip(_MARKS)
                if stem and stem != word and stem[-1].isalnum():
                    parts[word] = stem, word[len(stem) :]
                else:
                    plain.append(word)
        plain += {part for pair in parts.values() for part in pair if part not in known}
        letters = [w for w in plain if w.isalpha()] if self.word_ends is not None else []
        for at in range(0, len(letters), 1000):
            self._learn_together(letters[at : at + 1000])
        rest = [w for w in plain if w not in known]
        for word, ids in zip(rest, self._ids(rest)):
            known[word] = np.array(ids, self.dtype).tobytes()
        for word, (stem, marks) in parts.items():
            known[word] = known[stem] + known[marks]
        return [known[w] for w in words]

    def _learn_together(self, words: list[str]) -> None:
        """Encode words of letters as one text, which costs far less than one by one, and cut
        its ids behind the pieces that end a word. Words that have several ends are left."""
        ids = np.array(self._ids([" ".join(words)])[0], self.dtype)
        ends = (np.flatnonzero(self.word_ends[ids]) + 1) * self.dtype.itemsize
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self.known[word] = data[start:end]
                start = end


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices that are encoded at a time, by the texts in ``column``."""
    size = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64)))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(size, size[at] + ENCODED_BYTES, side="right")) - 1
        end = min(max(end, at + 1), at + ENCODED_TEXTS)
        yield batch.slice(at, end - at)
        at = end


def as_binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids as values of little-endian 32-bit integers."""
    offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
