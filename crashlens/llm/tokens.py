"""Token ids of whole text columns, encoding every different word once.

Byte-level tokenizers split a text by a fixed pattern and encode each part alone.  White
space always ends a part, so a text can be cut before the last white-space character in
front of each word without changing its ids.  The pieces between the cuts repeat a lot:
each worker encodes a new piece once and keeps its ids in a table of numpy arrays, keyed
by a 64-bit hash; all other work on a column is array arithmetic.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from crashlens.llm.wordhash import BYTE_BASE, SpanHasher, TextSlice, text_slices

# A worker starts a new table beyond this many pieces or ids (about 50 MB).
TABLE_PIECES = 1_000_000
TABLE_IDS = 8_000_000
# New pieces are searched apart until there are this many, then merged into the large table.
RECENT_PIECES = 100_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent along with the tasks (a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def runs(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions begins[0], begins[0]+1, ... for counts[0] steps, then from begins[1], and so on."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(begins - (ends - counts), counts) + np.arange(total)


def unicode_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of UTF-8 white-space characters outside ASCII."""
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    padded = np.concatenate([data[:0], data, np.zeros(2, np.uint8)])
    a, b, c = data[lead], padded[lead + 1], padded[lead + 2]
    found = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))  # U+0085, U+00A0
    found |= (a == 0xE1) & (b == 0x9A) & (c == 0x80)  # U+1680
    found |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    found |= (a == 0xE2) & (b == 0x81) & (c == 0x9F)  # U+205F
    found |= (a == 0xE3) & (b == 0x80) & (c == 0x80)  # U+3000
    return lead[found]


def pieces(texts: TextSlice, by_word: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces that can be encoded alone, and each text's first piece.

    Texts with white space outside ASCII stay whole, as do all texts unless ``by_word``.
    """
    data, offsets = texts.data, texts.offsets
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if by_word:
        starts = texts.words().starts
        starts = starts[~cut[starts]]
        cut[starts - 1] = True
        cut[starts[data[starts - 1] != 0x20]] = True
        odd = np.unique(np.searchsorted(offsets, unicode_spaces(data), "right") - 1)
        for i in odd:
            cut[offsets[i] + 1 : offsets[i + 1]] = False
    at = np.flatnonzero(cut)
    return at[:-1], at[1:], np.searchsorted(at[:-1], offsets)


class PieceTable:
    """Ids of pieces by hash: sorted keys, with begin and count in a shared pool of ids."""

    def __init__(self) -> None:
        self.pool = np.empty(0, np.uint32)
        self.keys = np.empty(0, np.uint64)
        self.begins = np.empty(0, np.int32)
        self.counts = np.empty(0, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = -1
        if len(self.keys):
            at[self.keys[at] != keys] = -1
        return at

    def add(self, keys: np.ndarray, begins: np.ndarray, counts: np.ndarray, pool: np.ndarray) -> None:
        """Add new keys, whose begins count from the end of the present pool."""
        at = np.concatenate([self.keys, keys])
        order = np.argsort(at, kind="stable")
        self.begins = np.concatenate([self.begins, (begins + len(self.pool)).astype(np.int32)])[order]
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])[order]
        self.keys = at[order]
        self.pool = np.concatenate([self.pool, pool])


class ColumnEncoder:
    """Encodes text columns; ``encode_pieces`` turns a list of bytes values into arrays of ids."""

    def __init__(self, encode_pieces: Callable[[list[bytes]], list[np.ndarray]], by_word: bool) -> None:
        self.encode_pieces = encode_pieces
        self.by_word = by_word
        self.known, self.recent = PieceTable(), PieceTable()

    def _learn(self, texts: TextSlice, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = texts.data.tobytes()
        found = self.encode_pieces([data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.recent.add(keys, np.cumsum(counts) - counts, counts, np.concatenate(found).astype(np.uint32))

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice end to end, and each text's first position among them."""
        starts, ends, first = pieces(texts, self.by_word)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        if len(self.recent.keys) > RECENT_PIECES:
            recent, self.recent = self.recent, PieceTable()
            if len(self.known.keys) > TABLE_PIECES or len(self.known.pool) > TABLE_IDS:
                self.known = PieceTable()
            self.known.add(recent.keys, recent.begins, recent.counts, recent.pool)
        hashes = SpanHasher(texts.data.astype(np.uint64) + np.uint64(1), BYTE_BASE).spans(starts, ends)
        which, keys = pd.factorize(hashes)
        order = np.argsort(keys)
        keys = keys[order]
        which = np.argsort(order)[which]
        old, new = self.known.find(keys), self.recent.find(keys)
        missing = np.flatnonzero((old < 0) & (new < 0))
        if len(missing):
            example = np.empty(len(keys), np.int64)
            example[which] = np.arange(len(which))
            at = example[missing]
            self._learn(texts, keys[missing], starts[at], ends[at])
            new = self.recent.find(keys)
        # Positions count through the large table's ids, then the recent table's.
        border = len(self.known.pool)
        begins, counts = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for at, table, shift in ((old, self.known, 0), (new, self.recent, border)):
            has = at >= 0
            begins[has] = table.begins[at[has]] + shift
            counts[has] = table.counts[at[has]]
        counts = counts[which]
        places = runs(begins[which], counts)
        ids = np.empty(len(places), np.uint32)
        is_old = places < border
        ids[is_old] = self.known.pool[places[is_old]]
        ids[~is_old] = self.recent.pool[places[~is_old] - border]
        return ids, np.concatenate([[0], np.cumsum(counts)])[first]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
        for texts in text_slices(column):
            yield texts, *self.encode(texts)


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> ColumnEncoder:
    """Encoder by the tokenizers library, one per Python worker, kept from task to task.

    Special tokens written out in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    parts = json.loads(tokenizer_json)
    split = parts.get("pre_tokenizer") or {}
    by_word = (
        parts.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
    )

    def encode_pieces(values: list[bytes]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast([x.decode("utf-8") for x in values], add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    return ColumnEncoder(encode_pieces, by_word)
