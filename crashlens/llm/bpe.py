"""Byte-level BPE encoding and decoding, exact and in linear time.

A piece of text is matched against all tokens at once by an Aho-Corasick automaton over
its bytes, mapped to Latin-1 characters.  The encoder takes the longest token at each
position and steps back to a shorter one, or to the token before, whenever two adjacent
tokens could not both survive the merges in rank order.  Whether two tokens can stand side
by side depends on them alone, so the answer is remembered.  A position found to lead
nowhere is never entered again, which keeps the work linear in the length of the text.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tokens import ColumnEncoder, runs
from crashlens.llm.wordhash import binary_column, limit_batches, text_slices

# How text is split before merging, for the vocabulary of 50,256 byte-level ranks.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_TOKEN = -1


def read_ranks(path: str) -> bytes:
    """The rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, with each rank's first position and length."""
    ranks = parse_ranks(rank_file)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    flat = b"".join(sorted(ranks, key=ranks.__getitem__))
    return np.frombuffer(flat, np.uint8), np.cumsum(lengths) - lengths, lengths


class BytePairs:
    """Vocabulary of ranked tokens, with the merge that makes each token."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = parse_ranks(rank_file)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # The longest token that is a proper prefix of each token.
        self.shorter = [self._longest_prefix(token) for token in self.tokens]
        self.merges: dict[tuple[int, int], int] = {}
        self.halves = [(rank, rank) for rank in range(len(self.tokens))]
        self.compatible: dict[int, bool] = {}
        for rank, token in enumerate(self.tokens):
            left = self.shorter[rank] if token else NO_TOKEN
            while left != NO_TOKEN:
                right = self.ranks.get(token[len(self.tokens[left]) :], rank)
                if left < rank and right < rank and self._adjacent(left, right):
                    self.merges[left, right] = rank
                    self.halves[rank] = (left, right)
                    break
                left = self.shorter[left]

    def _longest_prefix(self, token: bytes) -> int:
        for end in range(len(token) - 1, 0, -1):
            rank = self.ranks.get(token[:end])
            if rank is not None:
                return rank
        return NO_TOKEN

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging in rank order can leave the two tokens side by side.

        Undo merges from the latest to the earliest.  If the tokens then facing each other
        have a merge of their own that comes before the one undone last, it would have
        joined them across the border.
        """
        undone = len(self.tokens)
        while True:
            if self.merges.get((left, right), undone) < undone:
                return False
            if left > right:
                undone, inner = left, self.halves[left][1]
                if inner == left:
                    undone, outer = right + 1, self.halves[right][0]
                    if outer == right:
                        return True
                    right = outer
                else:
                    left = inner
            else:
                undone, outer = right + 1, self.halves[right][0]
                if outer == right:
                    undone, inner = left, self.halves[left][1]
                    if inner == left:
                        return True
                    left = inner
                else:
                    right = outer

    def fits(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        answer = self.compatible.get(pair)
        if answer is None:
            if len(self.compatible) > 200_000:
                self.compatible.clear()
            answer = self.compatible[pair] = self._adjacent(left, right)
        return answer

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one match of the split pattern; a part that is a token stays whole."""
        rank = self.ranks.get(part)
        if rank is not None:
            return [rank]
        longest = [NO_TOKEN] * len(part)
        tokens, shorter, fits = self.tokens, self.shorter, self.fits
        # Matches come in order of their ends, so the last one stored at a start is the longest.
        for end, rank in self.automaton.iter(part.decode("latin-1")):
            longest[end + 1 - len(tokens[rank])] = rank
        dead = bytearray(len(part) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(part):
            end = at + len(tokens[token])
            if not dead[end] and (not ids or fits(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at] if at < len(part) else NO_TOKEN
            elif shorter[token] != NO_TOKEN:
                token = shorter[token]
            else:
                dead[at] = 1
                token = ids.pop()
                at -= len(tokens[token])
        return ids


@functools.lru_cache(maxsize=2)
def rank_encoder(rank_file: bytes, pattern: str) -> ColumnEncoder:
    """One encoder per Python worker, kept from task to task."""
    pairs = BytePairs(rank_file)
    split = regex.compile(pattern)
    known: dict[str, list[int]] = {}

    def encode_piece(piece: bytes) -> np.ndarray:
        ids: list[int] = []
        for part in split.findall(piece.decode("utf-8")):
            found = known.get(part)
            if found is None:
                if len(known) > 50_000:
                    known.clear()
                found = pairs.encode_part(part.encode("utf-8"))
                if len(part) <= 32:
                    known[part] = found
            ids += found
        return np.array(ids, np.uint32)

    # Only this pattern is known to end every part at white space.
    return ColumnEncoder(lambda values: [encode_piece(x) for x in values], by_word=pattern == SPLIT_PATTERN)


def encode(
    df: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers, end to end.

    Every row stays, with all its columns; a column already named ``ids`` is replaced.  A
    null or empty text gives empty ids.  The rank file is read here and sent with the tasks.
    """
    limit_batches(df.sparkSession)
    rank_file = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.BinaryType())
    def token_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(rank_file.value, pattern)
        for column in columns:
            for _, found, first in encoder.encode_column(column):
                yield binary_column(found, first)

    return df.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, rank_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the ids stand for.  Null ids give no bytes."""
    limit_batches(df.sparkSession)
    rank_file = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.BinaryType())
    def join_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flat, begins, lengths = token_bytes(rank_file.value)
        for column in columns:
            for part in text_slices(column):
                found = part.data.view("<u4")
                ends = np.concatenate([[0], np.cumsum(lengths[found])])
                yield binary_column(flat[runs(begins[found], lengths[found])], ends[part.offsets // 4])

    return df.withColumn(out, join_tokens(F.col(ids)))
